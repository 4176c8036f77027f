"""The stored score table: only changed buckets are written, and a stopped merge changes nothing."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskloom.sources.score_table import COLUMNS, ScoreTable
from riskloom.sources.scores import current_scores


def log_rows(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    return [("m", f"e{draw.randrange(40)}", seed * 1000 + i, draw.random(), None, start + dt.timedelta(hours=draw.randrange(20)))
            for i in range(count)]


def test_merges_in_any_order_keep_untouched_buckets(spark, scratch_dir):
    batches = [spark.createDataFrame(log_rows(60, seed), COLUMNS) for seed in (1, 2)]
    expected = sorted(map(tuple, current_scores(batches[0].union(batches[1])).select(*batches[0].columns).collect()))
    for name, order in (("forward", batches), ("backward", batches[::-1])):
        table = ScoreTable.create(spark, f"{scratch_dir}/{name}", 8)
        assert table.read().count() == 0
        assert all(table.merge(b) > 0 for b in order)
        assert sorted(map(tuple, table.read().collect())) == expected
        before = table._newest()
        assert table.merge(batches[0]) == 0 and table._newest() == before
        late = spark.createDataFrame([("m", "e1", 9999, 0.5, None, dt.datetime(2026, 1, 1))], COLUMNS)
        assert table.merge(late) == 1
        after = table._newest()[1]
        assert sum(after[b] != before[1][b] for b in after) == 1
        assert table.read().where("entity_id = 'e1'").first()["score_id"] == 9999


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    table = ScoreTable.create(spark, f"{scratch_dir}/table", 4)
    table.merge(spark.createDataFrame(log_rows(30, 3), COLUMNS))
    before = sorted(map(tuple, table.read().collect()))

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patched:
        patched.setattr(ScoreTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.merge(spark.createDataFrame(log_rows(30, 4), COLUMNS))
    assert sorted(map(tuple, table.read().collect())) == before
    assert table.merge(spark.createDataFrame(log_rows(30, 4), COLUMNS)) > 0
