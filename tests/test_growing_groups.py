"""Account groups that grow batch by batch, against groups of all accounts so far."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.operators import graph as G
from riskloom.operators.growing_groups import no_groups, taken_in
from riskloom.plans import graph_reports
from riskloom.session import stored
from riskloom.sources import tables

SCHEMA = "account_id string, device_id string, ip_address string, phone string, is_fraud int"


def grouped(accounts) -> dict:
    return {r["account_id"]: r["component_id"] for r in accounts.collect()}


def test_any_order_of_batches_gives_the_groups_of_one_run(spark):
    draw = random.Random(8)

    def value(kind: str, n: int) -> str | None:
        return draw.choice([None, f"{kind}{draw.randrange(n)}", f"{kind}{draw.randrange(n)}"])

    # Made-up identities: with at most four holders allowed, many values link accounts first and lose them later.
    rows = [(f"A{i:03d}", value("d", 40), value("i", 60), value("p", 50), 0) for i in range(120)]
    draw.shuffle(rows)
    accounts, values = no_groups(spark.createDataFrame(rows, SCHEMA))
    for start in (0, 50, 50, 80):  # one batch twice
        batch = spark.createDataFrame(rows[start:start + (50 if start == 0 else 30 if start == 50 else 40)], SCHEMA)
        accounts, values, new = taken_in(accounts, values, batch, max_holders=4)
        accounts, values = stored(accounts), stored(values)
        so_far = accounts.select("account_id", *G.LINK_ATTRIBUTES)
        assert grouped(accounts) == grouped(G.connected_components(so_far, G.hub_edges(so_far, max_holders=4)))
    assert accounts.count() == 120 and len(set(grouped(accounts).values())) > 5


def test_alerts_name_rings_that_gained_accounts(spark, small_dir, scratch_dir):
    rows = graph_reports.ring_alert_job(spark, small_dir, batches=3, out_dir=scratch_dir).toPandas()
    assert (rows["n_new"] >= 1).all() and (rows["size"] >= 4).all() and (rows["fraud_rate"] >= 0.8).all()
    kept = spark.read.parquet(f"{scratch_dir}/after_batch_3/accounts")
    assert grouped(kept) == grouped(graph_reports.connected_components(spark, small_dir))
    ids = sorted(r[0] for r in tables.account_identities(spark, small_dir).select("account_id").collect())
    first = spark.read.parquet(f"{scratch_dir}/after_batch_1/accounts").select(F.max("account_id"), F.count("account_id")).first()
    assert tuple(first) == (ids[len(ids) // 3 - 1], len(ids) // 3)
