"""A stored table of current scores whose merges rewrite only what changed.

Rows are spread over buckets by a hash of their key. A merge reads the buckets that its batch touches and
writes those that change to a new folder. Last, one file is added to the manifest, which names the
folder of every bucket in each version. Readers follow the newest version, so a merge that stops half-way
leaves the table as it was, and a repeated batch writes nothing.

One merge at a time may run on a table. Folders that no version in use names can be removed at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import collect_small, materialize
from .scores import current_scores

COLUMNS = "model_name string, entity_id string, score_id long, score double, baseline_score double, scored_at timestamp_ntz"
MANIFEST = "version long, bucket int, folder string"


class ScoreTable:
    """The latest score of every model and entity, stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    @classmethod
    def create(cls, spark: SparkSession, path: str, buckets: int = 64) -> "ScoreTable":
        """An empty table in a new folder. ``buckets`` stays the same for its whole life: choose it so that
        a bucket of the full table is a few hundred megabytes."""
        table = cls(spark, path, buckets)
        table._publish(0, {b: None for b in range(buckets)}, "errorifexists")
        return table

    def _publish(self, version: int, folders: dict[int, str | None], mode: str = "append") -> None:
        rows = self.spark.createDataFrame([(version, b, f) for b, f in folders.items()], MANIFEST)
        rows.coalesce(1).write.mode(mode).parquet(f"{self.path}/manifest")  # one file: it is there or not

    def _newest(self) -> tuple[int, dict[int, str | None]]:
        manifest = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest")
        version = manifest.agg(F.max("version")).first()[0]
        rows = collect_small(manifest.where(F.col("version") == version), self.buckets)
        return version, {r["bucket"]: r["folder"] for r in rows}

    def _rows(self, folders: dict[int, str | None]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}/bucket={b}" for b, folder in folders.items() if folder]
        return self.spark.read.schema(COLUMNS).parquet(*paths) if paths else self.spark.createDataFrame([], COLUMNS)

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        return self._rows(self._newest()[1])

    def merge(self, batch: DataFrame) -> int:
        """Merge rows of the score log; gives the number of buckets written.

        The row with the latest ``scored_at`` wins, then the larger ``score_id``, so the order of batches
        doesn't matter.
        """
        version, folders = self._newest()
        bucket = F.pmod(F.xxhash64("model_name", "entity_id"), F.lit(self.buckets)).cast("int")
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        new = materialize(current_scores(batch).select(*names, bucket.alias("bucket")))
        touched = [r["bucket"] for r in collect_small(new.select("bucket").distinct(), self.buckets)]
        old = self._rows({b: folders[b] for b in touched})
        key = ["model_name", "entity_id"]
        known = old.select(*key, F.struct("scored_at", "score_id").alias("known"))
        winners = materialize(new.join(known, key, "left").where(
            F.col("known").isNull() | (F.struct("scored_at", "score_id") > F.col("known"))).drop("known"))
        changed = [r["bucket"] for r in collect_small(winners.select("bucket").distinct(), self.buckets)]
        if changed:
            folder = uuid.uuid4().hex
            kept = self._rows({b: folders[b] for b in changed}).join(winners, key, "left_anti").select(*names, bucket.alias("bucket"))
            (kept.unionByName(winners).repartition(len(changed), "bucket").write.partitionBy("bucket")
             .parquet(f"{self.path}/data/{folder}"))
            self._publish(version + 1, folders | {b: folder for b in changed})
        return len(changed)
