"""Session helpers: small-result freezing and lineage cutting.

Two rules keep every job safe at cluster scale:

* Only results with a proven size bound reach the Spark driver. ``freeze`` collects
  at most ``max_rows`` rows and raises otherwise, then hands the rows back as a small
  relation that callers join with an explicit broadcast (its row count is checked).
* Long lineages are cut with a reliable ``checkpoint()`` into the shared folder the
  cluster names in ``spark.checkpoint.dir``. Without one, local mode uses a temporary
  folder, and a cluster raises an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. Where that is unset, a session in local mode gets a
    temporary folder of its own; on a cluster it is an error, since executors share no local disk.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir()
    if found:
        return found
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="riskloom-checkpoints-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table below the checkpoint folder and read again.

    For loops of many rounds: a checkpoint keeps what the optimizer concluded about its columns, and
    planning slows down with every round that adds to it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TooLargeToFreeze(ValueError):
    """Raised when a result that should be small is not."""


def freeze(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Collect a small result and return it as a local relation.

    The bound is checked: more than ``max_rows`` rows raises ``TooLargeToFreeze``
    instead of flooding the Spark driver. A frozen relation is evaluated once, so
    every branch of a plan that uses it sees the same values (quantile cuts,
    offsets, edges); joins against it use ``broadcast`` (see ``small_join``), which is
    safe because its row count is bounded here.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeToFreeze(f"expected at most {max_rows} rows, got more")
    return df.sparkSession.createDataFrame(rows, schema=df.schema)


def collect_small(df: DataFrame, max_rows: int = 100_000) -> list:
    """Collect at most ``max_rows`` rows, raising if there are more."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeToFreeze(f"expected at most {max_rows} rows, got more")
    return rows


def scalar(df: DataFrame):
    """The single value of a one-row, one-column result."""
    rows = collect_small(df, 1)
    return rows[0][0] if rows else None


def small_join(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a frozen (size-checked) relation onto a large one by broadcast."""
    return big.join(F.broadcast(small), on=on, how=how)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of one run of job ``name`` on shared storage.

    Below the session's ``riskloom.output.dir`` when set, else below the shared checkpoint folder.
    """
    base = spark.conf.get("riskloom.output.dir", None) or checkpoint_dir(spark) + "/riskloom-runs"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
