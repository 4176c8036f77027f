"""Intermediate tables in the shared folder, so that a lost executor costs only its own tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder, and read again."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
