"""Exact running totals and ranks without a single-task window.

A window ordered over a whole table (or over one large group) runs in one task and holds every
row of that group. ``running_totals`` gives the same answer in three distributed steps:

1. Rows are range-partitioned by the group and the *full* sort key. Rows that tie on the first
   key still spread over partitions by the next one. Spark sizes the partitions from the data.
2. Each (group, partition) is summed. There are about as many of these sums as partitions and
   groups, and their exclusive running totals are the partitions' offsets.
3. The running window works within (group, partition), and the offset is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[tuple[str, bool]],
                   value_cols: Sequence[str], *, prefix: str = "cum_", totals_prefix: str = "total_",
                   row_count_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` within ``group_cols`` in ``order``.

    ``order`` is a list of (column, ascending). The full key should be unique within a group (ties
    are summed in an arbitrary order otherwise). Adds ``cum_<v>`` and ``total_<v>`` for each value
    column, and ``row_count_col`` (the group's row count) when named. ``partitions`` sets the number of
    partitions, so that a caller who knows the number of rows can bound what one task sorts.
    """
    group_cols, value_cols = list(group_cols), list(value_cols)
    keys = [F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in order]
    number = [partitions] if partitions else []
    # Checkpointed, so that every use below sees the same partition numbers.
    ranged = materialize(df.repartitionByRange(*number, *[F.col(g).asc() for g in group_cols], *keys)
                         .withColumn("__part", F.spark_partition_id()))
    sums = ranged.groupBy(*group_cols, "__part").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(f"__sum_{v}") for v in value_cols])
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(sums.select(
        *[F.col(g).alias(f"__g_{g}") for g in group_cols], F.col("__part").alias("__p"), F.sum("__n").over(group).alias("__n"),
        *[F.coalesce(F.sum(f"__sum_{v}").over(before), F.lit(0)).alias(f"__before_{v}") for v in value_cols],
        *[F.sum(f"__sum_{v}").over(group).alias(f"{totals_prefix}{v}") for v in value_cols]))

    same = F.col("__part") == F.col("__p")
    for g in group_cols:
        same &= F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    inside = Window.partitionBy(*group_cols, "__part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranged.repartition(partitions, "__part") if partitions else ranged
    out = rows.join(offsets, same).select(
        *df.columns, *[(F.sum(v).over(inside) + F.col(f"__before_{v}")).alias(f"{prefix}{v}") for v in value_cols],
        *[F.col(f"{totals_prefix}{v}") for v in value_cols], *([F.col("__n").alias(row_count_col)] if row_count_col else []))
    return out


def row_ranks(df: DataFrame, group_cols: Sequence[str], order: Sequence[tuple[str, bool]],
              rank_col: str = "rank", count_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """1-based row number within each group in ``order`` (the full key should be unique),
    computed with ``running_totals`` so no group is ranked in one task."""
    one = df.withColumn("__one", F.lit(1).cast("long"))
    out = running_totals(one, group_cols, order, ["__one"], row_count_col=count_col, partitions=partitions)
    return out.withColumnRenamed("cum___one", rank_col).drop("__one", "total___one")
