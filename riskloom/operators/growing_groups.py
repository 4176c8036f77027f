"""Linked account groups kept up to date while accounts arrive in batches.

Two tables are kept: every account with its group, and every attribute value with its number of holders and one of
them. A batch links its accounts to groups through the values they hold, so only a graph of new
accounts and group names is searched, not the links of old accounts.

A value that comes to have more than ``max_holders`` holders links nobody any more. The groups that it held
together are then taken apart: their accounts take part like new ones.

Any order of batches gives the groups of one run over all accounts. Accounts that are stored already are skipped, so a
repeated batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .graph import LINK_ATTRIBUTES, attribute_holders, component_parents

VALUE = "attr string, value string, holders long, holder string"


def no_groups(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables (accounts, values) before the first batch."""
    spark, schema = batch.sparkSession, batch.withColumn("component_id", F.lit("")).schema
    return spark.createDataFrame([], schema), spark.createDataFrame([], VALUE)


def taken_in(accounts: DataFrame, values: DataFrame, batch: DataFrame, attributes: Sequence[str] = LINK_ATTRIBUTES,
             max_holders: int = 100) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tables (accounts, values) with a batch taken in, and the ``account_id`` of its new accounts.

    ``batch`` has account_id and ``attributes``; other columns are kept with the account.
    """
    new = stored(batch.dropDuplicates(["account_id"]).join(accounts.select("account_id"), "account_id", "left_anti"))
    counts = stored(attribute_holders(new, attributes).groupBy("attr", "value").agg(
        F.count(F.lit(1)).alias("more"), F.min("account_id").alias("first")))
    # An old holder stays the value's holder: it stands for the group of all old ones.
    counted = stored(values.join(counts, ["attr", "value"], "full").select(
        "attr", "value", F.coalesce("holders", F.lit(0)).alias("before"),
        (F.coalesce("holders", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("holders"), F.coalesce("holder", "first").alias("holder")))
    lost = counted.where(F.col("before").between(2, max_holders) & (F.col("holders") > max_holders))
    broken = stored(accounts.join(lost.select(F.col("holder").alias("account_id")), "account_id", "left_semi")
                    .select("component_id").distinct())
    apart = accounts.join(broken, "component_id", "left_semi")
    held = stored(attribute_holders(apart.select("account_id", *attributes).unionByName(new.select("account_id", *attributes)),
                                    attributes))

    linking = counted.where(F.col("holders").between(2, max_holders)).select("attr", "value", "holder")
    links = stored(held.join(linking, ["attr", "value"])
                   .select("account_id", "holder").where("account_id != holder").distinct())
    whole = accounts.select(F.col("account_id").alias("holder"), "component_id").join(broken, "component_id", "left_anti")
    roots = stored(component_parents(stored(links.join(whole, "holder", "left").select(
        F.col("account_id").alias("a"), F.coalesce("component_id", "holder").alias("b")))))

    # Old accounts follow their group's name, loose ones their own.
    named = (accounts.join(broken, "component_id", "left_anti").withColumn("node", F.col("component_id"))
             .unionByName(apart.withColumn("node", F.col("account_id")))
             .unionByName(new.withColumns({"component_id": F.col("account_id"), "node": F.col("account_id")})))
    grown = named.join(roots, "node", "left").withColumn("component_id", F.coalesce("root", "node")).select(*accounts.columns)
    return grown, counted.select("attr", "value", "holders", "holder"), new.select("account_id")
