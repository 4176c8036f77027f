"""Fraud-ring detection on a shared-attribute account graph.

Accounts are linked when they hold the same value of an identity attribute
(device, IP, phone) and that value is held by 2 to ``max_holders`` accounts. Values
held by more accounts (emulators, carrier NATs) are dropped *before* pairing, so
pairing a value emits at most max_holders * (max_holders - 1) / 2 pairs and no hot
value ever reaches the self-join.

Connected components run on hub edges (each holder linked to the value's smallest
holder: linear in the holders, same connectivity as the pairs) with the large-star /
small-star iteration (Kiveris et al.,
2014), which needs a logarithmic number of rounds rather than one per hop. Each
round is checkpointed so the lineage stays short, and the loop raises rather than
return a partial answer if it does not converge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prefix import row_ranks
from ..session import materialize

LINK_ATTRIBUTES = ["device_id", "ip_address", "phone"]


class NotConverged(RuntimeError):
    """Raised when connected components do not settle within the allowed rounds."""


def attribute_holders(accounts: DataFrame, attributes: Sequence[str] = LINK_ATTRIBUTES) -> DataFrame:
    """(account_id, attr, value) for every non-NULL attribute value, compared as stored."""
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in attributes]))
    return (accounts.select("account_id", pairs.alias("p"))
            .select("account_id", "p.attr", "p.value").where(F.col("value").isNotNull()))


def linking_holders(accounts: DataFrame, attributes: Sequence[str] = LINK_ATTRIBUTES,
                    min_holders: int = 2, max_holders: int = 100) -> DataFrame:
    """(account_id, attr, value) rows of values held by ``min_holders`` to ``max_holders`` accounts.

    Holder counts are a partial aggregate. The linking values are checkpointed before the join, so
    Spark broadcasts them if they are few, and else can split the partition of a value that a third
    of all accounts hold.
    """
    holders = attribute_holders(accounts, attributes)
    linking = materialize(holders.groupBy("attr", "value").agg(F.count(F.lit(1)).alias("__k"))
                          .where(F.col("__k").between(min_holders, max_holders)).select("attr", "value"))
    return holders.join(linking, on=["attr", "value"], how="left_semi")


def shared_attribute_edges(accounts: DataFrame, attributes: Sequence[str] = LINK_ATTRIBUTES,
                           min_holders: int = 2, max_holders: int = 100) -> DataFrame:
    """(src, dst, weight) for every linked pair, src < dst; weight = attributes shared."""
    members = linking_holders(accounts, attributes, min_holders, max_holders)
    a = members.select("attr", "value", F.col("account_id").alias("src"))
    b = members.select("attr", "value", F.col("account_id").alias("dst"))
    pairs = a.join(b, on=["attr", "value"], how="inner").where(F.col("src") < F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.countDistinct("attr").cast("int").alias("weight"))


def hub_edges(accounts: DataFrame, attributes: Sequence[str] = LINK_ATTRIBUTES,
              min_holders: int = 2, max_holders: int = 100) -> DataFrame:
    """(src, dst) linking every holder of a linking value to that value's smallest holder.

    The same connectivity as ``shared_attribute_edges`` with holders - 1 edges per value
    instead of holders * (holders - 1) / 2, so connected components iterate over a
    linear-size edge set. Hot values are dropped by the same holder limit.
    """
    holders = linking_holders(accounts, attributes, min_holders, max_holders)
    hubs = (holders.groupBy("attr", "value")
            .agg(F.count(F.lit(1)).alias("__k"), F.min("account_id").alias("__hub"))
            .where(F.col("__k") >= min_holders)
            .select("attr", "value", "__hub"))
    return (holders.join(hubs, on=["attr", "value"], how="inner")
            .where(F.col("account_id") != F.col("__hub"))
            .select(F.col("__hub").alias("src"), F.col("account_id").alias("dst")).distinct())


def _closest(edges: DataFrame) -> DataFrame:
    """(u, v, low) for (u, v) edges: low is the smallest v of u.

    The minimum is checkpointed before the join. Both sides are then plain shuffles, so Spark
    splits the partition of a node with very many neighbours; with an aggregate below the join
    it could not.
    """
    lowest = materialize(edges.groupBy("u").agg(F.min("v").alias("low")))
    return edges.join(lowest, on="u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    return (_closest(both).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.least("u", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    # Every edge (a, b) has a > b, so u's own link is the row where v is the lowest.
    j = _closest(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    return j.select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("a"),
                    F.col("low").alias("b")).distinct()


def component_parents(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, root) for every node that has an edge: root = smallest node of its component.

    ``edges`` has columns a, b. Raises ``NotConverged`` after ``max_rounds`` rounds.
    """
    cur = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where(F.col("a") != F.col("b")).distinct())
    for _ in range(max_rounds):
        # Settled: each node has one edge, to a node that has none of its own.
        twice = cur.groupBy("a").count().where("count > 1").select("a")
        if cur.select("b").join(cur.select(F.col("a").alias("b")), "b", "left_semi").unionAll(twice).isEmpty():
            return cur.select(F.col("a").alias("node"), F.col("b").alias("root"))
        cur = materialize(_small_star(materialize(_large_star(cur))))
    raise NotConverged(f"connected components did not converge in {max_rounds} rounds")


def connected_components(accounts: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(account_id, component_id, component_size) for every account, isolated ones included."""
    parents = component_parents(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")), max_rounds)
    nodes = accounts.select("account_id")
    with_root = nodes.join(parents.withColumnRenamed("node", "account_id"), on="account_id", how="left")
    comp = with_root.select("account_id", F.coalesce("root", "account_id").alias("component_id"))
    comp = materialize(comp)
    # Checkpointed, as are the other aggregates below: Spark then splits the join of a giant component.
    sizes = materialize(comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")))
    return comp.join(sizes, on="component_id").select("account_id", "component_id", "component_size")


def component_table(accounts: DataFrame, components: DataFrame, sample: int = 5) -> DataFrame:
    """Per component: size, n_fraud, fraud_rate and members_sample (the ``sample`` smallest ids,
    joined by ', ', then ', …' when there are more). Bounded per component: the window
    limit is applied before the shuffle."""
    labelled = components.join(accounts.select("account_id", "is_fraud"), on="account_id")
    stats = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"),
                                                 F.sum("is_fraud").cast("long").alias("n_fraud"))
    w = Window.partitionBy("component_id").orderBy("account_id")
    smallest = (components.select("component_id", "account_id", F.row_number().over(w).alias("__r"))
                .where(F.col("__r") <= sample)
                .groupBy("component_id")
                .agg(F.array_sort(F.collect_list("account_id")).alias("__s")))
    j = stats.join(smallest, on="component_id")
    sample_text = F.concat(F.array_join("__s", ", "),
                           F.when(F.col("size") > sample, F.lit(", …")).otherwise(F.lit("")))
    return j.select("component_id", "size", "n_fraud", (F.col("n_fraud") / F.col("size")).alias("fraud_rate"),
                    sample_text.alias("members_sample"))


def ranked_components(table: DataFrame, min_size: int = 2) -> DataFrame:
    """Components of at least ``min_size`` accounts ranked by fraud_rate desc, size desc, id asc."""
    big = table.where(F.col("size") >= min_size)
    return row_ranks(materialize(big), [], [("fraud_rate", False), ("size", False), ("component_id", True)],
                     rank_col="rank")


def suspicious(table: DataFrame, min_size: int = 4, min_rate: float = 0.8) -> DataFrame:
    return table.where((F.col("size") >= min_size) & (F.col("fraud_rate") >= min_rate))


def both_directions(edges: DataFrame) -> DataFrame:
    """(account_id, other, weight) with every edge in both directions."""
    return (edges.select(F.col("src").alias("account_id"), F.col("dst").alias("other"), "weight")
            .unionByName(edges.select(F.col("dst").alias("account_id"), F.col("src").alias("other"), "weight")))


def account_features(accounts: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """(account_id, is_fraud, degree, weighted_degree, component_id, component_size,
    component_fraud_rate) for every account."""
    deg = both_directions(edges).groupBy("account_id").agg(F.count(F.lit(1)).alias("degree"),
                                                           F.sum("weight").cast("long").alias("weighted_degree"))
    labelled = components.join(accounts.select("account_id", "is_fraud"), on="account_id")
    rate = materialize(labelled.groupBy("component_id").agg(F.avg("is_fraud").alias("component_fraud_rate")))
    out = (labelled.join(deg, on="account_id", how="left").join(rate, on="component_id"))
    return out.select("account_id", F.col("is_fraud").cast("int"),
                      F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
                      F.coalesce("weighted_degree", F.lit(0)).cast("long").alias("weighted_degree"),
                      "component_id", "component_size", "component_fraud_rate")


def leave_one_out(accounts: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """(account_id, others, loo_fraud_rate, neighbour_fraud): group fraud rate without the
    account's own label, and the number of directly linked fraud accounts."""
    labelled = components.join(accounts.select("account_id", "is_fraud"), on="account_id")
    frauds = materialize(labelled.groupBy("component_id").agg(F.sum("is_fraud").alias("__cf")))
    fraud_ids = accounts.where(F.col("is_fraud") == 1).select(F.col("account_id").alias("other"))
    nbr = (both_directions(edges).join(fraud_ids, on="other", how="left_semi")
           .groupBy("account_id").agg(F.count(F.lit(1)).alias("neighbour_fraud")))
    j = labelled.join(frauds, on="component_id").join(nbr, on="account_id", how="left")
    others = (F.col("component_size") - 1).cast("long")
    return j.select("account_id", others.alias("others"),
                    F.when(others == 0, F.lit(None).cast("double"))
                    .otherwise((F.col("__cf") - F.col("is_fraud")) / others).alias("loo_fraud_rate"),
                    F.coalesce("neighbour_fraud", F.lit(0)).cast("long").alias("neighbour_fraud"))
