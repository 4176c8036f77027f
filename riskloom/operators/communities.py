"""Tightly linked communities within connected groups of accounts.

The quality of a division is the number of links inside communities less ``resolution`` for every pair of
accounts in the same community, so a community pays only if more than that share of its pairs is linked.

Starting from single accounts, two kinds of steps raise the quality until neither can:

* *merges* of two communities, on a table of the links between communities that shrinks with every round;
* *moves* of one account to another community or to one of its own.

Steps run in parallel rounds without conflicts: one is taken if it is the best for each community that it
changes, so its gain is exact whatever else happens in the round. The best step of all is always taken. Ties are
broken by ids alone; the division of a group doesn't depend on other groups. After moves, communities that
fell apart are split, which raises the quality as well.

Every round is a few joins and aggregates over the links of groups that still change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .graph import NotConverged, component_parents

LEAST_GAIN = 1e-9


def _agreed(steps: DataFrame) -> DataFrame:
    """The ``steps`` (step, gain, touched) that are the best for each community in ``touched``."""
    claims = steps.select("step", F.size("touched").alias("wanted"), F.struct("gain", F.xxhash64("step").alias("draw"), "step").alias("rank"),
                          F.explode("touched").alias("community"))
    best = claims.groupBy("community").agg(F.max(F.struct("rank", "wanted")).alias("best"))
    return (best.groupBy(F.col("best.rank.step").alias("step")).agg(F.count(F.lit(1)).alias("n"), F.first("best.wanted").alias("wanted"))
            .where("n = wanted").select("step.*"))


def _between(links: DataFrame) -> DataFrame:
    """The number ``n`` of links of each two communities (one, other), one < other, with their sizes."""
    swap = F.col("one") > F.col("other")

    def ordered(low: str, high: str) -> list[Column]:
        return [F.when(swap, F.col(high)).otherwise(F.col(low)).alias(low), F.when(swap, F.col(low)).otherwise(F.col(high)).alias(high)]

    return stored(links.where("one != other").select(*ordered("one", "other"), *ordered("one_size", "other_size"), "n")
                  .groupBy("one", "other", "one_size", "other_size").agg(F.sum("n").alias("n")))


def _merged(links: DataFrame, own: DataFrame, resolution: float, max_rounds: int) -> DataFrame:
    """``own`` (account_id, community) after all merges that pay."""
    homes = stored(own.join(own.groupBy("community").agg(F.count(F.lit(1)).alias("size")), "community"))

    def home(end: str, name: str) -> DataFrame:
        return homes.select(F.col("account_id").alias(end), F.col("community").alias(name), F.col("size").alias(f"{name}_size"))

    between = _between(links.join(home("src", "one"), "src").join(home("dst", "other"), "dst").withColumn("n", F.lit(1)))
    pairs_of = F.col("one_size") * F.col("other_size")
    for _ in range(max_rounds):
        # Ranked by the gain for each pair of accounts: else the largest community would be
        # everyone's best, and take in one a round.
        gain = F.col("n") - resolution * pairs_of
        pairs = stored(_agreed(between.where(gain > LEAST_GAIN).select(
            F.struct("one", "other", (F.col("one_size") + F.col("other_size")).alias("size")).alias("step"),
            (gain / pairs_of).alias("gain"), F.array("one", "other").alias("touched"))))
        if pairs.isEmpty():
            return own
        own = stored(own.join(pairs, F.col("community") == F.col("other"), "left")
                     .select("account_id", F.coalesce("one", "community").alias("community")))
        names = pairs.select(F.explode(F.array("one", "other")).alias("old"), F.col("one").alias("new"), F.col("size").alias("new_size"))
        for end in ("one", "other"):
            between = (between.join(names, F.col(end) == F.col("old"), "left")
                       .withColumns({end: F.coalesce("new", end), f"{end}_size": F.coalesce("new_size", f"{end}_size")})
                       .drop("old", "new", "new_size"))
        between = _between(between)
    raise NotConverged(f"communities still merged after {max_rounds} rounds")


def _moved(links: DataFrame, own: DataFrame, resolution: float, max_rounds: int) -> tuple[DataFrame, bool]:
    """``own`` after all moves of single accounts that pay, and whether there were any."""
    both = stored(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    for turn in range(max_rounds):
        sizes = own.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
        homes = stored(own.join(sizes, "community"))
        near = (both.join(homes.select(F.col("account_id").alias("dst"), "community", "size"), "dst")
                .groupBy("src", "community", "size").agg(F.count(F.lit(1)).alias("n")))
        here = homes.select(F.col("account_id").alias("src"), F.col("community").alias("home"), F.col("size").alias("home_size"))
        away = F.col("community") != F.col("home")
        worth = F.col("n") - resolution * F.col("size")
        options = near.join(here, "src").groupBy("src", "home", "home_size").agg(
            F.coalesce(F.max(F.when(~away, F.col("n"))), F.lit(0)).alias("inside"),
            F.max(F.when(away, F.struct(worth.alias("worth"), "community"))).alias("best"))
        joins = F.coalesce(F.col("best.worth") > 0, F.lit(False))
        gain = (F.when(joins, F.col("best.worth")).otherwise(0) - F.col("inside") + resolution * (F.col("home_size") - 1))
        goal = F.when(joins, F.col("best.community")).otherwise(F.concat(F.lit(f"{turn} "), "src"))
        steps = stored(_agreed(options.where(gain > LEAST_GAIN).select(
            F.struct("src", goal.alias("goal")).alias("step"), gain.alias("gain"), F.array("home", goal).alias("touched"))))
        if steps.isEmpty():
            return own, turn > 0
        own = stored(own.join(steps, F.col("account_id") == F.col("src"), "left")
                          .select("account_id", F.coalesce("goal", "community").alias("community")))
    raise NotConverged(f"accounts still moved after {max_rounds} rounds")


def _named(links: DataFrame, own: DataFrame) -> DataFrame:
    """``own`` with each community split into its connected parts, named by their smallest account."""
    inside = (links.join(own.select(F.col("account_id").alias("src"), F.col("community").alias("a")), "src")
              .join(own.select(F.col("account_id").alias("dst"), F.col("community").alias("b")), "dst").where("a = b"))
    roots = component_parents(inside.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return stored(own.join(roots, F.col("account_id") == F.col("node"), "left")
                       .select("account_id", F.coalesce("root", "account_id").alias("community")))


def communities(links: DataFrame, resolution: float = 0.3, max_rounds: int = 1000) -> DataFrame:
    """(account_id, community_id) of every account that has a link.

    ``links`` has each linked pair once (src, dst). ``community_id`` is the smallest account of the community.
    """
    links = stored(links.select("src", "dst"))
    own = stored(links.select(F.explode(F.array("src", "dst")).alias("account_id")).distinct()
                      .withColumn("community", F.col("account_id")))
    for _ in range(max_rounds):
        own = _merged(links, own, resolution, max_rounds)
        own, moved = _moved(links, own, resolution, max_rounds)
        own = _named(links, own)
        if not moved:
            return own.withColumnRenamed("community", "community_id")
    raise NotConverged(f"communities did not settle in {max_rounds} rounds")
