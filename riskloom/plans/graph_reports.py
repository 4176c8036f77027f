"""Fraud-ring reports over the account identity table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prefix import row_ranks
from ..operators import graph as G
from ..operators.communities import communities
from ..operators.growing_groups import no_groups, taken_in
from ..session import collect_small, freeze, materialize, output_dir, scalar, stored
from ..sources import tables


class AccountGraph:
    """Edges and components of the shared-attribute graph, computed once and reused."""

    def __init__(self, accounts: DataFrame, max_holders: int = 100):
        self.accounts = accounts.select("account_id", "device_id", "ip_address", "phone", "is_fraud")
        self.edges = materialize(G.shared_attribute_edges(self.accounts, max_holders=max_holders))
        hubs = G.hub_edges(self.accounts, max_holders=max_holders)
        self.components = materialize(G.connected_components(self.accounts, hubs))

    def table(self) -> DataFrame:
        return G.component_table(self.accounts, self.components)


def _graph(spark: SparkSession, base_dir: str) -> AccountGraph:
    return AccountGraph(tables.account_identities(spark, base_dir))


def shared_attribute_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account pairs linked through shared devices, IPs and phones, with their weights."""
    return G.shared_attribute_edges(tables.account_identities(spark, base_dir))


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected group (smallest member id) and group size of every account."""
    return _graph(spark, base_dir).components


def component_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate and member sample of every linked group of two or more accounts, ranked."""
    g = _graph(spark, base_dir)
    return G.ranked_components(g.table()).select("component_id", "size", "n_fraud", "fraud_rate",
                                                 "members_sample", F.col("rank").cast("long"))


def captured_fraud(accounts: DataFrame, table: DataFrame) -> DataFrame:
    """One row: the suspicious groups, their accounts and the share of all fraud in them."""
    rings = G.suspicious(table).agg(F.count(F.lit(1)).alias("n_rings"),
                                    F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_accounts"),
                                    F.coalesce(F.sum("n_fraud"), F.lit(0)).cast("long").alias("fraud_captured"))
    total = scalar(accounts.agg(F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("long"))) or 0
    j = rings.withColumn("total_fraud", F.lit(int(total)).cast("long"))
    return j.select("n_rings", "n_accounts", "fraud_captured", "total_fraud",
                    (F.col("fraud_captured") / F.greatest(F.col("total_fraud"), F.lit(1))).alias("capture_rate"))


def suspicious_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of all fraud the suspicious groups (size >= 4, fraud rate >= 0.8) capture."""
    g = _graph(spark, base_dir)
    return captured_fraud(g.accounts, g.table())


def account_graph_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree, weighted degree and group size and fraud rate of every account."""
    g = _graph(spark, base_dir)
    return G.account_features(g.accounts, g.edges, g.components)


def graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graph size and mean graph features of fraud and legitimate accounts."""
    g = _graph(spark, base_dir)
    feats = G.account_features(g.accounts, g.edges, g.components)
    n_nodes = g.accounts.count()
    n_edges = g.edges.count()
    agg = feats.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.avg("degree").alias("mean_degree"),
        F.avg("weighted_degree").alias("mean_weighted_degree"), F.avg("component_size").alias("mean_component_size"),
        F.avg("component_fraud_rate").alias("mean_component_fraud_rate"))
    return agg.select("is_fraud", F.lit(n_nodes).cast("long").alias("n_nodes"),
                      F.lit(n_edges).cast("long").alias("n_edges"), "n_accounts", "mean_degree",
                      "mean_weighted_degree", "mean_component_size", "mean_component_fraud_rate")


def ring_features_leave_one_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group fraud rate of each account without its own label, and fraud neighbours."""
    g = _graph(spark, base_dir)
    return G.leave_one_out(g.accounts, g.edges, g.components)


def fraud_ring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end ring detection: one row per suspicious ring with its edges and weight.

    Writes the edge table, the account component table, per-account graph features and the
    summary of captured fraud under ``out_dir`` (a fresh run folder by default).
    """
    out_dir = out_dir or output_dir(spark, "fraud_ring_job")
    g = _graph(spark, base_dir)
    table = materialize(g.table())
    rings = G.suspicious(table)
    per_comp = (g.edges.join(g.components.select(F.col("account_id").alias("src"), "component_id"), on="src")
                .groupBy("component_id").agg(F.count(F.lit(1)).alias("n_edges"),
                                             F.sum("weight").cast("long").alias("total_weight")))
    out = rings.join(per_comp, on="component_id", how="left").select(
        "component_id", "size", "n_fraud", "fraud_rate",
        F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce("total_weight", F.lit(0)).cast("long").alias("total_weight"), "members_sample")
    g.edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    g.components.write.mode("overwrite").parquet(f"{out_dir}/components")
    G.account_features(g.accounts, g.edges, g.components).write.mode("overwrite").parquet(f"{out_dir}/account_features")
    captured_fraud(g.accounts, table).write.mode("overwrite").parquet(f"{out_dir}/captured_fraud")
    return out


def account_community_job(spark: SparkSession, base_dir: str, resolution: float = 0.3, out_dir: str | None = None) -> DataFrame:
    """Each account's community within its linked group, for groups too large to investigate as one.

    A community has more than about ``resolution`` of its pairs linked. Writes the community table (group, size,
    frauds and fraud rate) under ``out_dir``.
    """
    out_dir = out_dir or output_dir(spark, "account_community_job")
    g = _graph(spark, base_dir)
    found = communities(g.edges, resolution)
    own = materialize(g.accounts.select("account_id", "is_fraud").join(found, "account_id", "left")
                      .join(g.components.select("account_id", F.col("component_id").alias("group_id")), "account_id")
                      .withColumn("community_id", F.coalesce("community_id", "account_id")))
    table = own.groupBy("group_id", "community_id").agg(
        F.count(F.lit(1)).alias("community_size"), F.sum("is_fraud").cast("long").alias("n_fraud"), F.avg("is_fraud").alias("fraud_rate"))
    path = f"{out_dir}/communities"
    table.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).select("community_id", "community_size", "fraud_rate")
    return own.join(written, "community_id").select("account_id", "group_id", "community_id", "community_size", "fraud_rate")


def ring_alert_job(spark: SparkSession, base_dir: str, batches: int = 10, out_dir: str | None = None) -> DataFrame:
    """Suspicious groups that gained accounts, batch by batch in the order of account ids.

    The tables of accounts with their groups and of attribute values are written under ``out_dir`` after every batch.
    """
    out_dir = out_dir or output_dir(spark, "ring_alert_job")
    columns = ["account_id", *G.LINK_ATTRIBUTES, "is_fraud"]
    arriving = stored(row_ranks(tables.account_identities(spark, base_dir).select(*columns), [], [("account_id", True)], "place", "n")
                      .select(*columns, F.ceil(batches * F.col("place") / F.col("n")).cast("int").alias("batch")))
    accounts, values = no_groups(arriving.drop("batch"))
    alerts = []
    for batch in range(1, batches + 1):
        *grown, new = taken_in(accounts, values, arriving.where(F.col("batch") == batch).drop("batch"))
        for name, table in zip(("accounts", "values"), grown):
            table.write.mode("overwrite").parquet(f"{out_dir}/after_batch_{batch}/{name}")
        accounts, values = (spark.read.schema(table.schema).parquet(f"{out_dir}/after_batch_{batch}/{name}")
                            for name, table in zip(("accounts", "values"), grown))
        groups = accounts.join(new.withColumn("new", F.lit(1)), "account_id", "left").groupBy("component_id").agg(
            F.count(F.lit(1)).alias("size"), F.count("new").alias("n_new"), F.sum("is_fraud").cast("long").alias("n_fraud"),
            F.avg("is_fraud").alias("fraud_rate"))
        alerts.append(G.suspicious(groups).where("n_new > 0").select(F.lit(batch).alias("batch"), *groups.columns))
    return reduce(DataFrame.unionByName, alerts)


GRAPH_HISTOGRAM_FEATURES = ["degree", "weighted_degree", "component_size"]


def graph_feature_histogram(spark: SparkSession, base_dir: str, bins: int = 15) -> DataFrame:
    """Equal-width histograms of degree, weighted degree and group size, split by label.

    Each feature's range (min to max over all accounts) is shared by fraud and legitimate
    accounts, so the two label histograms line up bin for bin; the last bin holds the
    maximum and a constant feature puts every account in bin 0. One row per (feature,
    is_fraud, bin) for every bin, with lower and upper edges and the count.
    """
    g = _graph(spark, base_dir)
    feats = G.account_features(g.accounts, g.edges, g.components)
    long = feats.select("is_fraud", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in GRAPH_HISTOGRAM_FEATURES])).alias("p")).select("is_fraud", "p.feature", "p.value")
    long = materialize(long.where(F.col("value").isNotNull()))
    ranges = freeze(long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi")), 100)
    width = (F.col("hi") - F.col("lo")) / bins
    x = F.col("value")

    def edge(i):
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * width)

    # The bin is the number of inner edges at or below the value (edges lo + i * width).
    inner = F.sequence(F.lit(1), F.lit(bins - 1))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.size(F.filter(inner, lambda i: edge(i) <= x)))
    counted = (long.join(F.broadcast(ranges), on="feature")
               .groupBy("feature", "is_fraud", b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    labels = sorted(r["is_fraud"] for r in collect_small(long.select("is_fraud").distinct(), 100))
    grid = (ranges.select("feature", "lo", "hi",
                          F.explode(F.array(*[F.lit(v) for v in labels])).alias("is_fraud"))
            .select("feature", "is_fraud", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    j = grid.join(counted, on=["feature", "is_fraud", "bin"], how="left")
    return j.select("feature", F.col("is_fraud").cast("int"), F.col("bin").cast("int"),
                    edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
