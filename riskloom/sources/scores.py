"""The model score log: current scores and their outcome labels.

``model_scores`` is an append-only log in which a (model, entity) pair can be
rescored. The current score of a pair is its row with the latest ``scored_at``,
ties going to the larger ``score_id``. Picking it is a keyed aggregate (``max`` of a
struct), which Spark combines map-side before the shuffle, so a rescored pair
never needs a window or a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import distinct_transactions

PD_MODELS = ["pd_logistic", "pd_boosted"]
PROBABILITY_MODELS = ["pd_logistic", "pd_boosted", "app_boosted", "txn_boosted"]
BINARY_MODELS = ["pd_logistic", "pd_boosted", "app_boosted", "txn_boosted", "txn_isolation"]

# Which table holds the outcome of each model's entities.
LOAN_MODELS = ["pd_logistic", "pd_boosted", "lgd_two_stage"]
APPLICATION_MODELS = ["app_boosted"]
TRANSACTION_MODELS = ["txn_boosted", "txn_isolation"]


def current_scores(scores: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Latest score per (model_name, entity_id); ties on scored_at go to the larger score_id.

    Columns: model_name, entity_id, score_id, score, baseline_score, scored_at.
    """
    latest = F.max(F.struct("scored_at", "score_id", "score", "baseline_score")).alias("w")
    if models is not None and len(models) == 1:
        # One model: key by entity alone, so the result is hash-partitioned by entity_id and a
        # following join on the entity key reuses that partitioning instead of shuffling again.
        return (scores.where(F.col("model_name") == F.lit(models[0])).groupBy("entity_id").agg(latest)
                .select(F.lit(models[0]).alias("model_name"), "entity_id", "w.score_id", "w.score",
                        "w.baseline_score", "w.scored_at"))
    if models is not None:
        scores = scores.where(F.col("model_name").isin(models))
    return (scores.groupBy("model_name", "entity_id").agg(latest)
            .select("model_name", "entity_id", "w.score_id", "w.score",
                    "w.baseline_score", "w.scored_at"))


def _entity_kind(model_col: str = "model_name"):
    m = F.col(model_col)
    return (F.when(m.isin(LOAN_MODELS), F.lit("loan"))
            .when(m.isin(APPLICATION_MODELS), F.lit("application"))
            .when(m.isin(TRANSACTION_MODELS), F.lit("transaction")))


def outcome_labels(loans: DataFrame | None, applications: DataFrame | None,
                   transactions: DataFrame | None) -> DataFrame:
    """(kind, entity_id, label) from whichever outcome tables are given.

    Transactions count once per transaction_id (delivery copies collapse).
    """
    parts = []
    if loans is not None:
        parts.append(loans.select(F.lit("loan").alias("kind"), F.col("loan_id").alias("entity_id"),
                                  F.col("default_flag").alias("label")))
    if applications is not None:
        parts.append(applications.select(F.lit("application").alias("kind"),
                                         F.col("application_id").alias("entity_id"),
                                         F.col("fraud_flag").alias("label")))
    if transactions is not None:
        txn = distinct_transactions(transactions.select("transaction_id", "is_fraud"))
        parts.append(txn.select(F.lit("transaction").alias("kind"),
                                F.col("transaction_id").alias("entity_id"),
                                F.col("is_fraud").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled_scores(scores: DataFrame, loans: DataFrame | None = None,
                    applications: DataFrame | None = None,
                    transactions: DataFrame | None = None,
                    models: list[str] | None = None) -> DataFrame:
    """Current score of every (model, entity) joined to the entity's outcome label.

    Scores without a label row are dropped. Columns: model_name, entity_id, score, label.
    The label tables are joined on (kind, entity_id), so a model only ever meets
    the outcomes of its own entity type.
    """
    models = models or BINARY_MODELS
    cur = current_scores(scores, models).select(
        "model_name", "entity_id", "score", _entity_kind().alias("kind"))
    labels = outcome_labels(loans, applications, transactions)
    return (cur.join(labels, on=["kind", "entity_id"], how="inner")
            .select("model_name", "entity_id", "score", F.col("label").cast("int").alias("label")))
