"""Provision reports over the loan book and the score log.

Each function takes a session and the folder holding the tables and returns the
report as a DataFrame (lazy unless a step needs a small frozen statistic).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ecl as E
from ..sources import tables


def _scored_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.pd_from_scores(tables.model_scores(spark, base_dir), tables.loan_book(spark, base_dir))


def segment_lgd(spark: SparkSession, base_dir: str) -> DataFrame:
    """LGD per loan from the mean loss of its purpose, else of all defaults."""
    return E.segment_lgd(tables.loan_book(spark, base_dir))


def ifrs9_stage(spark: SparkSession, base_dir: str, sicr_ratio: float = 2.0) -> DataFrame:
    """IFRS 9 stage of every scored loan."""
    return E.ifrs9_stage(_scored_loans(spark, base_dir), sicr_ratio)


def lifetime_pd_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cumulative default probability of each IFRS 9 stage, month by month."""
    return E.lifetime_pd_by_stage(_scored_loans(spark, base_dir).withColumn("stage", E.stage_column()))


def marginal_pd_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly marginal default probability of every scored loan over its term."""
    return E.marginal_pd_curve(_scored_loans(spark, base_dir))


def cumulative_pd_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative default probability of every scored loan month by month."""
    return E.cumulative_pd_curve(_scored_loans(spark, base_dir))


def ead_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening balance of every loan in every month of its term."""
    return E.ead_schedule(tables.loan_book(spark, base_dir))


def loan_ecl(spark: SparkSession, base_dir: str, discount_rate: float = 0.05) -> DataFrame:
    """Expected credit loss of every scored loan."""
    return E.provision(tables.loan_book(spark, base_dir), tables.model_scores(spark, base_dir),
                       discount_rate)


def ecl_stage_summary(spark: SparkSession, base_dir: str, discount_rate: float = 0.05) -> DataFrame:
    """Provision by IFRS 9 stage."""
    return E.ecl_stage_summary(loan_ecl(spark, base_dir, discount_rate))


def ecl_portfolio_totals(spark: SparkSession, base_dir: str, discount_rate: float = 0.05) -> DataFrame:
    """Provision totals per stage and for the whole book."""
    return E.ecl_portfolio_totals(loan_ecl(spark, base_dir, discount_rate))


def ecl_scenario_job(spark: SparkSession, base_dir: str, scenarios: dict[str, tuple[float, float]] = E.SCENARIOS) -> DataFrame:
    """Provision per stage under several economic scenarios, and its probability-weighted total."""
    return E.ecl_scenarios(E.staged_loans(tables.loan_book(spark, base_dir), tables.model_scores(spark, base_dir)), scenarios)


def ecl_movement_job(spark: SparkSession, base_dir: str, opening: dt.date = dt.date(2025, 1, 31),
                     closing: dt.date = dt.date(2025, 2, 28)) -> DataFrame:
    """How loans and their provision moved between the stages from one reporting date to the next."""
    return E.ecl_movement(tables.loan_book(spark, base_dir), tables.model_scores(spark, base_dir), opening, closing)
