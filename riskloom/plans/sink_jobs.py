"""Ingestion, merge and export jobs: typed loads, quarantine, idempotent writes, round trips.

Every job writes under an output folder it is given (or a fresh run folder on the
session's shared storage) and returns what it wrote, read back. Writes replace the
target in full, so a rerun after a stop leaves exactly the same table; only the table of
current scores is merged in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.prefix import row_ranks
from ..operators import ecl as E
from ..operators.features import WHITE_SPACE, clean_ownership
from ..session import collect_small, freeze, output_dir
from ..sources import tables
from ..sources.score_table import ScoreTable


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """'; '-joined names of the failed checks, NULL when every check passes."""
    parts = [F.when(cond, F.lit(name)) for cond, name in checks]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def _split_valid(df: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """(rows passing every check, failing rows with their reasons).

    Both sides are lazy filters of the same deterministic scan: writing the two tables
    scans the source twice (pruned, with pushed filters) instead of staging a full copy.
    """
    tagged = df.withColumn("__reason", _reasons(checks))
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return good, bad


def _nan_to_null(df: DataFrame) -> DataFrame:
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            out = out.withColumn(f.name, F.when(F.isnan(f.name), F.lit(None).cast("double")).otherwise(F.col(f.name)))
    return out


def _bad(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def transaction_checks() -> list[tuple[Column, str]]:
    """Validity checks of a card payment row."""
    return [
        (F.col("transaction_id").isNull(), "missing transaction_id"),
        (F.col("timestamp").isNull(), "missing timestamp"),
        (F.col("customer_id").isNull(), "missing customer_id"),
        (F.col("amount").isNull(), "missing amount"),
        (F.col("is_fraud").isNull(), "missing is_fraud"),
        (_bad(F.col("amount") <= 0), "amount not positive"),
        (_bad(~F.col("is_fraud").isin(0, 1)), "is_fraud not 0/1"),
        (_bad(F.col("hour_of_day").isNull() | (F.col("hour_of_day") != F.hour("timestamp"))),
         "hour_of_day differs from timestamp"),
    ]


def clean_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct transactions with txn_date, quarantined rows with reason)."""
    good, bad = _split_valid(_nan_to_null(raw), transaction_checks())
    clean = tables.distinct_transactions(good).withColumn("txn_date", F.to_date("timestamp"))
    return clean, bad


def ingest_card_transactions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of the card feed, quarantine of invalid rows, one row per transaction,
    written partitioned by event date."""
    out_dir = out_dir or output_dir(spark, "ingest_card_transactions")
    clean, bad = clean_transactions(tables.card_transactions(spark, base_dir))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    # Rebalanced by date, so that the number of files follows the data and not tasks times dates.
    clean.hint("rebalance", "txn_date").write.mode("overwrite").partitionBy("txn_date").parquet(f"{out_dir}/transactions")
    schema = T.StructType(tables.CARD_TRANSACTIONS.fields + [T.StructField("txn_date", T.DateType())])
    back = spark.read.schema(schema).parquet(f"{out_dir}/transactions")
    return back.select(*[f.name for f in schema.fields])


def loan_checks() -> list[tuple[Column, str]]:
    """Validity checks of a loan row."""
    return [
        (F.col("loan_id").isNull(), "missing loan_id"),
        (_bad(~F.col("term_months").isin(12, 24, 36, 48, 60, 72, 84)) | F.col("term_months").isNull(),
         "term_months not 12..84 by 12"),
        (_bad(F.col("interest_rate") < 0), "negative interest_rate"),
        (_bad(F.col("loan_amount") <= 0), "loan_amount not positive"),
        (_bad(~F.col("default_flag").isin(0, 1)) | F.col("default_flag").isNull(), "default_flag not 0/1"),
        (_bad((F.col("loss_given_default") < 0) | (F.col("loss_given_default") > 1)),
         "loss_given_default outside [0, 1]"),
        (_bad(F.col("loss_given_default").isNotNull() & (F.col("default_flag") == 0)),
         "loss_given_default on a performing loan"),
    ]


def ingest_loan_book(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of the loan book with normalised ownership, range checks and quarantine."""
    out_dir = out_dir or output_dir(spark, "ingest_loan_book")
    raw = _nan_to_null(tables.loan_book(spark, base_dir)).withColumn(
        "home_ownership", clean_ownership(F.col("home_ownership")))
    good, bad = _split_valid(raw, loan_checks())
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good.write.mode("overwrite").parquet(f"{out_dir}/loan_book")
    return spark.read.schema(tables.LOAN_BOOK).parquet(f"{out_dir}/loan_book")


FLAG_COLUMNS = ["device_seen_before", "ip_country_matches_address", "ssn_age_consistent", "fraud_flag"]
COUNT_COLUMNS = ["months_at_address", "months_at_employer", "num_inquiries_6m", "email_age_days", "phone_age_days"]


def application_checks() -> list[tuple[Column, str]]:
    checks = [(F.col("application_id").isNull(), "missing application_id")]
    checks += [(_bad(~F.col(c).isin(0, 1)) | F.col(c).isNull(), f"{c} not 0/1") for c in FLAG_COLUMNS]
    checks.append((_bad((F.col("age") < 18) | (F.col("age") > 120)) | F.col("age").isNull(), "age outside 18..120"))
    checks += [(_bad(F.col(c) < 0), f"negative {c}") for c in COUNT_COLUMNS]
    checks.append((_bad((F.col("bureau_score") < 300) | (F.col("bureau_score") > 850)), "bureau_score outside 300..850"))
    return checks


def ingest_loan_applications(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of applications with flag and range checks, written by application month."""
    out_dir = out_dir or output_dir(spark, "ingest_loan_applications")
    raw = _nan_to_null(tables.loan_applications(spark, base_dir))
    good, bad = _split_valid(raw, application_checks())
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good = good.withColumn("application_month", F.trunc("application_date", "month"))
    good.hint("rebalance", "application_month").write.mode("overwrite").partitionBy("application_month").parquet(f"{out_dir}/applications")
    schema = T.StructType(tables.LOAN_APPLICATIONS.fields + [T.StructField("application_month", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/applications").select(*[f.name for f in schema.fields])


IDENTITY_ATTRIBUTES = ["device_id", "ip_address", "phone", "email_domain"]


def ingest_account_identities(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of account identities: blank attributes become NULL, bad labels are quarantined."""
    out_dir = out_dir or output_dir(spark, "ingest_account_identities")
    raw = tables.account_identities(spark, base_dir)
    for c in IDENTITY_ATTRIBUTES:
        raw = raw.withColumn(c, F.when(F.btrim(F.col(c), F.lit(WHITE_SPACE)) == "", F.lit(None)).otherwise(F.col(c)))
    checks = [(F.col("account_id").isNull(), "missing account_id"),
              (_bad(~F.col("is_fraud").isin(0, 1)) | F.col("is_fraud").isNull(), "is_fraud not 0/1")]
    good, bad = _split_valid(raw, checks)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good.write.mode("overwrite").parquet(f"{out_dir}/accounts")
    return spark.read.schema(tables.ACCOUNT_IDENTITIES).parquet(f"{out_dir}/accounts")


def upsert_current_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the score log year by year into a stored table of current scores."""
    out_dir = out_dir or output_dir(spark, "upsert_current_scores")
    log = tables.model_scores(spark, base_dir)
    year = F.year("scored_at")
    table = ScoreTable.create(spark, f"{out_dir}/current")
    for row in collect_small(log.select(year.alias("year")).distinct().orderBy("year"), 10_000):
        table.merge(log.where(year == row["year"]))
    return table.read()


#: Payments that one task of the export sorts and writes.
EXPORT_ROWS = 250_000


def export_transactions_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct transactions as headered CSV in event-time order and read them back with positions.

    The number of files follows the number of rows, so that no task's share grows with the table.
    """
    out_dir = out_dir or output_dir(spark, "export_transactions_csv")
    raw = tables.card_transactions(spark, base_dir)
    parts = raw.count() // EXPORT_ROWS + 1
    txns = tables.distinct_transactions(raw.repartition(parts, "transaction_id")).where(F.col("timestamp").isNotNull())
    path = f"{out_dir}/transactions_csv"
    order = ["timestamp", "transaction_id"]
    tables.write_csv_table(txns.repartitionByRange(parts, *order).sortWithinPartitions(*order), path)
    back = tables.read_csv_table(spark, path, "card_transactions")
    ranked = row_ranks(back, [], [(c, True) for c in order], rank_col="pos", partitions=parts)
    return ranked.select("pos", *[f.name for f in tables.CARD_TRANSACTIONS.fields])


def csv_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loan book exported as headered CSV files and read back with its declared types."""
    path = f"{out_dir or output_dir(spark, 'csv_scan')}/loan_book_csv"
    tables.write_csv_table(tables.loan_book(spark, base_dir), path)
    return tables.read_csv_table(spark, path, "loan_book")


SUMMARY_SCHEMA = T.StructType([
    T.StructField("total_loans", T.LongType()), T.StructField("total_exposure", T.DoubleType()),
    T.StructField("total_ecl", T.DoubleType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("discount_rate", T.DoubleType()),
    T.StructField("stages", T.ArrayType(T.StructType([
        T.StructField("stage", T.IntegerType()), T.StructField("n_loans", T.LongType()),
        T.StructField("exposure", T.DoubleType()), T.StructField("ecl", T.DoubleType()),
        T.StructField("coverage_ratio", T.DoubleType()), T.StructField("share_of_ecl", T.DoubleType())])))])


def write_run_summary(ecl: DataFrame, path: str, discount_rate: float = 0.05) -> DataFrame:
    """Write the provision summary (totals and ordered stage records) as one JSON document."""
    per_stage = freeze(ecl.groupBy("stage").agg(F.count(F.lit(1)).alias("n_loans"),
                                                F.sum("exposure").alias("exposure"), F.sum("ecl").alias("ecl")), 16)
    tot = collect_small(per_stage.agg(F.sum("n_loans").alias("n"), F.sum("exposure").alias("x"),
                                      F.sum("ecl").alias("e")), 1)[0]
    total_ecl = tot["e"]
    rec = F.struct(F.col("stage").cast("int").alias("stage"), F.col("n_loans").cast("long").alias("n_loans"),
                   "exposure", "ecl", F.try_divide(F.col("ecl"), F.col("exposure")).alias("coverage_ratio"),
                   (F.col("ecl") / F.lit(total_ecl) if total_ecl else F.lit(None).cast("double")).alias("share_of_ecl"))
    doc = per_stage.agg(F.array_sort(F.collect_list(rec)).alias("stages")).select(
        F.lit(tot["n"]).cast("long").alias("total_loans"), F.lit(tot["x"]).cast("double").alias("total_exposure"),
        F.lit(total_ecl).cast("double").alias("total_ecl"),
        (F.lit(total_ecl) / F.lit(tot["x"]) if tot["x"] else F.lit(None)).cast("double").alias("coverage"),
        F.lit(float(discount_rate)).alias("discount_rate"), "stages")
    doc.coalesce(1).write.mode("overwrite").json(path)
    return ecl.sparkSession.read.schema(SUMMARY_SCHEMA).json(path)


def ecl_run_summary(spark: SparkSession, base_dir: str, discount_rate: float = 0.05,
                    out_dir: str | None = None) -> DataFrame:
    """Provision run summary written as nested JSON and read back."""
    out_dir = out_dir or output_dir(spark, "ecl_run_summary")
    ecl = E.provision(tables.loan_book(spark, base_dir), tables.model_scores(spark, base_dir), discount_rate)
    return write_run_summary(ecl, f"{out_dir}/run_summary", discount_rate)

