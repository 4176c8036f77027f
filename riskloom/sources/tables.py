"""Declared schemas of the risk book tables and typed readers.

Every table is read with an explicit schema, so a file that drifts from the
declared schema fails loudly at the scan instead of changing types downstream. Parquet
scans keep predicate pushdown and column pruning; CSV uses the same schemas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAN_BOOK = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("origination_date", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("annual_income", T.DoubleType()),
    T.StructField("employment_years", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("interest_rate", T.DoubleType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("dti_ratio", T.DoubleType()),
    T.StructField("credit_history_years", T.DoubleType()),
    T.StructField("num_open_accounts", T.IntegerType()),
    T.StructField("num_delinquencies_2y", T.IntegerType()),
    T.StructField("revolving_utilization", T.DoubleType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("loan_purpose", T.StringType()),
    T.StructField("default_flag", T.IntegerType()),
    T.StructField("loss_given_default", T.DoubleType()),
])

LOAN_APPLICATIONS = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("application_date", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("stated_income", T.DoubleType()),
    T.StructField("bureau_score", T.IntegerType()),
    T.StructField("months_at_address", T.IntegerType()),
    T.StructField("months_at_employer", T.IntegerType()),
    T.StructField("num_inquiries_6m", T.IntegerType()),
    T.StructField("email_age_days", T.IntegerType()),
    T.StructField("phone_age_days", T.IntegerType()),
    T.StructField("device_seen_before", T.IntegerType()),
    T.StructField("ip_country_matches_address", T.IntegerType()),
    T.StructField("ssn_age_consistent", T.IntegerType()),
    T.StructField("fraud_flag", T.IntegerType()),
])

CARD_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ACCOUNT_IDENTITIES = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email_domain", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("baseline_score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "loan_book": LOAN_BOOK,
    "loan_applications": LOAN_APPLICATIONS,
    "card_transactions": CARD_TRANSACTIONS,
    "account_identities": ACCOUNT_IDENTITIES,
    "model_scores": MODEL_SCORES,
}

# The eleven numeric inputs of the loan models, in table order.
NUMERIC_LOAN_FEATURES = [
    "age", "annual_income", "employment_years", "loan_amount", "interest_rate",
    "term_months", "dti_ratio", "credit_history_years", "num_open_accounts",
    "num_delinquencies_2y", "revolving_utilization",
]

CATEGORICAL_LOAN_FEATURES = ["home_ownership", "loan_purpose"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a risk-book table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


#: NULL is an empty field and empty text two quotes; white space, backslashes and line breaks are kept.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write headered CSV files that ``read_csv_table`` reads back without loss."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read headered CSV files of a risk-book table with its declared types.

    Columns are found by their header name. A missing file, or a value that doesn't fit its type,
    is an error. NaN becomes NULL.
    """
    options = CSV_OPTIONS | {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False,
                             "nullValue": "\x00", "emptyValue": ""}  # no field holds the marker: unquoted empty ones are NULL
    header = spark.read.options(**options).csv(path).columns
    found = spark.read.schema(T.StructType([SCHEMAS[name][c] for c in header])).options(**options).csv(path)
    return found.select(*[F.nanvl(f.name, F.lit(None).cast("double")).alias(f.name) if isinstance(f.dataType, T.DoubleType)
                          else f.name for f in SCHEMAS[name].fields])


def loan_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_book")


def loan_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_applications")


def card_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_transactions")


def account_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_identities")


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id: delivery copies are identical, so any copy will do.

    Copies collapse before the shuffle. Spark sorts for this aggregate, since it carries text
    columns; select the columns needed before the call.
    """
    return transactions.dropDuplicates(["transaction_id"])
