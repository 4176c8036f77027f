"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, documents, tables folder) and works on all that the stage before it kept. Its
result is written as Parquet and read again as the next one's documents. The last stage returns the place
of every piece of text in the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import contamination, language, packing, repeats, simhash
from riskloom.llm.storage import written


def in_a_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in an identifiable language; where no document has a known ``lang``, all that have a letter."""
    return language.identified(docs, language.fit(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates; documents without words (null and empty texts) are one group."""
    return simhash.one_of_each(docs)


def without_repeated_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that also occur elsewhere; null and empty texts stay as they are.

    Fifty words of prose have 230 bytes or more in 99 of 100 places. ``n_chars``, where there is one, is counted anew.
    """
    kept = repeats.without_repeats(docs, 200)
    counts = {f.name: F.length("text").cast(f.dataType) for f in docs.schema if f.name == "n_chars"}
    return kept.withColumns(counts) if counts else kept


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item; those with a null or empty text stay."""
    return contamination.decontaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of 2048; a null or empty text is one closing token."""
    return packing.packed(docs, packing.vocabulary())


STAGES = [
    ("language", in_a_language),
    ("near duplicates", distinct_documents),
    ("repeated text", without_repeated_text),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
