"""Corpus reports: each applies one operator to a whole table below ``tables`` and digests its output."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import contamination, language, licenses, packing, pages, quality, reputation, token_counts, toxicity
from .repeats import repeats_removed
from .simhash import near_duplicates
from .storage import written


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is text of 400 bytes or more that also occurs elsewhere."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lost = written(repeats_removed(docs).select("digest", F.length("kept").cast("long").alias("n_kept"), "n_spans",
                                                F.sha2("kept", 256).alias("kept_sha")), "removed")
    own = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                      F.unhex(F.md5("text")).alias("digest"), F.sha2("text", 256).alias("sha"))
    return own.join(lost, "digest", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("n_kept", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha", "sha").alias("kept_sha256"))


def _held_out() -> Column:
    """Whether a document is kept from training, by the remainder of a checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document by a model learnt from two thirds of those with a known one."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = language.predict(docs, language.fit(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, by a model learnt from two thirds of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    ratios = toxicity.fit(docs, labels.where(~_held_out()))
    return toxicity.score(docs, ratios).select(
        "doc_id", _held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
        F.size("segments").alias("n_segments"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.packed(spark.read.parquet(f"{tables}/documents.parquet"), packing.vocabulary())


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality counts and whether it is kept, with cutoffs chosen for each language."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    measures = written(quality.measured(docs, "lang"), "quality")
    return quality.judged(measures, quality.choose_cutoffs(measures, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    found = pages.extracted(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names, by plain phrases and by whole notices."""
    found = licenses.license_labels(spark.read.parquet(f"{tables}/documents.parquet"))
    starts, own = F.col("phrases.start"), F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_union("phrases.label", "notices.label"))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        F.array_join(own, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
                        F.greatest(F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)),
                                   F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)).alias("score"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each contaminated document holds; clean documents have no row."""
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination.contaminated(docs, items)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's number of tokens under a unigram model of a public vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    return token_counts.token_counts(spark.read.parquet(f"{tables}/documents.parquet"), pieces)


#: Rulings of the address list: the pages of a host and its subdomains below a path.
ADDRESS_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
                 ("block", "net/fr/"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each web page is kept, by the address list or else by the reputation of its host."""
    addresses = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return reputation.judged(addresses, ADDRESS_RULES).select("page_id", "host", "path", "rule", "verdict", "share")
