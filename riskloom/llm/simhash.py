"""Near-duplicate documents: SimHash fingerprints linked by covering locality-sensitive hashing.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most ``radius``
bits. Candidates come from ``2 ** (radius + 1) - 1`` tables, each keyed by the fingerprint under
one bit mask. The masks are built so that any ``radius`` positions are left out by at least one
of them, so every linked pair meets in some table (Pagh, "CoveringLSH", 2016).

Equal fingerprints are collapsed first, so a group of exact copies costs one row however large it
is. A bucket with more than ``crowded`` distinct fingerprints isn't paired: its members are linked
through the fingerprints one bit away, which finds the same links with 65 rows for each member.

Defined results: a document without words has fingerprint 0; null and empty texts are such
documents. Rows with a repeated ``doc_id`` each get their own result row. A row without ``doc_id``
takes part, and gets the smallest ``doc_id`` of its group (null if there is none).
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_parents
from ..session import materialize
from .columns import computed
from .storage import written

BITS = 64


def simhash(text: str | None, width: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of a text over its ``width``-word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[width - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's bits are held in a signed long."""
    def run(texts: list) -> list[tuple]:
        return [(f - (f >> (BITS - 1) << BITS),) for f in (simhash(t, width) for t in texts)]

    return computed(docs.select(F.col("doc_id").cast("long"), "text"), "text", "fingerprint long", run)


def covering_masks(radius: int) -> list[int]:
    """Bit masks (signed) such that any ``radius`` positions are all zero in at least one of them.

    Each bit position gets a nonzero vector of ``radius + 1`` bits; the mask of a nonzero vector v
    keeps the positions whose vector has an odd overlap with v. Some v is orthogonal to any
    ``radius`` vectors, and its mask leaves out those positions.
    """
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def links(nodes: DataFrame, radius: int = 2, crowded: int = 64) -> DataFrame:
    """(a, b) edges that connect the same ``node`` values as all pairs within ``radius`` bits.

    ``nodes`` has one row (fingerprint, node) for each distinct fingerprint.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2: crowded buckets are linked through fingerprints one bit away")
    fp = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("table"), fp.bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(covering_masks(radius))])
    members = nodes.select("node", "fingerprint", F.explode(keys).alias("k")).select("node", "fingerprint", "k.*")
    sizes = materialize(members.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    together = materialize(members.join(sizes, ["table", "key"]))
    few = together.where(F.col("n") <= crowded)
    left = few.select("table", "key", F.col("node").alias("a"), F.col("fingerprint").alias("x"))
    right = few.select("table", "key", F.col("node").alias("b"), F.col("fingerprint").alias("y"))
    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= radius
    pairs = left.join(right, (left["table"] == right["table"]) & (left["key"] == right["key"])
                      & (F.col("a") < F.col("b")) & near).select("a", "b")

    many = together.where(F.col("n") > crowded).select("node", "fingerprint").distinct()
    flips = [0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1))]
    spread = many.select("node", "fingerprint", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"))
    if radius == 1:  # the members of one bit's pair: the fingerprint with that bit cleared
        spread = spread.where("flip != 0").select(
            "node", F.struct("flip", fp.bitwiseAND(F.bitwise_not(F.col("flip")))).alias("middle"))
    else:  # all that are one bit from the same fingerprint differ in two bits at most
        spread = spread.select("node", fp.bitwiseXOR(F.col("flip")).alias("middle"))
    # A fingerprint has 64 neighbours, so no list is longer than 65.
    stars = (spread.groupBy("middle").agg(F.collect_list("node").alias("near")).where(F.size("near") > 1)
             .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b"))
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, itself included.
    """
    prints = written(fingerprints(docs, width), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n")))
    roots = component_parents(links(nodes.where("node IS NOT NULL").select("fingerprint", "node"), radius))
    named = materialize(nodes.join(roots, "node", "left").where("n > 1 OR root IS NOT NULL")
                        .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return (prints.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat its ``doc_id`` one stays. Rows without ``doc_id`` can't be told apart by
    name; they all stay.
    """
    found = near_duplicates(docs, width, radius)
    extra = found.where("doc_id != component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (docs.join(extra, "doc_id", "left_anti").withColumn("__unnamed", unnamed)
            .dropDuplicates(["doc_id", "__unnamed"]).select(*docs.columns))
