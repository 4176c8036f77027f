"""Pack tokenised documents into fixed windows, each filled with lexical neighbours of its seed.

Documents are tokenised once into a shared table. Whole windows of a long document stay on their own;
what remains of each document goes to the pool of its index shard. Documents with similar words share a
shard of about ``shard_tokens`` tokens, wherever they stand in the table: each goes to the nearest of a set
of centres learnt from a sample, and centres with more text than a shard holds are dealt over several.
A shard has a BM25 inverted index over its pool, with document frequencies
counted over the whole corpus. The longest unused piece seeds a window; its weightiest terms are looked
up, and the unused neighbours fill the window in the order of their scores. The first one that no longer
fits in whole is cut to fill the window, and its rest goes back to the pool. So only the last window of a
shard has padding, and no task ever holds more than a shard and one document.

Null and empty texts are one end token. Each row is packed on its own, repeated ``doc_id`` or not.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import computed
from .storage import written

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's special token and its id; it counts as one token where a text spells it out.
SPECIAL = {"<|endoftext|>": 50256}
SLOTS = 2048
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenized(docs: DataFrame, ranks: bytes, end: int = 1) -> DataFrame:
    """(doc_id, ids): each text's byte-level BPE ids and the end token, as little-endian 16-bit integers.

    ``ranks`` is the content of a vocabulary file with a base64 token and its rank in each line.
    """
    def run(texts: list) -> list[tuple]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        vocabulary = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens=SPECIAL)
        return [(np.array([*vocabulary.encode(t or "", allowed_special="all"), end], "<u2").tobytes(),) for t in texts]

    return computed(docs.select(F.col("doc_id").cast("long"), "text"), "text", "ids binary", run)


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """The number of documents that hold each token id; its size is that of the vocabulary."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen[np.unique(np.frombuffer(ids, "<u2"))] += 1
        yield pd.DataFrame({"id": np.flatnonzero(seen), "n": seen[seen > 0]})

    found = np.zeros(1 << 16, np.int64)
    for row in tokens.select("ids").mapInPandas(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        found[row["id"]] = row["n"]
    return found


def directions(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    """Each text's weighted words, hashed to ``SLOTS`` places, as a vector of length 1."""
    found = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(found, texts):
        ids = np.frombuffer(text, "<u2")
        row[:] = np.sqrt(np.bincount(ids % SLOTS, idf[ids], SLOTS))
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def centres(vectors: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """``k`` directions by spherical k-means, fewer if there are fewer vectors."""
    found = vectors[np.random.default_rng(1).permutation(len(vectors))[:k]]
    for _ in range(steps):
        nearest = (vectors @ found.T).argmax(axis=1)
        for i in np.unique(nearest):
            mean = vectors[nearest == i].sum(axis=0)
            found[i] = mean / max(np.linalg.norm(mean), 1e-9)
    return found


def placed(tokens: DataFrame, idf: np.ndarray, shard_tokens: int, sample: int = 5000, most: int = 512) -> DataFrame:
    """``tokens`` (doc_id, ids) with the ``shard`` of each row; rows with similar words share one."""
    size = F.octet_length("ids") / 2
    n, total = tokens.agg(F.count(F.lit(1)), F.sum(size)).first()
    if (total or 0) <= shard_tokens:
        return tokens.withColumn("shard", F.lit(0))
    # The first words of a text are enough to learn the centres; texts are placed by all their words.
    drawn = tokens.where(F.rand(1) < sample / n).select(F.substring("ids", 1, 8192).alias("ids")).limit(2 * sample)
    learnt = directions([bytes(r["ids"]) for r in drawn.collect()] or [b""], idf)
    shared = tokens.sparkSession.sparkContext.broadcast(centres(learnt, min(most, 2 * math.ceil(total / shard_tokens))))

    def nearest(texts: list[bytes]) -> list[tuple]:
        return [(text, int(i)) for at in range(0, len(texts), 500) for part in [texts[at:at + 500]]
                for text, i in zip(part, (directions(part, idf) @ shared.value.T).argmax(axis=1))]

    # Written, so that a repeated task finds every row in the same shard.
    near = written(computed(tokens, "ids", "ids binary, centre int", nearest).withColumn("draw", F.rand(2)), "placed")
    first, used, layout = 0, 0, []
    for row in near.groupBy("centre").agg(F.sum(size).alias("size")).orderBy("centre").collect():  # at most ``most`` rows
        parts = math.ceil(row["size"] / shard_tokens)
        if used and used + row["size"] > shard_tokens:
            first, used = first + 1, 0
        layout += [F.lit(row["centre"]), F.struct(F.lit(first).alias("first"), F.lit(parts).alias("parts"))]
        first, used = (first + parts, 0) if parts > 1 else (first, used + row["size"])
    own = F.create_map(*layout)[F.col("centre")]
    return near.select("doc_id", "ids", (own["first"] + F.floor(F.col("draw") * own["parts"])).cast("int").alias("shard"))


class Index:
    """BM25 inverted index over the pieces of one shard."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, query_terms: int, k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(pieces)), sizes)
        pairs, times = np.unique(owner.astype(np.int64) << 16 | np.concatenate(pieces), return_counts=True)
        self.owner, self.term = pairs >> 16, pairs & 0xFFFF
        norm = k1 * (1 - b + b * sizes / sizes.mean())
        self.weight = idf[self.term] * times * (k1 + 1) / (times + norm[self.owner])
        self.terms_from = np.searchsorted(self.owner, np.arange(len(pieces) + 1))
        self.order = np.argsort(self.term, kind="stable")
        self.posting_from = np.searchsorted(self.term[self.order], np.arange((1 << 16) + 1))
        self.n, self.query_terms = len(pieces), query_terms

    def neighbours(self, piece: int) -> np.ndarray:
        """All pieces that share one of the weightiest terms of ``piece``, best first."""
        own = slice(self.terms_from[piece], self.terms_from[piece + 1])
        best = self.term[own][np.argsort(-self.weight[own], kind="stable")[:self.query_terms]]
        found = np.concatenate([self.order[self.posting_from[t]:self.posting_from[t + 1]] for t in best])
        scores = np.bincount(self.owner[found], self.weight[found], self.n)
        near = np.flatnonzero(scores)
        return near[np.argsort(-scores[near], kind="stable")]


def pack_shard(texts: list[np.ndarray], idf: np.ndarray, window: int, query_terms: int) -> Iterator[list[tuple]]:
    """Sequences of (text, start, length) that hold every id of ``texts`` once."""
    for i, ids in enumerate(texts):
        yield from ([(i, at, window)] for at in range(0, len(ids) - window + 1, window))
    start = np.array([len(t) // window * window for t in texts])
    left = np.array([len(t) for t in texts]) - start
    pool = np.flatnonzero(left)
    if not len(pool):
        return
    index = Index([texts[i][start[i]:] for i in pool], idf, query_terms)
    start, left = start[pool], left[pool]
    seeds = iter(np.argsort(-left, kind="stable").tolist())
    spare = iter(np.argsort(left, kind="stable").tolist())  # for windows whose neighbours are all used

    def take(piece: int, most: int) -> tuple:
        size = int(min(left[piece], most))
        taken = (int(pool[piece]), int(start[piece]), size)
        start[piece] += size
        left[piece] -= size
        return taken

    last = -1
    while True:
        seed = last if last >= 0 and left[last] else next((s for s in seeds if left[s]), -1)
        if seed < 0:
            return
        sequence, gap = [take(seed, window)], window
        gap -= sequence[0][2]
        near = index.neighbours(seed) if gap else []
        near = near[left[near] > 0] if gap else near
        for piece in near:
            if not gap:
                break
            sequence.append(take(piece, gap))
            gap -= sequence[-1][2]
            last = piece
        while gap:
            if last < 0 or not left[last]:
                last = next((s for s in spare if left[s]), -1)
            if last < 0:
                break
            sequence.append(take(last, gap))
            gap -= sequence[-1][2]
        yield sequence


def packed(docs: DataFrame, ranks: bytes, window: int = 2048, query_terms: int = 16,
           shard_tokens: int = 4_000_000) -> DataFrame:
    """The pieces of all documents with their place in a sequence, columns as in ``PIECES``.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers.
    """
    tokens = written(tokenized(docs, ranks), "tokens")
    frequency = document_frequencies(tokens)
    total = max(1, int(frequency.max()))  # the end token is in every document
    idf = np.log1p((total - frequency + 0.5) / (frequency + 0.5))

    def pack(shard: pa.Table) -> pa.Table:
        names = shard["doc_id"].to_pylist()
        texts = [np.frombuffer(ids, "<u2") for ids in shard["ids"].to_pylist()]
        rows = []
        for number, sequence in enumerate(pack_shard(texts, idf, window, query_terms), shard["shard"][0].as_py() << 40):
            offset = 0
            for i, start, length in sequence:
                crc = zlib.crc32(texts[i][start:start + length].astype("<u4").tobytes())
                rows.append((names[i], start, length, crc, len(texts[i]), number, offset))
                offset += length
        return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], [c.split()[0] for c in PIECES.split(", ")])

    return placed(tokens, idf, shard_tokens).groupBy("shard").applyInArrow(pack, PIECES)


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-level BPE ranks in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()
