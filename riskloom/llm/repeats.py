"""Remove long byte strings that occur more than once in a corpus, found with suffix arrays.

A byte is removed when a string of ``length`` bytes covers it that also starts anywhere else, in the
same or in another document. Matches never cross documents.

1. *Stretches.* Each string of ``length`` bytes is named by the smallest hash among its 100-byte
   grams. Equal strings have equal names, so all copies of a string meet under one name. Neighbouring
   strings with the same name form one stretch, about 150 strings long. A name whose gram occurs
   once can't hold a repeat; the text under them is looked at no further.
2. *Shards.* Equal stretches are collapsed to one with a count. Shards of about ``shard_bytes`` hold
   whole names; each gets a suffix array and its common prefixes, which show every repeated string.
3. *Merging.* A name with more text than a shard is split over several. Each of them gives its
   distinct strings as sorted fingerprints, cut into ranges, and the lists of a range are merged by
   binary search. So a passage that a third of all documents share stays within bounded tasks.
4. The repeated strings are mapped back to the texts and cut out.

Texts are named by their MD5, so exact copies are worked on once, and rows with repeated or missing
``doc_id`` need no special care. Null and empty texts, and texts shorter than ``length``, keep all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written
from .suffixes import common_prefixes, suffix_array

GRAM = 100
_random = np.random.default_rng(7)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _MIX = (int(x) | 1 for x in _random.integers(1 << 62, 1 << 63, 2, dtype=np.uint64))
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(n: int, sign: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[sign]) < n:
        steps = np.full(2 * n, _BASE if sign == 1 else pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def _hashes(data: np.ndarray, starts: np.ndarray | None, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of substrings; ``starts`` None: of every substring of that one size."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _power(len(data), 1), dtype=np.uint64)])
    if starts is None:
        found = (sums[sizes:] - sums[:-sizes]) * _power(len(sums) - sizes, -1)
    else:
        found = (sums[starts + sizes] - sums[starts]) * _power(len(sums), -1)[starts]
    found = (found ^ found >> np.uint64(32)) * np.uint64(_MIX)
    return found ^ found >> np.uint64(29)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n - width + 1], behind[width - 1:n])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(name, content hash, start, strings, whether the text holds the named gram again) of each stretch."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none > 0
    gram = min(GRAM, length)
    grams = _hashes(data, None, gram)
    names = _lowest(grams, length - gram + 1)
    starts = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
    strings = np.diff(np.append(starts, len(names)))
    grams.sort()
    again = np.searchsorted(grams, names[starts], "right") - np.searchsorted(grams, names[starts]) > 1
    content = _hashes(data, starts, strings + length - 1)
    return names[starts].view(np.int64), content.view(np.int64), starts, strings, again


def repeated_in_shard(shard: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the strings of a shard's stretches: their row, their place in it, the group of equal
    strings, and whether the string occurs more than once."""
    data = np.frombuffer(b"".join(shard["body"]), np.uint8)
    sizes, strings = shard["body"].str.len().to_numpy(), shard["strings"].to_numpy()
    row = np.repeat(np.arange(len(shard)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_array(data)
    groups = np.cumsum(common_prefixes(data, order) < length)
    whole = place[order] < strings[row[order]]  # others run into the next stretch
    order, groups = order[whole], groups[whole]
    times = np.bincount(groups, shard["copies"].to_numpy()[row[order]])
    return row[order], place[order], groups, times[groups] > 1


def _runs(keys: pd.DataFrame, row: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """(name, content, first, past) of the runs of neighbouring places in each row of ``keys``."""
    order = np.lexsort((place, row))
    row, place = row[order], place[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] > place[:-1] + 1)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(row)) - 1 if len(row) else starts
    return pd.DataFrame({"name": keys["name"].to_numpy()[row[starts]], "content": keys["content"].to_numpy()[row[starts]],
                         "first": place[starts], "past": place[ends] + 1})


def repeated_strings(bodies: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """(name, content, first, past): the strings of each stretch that occur more than once.

    ``bodies``: (name, content, strings, copies, body) with each stretch once.
    """
    size = F.sum(F.length("body"))
    shards = max(1, (bodies.agg(size).first()[0] or 0) // shard_bytes)
    # Written before the join, so that Spark can split the partition of a name with very many stretches.
    split = written(bodies.groupBy("name").agg(F.ceil(size / shard_bytes).alias("pieces")).where("pieces > 1"), "split")
    dealt = (bodies.join(split, "name", "left").fillna(1, ["pieces"])
             .withColumn("piece", F.expr("pmod(content, pieces)"))
             .withColumn("shard", F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("name"), F.lit(shards)))
                         .otherwise(F.xxhash64("name", "piece"))))

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(["name", "content"]).reset_index(drop=True)
        row, place, groups, again = repeated_in_shard(shard, length)
        found = _runs(shard, row[again], place[again]).assign(part=-1, prints=None, at=None)
        pieces = shard["pieces"].to_numpy()
        if pieces.max() == 1:
            return found
        # One of each group of equal strings goes to the merge, sorted and cut into ranges.
        shared = np.flatnonzero((pieces[row] > 1) & np.append(True, groups[1:] != groups[:-1]))
        data = np.frombuffer(b"".join(shard["body"]), np.uint8)
        sizes = shard["body"].str.len().to_numpy()
        prints = _hashes(data, (np.cumsum(sizes) - sizes)[row[shared]] + place[shared], length)
        lists = []
        for name, own in pd.Series(np.arange(len(shared))).groupby(shard["name"].to_numpy()[row[shared]]):
            own = own.to_numpy()[np.argsort(prints[own.to_numpy()])]
            parts = int(pieces[row[shared[own[0]]]])
            bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
            for part, mine in enumerate(np.split(own, np.searchsorted(prints[own], bounds))):
                at = np.stack([shard["content"].to_numpy()[row[shared[mine]]], place[shared[mine]]])
                lists.append((name, 0, 0, 0, part, prints[mine].tobytes(), at.tobytes()))
        return pd.concat([found, pd.DataFrame(lists, columns=found.columns)])

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        prints = [np.frombuffer(x, np.uint64) for x in lists["prints"]]
        at = [np.frombuffer(x, np.int64).reshape(2, -1) for x in lists["at"]]
        seen = np.sort(np.concatenate(prints))
        again = [np.searchsorted(seen, x, "right") - np.searchsorted(seen, x) > 1 for x in prints]
        content, place = np.concatenate([a[:, b] for a, b in zip(at, again)], axis=1)
        keys, row = np.unique(content, return_inverse=True)
        return _runs(pd.DataFrame({"name": lists["name"].iloc[0], "content": keys}), row, place)

    runs = "name long, content long, first long, past long"
    found = written(dealt.groupBy("shard").applyInPandas(search, f"{runs}, part int, prints binary, at binary"), "repeats")
    merged = found.where("part >= 0").groupBy("name", "part").applyInPandas(merge, runs)
    return found.where("part < 0").select("name", "content", "first", "past").unionByName(merged)


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the bytes in ``spans`` (start, end), and the number of maximal runs removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def repeats_removed(docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 20) -> DataFrame:
    """(digest, kept, n_spans) for each distinct text of ``docs`` that loses bytes.

    ``digest`` is the text's MD5; ``kept`` is what remains, as bytes, since a cut may fall within a
    character.
    """
    texts = docs.select("text").where(F.octet_length("text") >= length)

    def stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [text.encode() for text in batch["text"]]
            found = [stretches(body, length) for body in bodies]
            digests = np.array([hashlib.md5(body).digest() for body in bodies], object)
            columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 5
            yield pd.DataFrame({"digest": np.repeat(digests, [len(f[0]) for f in found]),
                                **dict(zip(["name", "content", "start", "strings", "again"], columns))})

    every = written(texts.mapInPandas(
        stretch, "digest binary, name long, content long, start int, strings int, again boolean"), "stretches")
    names = written(every.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
                    .where("n > 1 OR again").select("name"), "names")
    chosen = written(every.join(names, "name"), "chosen")
    one = chosen.groupBy("name", "content", "strings").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("digest", "start")).alias("at"))
    wanted = one.groupBy("at.digest").agg(F.collect_list(F.struct("name", "content", "strings", "copies", "at.start"))
                                          .alias("wanted"))
    touched = chosen.select("digest").distinct().join(wanted, "digest", "left")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for text, digest, wanted in zip(batch["text"], batch["digest"], batch["wanted"]):
                if digest in seen:
                    continue
                seen.add(digest)
                body = text.encode()
                rows.append((digest, None, None, None, None, body))
                rows += [(None, w["name"], w["content"], w["strings"], w["copies"],
                          body[w["start"]:w["start"] + w["strings"] + length - 1])
                         for w in (wanted if wanted is not None else [])]
            # As objects: beside nulls, pandas would turn the 64-bit names into floats.
            yield pd.DataFrame(rows, columns=["digest", "name", "content", "strings", "copies", "body"], dtype=object)

    named = texts.withColumn("digest", F.unhex(F.md5("text")))
    fetched = written(named.join(written(touched, "touched"), "digest").mapInPandas(
        fetch, "digest binary, name long, content long, strings long, copies long, body binary"), "bodies")
    found = written(repeated_strings(fetched.where("digest IS NULL").drop("digest"), length, shard_bytes), "found")
    spans = (chosen.join(found, ["name", "content"]).groupBy("digest")
             .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("start"),
                                         (F.col("start") + F.col("past") + length - 1).alias("end"))).alias("spans")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, *cut(b, [(s["start"], s["end"]) for s in spans]))
                    for d, b, spans in zip(batch["digest"], batch["body"], batch["spans"])]
            yield pd.DataFrame(rows, columns=["digest", "kept", "n_spans"])

    # The fetched texts may hold one twice, where its copies lay in several partitions.
    return (fetched.where("digest IS NOT NULL").select("digest", "body").join(written(spans, "spans"), "digest")
            .mapInPandas(remove, "digest binary, kept binary, n_spans long").dropDuplicates(["digest"]))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``; a character cut in two is dropped."""
    lost = written(repeats_removed(docs, length), "removed")
    whole = F.udf(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"), "string")
    digest = F.unhex(F.md5("text"))
    kept = lost.select(F.col("digest").alias("__digest"), whole("kept").alias("__kept"))
    return (docs.withColumn("__digest", digest).join(kept, "__digest", "left")
            .withColumn("text", F.coalesce("__kept", "text")).select(*docs.columns))
