"""Documents that hold a benchmark item, found by greedy string tiling.

A document and an item are compared when they share a run of ``shortest`` words (all words of a shorter
item). Such seeds are found by Karp-Rabin fingerprints of the document's words against those of all items.
Then the longest common run whose words aren't used yet is marked as a tile, again and again. The item is
contaminated when tiles cover ``coverage`` of its words, in whatever order they stand in the document.

Items are read in blocks of about ``block_bytes``, so any number of them can be searched for. Words are
runs of letters and digits in lower case. Null and empty texts match nothing, nor do items without words.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import computed

WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin fingerprint of every run of ``size`` word numbers."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * _BASE + words[i:i + len(total)]
    return total


def tiles(runs: list[tuple[int, int, int]], shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: the longest of the common runs (item start, text start, length) that overlap
    no earlier tile, with runs that overlap one cut back to their free parts."""
    queue = [(-length, a, b) for a, b, length in runs]
    heapq.heapify(queue)
    used_a: set[int] = set()
    used_b: set[int] = set()
    found = []
    while queue:
        length, a, b = heapq.heappop(queue)
        free = [a + i not in used_a and b + i not in used_b for i in range(-length)]
        if all(free):
            found.append((a, b, -length))
            used_a.update(range(a, a - length))
            used_b.update(range(b, b - length))
            continue
        start = None
        for i, ok in enumerate([*free, False]):
            if ok and start is None:
                start = i
            elif not ok and start is not None:
                if i - start >= shortest:
                    heapq.heappush(queue, (start - i, a + start, b + start))
                start = None
    return found


class Items:
    """The word numbers and seed fingerprints of a block of benchmark items."""

    def __init__(self, items: list[tuple], shortest: int):
        self.numbers: dict[str, int] = {}
        self.items, seeds = [], defaultdict(list)
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall((text or "").lower())]
            if words:
                size = min(shortest, len(words))
                seeds[size] += [(int(f), len(self.items), at)
                                for at, f in enumerate(fingerprints(np.array(words, np.uint64), size))]
                self.items.append((name, words, size))
        self.seeds = {size: (np.array([f for f, _, _ in own], np.uint64), np.array([x[1:] for x in own]))
                      for size, own in ((s, sorted(o)) for s, o in seeds.items())}

    def found_in(self, text: str | None, coverage: float) -> list[tuple]:
        """(item, share of its words covered, number of tiles) of each contaminated item."""
        found = WORD.findall((text or "").lower())
        words = np.fromiter(map(self.numbers.get, found, repeat(0)), np.uint64, len(found))
        result = []
        for size, (prints, places) in self.seeds.items():
            own = fingerprints(words, size)
            low = np.searchsorted(prints, own)
            hits = np.flatnonzero(prints[np.minimum(low, len(prints) - 1)] == own)
            if not len(hits):
                continue
            times = np.searchsorted(prints, own[hits], "right") - low[hits]
            there = np.repeat(hits, times)
            item, at = places[np.repeat(low[hits] - np.cumsum(times) + times, times) + np.arange(len(there))].T
            order = np.lexsort((at, there - at, item))
            item, at, there = item[order], at[order], there[order]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(there) != 1) | (np.diff(at) != 1)]))
            runs = defaultdict(list)
            for first, count in zip(new, np.diff(np.append(new, len(item)))):
                a, b, length = int(at[first]), int(there[first]), int(count) + size - 1
                if words[b:b + length].tolist() == self.items[item[first]][1][a:a + length]:
                    runs[int(item[first])].append((a, b, length))
            for i, own_runs in runs.items():
                name, item_words, _ = self.items[i]
                marked = tiles(own_runs, size)
                share = sum(t[2] for t in marked) / len(item_words)
                if share >= coverage:
                    result.append((name, share, len(marked)))
        return result


def blocks(benchmark: DataFrame, shortest: int = 5, block_bytes: int = 32 << 20) -> Iterator[Items]:
    """The items of ``benchmark`` (item_id, text), as many at a time as fit in ``block_bytes``."""
    parts = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for i in range(parts):
        yield Items([tuple(r) for r in benchmark.where(part == i).select("item_id", "text").collect()], shortest)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, shortest: int = 5) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles) for each item that a document holds."""
    found = None
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for items in blocks(benchmark, shortest):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(texts: list, shared: Broadcast = shared) -> list[tuple]:
            return [([dict(zip(("item_id", "coverage", "n_tiles"), hit)) for hit in shared.value.found_in(t, coverage)],)
                    for t in texts]

        own = computed(docs.select("doc_id", "text"), "text",
                       f"hits array<struct<item_id: {kind}, coverage: double, n_tiles: int>>", run)
        own = own.select("doc_id", F.inline("hits"))
        found = own if found is None else found.unionByName(own)
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, shortest: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    for items in blocks(benchmark, shortest):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.found_in(t, coverage) for t in batch["text"].to_pylist()],
                                            pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
