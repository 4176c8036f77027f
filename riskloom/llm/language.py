"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a language. Its features are the word itself (lexicon), its first and last letters
(affixes) and its letter trigrams; transition weights learn how often a text changes language. Forward-
backward gives each word's chance of each language, over the whole text. The document's language is the
one with the largest mean chance, which is also its score.

Texts without a letter, and null texts, are ``und`` with score 0.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import collect_small
from .columns import computed

LETTERS = re.compile(r"[^\W\d_]+")
BITS = 17
SLOTS = 1 << BITS
LETTERS_USED = 20
_MIX = np.random.default_rng(3).integers(1 << 62, 1 << 63, LETTERS_USED + 3, dtype=np.uint64) | np.uint64(1)


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case.

    Text without spaces is one long run. A run of more than ``LETTERS_USED`` letters is read in pieces
    that overlap by two letters, so that each of its trigrams lies in one of them.
    """
    found = LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, found)):  # the pattern takes signs such as ½, ² and ① for letters
        found = [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]
    if max(map(len, found), default=0) <= LETTERS_USED:
        return found
    return [w[at:at + LETTERS_USED] for w in found for at in range(0, max(len(w) - 2, 1), LETTERS_USED - 2)]


def feature_table(words: list[str]) -> np.ndarray:
    """The hashed features of words from ``words_of``, one row of slots for each; slot 0 is empty."""
    size = np.array([len(w) for w in words])
    codes = np.zeros((len(words), LETTERS_USED + 2), np.uint64)
    codes[:, 1:-1] = np.array(words, f"<U{LETTERS_USED}").view(np.uint32).reshape(len(words), -1)
    rows = np.arange(len(words))
    codes[:, 0], codes[rows, size + 1] = 1, 2  # marks of the word's start and end

    def slot(*parts: np.ndarray) -> np.ndarray:
        total = sum((p * m for p, m in zip(parts, _MIX)), np.uint64(0))
        return (total * _MIX[-1] >> np.uint64(64 - BITS)).astype(np.int32)

    grams = slot(codes[:, :-2], codes[:, 1:-1], codes[:, 2:])
    grams[codes[:, 2:] == 0] = 0
    last, before = codes[rows, size], codes[rows, np.maximum(size - 1, 0)]
    whole = slot(*codes.T)
    ends = [slot(codes[:, 1], *[codes[:, 0] * 3] * 3), slot(codes[:, 1], codes[:, 2], *[codes[:, 0] * 5] * 3),
            slot(last, *[codes[:, 0] * 7] * 3), slot(before, last, *[codes[:, 0] * 11] * 3)]
    return np.column_stack([whole, *ends, grams])


class Chains:
    """Word sequences laid out by position, so that one step advances all texts together."""

    def __init__(self, sizes: np.ndarray):
        lanes = np.argsort(-sizes, kind="stable")
        longest = int(sizes.max(initial=0))
        self.active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
        self.starts = np.concatenate([[0], np.cumsum(self.active)])
        lane = np.empty(len(sizes), np.int64)
        lane[lanes] = np.arange(len(sizes))
        place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.at = self.starts[place] + np.repeat(lane, sizes)  # where each word in text order lies
        self.steps = longest

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance of each label in text order, and the expected number of each transition."""
        local = np.empty_like(scores)
        local[self.at] = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(moves)
        ahead, behind = np.empty_like(local), np.empty_like(local)
        s = self.starts
        for t in range(self.steps):
            own = local[s[t]:s[t + 1]]
            now = own * (ahead[s[t - 1]:s[t - 1] + len(own)] @ step) if t else own
            ahead[s[t]:s[t + 1]] = now / now.sum(axis=1, keepdims=True)
        moved = np.zeros_like(moves)
        for t in range(self.steps - 1, -1, -1):
            now = np.ones((self.active[t], scores.shape[1]), scores.dtype)
            if t + 1 < self.steps:
                later = local[s[t + 1]:s[t + 2]] * behind[s[t + 1]:s[t + 2]]
                back = later @ step.T
                before = ahead[s[t]:s[t] + len(later)]
                moved += step * (before.T @ (later / (before * back).sum(axis=1, keepdims=True)))
                now[:len(later)] = back / back.sum(axis=1, keepdims=True)
            behind[s[t]:s[t + 1]] = now
        both = ahead * behind
        return (both / both.sum(axis=1, keepdims=True))[self.at], moved


def fit(docs: DataFrame, per_language: int = 120, rounds: int = 20, piece: int = 100) -> dict:
    """A model learnt from ``docs`` (doc_id, text, lang).

    About ``per_language`` documents of each language are used, chosen by a hash of their ``doc_id``:
    a bounded sample, trained on the Spark driver. Their whole texts are cut into chains of ``piece``
    words.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in collect_small(known.groupBy("lang").count(), 1000)}
    if not sizes:
        return {"labels": [], "weights": np.zeros((SLOTS, 0), np.float32), "moves": np.zeros((0, 0), np.float32)}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = collect_small(known.where(draw < share[F.col("lang")]).select("lang", "text", "doc_id"),
                           4 * per_language * len(sizes) + 1000)
    labels = sorted(sizes)
    ids: dict[str, int] = {}
    words, truth, lengths = [], [], []
    for row in sorted(sample, key=lambda r: (r["lang"], r["doc_id"])):
        own = [ids.setdefault(w, len(ids)) for w in words_of(row["text"])]
        words += own
        truth += [labels.index(row["lang"])] * len(own)
        lengths += [min(piece, len(own) - at) for at in range(0, len(own), piece)]
    words, truth = np.array(words, np.int64), np.array(truth, np.int64)
    chains, table = Chains(np.array(lengths, np.int64)), feature_table(list(ids))
    k = len(labels)
    right = np.bincount(words * k + truth, minlength=len(ids) * k).reshape(-1, k)
    inside = np.ones(len(words), bool)
    inside[(np.cumsum(lengths) - lengths).astype(int)] = False
    stays = np.diag(np.bincount(truth[inside], minlength=k)).astype(np.float32)
    weights, moves = np.zeros((SLOTS, k), np.float32), np.zeros((k, k), np.float32)
    past_w, past_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):  # AdaGrad on the mean log-likelihood with a small ridge penalty
        chance, moved = chains.marginals(weights[table].sum(axis=1)[words], moves)
        expected = np.stack([np.bincount(words, chance[:, i], len(ids)) for i in range(k)], axis=1)
        wrong = ((right - expected) / len(words)).astype(np.float32)
        up = np.stack([np.bincount(table.ravel(), np.repeat(wrong[:, i], table.shape[1]), SLOTS) for i in range(k)], axis=1)
        up = up.astype(np.float32) - 1e-6 * weights
        up[0] = 0
        shift = (stays - moved) / len(words) - 1e-3 * moves
        past_w += up ** 2
        past_m += shift ** 2
        weights += 0.3 * up / np.sqrt(past_w)
        moves += 0.3 * shift / np.sqrt(past_m)
    return {"labels": labels, "weights": weights, "moves": moves}


def label(texts: list[list[str]], model: dict) -> list[tuple[str, float]]:
    """The language of each list of words, and its mean chance over them."""
    sizes = np.array([len(t) for t in texts], np.int64)
    if not model["labels"] or not sizes.sum():
        return [("und", 0.0)] * len(texts)
    ids: dict[str, int] = defaultdict(count().__next__)
    words = np.fromiter(map(ids.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    scores = np.concatenate([model["weights"][feature_table(part)].sum(axis=1)
                             for part in np.array_split(np.array(list(ids), object), len(ids) // 50_000 + 1)])
    chance, _ = Chains(sizes).marginals(scores[words], model["moves"])
    full = np.flatnonzero(sizes)
    mean = np.zeros((len(texts), len(model["labels"])))
    mean[full] = np.add.reduceat(chance, (np.cumsum(sizes) - sizes)[full], axis=0, dtype=np.float64) / sizes[full, None]
    best = mean.argmax(axis=1)
    return [(model["labels"][b], float(min(m[b], 1.0))) if n else ("und", 0.0) for b, m, n in zip(best, mean, sizes)]


def label_all(texts: Iterable[str | None], model: dict, words_at_once: int = 1_000_000) -> list[tuple[str, float]]:
    """``label`` for whole texts, as many at a time as hold about ``words_at_once`` words."""
    found, block, n = [], [], 0
    for text in texts:
        block.append(words_of(text))
        n += len(block[-1])
        if n > words_at_once:
            found += label(block, model)
            block, n = [], 0
    return found + label(block, model)


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; only ``text`` is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    return computed(docs.select("doc_id", "text"), "text", "lang_pred string, score double",
                    lambda texts: label_all(texts, shared.value))


def identified(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs`` whose text is in a language; ``und`` texts go.

    A model without labels can't tell languages apart; then every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            if shared.value["labels"]:
                kept = [lang != "und" for lang, _ in label_all(texts, shared.value)]
            else:
                kept = [bool(words_of(t)) for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
