"""Token counts by a unigram model, computed once for each shared prefix of the pre-tokens.

The distinct pre-tokens of a batch are inserted in a trie. A pre-token's best segmentation needs the best
score of each of its prefixes, and these are the trie's nodes: each node's score, and the number of pieces
that give it, are computed once however many pre-tokens pass through it. A document's count is the sum over
its pre-tokens. Sorted pre-tokens are visited depth first, so only the path to the current node is held.

Piece scores come from the order of a public vocabulary: the r-th piece has the logarithm of 1 / (r + 10),
after Zipf's law. Characters that aren't in the vocabulary count as their UTF-8 bytes. Words are separated
by single spaces, which belong to the word after them. Null and empty texts have no tokens.
"""

from __future__ import annotations

import math
from collections import Counter
from os.path import commonprefix

from pyspark.sql import DataFrame

from .columns import computed

SPACE = "▁"


def piece_scores(pieces: list[str]) -> dict[str, float]:
    """The score of each piece, from a vocabulary in the order of frequency."""
    return {piece: -math.log(rank + 10) for rank, piece in enumerate(pieces)}


def endings(scores: dict[str, float]) -> dict[str, float | None]:
    """The score of each piece, and None for every other string that a piece ends with."""
    return dict.fromkeys(piece[at:] for piece in scores for at in range(len(piece))) | scores


def count_all(words: list[str], tails: dict[str, float | None]) -> dict[str, int]:
    """The number of pieces in the best segmentation of each distinct word; ``tails`` is from ``endings``."""
    unknown = min((s for s in tails.values() if s is not None), default=0.0) - 10
    counts, before, absent = {}, "", object()
    path = [(0.0, 0)]  # the best score and its number of pieces, for each prefix of the current word
    for word in sorted(words):
        del path[len(commonprefix([before, word])) + 1:]
        for end in range(len(path), len(word) + 1):
            size = len(word[end - 1].encode())
            best, pieces = path[end - 1][0] + unknown * size, path[end - 1][1] + size
            for start in range(end - 1, -1, -1):
                score = tails.get(word[start:end], absent)
                if score is absent:
                    break  # no piece ends like this, so no longer one does
                if score is not None and path[start][0] + score > best:
                    best, pieces = path[start][0] + score, path[start][1] + 1
            path.append((best, pieces))
        counts[word], before = path[-1][1], word
    return counts


def token_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(endings(piece_scores(pieces)))

    def run(texts: list) -> list[tuple]:
        words = [Counter(t.split(" ")) if t else Counter() for t in texts]
        counts = count_all([SPACE + w for w in set().union(*words)], shared.value)
        return [(own.total(), sum(n * counts[SPACE + w] for w, n in own.items())) for own in words]

    return computed(docs.select("doc_id", "text"), "text", "n_words long, n_tokens long", run)
