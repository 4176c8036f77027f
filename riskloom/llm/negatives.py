"""Hard negatives: for an anchor and a similar item of its class, items of other classes that score nearly as high.

Scores are inner products of integer vectors. A row stores its angles to a few reference directions. By the
triangle inequality for angles, those of two vectors to the same direction bound the angle between
them, and with their lengths the score. Rows lie in windows of neighbours; only where the bounds of an
anchor and a window overlap the wanted scores are the scores computed. The bounds allow for rounding.

1. *Positives:* the best ``positives`` other rows of the anchor's class. The best found so far say
   which windows can still hold a better one.
2. *Negatives:* for each positive the best ``negatives`` rows of other classes that score from ``floor``
   percent of the positive's score up to all of it.

Rows are dealt evenly over blocks by a hash, whatever their class, and so are the anchors once they are more
than one block. A task holds one block of each, and only its best rows leave it.

Defined results: rows without id or class, and rows whose vector is null or has a null or non-finite
component, take no part. Components missing at the end of a shorter vector count as 0. Of rows that
repeat an id the one with the smallest class and vector counts. Anchors without a positive or without
a fitting negative have no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

WINDOW = 256
SLACK = 1e-6
ITEM = "id long, label long, anchor boolean, vector array<long>, angles array<double>, norm double"


def _matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones are filled with 0."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((len(lists), max(sizes.max(initial=0), 1)), dtype)
    found[np.arange(found.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float,
                 longest: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each vector with any of a window's.

    The window's vectors have angles from ``low`` to ``high`` to each direction, and lengths from ``shortest`` to
    ``longest``.
    """
    near = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1, initial=0)
    far = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1, initial=np.pi)
    least, most = (np.cos(np.clip(a, 0, np.pi)) for a in (far + SLACK, near - SLACK))
    least = norms * np.where(least > 0, least * shortest, least * longest)
    most = norms * np.where(most > 0, most * longest, most * shortest)
    slack = 1 + SLACK * norms * longest
    return least - slack, most + slack


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where they fit."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if most < 2**53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _best(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest fitting scores of each row; of equal ones those of the smallest ids."""
    if scores.shape[1] > count:
        ranked = np.where(fits, scores, np.iinfo(np.int64).min)
        fits = fits & (scores >= np.partition(ranked, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _found(table: pa.Table, positives: int, negatives: int, floor: int) -> pa.Table:
    """(anchor_id, positive_id, positive_score, id, score) of the best rows in one block.

    Without ``negatives`` these are rows of the anchor's class, else rows of other classes for each positive.
    """
    ids, labels, norms = (table[c].to_numpy() for c in ("id", "label", "norm"))
    asks = table["anchor"].to_numpy()
    vectors, angles = _matrix(table["vector"], np.int64), _matrix(table["angles"], float)
    asked, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
    # Neighbours: of one class when positives are wanted, then by the nearest direction and the angle to it.
    nearest = angles[rows].argmin(axis=1) if len(rows) else rows
    rows = rows[np.lexsort((angles[rows, nearest], nearest, labels[rows] if not negatives else nearest))]
    if negatives:
        marks, goals = (_matrix(table[c], np.int64)[asked] for c in ("positive_ids", "positive_scores"))
        used = np.arange(marks.shape[1]) < table["positive_ids"].combine_chunks().value_lengths().to_numpy(False)[asked, None]
        used &= goals >= 0  # from a part of a negative score up to that score there is nothing
        low = np.where(used, goals, np.inf).min(axis=1, initial=np.inf) * (floor / 100)
        high = np.where(used, goals, -np.inf).max(axis=1, initial=-np.inf)
    else:
        marks = goals = np.zeros((len(asked), 1), np.int64)
        low, high = np.full(len(asked), -np.inf), np.full(len(asked), np.inf)
    best = [np.zeros((5, 0), np.int64)]
    for start in range(0, len(rows), WINDOW):
        window = rows[start:start + WINDOW]
        least, most = score_bounds(angles[asked], norms[asked], angles[window].min(axis=0), angles[window].max(axis=0),
                                   norms[window].min(), norms[window].max())
        some = np.flatnonzero((most >= low) & (least <= high) & (bool(negatives) | np.isin(labels[asked], labels[window])))
        if not len(some):
            continue
        mine = asked[some]
        scores = _scores(vectors[mine], vectors[window])
        same = labels[mine][:, None] == labels[window]
        for k in range(marks.shape[1]):
            goal = goals[some, k][:, None]
            fits = (~same & used[some, k][:, None] & (scores <= goal) & (100 * scores >= floor * goal) if negatives
                    else same & (ids[mine][:, None] != ids[window]))
            row, column = _best(scores, fits, ids[window], negatives or positives)
            best.append(np.stack([ids[mine[row]], marks[some[row], k], goals[some[row], k], ids[window[column]],
                                  scores[row, column]]))
        if not negatives:  # a full list's last score is the least that can still matter
            full = np.flatnonzero(np.bincount(row, minlength=len(some)) == positives)
            last = scores[row, column][np.searchsorted(row, full, "right") - 1]
            low[some[full]] = np.maximum(low[some[full]], last)
    return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "id", "score"], np.concatenate(best, axis=1))))


def _items(rows: DataFrame, is_anchor: Column, directions: int) -> DataFrame:
    """The rows that take part, with their lengths and stored angles."""
    whole = F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (rows.where(whole & F.col("id").isNotNull() & F.col("label").isNotNull())
            .withColumn("vector", F.transform("vector", lambda x: x.cast("long")))
            .groupBy("id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
            .select("id", "row.*").withColumn("anchor", is_anchor))
    rows = written(rows, "vectors")
    # Any few directions will do; those of rows lie where the rows are.
    chosen = [r[0] for r in rows.where(F.exists("vector", lambda x: x != 0))
              .orderBy(F.xxhash64("id"), "id").limit(directions).select("vector").collect()]
    width = max(map(len, chosen), default=1)
    towards = np.array([v + [0] * (width - len(v)) for v in chosen], float).reshape(-1, width)
    towards /= np.linalg.norm(towards, axis=1, keepdims=True)

    def measured(batches):
        for batch in batches:
            vectors = _matrix(pa.chunked_array([batch["vector"]]), float)
            both = max(width, vectors.shape[1])
            norms = np.linalg.norm(vectors, axis=1)
            cosines = _widened(vectors, both) @ _widened(towards, both).T / np.maximum(norms, 1e-300)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            listed = pa.ListArray.from_arrays(np.arange(len(angles) + 1, dtype=np.int32) * angles.shape[1], angles.ravel())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["anchor"], batch["vector"], listed,
                                              pa.array(norms)], ["id", "label", "anchor", "vector", "angles", "norm"])

    return written(rows.mapInArrow(measured, ITEM), "items")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, floor: int = 80,
                   directions: int = 8, block: int = 8192, anchor_block: int = 65536) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``rows`` has ``id``, ``label`` and a numeric ``vector``, of which the whole part counts; ``is_anchor`` is a
    condition on ``id``. Equal scores are ranked by ``id``.
    """
    items = _items(rows, is_anchor, directions)
    sizes = items.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, crowds = -(-sizes[0] // block) or 1, -(-sizes[1] // anchor_block) or 1
    near = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    crowd = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(crowds)).alias("crowd")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    for_all = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(crowds - 1).cast("long"))).alias("crowd")
    found = "anchor_id long, positive_id long, positive_score long, id long, score long"

    def searched(anchors: DataFrame, count: int) -> DataFrame:
        """The best rows of every block for each anchor."""
        asking = anchors.select("*", everywhere, crowd)
        asked = items.withColumn("anchor", F.lit(False)).select("*", near, for_all)
        both = asking.unionByName(asked, allowMissingColumns=True)
        return both.groupBy("block", "crowd").applyInArrow(lambda t: _found(t, positives, count, floor), found)

    def ranked(best: DataFrame, count: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = items.where("anchor")
    alike = written(ranked(searched(anchors, 0), positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")), "positives")
    best = written(searched(anchors.join(alike, "id"), negatives), "negatives")
    return ranked(best, negatives).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                          "positive_score", F.col("score").alias("negative_score"))
