"""Why a boosted-tree model scores a row as it does: exact Shapley values of its inputs.

An input outside a coalition is unknown; a tree then follows both branches, each with the share of training
rows that took it. A leaf counts for a coalition by a product over the inputs on its path: for a known
input 1 or 0 (whether the row's value leads there), for an unknown one the shares of its
branches. The Shapley weights depend on the number of known inputs alone, so the coalitions are summed by
the coefficients of a polynomial with one factor for each input, in time polynomial in a tree's depth.

Neighbouring leaves ask few questions in all, so their sums are tabled once for every combination of answers,
and a row only looks its own up. The forest is small (trees times leaves) and goes to every task; rows are
explained where they are, in Arrow batches, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import collect_small

#: Up to this many inputs on a leaf's path, or questions of a group of leaves, every combination is tabled; 8 at most.
TABLED = 8


@dataclass
class Leaf:
    """A leaf's value, and for each input on its path the interval (low, high] that leads there."""

    value: float
    inputs: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray | None = None
    table: np.ndarray | None = None

    def held(self, rows: np.ndarray) -> np.ndarray:
        """Whether each input of each row leads to this leaf."""
        own = rows[:, self.inputs]
        return ~(own <= self.low) & ((own <= self.high) | (self.high == np.inf))

    def parts(self, held: np.ndarray) -> np.ndarray:
        """Each input's Shapley value for this leaf, for rows of ``held``."""
        m = len(self.inputs)
        found = np.empty(held.shape)
        for i in range(m):
            terms = np.zeros((len(held), m))  # by the number of known inputs
            terms[:, 0] = 1
            for j in range(m):
                if j != i:
                    known = terms * held[:, j, None]
                    terms *= self.shares[j]
                    terms[:, 1:] += known[:, :-1]
            weights = [factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)]
            found[:, i] = (held[:, i] - self.shares[i]) * (terms @ weights)
        return found * self.value

    def values(self, held: np.ndarray) -> np.ndarray:
        """``parts``, looked up where they are tabled."""
        return self.parts(held) if self.table is None else self.table[held @ (1 << np.arange(held.shape[1]))]


class Group:
    """Leaves ``first`` and following, whose paths ask at most ``TABLED`` questions in all.

    A row's answers to the questions (is the input at most the cut?) are the bits of its code.
    """

    def __init__(self, first: int, leaves: list[Leaf]):
        self.first, self.leaves = first, leaves
        self.bits = {question: bit for bit, question in enumerate(sorted(set().union(*map(questions, leaves))))}
        self.parts: dict[int, np.ndarray] = {}

    def codes(self, columns: np.ndarray) -> np.ndarray:
        found = np.zeros(columns.shape[1], np.uint8)
        for (name, cut), bit in self.bits.items():
            found |= (columns[name] <= cut).view(np.uint8) << bit
        return found.astype(np.intp)

    def held(self, leaf: Leaf) -> np.ndarray:
        """``Leaf.held`` for every code."""
        codes = np.arange(2**len(self.bits))
        found = np.ones((len(codes), len(leaf.inputs)), bool)
        for i, (name, low, high) in enumerate(zip(leaf.inputs.tolist(), leaf.low, leaf.high)):
            if low > -np.inf:
                found[:, i] &= (codes >> self.bits[name, low] & 1) == 0
            if high < np.inf:
                found[:, i] &= (codes >> self.bits[name, high] & 1) == 1
        return found

    def rows_by_leaf(self, columns: np.ndarray) -> list[int]:
        rows = np.bincount(self.codes(columns), minlength=2**len(self.bits))
        return [rows[own].sum() for own in self.reached]

    @cached_property
    def reached(self) -> list[np.ndarray]:
        """For each leaf, the codes that lead to it."""
        return [self.held(leaf).all(axis=1) for leaf in self.leaves]

    def fill(self) -> None:
        """Table the leaves' Shapley values by input and code."""
        for leaf in self.leaves:
            for name, parts in zip(leaf.inputs.tolist(), leaf.values(self.held(leaf)).T):
                self.parts[name] = self.parts.get(name, 0.0) + parts


def questions(leaf: Leaf) -> set[tuple[int, float]]:
    """The (input, cut) pairs that decide whether a row reaches the leaf."""
    return {(int(i), float(cut)) for cuts in (leaf.low, leaf.high) for i, cut in zip(leaf.inputs, cuts) if np.isfinite(cut)}


def grouped(leaves: list[Leaf]) -> tuple[list[Group], list[int]]:
    """The leaves in groups of neighbours, and the places of those that ask too many questions on their own."""
    groups, alone, start, asked = [], [], 0, set()
    for i, leaf in enumerate(leaves):
        own = questions(leaf)
        if len(asked | own) > TABLED:
            if start < i:
                groups.append(Group(start, leaves[start:i]))
            start, asked = i, set()
        if len(own) > TABLED:
            alone.append(i)
            start = i + 1
        else:
            asked |= own
    if start < len(leaves):
        groups.append(Group(start, leaves[start:]))
    return groups, alone


def read_tree(text: str, weight: float) -> tuple[list[Leaf], list[list[tuple]]]:
    """The leaves of a tree from its printed form, and each one's steps (input, parent, child).

    Parent and child are ranges of leaves: those that lie below them.
    """
    lines = iter(line.strip() for line in text.splitlines()[1:])
    leaves: list[Leaf] = []
    steps: list[list[tuple]] = []

    def walk(bounds: dict[int, tuple[float, float]]) -> None:
        line = next(lines)
        if line.startswith("Predict"):
            low, high = np.array([*bounds.values()], float).reshape(-1, 2).T
            leaves.append(Leaf(weight * float(line.split(":")[1]), np.array([*bounds], int), low, high))
            steps.append([])
            return
        name, at = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        name, at, start = int(name), float(at), len(leaves)
        low, high = bounds.get(name, (-np.inf, np.inf))
        walk(bounds | {name: (low, min(high, at))})
        middle = len(leaves)
        next(lines)  # "Else" repeats the condition
        walk(bounds | {name: (max(low, at), high)})
        for side in ((start, middle), (middle, len(leaves))):
            for i in range(*side):
                steps[i].append((name, (start, len(leaves)), side))

    walk({})
    return leaves, steps


class Forest:
    """A fitted boosted-tree model whose branches know their share of the training rows."""

    def __init__(self, model, train: DataFrame, scale: float = 1.0):
        """``model`` is the last stage of the pipeline that gave ``train`` its ``features``."""
        trees = [read_tree(t.toDebugString, scale * w) for t, w in zip(model.trees, model.treeWeights)]
        self.leaves = [leaf for leaves, _ in trees for leaf in leaves]
        self.groups, self.alone = grouped(self.leaves)
        counts = self._rows_by_leaf(train)
        self.base, first = 0.0, 0
        for leaves, steps in trees:
            before = np.concatenate([[0], np.cumsum(counts[first:first + len(leaves)])])
            first += len(leaves)
            for leaf, own in zip(leaves, steps):
                shares = dict.fromkeys(leaf.inputs.tolist(), 1.0)
                for name, parent, child in own:
                    rows = before[parent[1]] - before[parent[0]]
                    shares[name] *= (before[child[1]] - before[child[0]]) / rows if rows else 0.5
                leaf.shares = np.array([*shares.values()])
                m = len(shares)
                if 0 < m <= TABLED:
                    leaf.table = leaf.parts((np.arange(2**m)[:, None] >> np.arange(m) & 1).astype(bool))
                self.base += leaf.value * float(np.prod(leaf.shares))
        for group in self.groups:
            group.fill()

    def _rows_by_leaf(self, train: DataFrame) -> np.ndarray:
        leaves, groups, alone = self.leaves, self.groups, self.alone

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros(len(leaves), np.int64)
            for batch in batches:
                rows = np.array(batch["x"].tolist(), float)
                columns = np.ascontiguousarray(rows.T)
                for group in groups if len(rows) else []:
                    found[group.first:group.first + len(group.leaves)] += group.rows_by_leaf(columns)
                for i in alone:
                    found[i] += np.count_nonzero(leaves[i].held(rows).all(axis=1))
            yield pd.DataFrame({"leaf": np.arange(len(leaves)), "n": found})

        counted = (train.select(vector_to_array("features").alias("x")).mapInPandas(count, "leaf int, n long")
                   .groupBy("leaf").agg(F.sum("n").alias("n")))
        found = np.zeros(len(leaves))
        for row in collect_small(counted, len(leaves)):
            found[row["leaf"]] = row["n"]
        return found

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """The Shapley value of every input for every row; with ``base`` they add up to the score."""
        columns = np.ascontiguousarray(rows.T)
        found = np.zeros(columns.shape)
        for group in self.groups:
            codes = group.codes(columns)
            for name, parts in group.parts.items():
                found[name] += parts.take(codes)
        for i in self.alone:
            leaf = self.leaves[i]
            found[leaf.inputs] += leaf.values(leaf.held(rows)).T
        return found.T


def explained(model: PipelineModel, train: DataFrame, rows: DataFrame, names: Sequence[str], key: str,
              probability_col: str = "pd", also: Sequence[str] = ()) -> DataFrame:
    """(key, feature, contribution, base_value, pd) for every row of ``rows`` and input.

    ``model`` is a fitted pipeline that ends in a boosted-tree classifier; contributions are to its log-odds.
    ``names`` has the input of each model feature; those of one input are summed.
    Inputs in ``also`` have no model feature and contribute 0.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return PipelineModel(model.stages[:-1]).transform(df)

    # The classifier's probability is 1 / (1 + exp(-2 * margin)).
    forest = Forest(model.stages[-1], prepared(train), scale=2.0)
    shared = rows.sparkSession.sparkContext.broadcast(forest)
    inputs = list(dict.fromkeys([*names, *also]))
    joined = np.array([[n == i for i in inputs] for n in names], float)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = shared.value.contributions(np.array(batch["x"].tolist(), float)) @ joined
                yield batch.drop(columns="x").assign(contributions=list(found))

    scored = model.stages[-1].transform(prepared(rows)).select(
        key, vector_to_array("probability")[1].alias(probability_col), vector_to_array("features").alias("x"))
    kind = rows.schema[key].dataType.simpleString()
    each = scored.mapInPandas(explain, f"`{key}` {kind}, `{probability_col}` double, contributions array<double>")
    pairs = F.explode(F.arrays_zip(F.array(*map(F.lit, inputs)).alias("feature"), F.col("contributions").alias("value")))
    return each.withColumn("pair", pairs).select(
        key, F.col("pair.feature").alias("feature"), F.col("pair.value").alias("contribution"),
        F.lit(forest.base).alias("base_value"), probability_col)
