"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Rows are leaves. Within each part of the dataset every two neighbours are hashed together, level by
level, until one digest is left; the digests of the parts are joined in the same way. Whoever knows the
root can check one row with the siblings along its way up, without reading any other row.

The tree is worked through by time-forward processing. A node's label is its level and place, and
nodes are processed in the order of their labels: each takes its children's digests from a priority
queue and sends its own to its parent. A block of ``block`` neighbouring nodes is one group, with the queue in
memory; between blocks Spark's shuffle is the external queue. The way back runs in the reverse
order and hands each node's way up on to its children. So no task holds more than one block, also
where one part has most rows, and every round leaves ``1 / block`` of the nodes.

Defined results: rows without ``key`` come first in their part, rows without ``part`` form the first part, and
repeated rows are leaves of their own. A part with one row has that row's digest. An empty table has no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.prefix import row_ranks
from .storage import written


def row_digest(*values: Column) -> Column:
    """SHA-256 over values, each as its UTF-8 length, ``:`` and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def processed(digests: Sequence[str], height: int) -> dict[tuple[int, int], list[str]]:
    """The children's digests of every inner node, by (level, place) in rising order."""
    queue = [(1, i // 2, i % 2, d) for i, d in enumerate(digests)] if height else []
    nodes: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place, _, digest = heappop(queue)
        children = [digest]
        if queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        nodes[level, place] = children
        if level < height:
            heappush(queue, (level + 1, place // 2, place % 2, joined(*children)))
    return nodes


def ways_up(digests: Sequence[str], height: int, onward: str) -> list[str]:
    """The way from each digest to the root: per level ``L`` or ``R`` with the sibling on that side, or ``-``.

    ``onward`` is the way from the top of this block.
    """
    ways = {(height, 0): onward}
    for (level, place), children in reversed(processed(digests, height).items()):
        onward = ways.pop((level, place))
        if len(children) == 1:
            ways[level - 1, 2 * place] = "-" + onward
        else:
            ways[level - 1, 2 * place] = f"R{children[1]}{onward}"
            ways[level - 1, 2 * place + 1] = f"L{children[0]}{onward}"
    return [ways[0, i] for i in range(len(digests))]


def folded(digest: str, way: str) -> str:
    """The root that follows from a leaf's digest and its way up."""
    for side, sibling in re.findall("([LR-])([0-9a-f]*)", way):
        digest = joined(sibling, digest) if side == "L" else joined(digest, sibling)
    return digest


def _height(n: int, block: int) -> int:
    """The levels that a block's tree has in a part of n nodes."""
    return (min(n, block) - 1).bit_length()


def _levels(nodes: DataFrame, block: int) -> list[DataFrame]:
    """``nodes`` (part, at, n, digest) and the tops of their blocks, round by round, until each part has one."""
    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        n, height = int(group["n"].iloc[0]), _height(int(group["n"].iloc[0]), block)
        digest = joined(*processed(group["digest"].tolist(), height)[height, 0]) if height else group["digest"].iloc[0]
        return pd.DataFrame({"part": group["part"].iloc[:1], "at": group["at"].iloc[:1] // block, "n": -(-n // block),
                             "digest": digest})

    levels = [nodes]
    left = nodes.agg(F.max("n")).first()[0] or 0
    while left > 1:
        blocks = levels[-1].select("part", "at", "n", "digest").groupBy("part", F.expr(f"at div {block}"))
        levels.append(written(blocks.applyInPandas(top, "part string, at long, n long, digest string"), "tops"))
        left = -(-left // block)
    return levels


def _handed_down(levels: list[DataFrame], tops: DataFrame, block: int) -> DataFrame:
    """The lowest of ``levels`` with the ``way`` up of every node; ``tops`` (part, at, subroot, way) starts it."""
    for nodes in reversed(levels[:-1]):
        def down(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("at")
            ways = ways_up(group["digest"].tolist(), _height(int(group["n"].iloc[0]), block), above["way"].iloc[0])
            return group.assign(way=ways, subroot=above["subroot"].iloc[0])

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", way string, subroot string"
        tops = written(nodes.groupBy("part", F.expr(f"at div {block}")).cogroup(tops.groupBy("part", "at"))
                       .applyInPandas(down, schema), "ways")
    return tops


def manifest(rows: DataFrame, part: str, key: str, block: int = 4096) -> DataFrame:
    """(key, leaf, subroot, root, proof, folded_root, verified) for every row.

    ``rows`` has the columns ``part``, ``key``, ``leaf`` (the row's recorded digest) and ``received`` (its
    digest now). ``proof`` digests the siblings on the row's way up; ``folded_root`` is what they and ``received``
    lead to, and a row is ``verified`` if that is the root. ``block`` is a power of two.
    """
    if block < 2 or block & block - 1:
        raise ValueError("block must be a power of two")
    # A mark before the value, so that null is a part of its own and sorts first.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("part"),
                         F.col(key).alias("key"), F.col("leaf").alias("digest"), "received")
    leaves = written(row_ranks(leaves, ["part"], [("key", True), ("digest", True), ("received", True)], "at", "n")
                     .withColumn("at", F.col("at") - 1), "leaves")
    levels = _levels(leaves, block)
    subroots = levels[-1].select("part", "digest")
    upper = written(row_ranks(subroots, [], [("part", True)], "at", "n").select(
        F.lit("").alias("part"), F.col("part").alias("name"), (F.col("at") - 1).alias("at"), "n", "digest"), "subroots")
    above = _levels(upper, block)
    top = above[-1].select("part", "at", F.lit("").alias("way"), F.col("digest").alias("subroot"))
    root = above[-1].select("digest").first()
    ways = _handed_down(above, top, block) if len(above) > 1 else upper.withColumn("way", F.lit(""))
    tops = ways.select(F.col("name").alias("part"), F.lit(0).cast("long").alias("at"), "way", F.col("digest").alias("subroot"))
    found = (_handed_down(levels, tops, block) if len(levels) > 1
             else leaves.join(tops.drop("at"), "part"))
    root = root[0] if root else None

    @F.pandas_udf("proof string, folded_root string")
    def checked(received: pd.Series, way: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"proof": [joined(re.sub("[LR-]", "", w)) for w in way],
                             "folded_root": [folded(d, w) for d, w in zip(received, way)]})

    return (found.withColumn("checked", checked("received", "way"))
            .select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"),
                    "checked.proof", "checked.folded_root", (F.col("checked.folded_root") == root).alias("verified")))
