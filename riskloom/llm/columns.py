"""Compute columns from a table's texts in Python while all other columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def computed(rows: DataFrame, source: str, new: str, compute: Callable[[list], Sequence[tuple]]) -> DataFrame:
    """``rows`` with the columns ``new`` (a DDL string) in place of ``source``.

    ``compute`` takes the values of ``source`` and returns one tuple for each. The other columns stay
    in Arrow, so that nulls beside large integers don't turn them into floats.
    """
    kept = [f for f in rows.schema.fields if f.name != source]
    added = StructType.fromDDL(new).fields
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*compute(batch[source].to_pylist()))) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch[f.name] for f in kept] + [pa.array(c, t) for c, t in zip(found, types)],
                [f.name for f in [*kept, *added]])

    return rows.mapInArrow(run, StructType([*kept, *added]))
