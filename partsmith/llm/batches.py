"""Add columns that a Python function computes, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows that are Python objects at the same time; keeps a worker's memory bounded by a few long texts.
ROWS_AT_ONCE = 256


def as_python(column: pa.Array) -> list:
    """The column's values; lists of whole numbers take a way that is several times faster."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)) or column.flatten().null_count:
        return column.to_pylist()
    values, sizes = column.flatten().to_numpy().tolist(), column.value_lengths().to_pylist()
    ends = accumulate(size or 0 for size in sizes)
    return [None if size is None else values[end - size : end] for size, end in zip(sizes, ends)]


def add_columns(df: DataFrame, reads: list[str], adds: str, make: Callable[[], Callable[..., tuple]], rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``df`` with the columns of the schema ``adds``, computed from the columns ``reads``.

    ``make`` is called once in each task and returns the function that does the
    work: it takes one list for each column read and returns one list or Arrow array
    for each column added.  Other columns pass through as they are; a column that has
    the name of an added one is replaced.
    """
    added = StructType.fromDDL(adds)
    kept = [i for i, name in enumerate(df.columns) if name not in added.names]
    read = [df.columns.index(name) for name in reads]
    names = [*(df.columns[i] for i in kept), *added.names]
    schema = StructType([*(df.schema[i] for i in kept), *added])
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                rows = batch.slice(start, rows_at_once)
                out = work(*(as_python(rows.column(i)) for i in read))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(out, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), *arrays], names=names)

    return df.mapInArrow(run, schema)
