"""Arrow record batches for ``mapInArrow`` functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def batch_writer(ddl: str) -> Callable[[list[tuple]], pa.RecordBatch]:
    """A function that turns rows into a batch with the columns of ``ddl``."""
    schema = to_arrow_schema(T.StructType.fromDDL(ddl))

    def write(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return write


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches in order, as plain Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_chunks(rows: Iterable[tuple], write: Callable[[list[tuple]], pa.RecordBatch],
              size: int = 4_000) -> Iterator[pa.RecordBatch]:
    """Batches of up to ``size`` rows."""
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield write(chunk)
            chunk = []
    if chunk:
        yield write(chunk)
