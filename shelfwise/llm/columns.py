"""Columns computed from a text column by functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows whose intermediate values a task holds at a time; Spark's own batches have ten thousand.
SLICE_ROWS = 1_000
#: Bytes of the source column in such a slice, unless a single value is longer. What is derived from a text takes many times its size.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in order, cut in halves until each part keeps to both limits; the last column is the source."""
    if batch.num_rows > 1 and (batch.num_rows > SLICE_ROWS or batch.column(batch.num_columns - 1).nbytes > SLICE_BYTES):
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half))
        yield from slices(batch.slice(half))
    elif batch.num_rows:
        yield batch


def add_columns(df: DataFrame, source: str, fields: Sequence[T.StructField],
                compute: Callable[[pa.Array], Sequence[pa.Array]], keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``fields`` that ``compute`` derives from the ``source`` column, batch by batch.

    Columns of ``df`` that bear a new column's name are replaced. ``keep`` names the columns of
    ``df`` to return, so that texts no longer needed do not travel back.
    """
    names = [f.name for f in fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                made = compute(batch.column(batch.num_columns - 1))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*kept, *names])

    schema = T.StructType([*(df.schema[c] for c in kept), *fields])
    return df.select(*kept, df[source].alias("_source")).mapInArrow(run, schema)
