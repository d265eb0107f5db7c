"""Moving text columns between Spark and NumPy in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Text bytes that one call of a slice function gets; one longer text makes a slice of its own.
SLICE_BYTES = 2_000_000


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``SLICE_BYTES`` at most."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(df: DataFrame, column: str, schema: str,
              function: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``function`` to slices of ``df``; it returns a dict of equally long columns.

    The function runs on the executors, one slice at a time, so memory does not grow with the
    partition.
    """
    struct = StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                found = function(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[f.name], type=f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, struct)


def rewrite_texts(df: DataFrame, column: str,
                  function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``function`` to slices of ``df``; it returns rows with the same columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(function, text_slices(batch, column))

    return df.mapInArrow(run, df.schema)


def with_column(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    """``batch`` with other values in column ``name``."""
    at = batch.schema.get_field_index(name)
    arrays = batch.columns
    arrays[at] = pa.array(values, type=batch.schema.field(at).type)
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), 0)
