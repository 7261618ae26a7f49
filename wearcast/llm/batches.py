"""Arrow transformations that process a few megabytes at a time, regardless of row size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.llm.text import columns_except

SLICE_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 400


class _PickleByValue:
    """Pickles an object's code by value; a plain broadcast would only pickle it by reference."""

    def __init__(self, content: object):
        self.content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.content),)


def broadcast_object(df: DataFrame, obj: object) -> Broadcast:
    """Broadcast a fixed-size object, such as a tokenizer, to each Python worker once."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(obj))


def arrow_schema(df: DataFrame, schema: StructType) -> pa.Schema:
    """Convert a Spark schema to the Arrow schema expected by the DataFrame's session."""
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(schema, prefers_large_types=use_large_types)


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, because Spark's Arrow operations mishandle unusual names."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``; an oversized row gets its own slice."""
    for batch in batches:
        num_slices = min(batch.num_rows, -(-batch.nbytes // max_bytes))
        if num_slices > 1:
            bounds = (
                np.linspace(0, batch.num_rows, num_slices + 1)
                .round()
                .astype(int)
                .tolist()
            )
            yield from slice_batches(
                (batch[start:end] for start, end in zip(bounds, bounds[1:])), max_bytes
            )
        elif batch.num_rows:
            yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator via Arrow, producing rows of ``schema``."""
    output_schema = StructType.fromDDL(schema)
    pa_schema = arrow_schema(df, output_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows), pa_schema.types)), schema=pa_schema
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [column.to_pylist() for column in batch.columns]
            for batch in slice_batches(batches)
        )
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in column_batches for row in zip(*batch)):
            buffer.append(row)
            buffer_bytes += ROW_OVERHEAD_BYTES
            buffer_bytes += sum(
                len(value) for value in row if isinstance(value, (str, bytes, list))
            )
            if buffer_bytes >= SLICE_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return with_positional_names(df).mapInArrow(map_partition, output_schema)


def replace_column(
    df: DataFrame,
    col_name: str,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Replace ``col_name`` with the columns that ``func`` derives from ``input_col``.

    Other columns pass through, unless ``schema`` defines a column with the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_cols = columns_except(df, col_name, *derived_schema.names)
    input_df = with_positional_names(df.select(*passthrough_cols, input_col))
    output_schema = StructType([*input_df.schema[:-1], *derived_schema])
    arrow_types = arrow_schema(df, derived_schema).types

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, source = batch.columns
            derived = [
                column.cast(dtype) for column, dtype in zip(func(source), arrow_types)
            ]
            yield pa.record_batch([*passthrough, *derived], names=output_schema.names)

    return input_df.mapInArrow(map_partition, output_schema).toDF(
        *df.select(*passthrough_cols).columns, *derived_schema.names
    )
