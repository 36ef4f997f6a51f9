"""Helpers for applying Python functions to text in Arrow chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from ctypes import CDLL
from platform import libc_ver

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_DEFAULT_BATCH_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size if it is still Spark's default.

    Every running task holds several copies of a batch, off-heap and in the Python worker. Only
    jobs call this; operators do not modify the session config.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY).rstrip("b") == str(
        SPARK_DEFAULT_BATCH_BYTES
    ):
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col("`{}`".format(name.replace("`", "``")))


def text_of(name: str) -> Column:
    """Return the column cast to string, with nulls replaced by empty strings."""
    return coalesce(column(name).cast("string"), lit(""))


def pack_rows(docs: DataFrame, text_col: str) -> DataFrame:
    """Pack each row into a `row` struct alongside its `text`, to avoid column name collisions."""
    return docs.select(struct(*map(column, docs.columns)), column(text_col)).toDF(
        "row", "text"
    )


def unpack_rows(
    df: DataFrame, names: Sequence[str], text_col: str, new_text: Column
) -> DataFrame:
    """Unpack the named fields of `row` into columns, replacing `text_col` with `new_text`."""
    fields = [new_text if name == text_col else col("row")[name] for name in names]
    return df.select(*fields).toDF(*names)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if lambdas in `func` reuse it."""
    return transform(F.array(value), lambda x: func(x))[0]


def with_text_columns(
    df: DataFrame, text_col: str, output_ddl: str, func: Callable
) -> DataFrame:
    """Add the columns defined by `output_ddl`, replacing existing columns of the same name.

    `func` takes an Arrow array of texts, with nulls replaced by empty strings, and returns one
    array per output column.
    """
    return with_computed_columns(df, [text_of(text_col)], output_ddl, func)


def with_computed_columns(
    df: DataFrame, inputs: Sequence[Column], output_ddl: str, func: Callable
) -> DataFrame:
    """Add the columns defined by `output_ddl`, calling `func(*inputs)` once per chunk.

    The other columns stay in the JVM, where the optimizer can prune them.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def process_chunks(arrays: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        for start, end in _iter_chunk_ranges(arrays[0]):
            results = func(*[array[start:end] for array in arrays])
            typed_arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip(results, fields)
            ]
            yield pa.StructArray.from_arrays(typed_arrays, fields=fields)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from process_chunks(batch if isinstance(batch, tuple) else (batch,))
        _release_unused_memory()

    output_names = {name.lower() for name in schema.names}
    passthrough_cols = [name for name in df.columns if name.lower() not in output_names]
    temp_col = "_" * max(map(len, df.columns)) + "added"
    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for each filter on its result.
    udf_result = arrow_udf(evaluate, schema).asNondeterministic()(*inputs)
    result_df = df.select(*map(column, passthrough_cols), udf_result.alias(temp_col))
    return result_df.select(*map(column, passthrough_cols), f"{temp_col}.*")


def map_chunks(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply `func(*columns)` to each chunk of `df`; it returns one array per output column.

    The first column determines the chunk boundaries.
    """
    return map_partitions(
        df, lambda chunks: (func(*chunk.columns) for chunk in chunks), schema
    )


def map_partitions(
    df: DataFrame, func: Callable, schema: str | StructType
) -> DataFrame:
    """Apply `func` to each partition's iterator of chunks; it yields sequences of column arrays."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in _iter_chunk_ranges(batch.column(0))
        )
        for columns in func(chunks):
            yield to_record_batch(columns, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(run, schema)


def map_groups(groups: GroupedData, func: Callable, schema: str) -> DataFrame:
    """Apply `func(table)` to each group; it returns one array per output column.

    Groups are not chunked, so their size must be bounded.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        result = to_record_batch(func(group), arrow_schema)
        _release_unused_memory()
        return pa.Table.from_batches([result])

    return groups.applyInArrow(run, schema)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists, casting them to the types in `schema`."""
    typed_arrays = [
        pa.array(values).cast(field.type) for values, field in zip(columns, schema)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=schema)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets plus the end offset."""
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. The inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths).cumsum(dtype=np.int32), values
    )


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _iter_chunk_ranges(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges of about `CHUNK_BYTES` of string data each, never splitting a string."""
    if not (pa.types.is_string(values.type) or pa.types.is_large_string(values.type)):
        return iter([(0, len(values))])
    chunk_ids = to_byte_buffers(values)[1][:-1] // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return zip(bounds, bounds[1:])


def _release_unused_memory() -> None:
    """Return freed memory to the OS; Arrow and glibc retain it, and workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if libc_ver()[0] == "glibc":
        CDLL(None).malloc_trim(0)
