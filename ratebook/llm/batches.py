"""Helpers for running NumPy code on Arrow record batches within a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"

Batches = Iterator[pa.RecordBatch]


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit.

    This bounds task memory by the longest text and lets the JVM and the Python worker reuse their buffers.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a capped batch size, for rows that contain full document texts."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Iterable[Sequence]], result_ddl: str
) -> DataFrame:
    """Replace the binary `text` column with the columns in `result_ddl`. `func` must return one row per input text."""
    result_fields = StructType.fromDDL(result_ddl)
    schema = StructType([*df.drop("text").schema, *result_fields])
    row_type = pa.struct(to_arrow_schema(result_fields))
    column_names = schema.names

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            results = pa.array(
                list(map(tuple, func(batch["text"].to_pylist()))), row_type
            )
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *results.flatten()], column_names
            )

    return map_batches(df, process_batches, schema)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: the first row and every row where any column differs from the previous."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each length: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite each connected component as a star, with an edge from every other node to its smallest node."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]
