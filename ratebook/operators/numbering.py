"""Consecutive row numbers and surrogate ids, assigned without a single-partition shuffle."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.session import run_concurrently
from ratebook.sources.ids import TakenIds
from ratebook.sources.scratch import materialize

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, output_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number all rows from 1, sorted by `order_by`. The result is materialized, so the numbers are stable.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute each partition's offset.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    return indexed_df.withColumn(
        output_column,
        _partition_offset(indexed_df) + F.col("_place") % 2**_ROW_BITS + 1,
    ).drop("_place")


def _partition_offset(indexed_df: DataFrame) -> Column:
    """Return the total row count of the partitions preceding each row's partition."""
    if len(indexed_df.inputFiles()) <= 1:
        return F.lit(0)
    partition_id = F.shiftright("_place", _ROW_BITS)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    return F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]


def with_new_ids(
    df: DataFrame,
    id_column: str,
    taken_ids: TakenIds,
    order_by: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids in `order_by` order, starting after the highest id in use, and materialize the rows.

    If `where` is given, only matching rows get a new id; the others keep their existing id, if any.
    """
    numbered_df, max_id = run_concurrently(
        df.sparkSession,
        lambda: with_row_numbers(
            df, "_number", order_by if where is None else [~where, *order_by]
        ),
        taken_ids.highest,
    )
    new_id = F.col("_number") + max_id
    if where is not None:
        new_id = F.when(where, new_id).otherwise(
            F.col(id_column) if id_column in df.columns else None
        )
    return numbered_df.withColumn(id_column, new_id).drop("_number")
