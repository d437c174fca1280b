"""Incremental merges whose cost scales with the micro-batch size rather than the table size."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.schemas import PARTITIONS
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import (
    Warehouse,
    repartition_for_write,
    get_affected_partitions,
)
from ratebook.sources.writes import ProgressMarker, OverwritePartitions, Replace, Write

# Session config key for the maximum average number of rows per hash bucket.
BUCKET_ROWS_SETTING = "spark.ratebook.bucketRows"
_DEFAULT_BUCKET_ROWS = 50_000

MergeFunction = Callable[[DataFrame], DataFrame]


def read_partitions(
    warehouse: Warehouse, table: str, partitions: Sequence[str]
) -> DataFrame:
    """Read the given partitions of a table."""
    (partition_col,) = PARTITIONS[table]
    return (
        warehouse.scan(table)
        .filter(F.col(partition_col).isin(partitions))
        .drop("written", partition_col)
    )


def merge_by_date(
    warehouse: Warehouse, table: str, updates_df: DataFrame, merge_fn: MergeFunction
) -> list[Write]:
    """Return writes that overwrite the affected monthly partitions with `merge_fn` applied to their existing and new rows."""
    if not warehouse.has(table):
        return [Replace(table, merge_fn(updates_df))]
    affected_partitions = get_affected_partitions(table, updates_df)
    return [
        OverwritePartitions(
            table,
            merge_fn(
                updates_df.unionByName(
                    read_partitions(warehouse, table, affected_partitions)
                )
            ),
            affected_partitions,
        )
    ]


def merge_by_key(
    warehouse: Warehouse,
    table: str,
    key_cols: Sequence[str],
    updates_df: DataFrame,
    merge_fn: MergeFunction,
) -> list[Write]:
    """Merge like `merge_by_date`, but into a table that is hash-partitioned by key into buckets of bounded size.

    A batch rewrites at most one bucket per key, regardless of table size. When the buckets exceed the size limit,
    the table is rehashed into at least twice as many, at an amortized cost of about two extra writes per row.
    """
    progress_key = f"buckets/{table}"
    max_bucket_rows = int(
        warehouse.spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS))
    )
    num_buckets = warehouse.progress.get(progress_key, 1)

    def add_bucket_column(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).cast("string")
        )

    affected_buckets = (
        get_affected_partitions(table, add_bucket_column(updates_df))
        if num_buckets > 1
        else ["0"]
    )
    existing_df = (
        warehouse.scan(table)
        if warehouse.has(table)
        else add_bucket_column(updates_df.limit(0))
    )
    is_affected = F.col("bucket").isin(affected_buckets)
    columns = updates_df.columns
    merged_df = materialize(
        merge_fn(
            updates_df.unionByName(existing_df.filter(is_affected).select(columns))
        )
    )
    if not (
        overflow_factor := (max(merged_df.count(), 1) - 1)
        // (max_bucket_rows * max(len(affected_buckets), 1))
    ):
        return [
            OverwritePartitions(
                table,
                repartition_for_write(add_bucket_column(merged_df), table),
                affected_buckets,
            )
        ]
    num_buckets <<= overflow_factor.bit_length()
    full_table_df = merged_df.unionByName(
        existing_df.filter(~is_affected).select(columns)
    )
    return [
        Replace(table, repartition_for_write(add_bucket_column(full_table_df), table)),
        ProgressMarker(progress_key, num_buckets),
    ]


def make_rank_deduplicator(
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    keep: Literal["first", "last"] = "last",
) -> MergeFunction:
    """Return a merge function that keeps the first or last rows per key, including ties.

    Spark also applies the rank limit before the shuffle, so hot keys shuffle few rows.
    """
    rank = F.rank().over(
        Window.partitionBy(*key_cols).orderBy(
            *map(F.asc if keep == "first" else F.desc, order_cols)
        )
    )
    return lambda df: df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
