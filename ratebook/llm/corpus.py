"""Shared helpers for reading, keying, sampling and filtering corpus documents.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Operators select the columns they need
before adding new ones, so extra columns cannot cause name collisions. Null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.sources.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000

_RANDOM_BITS = 53


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, the format that tasks receive."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> Column:
    """Build the join key `key` from the id and text hash, so that it works even for null or non-unique ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("hash"),
    ).alias("key")


def is_held_out() -> Column:
    """Check whether the document is in the 25% holdout set, which is excluded from training and used for testing."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _RANDOM_BITS) / float(
        2**_RANDOM_BITS
    )


def sample_at_most(
    rows: DataFrame, id_column: str, max_rows: int, total: int | None = None
) -> DataFrame:
    """Deterministically sample at most `max_rows` of the `total` rows by id hash, prefiltering before the sort."""
    total = rows.count() if total is None else total
    sample_key = deterministic_uniform(id_column)
    return (
        rows.filter(sample_key * total < 2 * max_rows + 20)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def with_join_hint(keys_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small, otherwise a sort-merge join.

    Triggers a count, so `keys_df` should be a narrow, materialized table.
    """
    return keys_df.hint(
        "broadcast" if keys_df.count() <= MAX_BROADCAST_KEYS else "merge"
    )


def filter_kept_documents(
    docs: DataFrame, findings: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the documents that `findings` marks as kept, with all their columns.

    `findings` must have a `key` and a `kept` flag for each row of `docs`. Only rejected or duplicate keys are joined
    back. Up to `max_broadcast_keys` of them are broadcast, which avoids shuffling text; above that, each text is
    shuffled once. Rows that share a kept key are deduplicated.
    """
    key_stats = findings.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1").drop("rows"))
    num_affected_keys, num_duplicate_keys = affected_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    affected_keys = affected_keys.hint(
        "broadcast" if num_affected_keys <= max_broadcast_keys else "merge"
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    unaffected_docs = keyed_docs.join(affected_keys, "key", "left_anti").select("row.*")
    if not num_duplicate_keys:
        return unaffected_docs
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    duplicate_docs = keyed_docs.join(affected_keys.filter("kept"), "key", "left_semi")
    return unaffected_docs.union(
        duplicate_docs.withColumn("copy", row_num).filter("copy = 1").select("row.*")
    )
