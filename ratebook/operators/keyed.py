"""Building blocks for keyed tables: validation, deduplication, lookup joins and upserts."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.text import first_matching_label
from ratebook.operators.skew import has_hot_key
from ratebook.schemas import STAGED_KINDS, TEXT_WIDTHS, month_of
from ratebook.sources.scratch import materialize

# The order in which staged rows are applied. Null dates sort first.
LOAD_ORDER = ("op_date", "row_id")

# Audit columns: when a row was staged, by whom and from which client.
SESSION_COLUMNS = ("loaded_at", "loaded_by", "client_ip")


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def select_staged_kind(staged_rows: DataFrame, kind: str) -> DataFrame:
    """Return the staged rows of one kind, with the common and kind-specific columns."""
    kind_columns = (
        column
        for columns in STAGED_KINDS[kind]
        for column in columns
        if column not in LOAD_ORDER
    )
    return staged_rows.filter(F.col("row_kind") == kind).select(
        *LOAD_ORDER, *SESSION_COLUMNS, *kind_columns
    )


def only(df: DataFrame, id_column: str, id_value: int | None) -> DataFrame:
    """Filter to the rows with the given id, or return all rows if `id_value` is None."""
    return df if id_value is None else df.filter(F.col(id_column) == id_value)


def validate_rows(df: DataFrame, **rejection_rules: Column) -> ValidationResult:
    """Split rows into accepted and rejected, using the name of the first matching rejection rule as the `reason`."""
    reason = first_matching_label(rejection_rules)
    return ValidationResult(
        df.filter(reason.isNull()),
        df.withColumn("reason", reason).filter("reason IS NOT NULL"),
    )


def any_null(*columns: str) -> Column:
    """Return true if any of the columns is null."""
    return reduce(operator.or_, map(F.isnull, columns))


def any_exceeds_max_length(*columns: str) -> Column:
    """Return true if any of the text columns exceeds the maximum length of its target column."""
    return reduce(
        operator.or_, (F.length(column) > TEXT_WIDTHS[column] for column in columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*key).agg(latest.alias("_last")).select(*key, "_last.*")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join only if each side reads directly from its own
    shuffle, which is not the case when `lookup` was just grouped by the join key. Null-safe keys are hashed
    differently from grouping keys, so both sides always get their own shuffle and a hot key is split across tasks.
    """
    key_aliases = {column: f"_lookup_{column}" for column in on}
    join_condition = F.expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def anti_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `lookup`. Either side may contain any number of duplicate keys."""
    return lookup_join(df, lookup.select(*on).distinct(), on, "left_anti")


def skew_safe_left_join(
    parents: DataFrame, children: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join parents to children, where a single parent may have very many children.

    AQE cannot split skewed partitions on the right side of a left join, so this unions an inner join,
    which it can split, with the parents that have no children.
    """
    return union_all(
        [lookup_join(children, parents, on, "inner"), anti_join(parents, children, on)]
    )


def with_exists_flag(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `lookup`."""
    keys = lookup.select(*on).distinct().withColumn(flag_column, F.lit(True))
    return lookup_join(df, keys, on).withColumn(flag_column, F.isnotnull(flag_column))


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], sized_like: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row.

    A window needs only one shuffle but processes each key in a single task. If `sized_like`, a cheaper
    DataFrame with similar row counts per key, has a hot key, the aggregates are computed separately and joined back.
    """
    if not has_hot_key(sized_like, key):
        return df.withColumns(
            {
                name: agg_expr.over(Window.partitionBy(*key))
                for name, agg_expr in aggregates.items()
            }
        )
    df = materialize(df)
    return lookup_join(
        df,
        df.groupBy(*key).agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        ),
        key,
    )


def filter_to_batch_date_range(
    stored: DataFrame, column: str, batch: DataFrame, batch_time: Column
) -> DataFrame:
    """Return the stored rows whose timestamp falls within the batch's date range.

    Other rows are filtered out at scan time, so checking a daily batch does not shuffle years of history.
    If `stored` includes its `month` partition column, partition pruning also skips the files of other months.
    """
    date_range = batch.select(batch_time.cast("date").alias("day")).selectExpr(
        "min(day) AS first", "max(day) AS last"
    )

    def get_bound(sql_expr: str) -> Column:
        return date_range.selectExpr(sql_expr).scalar()

    if "month" in stored.columns:
        stored = stored.filter(
            F.col("month").between(
                get_bound(month_of("first")), get_bound(month_of("last"))
            )
        )
    start, end_exclusive = (
        get_bound(f"CAST({day} AS timestamp_ntz)")
        for day in ("first", "date_add(last, 1)")
    )
    return stored.filter((F.col(column) >= start) & (F.col(column) < end_exclusive))


def upsert(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert `changes` into `stored` by key. Changed rows take `outcome` from `changes`; all others get 'kept'."""
    unchanged = stored.join(changes, key, "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return unchanged.unionByName(changes.select(*stored.columns, "outcome"))
