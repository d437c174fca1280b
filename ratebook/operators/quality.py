"""Data quality checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.amounts import or_zero
from ratebook.operators.keyed import union_all


class UniqueKey(NamedTuple):
    """A uniqueness constraint on `columns`. Nulls compare as equal."""

    name: str
    rows: DataFrame
    columns: Sequence[str]


class ForeignKey(NamedTuple):
    """Every non-null value of the child's `column` must exist in `parent_keys`, a single-column DataFrame."""

    name: str
    child: DataFrame
    column: str
    parent_keys: DataFrame


class DomainRule(NamedTuple):
    """A check constraint: `condition` must hold wherever `column` is not null."""

    name: str
    rows: DataFrame
    column: str
    condition: Column


def count_missing_values(
    staged: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the row count, null count and first violating row id per row kind and required column, in one scan."""
    counts = []
    for kind, columns in required_columns.items():
        matches_kind = F.col("row_kind") == kind
        for column in columns:
            is_violation = matches_kind & F.isnull(column)
            counts.append(
                F.struct(
                    F.lit(kind).alias("row_kind"),
                    F.lit(column).alias("column_name"),
                    F.count_if(matches_kind).alias("rows_checked"),
                    F.count_if(is_violation).alias("violations"),
                    F.min(F.when(is_violation, F.col("row_id"))).alias("first_row_id"),
                )
            )
    return staged.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def find_overlong_text(staged: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return each staged value that exceeds its column's maximum length, measured in code points."""
    any_overlong = " OR ".join(
        f"length({column}) > {max_length}" for column, max_length in max_lengths.items()
    )
    stack_args = ", ".join(
        f"'{column}', {max_length}, length({column}), {column}"
        for column, max_length in max_lengths.items()
    )
    return (
        staged.filter(any_overlong)
        .select(
            "*",
            F.expr(
                f"stack({len(max_lengths)}, {stack_args}) AS (column_name, max_length, actual_length, text_value)"
            ),
        )
        .filter("actual_length > max_length")
        .select(
            "row_id",
            "column_name",
            "row_kind",
            "max_length",
            "actual_length",
            "text_value",
        )
    )


def find_duplicate_keys(keys: Sequence[UniqueKey]) -> DataFrame:
    """Return each duplicated key value as text, with its number of occurrences."""

    def find_duplicates(key: UniqueKey) -> DataFrame:
        key_parts = (
            F.coalesce(F.col(column).cast("string"), F.lit("(null)"))
            for column in key.columns
        )
        duplicates = (
            key.rows.groupBy(*key.columns)
            .agg(F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        return duplicates.select(
            F.lit(key.name).alias("rule_name"),
            F.concat_ws("|", *key_parts).alias("key_text"),
            "copies",
        )

    return union_all(map(find_duplicates, keys))


def count_rows_by_missing_key(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count child `rows` per foreign key and `missing_key`. Rows with a matching parent are counted under null.

    Child rows are pre-aggregated by key before the join, and all foreign keys that reference
    the same parent share a single join.
    """
    children_by_parent: dict[DataFrame, list[DataFrame]] = {}
    for fk in foreign_keys:
        child_keys = fk.child.select(
            F.lit(fk.name).alias("relation_name"), F.col(fk.column).alias("key")
        )
        children_by_parent.setdefault(fk.parent_keys, []).append(child_keys.dropna())
    return union_all(
        union_all(children)
        .groupBy("relation_name", "key")
        .count()
        .join(parent.toDF("parent_key").distinct(), F.expr("key = parent_key"), "left")
        .groupBy(
            "relation_name",
            F.when(F.isnull("parent_key"), F.col("key").cast("string")).alias(
                "missing_key"
            ),
        )
        .agg(F.sum("count").alias("rows"))
        for parent, children in children_by_parent.items()
    )


def summarize_foreign_keys(
    foreign_keys: Sequence[ForeignKey], key_counts: DataFrame
) -> DataFrame:
    """Count rows checked, orphan rows and missing keys per foreign key, from `count_rows_by_missing_key` output."""
    relation_names = key_counts.sparkSession.tvf.explode(
        F.lit([fk.name for fk in foreign_keys])
    ).toDF("relation_name")
    return (
        union_all([key_counts, relation_names])
        .groupBy("relation_name")
        .agg(
            or_zero(F.sum("rows")).alias("rows_checked"),
            or_zero(F.sum(F.when(F.isnotnull("missing_key"), F.col("rows")))).alias(
                "orphan_rows"
            ),
            F.count("missing_key").alias("missing_keys"),
        )
    )


def find_orphan_rows(
    foreign_keys: Sequence[ForeignKey], key_counts: DataFrame
) -> DataFrame:
    """Return the orphan rows as JSON. Joins against the missing keys rather than the full parent table."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        missing_keys = key_counts.filter(F.col("relation_name") == fk.name).select(
            "missing_key"
        )
        key = F.col(fk.column).cast("string")
        return fk.child.join(
            missing_keys, key == F.col("missing_key"), "left_semi"
        ).select(
            F.lit(fk.name).alias("relation_name"),
            key.alias("missing_key"),
            _row_to_json().alias("row_json"),
        )

    return union_all(map(find_orphans, foreign_keys))


def summarize_domain_violations(rules: Sequence[DomainRule]) -> DataFrame:
    """Count rows checked and violations per rule."""
    return union_all(
        rule.rows.dropna(subset=rule.column).agg(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(~rule.condition).alias("violations"),
        )
        for rule in rules
    )


def domain_violations(rules: Sequence[DomainRule]) -> DataFrame:
    """Return the rows that violate each rule, as JSON."""
    return union_all(
        rule.rows.filter(~rule.condition).select(
            F.lit(rule.name).alias("rule_name"), _row_to_json().alias("row_json")
        )
        for rule in rules
    )


def _row_to_json() -> Column:
    return F.to_json(F.struct("*"))
