"""Reports over bucketed, sorted copies of frequently joined tables.

Building a copy costs the same shuffle as the join itself. The copy is persisted in the warehouse, so later reports can
join and aggregate per bucket without a shuffle. Like a database index on the join key, it is refreshed incrementally
from the changed rows.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.amounts import sum_money, or_zero
from ratebook.functions.invoices import is_not_voided, is_pending
from ratebook.operators.keyed import union_all
from ratebook.plans.copies import BucketedCopy
from ratebook.schemas import MONEY_TOTAL
from ratebook.session import run_concurrently
from ratebook.sources.buckets import BucketSpec
from ratebook.sources.warehouse import Warehouse


def invoice_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Return each invoice's applied payments and balance, using copies bucketed by `invoice_id`.

    `buckets` is the number of files per copy and defaults to `spark.sql.shuffle.partitions`.
    """
    aggregates = {
        "payment_count": MergeableAggregate(F.count("*"), _null_safe_add),
        "first_payment_id": MergeableAggregate(F.min("payment_id"), F.least),
        "last_payment_id": MergeableAggregate(F.max("payment_id"), F.greatest),
        "applied": MergeableAggregate(
            sum_money("applied_amount"), _null_safe_add_money
        ),
    }
    tables = ColocatedTables(
        Warehouse(spark, data_dir, out_dir),
        "invoices",
        "payment_applications",
        "invoice_id",
        buckets,
    )
    return tables.parents_with(aggregates).select(
        *("invoice_id", "property_id", "status", "total"),
        or_zero("payment_count").alias("payment_count"),
        *("first_payment_id", "last_payment_id"),
        or_zero("applied").alias("applied"),
        (F.col("total") - or_zero("applied")).cast(MONEY_TOTAL).alias("balance"),
    )


def parcel_billing_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Return each parcel's billed and pending totals, using copies bucketed by `property_id`."""
    aggregates = {
        "invoice_count": MergeableAggregate(F.count("*"), _null_safe_add),
        "billed": MergeableAggregate(
            sum_money("total", is_not_voided()), _null_safe_add_money
        ),
        "pending": MergeableAggregate(
            sum_money("total", is_pending()), _null_safe_add_money
        ),
    }
    tables = ColocatedTables(
        Warehouse(spark, data_dir, out_dir),
        "properties",
        "invoices",
        "property_id",
        buckets,
    )
    return tables.parents_with(
        aggregates
        | {"last_issue_date": MergeableAggregate(F.max("issue_date"), F.greatest)}
    ).select(
        "property_id",
        "parcel",
        *(or_zero(name).alias(name) for name in aggregates),
        "last_issue_date",
    )


class MergeableAggregate(NamedTuple):
    """An `aggregate` expression and a `combine` function that merges two partial results, either possibly null."""

    aggregate: Column
    combine: Callable[[Column, Column], Column]


class ColocatedTables:
    """Copies of a parent and a child table, co-bucketed by the parent's ID and refreshed on construction."""

    def __init__(
        self,
        warehouse: Warehouse,
        parent: str,
        child: str,
        key: str,
        buckets: int | None = None,
    ):
        bucket_spec = BucketSpec(
            key,
            buckets or int(warehouse.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        self._key = key
        self._parent = BucketedCopy(warehouse, parent, bucket_spec, key_repeats=False)
        self._child = BucketedCopy(warehouse, child, bucket_spec)
        refresh_writes = run_concurrently(
            warehouse.spark, self._parent.refreshing, self._child.refreshing
        )
        if any(refresh_writes):
            warehouse.commit(*(write for writes in refresh_writes for write in writes))

    def parents_with(self, aggregates: dict[str, MergeableAggregate]) -> DataFrame:
        """Return every parent row with aggregates of its child rows, which are null if it has no children."""
        agg_struct = F.struct(
            *(agg.aggregate.alias(name) for name, agg in aggregates.items())
        )
        partials = [
            df.groupBy(self._key).agg(agg_struct).hint("merge")
            for df in self._child.bucketed()
        ]
        partials += [df.groupBy(self._key).agg(agg_struct) for df in self._child.hot()]
        partials_by_col = {
            f"_part_{i}": partial_df for i, partial_df in enumerate(partials)
        }

        def join_partials(parents: DataFrame) -> DataFrame:
            for col_name, partial_df in partials_by_col.items():
                parents = parents.join(
                    partial_df.toDF(self._key, col_name), self._key, "left"
                )
            return parents

        merged_cols = {
            name: reduce(
                agg.combine, (F.col(col_name)[name] for col_name in partials_by_col)
            )
            for name, agg in aggregates.items()
        }
        return (
            union_all(map(join_partials, self._parent.bucketed()))
            .withColumns(merged_cols)
            .drop(*partials_by_col)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _null_safe_add_money(left: Column, right: Column) -> Column:
    return _null_safe_add(left, right).cast(MONEY_TOTAL)
