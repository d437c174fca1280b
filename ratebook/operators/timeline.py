"""Skew-aware running aggregates that avoid sending all rows of a hot key to one task.

A window over `partitionBy(key)` sorts each key in a single task, and one bulk meter or one busy
account can make up a third of a table. `Timeline` detects such keys from a small sample. If there are
none it uses an ordinary window. Otherwise it

1. picks cut points that range-partition each hot key's rows into slices of similar size;
2. runs the window per key and slice;
3. aggregates each slice of a hot key to one row, computes a prefix aggregate over those rows, and
   combines each slice's results with the carry-in from the preceding slices.

The table is still shuffled only once. Sampling affects only the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ratebook.operators.skew import hot_key_rows, estimate_rows_if_skewed, sample_rows
from ratebook.sources.scratch import materialize

# Maximum number of cut points; beyond it, slices grow instead. Bounds all data collected or broadcast here.
MAX_CUTS = 20_000

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Running:
    """A running aggregate over a `Timeline`. Nulls are ignored; the result is null until the first non-null value."""

    value: Column
    accumulate: Callable[[Column], Column]
    reduce_slice: Callable[[Column, Column], Column]
    carry_in: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> "Running":
        """Return the same aggregate over the preceding rows only, excluding the current row."""
        return replace(self, last_row=-1)


def running_sum(value: Column) -> Running:
    """Return the running sum of `value`."""
    return Running(
        value,
        accumulate=F.sum,
        reduce_slice=lambda values, _: F.sum(values),
        carry_in=lambda slice_sum, carry: F.coalesce(
            slice_sum + carry, slice_sum, carry
        ),
    )


def running_count(condition: Column | None = None) -> Running:
    """Return the running row count, counting only rows that match `condition` if given."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_min(value: Column) -> Running:
    """Return the running minimum of `value`."""
    return Running(
        value,
        accumulate=F.min,
        reduce_slice=lambda values, _: F.min(values),
        carry_in=F.least,
    )


def running_max(value: Column) -> Running:
    """Return the running maximum of `value`."""
    return Running(
        value,
        accumulate=F.max,
        reduce_slice=lambda values, _: F.max(values),
        carry_in=F.greatest,
    )


def running_last(value: Column) -> Running:
    """Return the latest non-null value (forward fill). Over a union of two tables this is an as-of join."""
    return Running(
        value,
        accumulate=lambda values: F.last(values, ignorenulls=True),
        reduce_slice=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        carry_in=F.coalesce,
    )


class Timeline:
    """A skew-aware window over `rows`, partitioned by `key` and sorted by `order` ascending.

    `order` must be unique within each key. If `rows` is expensive to compute, pass a cheaper DataFrame
    as `sized_like`, with the key columns and a similar row count per key. Hot keys are then detected
    from that DataFrame, and `rows` is computed only once.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ):
        self._key, self._order = list(key), list(order)
        self._cuts: list[Row] = []
        if size := estimate_rows_if_skewed(
            rows if sized_like is None else sized_like, key
        ):
            rows = rows if sized_like is None else materialize(rows)
            self._cuts = self._choose_cuts(rows, size)
        self._rows = self._with_slices(rows) if self._cuts else rows
        self._partition = [*key, "_slice"] if self._cuts else self._key

    def add(self, **aggregates: Running) -> "Timeline":
        """Add running aggregate columns. Later calls can reference them without reshuffling the table."""
        window = Window.partitionBy(*self._partition).orderBy(*self._order)
        windowed_df = self._rows.withColumns(
            {
                name: agg.accumulate(agg.value).over(
                    window.rowsBetween(Window.unboundedPreceding, agg.last_row)
                )
                for name, agg in aggregates.items()
            }
        )
        self._rows = (
            self._with_carries(windowed_df, aggregates) if self._cuts else windowed_df
        )
        return self

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop("_slice")

    def _choose_cuts(self, rows: DataFrame, size: int) -> list[Row]:
        """Return sorted cut points about one slice apart within each hot key, as `key_hash` and a JSON `position`."""
        sort_columns = [*self._key, *self._order]
        rows_per_slice = max(hot_key_rows(rows.sparkSession), 2 * size // MAX_CUTS)
        sample_df, samples_per_slice = sample_rows(
            rows.select(*sort_columns), rows_per_slice
        )
        return (
            sample_df.withColumn(
                "_number",
                F.row_number().over(
                    Window.partitionBy(*self._key).orderBy(*self._order)
                ),
            )
            .filter(F.col("_number") % samples_per_slice == 0)
            .orderBy(*sort_columns)
            .select(
                F.xxhash64(*self._key).alias("key_hash"),
                F.to_json(F.struct(*sort_columns), _LOSSLESS_JSON_OPTIONS).alias(
                    "position"
                ),
            )
            .take(MAX_CUTS)
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`: the number of cut points preceding the row for hot keys, and 0 for other keys.

        Uses a binary search with one projection per tree level, which stays within generated code.
        """
        sort_columns = [*self._key, *self._order]
        level_schema = ArrayType(rows.select(*sort_columns).schema)
        rows = rows.withColumns(
            {
                "_position": F.when(self._is_hot(), F.struct(*sort_columns)),
                "_slice": F.lit(0),
            }
        )
        for height in reversed(range(len(self._cuts).bit_length())):
            level_json = ",".join(
                cut.position for cut in self._cuts[2**height - 1 :: 2 ** (height + 1)]
            )
            cut = F.get(
                F.from_json(
                    F.lit(f"[{level_json}]"), level_schema, _LOSSLESS_JSON_OPTIONS
                ),
                "_slice",
            )
            rows = rows.withColumn(
                "_slice",
                F.col("_slice") * 2 + F.when(cut < F.col("_position"), 1).otherwise(0),
            )
        return rows.drop("_position")

    def _with_carries(
        self, windowed_df: DataFrame, aggregates: dict[str, Running]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        slice_id = F.struct(*self._partition)
        preceding_slices = (
            Window.partitionBy(*self._key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = (
            agg.accumulate(F.col(name)).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        )
        # Each hot key has one more slice than cut points, so this is at most 2 * MAX_CUTS rows.
        carry_df = (
            self._rows.filter(self._is_hot())
            .groupBy(*self._partition)
            .agg(
                *(
                    agg.reduce_slice(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(slice_id.alias("_into"), F.struct(*carry_columns).alias("_carried"))
        )
        combined_columns = {
            name: agg.carry_in(F.col(name), F.col("_carried")[name]).cast(
                windowed_df.schema[name].dataType
            )
            for name, agg in aggregates.items()
        }
        joined_df = windowed_df.join(
            F.broadcast(carry_df), slice_id == F.col("_into"), "left"
        )
        return joined_df.withColumns(combined_columns).drop("_into", "_carried")

    def _is_hot(self) -> Column:
        return F.xxhash64(*self._key).isin({cut.key_hash for cut in self._cuts})
