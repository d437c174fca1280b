"""Bucketed table copies that are refreshed incrementally, without reshuffling historical data.

Daily jobs append rows and rewrite open ones, so a copy has two generations with the same bucketing: the base, a full
snapshot of the table, and the recent generation, which holds rows committed since that snapshot plus all open rows.
Readers combine the closed rows of the base with the recent rows, bucket by bucket.
"""

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.skew import has_hot_key, hot_key_rows
from ratebook.schemas import OPEN, PARTITIONS
from ratebook.sources.buckets import BucketSpec
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse, drop_partition_columns
from ratebook.sources.writes import ProgressMarker, Replace, Write

# Rebuild the base once the closed rows added since its snapshot exceed this fraction of its row count.
_MAX_RECENT_SHARE = 0.25
_HOT_SUFFIX = "_hot"


class BucketedCopy:
    """A bucketed copy of `table`, stored under `by_<key>/` in the warehouse.

    Each bucket is read by a single task, so if `key_repeats` is true, hot keys are stored separately to avoid skew.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        buckets: BucketSpec,
        key_repeats: bool = True,
    ):
        self._warehouse = warehouse
        self._table = table
        self._buckets = buckets
        self._key_repeats = key_repeats
        self._base = _bucketed_copy_name(table, buckets.key)
        self._recent = f"{self._base}_recent"

    def bucketed(self) -> list[DataFrame]:
        """Return all rows except the `hot` ones, as one DataFrame per generation since a union would lose bucketing."""
        return [
            self._current(part)
            for part in self._parts()
            if not part.endswith(_HOT_SUFFIX)
        ]

    def hot(self) -> list[DataFrame]:
        """Return the unbucketed hot-key rows of each generation."""
        return [
            self._current(part) for part in self._parts() if part.endswith(_HOT_SUFFIX)
        ]

    def whole(self) -> DataFrame | None:
        """Return the base if it is a complete, up-to-date copy of the table, otherwise None."""
        is_complete = (
            self._parts() == [self._base] and self._state()["source"] == self._source()
        )
        return self._current(self._base) if is_complete else None

    def refreshing(self) -> Sequence[Write]:
        """Return the writes that refresh the copy, or an empty list if the source table's files are unchanged."""
        warehouse = self._warehouse
        table = self._table
        state = self._state()
        is_open = (
            F.col("state") == OPEN
            if "state" in PARTITIONS.get(table, ())
            else F.lit(False)
        )
        df = warehouse.scan(table).withColumn("was_open", is_open)
        changed_at = warehouse.changed_at(table)
        marker = {"source": self._source(), "buckets": self._buckets.number}
        if state.get("source") == marker["source"]:
            return []
        if (base := state.get("base")) and base["closed"] == self._closed_digest(
            base["stamp"]
        ):
            recent_df = df.filter(is_open | (F.col("written") > base["stamp"]))
            if recent_df.filter(~is_open).count() <= _MAX_RECENT_SHARE * base["rows"]:
                writes = self._storing(self._recent, recent_df)
                return [
                    *writes,
                    ProgressMarker(
                        self._base,
                        marker | {"base": base, "recent": _get_table_names(writes)},
                    ),
                ]
        writes = self._storing(self._base, df)
        base = {
            "stamp": changed_at,
            "closed": self._closed_digest(changed_at),
            "rows": df.count(),
            "parts": _get_table_names(writes),
        }
        return [
            *writes,
            ProgressMarker(self._base, marker | {"base": base, "recent": []}),
        ]

    def _storing(self, name: str, source_df: DataFrame) -> list[Replace]:
        df = drop_partition_columns(source_df, self._table).drop("line_items")
        key = self._buckets.key
        if not (self._key_repeats and has_hot_key(df, [key])):
            return [Replace(name, df, buckets=self._buckets)]
        hot_keys = materialize(
            df.groupBy(key)
            .count()
            .filter(F.col("count") > hot_key_rows(df.sparkSession))
        )
        return [
            Replace(name, df.join(hot_keys, key, "left_anti"), buckets=self._buckets),
            Replace(name + _HOT_SUFFIX, df.join(hot_keys, key, "left_semi")),
        ]

    def _current(self, part: str) -> DataFrame:
        df = self._warehouse.read(part)
        recent_parts = self._state()["recent"]
        return (
            df.filter("NOT was_open")
            if recent_parts and part not in recent_parts
            else df
        ).drop("was_open")

    def _state(self) -> dict:
        return self._warehouse.progress.get(self._base, {})

    def _parts(self) -> list[str]:
        return self._state()["base"]["parts"] + self._state()["recent"]

    def _source(self) -> str:
        files = self._warehouse.scan(self._table).inputFiles()
        return self._digest(sorted(files), self._warehouse.changed_at(self._table))

    def _closed_digest(self, changed_at: int) -> str:
        return self._digest(self._warehouse.closed_parts(self._table, changed_at))

    def _digest(self, *values: object) -> str:
        return hashlib.sha256(repr((*values, self._buckets)).encode()).hexdigest()


def read_bucketed_tables(
    warehouse: Warehouse, key: str, *tables: str
) -> Iterator[DataFrame]:
    """Yield each table for a report that groups and joins by `key`. Does not write anything.

    Reads the bucketed copy to avoid a shuffle if it is complete and up to date; otherwise reads the source table.
    """
    for table in tables:
        num_buckets = warehouse.progress.get(_bucketed_copy_name(table, key), {}).get(
            "buckets"
        )
        bucketed_df = (
            BucketedCopy(warehouse, table, BucketSpec(key, num_buckets)).whole()
            if num_buckets
            else None
        )
        yield warehouse.read(table) if bucketed_df is None else bucketed_df


def _bucketed_copy_name(table: str, key: str) -> str:
    return f"by_{key}/{table}"


def _get_table_names(writes: list[Replace]) -> list[str]:
    return [write.table for write in writes]
