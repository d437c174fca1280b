"""Write operations supported by a commit, and constraint checks on the written rows."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratebook.sources.buckets import BucketSpec


@dataclass(frozen=True)
class Replace:
    """Overwrite the entire table with `rows`."""

    table: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    file_format: Literal["parquet", "json"] = "parquet"
    buckets: BucketSpec | None = None


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table without rewriting existing data."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class OverwritePartitions:
    """Overwrite `partitions` (values of the first partition column). Rows in other partitions are appended."""

    table: str
    rows: DataFrame
    partitions: Collection[str]


@dataclass(frozen=True)
class ProgressMarker:
    """A small JSON value that records a job's progress for later jobs. Exposed through `Warehouse.progress`."""

    name: str
    value: Any


Write = Replace | Append | OverwritePartitions | ProgressMarker

# Table -> check name -> SQL predicate that is true for violating rows.
Checks = Mapping[str, Mapping[str, str]]


class ConstraintViolation(ValueError):
    """Raised when a commit fails its checks. `violations` maps each failed check on `table` to its row count."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.table = table
        self.violations = dict(violations)
        super().__init__(f"rows of {table} break its constraints: {self.violations}")


def quarantine(
    name: str, rows: DataFrame, write_type: type[Replace] | type[Append] = Replace
) -> Write:
    """Build a write of rejected rows to `quarantine/<name>`. They are sparse, so rebalance to avoid small files."""
    return write_type(f"quarantine/{name}", rows.hint("rebalance"))


@contextmanager
def checked(
    table: str, rows: DataFrame, checks: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield the DataFrame to write, and raise `ConstraintViolation` on exit if any row failed a check.

    Violations are counted as observed metrics during the write, which avoids a second scan.
    """
    if not checks:
        yield rows
        return
    observation = Observation()
    yield rows.observe(
        observation,
        *(
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in checks.items()
        ),
    )
    if violations := {name: count for name, count in observation.get.items() if count}:
        raise ConstraintViolation(table, violations)
