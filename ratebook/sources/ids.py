"""Find the maximum ID in use, using high-water marks to avoid a full table scan."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TakenIds:
    """IDs already in use. `ids` has a single column, and `marks` caches the high-water mark by column name."""

    ids: DataFrame
    marks: dict[str, int] = field(default_factory=dict)

    def including(self, uncommitted_df: DataFrame) -> "TakenIds":
        """Return a copy that also includes the IDs of uncommitted rows."""
        return TakenIds(
            self.ids.union(uncommitted_df.select(*self.ids.columns)), self.marks
        )

    def recent(self) -> DataFrame:
        """Return the IDs at or above the high-water mark. Predicate pushdown lets scans skip older row groups."""
        (column,) = self.ids.columns
        return (
            self.ids.filter(F.col(column) >= self.marks[column])
            if column in self.marks
            else self.ids
        )

    def highest(self) -> int:
        """Return the maximum ID, or 0 if there are none, and update the high-water mark.

        The mark is only an optimization: if it exceeds every ID, it is discarded and all IDs are scanned.
        """
        (column,) = self.ids.columns
        max_id = self.recent().agg(F.max(column)).first()[0]
        if max_id is None:
            return 0 if self.marks.pop(column, None) is None else self.highest()
        self.marks[column] = max_id
        return max_id
