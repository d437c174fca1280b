"""Statistics and duplicate detection for raw operations feed deliveries, before they are merged."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.amounts import or_zero
from ratebook.functions.dates import timestamp_to_date
from ratebook.operators.keyed import lookup_join
from ratebook.sources import feed
from ratebook.sources.scratch import materialize

_COUNT_NAMES = {
    feed.PERSONS: "persons",
    feed.PROPERTIES: "properties",
    feed.OWNERSHIP: "ownership_events",
    feed.CHARGES: "charge_events",
    feed.MOVEMENTS: "movements",
    feed.PAYMENTS: "payments",
}


def summarize_daily_deliveries(day_elements: DataFrame) -> DataFrame:
    """Count files, day elements, records and late-arriving records (received on a later day) per operation date."""
    record_counts = {
        name: or_zero(F.array_size(section)) for section, name in _COUNT_NAMES.items()
    }
    late_count = F.when(
        timestamp_to_date("received_at") > F.col("op_date"),
        reduce(operator.add, record_counts.values()),
    ).otherwise(0)
    return (
        day_elements.filter("op_date IS NOT NULL")
        .groupBy("op_date")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("day_elements"),
            *(
                F.sum(record_count).alias(name)
                for name, record_count in record_counts.items()
            ),
            F.sum(late_count).alias("late_records"),
        )
    )


def find_duplicate_files(xml_files: DataFrame) -> DataFrame:
    """Find non-empty files whose content duplicates an earlier delivery. Digests are shuffled instead of file bodies."""
    digests = materialize(
        xml_files.filter(F.col("body") != "").select(
            "file_id", "file_kind", "received_at", F.sha2("body", 256).alias("digest")
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("received_at", "file_id")).alias("original")
    )
    return (
        lookup_join(digests, originals, ["digest"], "inner")
        .filter("file_id != original.file_id")
        .select(
            "file_id",
            "file_kind",
            "received_at",
            F.col("original.file_id").alias("first_file_id"),
            F.col("original.received_at").alias("first_received_at"),
        )
    )
