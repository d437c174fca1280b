"""Stateful streaming jobs over meter movements, with running aggregates in Spark's state store.

Movements can arrive months late, so no watermark could bound the state without dropping rows. These jobs use no
watermark, and their state grows by one small entry per key. Each micro-batch looks up only the keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators.consumption import meter_totals
from ratebook.operators.meters import METER_KEY
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import (
    Warehouse,
    repartition_for_write,
    get_affected_partitions,
)
from ratebook.sources.writes import OverwritePartitions, Write
from ratebook.streaming.runner import CATCH_UP, Pace, Stream
from ratebook.streaming.sinks import (
    merge_by_key,
    read_partitions,
    make_rank_deduplicator,
)

_DEDUP_KEY = [*METER_KEY, "moved_at"]
_DISTINCT_MOVEMENTS_TABLE = "distinct_movements"


def stream_movement_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate movements by meter and timestamp into `distinct_movements`, keeping the first loaded (lowest ID).

    The state store distinguishes new keys from duplicates, so new keys are appended without reading the table, however
    late they arrive. A month partition is rewritten only when a movement with a lower ID supersedes a stored one.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def upsert_movements(batch_df: DataFrame) -> list[Write]:
        # The first micro-batch is the historical backfill. It has no corrections and is read once, so skip materializing.
        changes_df = (
            materialize(batch_df)
            if warehouse.has(_DISTINCT_MOVEMENTS_TABLE)
            else batch_df
        )
        corrections_df = changes_df.filter("NOT is_new")
        output_df = changes_df.drop("is_new")
        if months := (
            get_affected_partitions(_DISTINCT_MOVEMENTS_TABLE, corrections_df)
            if warehouse.has(_DISTINCT_MOVEMENTS_TABLE)
            else []
        ):
            output_df = output_df.unionByName(
                read_partitions(warehouse, _DISTINCT_MOVEMENTS_TABLE, months).join(
                    corrections_df, _DEDUP_KEY, "left_anti"
                )
            )
        return [
            OverwritePartitions(
                _DISTINCT_MOVEMENTS_TABLE,
                repartition_for_write(output_df, _DISTINCT_MOVEMENTS_TABLE),
                months,
            )
        ]

    Stream(
        warehouse,
        "movement_dedup",
        "meter_movements",
        upsert_movements,
        [_DISTINCT_MOVEMENTS_TABLE],
        _deduplicate_movements,
    ).run(pace)
    return warehouse.read(_DISTINCT_MOVEMENTS_TABLE)


def stream_meter_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each meter's latest reading and cumulative consumption into `meter_totals`."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def upsert_totals(batch_df: DataFrame) -> list[Write]:
        return merge_by_key(
            warehouse,
            "meter_totals",
            METER_KEY,
            materialize(batch_df),
            make_rank_deduplicator(METER_KEY, ["movements"]),
        )

    Stream(
        warehouse,
        "meter_totals",
        "meter_movements",
        upsert_totals,
        ["meter_totals"],
        meter_totals,
    ).run(pace)
    return warehouse.read("meter_totals")


def _deduplicate_movements(movements: DataFrame) -> DataFrame:
    """Emit the lowest-ID movement per key if it arrived in the current micro-batch. `is_new` flags first-seen keys.

    The batch timestamp serves as a batch ID: it is unique per micro-batch and stays the same on retry.
    """
    return (
        movements.withColumn("batch", F.current_timestamp())
        .groupBy(*_DEDUP_KEY)
        .agg(
            F.min("movement_id").alias("movement_id"),
            *(
                F.min_by(column, "movement_id").alias(column)
                for column in ("type_code", "m3", "batch")
            ),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("this_batch"),
        )
        .filter("batch = this_batch")
        .selectExpr(
            *_DEDUP_KEY,
            "movement_id",
            "type_code",
            "m3",
            "first_batch = this_batch AS is_new",
        )
    )
