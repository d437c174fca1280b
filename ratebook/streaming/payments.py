"""Streaming jobs for payments and portal payment requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.amounts import sum_money
from ratebook.functions.dates import timestamp_to_date
from ratebook.functions.payments import payment_channel
from ratebook.operators import requests
from ratebook.operators.bloom import bloom_prefilter
from ratebook.operators.keyed import (
    anti_join,
    lookup_join,
    union_all,
    filter_to_batch_date_range,
)
from ratebook.plans.payments import take_portal_requests
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse, get_affected_partitions
from ratebook.sources.writes import (
    Append,
    OverwritePartitions,
    Replace,
    Write,
    quarantine,
)
from ratebook.streaming.runner import CATCH_UP, Pace, Stream
from ratebook.streaming.sinks import read_partitions


def stream_portal_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP
) -> DataFrame:
    """Pay invoices exactly once as portal requests arrive, and return `portal_payments`.

    Each micro-batch commits its payments and invoice statuses atomically, so no other job pays the same invoices
    again. Each rejected request is written once to `quarantine/portal_stream` with its outcome.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def process_batch(batch_df: DataFrame) -> list[Write]:
        for table in {
            "portal_payments",
            "quarantine/portal_stream",
        } & warehouse.folders().keys():
            processed_df = bloom_prefilter(
                warehouse.read(table), batch_df, ["request_id"]
            )
            batch_df = batch_df.join(processed_df, "request_id", "left_anti")
        validated_df, writes = take_portal_requests(warehouse, materialize(batch_df))
        return [
            *writes,
            quarantine(
                "portal_stream", validated_df.filter(~requests.is_accepted()), Append
            ),
        ]

    Stream(warehouse, "portal_payments", "payment_requests", process_batch).run(pace)
    return warehouse.read("portal_payments").drop("payment_id")


def stream_daily_collections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally aggregate payments by day, zone and channel into `daily_collections`.

    Payments are aggregated by event date, however late they arrive. The table has only a few rows per day,
    so each micro-batch adds to the existing totals and overwrites the whole table.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def process_batch(batch_df: DataFrame) -> list[Write]:
        batch_totals_df = (
            batch_df.groupBy(
                "property_id",
                timestamp_to_date("paid_at").alias("paid_on"),
                payment_channel().alias("channel"),
            )
            .agg(F.count("*").alias("payment_count"), F.sum("amount").alias("amount"))
            .join(
                warehouse.read("properties").select("property_id", "zone_name"),
                "property_id",
                "left",
            )
            .fillna("(unknown)", ["zone_name"])
        )
        totals_df = (
            union_all([warehouse.read("daily_collections"), batch_totals_df])
            .groupBy("paid_on", "zone_name", "channel")
            .agg(
                F.sum("payment_count").alias("payment_count"),
                sum_money("amount").alias("amount"),
            )
        )
        return [Replace("daily_collections", totals_df)]

    Stream(
        warehouse, "daily_collections", "payments", process_batch, ["daily_collections"]
    ).run(pace)
    return warehouse.read("daily_collections")


def stream_request_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_minutes: int = 5,
    pace: Pace = CATCH_UP
) -> DataFrame:
    """Sessionize each user's payment requests to detect double clicks and scripted traffic.

    A late-arriving request can merge two sessions, so requests are retained in `request_log`. Each micro-batch
    recomputes only the sessions from each user's earliest new request onward. Returns all sessions.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    gap = timedelta(minutes=gap_minutes)

    def process_batch(batch_df: DataFrame) -> list[Write]:
        log_df = warehouse.read("request_log")
        sessions_df = warehouse.read("request_sessions")
        incoming_df = batch_df.filter(requests.is_given("user_id")).select(
            *log_df.columns
        )
        seen_df = filter_to_batch_date_range(
            log_df, "received_at", incoming_df, F.col("received_at")
        )
        new_requests_df = materialize(
            anti_join(incoming_df.distinct(), seen_df, ["request_id"])
        )
        reopened_df = materialize(
            _find_reopened_sessions(sessions_df, new_requests_df, gap).select(
                *sessions_df.columns
            )
        )
        recomputed_df = materialize(
            requests.sessions(
                new_requests_df.unionByName(_get_session_requests(reopened_df, log_df)),
                gap,
            )
        )
        affected_partitions = get_affected_partitions(
            "request_sessions", recomputed_df.unionByName(reopened_df)
        )
        unchanged_df = anti_join(
            read_partitions(warehouse, "request_sessions", affected_partitions),
            reopened_df,
            ["user_id", "first_at"],
        )
        return [
            Append("request_log", new_requests_df),
            OverwritePartitions(
                "request_sessions",
                recomputed_df.unionByName(unchanged_df),
                affected_partitions,
            ),
        ]

    Stream(
        warehouse,
        "request_bursts",
        "payment_requests",
        process_batch,
        ["request_log", "request_sessions"],
    ).run(pace)
    return warehouse.read("request_sessions")


def _find_reopened_sessions(
    sessions_df: DataFrame, new_requests_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that had not timed out before their user's earliest new request."""
    earliest_df = new_requests_df.groupBy("user_id").agg(
        F.min("received_at").alias("earliest")
    )
    return lookup_join(sessions_df, earliest_df, ["user_id"], "inner").filter(
        F.col("last_at") + F.lit(gap) >= F.col("earliest")
    )


def _get_session_requests(reopened_df: DataFrame, log_df: DataFrame) -> DataFrame:
    start_times_df = reopened_df.groupBy("user_id").agg(
        F.min("first_at").alias("since")
    )
    recent_df = log_df.filter(
        F.col("received_at") >= reopened_df.agg(F.min("first_at")).scalar()
    )
    return (
        lookup_join(recent_df, start_times_df, ["user_id"], "inner")
        .filter("received_at >= since")
        .drop("since")
    )
