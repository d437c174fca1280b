"""Running aggregates return the same result whether or not hot keys are split into ranges."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ratebook.operators import timeline
from ratebook.operators.skew import HOT_KEY_ROWS_SETTING
from ratebook.operators.timeline import (
    Timeline,
    running_last,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from tests.support.compare import assert_same_rows, get_executed_plan, settings
from tests.support.plain_books import group_rows_by


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Generate events with null keys and timestamps, timestamps a microsecond apart, and mostly null values."""
    choice = random.Random(3).choice
    timestamps = [None] + [
        datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=offset)
        for offset in range(9)
    ]
    return [
        {
            "id": id_,
            "key": choice(["a", "a", "a", 'é"', None, str(id_)]),
            "at": choice(timestamps),
            "n": choice([None] * 6 + [-7, 2, 5]),
        }
        for id_ in range(300)
    ]


def compute_expected_timeline(events: list[dict]) -> list[dict]:
    expected = []
    for rows in group_rows_by(events, "key").values():
        values, running_totals = [], []
        for row_number, row in enumerate(
            sorted(rows, key=lambda row: (row["at"] or datetime.min, row["id"])), 1
        ):
            previous = values[-1] if values else None
            if row["n"] is not None:
                values.append(row["n"])
                running_totals.append(sum(values))
            extremes = {
                "highest": max(values, default=None),
                "lowest_total": min(running_totals, default=None),
            }
            expected.append(
                row
                | extremes
                | {
                    "number": row_number,
                    "total": sum(values) if values else None,
                    "previous": previous,
                }
            )
    return expected


@pytest.mark.parametrize(
    ("hot_key_rows", "max_cuts"), [(100_000, 20_000), (40, 20_000), (1, 20_000), (1, 6)]
)
def test_running_aggregates_match_reference(
    spark, events, monkeypatch, hot_key_rows, max_cuts
):
    monkeypatch.setattr(timeline, "MAX_CUTS", max_cuts)
    df = spark.createDataFrame(events, "id int, key string, at timestamp_ntz, n int")
    value_col = F.col("n")
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
        result_df = (
            Timeline(df, ["key"], ["at", "id"])
            .add(
                number=running_count(),
                total=running_sum(value_col),
                highest=running_max(value_col),
                previous=running_last(value_col).before(),
            )
            .add(lowest_total=running_min(F.col("total")))
            .rows()
        )
    assert_same_rows(result_df, compute_expected_timeline(events))


def test_hot_key_with_identical_timestamps_is_spread_across_tasks(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id) AS key", "0 AS at"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf | {HOT_KEY_ROWS_SETTING: "2000"}):
        numbered_df = (
            Timeline(df, ["key"], ["at", "id"]).add(number=running_count()).rows()
        )
        mismatch_count = F.count_if(
            F.expr("number != if(key = -1, id / 2 + 1, 1)")
        ).alias("wrong")
        by_task = numbered_df.withColumn("task", F.spark_partition_id()).groupBy("task")
        task_stats = by_task.agg(F.count("*").alias("rows"), mismatch_count).collect()
    assert sum(task.wrong for task in task_stats) == 0
    assert max(task.rows for task in task_stats) < 200_000 / 6


def test_uses_single_window_shuffle_without_hot_keys(spark):
    df = spark.range(1000).selectExpr("id", "id % 10 AS key")
    plan = get_executed_plan(
        Timeline(df, ["key"], ["id"]).add(number=running_count()).rows()
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
