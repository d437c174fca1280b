"""A micro-batch only touches state for its own keys. Files that must not be read are deliberately corrupted."""

import time
from pathlib import Path

import pytest
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import metering
from ratebook.streaming.sinks import BUCKET_ROWS_SETTING
from tests.support.compare import settings, collect_sorted_tuples
from tests.support.faults import corrupt_files
from tests.support.tables import make_movement, write_rows


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Return a function that writes a new meter movements file and runs a streaming job over it."""
    source_dir = tmp_path / "in" / "meter_movements.parquet"
    source_dir.mkdir(parents=True)

    def write_and_run(job, movements: list[dict]):
        write_rows(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            "meter_movements",
            movements,
        )
        return job(spark, str(source_dir.parent), out_dir)

    return write_and_run


def test_late_and_duplicate_rows_do_not_read_or_rewrite_table(spark, deliver, out_dir):
    deliver(
        metering.stream_movement_dedup,
        [make_movement(month, f"2025-0{month}-05", month) for month in (1, 2, 3)],
    )
    dirs_before = Warehouse(spark, out_dir).folders()["distinct_movements"]
    assert corrupt_files(Path(out_dir).glob("distinct_movements/**/*.parquet")) == 3
    deliver(
        metering.stream_movement_dedup,
        [make_movement(4, "2025-01-05", 9), make_movement(5, "2025-01-06", 9)],
    )
    *existing_dirs, new_dir = Warehouse(spark, out_dir).folders()["distinct_movements"]
    assert (
        existing_dirs,
        collect_sorted_tuples(spark.read.parquet(new_dir), "movement_id"),
    ) == (dirs_before, [(5,)])


def test_late_duplicate_with_lower_id_rewrites_only_its_month_partition(
    spark, deliver, out_dir
):
    days = ["2025-01-05", "2025-02-05", "2025-02-06"]
    deliver(
        metering.stream_movement_dedup,
        [make_movement(movement_id, day, 1) for movement_id, day in enumerate(days, 5)],
    )
    dirs_before = set(Warehouse(spark, out_dir).folders()["distinct_movements"])
    deduplicated_df = deliver(
        metering.stream_movement_dedup, [make_movement(1, "2025-02-05", 9)]
    )
    assert collect_sorted_tuples(deduplicated_df, "movement_id", "m3") == [
        (1, 9),
        (5, 1),
        (7, 1),
    ]
    (replaced_dir,) = dirs_before - set(
        Warehouse(spark, out_dir).folders()["distinct_movements"]
    )
    assert replaced_dir.endswith("month=2025-02")


def test_bucket_count_scales_with_table_size_and_meter_update_rewrites_one_bucket(
    spark, deliver, out_dir
):
    initial_movements = [
        make_movement(i, "2025-01-05", 10, property_id=i) for i in range(60)
    ]
    with settings(spark, {BUCKET_ROWS_SETTING: "12"}):
        for batch in (initial_movements[:20], initial_movements[20:]):
            deliver(metering.stream_meter_totals, batch)
        dirs_before = set(Warehouse(spark, out_dir).folders()["meter_totals"])
        totals_df = deliver(
            metering.stream_meter_totals,
            [make_movement(99, "2025-02-05", 25, property_id=7)],
        )
    assert (
        len(dirs_before),
        len(dirs_before - set(Warehouse(spark, out_dir).folders()["meter_totals"])),
    ) == (8, 1)
    assert collect_sorted_tuples(totals_df, "property_id", "accumulated_m3") == [
        (key, 15 * (key == 7)) for key in range(60)
    ]
