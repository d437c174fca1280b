"""Warehouse commits are atomic and never modify the input."""

import hashlib
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratebook.operators.payments import mark_paid
from ratebook.schemas import OPEN
from ratebook.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Append, OverwritePartitions, Replace
from tests.support.compare import collect_sorted_tuples
from tests.support.faults import SimulatedCrash, crash_before_commit


def digest(directory: str) -> dict[str, str]:
    return {
        str(file): hashlib.sha256(file.read_bytes()).hexdigest()
        for file in Path(directory).iterdir()
    }


def test_append_extends_input_without_copying_or_modifying_it(spark, town_dir, out_dir):
    checksums_before = digest(town_dir)
    warehouse = Warehouse(spark, town_dir, out_dir)
    meters_df = warehouse.read("meters")
    for _ in range(2):
        warehouse.commit(Append("meters", meters_df.limit(1)))
    assert Warehouse(spark, out_dir).read("meters").count() == meters_df.count() + 2
    assert spark.read.parquet(*warehouse.folders()["meters"]).count() == 2
    assert digest(town_dir) == checksums_before


def test_output_dir_can_be_input_to_downstream_job(spark, town_dir, tmp_path):
    upstream = Warehouse(spark, town_dir, str(tmp_path / "first"))
    upstream.commit(
        Replace("persons", upstream.read("persons").filter("person_id = 1"))
    )
    downstream = Warehouse(spark, upstream.location, str(tmp_path / "second"))
    downstream.commit(Append("persons", downstream.read("persons")))
    assert downstream.read("persons").count() == 2
    assert downstream.read("properties").count() == 16
    assert Warehouse(spark, upstream.location).read("persons").count() == 1


def test_appended_table_keeps_base_data_when_input_dir_changes(
    spark, town_dir, sample_dir, out_dir
):
    warehouse = Warehouse(spark, town_dir, out_dir)
    warehouse.commit(Append("persons", warehouse.read("persons").limit(1)))
    assert (
        Warehouse(spark, sample_dir, out_dir).read("persons").count()
        == warehouse.read("persons").count()
    )


def test_failed_or_interrupted_commit_leaves_state_unchanged(spark, town_dir, out_dir):
    warehouse = Warehouse(spark, town_dir, out_dir)
    warehouse.commit(Replace("numbers", spark.range(1)), progress={"step": 1})
    with pytest.raises(PySparkException):
        warehouse.commit(
            Replace("numbers", spark.range(2)),
            Replace("broken", spark.range(1).selectExpr("1 / id AS x")),
        )
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        warehouse.commit(Replace("numbers", spark.range(3)), progress={"step": 2})
    for reader in (warehouse, Warehouse(spark, out_dir)):
        assert (reader.read("numbers").count(), reader.progress) == (1, {"step": 1})


def test_rejects_commit_from_stale_writer(spark, town_dir, out_dir):
    slow_writer = Warehouse(spark, town_dir, out_dir)
    fast_writer = Warehouse(spark, town_dir, out_dir)
    fast_writer.commit(progress={"by": "fast"})
    with pytest.raises(FileExistsError):
        slow_writer.commit(progress={"by": "slow"})


def test_finds_latest_of_many_commits(spark, town_dir, out_dir):
    for step in range(20):
        Warehouse(spark, town_dir, out_dir).commit(progress={"step": step})
        assert Warehouse(spark, out_dir).progress == {"step": step}


def test_partition_overwrite_does_not_rewrite_other_partitions(
    spark, town_dir, out_dir
):
    warehouse = Warehouse(spark, town_dir, out_dir)
    initial_rows = collect_sorted_tuples(
        warehouse.read("invoices"), "invoice_id", "status"
    )
    paid_ids = [
        invoice_id for invoice_id, status in initial_rows if status == "PENDIENTE"
    ][:2]
    closed_dirs_per_commit = []
    for invoice_id in paid_ids:
        invoices_df = warehouse.read("invoices")
        updated_df = mark_paid(
            invoices_df, invoices_df.filter(f"invoice_id = {invoice_id}")
        )
        warehouse.commit(OverwritePartitions("invoices", updated_df, [OPEN]))
        closed_dirs_per_commit.append(
            [
                path
                for path in warehouse.folders()["invoices"]
                if path.endswith("closed")
            ]
        )
    expected = [
        (invoice_id, "PAGADO" if invoice_id in paid_ids else status)
        for invoice_id, status in initial_rows
    ]
    assert (
        collect_sorted_tuples(
            Warehouse(spark, out_dir).read("invoices"), "invoice_id", "status"
        )
        == expected
    )
    assert closed_dirs_per_commit[1][:1] == closed_dirs_per_commit[0]
    assert collect_sorted_tuples(
        spark.read.parquet(*closed_dirs_per_commit[1]), "invoice_id"
    ) == [(invoice_id,) for invoice_id in paid_ids]


def test_max_id_lookup_scans_from_previous_high_water_mark(
    spark, town_dir, out_dir, capsys
):
    warehouse = Warehouse(spark, town_dir, out_dir)
    max_id = warehouse.taken_ids("movement_id").highest()
    new_movement_df = (
        warehouse.read("meter_movements")
        .limit(1)
        .withColumn("movement_id", F.lit(max_id + 5))
    )
    warehouse.commit(Append("meter_movements", new_movement_df))
    reloaded_ids = Warehouse(spark, out_dir).taken_ids("movement_id")
    reloaded_ids.recent().explain()
    assert (
        capsys.readouterr().out.count(f"GreaterThanOrEqual(movement_id,{max_id})") == 2
    )
    assert reloaded_ids.highest() == max_id + 5


@pytest.mark.parametrize("remaining", [0, 3])
def test_stale_high_water_mark_does_not_affect_max_id(
    spark, town_dir, out_dir, remaining
):
    warehouse = Warehouse(spark, town_dir, out_dir)
    oldest_df = (
        warehouse.read("meter_movements").orderBy("movement_id").limit(remaining)
    )
    expected = max((row.movement_id for row in oldest_df.collect()), default=0)
    assert warehouse.taken_ids("movement_id").highest() > expected
    warehouse.commit(Replace("meter_movements", oldest_df))
    assert Warehouse(spark, out_dir).taken_ids("movement_id").highest() == expected


def test_raises_on_missing_input_unknown_table_or_duplicate_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "nowhere"))
    with pytest.raises(PySparkException):
        warehouse.read("invoices")
    with pytest.raises(KeyError):
        warehouse.read("invoyces")
    with pytest.raises(ValueError, match="only once"):
        warehouse.commit(
            Append("twice", spark.range(1)), Append("twice", spark.range(1))
        )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        df = materialize(spark.range(3).withColumn("twice", F.col("id") * 2))
        scratch_file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert scratch_file.exists() and get_checkpoint_dir(spark).removeprefix(
            "file:"
        ) in str(scratch_file)
    assert not scratch_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    mock_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(Mock(**mock_attrs, **{"sparkContext.master": "yarn"}))
