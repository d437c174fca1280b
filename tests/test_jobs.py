"""Test behavior common to all jobs, and the CLI."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

import ratebook
from ratebook import cli
from ratebook.jobs import discover_jobs
from ratebook.operators.tariffs import Tariffs
from ratebook.plans.cycle import Terms
from tests.support.compare import (
    SQL_FILES,
    assert_same_rows,
    get_executed_plan,
    settings,
    run_reference_sql,
)
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


# The excluded jobs are expected to fail without a report name or a catalog; their own tests cover that.
@pytest.mark.parametrize(
    "job_name", sorted(set(discover_jobs()) - {"report", "bill_month_from_catalog"})
)
def test_job_runs_on_empty_tables(spark, empty_dir, job_name):
    result_df = discover_jobs()[job_name](spark, empty_dir)
    if job_name in SQL_FILES:
        assert_same_rows(result_df, run_reference_sql(empty_dir, job_name))
    else:
        assert result_df.count() == {
            "daily_operations_run": 181,
            "catalog_load_terms": 1,
        }.get(job_name, 0)


@pytest.mark.parametrize(
    "job_name",
    ["merge_movements", "report_consumption", "audit_report", "stream_request_bursts"],
)
def test_results_are_independent_of_session_time_zone(spark, town_dir, job_name):
    with settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        assert_same_rows(
            discover_jobs()[job_name](spark, town_dir),
            run_reference_sql(town_dir, job_name),
        )


def test_top_debtors_applies_limit_before_shuffle(spark, sample_dir):
    assert "15, Partial" in get_executed_plan(
        discover_jobs()["top_debtors_by_zone"](spark, sample_dir)
    )


def test_readme_lists_every_job():
    readme = (Path(ratebook.__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_cli_parses_options_by_parameter_type():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        [
            "process_late_interest",
            "in",
            "out",
            "--as-of",
            "2025-01-31",
            "--monthly-rate",
            "0.035",
        ]
    )
    assert (options.out_dir, options.as_of, options.monthly_rate) == (
        "out",
        date(2025, 1, 31),
        Decimal("0.035"),
    )
    assert parse_args(["audit_report", "in", "--first-day", ""]).first_day is None
    with pytest.raises(SystemExit):
        parse_args(["process_late_interest", "in", "out", "--monthly-rate", "4%"])


def test_cli_exposes_terms_and_tariffs_fields_as_options():
    options = cli.build_parser().parse_args(
        ["daily_operations_run", "in", "out", "--grace-days", "3", "--parks-fee", "1"]
    )
    terms = cli.build_job_kwargs(options.job, options)["terms"]
    assert terms == Terms(Tariffs(parks_fee=Decimal(1)), grace_days=3)


def test_cli_runs_job_and_saves_result(spark, town_dir, out_dir):
    cli.main(
        [
            "parcel_invoice_detail",
            town_dir,
            "--parcels",
            "F-0007",
            "F-0013",
            "--save-to",
            out_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(out_dir),
        run_reference_sql(town_dir, "parcel_invoice_detail"),
    )
