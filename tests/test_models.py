"""Test approximations and ML models for accuracy on held-out data and for leakage of future data."""

import shutil
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal
from statistics import fmean, median

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratebook.functions.dates import month_index
from ratebook.models.forecast import forecast_month
from ratebook.plans import metering, predictions
from tests.support.compare import collect_dicts
from tests.support.consumption import reference_monthly_volumes
from tests.support.plain_books import applications_by_invoice, group_rows_by
from tests.support.tables import read_rows, write_rows, write_tables


def copy_sample_with_cutoff(
    sample_dir: str, tmp_path, table: str, column: str, cutoff: datetime
) -> str:
    """Copy the sample data, keeping only the rows of `table` where `column` is before `cutoff`."""
    copy_dir = shutil.copytree(
        sample_dir, tmp_path / "in", ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    copy_dir.chmod(0o755)
    write_rows(
        copy_dir / f"{table}.parquet",
        table,
        [row for row in read_rows(sample_dir, table) if row[column] < cutoff],
    )
    return str(copy_dir)


@pytest.fixture(scope="module")
def risks(spark, sample_dir) -> list[dict]:
    return collect_dicts(predictions.late_payment_risk(spark, sample_dir))


@pytest.fixture(scope="module")
def forecasts(spark, sample_dir) -> list[dict]:
    return collect_dicts(predictions.consumption_forecast(spark, sample_dir))


def test_risk_ranks_late_invoices_above_on_time_invoices(sample_dir, risks):
    applications = applications_by_invoice(sample_dir)
    was_late = {}
    for invoice in read_rows(sample_dir, "invoices"):
        if (
            invoice["total"] > 0
            and invoice["status"] != "ANULADA"
            and invoice["issue_date"] >= date(2025, 7, 1)
        ):
            on_time_amounts = (
                row["applied_amount"]
                for row in applications[invoice["invoice_id"]]
                if row["paid_on"] <= invoice["due_date"]
            )
            is_due = invoice["due_date"] < date(2025, 11, 1)
            was_late[invoice["invoice_id"]] = (
                sum(on_time_amounts) < invoice["total"] if is_due else None
            )
    assert (
        len(risks) == len(was_late)
        and {row["invoice_id"]: row["was_late"] for row in risks} == was_late
    )
    assert all(0 <= row["risk"] <= 1 for row in risks)

    on_time_risks = sorted(row["risk"] for row in risks if row["was_late"] is False)
    late_ranks = [
        (
            bisect_left(on_time_risks, row["risk"])
            + bisect_right(on_time_risks, row["risk"])
        )
        / 2
        for row in risks
        if row["was_late"]
    ]
    assert fmean(late_ranks) / len(on_time_risks) >= 0.78


def test_risk_ignores_payments_on_or_after_issue_date(
    spark, sample_dir, tmp_path, risks
):
    truncated_dir = copy_sample_with_cutoff(
        sample_dir, tmp_path, "payments", "paid_at", datetime(2025, 8, 15)
    )
    issued_by_cutoff = {
        row["invoice_id"]
        for row in read_rows(sample_dir, "invoices")
        if row["issue_date"] <= date(2025, 8, 15)
    }
    risks_at_cutoff = {
        row["invoice_id"]: row["risk"]
        for row in collect_dicts(predictions.late_payment_risk(spark, truncated_dir))
    }
    for row in risks:
        if row["invoice_id"] in issued_by_cutoff:
            assert risks_at_cutoff[row["invoice_id"]] == pytest.approx(
                row["risk"], abs=1e-6
            )


def test_forecast_outperforms_per_property_mean_baseline(sample_dir, forecasts):
    property_ids = {row["property_id"] for row in read_rows(sample_dir, "properties")}
    volumes = [
        row
        for row in reference_monthly_volumes(sample_dir)
        if row["property_id"] in property_ids
    ]
    actual_m3 = {
        row["property_id"]: row["m3"] for row in volumes if row["month"] == "2025-10"
    }
    history = group_rows_by(
        (row for row in volumes if row["month"] < "2025-10"), "property_id"
    )
    expected = sorted(
        (property_id, len(months), actual_m3.get(property_id))
        for property_id, months in history.items()
        if len(months) >= 6
    )
    assert (
        sorted(
            (row["property_id"], row["history_months"], row["actual_m3"])
            for row in forecasts
        )
        == expected
    )
    assert all(0 <= row["predicted_m3"] < float("inf") for row in forecasts)

    means = {
        property_id: fmean(row["m3"] for row in months)
        for property_id, months in history.items()
    }
    labeled_rows = [row for row in forecasts if row["actual_m3"] is not None]
    median_abs_error = median(
        abs(row["predicted_m3"] - float(row["actual_m3"])) for row in labeled_rows
    )
    assert median_abs_error <= 0.6 * median(
        abs(means[row["property_id"]] - float(row["actual_m3"])) for row in labeled_rows
    )


def test_forecast_does_not_leak_target_month(spark, sample_dir, tmp_path, forecasts):
    truncated_dir = copy_sample_with_cutoff(
        sample_dir, tmp_path, "meter_movements", "moved_at", datetime(2025, 10, 1)
    )
    forecasts_at_cutoff = {
        row["property_id"]: row["predicted_m3"]
        for row in collect_dicts(predictions.consumption_forecast(spark, truncated_dir))
    }
    assert forecasts_at_cutoff == pytest.approx(
        {row["property_id"]: row["predicted_m3"] for row in forecasts}
    )


def test_forecast_depends_on_oldest_month_of_other_properties(spark):
    month = date(2025, 10, 1)
    monthly_df = (
        spark.range(20 * 30)
        .selectExpr(
            "id DIV 30 AS property_id",
            "int(id % 30 + 1) AS ago",
            "20 + pmod(hash(id), 9) AS m3",
        )
        .withColumn("month_no", month_index(month) - F.col("ago"))
    )
    perturbed_df = monthly_df.withColumn(
        "m3", F.expr("if(ago = 30 AND property_id > 0, m3 * 2, m3)")
    )
    before, after = (
        forecast_month(df, df.select("property_id"), month, 6)
        .where("property_id = 0")
        .first()
        .predicted_m3
        for df in (monthly_df, perturbed_df)
    )
    assert after != pytest.approx(before, rel=1e-4)


def test_segments_explain_variance_in_seasonal_shares(spark, sample_dir):
    expected = {}
    year_rows = (
        row
        for row in reference_monthly_volumes(sample_dir)
        if "2024-11" <= row["month"] <= "2025-10"
    )
    for property_id, months in group_rows_by(year_rows, "property_id").items():
        volumes = [max(row["m3"], 0) for row in months]
        if len(volumes) == 12 and sum(volumes) > 0:
            expected[property_id] = [
                float(sum(volumes[start : start + 3]) / sum(volumes))
                for start in (0, 3, 6, 9)
            ]
    segments_pdf = pd.DataFrame(
        collect_dicts(predictions.consumption_segments(spark, sample_dir))
    ).set_index("property_id")
    shares = segments_pdf[
        ["share_nov_jan", "share_feb_apr", "share_may_jul", "share_aug_oct"]
    ]
    assert sorted(segments_pdf.index) == sorted(expected)
    assert all(
        list(shares.loc[property_id]) == pytest.approx(values)
        for property_id, values in expected.items()
    )

    assert set(segments_pdf["segment"]) == {0, 1, 2, 3}
    within_cluster_sse = (
        ((shares - shares.groupby(segments_pdf["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_segments_separate_four_seasonal_patterns_and_exclude_zero_or_incomplete_years(
    spark, tmp_path
):
    volumes_by_property = {
        property_id: [
            40 + property_id if month // 3 == property_id % 4 else 5
            for month in range(12)
        ]
        for property_id in range(12)
    }
    volumes_by_property[0][11] = -30
    volumes_by_property |= {20: [0] * 12, 21: [5] * 11}
    month_starts = pd.date_range("2024-11-01", periods=12, freq="MS")
    adjustments = [
        {
            "movement_id": property_id * 12 + month,
            "property_id": property_id,
            "meter_serial": "M",
            "moved_at": month_starts[month],
        }
        | {"type_code": 2 if m3 < 0 else 3, "m3": Decimal(abs(m3))}
        for property_id, volumes in volumes_by_property.items()
        for month, m3 in enumerate(volumes)
    ]
    actual = collect_dicts(
        predictions.consumption_segments(
            spark, write_tables(tmp_path, meter_movements=adjustments)
        )
    )
    members = sorted(
        sorted(row["property_id"] for row in rows)
        for rows in group_rows_by(actual, "segment").values()
    )
    assert members == [[0, 4, 8], [1, 5, 9], [2, 6, 10], [3, 7, 11]]
    assert group_rows_by(actual, "property_id")[0][0]["share_aug_oct"] == 10 / 160


@pytest.mark.parametrize(
    "job", [predictions.late_payment_risk, predictions.consumption_forecast]
)
def test_models_handle_edge_case_rows(spark, town_dir, job):
    estimates = [
        row.get("risk", row.get("predicted_m3"))
        for row in collect_dicts(job(spark, town_dir))
    ]
    assert estimates and all(0 <= estimate < float("inf") for estimate in estimates)


def test_approximate_percentiles_are_within_rank_tolerance(spark, data_dir):
    land_use_by_property = {
        row["property_id"]: row["land_use"].strip().lower()
        for row in read_rows(data_dir, "properties")
    }
    volumes = (
        row
        for row in reference_monthly_volumes(data_dir)
        if row["property_id"] in land_use_by_property
    )
    groups = group_rows_by(
        (
            row | {"group": (land_use_by_property[row["property_id"]], row["month"])}
            for row in volumes
        ),
        "group",
    )
    estimates = collect_dicts(metering.consumption_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values = sorted(
            row["m3"] for row in groups[estimate["land_use"], estimate["month"]]
        )
        assert estimate["property_count"] == len(values)
        for column, quantile in {"p50_m3": 0.5, "p90_m3": 0.9, "p99_m3": 0.99}.items():
            ranks = (
                rank
                for rank, value in enumerate(values, 1)
                if value == estimate[column]
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )
