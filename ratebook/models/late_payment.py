"""Predict, as of its issue date, the probability that an invoice is unpaid at its due date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import sum_money, or_zero
from ratebook.functions.invoices import is_collectable
from ratebook.functions.text import normalize_text
from ratebook.operators.keyed import lookup_join
from ratebook.operators.payments import compute_cumulative_applications
from ratebook.sources.scratch import materialize

_REGULARIZATION = 0.01
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def label_late_invoices(
    invoices: DataFrame, applications: DataFrame, payments: DataFrame, as_of_date: date
) -> DataFrame:
    """Return collectable invoices with `settled_on` and the `was_late` label, which is null if not yet due."""
    unpaid_when_due = sum_money(
        "applied", F.col("paid_on") <= F.col("due_date")
    ) < F.col("total")
    return (
        invoices.filter(is_collectable())
        .join(
            compute_cumulative_applications(applications, payments),
            "invoice_id",
            "left",
        )
        .groupBy("invoice_id", "property_id", "issue_date", "due_date", "total")
        .agg(
            F.when(F.col("due_date") <= as_of_date, unpaid_when_due).alias("was_late"),
            F.expr("min(paid_on) FILTER (WHERE applied_so_far >= total) AS settled_on"),
        )
    )


def with_payment_history(labeled_invoices: DataFrame) -> DataFrame:
    """Add point-in-time payment history features, using only what was known before each invoice's issue date.

    An invoice's label is known once it is both issued and due; a late invoice counts as `unsettled`
    until the day it is paid. Events are pre-aggregated per day, so each window partition has at most
    one row per calendar day.
    """
    events_expr = """stack(3,
        issue_date, NULL, 0,
        judged_on, int(was_late), int(was_late),
        if(was_late AND settled_on IS NOT NULL, greatest(settled_on, judged_on), NULL), NULL, -1
    ) AS (day, late, owing)"""
    prior_window = (
        Window.partitionBy("property_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        labeled_invoices.withColumn("judged_on", F.greatest("issue_date", "due_date"))
        .selectExpr("property_id", events_expr)
        .filter("day IS NOT NULL")
        .groupBy("property_id", "day")
        .agg(
            F.count("late").alias("judged"),
            F.sum("late").alias("late"),
            F.sum("owing").alias("owing"),
        )
        .select(
            "property_id",
            F.col("day").alias("issue_date"),
            or_zero(F.sum("judged").over(prior_window)).alias("earlier_invoices"),
            or_zero(F.sum("late").over(prior_window)).alias("earlier_late"),
            or_zero(F.sum("owing").over(prior_window)).alias("unsettled"),
            or_zero(F.last("late", ignorenulls=True).over(prior_window)).alias(
                "last_was_late"
            ),
        )
    )
    return lookup_join(
        labeled_invoices, history, ["property_id", "issue_date"], "inner"
    )


def score_invoices(
    labeled_invoices: DataFrame, properties: DataFrame, split_date: date
) -> DataFrame:
    """Train on invoices issued and due before `split_date`, and predict `risk` for those issued on or after it."""
    enriched = with_payment_history(materialize(labeled_invoices)).join(
        properties, "property_id", "left"
    )
    examples = materialize(
        enriched.select(
            "invoice_id",
            "property_id",
            "issue_date",
            "due_date",
            "was_late",
            _build_features().alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))
    training = examples.filter(
        F.greatest("issue_date", "due_date") < split_date
    ).dropna(subset="was_late")
    training = training.select(
        F.col("was_late").cast("double").alias("label"), "features"
    )
    to_score = examples.filter(F.col("issue_date") >= split_date)
    total_count, late_count = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < late_count < total_count:
        model = LogisticRegression(
            regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ).fit(training)
        scored = model.transform(to_score).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = to_score.withColumn(
            "risk", F.lit((late_count + 1) / (total_count + 2))
        )
    return scored.select("invoice_id", "property_id", "was_late", "risk")


def _build_features() -> Column:
    invoice_count = F.col("earlier_invoices")
    late_count = F.col("earlier_late")
    features = [
        F.log((late_count + 0.5) / (invoice_count - late_count + 1)),
        F.try_divide(late_count, invoice_count),
        invoice_count == 0,
        F.col("last_was_late") > 0,
        F.log1p("unsettled"),
        F.col("due_date") < F.col("issue_date"),
        F.log1p(F.datediff("due_date", "issue_date")),
        *map(F.log1p, ("total", "area_m2", "fiscal_value")),
        *(normalize_text("zone_name") == zone for zone in codes.ZONES.values()),
        *(
            normalize_text("land_use") == land_use
            for land_use in codes.LAND_USES.values()
        ),
    ]
    return F.array(*(or_zero(feature.cast("double")) for feature in features))
