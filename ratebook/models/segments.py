"""Cluster properties into segments by seasonal water consumption."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.dates import month_index
from ratebook.session import run_concurrently
from ratebook.sources.scratch import materialize

_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# A single k-means run can waste a cluster on a few outliers from misread meters, so keep the best of several seeds.
_SEEDS = (1, 2, 3)
_TOLERANCE = 1e-3


def compute_quarterly_shares(
    monthly_consumption: DataFrame, year_start: date
) -> DataFrame:
    """Compute each quarter's share of a property's consumption in the twelve months from `year_start`.

    Negative monthly values are clipped to 0. Properties with a missing month or no consumption are excluded.
    """
    offset = F.col("month_no") - month_index(year_start)
    clipped_m3 = F.greatest("m3", F.lit(0))
    shares = []
    for quarter_start in range(0, 12, 3):
        start, end = (
            _MONTH_NAMES[(year_start.month - 1 + months) % 12]
            for months in (quarter_start, quarter_start + 2)
        )
        quarter_m3 = F.sum(
            F.when(offset.between(quarter_start, quarter_start + 2), clipped_m3)
        )
        shares.append(
            F.try_divide(
                quarter_m3.cast("double"), F.sum(clipped_m3).cast("double")
            ).alias(f"share_{start}_{end}")
        )
    return (
        monthly_consumption.filter(offset.between(0, 11))
        .groupBy("property_id")
        .agg(
            ((F.count("*") == 12) & (F.sum(clipped_m3) > 0)).alias("complete"), *shares
        )
        .filter("complete")
        .drop("complete")
    )


def with_segments(shares: DataFrame, num_segments: int) -> DataFrame:
    """Add each property's `segment` by running k-means on the output of `compute_quarterly_shares`."""
    points = materialize(shares).withColumn(
        "features", array_to_vector(F.array(*shares.columns[1:]))
    )
    if points.isEmpty():
        return points.drop("features").withColumn("segment", F.lit(0))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=_TOLERANCE, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
