"""Forecast a property's monthly water consumption, for estimated billing when its meter cannot be read."""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.dates import month_index
from ratebook.sources.scratch import materialize

# Each feature is the median over a set of monthly lags: the previous month, the previous three months, the
# opposite season, and four windows covering the same season a year earlier.
_RECENT_LAGS = [[1], [1, 2, 3], [5, 6, 7]]
_SEASONAL_LAGS = [[10, 11, 12], [11, 12, 13], [12], [1, 11, 12, 13]]
_LAST_YEAR_LAGS = range(1, 13)

# Volumes are normalized by the property's baseline volume, which is floored at this value.
_MIN_BASELINE_M3 = 0.5

# The loss is quadratic for residuals up to this fraction of the baseline, and linear beyond it.
_HUBER_DELTA = 0.1
_IRLS_ITERATIONS = 4
_REGULARIZATION = 1e-4


def forecast_month(
    monthly_usage: DataFrame,
    properties: DataFrame,
    month: date,
    min_history_months: int,
) -> DataFrame:
    """Return predicted and actual consumption in the month containing `month`, for properties with enough history.

    A single linear model, shared by all properties, combines a property's recent months with the same
    season a year earlier. It is trained on every earlier month, with lag features from the months preceding each.
    """
    histories = materialize(
        _build_usage_histories(monthly_usage, month).join(
            properties, "property_id", "left_semi"
        )
    )
    past_months = histories.select(
        "*", F.explode("volumes").alias("months_ago", "observed")
    ).filter("months_ago > 0")
    examples = materialize(
        _with_features(past_months).select(
            "ratios", _ratio_to_baseline(F.col("observed")).alias("label")
        )
    )
    eligible = histories.filter(F.col("history_months") >= min_history_months)
    to_forecast = _with_features(eligible.withColumn("months_ago", F.lit(0)))
    # Fall back to the baseline volume when the labels have no variation to learn from.
    ratio = (
        _ratio_to_baseline(_lagged_median(_LAST_YEAR_LAGS))
        if examples.filter("label > 0 AND label != 1").isEmpty()
        else _fit_huber_regression(examples)
    )
    predicted_m3 = F.greatest(ratio * F.col("usual_m3"), F.lit(0.0))
    return to_forecast.select(
        "property_id", "history_months", predicted_m3.alias("predicted_m3"), "actual_m3"
    )


def _fit_huber_regression(examples: DataFrame) -> Column:
    """Fit a Huber regression by iteratively reweighted least squares (IRLS) and return the predicted ratio column.

    Outliers such as leaks or meter misreads are down-weighted rather than clipped, in both labels and features.
    """
    regression = LinearRegression(
        solver="normal", regParam=_REGULARIZATION, weightCol="weight"
    )
    leverage = F.greatest(F.array_max("ratios"), F.lit(1.0)) ** 2
    predicted = F.lit(1.0)
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / (
            F.greatest(F.abs(F.col("label") - predicted), F.lit(_HUBER_DELTA))
            * leverage
        )
        model = regression.fit(
            examples.withColumns(
                {"features": array_to_vector("ratios"), "weight": weight}
            )
        )
        terms = (
            F.col("ratios")[i] * float(coefficient)
            for i, coefficient in enumerate(model.coefficients)
        )
        predicted = sum(terms, F.lit(model.intercept))
    return predicted


def _build_usage_histories(monthly_usage: DataFrame, month: date) -> DataFrame:
    """Aggregate to one row per property, with `volumes` mapping months before `month` to usage, floored at zero."""
    return (
        monthly_usage.withColumn("ago", month_index(month) - F.col("month_no"))
        .withColumn("used", F.greatest("m3", F.lit(0)).cast("double"))
        .groupBy("property_id")
        .agg(
            F.expr("int(count_if(ago > 0)) AS history_months"),
            F.expr("avg(used) FILTER (WHERE ago > 0) AS mean_m3"),
            F.expr("max(m3) FILTER (WHERE ago = 0) AS actual_m3"),
            F.expr("map_from_entries(collect_list(struct(ago, used))) AS volumes"),
        )
    )


def _with_features(histories: DataFrame) -> DataFrame:
    """Add the baseline `usual_m3` and the lag features as `ratios` to it, as of the start of month `months_ago`.

    Recent lags have a different effect when last year's season is missing, so they get separate coefficients then.
    """
    baseline = F.greatest(
        F.coalesce(_lagged_median(_LAST_YEAR_LAGS), "mean_m3"), F.lit(_MIN_BASELINE_M3)
    )
    recent, seasonal = (
        [_ratio_to_baseline(_lagged_median(lags)) for lags in lag_sets]
        for lag_sets in (_RECENT_LAGS, _SEASONAL_LAGS)
    )
    with_season = [*recent, *seasonal]
    without_season = [*recent, F.lit(1.0)]
    ratios = F.when(
        _lagged_median([11, 12, 13]).isNotNull(),
        F.array(*with_season, *[F.lit(0.0)] * len(without_season)),
    ).otherwise(F.array(*[F.lit(0.0)] * len(with_season), *without_season))
    return histories.withColumn("usual_m3", baseline).withColumn("ratios", ratios)


def _lagged_median(lags: Iterable[int]) -> Column:
    """Return the median volume at the given monthly lags from `months_ago`, or null if all are missing."""
    sorted_volumes_sql = f"sort_array(array_compact(array({', '.join(f'volumes[months_ago + {lag}]' for lag in lags)})))"
    median_sql = "(get(known, int((size(known) - 1) / 2)) + get(known, int(size(known) / 2))) / 2"
    return F.expr(f"transform(array({sorted_volumes_sql}), known -> {median_sql})[0]")


def _ratio_to_baseline(m3: Column) -> Column:
    """Divide a volume by the baseline `usual_m3`, defaulting to 1 when the volume is null."""
    return F.coalesce(m3 / F.col("usual_m3"), F.lit(1.0))
