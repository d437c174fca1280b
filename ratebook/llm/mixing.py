"""Sample a corpus to match target shares of source, language and topic at once. Uses only built-in Spark functions.

Token counts are aggregated per cell, a combination of the three dimensions. Iterative proportional fitting (Deming and
Stephan, 1940) then scales the cells' sampling rates to each dimension's targets in turn, until all targets are met.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import chain
from math import isclose

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.corpus import deterministic_uniform, text_or_empty
from ratebook.llm.topics import TopicModel, with_signed_vector, tokenize_words
from ratebook.operators.keyed import lookup_join, union_all
from ratebook.sources.scratch import materialize

_log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")

# Session config: up to this many cells are fitted in one task without shuffles; above it, fitting uses groupBy + join.
CELLS_PER_TASK_SETTING = "spark.ratebook.mixingCellsPerTask"
_DEFAULT_CELLS_PER_TASK = 200_000
_SWEEPS_PER_CHECK = 5


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and fitting settings for the sample.

    `weights` gives relative token weights by dimension and value, as in `{"lang": {"en": 3, "de": 1}}`; values
    omitted from a listed dimension are excluded, and `None` is the key for null. In other dimensions a value's weight
    is its token count to the power 1 / `temperature`, which upweights rare values. `budget` is the fraction of all
    tokens to keep. Sampling is without replacement: a value with too few tokens is kept in full, and the shortfall is
    redistributed to the others by weight. `topic_column` names the column holding each document's topic; if unset,
    `topics` topics are learned from all documents and one is assigned to each.
    """

    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    temperature: float = 2.0
    budget: float = 0.5
    topic_column: str | None = None
    topics: int = 8
    tolerance: float = 1e-4
    max_sweeps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(DIMENSIONS):
            raise ValueError(f"unknown dimensions: {sorted(unknown)}")
        if not 0 < self.budget <= 1 or self.temperature <= 0:
            raise ValueError(
                "the budget must be above 0 and at most 1, and the temperature above 0"
            )


def compute_sampling_decisions(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `topic`, `tokens`, the cell's `probability` and `sampled` for each row.

    Tokens are words. Null is treated as a regular dimension value. A text without words adds no tokens to its cell
    and is sampled at the cell's rate; a cell without words gets probability 0. The random draw depends only on the id,
    text and seed, so duplicate rows get the same decision. Texts are never truncated, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    materialized = materialize(_build_document_profiles(docs, config).drop("row"))
    profiles = (
        materialized
        if config.topic_column
        else materialize(_fit_topics(materialized, config)(materialized))
    )
    return _with_sampling_decisions(profiles, fit_cell_probabilities(profiles, config))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows sampled by `compute_sampling_decisions`, with all their columns.

    Texts are read twice rather than materialized.
    """
    profiles = _build_document_profiles(docs, config)
    materialized = materialize(profiles.drop("row"))
    with_topic = _fit_topics(materialized, config)
    cells = fit_cell_probabilities(with_topic(materialized), config)
    return (
        _with_sampling_decisions(with_topic(profiles), cells)
        .filter("sampled")
        .select("row.*")
    )


def fit_cell_probabilities(profiles: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each cell's `tokens`, targets and `probability`, given rows of `source`, `lang`, `topic` and `tokens`.

    Fitting converges when every value's expected token count is within tolerance of its target. Conflicting
    targets cannot all be met: fitting then stops once the error no longer improves, logs a warning, and
    favours the source targets, which are scaled last.
    """
    cells = materialize(
        profiles.groupBy(*DIMENSIONS)
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    cell_count, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    single_partition = cell_count <= int(
        cells.sparkSession.conf.get(
            CELLS_PER_TASK_SETTING, str(_DEFAULT_CELLS_PER_TASK)
        )
    )
    for dimension, weights in config.weights.items():
        cells = cells.filter(_lookup_or_zero(weights, F.col(dimension)) > 0)
    cells = _with_token_targets(
        cells.coalesce(1) if single_partition else cells,
        config,
        config.budget * (total_tokens or 0),
    )
    cells = cells.withColumn("rate", F.lit(config.budget))
    error = float("inf")
    for _ in range(0, config.max_sweeps, _SWEEPS_PER_CHECK):
        cells = cells.coalesce(1) if single_partition else cells
        for dimension in DIMENSIONS[::-1] * _SWEEPS_PER_CHECK:
            cells = _rake(cells, dimension, single_partition)
        cells = materialize(cells)
        error, previous_error = (
            _max_relative_error(cells.coalesce(1) if single_partition else cells),
            error,
        )
        if error <= config.tolerance or isclose(error, previous_error, rel_tol=0.01):
            break
    if error > config.tolerance:
        _log.warning(
            "the targets cannot all be met; the worst is missed by %.2f%%", 100 * error
        )
    return cells.withColumn("probability", F.least("rate", F.lit(1.0))).drop("rate")


def _build_document_profiles(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each document as a `row` struct, with its id, cell dimensions, `tokens` count and random `draw`.

    If no topic column is configured, `topic` is left null and the `signed` feature vector for the topic model is added.
    """
    topic_col = F.col(config.topic_column) if config.topic_column else F.lit(None)
    profiles = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        topic_col.cast("string").alias("topic"),
        tokenize_words(text_or_empty()).alias("words"),
        deterministic_uniform("doc_id", text_or_empty(), F.lit(config.seed)).alias(
            "draw"
        ),
    )
    if not config.topic_column:
        profiles = with_signed_vector(profiles)
    return profiles.withColumn("tokens", F.size("words").cast("long")).drop("words")


def _fit_topics(
    profiles: DataFrame, config: MixtureConfig
) -> Callable[[DataFrame], DataFrame]:
    """Fit a topic model on all profiles, unless topics are provided, and return a transform that fills in `topic`."""
    if config.topic_column:
        return lambda df: df
    model = TopicModel(profiles, config.topics, config.seed)
    return lambda df: model.assign(df).drop("signed")


def _with_sampling_decisions(profiles: DataFrame, cells: DataFrame) -> DataFrame:
    return (
        lookup_join(profiles, cells.select(*DIMENSIONS, "probability"), DIMENSIONS)
        .fillna(0.0, ["probability"])
        .withColumn("sampled", F.col("draw") < F.col("probability"))
        .drop("draw")
    )


def _with_token_targets(
    cells: DataFrame, config: MixtureConfig, budget_tokens: float
) -> DataFrame:
    """Add `<dimension>_target`, the target token count for the cell's value. Targets sum to the budget per dimension.

    Uses water-filling: a value's target is its weight times a shared level, capped at its available tokens. The level
    is raised until the uncapped values cover the shortfall of the capped ones.
    """
    marginals = materialize(
        union_all(
            _compute_marginals(cells, dimension, config) for dimension in DIMENSIONS
        )
    )
    levels = dict.fromkeys(DIMENSIONS, 0.0)
    while True:
        requested_tokens = F.col("weight") * _lookup_or_zero(levels, F.col("dimension"))
        is_capped = F.col("tokens") <= requested_tokens
        remaining_budget = budget_tokens - F.sum(
            F.when(is_capped, F.col("tokens")).otherwise(0)
        )
        required_levels = (
            marginals.groupBy("dimension")
            .agg(remaining_budget / F.sum(F.when(~is_capped, F.col("weight"))))
            .collect()
        )
        if not (
            raised_levels := {
                name: level
                for name, level in required_levels
                if level and level > levels[name] * (1 + 1e-9)
            }
        ):
            break
        levels |= raised_levels
    for dimension in DIMENSIONS:
        targets = marginals.filter(F.col("dimension") == dimension).select(
            "value", F.least("tokens", requested_tokens)
        )
        cells = lookup_join(
            cells, targets.toDF(dimension, f"{dimension}_target"), [dimension]
        )
    return cells


def _compute_marginals(
    cells: DataFrame, dimension: str, config: MixtureConfig
) -> DataFrame:
    """Return the total `tokens` and the `weight` for each `value` of a `dimension`."""
    if dimension in config.weights:
        weight = _lookup_or_zero(config.weights[dimension], F.col("value"))
    else:
        weight = F.pow("tokens", F.lit(1 / config.temperature))
    totals = cells.groupBy(F.col(dimension).alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    return totals.withColumns({"dimension": F.lit(dimension), "weight": weight})


def _rake(cells: DataFrame, dimension: str, single_partition: bool) -> DataFrame:
    """Scale the rates of each value's cells towards its target. Cells with a rate below 1 absorb any shortfall."""
    aggregates = {
        "expected": _expected_tokens(),
        "raisable": F.expr("sum(if(rate < 1, tokens * rate, NULL))"),
    }
    if single_partition:
        with_totals = cells.withColumns(
            {
                name: total.over(Window.partitionBy(dimension))
                for name, total in aggregates.items()
            }
        )
    else:
        cells = materialize(cells)
        with_totals = lookup_join(
            cells,
            cells.groupBy(dimension)
            .agg(*aggregates.values())
            .toDF(dimension, *aggregates),
            [dimension],
        )
    target = f"{dimension}_target"
    factor = f"if({target} > expected, 1 + coalesce(({target} - expected) / raisable, 0), {target} / expected)"
    return with_totals.withColumn("rate", F.col("rate") * F.expr(factor)).drop(
        *aggregates
    )


def _max_relative_error(cells: DataFrame) -> float:
    """Return the largest relative error between any value's expected token count and its target."""
    errors = union_all(
        cells.groupBy(dimension).agg(
            F.abs(_expected_tokens() / F.max(f"{dimension}_target") - 1).alias("gap")
        )
        for dimension in DIMENSIONS
    )
    return errors.agg(F.max("gap")).first()[0] or 0.0


def _expected_tokens() -> Column:
    return F.expr("sum(tokens * least(rate, 1))")


def _lookup_or_zero(mapping: Mapping[str | None, float], key: Column) -> Column:
    """Look up a nullable key in `mapping`, defaulting to 0."""
    non_null_items = (item for item in mapping.items() if item[0] is not None)
    mapped_value = F.create_map(*map(F.lit, chain(*non_null_items))).cast(
        "map<string, double>"
    )[key]
    return F.coalesce(
        F.when(key.isNull(), mapping.get(None)).otherwise(mapped_value), F.lit(0.0)
    )
