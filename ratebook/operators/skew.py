"""Sample-based skew detection: check whether any key has too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: approximate row count at which a key is considered hot and is split across tasks.
HOT_KEY_ROWS_SETTING = "spark.ratebook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

_SAMPLED_ROWS = 20
_SAMPLE_SEED = 7


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold for a hot key."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def sample_rows(df: DataFrame, group_size: int) -> tuple[DataFrame, int]:
    """Return a random sample and the expected number of sampled rows per `group_size` input rows."""
    samples_per_group = min(_SAMPLED_ROWS, group_size)
    return (
        df.sample(fraction=samples_per_group / group_size, seed=_SAMPLE_SEED),
        samples_per_group,
    )


def estimate_rows_if_skewed(df: DataFrame, key: Sequence[str]) -> int:
    """Return the estimated row count if any key is hot, else 0. Reads only key columns and shuffles only a sample."""
    threshold = hot_key_rows(df.sparkSession)
    sample_df, sample_threshold = sample_rows(df.select(*key), threshold)
    max_key_count, sample_size = (
        sample_df.groupBy(*key).count().agg(F.max("count"), F.sum("count")).first()
    )
    return (
        sample_size * threshold // sample_threshold
        if sample_size and max_key_count >= sample_threshold
        else 0
    )


def has_hot_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key is hot, based on a sample."""
    return estimate_rows_if_skewed(df, key) > 0
