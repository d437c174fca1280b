"""Tests for the Bloom prefilter, which prunes history by batch key before the shuffle without changing results."""

import pytest
from ratebook.operators.bloom import bloom_prefilter


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(2**21, 0), (256, 500), (1, 99_000)]
)
def test_no_false_negatives_at_any_filter_saturation(spark, words, most_strangers):
    history_df = spark.range(100_000).selectExpr(
        "id", "nullif(id, 0) AS key", "string(id % 7) AS kind"
    )
    filtered_df = bloom_prefilter(
        history_df, history_df.filter("id % 100 = 0"), ["key", "kind"], words
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 100 = 0)", "count_if(id % 100 > 0)"
    ).first()
    assert true_positives == 1000 and false_positives <= most_strangers
