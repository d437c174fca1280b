"""Tests for filtering documents by an operator's results."""

import pytest
from pyspark.sql import functions as F

from ratebook.llm.corpus import document_key, filter_kept_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support.compare import collect_sorted_tuples


def make_findings(docs_df, keep_condition: str):
    return docs_df.select(document_key(), F.expr(keep_condition).alias("kept"))


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_keeps_same_rows_with_and_without_broadcast(spark, max_broadcast_keys):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (2, "", "aa", "books"), EDGE_CASE_ROWS[2]])
    )
    filtered_df = filter_kept_documents(
        docs_df,
        make_findings(docs_df, "doc_id IS NULL OR doc_id NOT IN (3, 7)"),
        max_broadcast_keys,
    )
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        4,
        5,
        6,
        6,
        8,
        9,
    ]
    assert collect_sorted_tuples(filtered_df.filter("doc_id = 2"), "source") == [
        ("books",)
    ]


@pytest.mark.parametrize(("max_broadcast_keys", "shuffled_sides"), [(0, 2), (100, 0)])
def test_shuffles_texts_at_most_once(spark, capsys, max_broadcast_keys, shuffled_sides):
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(20)])
    filter_kept_documents(
        docs_df, make_findings(docs_df, "doc_id < 15"), max_broadcast_keys
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffled_sides
