"""Exact deduplication by sorting the texts and comparing adjacent rows byte for byte."""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import map_batches
from ratebook.llm.corpus import document_key, filter_kept_documents, text_or_empty
from ratebook.sources.scratch import materialize

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 32
_RUN_BITS = 33
_KEEP_STRATEGIES = {
    "smallest": (F.min, F.asc_nulls_last),
    "largest": (F.max, F.desc_nulls_last),
}
_RUN_SCHEMA = "key struct<doc_id: long, hash: long>, text_sha256 string, run long, opens_run boolean, edge binary"


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, collapse runs of whitespace and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame, normaliser: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return `key`, `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each row.

    Rows are range-partitioned and each partition is sorted externally. A row extends the current run only if its
    normalised bytes all equal those of the previous row. The partition key consists of the text's prefix, its digest
    and the document id. This keeps the range partitioner's sample small regardless of text length, and avoids skew by
    spreading a large duplicate group over many partitions. The boundary runs of each partition are then compared
    across partitions on their full text.

    Exactly one row per group is `kept`, even if input rows are repeated. Null and empty texts form one group.
    A row with a null id is kept only if its whole group has null ids. Texts are never truncated, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    keep_agg, keep_order = _KEEP_STRATEGIES[keep]
    sorted_docs = (
        docs.select(
            document_key(), normaliser(text_or_empty()).cast("binary").alias("content")
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "place",
            F.concat(
                F.substring("content", 1, _SPLITTER_BYTES), F.unhex("text_sha256")
            ),
        )
        .repartitionByRange("place", "key.doc_id")
        .sortWithinPartitions("content", keep_order("key.doc_id"), "key.hash")
    )
    with_run_ids = materialize(map_batches(sorted_docs, _assign_run_ids, _RUN_SCHEMA))
    members = with_run_ids.filter("edge IS NULL").drop("edge")
    text_window = Window.partitionBy("edge")
    run_window = Window.partitionBy("run")
    boundary_runs = with_run_ids.filter("edge IS NOT NULL").select(
        "run", F.min("run").over(text_window).alias("group")
    )
    group_window = Window.partitionBy("group")
    merged_runs = (
        members.join(boundary_runs, "run")
        .groupBy("group", "run")
        .agg(keep_agg("key.doc_id").alias("keeper"), F.count("*").alias("rows"))
        .select(
            "run",
            keep_agg("keeper").over(group_window).alias("group_keeper"),
            F.sum("rows").over(group_window).alias("group_rows"),
            (
                F.row_number().over(group_window.orderBy(keep_order("keeper"), "run"))
                == 1
            ).alias("opens_group"),
        )
    )
    return members.join(merged_runs, "run", "left").select(
        "key",
        "key.doc_id",
        F.coalesce("group_keeper", keep_agg("key.doc_id").over(run_window)).alias(
            "keep_id"
        ),
        F.coalesce("group_rows", F.count("*").over(run_window)).alias("group_size"),
        F.expr("opens_run AND opens_group IS NOT FALSE").alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normaliser: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, normaliser, keep))


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal texts in a sorted partition.

    The runs with the minimum and maximum partition key each emit an extra row with their full text in `edge`.
    """
    last_run_id, last_text, boundaries = (
        TaskContext.get().partitionId() << _RUN_BITS,
        None,
        [],
    )
    for batch in batches:
        texts = batch["content"]
        partition_keys = batch["place"]
        is_run_start = np.append(
            texts[0].as_py() != last_text, pc.not_equal(texts[1:], texts[:-1])
        )
        run_ids = last_run_id + np.cumsum(is_run_start)
        last_run_id = run_ids[-1]
        last_text = texts[-1].as_py()
        for partition_key in pc.min_max(partition_keys).values():
            index = pc.index(partition_keys, partition_key).as_py()
            boundaries.append(
                (partition_key.as_py(), run_ids[index], texts[index].as_py())
            )
        boundaries = [min(boundaries), max(boundaries)]
        output_batch = pa.record_batch(
            {
                "key": batch["key"],
                "text_sha256": batch["text_sha256"],
                "run": run_ids,
                "opens_run": is_run_start,
                "edge": pa.nulls(len(run_ids), texts.type),
            }
        )
        yield output_batch
    if boundaries:
        yield pa.RecordBatch.from_pylist(
            [{"run": run_id, "edge": text} for _, run_id, text in set(boundaries)],
            output_batch.schema,
        )
