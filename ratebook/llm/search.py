"""Ranked lexical search: BM25 over an inverted index sharded by document.

Each task indexes the documents it reads, so no text is shuffled and very frequent terms are spread across all
shards. A search shuffles only the compressed posting lists of the query terms. Each shard computes its local top k
using corpus-wide statistics, and the per-shard results are merged.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.llm.batches import Batches, map_batches, find_run_starts
from ratebook.llm.corpus import text_bytes
from ratebook.llm.max_score import Bm25, ShardSearcher
from ratebook.llm.postings import PostingLists, compress_postings
from ratebook.llm.words import PUNCTUATION, split_words
from ratebook.operators.keyed import lookup_join, union_all
from ratebook.sources.scratch import materialize

POSTINGS_PER_SHARD = 2_500_000
QUERIES_PER_BLOCK = 5_000

_INDEX_SCHEMA = "shard long, term binary, df int, headers binary, blocks binary, doc_ids array<long>, lengths array<int>"


def build_index(docs: DataFrame, shard_postings: int = POSTINGS_PER_SHARD) -> DataFrame:
    """Build a full-text inverted index. Write out the result to reuse it; `search_index` takes any number of queries.

    There is one row per `shard` and `term`, with the document frequency `df` and the compressed posting list. Each
    shard also has a metadata row with a null term, holding its sorted `doc_ids` and their `lengths`. A shard is
    flushed once it reaches `shard_postings` postings, so task memory is bounded by that limit and the longest text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes()).where(
        "doc_id IS NOT NULL"
    )
    schema = StructType.fromDDL(_INDEX_SCHEMA)
    return map_batches(
        texts,
        partial(_index_partition, shard_postings, to_arrow_schema(schema)),
        schema,
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Search a saved index as `search_documents` does. Each shard runs about `queries_per_block` queries at a time."""
    if k < 1:
        raise ValueError("k must be at least 1")
    shards = index.where("term IS NULL").select("shard", "doc_ids", "lengths")
    corpus_stats = shards.select(F.explode("lengths").alias("length")).agg(
        F.count("*"), F.sum("length")
    )
    (num_docs, total_terms), query_terms = corpus_stats.first(), materialize(
        _count_query_terms(queries)
    )
    num_blocks = (
        query_terms.select("query_id").distinct().count() // queries_per_block + 1
    )

    doc_freqs = (
        index.join(query_terms.select("term").distinct(), "term")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    weight = F.floor(
        1000 * F.log((2.0 * num_docs + 2) / (2.0 * F.col("df") + 1))
    ) * F.col("times")
    queries_by_term = materialize(
        lookup_join(query_terms, doc_freqs, ["term"], "inner")
        .groupBy(
            "term",
            F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).alias("query_block"),
        )
        .agg(
            F.collect_list(F.struct("query_id", weight.alias("weight"))).alias("askers")
        )
    )
    postings = (
        index.select("shard", "term", "headers", "blocks")
        .join(queries_by_term, "term")
        .drop("term")
    )
    # Compressed posting lists are small relative to their compute cost, so set the partition count explicitly.
    shard_top_k = (
        union_all(
            [
                postings,
                shards.withColumn(
                    "query_block",
                    F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))),
                ),
            ]
        )
        .repartition(max(shards.count(), 1) * num_blocks, "shard", "query_block")
        .groupBy("shard", "query_block")
        .applyInArrow(
            lambda shard: _search_shard(shard, k, scoring, num_docs, total_terms),
            "query_id long, doc_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top `k` documents for each query (`query_id`, `text`) as `query_id`, `rank`, `doc_id`, `score`.

    Text is tokenised on non-alphanumeric ASCII characters, and A-Z is lowercased. A term's weight is 1000 times its
    inverse document frequency, multiplied by its count in the query. Results match exhaustive scoring: only positive
    scores are returned, and ties are broken by the smaller id. Texts are never truncated.

    A null or empty text has no terms: such documents are not counted, and such queries return no results. Rows with a
    null id are ignored. Duplicate document rows count as separate documents; distinct texts with the same query id
    are combined into one query. Other columns are ignored. The result is empty if either input is empty.
    """
    return search_index(materialize(build_index(docs)), queries, k, scoring)


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Count the occurrences (`times`) of each `term` in each query."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"].to_pylist(), PUNCTUATION)
            rows, codes, counts = words.frequencies()
            terms = words.vocabulary.take(codes).cast(pa.binary())
            yield pa.record_batch(
                [batch["query_id"].take(rows), terms, counts],
                ["query_id", "term", "times"],
            )

    texts = (
        queries.select(F.col("query_id").cast("long"), text_bytes())
        .where("query_id IS NOT NULL")
        .distinct()
    )
    term_counts = map_batches(
        texts, count_terms, "query_id long, term binary, times long"
    )
    return term_counts.groupBy("query_id", "term").agg(F.sum("times").alias("times"))


class _BatchPostings(NamedTuple):
    """A batch's documents with at least one term, and their postings keyed by row index and `vocabulary` code."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    frequencies: np.ndarray


def _index_partition(
    shard_postings: int, schema: pa.Schema, batches: Batches
) -> Batches:
    for shard_idx, chunks in enumerate(_count_terms_by_shard(batches, shard_postings)):
        for columns in _build_inverted_index(chunks):
            num_rows = len(next(iter(columns.values())))
            columns["shard"] = np.full(
                num_rows, TaskContext.get().partitionId() << 32 | shard_idx
            )
            yield pa.record_batch(
                [
                    columns.get(field.name, pa.nulls(num_rows, field.type))
                    for field in schema
                ],
                schema,
            )


def _count_terms_by_shard(
    batches: Batches, shard_postings: int
) -> Iterator[list[_BatchPostings]]:
    chunks = []
    for batch in batches:
        words = split_words(batch["text"].to_pylist(), PUNCTUATION)
        if len(words.codes):
            doc_ids, lengths = (
                batch["doc_id"].to_numpy()[words.counts > 0],
                words.counts[words.counts > 0],
            )
            postings = (
                column.astype(np.int32)
                for column in words._replace(counts=lengths).frequencies()
            )
            chunks.append(
                _BatchPostings(
                    doc_ids, lengths.astype(np.int32), words.vocabulary, *postings
                )
            )
        if sum(len(chunk.rows) for chunk in chunks) >= shard_postings:
            yield chunks
            chunks = []
    if chunks:
        yield chunks


def _build_inverted_index(chunks: list[_BatchPostings]) -> Iterator[dict]:
    """Yield the columns of a shard's metadata row, then the columns of its posting lists."""
    doc_ids, lengths, vocabularies, rows, codes, frequencies = zip(*chunks, strict=True)

    def to_global_indices(
        indices: tuple[np.ndarray, ...], targets: tuple
    ) -> np.ndarray:
        offsets = np.cumsum([0, *map(len, targets[:-1])], dtype=np.int32)
        return np.concatenate(
            [
                local_idx + offset
                for local_idx, offset in zip(indices, offsets, strict=True)
            ]
        )

    doc_order = np.argsort(np.concatenate(doc_ids))
    merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
    ordinals = np.argsort(doc_order).astype(np.int32)[to_global_indices(rows, doc_ids)]
    term_ids = merged_vocab.indices.to_numpy()[to_global_indices(codes, vocabularies)]
    order = np.argsort(term_ids.astype(np.int64) << 32 | ordinals)
    list_sizes = np.bincount(term_ids)
    lengths = np.concatenate(lengths)[doc_order]
    yield {"doc_ids": [np.concatenate(doc_ids)[doc_order]], "lengths": [lengths]}
    headers, blocks = compress_postings(
        list_sizes, ordinals[order], np.concatenate(frequencies)[order], lengths
    )
    yield {
        "term": merged_vocab.dictionary,
        "df": list_sizes,
        "headers": headers,
        "blocks": blocks,
    }


def _search_shard(
    shard: pa.Table, k: int, scoring: Bm25, num_docs: int, total_terms: int
) -> pa.Table:
    """Return one shard's top `k` documents for each query in a query block."""
    is_term_row = pc.is_valid(shard["askers"])
    results = [np.empty((3, 0), np.int64)]
    metadata = shard.filter(pc.invert(is_term_row))
    term_rows = shard.filter(is_term_row)
    if term_rows.num_rows:
        doc_ids, lengths = (
            metadata[name][0].values.to_numpy() for name in ("doc_ids", "lengths")
        )
        postings = PostingLists(
            term_rows["headers"].to_pylist(), term_rows["blocks"].to_pylist()
        )
        searcher = ShardSearcher(postings, lengths, scoring, num_docs, total_terms)
        queries_by_term = term_rows["askers"].combine_chunks()
        query_ids, weights = (
            column.to_numpy() for column in queries_by_term.flatten().flatten()
        )
        list_ids = pc.list_parent_indices(queries_by_term).to_numpy()
        order = np.argsort(query_ids)
        for start, end in pairwise([*find_run_starts(query_ids[order]), len(order)]):
            ordinals, scores = searcher.best(
                list_ids[order[start:end]], weights[order[start:end]], k
            )
            results.append(
                np.stack(
                    [
                        np.full(len(ordinals), query_ids[order[start]]),
                        doc_ids[ordinals],
                        scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "doc_id", "score"])
