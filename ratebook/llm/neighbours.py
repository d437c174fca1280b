"""Approximate nearest neighbours by Euclidean distance: LSH tables generate candidates, exact distances rank them."""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.llm.batches import concat_aranges, find_run_starts
from ratebook.llm.corpus import sample_at_most
from ratebook.llm.cross_polytope import CrossPolytopeHash
from ratebook.operators.keyed import lookup_join, union_all
from ratebook.schemas import create_empty_df
from ratebook.sources.scratch import materialize

_log = logging.getLogger(__name__)

_BUCKET_ROWS = 64
_MAX_PROBES = 64
# Shuffling a vector and serializing it to Python costs roughly as much as this many comparisons in a matrix product.
_COMPARISONS_PER_ROW = 500
_VALUES_PER_TASK = 2_000_000
_TILE_KEY_COLUMNS = ["bucket", "member_block", "query_block"]
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PAIR_SCHEMA = "query_id long, vec_id long, score double"

# Query ids, vector ids and their distances.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_PAIRS = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    max_tables: int = 16,
    target_recall: float = 0.97,
    calibration_queries: int = 200,
    shape_sample: int = 2_000,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest: `query_id`, 1-based `rank`, `vec_id` and exact distance `score`.

    Both DataFrames have `vec_id` and `embedding`. A query never matches its own id, and ties go to the smaller id.
    All vectors are indexed. The numbers of buckets, tables and probes are tuned on at most `calibration_queries`
    queries to reach `target_recall` against brute-force results. Each table shuffles every vector once, each probe
    shuffles every query, and both add candidates, so the combination with the lowest shuffle and comparison cost is
    used. A query with fewer than `k` candidates falls back to a full scan. Skewed buckets are split into blocks of
    `block_rows`. At most `shape_sample` vectors are used to centre and scale the hash and to estimate candidate counts.

    Distances require equal dimensionality, so each vector length is searched separately. Rows with a null id are
    dropped, as are vectors that are null, all zero, non-finite or contain a null. Duplicate ids keep the smallest
    vector. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    vectors, queries, dim_col = (
        _select_valid_vectors(vectors),
        materialize(_select_valid_vectors(queries)),
        F.size("embedding"),
    )
    tuning = _TuningConfig(
        max_tables, target_recall, calibration_queries, shape_sample, block_rows, seed
    )
    results = [
        _search(
            vectors.filter(dim_col == dim),
            queries.filter(dim_col == dim),
            dim,
            count,
            k,
            tuning,
        )
        for dim, count in queries.groupBy(dim_col).count().collect()
    ]
    return union_all(results or [create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)])


def choose_table_count(
    required_probes: dict[int, int],
    candidate_fractions: np.ndarray,
    vectors: int,
    queries: int,
) -> int:
    """Return the lowest-cost table count, given the probes each count requires and `CrossPolytopeHash.shares_met`.

    Comparisons grow with the product of both sides and shuffled rows with their sum, so larger searches use more tables.
    """

    def estimate_cost(tables: int) -> float:
        comparisons = (
            candidate_fractions[tables - 1, required_probes[tables] - 1]
            * vectors
            * queries
        )
        return (
            tables * (vectors + queries * required_probes[tables])
            + comparisons / _COMPARISONS_PER_ROW
        )

    return min(required_probes, key=estimate_cost)


class _TuningConfig(NamedTuple):
    max_tables: int
    target_recall: float
    calibration_queries: int
    shape_sample: int
    block_rows: int
    seed: int


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    dim: int,
    query_count: int,
    k: int,
    tuning: _TuningConfig,
) -> DataFrame:
    """Find the nearest neighbours among valid vectors that all have `dim` dimensions."""
    (
        max_tables,
        target_recall,
        calibration_queries,
        shape_sample,
        block_rows,
        seed,
    ), vector_count = (tuning, vectors.count())
    if not vector_count:
        return create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)
    query_sample = materialize(
        sample_at_most(queries, "vec_id", calibration_queries, query_count)
    )
    ground_truth = _collect_neighbour_vectors(
        materialize(
            _brute_force_search(vectors, query_sample.toArrow(), k, block_rows)
        ),
        query_sample,
        vectors,
    )
    vector_sample = _to_matrix(
        sample_at_most(vectors, "vec_id", shape_sample, vector_count).toArrow()[
            "embedding"
        ]
    )
    for bits in range((vector_count // _BUCKET_ROWS).bit_length(), -1, -1):
        hasher = CrossPolytopeHash(
            np.unique(vector_sample, axis=0), max_tables, bits, seed
        )
        if required_probes := _estimate_required_probes(
            hasher, ground_truth, target_recall
        ):
            break
    candidate_fractions = hasher.shares_met(
        np.concatenate([query for query, _ in ground_truth] or [vector_sample[:1]]),
        vector_sample,
        _MAX_PROBES,
    )
    tables = choose_table_count(
        required_probes, candidate_fractions, vector_count, query_count
    )
    hasher = hasher.first_tables(tables)
    probes = required_probes[tables]
    _log.info(
        "probing %d of %d buckets in each of %d tables", probes, 2**hasher.bits, tables
    )
    _log.info(
        "making about %.1f%% of the comparisons of brute force",
        100 * candidate_fractions[tables - 1, probes - 1],
    )

    # Vectors are hashed twice, once to size the buckets and once to fill them, to avoid materializing a full copy.
    members = _limit_duplicate_vectors(vectors, k + 1)
    hashed_queries = materialize(_with_buckets(queries, hasher, probes))
    search = partial(
        _search_buckets,
        k=k,
        block_rows=block_rows,
        task_rows=max(_VALUES_PER_TASK // dim, block_rows),
    )
    results = materialize(search(_with_buckets(members, hasher, 1), hashed_queries))
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results
    single_bucket_dfs = (
        df.withColumn("buckets", F.array(F.lit(0)))
        for df in (members, incomplete_queries)
    )
    return results.join(complete_ids, "query_id", "left_semi").unionByName(
        search(*single_bucket_dfs)
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Only the ids are shuffled unless there are duplicates."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    valid_df = df.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")
    if df.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_df
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most `max_copies` of each vector. Identical vectors always tie, so only the smallest ids can be returned.

    Copies are ranked within a 128-bit digest, and only the digests over the limit are joined back.
    """
    with_digest = vectors.withColumn(
        "digest", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    )
    copy_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = with_digest.select(
        "digest", F.col("vec_id").alias("first_surplus"), copy_number.alias("copy")
    )
    cutoffs = materialize(ranked.filter(F.col("copy") == max_copies + 1).drop("copy"))
    retained = lookup_join(with_digest, cutoffs, ["digest"]).filter(
        "first_surplus IS NULL OR vec_id < first_surplus"
    )
    return retained.select(*vectors.columns)


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, k: int, block_rows: int
) -> DataFrame:
    """Return exact neighbours for a bounded set of queries, which are sent to every task to avoid shuffling vectors."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _EMPTY_PAIRS
        for batch in batches:
            candidates = [top_k]
            for start in range(0, batch.num_rows, block_rows):
                ids, embeddings = batch.slice(start, block_rows).columns
                candidates.append(
                    _nearest_in_tile(
                        query_ids,
                        query_matrix,
                        ids.to_numpy(),
                        _to_matrix(embeddings),
                        k,
                    )
                )
            top_k = _top_k_per_query(candidates, k)
        yield from _pairs_to_table(top_k).to_batches()

    return _rank_top_k(vectors.mapInArrow(scan_partition, _PAIR_SCHEMA), k)


def _collect_neighbour_vectors(
    results: DataFrame, queries: DataFrame, vectors: DataFrame
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collect each query's vector and its neighbours' vectors to the driver. The query set must be bounded."""
    query_results = results.join(queries.toDF("query_id", "query"), "query_id").select(
        "query_id", "query", "vec_id"
    )
    pairs = (
        vectors.join(F.broadcast(query_results), "vec_id").toArrow().sort_by("query_id")
    )
    bounds = [*find_run_starts(pairs["query_id"].to_numpy()), len(pairs)]
    return [
        (
            _to_matrix(pairs["query"][start : start + 1]),
            _to_matrix(pairs["embedding"][start:end]),
        )
        for start, end in pairwise(bounds)
    ]


def _estimate_required_probes(
    hasher: CrossPolytopeHash,
    ground_truth: list[tuple[np.ndarray, np.ndarray]],
    recall: float,
) -> dict[int, int]:
    """Map each table count that can reach `recall` to the number of probes it requires per table."""
    probes_per_neighbour = []
    for query, neighbours in ground_truth:
        is_hit = np.logical_or.accumulate(
            hasher.buckets(neighbours) == hasher.buckets(query, _MAX_PROBES), axis=1
        )
        probes_per_neighbour.extend(
            np.where(is_hit.any(axis=2), is_hit.argmax(axis=2), _MAX_PROBES) + 1
        )
    probes_at_recall = np.quantile(
        probes_per_neighbour or [[1]], recall, axis=0, method="higher"
    )
    return {
        tables: int(probes)
        for tables, probes in enumerate(probes_at_recall, 1)
        if probes <= _MAX_PROBES
    }


def _with_buckets(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = hasher.buckets(_to_matrix(batch["embedding"]), probes)
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )
            yield batch.append_column(
                "buckets", bucket_lists.cast(pa.list_(pa.int64()))
            )

    schema = StructType([*df.schema, *StructType.fromDDL("buckets array<long>")])
    return df.mapInArrow(add_buckets, schema)


def _search_buckets(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int, task_rows: int
) -> DataFrame:
    """Return each query's `k` nearest among the vectors that share one of its `buckets`.

    Both sides of a skewed bucket are split into blocks, and each (member block, query block) pair forms a tile. Tiles
    are hashed into groups of about `task_rows` rows, which bounds the number of vectors a task holds at a time.
    """
    is_query = F.col("is_query")
    entries = (
        vectors.withColumn("is_query", F.lit(False))
        .unionByName(queries.withColumn("is_query", F.lit(True)))
        .select("vec_id", "embedding", "is_query", F.explode("buckets").alias("bucket"))
    )
    member_count = F.count_if(~is_query)
    query_count = F.count_if(is_query)
    member_blocks, query_blocks = (
        F.greatest(F.ceil(row_count / block_rows), F.lit(1))
        for row_count in (member_count, query_count)
    )
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(
            member_blocks.alias("member_blocks"),
            query_blocks.alias("query_blocks"),
            (member_count * query_blocks + query_count * member_blocks).alias("rows"),
        )
    )
    group_count = (bucket_sizes.agg(F.sum("rows")).first()[0] or 0) // task_rows + 1
    skewed_buckets = materialize(
        bucket_sizes.filter("member_blocks > 1 OR query_blocks > 1").drop("rows")
    )

    def assign_blocks(count_column: str, is_salted_side: Column) -> Column:
        block_count = F.coalesce(count_column, F.lit(1))
        hashed_block = F.array(F.pmod(F.xxhash64("vec_id"), block_count))
        return F.explode(
            F.when(is_salted_side, hashed_block).otherwise(
                F.sequence(F.lit(0), block_count - 1)
            )
        )

    pairs = (
        lookup_join(entries, skewed_buckets, ["bucket"])
        .withColumn("member_block", assign_blocks("member_blocks", ~is_query))
        .withColumn("query_block", assign_blocks("query_blocks", is_query))
        .select(
            F.pmod(F.xxhash64(*_TILE_KEY_COLUMNS), F.lit(group_count)).alias("group"),
            *_TILE_KEY_COLUMNS,
            "is_query",
            "vec_id",
            "embedding",
        )
        .groupBy("group")
        .applyInArrow(lambda tiles: _search_tiles(tiles, k), _PAIR_SCHEMA)
    )
    return _rank_top_k(
        pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_tiles(tiles: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbours across all tiles in a group."""
    tiles = tiles.sort_by(
        [(name, "ascending") for name in [*_TILE_KEY_COLUMNS, "is_query"]]
    )
    ids = tiles["vec_id"].to_numpy()
    is_query = tiles["is_query"].to_numpy()
    vectors = _to_matrix(tiles["embedding"])
    candidates = [_EMPTY_PAIRS]
    for start, end in pairwise(
        [
            *find_run_starts(*(tiles[name].to_numpy() for name in _TILE_KEY_COLUMNS)),
            len(ids),
        ]
    ):
        query_start = end - np.count_nonzero(is_query[start:end])
        if start < query_start < end:
            member_rows = slice(start, query_start)
            query_rows = slice(query_start, end)
            candidates.append(
                _nearest_in_tile(
                    ids[query_rows],
                    vectors[query_rows],
                    ids[member_rows],
                    vectors[member_rows],
                    k,
                )
            )
    return _pairs_to_table(_top_k_per_query(candidates, k))


def _nearest_in_tile(
    query_ids: np.ndarray,
    queries: np.ndarray,
    member_ids: np.ndarray,
    members: np.ndarray,
    k: int,
) -> Pairs:
    """Prune pairs with one matrix product, then compute exact distances for the top `k`, allowing for rounding error."""
    query_sq_norms = (queries**2).sum(axis=1, keepdims=True)
    member_sq_norms = (members**2).sum(axis=1)
    is_self = query_ids[:, None] == member_ids
    approx_scores = np.where(is_self, np.inf, member_sq_norms - 2 * queries @ members.T)
    kth = min(k, len(members)) - 1
    threshold = np.partition(approx_scores, kth, axis=1)[:, [kth]] + 1e-10 * (
        query_sq_norms + member_sq_norms.max()
    )
    query_idx, member_idx = np.nonzero((approx_scores <= threshold) & ~is_self)
    chunk_size = max(_VALUES_PER_TASK // queries.shape[1], 1)
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = np.sqrt(
            ((queries[query_idx[chunk]] - members[member_idx[chunk]]) ** 2).sum(axis=1)
        )
    pairs = query_ids[query_idx], member_ids[member_idx], distances
    return _top_k_per_query([pairs], k) if len(query_idx) > k * len(queries) else pairs


def _top_k_per_query(candidates: list[Pairs], k: int) -> Pairs:
    """Deduplicate the candidate pairs and return the `k` nearest for each query."""
    query_ids, ids, distances = map(np.concatenate, zip(*candidates, strict=True))
    order = np.lexsort((ids, distances, query_ids))
    order = order[find_run_starts(query_ids[order], ids[order])]
    top_k = order[
        concat_aranges(np.diff(find_run_starts(query_ids[order]), append=len(order)))
        < k
    ]
    return query_ids[top_k], ids[top_k], distances[top_k]


def _pairs_to_table(pairs: Pairs) -> pa.Table:
    return pa.table(list(pairs), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
