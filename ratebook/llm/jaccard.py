"""An exact Jaccard self-join, as the blocked product of the document-by-shingle incidence matrix with its transpose.

Set sizes give a lower bound on the overlap of two matching rows, which is used to prune candidates (following Bayardo,
Ma and Srikant, WWW 2007, and Xiao et al., WWW 2008):

1. A row with too many shingles that occur in no other row cannot match. A sample of the columns is enough to rule out
   most rows.
2. Prefix filtering: the remaining rows sort their columns by ascending frequency. Two matching rows must share a column
   early enough to reach the overlap that their sizes require; these leading columns are the row's prefix.
3. Rows are grouped into blocks of bounded size, and a row is multiplied only with blocks that share a prefix column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ratebook.llm.batches import Batches, map_batches, map_texts, to_star_edges
from ratebook.llm.corpus import document_key, text_bytes, with_join_hint
from ratebook.llm.incidence import compute_overlap_counts
from ratebook.llm.shingles import count_shared_hashes, compute_shingle_sets
from ratebook.operators.components import connected_components
from ratebook.operators.keyed import lookup_join
from ratebook.sources.scratch import materialize

# The two 64-bit halves of a shingle set's 128-bit digest.
_SET_KEY_COLUMNS = ["owner", "check"]
# Short rows count as this many entries, which also bounds the number of rows per block.
_MIN_ROW_WEIGHT = 1_000
_EDGES_PER_BATCH = 50_000


@dataclass(frozen=True)
class JaccardConfig:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80
    block_entries: int = 250_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_entries < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles and blocks must not be empty, and the percentage must lie between 1 and 100"
            )


def find_jaccard_components(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    Each row is first compared with its pivot, the row with the highest `typicality` that shares a prefix column. Rows
    that match the same pivot are not compared with each other, so a large near-duplicate cluster has linear cost.
    Exact duplicates share one matrix row. Shingles are compared by 64-bit hash, and texts are never truncated.

    A null or blank text has no shingles and matches nothing. The threshold is inclusive. Repeated rows get the same
    result. A row with a null id joins a component but does not determine its id. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    profiles = _build_shingle_profiles(docs, config)
    matrix = _IncidenceMatrix(docs, profiles, config)
    pivot_edges = materialize(matrix.links_to_pivots())
    edges = pivot_edges.union(matrix.links_beyond(pivot_edges, spanning=True)).select(
        "row", "other"
    )
    components = (
        connected_components(materialize(edges))
        .toDF("row", "group")
        .join(matrix.rows, "row")
    )
    members = lookup_join(
        profiles.select(*_SET_KEY_COLUMNS, "key.doc_id", "n_shingles"),
        components.select(*_SET_KEY_COLUMNS, "group"),
        _SET_KEY_COLUMNS,
    )
    members = materialize(
        members.withColumns(
            {name: F.when(F.isnull("group"), F.col(name)) for name in _SET_KEY_COLUMNS}
        )
    )
    component_ids = members.groupBy("group", *_SET_KEY_COLUMNS).agg(
        F.min("doc_id").alias("leader")
    )
    return lookup_join(members, component_ids, ["group", *_SET_KEY_COLUMNS]).selectExpr(
        "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, leader) AS component_id"
    )


def find_jaccard_edges(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and the mapping from documents to sets.

    A set's id is the smallest id of a document that has it. Edges have `left_id`, `right_id` (the larger), `overlap`
    and `jaccard`; the mapping has `doc_id` and `set_id`. A cluster's edge count is quadratic in its number of distinct
    sets. Nulls, blank texts and repeated rows are handled as in `find_jaccard_components`.
    """
    profiles = _build_shingle_profiles(docs, config)
    matrix = _IncidenceMatrix(docs, profiles, config)
    set_ids = materialize(
        profiles.groupBy(*_SET_KEY_COLUMNS).agg(F.min("key.doc_id").alias("set_id"))
    )
    row_sets = matrix.rows.join(set_ids, _SET_KEY_COLUMNS).select(
        "row", F.struct("set_id", "size").alias("own")
    )
    set_pairs = lookup_join(
        lookup_join(matrix.links_beyond(None), row_sets, ["row"]),
        row_sets.toDF("other", "partner"),
        ["other"],
    )
    edges = set_pairs.selectExpr(
        "least(own, partner).set_id AS left_id",
        "greatest(own, partner).set_id AS right_id",
        "overlap",
        "overlap / (own.size + partner.size - overlap) AS jaccard",
    )
    members = lookup_join(profiles, set_ids, _SET_KEY_COLUMNS)
    return edges, members.selectExpr(
        "key.doc_id", "if(n_shingles = 0, key.doc_id, set_id) AS set_id"
    )


def _build_shingle_profiles(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return each row's `key`, the digest and size of its shingle set, and its hashes within the sampled range.

    The sampling rate is twice the fraction of unshared shingles that a matching row may have, clamped to 10-100%.
    """
    max_sampled_hash = np.uint64(
        (2**64 - 1) * min(max(2 * (100 - config.percent), 10), 100) // 100
    )

    def profile_texts(texts: list[bytes]) -> Iterator[tuple]:
        for hashes in compute_shingle_sets(texts, config.shingle_words):
            sample_size = np.searchsorted(hashes, max_sampled_hash, "right")
            yield *_digest(hashes), len(hashes), sample_size, hashes[
                :sample_size
            ].tobytes()

    profile_schema = (
        "owner long, check long, n_shingles long, sampled long, sample binary"
    )
    return materialize(
        map_texts(
            docs.select(document_key(), text_bytes()), profile_texts, profile_schema
        )
    )


def _digest(hashes: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxh3_128_digest(hashes), np.int64)


class _IncidenceMatrix:
    """Holds the candidate `rows`, each with its `size` and `columns`, along with their prefixes and pivots."""

    def __init__(self, docs: DataFrame, profiles: DataFrame, config: JaccardConfig):
        self._similarity = config
        self.rows = materialize(self._screened_rows(docs, profiles))
        self._prefixes = materialize(self._prefix_entries())
        column_pivots = self._prefixes.groupBy("column").agg(
            F.max_by("row", "typicality").alias("pivot"), F.max("typicality")
        )
        pivot_candidates = lookup_join(
            self._prefixes.drop("typicality"),
            column_pivots.toDF("column", "pivot", "typicality"),
            ["column"],
        )
        self._pivots = materialize(
            pivot_candidates.groupBy("row", "size").agg(
                F.max_by("pivot", "typicality").alias("pivot")
            )
        )

    def links_to_pivots(self) -> DataFrame:
        """Return an edge for each row that matches its pivot, with the pivot in `other`."""
        non_pivot_rows = self._in_blocks(
            self._pivots.filter("row != pivot").withColumn("cluster", F.col("pivot"))
        )
        tile_assignments = non_pivot_rows.selectExpr(
            "block AS tile", "stack(2, row, 0, pivot, 1) AS (row, side)"
        ).distinct()
        return self._products(tile_assignments, spanning=False)

    def links_beyond(
        self, pivot_edges: DataFrame | None, spanning: bool = False
    ) -> DataFrame:
        """Return all edges, possibly omitting those between rows that `pivot_edges` connects to the same pivot.

        With `spanning`, each tile emits only enough edges to preserve its connected components.
        """
        labelled = self._pivots.withColumn("label", F.col("row"))
        if pivot_edges is not None:
            labelled = labelled.join(pivot_edges, "row", "left").withColumn(
                "label", F.coalesce("other", "row")
            )
        blocked_rows = self._in_blocks(
            labelled.withColumn("cluster", F.expr("xxhash64(pivot, label = pivot)"))
        )
        entries = materialize(
            self._prefixes.join(blocked_rows.select("row", "label", "block"), "row")
        )
        column_labels = entries.groupBy("column").agg(
            F.max_by("label", "typicality").alias("main"),
            F.expr("min(label) < max(label) AS is_mixed"),
        )
        entries = lookup_join(
            entries, column_labels.filter("is_mixed"), ["column"], "inner"
        )
        entries = materialize(
            entries.selectExpr(
                "column", "row", "block", "size", "reach", "label != main AS outside"
            )
        )
        block_bounds = entries.groupBy(
            "column", "outside", F.col("block").alias("other_block")
        ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
        # Rows with a column's main label only need to be compared with rows that have a different label.
        probe_entries = entries.withColumn(
            "outside", F.expr("explode(if(outside, array(true, false), array(true)))")
        )
        tile_assignments = (
            lookup_join(probe_entries, block_bounds, ["column", "outside"], "inner")
            .filter("least_size <= reach AND size <= most_reach")
            .selectExpr(
                "sort_array(array(block, other_block)) AS tile",
                "row",
                "int(block > other_block) AS side",
            )
            .distinct()
            .selectExpr(
                "string(tile) AS tile",
                "row",
                "if(tile[0] = tile[1], NULL, side) AS side",
            )
        )
        return self._products(tile_assignments, spanning)

    def _screened_rows(self, docs: DataFrame, profiles: DataFrame) -> DataFrame:
        percent = self._similarity.percent
        shingle_words = self._similarity.shingle_words
        shared_counts = count_shared_hashes(
            profiles.select("owner", "sample"),
            profiles.agg(F.sum("sampled")).first()[0] or 0,
        )
        distinct_sets = (
            profiles.filter("n_shingles > 0")
            .groupBy(*_SET_KEY_COLUMNS, "n_shingles", "sampled")
            .agg(F.min("key").alias("key"))
        )
        max_overlap = F.expr("n_shingles - sampled + coalesce(shared, 0)")
        candidates = distinct_sets.join(shared_counts, "owner", "left").filter(
            100 * max_overlap >= percent * F.col("n_shingles")
        )
        candidate_keys = with_join_hint(materialize(candidates.select("key")))

        def build_matrix_rows(texts: list[bytes]) -> Iterator[tuple]:
            return (
                (*_digest(hashes), len(hashes), hashes.view(np.int64))
                for hashes in compute_shingle_sets(texts, shingle_words)
            )

        texts = (
            docs.select(document_key(), text_bytes())
            .join(candidate_keys, "key", "left_semi")
            .dropDuplicates(["key"])
        )
        rows = map_texts(
            texts.drop("key"),
            build_matrix_rows,
            "owner long, check long, size long, columns array<long>",
        )
        return rows.withColumn("row", F.monotonically_increasing_id())

    def _prefix_entries(self) -> DataFrame:
        """Return `row`, `size`, `column`, `reach` and `typicality` for each prefix entry.

        `reach` is the maximum size of a matching row if this is the first column the two rows share. `typicality` is
        the mean frequency of the row's columns, counting unshared columns as 0. A hash of the row id breaks ties.
        """
        entries = self.rows.select("row", F.explode("columns").alias("column"))
        percent = self._similarity.percent
        shared_columns = (
            entries.groupBy("column")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        frequency_window = Window.partitionBy("row").orderBy(
            F.desc("holders"), "column"
        )
        unbounded_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            lookup_join(entries, shared_columns, ["column"], "inner")
            .withColumns(
                {
                    "rest": F.row_number().over(frequency_window),
                    "held": F.sum("holders").over(unbounded_window),
                }
            )
            .join(self.rows.select("row", "size"), "row")
            .filter(f"100L * rest >= {percent} * size")
            .selectExpr(
                "row",
                "size",
                "column",
                f"(100L + {percent}) * rest DIV {percent} - size AS reach",
                "held / size * (1 + xxhash64(row) * 1e-25D) AS typicality",
            )
        )

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        """Add a `block` column that hash-partitions each `cluster` into blocks of up to about `block_entries` entries."""
        cluster_weight = F.sum(F.greatest("size", F.lit(_MIN_ROW_WEIGHT)))
        block_counts = rows.groupBy("cluster").agg(
            F.ceil(cluster_weight / self._similarity.block_entries).alias("parts")
        )
        block_id = F.expr("xxhash64(cluster, pmod(xxhash64(row), parts))")
        return lookup_join(rows, block_counts, ["cluster"]).withColumn(
            "block", block_id
        )

    def _products(self, tile_assignments: DataFrame, spanning: bool) -> DataFrame:
        """Return `row`, `other` and `overlap` for the edges between the two sides of each `tile`.

        A tile whose `side` is null is compared with itself.
        """
        tiles = lookup_join(
            tile_assignments, self.rows.select("row", "columns"), ["row"], "inner"
        ).repartition("tile")
        sorted_tiles = tiles.select(
            "tile", "side", "row", "columns"
        ).sortWithinPartitions("tile")
        multiply = partial(_multiply_tiles, self._similarity.percent, spanning)
        return map_batches(sorted_tiles, multiply, "row long, other long, overlap long")


def _multiply_tiles(percent: int, spanning: bool, batches: Batches) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            *key_arrays, columns = batch.columns
            yield from zip(
                *(array.to_pylist() for array in key_arrays),
                columns.to_numpy(zero_copy_only=False),
                strict=True,
            )

    edge_buffer = [np.empty((3, 0), np.int64)]
    buffered_count = 0
    for _, tile in groupby(iter_rows(), itemgetter(0)):
        edge_buffer.append(_find_tile_edges(list(tile), percent, spanning))
        if (
            buffered_count := buffered_count + edge_buffer[-1].shape[1] + 1
        ) >= _EDGES_PER_BATCH:
            yield pa.record_batch(
                list(np.hstack(edge_buffer)), ["row", "other", "overlap"]
            )
            edge_buffer, buffered_count = edge_buffer[:1], 0
    yield pa.record_batch(list(np.hstack(edge_buffer)), ["row", "other", "overlap"])


def _find_tile_edges(tile: list[tuple], percent: int, spanning: bool) -> np.ndarray:
    """Return the two endpoints and the overlap of each edge in a tile. With `spanning`, overlaps are reported as 0."""
    left, right = (
        {row: columns for _, side, row, columns in tile if side != other_side}
        for other_side in (1, 0)
    )
    if not (left and right):
        return np.empty((3, 0), np.int64)
    overlaps = compute_overlap_counts(list(left.values()), list(right.values()))
    size_sums = np.add.outer(*(list(map(len, side.values())) for side in (left, right)))
    is_match = (100 + percent) * overlaps >= percent * size_sums
    match_indices = np.nonzero(
        np.triu(is_match, 1) if left.keys() == right.keys() else is_match
    )
    endpoints = (
        np.array(list(left))[match_indices[0]],
        np.array(list(right))[match_indices[1]],
    )
    if spanning:
        endpoints = to_star_edges(*endpoints)
    return np.stack(
        [
            *endpoints,
            np.zeros_like(endpoints[0]) if spanning else overlaps[match_indices],
        ]
    )
