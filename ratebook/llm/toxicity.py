"""Toxicity scoring by a k-nearest-neighbour (kNN) vote over labelled examples, using TF-IDF cosine similarity.

The vocabulary contains every word in the examples and its stems: fixed-length prefixes that group inflections in any
language. Abusive content is often a few words in a long text, so plain cosine similarity would mostly compare topics.
Terms associated with toxic labels are therefore boosted, as in supervised term weighting (Debole and Sebastiani,
SAC 2003).
"""

import re
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.llm.batches import Batches, map_batches
from ratebook.llm.block_max import BlockMaxIndex, SparseRows
from ratebook.llm.corpus import sample_at_most, text_bytes, deterministic_uniform
from ratebook.llm.words import PUNCTUATION, split_words
from ratebook.sources.scratch import materialize

_NON_ASCII_SEPARATORS = re.compile(r"[^\x00-\x7f\w]+")
_STEM_LENGTHS = (5, 7)
_STEM_MARKER = "*"
_DISTANCE_OFFSET = 0.05

_ODDS_RATIO_PER_BOOST = 5
_MAX_TERM_BOOST = 15.0
# Critical value of the G-test at p = 0.0001.
_SIGNIFICANT_G_STATISTIC = 15.1

_SCORE_SCHEMA = (
    "doc_id long, score double, vote double, terms array<string>, "
    "evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"
)


def compute_toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    max_examples: int = 20_000,
    max_knn_examples: int = 2_000,
    max_knn_bytes: int = 8_000_000,
) -> DataFrame:
    """Score each document's toxicity with a classifier trained on `labels` (`doc_id`, `toxic` 0 or 1).

    Returns `doc_id`, the calibrated probability `score`, the raw `vote`, the highly boosted `terms` found (stems end in
    '*'), and the nearest examples as `evidence`. A term's weight is (1 + ln tf) * (1 + ln((1 + N) / (1 + df))) * its
    boost from `compute_term_boosts`, with N and df computed over all of `docs`.

    Boosts are fitted on a sample of at most `max_examples` labelled documents. The kNN examples are an untruncated
    subsample of at most `max_knn_examples` texts and `max_knn_bytes` in total, which bounds the broadcast size.

    Null labels and labels with no matching document are ignored. Duplicate texts form one example, which is toxic if at
    least half of their labels are. Similarity ties are broken deterministically, so identical texts and duplicate rows
    get the same score. A null or empty text has no neighbours and a vote of 0. With no examples, every score is 0.
    Texts are never truncated, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    schema = StructType.fromDDL(_SCORE_SCHEMA)
    examples = materialize(_sample_labelled_examples(texts, labels, max_examples))
    knn_examples = (
        _sample_knn_examples(examples, max_knn_examples, max_knn_bytes)
        .toArrow()
        .sort_by("text")
    )
    if not knn_examples.num_rows:
        default_score = F.struct(
            "doc_id", F.lit(0.0), F.lit(0.0), F.array(), F.array()
        ).cast(schema)
        return texts.select(default_score.alias("unscored")).select("unscored.*")
    term_counts = count_terms(knn_examples["text"].to_pylist())
    boost_table = compute_term_boosts(examples).toArrow()
    boosts = (
        boost_table["emphasis"]
        .take(pc.index_in(term_counts.vocabulary, boost_table["term"]))
        .fill_null(1)
        .to_numpy()
    )
    doc_freqs = _compute_document_frequencies(texts, term_counts.vocabulary)
    model = KnnClassifier(
        term_counts,
        knn_examples.drop_columns("text"),
        doc_freqs,
        boosts,
        num_neighbours,
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        texts, lambda batches: map(broadcast_model.value.judge, batches), schema
    )


def compute_term_boosts(examples: DataFrame) -> DataFrame:
    """Return `term` and its boost, `emphasis`, for terms associated with toxicity in `examples` (`text`, `toxic`).

    Omitted terms have a boost of 1. The boost grows with the odds ratio and is shrunk towards 1 when the G statistic
    is not significant. Each distinct word in a text is one observation, so a stem counts once per word form in the
    text, and repeating a word has no effect.
    """

    def count_by_label(batches: Batches) -> Batches:
        for batch in batches:
            term_counts = count_terms(batch["text"].to_pylist())
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[term_counts.texts]
            weights = {
                "in_toxic": term_counts.forms * is_toxic,
                "in_clean": term_counts.forms * ~is_toxic,
                "toxic_texts": is_toxic,
            }
            sums = {
                name: np.bincount(term_counts.terms, values).astype(float)
                for name, values in weights.items()
            }
            yield pa.record_batch({"term": term_counts.vocabulary} | sums)

    partial_counts = map_batches(
        examples,
        count_by_label,
        "term string, in_toxic double, in_clean double, toxic_texts double",
    )
    term_stats = materialize(
        partial_counts.groupBy("term").sum().toDF(*partial_counts.columns)
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    word_totals = (
        term_stats.where(~F.col("term").endswith(_STEM_MARKER))
        .agg(F.sum(in_toxic), F.sum(in_clean))
        .first()
    )
    toxic_total, clean_total = (count or 0.0 for count in word_totals)
    total = toxic_total + clean_total
    term_total = in_toxic + in_clean

    def log_likelihood(
        observed: Column, row_total: Column, column_total: float
    ) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed * total / (row_total * column_total)),
        ).otherwise(0)

    g_statistic = 2 * (
        log_likelihood(in_toxic, term_total, toxic_total)
        + log_likelihood(in_clean, term_total, clean_total)
        + log_likelihood(toxic_total - in_toxic, total - term_total, toxic_total)
        + log_likelihood(clean_total - in_clean, total - term_total, clean_total)
    )
    odds_ratio = (
        in_toxic
        * (clean_total - in_clean)
        / ((in_clean + 0.5) * (toxic_total - in_toxic + 0.5))
    )
    raw_boost = F.least(odds_ratio / _ODDS_RATIO_PER_BOOST, F.lit(_MAX_TERM_BOOST))
    confidence = F.least(g_statistic / _SIGNIFICANT_G_STATISTIC, F.lit(1)) ** 4
    return term_stats.where((raw_boost > 1) & (F.col("toxic_texts") > 1)).select(
        "term", (raw_boost**confidence).alias("emphasis")
    )


class TermCounts(NamedTuple):
    """Sparse document-term counts, with one entry per (text, term) pair.

    `texts` holds text indices and `terms` holds indices into `vocabulary`. `times` is the term frequency, and `forms`
    is the number of distinct word forms that map to the term.
    """

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    forms: np.ndarray


def count_terms(texts: list[bytes]) -> TermCounts:
    """Count the words and stems in each text, ordered by text. A word is a lowercased run of letters and digits."""
    normalized = (
        (
            text
            if text.isascii()
            else _NON_ASCII_SEPARATORS.sub(
                " ", text.decode(errors="replace").lower()
            ).encode()
        )
        for text in texts
    )
    tokenized = split_words(list(normalized), PUNCTUATION)
    words, (text_indices, word_codes, word_counts) = (
        tokenized.vocabulary.cast(pa.string()),
        tokenized.frequencies(),
    )
    term_arrays = [words]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), _STEM_MARKER, ""
        )
        term_arrays.append(
            pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
        )
    encoded = pa.concat_arrays(term_arrays).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(term_arrays), len(words))
        .T[word_codes]
    )
    entries = np.nonzero(term_ids >= 0)[0]
    pairs, inverse, form_counts = np.unique(
        text_indices[entries] << 32 | term_ids[term_ids >= 0],
        return_inverse=True,
        return_counts=True,
    )
    return TermCounts(
        encoded.dictionary,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(inverse, word_counts[entries]),
        form_counts,
    )


class KnnClassifier:
    """A kNN classifier over a block-max index, with Platt scaling to convert votes to probabilities.

    `doc_freqs` holds each term's document frequency, followed by the total document count. The calibration is fitted
    on the examples' leave-one-out votes.
    """

    def __init__(
        self,
        term_counts: TermCounts,
        examples: pa.Table,
        doc_freqs: np.ndarray,
        boosts: np.ndarray,
        k: int,
    ):
        self._vocabulary = term_counts.vocabulary
        self._neighbours = k
        self._is_telling = boosts > _MAX_TERM_BOOST / 2
        self._term_weights = (
            1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
        ) * boosts
        self._schema = to_arrow_schema(StructType.fromDDL(_SCORE_SCHEMA))
        # A text's most common term is a proxy for its language, so sorting by it lets searches skip other languages' blocks.
        max_doc_freqs = np.zeros(examples.num_rows)
        np.maximum.at(max_doc_freqs, term_counts.texts, doc_freqs[term_counts.terms])
        order = np.lexsort((examples["toxic"].to_numpy(), max_doc_freqs))
        self._ids, self._toxic = (
            examples[name].to_numpy()[order] for name in ("doc_id", "toxic")
        )
        sizes = np.bincount(term_counts.texts, minlength=len(order))
        self._counts = SparseRows(
            sizes,
            term_counts.terms.astype(np.int32),
            term_counts.times.astype(np.int32),
        ).take(order)

        neighbours, similarities = self._index.nearest(
            self._weighted(self._counts), k + 1
        )
        non_self_indices = np.argsort(
            neighbours == np.arange(len(neighbours))[:, None], axis=1, kind="stable"
        )[:, :k]
        votes = self._votes(
            *(
                np.take_along_axis(values, non_self_indices, 1)
                for values in (neighbours, similarities)
            )
        )
        self._slope, self._intercept = _fit_platt_scaling(votes, self._toxic)

    def __getstate__(self) -> dict:
        """Exclude the index from pickling. It is several times as large as the counts, so each worker rebuilds it."""
        return {name: value for name, value in vars(self).items() if name != "_index"}

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the score, vote, highly boosted terms and evidence for each (`doc_id`, `text`) row in the batch."""
        term_counts = count_terms(batch["text"].to_pylist())
        term_ids = _map_to_vocabulary(self._vocabulary, term_counts)
        sizes = np.bincount(term_counts.texts[term_ids >= 0], minlength=batch.num_rows)
        counts = SparseRows(
            sizes, term_ids[term_ids >= 0], term_counts.times[term_ids >= 0]
        )
        neighbours, similarities = self._index.nearest(
            self._weighted(counts), self._neighbours
        )
        votes = self._votes(neighbours, similarities)
        is_match = similarities > 0
        is_indicative = self._is_telling[counts.terms]
        indicative_counts = np.bincount(
            counts.owners()[is_indicative], minlength=batch.num_rows
        )
        evidence = [
            self._ids[neighbours[is_match]],
            similarities[is_match],
            self._toxic[neighbours[is_match]],
        ]
        columns = [
            batch["doc_id"],
            _sigmoid(self._slope * votes + self._intercept),
            votes,
            _lists(
                self._vocabulary.take(counts.terms[is_indicative]), indicative_counts
            ),
            _lists(
                pa.StructArray.from_arrays(evidence, ["doc_id", "similarity", "toxic"]),
                is_match.sum(axis=1),
            ),
        ]
        return pa.record_batch(columns, self._schema)

    @cached_property
    def _index(self) -> BlockMaxIndex:
        return BlockMaxIndex(self._weighted(self._counts), len(self._vocabulary))

    def _weighted(self, counts: SparseRows) -> SparseRows:
        weights = (1 + np.log(counts.weights)) * self._term_weights[counts.terms]
        row_indices = counts.owners()
        return counts._replace(
            weights=weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        )

    def _votes(self, neighbours: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        weights = (similarities / (1 - similarities + _DISTANCE_OFFSET)) ** 2
        return (weights * self._toxic[neighbours]).sum(axis=1) / np.maximum(
            weights.sum(axis=1), np.finfo(float).tiny
        )


def _sample_labelled_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text`, `doc_id` and `toxic` for a bounded sample of the labelled documents, deduplicated by text."""
    mean_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("int")).alias("share"))
    )
    sample = sample_at_most(
        materialize(mean_labels.join(texts, "doc_id", "left_semi")),
        "doc_id",
        max_examples,
    )
    return (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), (F.avg("share") >= 0.5).alias("toxic"))
    )


def _sample_knn_examples(
    examples: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Take examples in a deterministic pseudo-random order, up to `max_texts` rows and `max_bytes` in total."""
    with_draw = examples.withColumn("draw", deterministic_uniform("text"))
    candidates = with_draw.select("draw", F.length("text").alias("bytes")).where(
        F.col("bytes") <= max_bytes
    )
    running_totals = (
        candidates.orderBy("draw")
        .limit(max_texts)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
    )
    return with_draw.join(
        F.broadcast(running_totals.where(F.col("bytes") <= max_bytes)),
        "draw",
        "left_semi",
    ).drop("draw")


def _compute_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's document frequency, followed by the total document count.

    Counts are pre-aggregated per partition, so each task emits at most one row per term.
    """

    def count_partition(batches: Batches) -> Batches:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            term_ids = _map_to_vocabulary(
                vocabulary, count_terms(batch["text"].to_pylist())
            )
            doc_freqs += np.append(
                np.bincount(term_ids[term_ids >= 0], minlength=len(vocabulary)),
                batch.num_rows,
            )
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "holders"]
        )

    partial_counts = map_batches(
        texts.select("text"), count_partition, "term long, holders long"
    )
    totals = partial_counts.groupBy("term").sum("holders").toArrow()
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), len(vocabulary) + 1
    )


def _map_to_vocabulary(vocabulary: pa.Array, term_counts: TermCounts) -> np.ndarray:
    """Return the index of each entry's term in `vocabulary`, or -1 for out-of-vocabulary terms."""
    return (
        pc.index_in(term_counts.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[term_counts.terms]
    )


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps them finite under perfect separation."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(200):
        predicted = _sigmoid(features @ coefficients)
        hessian = features.T * (predicted * (1 - predicted)) @ features + 1e-3 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        coefficients += step / max(1, np.abs(step).max())
    if coefficients[0] > 0 and is_toxic.any() != is_toxic.all():
        return coefficients
    return np.array([0, np.log(targets.mean() / (1 - targets.mean()))])
