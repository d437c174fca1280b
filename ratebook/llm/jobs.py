"""Jobs that run the corpus operators with production settings, each over a full table in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.corpus import is_held_out, read_table
from ratebook.llm.exact_dedup import find_exact_duplicates
from ratebook.llm.jaccard import JaccardConfig, find_jaccard_components
from ratebook.llm.language import predict_languages, train_language_model
from ratebook.llm.licenses import BASE_TIER, detect_licenses
from ratebook.llm.line_templates import TemplateRules, remove_template_lines
from ratebook.llm.max_score import Bm25
from ratebook.llm.mixing import MixtureConfig, compute_sampling_decisions
from ratebook.llm.neighbours import find_nearest_neighbours
from ratebook.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    pack_chunks,
    tokenize_into_chunks,
)
from ratebook.llm.passages import deduplicate_passages
from ratebook.llm.search import search_documents
from ratebook.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicates
from ratebook.llm.toxicity import compute_toxicity_scores
from ratebook.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite_vector,
    scaled_squared_deviation,
    whiten,
)
from ratebook.sources.scratch import materialize


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity probability, with the labelled examples that support it."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return compute_toxicity_scores(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "terms",
        "evidence",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occur in an earlier document, and report their positions."""
    return deduplicate_passages(read_table(spark, data_dir, "documents"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the newest (largest id) in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("key")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on the 75% of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = predict_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def mix_sources(
    spark: SparkSession, data_dir: str, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Decide which documents to sample so that each source, language and topic gets its target share of tokens."""
    return compute_sampling_decisions(read_table(spark, data_dir, "documents"), mixture)


def find_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into training sequences, replacing each chunk's token ids with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_into_chunks(
        docs, tokenizer_file or default_tokenizer_file(), max_tokens
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        ),
        max_tokens,
    )


def group_near_copies(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_template_lines(
    spark: SparkSession, data_dir: str, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove boilerplate lines that match a template shared by many documents."""
    return remove_template_lines(read_table(spark, data_dir, "documents"), rules)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions, and count mentions of the three main licence families."""
    return (
        detect_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter("detections", lambda detection: detection["tier"] == BASE_TIER),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            F.array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def search_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top `k` documents by BM25 for each benchmark item, to detect test set contamination."""
    queries = read_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    results = search_documents(
        read_table(spark, data_dir, "documents"), queries, k, scoring
    )
    return results.withColumnRenamed("query_id", "item_id")


def group_by_jaccard(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its Jaccard similarity component."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), JaccardConfig(shingle_words, percent)
    )


def whiten_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Whiten the embeddings on their top principal components, returning one row per vector and component.

    Values are first quantized to integers as floor(1024 * x) + 100000, so that each vector's `deviation` from the
    mean is exact. `identity_error` measures how far the output covariance is from the identity matrix.
    """
    quantized = F.transform(
        "embedding",
        lambda x: F.try_add(F.floor(x.cast("double") * 1024), F.lit(100_000)),
    )
    finite_vectors = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .filter(is_finite_vector())
    )
    vectors = finite_vectors.withColumn("embedding", quantized)
    model = fit_whitening(vectors, components)
    whitened = materialize(
        whiten(vectors, model).select(
            "vec_id", "whitened", scaled_squared_deviation(model).alias("deviation")
        )
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained().tolist())
        .cast("array<double>")[F.col("index")]
        .alias("explained"),
        F.lit(identity_error(whitened, model.components)).alias("identity_error"),
    )
