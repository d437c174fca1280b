"""Topic assignment for unlabelled corpora by clustering hashed word vectors. Runs entirely in the JVM.

Each text's distinct words are mapped to a low-dimensional vector by signed feature hashing. These vectors vary mostly
by language, which is already a separate dimension of a data mixture, so each vector's projection onto its language's
mean direction is removed before clustering.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.keyed import lookup_join
from ratebook.sources.scratch import materialize

_DIMENSIONS = 256
_ITERATIONS = 10
_TEXTS_PER_TASK = 15_000
_MAX_BROADCAST_LANGUAGES = 10_000

_SIGNED_VECTOR_SUM_SQL = (
    "array(" + ", ".join(f"sum(signed[{i}])" for i in range(_DIMENSIONS)) + ")"
)
_REMOVE_COMMON_COMPONENT_SQL = """aggregate(
    zip_with(signed, common, (own, shared) -> own * shared), 0D, (total, part) -> total + part,
    along -> zip_with(signed, common, (own, shared) -> own - along * shared))"""


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words on ASCII whitespace and punctuation."""
    return F.array_remove(
        F.split(F.lower(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), ""
    )


def with_signed_vector(rows: DataFrame) -> DataFrame:
    """Add `signed`, the hashed feature vector of `words` used by the topic model. It is null if there are no words."""
    hashing_tf = HashingTF(
        numFeatures=2 * _DIMENSIONS, inputCol="distinct", outputCol="hashed"
    )
    hashed = hashing_tf.transform(
        rows.withColumn("distinct", F.array_distinct("words"))
    )
    with_counts = hashed.withColumn(
        "counts", vector_to_array(F.col("hashed")).cast("array<int>")
    )
    halves = (F.slice("counts", start, _DIMENSIONS) for start in (1, -_DIMENSIONS))
    signed_vector = F.when(
        F.size("words") > 0,
        F.zip_with(*halves, lambda positive, negative: positive - negative),
    )
    return with_counts.select(*rows.columns, signed_vector.alias("signed"))


class TopicModel:
    """K-means model with at most `topics` clusters, fitted on all `rows`.

    `rows` must have `lang` and `signed` columns, and is scanned multiple times.
    """

    def __init__(self, rows: DataFrame, topics: int, seed: int):
        vectors = rows.select("lang", "signed").filter("signed IS NOT NULL")
        vector_sum = array_to_vector(F.expr(_SIGNED_VECTOR_SUM_SQL)).alias("vector")
        normalized_sums = _l2_normalize(
            vectors.groupBy("lang").agg(vector_sum, F.count("*").alias("texts"))
        )
        lang_directions = materialize(
            normalized_sums.select(
                "lang", "texts", vector_to_array(F.col("features")).alias("common")
            )
        )
        num_languages, num_texts = lang_directions.agg(
            F.count("*"), F.sum("texts")
        ).first()
        self._common = lang_directions.drop("texts").hint(
            "broadcast" if num_languages <= _MAX_BROADCAST_LANGUAGES else "merge"
        )
        kmeans = KMeans(
            k=topics, seed=seed, maxIter=_ITERATIONS, predictionCol="cluster"
        )
        self._clusters = (
            kmeans.fit(self._features_in_fixed_order(vectors, num_texts))
            if num_texts
            else None
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Set `topic` to the nearest cluster's id, or null for texts with no words. Requires `lang` and `signed`."""
        if self._clusters is None:
            return rows.withColumn("topic", F.lit(None).cast("string"))
        clustered = self._clusters.transform(self._with_features(rows))
        topic = F.when(F.isnotnull("signed"), F.col("cluster").cast("string"))
        return clustered.withColumn("topic", topic).drop(
            "common", "vector", "features", "cluster"
        )

    def _with_features(self, vectors: DataFrame) -> DataFrame:
        residual = F.coalesce(
            F.expr(_REMOVE_COMMON_COMPONENT_SQL),
            "signed",
            F.array_repeat(F.lit(0.0), _DIMENSIONS),
        )
        return _l2_normalize(
            lookup_join(vectors, self._common, ["lang"]).withColumn(
                "vector", array_to_vector(residual)
            )
        )

    def _features_in_fixed_order(self, vectors: DataFrame, num_texts: int) -> DataFrame:
        """Return the features with deterministic partitioning and row order.

        K-means samples its initial centroids by row position, which must not depend on the corpus's file layout.
        The sort comes last because Spark's optimizer eliminates a sort below a join.
        """
        row_hash = F.xxhash64("lang", "signed")
        return self._with_features(
            vectors.repartition(1 + num_texts // _TEXTS_PER_TASK, row_hash)
        ).sortWithinPartitions(row_hash)


def _l2_normalize(rows: DataFrame) -> DataFrame:
    return Normalizer(inputCol="vector", outputCol="features").transform(rows)
