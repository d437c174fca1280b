"""Language identification with a byte-level CNN applied to sliding windows over each text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import concat_aranges, limit_batch_size, map_texts
from ratebook.llm.byte_cnn import WINDOWS_PER_BATCH, PAD_BYTE, MAX_FILTER_WIDTH, ByteCnn
from ratebook.llm.corpus import text_bytes, deterministic_uniform, text_or_empty
from ratebook.operators.keyed import lookup_join
from ratebook.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

_STRIDE = 128
# Windows overlap so that a filter sees each byte n-gram once.
_WINDOW_BYTES = _STRIDE + MAX_FILTER_WIDTH - 1


class LanguageModel(NamedTuple):
    """A trained language classifier and its class labels. It can be pickled and reused on other corpora."""

    languages: list[str]
    network: ByteCnn

    def predict(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        """Return each text's most likely language and its probability, as a length-weighted mean over all windows."""
        lengths = np.array([max(len(text), 1) for text in texts])
        window_counts = -(-lengths // _STRIDE)
        padded = b"".join(
            _lowercase_and_pad(text, (count + 1) * _STRIDE)
            for text, count in zip(texts, window_counts, strict=True)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(padded, np.uint8), _WINDOW_BYTES
        )[::_STRIDE]
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        weights = (
            np.minimum(
                lengths[text_indices] - concat_aranges(window_counts) * _STRIDE, _STRIDE
            )
            / lengths[text_indices]
        )
        weighted_probs = (
            self.network.probabilities(
                windows[np.arange(len(text_indices)) + text_indices]
            )
            * weights[:, None]
        )
        mean_probs = np.add.reduceat(
            weighted_probs, np.cumsum(window_counts) - window_counts
        )
        # Round away float32 noise, which varies with a window's position in its batch.
        return zip(
            (self.languages[index] for index in mean_probs.argmax(axis=1)),
            mean_probs.max(axis=1).round(4),
            strict=True,
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows that have a non-null `lang` and at least one letter in `text`.

    The training sample has at most `max_examples` distinct texts, balanced across languages regardless of duplicates.
    Each training step uses a batch drawn from all windows of these texts. Increase the sample and model sizes for
    more than about a dozen languages. Empty input returns a model with no languages.
    """
    labelled = docs.select("lang", "text").filter(F.isnotnull("lang") & _has_letter())
    examples = _sample_training_windows(
        _sample_training_texts(labelled, max_examples), steps * WINDOWS_PER_BATCH
    ).collect()
    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    network = ByteCnn(len(languages), filters_per_width, seed)
    if len(languages) > 1:
        windows = b"".join(
            _lowercase_and_pad(row.window, _WINDOW_BYTES) for row in examples
        )
        network.fit(
            np.frombuffer(windows, np.uint8).reshape(-1, _WINDOW_BYTES), labels, steps
        )
    return LanguageModel(languages.tolist(), network)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability `score` for each row, based only on the text.

    A text that is null or has no letters gets 'und' with score 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Repeated rows and rows with a null id get no special handling.
    Texts are never truncated, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select("doc_id", text_bytes(), _has_letter().alias("has_letter"))
    if not model.languages:
        return texts.select(
            "doc_id",
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            F.lit(0.0).alias("score"),
        )
    return map_texts(
        texts, model.predict, "language string, probability double"
    ).select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("language"))
        .otherwise(UNDETERMINED_LANGUAGE)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("probability")).otherwise(0.0).alias("score"),
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents whose predicted language scores at least `min_score`, with all their columns.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(_has_letter())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [probability for _, probability in model.predict(texts.to_pylist())],
            pa.float64(),
        )

    limit_batch_size(docs.sparkSession)
    return docs.filter(_has_letter()).filter(
        score(text_or_empty().cast("binary")) >= min_score
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _lowercase_and_pad(text: bytes, length: int) -> bytes:
    return text.lower().ljust(length, bytes([PAD_BYTE]))


def _sample_training_texts(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Return `lang`, `draw` and `text` for a sample of distinct texts, stratified by language.

    `turn` estimates a text's rank within its language when ordered by `draw`.
    """
    texts = labelled.select(
        "lang", deterministic_uniform("text").alias("draw"), text_bytes()
    )
    distinct_keys = materialize(texts.drop("text").distinct())
    ranked = lookup_join(
        distinct_keys, distinct_keys.groupBy("lang").count(), ["lang"]
    ).withColumn("turn", F.expr("draw * count"))
    sampled_keys = (
        ranked.filter(F.col("turn") < max_examples)
        .orderBy("turn", "lang")
        .limit(max_examples)
    )
    sampled = texts.join(
        F.broadcast(sampled_keys.select("lang", "draw")), ["lang", "draw"]
    )
    return materialize(sampled.dropDuplicates(["lang", "draw"]))


def _sample_training_windows(texts: DataFrame, max_windows: int) -> DataFrame:
    """Return `lang` and `window` for up to `max_windows` windows, sampled evenly across texts regardless of length."""

    def split_into_windows(batch: list[bytes]) -> Iterator[list]:
        return (
            [
                [
                    text[start : start + _WINDOW_BYTES]
                    for start in range(0, len(text), _STRIDE)
                ]
            ]
            for text in batch
        )

    return (
        map_texts(texts, split_into_windows, "windows array<binary>")
        .withColumn("size", F.size("windows"))
        .select(
            "lang", "draw", "size", F.posexplode("windows").alias("number", "window")
        )
        .select(
            "lang",
            "window",
            (deterministic_uniform("draw", "number") * F.col("size")).alias("turn"),
        )
        .orderBy("turn", "lang")
        .limit(max_windows)
    )
