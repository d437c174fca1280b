"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input schema, regardless of column names. Every stage processes full texts of any length, treats null text as empty,
and returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.corpus import is_held_out, read_table
from ratebook.llm.exact_dedup import drop_exact_duplicates
from ratebook.llm.jobs import default_tokenizer_file
from ratebook.llm.language import filter_known_languages, train_language_model
from ratebook.llm.mixing import sample_mixture
from ratebook.llm.packing import pack_chunks, tokenize_into_chunks
from ratebook.llm.simhash import drop_near_duplicates
from ratebook.sources.scratch import materialize, scratch_folder, scratch_in


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the corpus languages.

    Null and empty texts are dropped. Rows with a null `lang` are excluded from training, but they and duplicate rows
    are classified like any other row.
    """
    return filter_known_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null and empty texts compare equal. Duplicate rows collapse to one, and a row with a null id is kept only if none
    of its duplicates has an id.
    """
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked when the SimHash fingerprints of their 4-word shingles differ by at most 4 bits. Texts without
    words are linked to each other. Duplicate rows collapse to one, and a row with a null id is kept only if none of
    its near-duplicates has an id.
    """
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented sources, languages and topics.

    A null source or language is its own category. Texts without words are sampled at their stratum's rate, and
    duplicate rows are kept or dropped together.
    """
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence.

    A null or empty text becomes a single end token. Duplicate rows and rows with a null id are packed like any other,
    and chunks of equal length are placed in a deterministic order. Other columns are dropped.
    """
    return pack_chunks(
        tokenize_into_chunks(docs, default_tokenizer_file()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read.

    A stage's output is cleaned up once the next stage has written its own, so at most two copies exist at a time.
    """
    docs, (*filter_stages, (_, last_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ExitStack() as previous_scratch:
        for _, stage in filter_stages:
            with ExitStack() as current_scratch:
                with scratch_in(current_scratch.enter_context(scratch_folder(spark))):
                    docs = materialize(stage(spark, docs, sf_dir))
                previous_scratch.close()
                previous_scratch.push(current_scratch.pop_all())
        return materialize(last_stage(spark, docs, sf_dir))
