"""Helpers for building small test corpora. All text, including insults and notices, is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import collect_dicts

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha ing wh".split(),
    "bb": "sch ein ung keit ver ü ö ach tz lich pf ge".split(),
    "cc": "ка ло ми ту ре на вы жи ст по да ще".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row copy score hash content run group topic tokens words draw rank place fingerprint probability sampled "
    "kept lines dropped text_id start length ids labels terms toxic shard term owner size columns whitened entry a.b"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(
    seed: int, num_words: int, lang: str = "aa", full_stops: bool = True
) -> str:
    """Generate a single line of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (full_stops and rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples. The last two fields are optional."""
    records = [dict(zip(_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def embeddings(spark: SparkSession, ids: Iterable, vectors: Iterable) -> DataFrame:
    """Create an embeddings DataFrame from IDs and vectors."""
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns, to test for name collisions."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect rows into a dict keyed by `doc_id`."""
    return {row["doc_id"]: row for row in collect_dicts(df)}


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \n\t\r\n", "aa", None),
    (4, "12 + 34 = 46", "bb", "web"),
    (5, generate_text(5, 80), "aa", "web"),
    (5, generate_text(5, 80), "aa", "web"),
    (6, generate_text(6, 80, "bb"), "bb", "books"),
    (6, generate_text(60, 80, "bb"), "bb", "books"),
    (7, generate_text(7, 60_000), "aa", "books"),
    (8, "x" * 100_000, None, "web"),
    (9, "naïve café 数据 😀 \x00 end", "bb", "web"),
    (None, generate_text(5, 80), "aa", "web"),
    (None, generate_text(11, 80, "cc"), "cc", "web"),
]
