"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratebook.llm.batches import map_texts
from ratebook.llm.corpus import document_key, filter_kept_documents, text_bytes
from ratebook.llm.pigeonhole import find_hamming_edges
from ratebook.operators.components import connected_components
from ratebook.operators.keyed import lookup_join
from ratebook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: each bit is set if it is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count once per occurrence. A text
    shorter than `shingle_words` is treated as a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_HASH_SEED),
    )
    bit_counts, num_shingles = np.zeros(64, int), 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `doc_id`, `fingerprint`, `component_id` and `kept` for each row.

    Fingerprints within Hamming distance `max_distance` share an edge, and `component_id` is the smallest id in a
    document's connected component. That document is the representative and is flagged `kept`. Only distinct
    fingerprints are searched, so exact duplicates add no search cost.

    Null and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows get the same result.
    A row with a null id is the representative only if all ids in its component are null. Texts are never truncated,
    and other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(document_key(), text_bytes())
    fingerprints = materialize(
        map_texts(
            texts,
            lambda batch: ([simhash(text, shingle_words)] for text in batch),
            "fingerprint long",
        )
    )
    edges = find_hamming_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    clustered = lookup_join(fingerprints, components, ["fingerprint"]).withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    clustered = materialize(clustered)
    representatives = clustered.groupBy("group").agg(
        F.expr("min_by(key, struct(key.doc_id IS NULL, key)) AS leader")
    )
    return lookup_join(clustered, representatives, ["group"]).selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` cluster, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
