"""Near-duplicate detection using SimHash (Charikar, 2002).

Texts are read once and only their fingerprints are shuffled. Exact duplicates share a fingerprint, which is searched
only once.
"""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.llm.documents import document_key, make_rowwise_arrow_udf, text_bytes
from tillhouse.llm.pigeonring import find_hamming_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_HASHES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text. A bit is set if it is set in over half of the shingle hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle forms one shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint`, `component_id` and `component_size`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, so all empty texts are
    grouped together. Each connected component is identified by its minimum `doc_id`, or null if all its IDs are null.
    """
    members, components = _build_components(docs, shingle_words, max_distance)
    component_id = col("leader.doc_id").alias("component_id")
    return lookup(members, components, ["root"]).select(
        "key.doc_id", "fingerprint", component_id, "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ID in each connected component, breaking ties by content hash."""
    _, components = _build_components(docs, shingle_words, max_distance)
    keyed_docs = docs.select(
        document_key(docs).alias("leader"), struct("*").alias("row")
    )
    tie_breaker = xxhash64(to_json(col("row").dropFields("text")))
    deduplicated = keyed_docs.groupBy("leader").agg(
        min_by("row", tie_breaker).alias("row")
    )
    return deduplicated.join(components, "leader", "left_semi").select("row.*")


def _build_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's component `root` fingerprint, and each component's representative (`leader`) and size."""
    fingerprint = make_rowwise_arrow_udf(
        partial(simhash, shingle_words=shingle_words), "long"
    )(text_bytes())
    doc_fingerprints = materialize(
        docs.select(document_key(docs).alias("key"), fingerprint.alias("fingerprint")),
        "simhashes",
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.select("fingerprint").distinct(), "simhashes"
    )
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    with_roots = lookup(
        doc_fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "simhashes"
    )
    release(doc_fingerprints, distinct_fingerprints, roots)
    representative = F.min(struct(isnull("key.doc_id"), "key"))
    return members, members.groupBy("root").agg(
        representative["key"].alias("leader"), count("*").alias("component_size")
    )
