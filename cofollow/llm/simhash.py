"""Near-duplicate detection with SimHash (Charikar, 2002), using a binary trie for the Hamming distance join."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cofollow.graph.groups import find_connected_components
from cofollow.llm.columns import get_unique_column_name
from cofollow.llm.hamming_trie import (
    FINGERPRINT_BITS,
    MAX_SUBTREE_SIZE,
    find_hamming_edges,
)
from cofollow.llm.tasks import apply_scalar_udf, to_utf8_bytes
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Small enough that a batch's bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit fingerprint. A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Repeated shingles count once per occurrence. Text with
    fewer than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtree_size: int = MAX_SUBTREE_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, labelling each connected component with its smallest ``doc_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. Null and empty texts share fingerprint 0, which
    is matched like any other. Rows with null ids are clustered too, but ``component_id`` is null only if every id in
    the component is null. Long text is not truncated, and a tied majority vote gives a 0 bit. Every row gets one
    result, including duplicates. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint_column(shingle_words))
    )
    clustered = _find_fingerprint_components(
        fingerprints, "doc_id", max_distance, max_subtree_size
    )
    labelled = join_skewed_to_summary(
        clustered,
        clustered.groupBy("component").agg(F.min("smallest").alias("component_id")),
        "component",
    )
    return fingerprints.join(labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtree_size: int = MAX_SUBTREE_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster: the one with the smallest id, nulls last.

    Rows with the same id are distinguished by a hash of their text. If both match, an arbitrary one is kept.
    """
    key_col = get_unique_column_name(docs, "identity")
    row_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_key.alias(key_col)
    )
    fingerprints = materialize(
        docs.select(sort_key.alias("claim"), _fingerprint_column(shingle_words))
    )
    clusters = _find_fingerprint_components(
        fingerprints, "claim", max_distance, max_subtree_size
    ).groupBy("component")
    canonical_keys = clusters.agg(F.min("smallest")[key_col].alias(key_col)).select(
        key_col
    )
    # Deduplicate and join on the same key column so that the text is shuffled only once.
    return (
        docs.withColumn(key_col, row_key)
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _fingerprint_column(shingle_words: int) -> Column:
    return apply_scalar_udf(
        partial(simhash, shingle_words=shingle_words), to_utf8_bytes(), "BIGINT"
    ).alias("fingerprint")


def _find_fingerprint_components(
    fingerprints: DataFrame, order_col: str, max_distance: int, max_subtree_size: int
) -> DataFrame:
    """Return ``fingerprint, smallest, component``, where ``smallest`` is the minimum ``order_col`` per fingerprint.

    Fingerprints are deduplicated before the trie join.
    """
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias("smallest"))
    )
    components = find_connected_components(
        find_hamming_edges(deduplicated, max_distance, max_subtree_size)
    )
    clustered = deduplicated.join(
        components.selectExpr("uid AS fingerprint", "component"), "fingerprint", "left"
    )
    return materialize(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )
