import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

from cofollow.llm.hamming_trie import _find_subtree_pairs, find_hamming_edges
from cofollow.llm.simhash import drop_near_duplicates, simhash, cluster_by_simhash
from tests.llm.rows import (
    collect_by_id,
    make_documents_df,
    generate_text,
    reference_connected_components,
)

UINT64_MASK = 2**64 - 1


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def make_skewed_fingerprints():
    """Generate chains of fingerprints a few random bit flips apart, plus a large group sharing the top 20 bits."""
    rng, fingerprints = random.Random(4), {0, UINT64_MASK, 1 << 63}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(44), 3)) ^ rng.getrandbits(6) << 38
        for _ in range(250)
    }
    return [fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\v",
        "One",
        "One  TWO",
        "a b c d",
        "É é \x1c x y",
        generate_text(1, 33_000),
    ],
    ids=len,
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) & UINT64_MASK == plain_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "max_subtree"), [(3, 4096), (3, 64), (4, 4096), (1, 4096)]
)
def test_trie_join_components_match_brute_force(spark, max_distance, max_subtree):
    fingerprints = make_skewed_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, max_distance, max_subtree).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_splits_oversized_subtree_until_within_size_limit(spark):
    keys_df = spark.range(3000).selectExpr("0L AS trie", "xxhash64(id) >>> 7 AS key")
    max_size_expr = "max(greatest(size(keys_a), size(keys_b)))"
    max_sizes = [
        pairs_df.selectExpr(max_size_expr).first()[0]
        for pairs_df in _find_subtree_pairs(keys_df, 3, 200)
    ]
    assert max_sizes[:2] == [None, None] and 0 < max_sizes[2] <= 200


def test_clusters_match_brute_force(spark):
    texts = [
        generate_text(doc_id % 12, 600) + " more" * (doc_id // 12) + f" {doc_id % 5}"
        for doc_id in range(70)
    ]
    texts += [None, "", " "]
    fingerprints = list(map(plain_simhash, texts))
    reference_edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in reference_edges)
    clusters = collect_by_id(cluster_by_simhash(make_documents_df(spark, texts)))
    assert [
        clusters[doc_id].fingerprint & UINT64_MASK for doc_id in range(len(texts))
    ] == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in clusters.items()
    } == reference_connected_components(range(len(texts)), reference_edges)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 40) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (5, text_b),
        *[(None, text_c)] * 2,
        (9, text_d),
        (8, text_d),
    ]
    deduplicated = (
        drop_near_duplicates(make_documents_df(spark, [*rows, (11, ""), (10, None)]))
        .select("doc_id", "text")
        .collect()
    )
    assert len(deduplicated) == 5
    assert set(map(tuple, deduplicated)) == {
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, text_d),
        (10, None),
    }
