from collections import Counter

import numpy as np
import pytest

from cofollow.llm import embedding_dedup
from cofollow.llm.cells import Cells
from cofollow.llm.embedding_dedup import cluster_duplicate_embeddings
from cofollow.llm.quantised import QuantisedVectors
from tests.llm.rows import TABLE_SCHEMAS, reference_connected_components


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def assert_equals_brute_force(spark, vectors, labels, tile_rows):
    adjacency = (
        (compute_cosine_similarities(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    actual = cluster_duplicate_embeddings(
        spark.createDataFrame(rows, TABLE_SCHEMAS["embeddings"]), tile_rows=tile_rows
    ).collect()
    assert sorted(actual) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(rows))
    ]


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_cosine_similarity_never_exceeds_quantised_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = np.vstack(
        [rng.normal(size=(150, dimensions)), rng.standard_cauchy((150, dimensions))]
    )
    tile = QuantisedVectors.of(vectors * 10.0 ** rng.integers(-200, 200, (300, 1)))
    slack = tile.cosine_bounds(tile) - compute_cosine_similarities(vectors)
    assert tile.codes.dtype == np.int8
    assert slack.min() >= 0 and slack[:150, :150].max() < 0.03


@pytest.mark.parametrize("tile_rows", [2048, 30, 37, 8])
def test_pairs_near_threshold_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(12, 16))[
        rng.integers(0, 12, 240) * (np.arange(240) % 3 > 0)
    ]
    vectors = (
        (centres + rng.normal(scale=0.17, size=centres.shape))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors = np.vstack([vectors, vectors[[0] * 20 + [1, 2]], 2 * vectors[:6]])
    assert_equals_brute_force(spark, vectors, np.arange(len(vectors)) % 2, tile_rows)


@pytest.mark.parametrize("max_pivots", [1, 5, 1000])
def test_dense_cluster_in_skewed_label_is_counted_once_for_any_partitioning(
    spark, configure, monkeypatch, max_pivots
):
    monkeypatch.setattr(embedding_dedup, "MAX_PIVOT_VALUES", 4 * max_pivots)
    monkeypatch.setattr(embedding_dedup, "_TILES_PER_SHIFT", 3)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = np.random.default_rng(max_pivots)
    vectors = rng.normal(size=(900, 4))
    vectors[:300] = vectors[0] * (1 + rng.normal(scale=0.01, size=(300, 4)))
    vectors = np.vstack([vectors, vectors[::9]]).astype(np.float32).astype(np.float64)
    assert_equals_brute_force(
        spark, vectors, np.minimum(np.arange(len(vectors)) % 10, 1), tile_rows=40
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(1, 0.98), (2, 0.999), (3, 0.98), (8, 0.7), (64, -1)]
)
def test_similar_pairs_are_colocated_in_either_home_cell(dimensions, min_cosine):
    vectors = np.random.default_rng(dimensions).normal(size=(800, dimensions))
    cells = Cells.around(np.vstack([vectors[:40], vectors[:2]]), min_cosine)
    home_cells, probe_mask = cells.place(vectors)
    is_colocated = probe_mask[:, home_cells] | probe_mask[:, home_cells].T
    assert is_colocated[compute_cosine_similarities(vectors) >= min_cosine].all()
    for cell_id in np.unique(home_cells):
        scaled = QuantisedVectors.of(vectors[home_cells == cell_id]).vectors
        assert np.array_equal(
            cells.visits(scaled, cell_id, np.arange(len(cells.pivots))),
            probe_mask[home_cells == cell_id],
        )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.98), (3, 0.999), (64, 0.98), (4, -0.5)]
)
def test_all_pairs_in_cell_core_meet_similarity_threshold(dimensions, min_cosine):
    rng = np.random.default_rng(dimensions)
    noise_scales = rng.uniform(0, np.arccos(min_cosine), (1000, 1))
    vectors = 1 + noise_scales * rng.normal(size=(1000, dimensions))
    cells = Cells.around(vectors[:30], min_cosine)
    home_cells, _ = cells.place(vectors)
    in_core = cells.in_core(vectors, home_cells)
    assert len(cells.pivots) < 30 and 100 < in_core.sum() < 1000
    assert (
        compute_cosine_similarities(vectors)[
            np.outer(in_core, in_core) & (home_cells[:, None] == home_cells)
        ].min()
        >= min_cosine
    )


def test_overlapping_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = (1 + 0.12 * rng.normal(size=(3, 12)))[np.arange(700) % 3]
    vectors = centres + rng.exponential(0.06, (700, 1)) * rng.normal(size=centres.shape)
    vectors = np.vstack([vectors, vectors[::11]]).astype(np.float32).astype(np.float64)
    assert_equals_brute_force(spark, vectors, np.zeros(len(vectors), int), tile_rows=40)


def test_dense_cluster_is_shuffled_with_low_replication(spark, monkeypatch):
    original_fn = embedding_dedup._meetings
    row_counts = []

    def record_row_count(assigned_df, tile_rows):
        replicated_df = original_fn(assigned_df, tile_rows)
        row_counts.append(replicated_df.count())
        return replicated_df

    monkeypatch.setattr(embedding_dedup, "_meetings", record_row_count)
    vectors = (
        (1 + np.random.default_rng(3).normal(scale=0.04, size=(600, 32)))
        .astype(np.float32)
        .astype(np.float64)
    )
    assert_equals_brute_force(spark, vectors, np.zeros(600, int), tile_rows=20)
    assert row_counts[0] < 2 * 600


def test_cells_prune_most_pairs_of_random_vectors():
    vectors = np.random.default_rng(0).normal(size=(3000, 64))
    _, probe_mask = Cells.around(vectors[:1000], 0.98).place(vectors[1000:])
    assert probe_mask.mean() < 0.03


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    invalid_rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons = [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0, 0.0], 1),
        (4, [-1.0, -1.0], 1),
        *invalid_rows,
    ]
    duplicates = [
        (5, [1.0, 1.0], 1),
        (5, [1.0, 1.0], 1),
        (6, [3e38, 3e38], 1),
        (None, [1e-44, 1e-44], 1),
    ]
    actual = cluster_duplicate_embeddings(
        spark.createDataFrame(singletons + duplicates, TABLE_SCHEMAS["embeddings"])
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [(row[0], 0, row[0], True) for row in singletons]
        + [(row[0], 3, 5, row[0] == 5) for row in duplicates]
    )
