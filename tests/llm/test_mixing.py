import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cofollow.llm.mixing import (
    balance_sources,
    assign_round_robin_weights,
    compute_document_sizes,
    word_count,
)
from tests.llm.rows import make_documents_df, generate_text

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_capped_targets(sizes, weights, total):
    """Compute per-source targets by capping and redistributing the excess until none exceeds its cap."""
    targets, remaining = {}, set(sizes)
    while remaining:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], 3 * sizes[source])
            for source in capped or remaining
        }
        remaining -= targets.keys()
    return targets


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(3)
    doc_counts = {"Z": 3, "a": 900, "b": 40, "b10": 260, "b9": 100, "é": 1, None: 300}
    rows = [
        (source, int(rng.lognormvariate(4, 1.5)))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [("wordless", 0), ("a", 20_000)]
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SIZES_SCHEMA
    )


@pytest.fixture(scope="module")
def mixed(sizes):
    return (
        balance_sources(sizes, assign_round_robin_weights(sizes, (5, 2, 1)))
        .count_copies(sizes)
        .collect()
    )


def test_caps_targets_and_redistributes_excess(mixed):
    totals = {
        source: sum(row.size for row in rows)
        for source, rows in group_by_source(mixed).items()
    }
    weights = dict(
        zip(
            ["Z", "a", "b", "b10", "b9", "wordless", "é", None],
            [5, 2, 1] * 3,
            strict=False,
        )
    )
    assert {row.source: row.source_size for row in mixed} == totals
    assert {row.source: row.target for row in mixed} == pytest.approx(
        reference_capped_targets(totals, weights, sum(totals.values()))
    )


def test_sampling_rates_satisfy_optimality_conditions(mixed):
    for rows in group_by_source(mixed).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-6, abs=0.02
        )
        if unclipped_rows := [row for row in rows if 1e-9 < row.rate < 3]:
            tilt = math.log(unclipped_rows[0].rate) / unclipped_rows[0].size
            expected_rates = [
                math.exp(min(tilt * row.size, math.log(3))) * (row.size > 0)
                for row in rows
            ]
            assert [row.rate for row in rows] == pytest.approx(expected_rates, abs=1e-6)


def test_rounding_error_is_at_most_half_a_document(mixed):
    for rows in group_by_source(mixed).values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        max_rounded_doc_size = max(
            (row.size for row in rows if 1e-6 < row.rate % 1), default=0
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max_rounded_doc_size / 2 + 1e-6
        )


def test_small_documents_offset_rounding_error_of_large_documents(spark):
    rows = [(source, size) for source in "abc" for size in [10] * 200 + [900, 1000]]
    sizes = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SIZES_SCHEMA
    )
    mixed = (
        balance_sources(sizes, assign_round_robin_weights(sizes, (5, 4, 3)))
        .count_copies(sizes)
        .collect()
    )
    assert all(
        abs(sum(row.taken for row in rows) - rows[0].target) <= 5.01
        for rows in group_by_source(mixed).values()
    )


def test_mix_is_independent_of_partitioning(sizes, mixed):
    repartitioned_df = sizes.repartition(3)
    result_df = balance_sources(
        repartitioned_df, assign_round_robin_weights(repartitioned_df, (5, 2, 1))
    ).count_copies(repartitioned_df)
    assert sorted(result_df.collect()) == sorted(mixed)


def test_repeat_documents_matches_copy_counts_without_python_udfs(spark):
    sources = ["big", "big", "small", "unwanted"] * 20
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_documents_df(
        spark, [*rows, (80, None, "en", "big"), (81, "a b\tc\vd ", "en", "big")]
    )
    sizes = compute_document_sizes(docs, word_count())
    mix = balance_sources(
        sizes,
        spark.createDataFrame([("big", 1), ("small", 2)], "source string, weight int"),
        0.8,
    )
    copy_counts = mix.count_copies(sizes).collect()
    repeated_df = mix.repeat_documents(docs, word_count())
    assert Counter(
        (row.doc_id, row["copy"]) for row in repeated_df.collect()
    ) == Counter(
        (row.doc_id, copy_index + 1)
        for row in copy_counts
        for copy_index in range(row.copies)
    )
    assert {row.doc_id: row.size for row in copy_counts if row.doc_id >= 80} == {
        80: 0,
        81: 3,
    }
    assert repeated_df.filter(F.col("source") == "unwanted").isEmpty()
    assert "Python" not in repeated_df._jdf.queryExecution().executedPlan().toString()
