"""Check that approximate results stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cofollow.operators.overlap import CoFollows
from cofollow.queries import estimates, other_lists
from cofollow.queries import shared_sql as sql
from cofollow.sketches import audiences, counting
from tests.archives import make_df
from tests.compare import rows_of, fetch_sql_rows

EDGES_SCHEMA = "fan string, uid string, is_seed boolean, is_candidate boolean"
AUDIENCE_SQL = f"""
WITH {sql.RANKING_CTES}
SELECT src, dst, true, dst IN (SELECT uid FROM candidates) FROM fan_edges WHERE dst IN (SELECT uid FROM seeds)"""


@pytest.fixture(params=["medium_archive", "odd_archive"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_fans_by_account(edges):
    fans = defaultdict(set)
    for fan, uid, *_ in edges:
        fans[uid].add(fan)
    return fans


def fraction_within_tolerance(pairs, rel_tol, abs_tol):
    return np.mean(
        [
            abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
            for estimate, exact in pairs
        ]
    )


def collect_ranked_lists(rows):
    """Return each seed's (candidate, score) pairs, asserting 1-based ranks by descending score, then by id."""
    lists = defaultdict(list)
    for uid, rec_uid, score, rank in sorted(rows, key=lambda row: (-row[2], row[1])):
        lists[uid].append((rec_uid, score))
        assert rank == len(lists[uid]) <= 30 and uid != rec_uid
    return lists


def check_lists(rows, edges):
    fans = group_fans_by_account(edges)
    candidates = {uid for _, uid, _, is_candidate in edges if is_candidate}
    actual = {
        (uid, rec_uid): estimate
        for uid, items in collect_ranked_lists(rows).items()
        for rec_uid, estimate in items
    }
    assert all(
        estimate > 2 and rec_uid in candidates and fans[uid] & fans[rec_uid]
        for (uid, rec_uid), estimate in actual.items()
    )
    assert (
        fraction_within_tolerance(
            [(estimate, len(fans[a] & fans[b])) for (a, b), estimate in actual.items()],
            0.2,
            2,
        )
        >= 0.95
    )
    exact = {
        uid: sorted(
            (-len(fans[uid] & fans[rec_uid]), rec_uid) for rec_uid in candidates - {uid}
        )[:30]
        for uid in list(fans)
    }
    assert (
        np.mean(
            [
                (uid, rec_uid) in actual
                for uid, items in exact.items()
                for neg_overlap, rec_uid in items
                if -neg_overlap >= 5
            ]
        )
        >= 0.9
    )


def check_similarities(rows, edges):
    fans = {
        uid: audience
        for uid, audience in group_fans_by_account(edges).items()
        if len(audience) >= 5
    }
    exact = {
        (a, b): len(fans[a] & fans[b]) / len(fans[a] | fans[b])
        for a, b in combinations(sorted(fans), 2)
    }
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert actual == {
        pair: jaccard for pair, jaccard in exact.items() if jaccard >= 0.2
    }


def test_approx_recommend(spark, folder):
    check_lists(
        rows_of(estimates.approx_recommend(spark, folder)),
        fetch_sql_rows(folder, AUDIENCE_SQL),
    )


def test_approx_recommend_with_bot_sampling(spark, folder, tiny_limits):
    edges = fetch_sql_rows(folder, AUDIENCE_SQL)
    rows = rows_of(audiences.approx_recommend(make_df(spark, edges, EDGES_SCHEMA)))
    check_lists(rows, edges)
    assert (
        rows_of(
            audiences.approx_recommend(make_df(spark, reversed(edges), EDGES_SCHEMA))
        )
        == rows
    )


@pytest.fixture
def walked(monkeypatch):
    """Record the path count of each CoFollows.paths call made during a test."""
    path_counts, original_paths = [], CoFollows.paths
    monkeypatch.setattr(
        CoFollows,
        "paths",
        lambda self, *seeds: path_counts.append(self.n_paths)
        or original_paths(self, *seeds),
    )
    return path_counts


@pytest.mark.parametrize(("n_followed", "most_paths"), [(129, 0.6), (500, 0.1)])
def test_approx_recommend_with_random_follows(spark, walked, n_followed, most_paths):
    rng = random.Random(1)
    edges = [
        (f"f{fan}", f"s{uid}", True, True)
        for fan in range(200)
        for uid in rng.sample(range(1000), n_followed)
    ]
    check_lists(
        rows_of(audiences.approx_recommend(make_df(spark, edges, EDGES_SCHEMA))), edges
    )
    assert sum(walked) < most_paths * 200 * n_followed**2


@pytest.mark.parametrize("prolific_from", [1, 8])
def test_separating_high_degree_fans_preserves_similar_pairs(
    spark, folder, prolific_from
):
    edges = fetch_sql_rows(folder, AUDIENCE_SQL)
    similar_pairs = audiences.find_similar_audiences(
        make_df(spark, edges, EDGES_SCHEMA), prolific_from=prolific_from
    )
    check_similarities(rows_of(similar_pairs), edges)


def test_similar_audiences_skip_paths_through_bots(spark, walked):
    edges = [
        (f"bot{bot}", f"s{uid}", True, True) for bot in range(3) for uid in range(600)
    ]
    edges += [
        (f"f{uid // 2}-{fan}", f"s{uid}", True, True)
        for uid in range(600)
        for fan in range(8)
    ]
    check_similarities(
        rows_of(audiences.find_similar_audiences(make_df(spark, edges, EDGES_SCHEMA))),
        edges,
    )
    assert walked == [300 * 8 * 2 * 2]


def test_similar_audiences(spark, folder):
    check_similarities(
        rows_of(estimates.approx_similar_audiences(spark, folder)),
        fetch_sql_rows(folder, AUDIENCE_SQL),
    )


def test_large_similar_audiences(spark):
    fan_ranges = [
        (0, 9000),
        (0, 9000),
        (3000, 9000),
        (6000, 15_000),
        (0, 1900),
        (0, 700),
        (8500, 20_000),
    ]
    edges = [
        (f"f{fan}", f"s{uid}", True, False)
        for uid, bounds in enumerate(fan_ranges)
        for fan in range(*bounds)
    ]
    check_similarities(
        rows_of(audiences.find_similar_audiences(make_df(spark, edges, EDGES_SCHEMA))),
        edges,
    )


def test_random_walk_scores(spark, folder):
    edges = fetch_sql_rows(folder, AUDIENCE_SQL)
    fan_index, seed_index = (
        {name: n for n, name in enumerate(sorted({edge[side] for edge in edges}))}
        for side in (0, 1)
    )
    adjacency = np.zeros((len(seed_index), len(fan_index)))
    for fan, uid, *_ in edges:
        adjacency[seed_index[uid], fan_index[fan]] = 1
    damped_transition = (
        (adjacency / adjacency.sum(1, keepdims=True))
        @ (adjacency / adjacency.sum(0)).T
        / 2
    )
    probabilities = damped_transition @ np.linalg.inv(
        np.eye(len(seed_index)) - damped_transition
    )

    lists = collect_ranked_lists(
        rows_of(other_lists.random_walk_recommendations(spark, folder))
    )
    candidates = {uid for _, uid, _, is_candidate in edges if is_candidate}
    for uid, row in seed_index.items():
        exact, scores = {
            rec_uid: probabilities[row, seed_index[rec_uid]]
            for rec_uid in candidates - {uid}
        }, dict(lists[uid])
        assert all(
            score > 0 and -1e-12 <= exact[rec_uid] - score <= 0.02
            for rec_uid, score in scores.items()
        )
        assert len(scores) == min(
            30, sum(probability > 1e-14 for probability in exact.values())
        )
        cutoff_score = min(scores.values()) if len(scores) == 30 else 0
        assert all(
            probability <= cutoff_score + 0.02
            for rec_uid, probability in exact.items()
            if rec_uid not in scores
        )


def test_two_hop_reach(spark, folder):
    fans = group_fans_by_account(
        fetch_sql_rows(folder, "SELECT src, dst FROM graph_follows WHERE src <> dst")
    )
    exact = {
        uid: len(audience.union(*(fans.get(fan, ()) for fan in audience)) - {uid})
        for uid, audience in fans.items()
    }
    rows = rows_of(estimates.approx_two_hop_reach(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (uid, len(audience)) for uid, audience in fans.items()
    )
    assert all(estimate >= n_fans for _, n_fans, estimate in rows)
    pairs = [(estimate, exact[uid]) for uid, _, estimate in rows]
    assert (
        fraction_within_tolerance(pairs, 0.1, 2) >= 0.95
        and fraction_within_tolerance(pairs, 0.3, 3) == 1
    )


def test_active_users(spark, folder):
    query = f"""
    WITH {sql.ACTIVITY_CTES}, days AS (SELECT DISTINCT country, active_day AS report_day FROM activity)
    SELECT country, report_day, count(DISTINCT uid) FILTER (active_day = report_day),
           count(DISTINCT uid) FILTER (active_day > report_day - 7), count(DISTINCT uid)
    FROM days JOIN activity USING (country) WHERE report_day - active_day BETWEEN 0 AND 29 GROUP BY ALL"""
    exact = fetch_sql_rows(folder, query)
    rows = rows_of(estimates.approx_active_users(spark, folder))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    pairs = [
        (actual[window], expected[window])
        for actual, expected in zip(rows, exact, strict=True)
        for window in (2, 3, 4)
    ]
    assert (
        fraction_within_tolerance(pairs, 0.05, 2) >= 0.99
        and fraction_within_tolerance(pairs, 0.15, 3) == 1
    )


def test_broadcast_quantiles(spark, folder):
    query = f"""
    WITH {sql.RATINGS_CTES}
    SELECT coalesce(nullif(area, ''), 'unknown'), IF(rating IN ('S', 'A', 'B', 'C', 'D'), rating, 'other'), metric,
           list(amount ORDER BY amount)
    FROM ratings UNPIVOT (amount FOR metric IN (length, watchnumuv, looktime, gold)) WHERE amount >= 0 GROUP BY ALL"""
    rows = rows_of(estimates.approx_broadcast_quantiles(spark, folder))
    for (*key, values), row in zip(fetch_sql_rows(folder, query), rows, strict=True):
        assert row[:4] == (*key, len(values))
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert value in values
            assert bisect_left(values, value) / len(values) <= quantile + 0.01
            assert bisect_right(values, value) / len(values) >= quantile - 0.01


def test_quantiles_of_many_large_values(spark):
    metrics = (f"{10**17} + id AS {name}" for name in counting.BROADCAST_METRICS)
    row = counting.estimate_broadcast_quantiles(
        spark.range(100_000).selectExpr("'' AS area", "'A' AS rating", *metrics)
    ).first()
    assert [value - 10**17 for value in row[4:]] == pytest.approx(
        [50_000, 90_000, 99_000], abs=1000
    )


def check_hot_accounts(rows, events):
    exact = Counter(key for src, dst in events for key in (("src", src), ("dst", dst)))
    actual = {(side, uid): estimate for side, uid, estimate in rows}
    assert actual.keys() >= {
        key for key, count in exact.items() if count >= 0.005 * len(events)
    }
    assert all(exact[key] >= 0.004 * len(events) for key in actual)
    assert all(
        abs(estimate - exact[key]) <= 0.001 * len(events)
        for key, estimate in actual.items()
    )


def test_hot_accounts(spark, folder):
    events = fetch_sql_rows(
        folder, f"WITH {sql.EVENTS_CTES} SELECT src, dst FROM follow_events"
    )
    check_hot_accounts(rows_of(estimates.approx_hot_accounts(spark, folder)), events)


def test_hot_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(200_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'just hot' WHEN id % 251 = 0 THEN 'not hot' ELSE string(id) END AS src",
        "IF(id % 3 = 0, 'star', string(id)) AS dst",
    )
    check_hot_accounts(rows_of(counting.find_heavy_hitters(events)), rows_of(events))
