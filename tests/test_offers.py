"""Check that merging lists for viewers is exact and that task size stays bounded as the graph grows."""

import random
from collections import Counter

import pytest

from cofollow import schemas
from cofollow.learning.tastes import train_viewer_recommender
from cofollow.operators import offers
from cofollow.queries.catalog import QUERIES, get_query_sql
from cofollow.recommenders.viewers import merge_seed_lists, recommend_for_viewers
from tests.archives import make_df
from tests.compare import assert_matches_sql, rows_of
from tests.costs import measured


@pytest.fixture
def small_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr(offers, "OFFERS_PER_TASK", (3000, 3000))


def count_offers_per_task(spark, fan_expr, seed_expr):
    """Count merged recommendations per task for 2,000 edges, where no two seed lists share a candidate."""
    edges = spark.range(2000).selectExpr(
        f"{fan_expr} AS fan", f"{seed_expr} AS uid", "false AS is_candidate"
    )
    ranked = spark.range(60_000).selectExpr(
        "'s' || (id DIV 30) AS uid", "'c' || id AS rec_uid", "3L AS overlap"
    )
    return Counter(
        rows_of(merge_seed_lists(edges, ranked).selectExpr("spark_partition_id()"))
    )


def test_merge_has_bounded_task_size_with_skewed_seed(spark, small_tasks):
    counts = count_offers_per_task(spark, "'f' || id", "'s0'")
    assert counts.total() == 60_000 and max(counts.values()) < 4500


def test_merge_has_bounded_task_size_with_skewed_viewer(spark, small_tasks):
    counts = count_offers_per_task(spark, "'bot'", "'s' || id")
    assert counts.total() == 60_000 and max(counts.values()) < 4500


def test_ranking_viewer_lists_has_bounded_task_size(spark, small_tasks):
    streamers = [f"s{n:02d}" for n in range(31)]
    viewers = [f"f{n}" for n in range(2000)]
    follows = [(f"bot{n}", uid) for n in range(3) for uid in streamers] + [
        (uid, "s00") for uid in viewers
    ]
    users = [(uid, 1, 4, 1) for uid in {uid for edge in follows for uid in edge}]
    lists = recommend_for_viewers(
        make_df(spark, users, schemas.USERS),
        make_df(spark, follows, schemas.FOLLOWS),
        1,
    )
    rows = rows_of(lists.selectExpr("*", "spark_partition_id()"))
    expected = [
        (uid, streamers[rank], 3, 1, rank) for uid in viewers for rank in range(1, 31)
    ]
    assert sorted(row[:-1] for row in rows) == sorted(expected)
    assert max(Counter(row[-1] for row in rows).values()) < 4500


def test_viewer_split_across_partitions_gets_one_exact_list(spark, small_tasks):
    follows = [("c1999", f"s{n}", False) for n in range(2000)] + [
        ("c1999", "c1997", True),
        ("fan", "s7", False),
    ]
    edges = make_df(spark, follows, "fan string, uid string, is_candidate boolean")
    entries_expr = "stack(2, 'c' || id, id, 'all', 3L) AS (rec_uid, overlap)"
    ranked = spark.range(2000).selectExpr("'s' || id AS uid", entries_expr)
    assert sorted(rows_of(merge_seed_lists(edges, ranked, 3))) == [
        ("c1999", "all", 6000, 2000, 1),
        ("c1999", "c1996", 1996, 1, 3),
        ("c1999", "c1998", 1998, 1, 2),
        ("fan", "all", 3, 1, 2),
        ("fan", "c7", 7, 1, 1),
    ]


@pytest.mark.parametrize(
    "name", ["candidate_exposure", "recommend_for_viewers", "evaluate_recommendations"]
)
def test_small_task_size_preserves_results(spark, odd_archive, small_tasks, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_archive).toArrow(), odd_archive, get_query_sql(name)
    )


def test_viewer_recommender_avoids_shuffling_exploded_neighbours(
    spark, no_broadcast, tmp_path
):
    rng = random.Random(8)
    seeds = [f"s{n}" for n in range(1000)]
    n_neighbours = 100
    follows = [(f"f{n}", uid) for n in range(1500) for uid in rng.sample(seeds, 10)]
    users = [
        (uid, 1, 4, int(uid in seeds))
        for uid in {uid for edge in follows for uid in edge}
    ]
    graph = make_df(spark, users, schemas.USERS), make_df(
        spark, follows, schemas.FOLLOWS
    )
    events = make_df(spark, [], "src string, dst string, is_follow boolean")
    with measured(spark) as metrics:
        result = train_viewer_recommender(
            *graph, events, 1, str(tmp_path), neighbours=n_neighbours
        )
    assert result.predictions.count() == 1500 * 10
    assert 0 < metrics.shuffled_rows < len(follows) * n_neighbours / 2
