import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.operators import overlap
from cofollow.operators.overlap import CoFollows
from cofollow.operators.recommend import Recommender, collect_rec_lists, recommend
from cofollow.operators.roles import build_audience_edges
from cofollow.operators.serving import build_serving_rows
from cofollow.queries.catalog import QUERIES, get_query_sql
from tests.archives import SINCE_MS, make_df, write_archive
from tests.compare import assert_matches_sql, brute_force_lists, rows_of

# uid: (last_active_ms, level, flag, accounts followed). The activity cutoff is 1000.
ACCOUNTS = {
    "a": (1000, 4, None, "c1"),
    "c1": (2000, 10, 1, ""),
    "c2": (2000, 4, 1, "a c2"),
    "c3": (2000, 10, 1, ""),
    "c4": (2000, 10, 0, ""),
    "c5": (2000, 3, 1, ""),
    "c6": (999, 10, 1, ""),
    "f1": (2000, None, None, "a c1 c2 c3 c4 c5 c6"),
    "f2": (2000, None, None, "a c1 c2 c3 c4 c5 c6"),
    "f3": (1000, None, None, "a c1 c2 c4 c5 c6"),
    "f4": (999, None, None, "a c3"),
}


@pytest.fixture
def worked_example(spark):
    users = [(uid, *attrs[:3]) for uid, attrs in ACCOUNTS.items()]
    follows = [
        (uid, dst) for uid, attrs in ACCOUNTS.items() for dst in attrs[3].split()
    ]
    return make_df(spark, users, schemas.USERS), make_df(
        spark, follows, schemas.FOLLOWS
    )


def test_threshold_boundaries_self_follows_and_ties(worked_example):
    assert rows_of(recommend(*worked_example, since_ms=1000)) == [
        ("a", "c1", 3, 2),
        ("a", "c2", 4, 1),
        ("c1", "c2", 3, 1),
        ("c2", "c1", 3, 1),
        ("c4", "c1", 3, 1),
        ("c4", "c2", 3, 2),
    ]


def test_one_item_lists_are_not_served(worked_example):
    served = build_serving_rows(
        collect_rec_lists(recommend(*worked_example, since_ms=1000)), "key:"
    )
    assert rows_of(served) == [
        ("key:a", ["c2", "c1"], 2_592_000),
        ("key:c4", ["c1", "c2"], 2_592_000),
    ]


def test_explicit_seeds_skip_eligibility_checks(spark, worked_example):
    seeds = make_df(spark, [("c5",), ("c6",), ("c6",), ("nobody",)], "uid string")
    lists = collect_rec_lists(recommend(*worked_example, since_ms=1000, seeds=seeds))
    assert rows_of(lists) == [("c5", ["c1", "c2"]), ("c6", ["c1", "c2"])]


@given(
    rng=st.randoms(use_true_random=True),
    bots=st.integers(1, 8),
    min_overlap=st.integers(0, 3),
    k=st.integers(1, 4),
)
def test_tiling_and_supernode_handling_match_brute_force(
    spark, tiny_limits, rng, bots, min_overlap, k
):
    seeds = [str(n) for n in range(25)]
    candidates = rng.sample(seeds, 18)
    follow_prob_by_fan = {
        f"bot{n}": rng.choice([0.5, 0.9, 1]) for n in range(bots)
    } | dict.fromkeys(seeds, 0.12)
    follows = [
        (fan, seed)
        for fan, prob in follow_prob_by_fan.items()
        for seed in seeds
        if rng.random() < prob
    ]
    users = [
        (uid, 1, 4 if uid in seeds else None, int(uid in candidates))
        for uid in follow_prob_by_fan
    ]
    ranked = recommend(
        make_df(spark, users, schemas.USERS),
        make_df(spark, follows, schemas.FOLLOWS),
        1,
        4,
        min_overlap,
        k,
    )
    assert rows_of(ranked) == brute_force_lists(
        seeds, candidates, follows, min_overlap, k
    )


def test_handles_more_than_64_supernodes(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TILE", 3)
    monkeypatch.setattr(overlap, "FOLD_FROM_PATHS", 25)
    rng = random.Random(4)
    seeds = [f"s{n}" for n in range(30)]
    bots = [f"bot{n}" for n in range(70)]
    follows = [edge for edge in product(bots, seeds) if rng.random() < 0.6]
    users = make_df(spark, [(uid, 1, 4, 1) for uid in seeds + bots], schemas.USERS)
    ranked = recommend(users, make_df(spark, follows, schemas.FOLLOWS), since_ms=1, k=5)
    assert rows_of(ranked) == brute_force_lists(
        seeds, seeds, follows, min_overlap=2, k=5
    )
    pruned = CoFollows.of(
        build_audience_edges(users, make_df(spark, follows, schemas.FOLLOWS), 1)
    ).narrowed(min_overlap=0)
    assert len(pruned.giants.copies) == 70
    assert rows_of(pruned.overlaps()) == [
        row[:3] for row in brute_force_lists(seeds, seeds, follows, 0, 30)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "recommend_given_shards",
        "recommend_weighted_fans",
        "recommend_by_jaccard",
        "recommend_friends_of_friends",
        "sweep_thresholds",
        "eligibility_funnel",
        "update_overlaps_incrementally",
        "streamer_communities",
    ],
)
def test_other_rankings_match_sql_with_supernodes(
    spark, odd_archive, tiny_limits, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_archive).toArrow(), odd_archive, get_query_sql(name)
    )


def make_dense_bot_cofollows(spark, n_bots, n_streamers):
    bots = [f"bot{n}" for n in range(n_bots)]
    streamers = [f"s{n}" for n in range(n_streamers)]
    users = make_df(spark, [(uid, 1, 4, 1) for uid in bots + streamers], schemas.USERS)
    return CoFollows.of(
        build_audience_edges(
            users, make_df(spark, product(bots, streamers), schemas.FOLLOWS), 1
        )
    )


@pytest.mark.parametrize(("n_bots", "paths_per_seed"), [(2, 0), (3, 31), (200, 31)])
def test_path_count_is_linear_when_bots_follow_every_streamer(
    spark, n_bots, paths_per_seed
):
    co_follows = make_dense_bot_cofollows(spark, n_bots, 5000)
    assert co_follows.n_paths == n_bots * 5000 * 5000
    assert co_follows.narrowed(min_overlap=2, k=30).n_paths == paths_per_seed * 5000


@pytest.mark.parametrize("n_skipped", [0, 2], ids=["identical", "nearly identical"])
def test_ranking_is_exact_and_scales_linearly_with_hundreds_of_bots(spark, n_skipped):
    rng = random.Random(6)
    streamers = [f"s{n}" for n in range(800)]
    follows = [
        (f"bot{n}", uid)
        for n in range(200)
        for uid in rng.sample(streamers, len(streamers) - n_skipped)
    ]
    follows += [
        (f"fan{n}", uid) for n in range(300) for uid in rng.sample(streamers, 4)
    ]
    users = [(uid, 1, 4, 1) for uid in {uid for edge in follows for uid in edge}]
    recommender = Recommender(
        make_df(spark, users, schemas.USERS),
        make_df(spark, follows, schemas.FOLLOWS),
        1,
        k=5,
    )
    assert rows_of(recommender.ranked()) == brute_force_lists(
        streamers, streamers, follows, min_overlap=2, k=5
    )
    assert recommender._co_follows.n_paths < 15 * len(follows)


def test_seed_subgraph_contains_only_edges_of_seed_fans(spark):
    role_exprs = ("true AS is_seed", "true AS is_candidate")
    edges = spark.range(3000).selectExpr(
        "string(id DIV 3) AS fan", "string(id) AS uid", *role_exprs
    )
    subgraph = CoFollows.of(edges)._around(
        make_df(spark, [("0",), ("4",)], "uid string")
    )
    assert (subgraph.edges.count(), subgraph.n_paths) == (8, 6)


@pytest.mark.parametrize(
    "name", ["recommend_by_jaccard", "recommend_friends_of_friends"]
)
def test_rankings_excluding_followed_accounts_are_exact_and_scale_linearly_with_bots(
    spark, tmp_path, monkeypatch, name
):
    streamers = [f"s{n:04d}" for n in range(1200)]
    bots = ["bot0", "bot1", "bot2"]
    follows = {*product(bots, streamers), *product(streamers, bots)}
    # These users already follow their top-ranked candidates, up to and just past each tier boundary.
    for fan, n_followed in zip(
        streamers[::-1], [1, 30, 31, 62, 63, 64, 187, 500, 1190], strict=False
    ):
        follows |= {(fan, uid) for uid in streamers[:n_followed]}
    # Add exclusive fans so that the later candidates have larger audiences.
    follows |= {(f"{uid}-{n}", uid) for uid in streamers[600:] for n in range(12)}
    users = [(uid, SINCE_MS, 4, 1) for uid in streamers]
    users += [
        (fan, SINCE_MS, None, None)
        for fan in {src for src, _ in follows} - set(streamers)
    ]
    archive_dir = write_archive(
        tmp_path, {"graph_users": users, "graph_follows": follows}
    )
    path_counts, original_paths = [], CoFollows.paths
    monkeypatch.setattr(
        CoFollows,
        "paths",
        lambda self, seeds: path_counts.append(self.n_paths)
        or original_paths(self, seeds),
    )
    assert_matches_sql(
        QUERIES[name](spark, archive_dir).toArrow(), archive_dir, get_query_sql(name)
    )
    assert sum(path_counts) < 1200 * 1200 / 10


def test_supernodes_are_pruned_from_audiences_too_large_to_reach_min_jaccard(spark):
    bot_edges = make_dense_bot_cofollows(spark, 3, 1000).edges
    co_follows = CoFollows.of(
        bot_edges.unionByName(bot_edges.withColumn("fan", F.concat("fan", "uid")))
    )
    assert (
        co_follows.narrowed(min_overlap=2, min_jaccard=0.5).n_paths
        == 3000 + 1000 * 1000
    )
    assert co_follows.narrowed(min_overlap=2, min_jaccard=0.51).n_paths == 3000


def test_other_supernodes_do_not_prevent_tie_pruning_for_largest_supernode(spark):
    streamers = spark.range(4000).selectExpr(
        "id", "string(id) AS uid", "true AS is_seed", "true AS is_candidate"
    )
    bot_follows = streamers.selectExpr("*", "explode(sequence(0, 40)) AS bot").filter(
        "bot = 0 OR pmod(hash(id, bot), 25) = 0"
    )
    co_follows = CoFollows.of(
        bot_follows.selectExpr("string(bot) AS fan", "uid", "is_seed", "is_candidate")
    )
    n_other_bot_paths = co_follows.n_paths - 4000 * 4000
    assert (
        co_follows.narrowed(min_overlap=0, k=30).n_paths
        <= n_other_bot_paths + 31 * 4000
    )


def test_high_degree_fan_paths_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TILE", 20)
    monkeypatch.setattr(overlap, "PATHS_PER_TASK", (10_000, 10_000))
    paths = make_dense_bot_cofollows(spark, 1, 300).paths()
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in rows_of(paths.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 300 * 299
    assert max(partition_sizes.values()) < partition_sizes.total() / 4
