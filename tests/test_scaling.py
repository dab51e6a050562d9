"""Tests for the skew-handling utilities and the physical plans of the main operators."""

import random
import re
from itertools import accumulate, groupby
from pathlib import Path
from statistics import median
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cofollow.analytics import broadcasts
from cofollow.learning import tastes
from cofollow.queries.catalog import QUERIES, get_query_sql
from cofollow.scaling import ordering
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import (
    IterationState,
    materialize,
    scratch_space,
    get_checkpoint_dir,
)
from cofollow.scaling.skew import join_skewed_to_summary, with_match_flag
from cofollow.streaming.follow_signals import FollowBacksJob
from tests.archives import make_df
from tests.compare import assert_matches_sql, rows_of


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def grouped_rows():
    rng = random.Random(5)
    return sorted(
        (rng.choice(["hot", "hot", f"g{rng.randrange(60)}"]), ts, rng.randrange(50))
        for ts in range(400)
    )


@pytest.fixture
def small_groups_only(configure, monkeypatch):
    """Lower the skew threshold to a few rows and disable AQE coalescing so that slices are not merged again."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 3)


@pytest.mark.parametrize(
    "name", ["follow_spells", "follower_growth_daily", "streamer_scorecard"]
)
def test_reports_match_sql_when_groups_are_sliced(
    spark, odd_archive, small_groups_only, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_archive).toArrow(), odd_archive, get_query_sql(name)
    )


@pytest.mark.parametrize("slicing", ["fixed", "by range"])
def test_sliced_lag_and_running_sum_match_unsliced_results(
    spark, small_groups_only, grouped_rows, slicing
):
    df = make_df(spark, grouped_rows, "key string, at int, value int")
    if slicing == "fixed":
        sliced = df.withColumn("slice", F.expr("at DIV 37"))
    else:
        sliced = ordering.range_partition_if_skewed(df, ["key"], ["at"])
    assert sliced.filter("key = 'hot'").select("slice").distinct().count() > 4
    result = ordering.with_previous(sliced, ["key"], ["at"], "value", "previous")
    result = ordering.with_running_sums(result, ["key"], ["at"], total=F.col("value"))

    expected = []
    for key, group in groupby(grouped_rows, lambda row: row[0]):
        _, times, values = zip(*group, strict=True)
        expected += [
            (key, *row)
            for row in zip(times, [None, *values], accumulate(values), strict=False)
        ]
    assert rows_of(result.select("key", "at", "previous", "total")) == expected


def test_exact_median(spark, grouped_rows):
    df = make_df(
        spark,
        [*grouped_rows, ("hot", 0, None), ("no values", 0, None)],
        "key string, at int, value int",
    )
    expected = [
        (key, median(row[2] for row in group))
        for key, group in groupby(grouped_rows, lambda row: row[0])
    ]
    assert rows_of(ordering.exact_median(df, ["key"], "value", "median")) == expected


def test_summary_join_lets_aqe_split_skewed_partition(
    spark, configure, plain_session, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS value"
    )
    joined = join_skewed_to_summary(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    counts = [
        count
        for _, count in rows_of(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def plain_session(configure, no_broadcast):
    """Disable automatic broadcast joins and forced skew join optimization."""
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})


def test_popular_candidates_join_keeps_viewers_spread_across_partitions(
    spark, plain_session
):
    depths = spark.range(40_000, numPartitions=8).selectExpr(
        "string(id) AS uid", "IF(id = 0, 5000L, 11L) AS depth"
    )
    candidates = tastes._get_popular_candidates_to_depth(
        depths, spark.range(1, 6000).selectExpr("id AS place", "string(id) AS rec_uid")
    )
    assert candidates.count() == 39_999 * 11 + 5000
    assert max_partition_fraction(candidates) < 0.2


def test_repeated_mutual_follows_are_spread_across_partitions(
    spark, plain_session, tmp_path
):
    endpoint_exprs = ("string(id % 2) AS src", "string(1 - id % 2) AS dst")
    follows = spark.range(4000).selectExpr(
        "0L AS day", *endpoint_exprs, "id AS event_s"
    )
    matches = FollowBacksJob(spark, str(tmp_path))._new_matches(follows, "batch")
    assert matches.count() == 2000 * 2000
    assert max_partition_fraction(matches) < 0.4


def test_ratings_in_same_hour_are_sorted_in_slices(
    spark, plain_session, small_groups_only, monkeypatch
):
    captured_dfs = []

    def spy_with_previous(df, *args):
        captured_dfs.append(df)
        return ordering.with_previous(df, *args)

    monkeypatch.setattr(broadcasts, "with_previous", spy_with_previous)
    rating_expr = "IF(id % 2 = 0, 'A', 'B') AS rating"
    ratings = spark.range(3001).selectExpr(
        "'u' AS uid", "id AS rated_s", "'v' AS video_id", rating_expr
    )
    assert rows_of(broadcasts.count_grade_transitions(ratings)) == [
        ("A", "B", 1500, 1.0),
        ("B", "A", 1500, 1.0),
    ]
    assert (
        max(count for _, count in rows_of(captured_dfs[0].groupBy("slice").count()))
        < 750
    )


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    first_path = Path(urlparse(first_df.inputFiles()[0]).path)
    assert rows_of(state.advance(first_df.selectExpr("id + 1 AS id"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert not first_path.exists()


def test_match_flag_does_not_duplicate_rows(spark):
    lookup_df = make_df(spark, [("a",), ("a",)], "uid string")
    df = make_df(spark, [("a",), ("b",)], "uid string")
    assert rows_of(with_match_flag(df, lookup_df, "found")) == [
        ("a", True),
        ("b", False),
    ]


def test_scratch_space_removes_only_its_own_tables(spark):
    def materialize_to_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    outer_path = materialize_to_file(spark.range(3))
    with scratch_space(spark):
        (inner_path,) = run_in_parallel(lambda: materialize_to_file(spark.range(3)))
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_path.exists() and not inner_path.exists()


def test_local_session_gets_fallback_checkpoint_dir_without_changing_conf():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    checkpoint_dir = get_checkpoint_dir(session)
    assert (
        Path(urlparse(checkpoint_dir).path).is_dir()
        and get_checkpoint_dir(session) == checkpoint_dir
        and not session.conf
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "name", ["parse_activity", "parse_ratings", "parse_follow_events"]
)
def test_each_line_is_parsed_once(spark, small_archive, plan_of, name):
    assert plan_of(QUERIES[name](spark, small_archive)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["latest_ratings", "top_candidates", "recommend_for_viewers"]
)
def test_plan_applies_window_group_limit_before_shuffle_and_has_no_python_udfs(
    spark, small_archive, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_archive))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_user_filters_are_pushed_down_to_scan(spark, small_archive, plan_of):
    plan = plan_of(QUERIES["select_seeds"](spark, small_archive))
    assert (
        "GreaterThanOrEqual(last_active_ms,1705881600000), GreaterThanOrEqual(user_level,4)"
        in plan
    )
    assert "flag" not in plan
