"""Check that list evaluation is exact and that task size stays bounded as the graph grows."""

import pytest

from cofollow.analytics.lists import evaluate_lists, build_evaluation_targets
from cofollow.scaling.scratch import materialize
from tests.compare import rows_of
from tests.costs import measured


@pytest.fixture
def one_shuffle_partition(configure, no_broadcast):
    configure({"spark.sql.shuffle.partitions": "1"})


def test_joining_lists_to_targets_has_bounded_task_size(spark, one_shuffle_partition):
    ranking_exprs = (
        "'f' || (id DIV 30) AS uid",
        "'c' || (id % 30) AS rec_uid",
        "id % 30 + 1 AS rank",
    )
    ranked = spark.range(1_200_000).selectExpr(*ranking_exprs)
    targets = spark.range(80_000).selectExpr(
        "'f' || id AS uid", "'c' || (id % 2) AS rec_uid"
    )
    with measured(spark) as metrics:
        scores = rows_of(evaluate_lists(ranked, targets, cutoffs=(1, 2)))
    assert scores == [
        (1, 80_000, 20_000, 0.25, 0.25, 0.25),
        (2, 80_000, 40_000, 0.25, 0.5, 0.375),
    ]
    assert 0 < metrics.most_rows_shuffled_to_a_task < 1_000_000


def test_joining_new_to_existing_follows_has_bounded_task_size(
    spark, one_shuffle_partition
):
    users = spark.range(10).selectExpr(
        "string(id) AS uid", "1L AS last_active_ms", "4 AS user_level", "1 AS flag"
    )
    follows = materialize(
        spark.range(1_200_000).selectExpr("string(2 * id) AS src", "'1' AS dst")
    )
    events = spark.range(20).selectExpr(
        "string(id % 10) AS src", "'1' AS dst", "true AS is_follow"
    )
    with measured(spark) as metrics:
        targets = rows_of(build_evaluation_targets(users, follows, events, 1))
    assert targets == [("3", "1"), ("5", "1"), ("7", "1"), ("9", "1")]
    assert 0 < metrics.most_rows_shuffled_to_a_task < 1_000_000
