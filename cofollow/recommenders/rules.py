"""Association rules of the form "fans of these two streamers also follow that one"."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.graph.triangles import find_triangles
from cofollow.operators.overlap import CoFollows
from cofollow.operators.recommend import filter_overlap
from cofollow.operators.roles import (
    select_active_fans,
    build_audience_edges,
    mark_seeds_as_candidates,
)
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary


def co_follow_rules(
    users: DataFrame, follows: DataFrame, since_ms: int, min_support: int = 10
) -> DataFrame:
    """Mine rules from two seeds to a candidate, where all three share at least ``min_support`` fans.

    Returns ``uid_a, uid_b, rec_uid, support, confidence, lift``. Triples are never enumerated per fan.
    A triple can be frequent only if all three of its pairs are (the Apriori property), so support is
    counted only for triangles of frequent pairs.
    """
    edges = materialize(build_audience_edges(users, follows, since_ms))
    audience_sizes = edges.groupBy("uid", "is_candidate").agg(
        F.count("*").alias("n_fans")
    )
    accounts = materialize(audience_sizes.filter(F.col("n_fans") >= min_support))

    co_follows = CoFollows.of(
        mark_seeds_as_candidates(edges.join(accounts, "uid", "left_semi"))
    )
    overlaps = co_follows.narrowed(min_support - 1).overlaps().filter("uid < rec_uid")
    frequent_pairs = materialize(
        filter_overlap(overlaps, min_support - 1).toDF("a", "b", "overlap")
    )
    frequent_triples = _count_support(
        edges, _order_by_audience_size(find_triangles(frequent_pairs), accounts)
    ).filter(F.col("support") >= min_support)

    rules = frequent_triples.selectExpr(
        "support", "stack(3, a, b, c, a, c, b, b, c, a) AS (x, y, rec_uid)"
    ).selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "rec_uid", "support")
    candidates = accounts.filter("is_candidate").withColumnRenamed("uid", "rec_uid")
    confidence = F.col("support") / F.col("overlap")
    lift = confidence / (
        F.col("n_fans")
        / select_active_fans(users, since_ms).selectExpr("count(*)").scalar()
    )
    return (
        rules.join(candidates, "rec_uid")
        .join(frequent_pairs, ["a", "b"])
        .select(
            "a",
            "b",
            "rec_uid",
            "support",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
        .withColumnsRenamed({"a": "uid_a", "b": "uid_b"})
    )


def _order_by_audience_size(triples: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the triples that contain a candidate and sort their members by ascending audience size."""
    for vertex in "abc":
        account_info = accounts.selectExpr(
            f"uid AS {vertex}", f"struct(n_fans, uid, is_candidate) AS {vertex}_account"
        )
        triples = triples.join(account_info, vertex)
    members = triples.selectExpr(
        "sort_array(array(a_account, b_account, c_account)) AS members"
    )
    with_candidate = members.filter("array_contains(members.is_candidate, true)")
    return materialize(
        with_candidate.selectExpr(
            "members[0].uid AS a", "members[1].uid AS b", "members[2].uid AS c"
        )
    )


def _count_support(edges: DataFrame, triples: DataFrame) -> DataFrame:
    """Count each triple's shared fans by intersecting its members' audiences, smallest first."""
    fans = edges.select("fan", "uid")
    pair_fans = join_skewed_to_summary(
        fans.toDF("fan", "a"), triples.select("a", "b").distinct(), "a"
    ).join(fans.toDF("fan", "b"), ["fan", "b"], "left_semi")
    triple_fans = pair_fans.join(triples, ["a", "b"]).join(
        fans.toDF("fan", "c"), ["fan", "c"], "left_semi"
    )
    return triple_fans.groupBy("a", "b", "c").agg(F.count("*").alias("support"))
