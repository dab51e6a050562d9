"""Classify users as fans, seeds or candidates. A null attribute never satisfies a condition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.scaling.scratch import materialize

MIN_LEVEL = 4


def is_active(since_ms: int) -> Column:
    """Return whether a user was last active at or after the cutoff."""
    return F.col("last_active_ms") >= since_ms


def is_seed(since_ms: int, min_level: int = MIN_LEVEL) -> Column:
    """Return whether a user receives recommendations: active and at least ``min_level``, regardless of flag."""
    return is_active(since_ms) & (F.col("user_level") >= min_level)


def select_active_fans(users: DataFrame, since_ms: int) -> DataFrame:
    """Return the ``uid`` of active users, whose follows are counted regardless of level or flag."""
    return users.filter(is_active(since_ms)).select("uid")


def select_seeds(
    users: DataFrame, since_ms: int, min_level: int = MIN_LEVEL
) -> DataFrame:
    """Return the ``uid`` of streamers who receive recommendations."""
    return users.filter(is_seed(since_ms, min_level)).select("uid")


def select_eligible_candidates(
    users: DataFrame, since_ms: int, min_level: int = MIN_LEVEL
) -> DataFrame:
    """Return the ``uid`` of streamers eligible to be recommended: the seeds with flag 1."""
    return select_seeds(users.filter("flag = 1"), since_ms, min_level)


def assign_streamer_roles(
    users: DataFrame, since_ms: int, min_level: int = MIN_LEVEL, *extra_cols: Column
) -> DataFrame:
    """Return ``uid, is_seed, is_candidate`` for every seed, plus ``extra_cols`` evaluated on the user's row."""
    seeds = users.filter(is_seed(since_ms, min_level))
    return seeds.select(
        "uid",
        F.expr("true AS is_seed"),
        F.expr("flag <=> 1 AS is_candidate"),
        *extra_cols
    )


def build_roles_from_ids(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build ``uid, is_seed, is_candidate`` from seed and candidate ids, which may contain duplicates."""
    tagged_ids = seeds.selectExpr("uid", "true AS is_seed").unionByName(
        candidates.selectExpr("uid", "false AS is_seed")
    )
    roles = tagged_ids.groupBy("uid").agg(
        F.expr("any(is_seed) AS is_seed"), F.expr("any(NOT is_seed) AS is_candidate")
    )
    return materialize(roles)


def filter_follows_by_fans(follows: DataFrame, fans: DataFrame) -> DataFrame:
    """Return the follows whose ``src`` is in ``fans``."""
    return follows.join(fans.selectExpr("uid AS src"), "src", "left_semi")


def build_fan_edges(follows: DataFrame, fans: DataFrame, roles: DataFrame) -> DataFrame:
    """Return one edge per follow from ``fans``, with ``fan`` and the followed account's ``roles`` columns."""
    return (
        filter_follows_by_fans(follows, fans)
        .withColumnsRenamed({"src": "fan", "dst": "uid"})
        .join(roles, "uid")
    )


def build_audience_edges(
    users: DataFrame, follows: DataFrame, since_ms: int, min_level: int = MIN_LEVEL
) -> DataFrame:
    """Return ``fan, uid, is_seed, is_candidate`` for each follow from an active user to a seed."""
    return build_fan_edges(
        follows,
        select_active_fans(users, since_ms),
        assign_streamer_roles(users, since_ms, min_level),
    )


def compute_audience_sizes(edges: DataFrame) -> DataFrame:
    """Return ``uid, n_fans`` for every followed account in the edges."""
    return edges.groupBy("uid").agg(F.count("*").alias("n_fans"))


def select_candidate_follows(edges: DataFrame) -> DataFrame:
    """Return ``src, dst`` for the edges that point to a candidate."""
    return edges.filter("is_candidate").selectExpr("fan AS src", "uid AS dst")


def mark_seeds_as_candidates(edges: DataFrame) -> DataFrame:
    """Use the seeds as the candidates, so that seeds can be compared with each other."""
    return edges.withColumn("is_candidate", F.col("is_seed"))
