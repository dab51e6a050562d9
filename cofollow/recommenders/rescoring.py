"""Rankings that adjust the raw overlap for popularity bias and for fans who follow indiscriminately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.follows import exclude_self_and_followed
from cofollow.operators.overlap import CoFollows, with_jaccard
from cofollow.operators.recommend import (
    LIST_LENGTH,
    MIN_OVERLAP,
    filter_overlap,
    top_candidates,
)
from cofollow.operators.roles import build_audience_edges, select_candidate_follows
from cofollow.scaling.skew import join_skewed_to_summary

# Total weight per fan, split evenly across all the accounts they follow.
FAN_WEIGHT = 1_000_000


def recommend_by_jaccard(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    min_overlap: int = MIN_OVERLAP,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each seed's top ``k`` candidates by audience Jaccard similarity, excluding those it already follows."""
    co_follows = CoFollows.of(build_audience_edges(users, follows, since_ms))
    followed = select_candidate_follows(co_follows.edges)
    overlaps = co_follows.narrowed(
        min_overlap, k, by_jaccard=True, excluded=followed
    ).overlaps()
    new_candidates = exclude_self_and_followed(
        filter_overlap(overlaps, min_overlap), followed
    )
    return top_candidates(with_jaccard(new_candidates, co_follows.edges), k, by="score")


def recommend_weighted_fans(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    min_overlap: int = MIN_OVERLAP,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each seed's top ``k`` candidates by the total weight of their shared fans, which down-weights bots."""
    weights = follows.groupBy(F.col("src").alias("fan")).agg(
        F.expr(f"{FAN_WEIGHT} DIV count(*) AS weight")
    )
    co_follows = CoFollows.of(
        join_skewed_to_summary(
            build_audience_edges(users, follows, since_ms), weights, "fan"
        )
    )
    return top_candidates(
        filter_overlap(co_follows.weighted_overlaps(min_overlap, k), min_overlap),
        k,
        by="score",
    )


def recommend_one_vote_per_ring(
    users: DataFrame,
    follows: DataFrame,
    rings: DataFrame,
    since_ms: int,
    min_overlap: int = MIN_OVERLAP,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Build the weekly lists with each ring counted as a single fan, so follower farms cannot inflate rankings.

    A ring is treated as following every account that any of its active members follows.
    """
    edges = join_skewed_to_summary(
        build_audience_edges(users, follows, since_ms),
        rings.selectExpr("uid AS fan", "ring"),
        "fan",
        "left",
    )
    co_follows = CoFollows.of(
        edges.withColumn("fan", F.coalesce("ring", "fan")).drop("ring").distinct()
    )
    return top_candidates(
        filter_overlap(co_follows.narrowed(min_overlap, k).overlaps(), min_overlap), k
    )
