"""Personalized recommendations for viewers, as opposed to the lists shown on a streamer's page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.follows import exclude_self_and_followed
from cofollow.operators.offers import aggregate_candidate_scores
from cofollow.operators.overlap import CoFollows
from cofollow.operators.recommend import (
    LIST_LENGTH,
    MIN_OVERLAP,
    Recommender,
    filter_overlap,
    top_candidates,
)
from cofollow.operators.roles import (
    select_active_fans,
    select_candidate_follows,
    is_active,
    is_seed,
    filter_follows_by_fans,
)
from cofollow.scaling.scratch import materialize


def merge_seed_lists(
    edges: DataFrame, ranked: DataFrame, k: int | None = None
) -> DataFrame:
    """Merge the lists of the seeds each fan follows, excluding candidates the fan already follows.

    Returns ``uid, rec_uid, score, n_sources``. If ``k`` is given, keeps each fan's top ``k`` and adds ``rank``.
    """
    return aggregate_candidate_scores(
        edges,
        ranked,
        "overlap",
        LIST_LENGTH,
        known=select_candidate_follows(edges),
        k=k,
    )


def recommend_for_viewers(
    users: DataFrame, follows: DataFrame, since_ms: int, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each active user's top ``k`` candidates by total overlap across the lists of the seeds they follow."""
    recommender = Recommender(users, follows, since_ms)
    return merge_seed_lists(recommender.edges, materialize(recommender.ranked()), k)


def recommend_friends_of_friends(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    min_links: int = MIN_OVERLAP,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each active user's top ``k`` candidates by ``n_links``, excluding those they already follow.

    ``n_links`` counts the active accounts the user follows that in turn follow the candidate. It is computed
    as an overlap in which the intermediate account takes the fan role, linking its own fans to the
    candidates it follows.
    """
    is_candidate = (is_seed(since_ms) & (F.col("flag") == 1)).alias("to_candidate")
    active_targets = users.filter(is_active(since_ms)).select(
        F.col("uid").alias("dst"), is_candidate
    )
    active_follows = filter_follows_by_fans(
        follows, select_active_fans(users, since_ms)
    ).join(active_targets, "dst")
    edges_sql = "stack(2, dst, src, true, false, src, dst, false, to_candidate) AS (fan, uid, is_seed, is_candidate)"
    co_follows = CoFollows.of(
        active_follows.selectExpr(edges_sql).filter("is_seed OR is_candidate")
    )
    followed = select_candidate_follows(co_follows.edges)
    overlaps = co_follows.narrowed(min_links, k, excluded=followed).overlaps()
    new_candidates = exclude_self_and_followed(
        filter_overlap(overlaps, min_links), followed
    )
    return top_candidates(new_candidates, k).withColumnRenamed("overlap", "n_links")
