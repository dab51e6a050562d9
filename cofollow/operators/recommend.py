"""Weekly recommendations: rank each seed's candidates by the number of active fans they share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.overlap import CoFollows
from cofollow.operators.roles import (
    MIN_LEVEL,
    select_active_fans,
    build_audience_edges,
    select_eligible_candidates,
    build_fan_edges,
    build_roles_from_ids,
)
from cofollow.scaling.skew import top_k

MIN_OVERLAP = 2
LIST_LENGTH = 30
# Composite key of a recommendation: the recipient and the recommended account.
REC_KEY = ["uid", "rec_uid"]


def filter_overlap(pairs: DataFrame, min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """Return the pairs whose overlap is strictly greater than ``min_overlap``."""
    return pairs.filter(f"overlap > {min_overlap:d}")


def top_candidates(
    pairs: DataFrame, k: int = LIST_LENGTH, by: str = "overlap"
) -> DataFrame:
    """Return the top ``k`` pairs per ``uid`` with their ``rank``, breaking ties lexicographically by ``rec_uid``."""
    return top_k(pairs, ["uid"], [F.desc(by), "rec_uid"], k)


def collect_rec_lists(
    recommendations: DataFrame, keys: Sequence[str] = ("uid",)
) -> DataFrame:
    """Collect ``rec_uids`` in rank order for each key that has a recommendation."""
    return recommendations.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(rank, rec_uid))).rec_uid AS rec_uids")
    )


class Recommender:
    """Prepares the graph once, then generates recommendations for all seeds or for batches of them.

    ``seeds`` overrides who gets a list; its ids are not checked for activity, level or existence.
    """

    def __init__(
        self,
        users: DataFrame,
        follows: DataFrame,
        since_ms: int,
        min_level: int = MIN_LEVEL,
        min_overlap: int = MIN_OVERLAP,
        k: int = LIST_LENGTH,
        seeds: DataFrame | None = None,
    ):
        if seeds is None:
            edges = build_audience_edges(users, follows, since_ms, min_level)
        else:
            roles = build_roles_from_ids(
                seeds, select_eligible_candidates(users, since_ms, min_level)
            )
            edges = build_fan_edges(follows, select_active_fans(users, since_ms), roles)
        co_follows = CoFollows.of(edges)
        self.edges = co_follows.edges
        self._co_follows = co_follows.narrowed(min_overlap, k)
        self._min_overlap = min_overlap
        self._k = k

    def ranked(self, seeds: DataFrame | None = None) -> DataFrame:
        """Return ``uid, rec_uid, overlap, rank`` for the prepared seeds, optionally restricted to ``seeds``."""
        return top_candidates(
            filter_overlap(self._co_follows.overlaps(seeds), self._min_overlap), self._k
        )


def recommend(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    min_level: int = MIN_LEVEL,
    min_overlap: int = MIN_OVERLAP,
    k: int = LIST_LENGTH,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return ``uid, rec_uid, overlap, rank`` for each seed's top ``k`` candidates with overlap above ``min_overlap``.

    All active fans are counted, and candidates the seed already follows are not excluded.
    """
    return Recommender(
        users, follows, since_ms, min_level, min_overlap, k, seeds
    ).ranked()
