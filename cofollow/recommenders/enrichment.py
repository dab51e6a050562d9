"""Enrichment of the weekly recommendations: fallbacks for short lists and per-item explanations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.overlap import order_pair_by_audience_size
from cofollow.operators.recommend import (
    LIST_LENGTH,
    REC_KEY,
    Recommender,
    collect_rec_lists,
)
from cofollow.operators.roles import (
    compute_audience_sizes,
    select_candidate_follows,
    select_eligible_candidates,
    select_seeds,
)
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary, top_k, with_match_flag


def fill_short_lists(
    users: DataFrame,
    follows: DataFrame,
    countries: DataFrame,
    since_ms: int,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Pad each seed's list up to ``k`` items with the most followed candidates in its country.

    Returns ``uid, rec_uid, rank, origin``.
    """
    recommender, seed_countries = run_in_parallel(
        lambda: Recommender(users, follows, since_ms, k=k),
        lambda: materialize(select_seeds(users, since_ms).join(countries, "uid")),
    )
    candidates = (
        select_eligible_candidates(users, since_ms)
        .join(seed_countries, "uid")
        .join(compute_audience_sizes(recommender.edges), "uid", "left")
        .withColumnRenamed("uid", "rec_uid")
    )
    # Only the seed itself and its existing recommendations are skipped, so k + 1 candidates are enough to reach k.
    country_lists = collect_rec_lists(
        top_k(candidates, ["country"], [F.desc("n_fans"), "rec_uid"], k + 1),
        ["country"],
    )
    fallbacks = join_skewed_to_summary(
        seed_countries, country_lists.withColumnRenamed("rec_uids", "chart"), "country"
    )
    joined = collect_rec_lists(recommender.ranked()).join(fallbacks, "uid", "full")
    lists = joined.selectExpr(
        "uid", "coalesce(rec_uids, array()) AS own", "coalesce(chart, array()) AS chart"
    )
    padded_sql = f"slice(own || array_except(chart, array_append(own, uid)), 1, {k:d})"
    return lists.selectExpr(
        "uid", "size(own) AS n_own", f"posexplode({padded_sql}) AS (place, rec_uid)"
    ).selectExpr(
        "uid",
        "rec_uid",
        "place + 1L AS rank",
        "IF(place < n_own, 'overlap', 'country') AS origin",
    )


def explain_recommendations(
    users: DataFrame, follows: DataFrame, since_ms: int, n_fans: int = 3
) -> DataFrame:
    """Annotate each recommendation with its most recently active shared fans.

    Also flags whether the seed already follows the candidate and whether the recommendation is reciprocal.
    """
    recommender = Recommender(users, follows, since_ms)
    recs = materialize(
        order_pair_by_audience_size(
            recommender.ranked().drop("rank"), recommender.edges
        )
    )
    followed = select_candidate_follows(recommender.edges)
    fans = recommender.edges.select("fan", "uid")

    fan_activity = fans.toDF("fan", "smaller").join(
        users.selectExpr("uid AS fan", "last_active_ms"), "fan"
    )
    shared_fans = fan_activity.join(recs, "smaller").join(
        fans.toDF("fan", "larger"), ["fan", "larger"], "left_semi"
    )
    explanations = (
        top_k(shared_fans, REC_KEY, [F.desc("last_active_ms"), "fan"], n_fans)
        .groupBy(*REC_KEY, "overlap")
        .agg(F.expr("sort_array(collect_list(struct(rank, fan))).fan AS recent_fans"))
    )
    flagged = with_match_flag(explanations, followed.toDF(*REC_KEY), "already_followed")
    return with_match_flag(
        flagged, recs.selectExpr("rec_uid AS uid", "uid AS rec_uid"), "reciprocal"
    )
