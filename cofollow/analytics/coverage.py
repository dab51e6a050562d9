"""Coverage, candidate exposure and threshold sensitivity of the weekly recommendation lists."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.grids import create_literal_df
from cofollow.operators.overlap import CoFollows
from cofollow.operators.recommend import LIST_LENGTH, MIN_OVERLAP, Recommender
from cofollow.operators.roles import (
    select_active_fans,
    select_eligible_candidates,
    build_fan_edges,
    is_active,
    is_seed,
    assign_streamer_roles,
)
from cofollow.operators.serving import MIN_ITEMS
from cofollow.recommenders.viewers import merge_seed_lists
from cofollow.scaling.scratch import materialize


def eligibility_funnel(
    users: DataFrame, follows: DataFrame, since_ms: int
) -> DataFrame:
    """Return ``uid, outcome, best_overlap``, where ``outcome`` is the first failed eligibility check or "published"."""
    recommender = Recommender(users, follows, since_ms, min_overlap=0, k=MIN_ITEMS)
    overlap_stats = (
        recommender.ranked()
        .groupBy("uid")
        .agg(
            F.max("overlap").alias("best_overlap"),
            F.expr(f"count_if(overlap > {MIN_OVERLAP}) AS n_items"),
        )
    )
    users_with_fans = recommender.edges.selectExpr("uid", "true AS has_fans").distinct()
    outcome = (
        F.when(~is_active(since_ms).eqNullSafe(True), "inactive")
        .when(~is_seed(since_ms).eqNullSafe(True), "low_level")
        .when(F.isnull("has_fans"), "no_active_fans")
        .when(F.expr("coalesce(n_items, 0) = 0"), "low_overlap")
        .when(F.col("n_items") < MIN_ITEMS, "one_item")
        .otherwise("published")
    )
    best_overlap = F.when(is_seed(since_ms), F.expr("coalesce(best_overlap, 0)"))
    enriched_users = users.join(users_with_fans, "uid", "left").join(
        overlap_stats, "uid", "left"
    )
    return enriched_users.select(
        "uid", outcome.alias("outcome"), best_overlap.alias("best_overlap")
    )


def sweep_thresholds(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    levels: Sequence[int] = (1, 4, 10, 15),
    overlaps: Sequence[int] = (0, 1, 2, 5),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Count seeds, candidates, lists and items for each combination of level and overlap thresholds.

    A pair's overlap depends on neither threshold, so overlaps are computed once, at the lowest thresholds.
    """
    highest_level_met = F.coalesce(
        *(
            F.when(F.col("user_level") >= level, level)
            for level in sorted(levels, reverse=True)
        )
    )
    roles = assign_streamer_roles(
        users, since_ms, min(levels), highest_level_met.alias("gate")
    )
    co_follows = CoFollows.of(
        build_fan_edges(follows, select_active_fans(users, since_ms), roles)
    )
    pairs = co_follows.narrowed(min(overlaps), k, within=["gate"]).overlaps()

    param_grid = list(product(levels, overlaps))
    length_exprs = (
        f"least(count_if(rec_gate >= {level:d} AND overlap > {min_overlap:d}), {k:d})"
        for level, min_overlap in param_grid
    )
    pairs_with_level = pairs.join(
        roles.selectExpr("uid AS rec_uid", "gate AS rec_gate"), "rec_uid"
    )
    list_lengths = pairs_with_level.groupBy("uid").agg(
        F.expr(f"array({', '.join(length_exprs)}) AS lengths")
    )
    per_setting = roles.join(list_lengths, "uid", "left").selectExpr(
        "gate",
        "is_candidate",
        f"posexplode(coalesce(lengths, array_repeat(0L, {len(param_grid)}))) AS (setting, length)",
    )
    counts = per_setting.groupBy("setting", "gate", "is_candidate", "length").count()

    metric_exprs = {
        "n_seeds": "count",
        "n_candidates": "count * int(is_candidate)",
        "n_lists": "count * int(length >= 1)",
        "n_publishable": f"count * int(length >= {MIN_ITEMS})",
        "n_full": f"count * int(length = {k:d})",
        "n_items": "count * length",
    }
    grid_rows = [(index, *setting) for index, setting in enumerate(param_grid)]
    report = create_literal_df(
        users.sparkSession, ["setting", "min_level", "min_overlap"], grid_rows
    ).join(counts, "setting", "left")
    return report.groupBy("min_level", "min_overlap").agg(
        *(
            F.expr(f"sum(IF(gate >= min_level, {expr}, 0)) AS {name}")
            for name, expr in metric_exprs.items()
        )
    )


def candidate_exposure(
    users: DataFrame, follows: DataFrame, since_ms: int
) -> DataFrame:
    """Compute ``n_lists``, ``n_first``, ``best_rank`` and ``audience`` (new viewers reached) for every candidate."""
    recommender = Recommender(users, follows, since_ms)
    ranked = materialize(recommender.ranked())
    rank_stats = ranked.groupBy("rec_uid").agg(
        F.count("*").alias("n_lists"),
        F.expr("count_if(rank = 1) AS n_first"),
        F.min("rank").alias("best_rank"),
    )
    audience_sizes = (
        merge_seed_lists(recommender.edges, ranked)
        .groupBy("rec_uid")
        .agg(F.count("*").alias("audience"))
    )
    exposure = rank_stats.join(audience_sizes, "rec_uid", "left").withColumnRenamed(
        "rec_uid", "uid"
    )
    candidates = select_eligible_candidates(users, since_ms)
    return candidates.join(exposure, "uid", "left").fillna(
        0, ["n_lists", "n_first", "audience"]
    )
