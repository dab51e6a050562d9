"""Distinct counts, quantiles and heavy hitters from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.analytics.activity import LOOKBACK_DAYS, add_activity_date
from cofollow.functions.text import fill_unknown
from cofollow.operators.ratings import normalize_grade
from cofollow.scaling.scratch import materialize

# Log2 of the HyperLogLog bucket counts. The standard errors are 0.8% and 1.6%, respectively.
_ACTIVE_USERS_LG_K = 14
_REACH_LG_K = 12
# A KLL sketch of this size has a rank error of about 0.1%.
_QUANTILE_K = 2000
_MERGE_BRANCHES = 256

BROADCAST_METRICS = ("length", "watchnumuv", "looktime", "gold")


def build_daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Return HLL sketches of daily users as ``country, day, sketch``. Each stays under 17 KB at any cardinality."""
    grouped = add_activity_date(activity).groupBy(
        fill_unknown(F.upper("country_code")).alias("country"), "day"
    )
    return grouped.agg(F.hll_sketch_agg("uid", _ACTIVE_USERS_LG_K).alias("sketch"))


def estimate_active_users(
    sketches: DataFrame, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Merge daily sketches to estimate distinct users per lookback window, for each ``report_day`` with a sketch."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(lookbacks) - 1:d})) AS age"
    )
    estimates = exploded.groupBy(
        "country", F.date_add("day", "age").alias("report_day")
    ).agg(
        F.min("age").alias("youngest"),
        *(
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(IF(age < {days:d}, sketch, NULL), true)) AS users_{days:d}d"
            )
            for days in lookbacks
        ),
    )
    return estimates.filter("youngest = 0").drop("youngest")


def estimate_two_hop_reach(follows: DataFrame) -> DataFrame:
    """Estimate how many other users follow each account or one of its fans.

    Returns ``uid, n_fans, reach_estimate``. Each edge is joined to one sketch instead of the fan's full audience.
    """
    edges = follows.filter("src != dst")
    # Every account is included in its own sketch, so exactly one must be subtracted from the estimate.
    members = edges.selectExpr(
        "dst", "explode(array(xxhash64(src), xxhash64(dst))) AS member"
    )
    audiences = materialize(
        members.groupBy("dst").agg(
            F.expr("count(*) DIV 2 AS n_fans"),
            F.hll_sketch_agg("member", _REACH_LG_K).alias("sketch"),
        )
    )
    second_hop = edges.join(audiences.selectExpr("dst AS src", "sketch"), "src").drop(
        "src"
    )
    grouped = audiences.unionByName(second_hop, allowMissingColumns=True).groupBy(
        F.col("dst").alias("uid")
    )
    return grouped.agg(
        F.max("n_fans").alias("n_fans"),
        F.expr(
            "greatest(hll_sketch_estimate(hll_union_agg(sketch)) - 1, max(n_fans)) AS reach_estimate"
        ),
    )


def estimate_broadcast_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``n_values`` and approximate percentiles of each metric's non-negative values by area and grade."""
    normalized = ratings.withColumns(
        {
            "area": fill_unknown(F.col("area")),
            "grade": normalize_grade(F.col("rating"), "other"),
        }
    )
    values = normalized.unpivot(
        ["area", "grade"], list(BROADCAST_METRICS), "metric", "value"
    ).filter("value >= 0")
    sketches = values.groupBy("area", "grade", "metric").agg(
        F.count("*").alias("n_values"),
        F.kll_sketch_agg_bigint("value", _QUANTILE_K).alias("sketch"),
    )
    quantiles = {
        f"p{pct}": F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100))
        for pct in percentiles
    }
    return sketches.withColumns(quantiles).drop("sketch")


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find accounts that send (src) or receive (dst) at least ``min_share`` of all events.

    Returns ``side, uid, count_estimate``. The error is below ``tolerance / 2`` of the total event count, so every
    qualifying account is reported and none more than ``tolerance`` below the threshold is. Memory usage depends only
    on ``tolerance``.
    """
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the stream length.
    max_items_tracked = int(7 / tolerance)
    top_k = int(1 / (min_share - tolerance)) + 1
    endpoints = events.unpivot([], ["src", "dst"], "side", "uid")
    # Merge the per-partition sketches in two stages so that no single task receives them all.
    partial = endpoints.groupBy("side", F.spark_partition_id() % _MERGE_BRANCHES).agg(
        F.count("*").alias("n_events"),
        F.expr(f"approx_top_k_accumulate(uid, {max_items_tracked}) AS sketch"),
    )
    merged = partial.groupBy("side").agg(
        F.sum("n_events").alias("n_events"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_items = merged.selectExpr(
        "side",
        "n_events",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (uid, count_estimate)",
    )
    return top_items.filter(
        F.col("count_estimate") >= (min_share - tolerance / 2) * F.col("n_events")
    ).drop("n_events")
