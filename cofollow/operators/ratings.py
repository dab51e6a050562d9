"""Recommendation eligibility rules based on the ratings of a streamer's latest broadcasts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.scaling.skew import top_k

# Valid grades, from best to worst.
GRADES = ("S", "A", "B", "C", "D")
LOOKBACK_DAYS = 30
MIN_RATINGS = 3
# Sort key for a streamer's ratings, oldest first; video_id and rating are only tie-breakers.
RATING_ORDER = ("rated_s", "video_id", "rating")


@dataclass(frozen=True)
class RatingRule:
    """A rule requiring at least three ratings, with no ``denied`` letter in the most recent ``newest`` of them.

    Any other value passes, including unknown, lower-case, empty and null grades. A passing streamer is
    flagged if their level is at least ``min_level``.
    """

    newest: int
    denied: str
    min_level: int

    def passed(self) -> Column:
        """Return an aggregate expression that evaluates the rule on one streamer's ``latest_ratings`` rows."""
        is_denied = f"rn <= {self.newest} AND rating RLIKE '[{self.denied}]'"
        return F.expr(f"count(*) >= {MIN_RATINGS} AND count_if({is_denied}) = 0")


THREE_B_RULE = RatingRule(newest=3, denied="CD", min_level=15)
TWO_A_RULE = RatingRule(newest=2, denied="BCD", min_level=4)


def normalize_grade(rating: Column, default: str | None = None) -> Column:
    """Return the rating if it exactly matches one of ``GRADES``, otherwise ``default``."""
    return F.when(rating.isin(*GRADES), rating).otherwise(default)


def latest_ratings(
    ratings: DataFrame, n: int = MIN_RATINGS, keys: Sequence[str] = ("uid",)
) -> DataFrame:
    """Return the latest ``n`` ratings per key, with a 1-based row number in ``rn``."""
    return top_k(ratings, keys, [F.desc(column) for column in RATING_ORDER], n, "rn")


def rule_verdicts(
    latest_ratings: DataFrame, keys: Sequence[str] = ("uid",)
) -> DataFrame:
    """Evaluate both rules in one pass, returning ``latest, latest_s, three_b, two_a, min_level`` per key.

    ``min_level`` is the lowest level that qualifies for a flag, or null if neither rule passes.
    """
    rule_results = latest_ratings.groupBy(*keys).agg(
        F.expr(
            "sort_array(collect_list(struct(rn, coalesce(rating, '') AS text))).text AS latest"
        ),
        F.max("rated_s").alias("latest_s"),
        THREE_B_RULE.passed().alias("three_b"),
        TWO_A_RULE.passed().alias("two_a"),
    )
    level_thresholds = F.when(F.col("three_b"), THREE_B_RULE.min_level), F.when(
        F.col("two_a"), TWO_A_RULE.min_level
    )
    return rule_results.withColumn("min_level", F.least(*level_thresholds))


def apply_three_b_rule(latest_ratings: DataFrame) -> DataFrame:
    """Return ``uid, min_level`` for streamers whose latest three ratings are all B or better."""
    return _filter_by_rule(latest_ratings, THREE_B_RULE)


def apply_two_a_rule(latest_ratings: DataFrame) -> DataFrame:
    """Return ``uid, min_level`` for streamers with three ratings whose latest two are A or better."""
    return _filter_by_rule(latest_ratings, TWO_A_RULE)


def get_qualified_users(three_b: DataFrame, two_a: DataFrame) -> DataFrame:
    """Return ``uid, min_level`` for streamers who pass either rule, using the lower threshold if they pass both."""
    return (
        three_b.unionByName(two_a)
        .groupBy("uid")
        .agg(F.min("min_level").alias("min_level"))
    )


def _filter_by_rule(latest_ratings: DataFrame, rule: RatingRule) -> DataFrame:
    rule_results = latest_ratings.groupBy("uid").agg(rule.passed().alias("passed"))
    return rule_results.filter("passed").select(
        "uid", F.lit(rule.min_level).alias("min_level")
    )
