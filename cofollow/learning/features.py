"""Account features shared by several models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.ratings import GRADES

# SQL expression for a rating's index in GRADES: 0 for the best grade, null for an invalid one.
GRADE_INDEX_SQL = f"nullif(array_position(array{GRADES}, rating), 0) - 1"


def build_account_features(
    users: DataFrame, follows: DataFrame, ratings: DataFrame, cutoff_s: int
) -> DataFrame:
    """Return ``uid, n_fans, n_followed, n_ratings, mean_grade, user_level, flag``, using only ratings before the cutoff.

    ``mean_grade`` ranges from 2 (all S) to -2 (all D).
    """
    sources = [
        follows.selectExpr(
            "stack(2, src, 1, 0, dst, 0, 1) AS (uid, as_fan, as_followed)"
        ),
        ratings.filter(F.col("rated_s") < cutoff_s).selectExpr(
            "uid", "rated_s", f"2 - ({GRADE_INDEX_SQL}) AS grade"
        ),
    ]
    account_records = users
    for source in sources:
        account_records = account_records.unionByName(source, allowMissingColumns=True)
    return account_records.groupBy("uid").agg(
        F.sum("as_followed").alias("n_fans"),
        F.sum("as_fan").alias("n_followed"),
        F.count("rated_s").alias("n_ratings"),
        F.avg("grade").alias("mean_grade"),
        F.max("user_level").alias("user_level"),
        F.max("flag").alias("flag"),
    )


# Streamer popularity and quality features, as SQL expressions over the output of ``build_account_features``.
STREAMER_FEATURES = {
    "fans": "log1p(n_fans)",
    "broadcasts": "log1p(n_ratings)",
    "mean_grade": "mean_grade",
    "level": "log1p(user_level)",
    "flagged": "flag = 1",
}
