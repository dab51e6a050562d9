"""Accounts, mutual follows and degrees of the follow graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.roles import select_active_fans


def get_all_accounts(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Return the distinct ``uid`` values of all users and edge endpoints."""
    return (
        users.select("uid")
        .unionByName(follows.selectExpr("explode(array(src, dst)) AS uid"))
        .distinct()
    )


def find_mutual_follows(follows: DataFrame) -> DataFrame:
    """Return ``a, b`` with a < b for each pair of accounts that follow each other."""
    by_pair = follows.groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    )
    return (
        by_pair.agg(F.expr("any(src < dst) AND any(src > dst) AS is_mutual"))
        .filter("is_mutual")
        .select("a", "b")
    )


def both_ways(pairs: DataFrame) -> DataFrame:
    """Expand each undirected edge ``a, b`` into two directed edges."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def count_friends(pairs: DataFrame) -> DataFrame:
    """Return ``uid, n_friends``, the degree of each account in the undirected edge list."""
    return (
        pairs.selectExpr("explode(array(a, b)) AS uid")
        .groupBy("uid")
        .agg(F.count("*").alias("n_friends"))
    )


def with_degrees(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Add ``n_fans`` (in-degree) and ``n_followed`` (out-degree) to each user."""
    endpoints = follows.selectExpr(
        "stack(2, dst, true, src, false) AS (uid, is_followed)"
    ).groupBy("uid")
    degrees = endpoints.agg(
        F.expr("count_if(is_followed) AS n_fans"),
        F.expr("count_if(NOT is_followed) AS n_followed"),
    )
    return users.join(degrees, "uid", "left").fillna(0, ["n_fans", "n_followed"])


def compute_account_degrees(
    users: DataFrame, follows: DataFrame, since_ms: int
) -> DataFrame:
    """Count fans, active fans, followed accounts and mutual follows per account. ``known`` flags those in ``users``."""
    flagged_follows = follows.join(
        select_active_fans(users, since_ms).selectExpr(
            "uid AS src", "true AS is_active"
        ),
        "src",
        "left",
    )
    account_records = (
        flagged_follows.selectExpr(
            "stack(2, src, 'followed', dst, IF(is_active, 'active_fan', 'idle_fan')) AS (uid, kind)"
        )
        .unionByName(
            find_mutual_follows(follows).selectExpr(
                "explode(array(a, b)) AS uid", "'friend' AS kind"
            )
        )
        .unionByName(users.selectExpr("uid", "'user' AS kind"))
    )
    return account_records.groupBy("uid").agg(
        F.expr("any(kind = 'user') AS known"),
        F.expr("count_if(kind IN ('active_fan', 'idle_fan')) AS n_fans"),
        F.expr("count_if(kind = 'active_fan') AS n_active_fans"),
        F.expr("count_if(kind = 'followed') AS n_followed"),
        F.expr("count_if(kind = 'friend') AS n_mutual"),
    )
