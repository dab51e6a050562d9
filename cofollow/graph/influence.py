"""PageRank and HITS influence scores on the follow graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.graph.routes import STEPS_PER_PLAN, Routes
from cofollow.scaling.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)


def compute_pagerank(
    users: DataFrame, follows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as ``uid, score`` after exactly ``iterations`` steps from uniform scores. Scores sum to 1.

    Rank lost to damping or to dangling nodes (accounts that follow nobody) is redistributed uniformly.
    """
    endpoints = follows.selectExpr("stack(2, src, 1, dst, 0) AS (uid, n_followed)")
    accounts, graph_metrics = materialize_with_metrics(
        endpoints.unionByName(users.selectExpr("uid", "0 AS n_followed"))
        .groupBy("uid")
        .agg(F.sum("n_followed").alias("n_followed"), F.expr("0D AS received")),
        n_accounts="greatest(count(*), 1)",
    )
    iteration_state = IterationState()
    ranks = accounts
    base_score = 1 / graph_metrics["n_accounts"]
    with Routes(follows, "src", "dst") as routes:
        for _ in range(iterations):
            contribution = (
                (F.col("received") + base_score) * damping / F.col("n_followed")
            )
            messages = routes.send(
                ranks.filter("n_followed > 0").select(
                    "uid", contribution.alias("received")
                )
            )
            by_account = accounts.unionByName(
                messages, allowMissingColumns=True
            ).groupBy("uid")
            ranks, step_metrics = iteration_state.advance_with(
                by_account.agg(
                    F.max("n_followed").alias("n_followed"),
                    F.sum("received").alias("received"),
                ),
                along_edges="coalesce(sum(received), 0)",
            )
            base_score = (1 - step_metrics["along_edges"]) / graph_metrics["n_accounts"]
    return ranks.select("uid", (F.col("received") + base_score).alias("score"))


def hubs_and_authorities(follows: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``uid, hub, authority`` for every account with an edge after exactly ``iterations`` HITS steps.

    Each score column sums to 1. The updates are linear, so normalisation is deferred until the
    scores are materialized.
    """
    follows = materialize(follows)
    iteration_state = IterationState()
    with Routes(follows, "src", "dst") as to_followed, Routes(
        follows, "dst", "src"
    ) as to_followers:
        authorities = follows.groupBy(F.col("dst").alias("uid")).agg(
            F.expr("double(count(*)) AS score")
        )
        for step in range(2, iterations + 1):
            authorities = _propagate_scores(
                to_followed, _propagate_scores(to_followers, authorities)
            )
            if step % STEPS_PER_PLAN == 0 and step < iterations:
                authorities = _normalise_scores(authorities, iteration_state)
        authorities = _normalise_scores(authorities, iteration_state)
        hubs = _normalise_scores(
            _propagate_scores(to_followers, authorities), IterationState()
        )
    return (
        hubs.toDF("uid", "hub")
        .join(authorities.toDF("uid", "authority"), "uid", "full")
        .fillna(0.0)
    )


def _propagate_scores(routes: Routes, scores: DataFrame) -> DataFrame:
    return routes.send(scores).groupBy("uid").agg(F.sum("score").alias("score"))


def _normalise_scores(scores: DataFrame, iteration_state: IterationState) -> DataFrame:
    materialized_scores, metrics = iteration_state.advance_with(
        scores, total="sum(score)"
    )
    return materialized_scores.withColumn("score", F.col("score") / metrics["total"])
