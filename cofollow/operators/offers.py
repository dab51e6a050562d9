"""Merge and rank the candidate lists of the seeds that each viewer follows, keeping task sizes bounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.recommend import REC_KEY, top_candidates
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import (
    HOT_KEY_SHARE,
    compute_salt_bucket_counts,
    compute_task_count,
)

# (min, max) list entries per task: enough to justify the task overhead, but few enough to fit in memory.
OFFERS_PER_TASK = (100_000, 1_000_000)


def aggregate_candidate_scores(
    edges: DataFrame,
    lists: DataFrame,
    score_expr: str,
    length: int,
    known: DataFrame,
    k: int | None = None,
) -> DataFrame:
    """Return ``uid, rec_uid, score, n_sources``, summing ``score_expr`` per candidate over the lists of a fan's seeds.

    ``edges`` is a materialized DataFrame with ``fan, uid``. Each list has up to about ``length`` rows, and
    ``score_expr`` must not be null. The fan itself and its existing follows in ``known`` are excluded. If ``k`` is
    given, only each fan's top ``k`` candidates by score and id are kept, with their ``rank``.

    Each edge explodes into a full list, so the task count is based on the exploded size rather than the edge count.
    Lists are shuffled as arrays, and the edges of hot seeds are salted by fan. A regular fan's candidates are summed
    and ranked in one task. Fans that follow very many seeds are partitioned by candidate instead, and only each
    task's top ``k`` are shuffled for the final ranking.
    """
    edges, num_edges = edges.select("fan", "uid"), edges.count()
    num_tasks = compute_task_count(
        edges.sparkSession, num_edges * length, *OFFERS_PER_TASK
    )
    salted_key = ["uid", "piece"]
    is_hot_key = F.col("count") > HOT_KEY_SHARE * num_edges / num_tasks
    num_salt_buckets, hot_fans = run_in_parallel(
        lambda: compute_salt_bucket_counts(edges, "uid", num_edges / num_tasks),
        lambda: materialize(
            edges.groupBy("fan").count().filter(is_hot_key).select("fan")
        ),
    )
    collected_lists = lists.groupBy("uid").agg(
        F.expr(f"collect_list(struct(rec_uid, {score_expr} AS amount)) AS entries")
    )
    replicated_lists = collected_lists.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1))
    ).repartition(num_tasks, *salted_key)
    salted_edges = edges.withColumn("piece", F.pmod(F.hash("fan"), num_salt_buckets))
    exclusions = known.selectExpr(
        "src AS fan", "array(struct(dst AS rec_uid, bigint(NULL) AS amount)) AS entries"
    )

    def build_entries(join_type: str) -> DataFrame:
        candidates = (
            salted_edges.join(hot_fans, "fan", join_type)
            .repartition(num_tasks, *salted_key)
            .join(replicated_lists, salted_key)
        )
        return (
            candidates.select("fan", "entries")
            .unionByName(exclusions.join(hot_fans, "fan", join_type))
            .toDF("uid", "entries")
        )

    regular_entries = (
        build_entries("left_anti")
        .repartition(num_tasks, "uid")
        .selectExpr("uid", "inline(entries)")
    )
    hot_entries = (
        build_entries("left_semi")
        .selectExpr("uid", "inline(entries)")
        .repartition(num_tasks, *REC_KEY)
    )
    return _sum_and_rank(regular_entries, k).unionByName(_sum_and_rank(hot_entries, k))


def _sum_and_rank(entries: DataFrame, k: int | None) -> DataFrame:
    """Sum ``amount`` per pair, drop self-pairs and pairs with any null amount, and keep the top ``k`` if given."""
    scores = entries.groupBy(REC_KEY).agg(
        F.sum("amount").alias("score"),
        F.count("*").alias("n_sources"),
        F.expr("any(amount IS NULL) AS is_known"),
    )
    candidates = scores.filter("NOT is_known AND uid != rec_uid").drop("is_known")
    return candidates if k is None else top_candidates(candidates, k, by="score")
