"""Audience overlap search that avoids enumerating most co-follow paths through high-degree fans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.giants import Giants, lookup_by_bit_sql, prune_candidate_edges
from cofollow.operators.overlap import CoFollows
from cofollow.operators.recommend import (
    LIST_LENGTH,
    MIN_OVERLAP,
    REC_KEY,
    filter_overlap,
    top_candidates,
)
from cofollow.scaling.ordering import with_rank
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary

# Once a fan follows this many seeds, looking it up for a few pairs is cheaper than enumerating its paths.
HIGH_DEGREE_THRESHOLD = 64

# Above this rate, sampling saves too little work to justify the risk of missing a pair.
_MAX_SAMPLING_RATE = 0.75


def approx_recommend(
    edges: DataFrame,
    min_overlap: int = MIN_OVERLAP,
    k: int = LIST_LENGTH,
    recall_min_overlap: int = 5,
    max_miss_prob: float = 0.02,
) -> DataFrame:
    """Approximate the weekly recommendations by sampling each seed's giant (very high-degree) fans.

    Returns ``uid, rec_uid, overlap_estimate, rank``. On any graph, a pair in the exact result that shares at least
    ``recall_min_overlap`` fans is missed with probability at most ``max_miss_prob``. Reported overlaps are exact:
    regular fans are fully traversed, and once one giant produces a pair, the bitmasks identify every giant it shares.
    Sampling is hash-based, so reruns are deterministic.
    """
    co_follows = CoFollows.of(edges)
    if giants := co_follows.find_giants():
        masked = giants.masked(co_follows.edges)
        giant_edges = masked.filter("bit IS NOT NULL").withColumn(
            "n_giants", F.expr(giants.count("mask"))
        )
        giant_edges = giant_edges.filter(F.col("n_giants") >= recall_min_overlap)
        candidates = giant_edges.filter("is_candidate").withColumn(
            "is_complete", F.col("n_giants") == sum(giants.copies)
        )
        sampled = _sample_seed_edges(
            giant_edges, giants, k, recall_min_overlap, max_miss_prob
        )
        pruned = prune_candidate_edges(candidates, "mask", ["uid"], k + 1)
        seed_side = sampled.select(masked.columns).withColumn(
            "is_candidate", F.lit(False)
        )
        candidate_side = pruned.select(masked.columns).withColumn(
            "is_seed", F.lit(False)
        )
        co_follows = co_follows.folded(
            giants, masked.filter("bit IS NULL").union(seed_side).union(candidate_side)
        )
    ranked = top_candidates(filter_overlap(co_follows.overlaps(), min_overlap), k)
    return ranked.selectExpr(*REC_KEY, "double(overlap) AS overlap_estimate", "rank")


def _sample_seed_edges(
    edges: DataFrame,
    giants: Giants,
    k: int,
    recall_min_overlap: int,
    max_miss_prob: float,
) -> DataFrame:
    """Sample enough of each seed's giant edges to find each top-k pair with high probability.

    A seed's path count is the sum of its overlaps with all candidates. Each of the top k + 1 overlaps is at most its
    number of giants, so the mean of the remainder gives a ``lower_bound`` on every overlap in its list. Dropping each
    fan with probability ``max_miss_prob ** (1 / lower_bound)`` misses such a pair with probability at most
    ``max_miss_prob``. The bound grows with the density of giant edges, so each seed-candidate pair is generated only
    a few times regardless of the number of giants.
    """
    candidates_per_bit, n_remaining = run_in_parallel(
        lambda: dict(
            edges.filter("is_candidate").groupBy("bit").count().take(len(giants.copies))
        ),
        lambda: giants.masks.filter(
            f"is_candidate AND {giants.count('mask')} >= {recall_min_overlap:d}"
        ).count()
        - (k + 1),
    )
    n_paths = giants.count(
        "mask",
        weights=[candidates_per_bit.get(bit, 0) for bit in range(len(giants.copies))],
    )
    lower_bound = f"greatest({recall_min_overlap:d}, ({n_paths} - {k + 1:d} * n_giants) / {max(n_remaining, 1)})"
    rate = (
        f"1 - pow({max_miss_prob}D, {lookup_by_bit_sql(giants.copies)} / {lower_bound})"
    )
    return edges.filter(
        f"is_seed AND {rate} > least((xxhash64(uid, fan) >>> 11) / {2**53}D, {_MAX_SAMPLING_RATE}D)"
    )


def find_similar_audiences(
    edges: DataFrame,
    min_fans: int = 5,
    min_similarity: float = 0.2,
    prolific_from: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Find all seed pairs whose fan sets have a Jaccard similarity of at least ``min_similarity``.

    Returns ``uid_a, uid_b, similarity``. Uses prefix filtering (Chaudhuri et al., 2006): under a common ordering of
    fans, two similar audiences must share a fan in their prefixes. The highest-degree fans, among those with at least
    ``prolific_from`` edges, are excluded from the prefixes, so their paths are not enumerated. They are looked up only
    for pairs that can still reach the threshold given their audience sizes and other shared fans. There are no false
    negatives, and the similarity is exact.
    """
    fan_degrees = edges.groupBy("fan").agg(F.count("*").alias("width"))
    edges = materialize(
        join_skewed_to_summary(edges.select("fan", "uid"), fan_degrees, "fan")
    )
    edges = edges.withColumn("is_prolific", F.col("width") >= prolific_from)
    sizes = edges.groupBy("uid").agg(
        F.count("*").alias("n_fans"), F.count_if("is_prolific").alias("n_prolific")
    )
    edges = join_skewed_to_summary(
        edges, sizes.filter(F.col("n_fans") >= min_fans), "uid"
    )
    high_degree_edges = edges.filter("is_prolific")
    ranked = with_rank(high_degree_edges, ["uid"], [F.desc("width"), "fan"])

    # Minimum overlap of a similar pair, as a fraction of the larger audience and of the sum of both sizes.
    larger_ratio = min_similarity - 1e-9
    sum_ratio = min_similarity / (1 + min_similarity) - 1e-9
    prefixes = ranked.unionByName(
        edges.filter("NOT is_prolific"), allowMissingColumns=True
    ).selectExpr(
        *("fan", "uid", "n_fans", "n_prolific", "is_prolific"),
        f"coalesce(rank >= {2 * sum_ratio}D * n_fans, true) AS is_seed",
        f"coalesce(rank >= {larger_ratio}D * n_fans, true) AS is_candidate",
    )
    paths = CoFollows.of(prefixes).paths()
    size_filtered = paths.filter(
        f"(n_fans, uid) < (rec_n_fans, rec_uid) AND n_fans >= {larger_ratio}D * rec_n_fans"
    )
    pair_cols = [*REC_KEY, "n_fans", "rec_n_fans"]
    candidate_pairs = materialize(
        size_filtered.groupBy(pair_cols)
        .agg(
            F.expr("count_if(NOT is_prolific) AS shared"),
            F.expr("max(least(n_prolific, rec_n_prolific)) AS unknown"),
        )
        .filter(f"shared + unknown >= {sum_ratio}D * (n_fans + rec_n_fans)")
    )
    probes = candidate_pairs.filter("unknown > 0").join(
        ranked.select("uid", "fan"), "uid"
    )
    matches = probes.join(
        ranked.selectExpr("uid AS rec_uid", "fan"), ["rec_uid", "fan"], "left_semi"
    )
    grouped = (
        candidate_pairs.select(*pair_cols, "shared")
        .union(matches.selectExpr(*pair_cols, "1L"))
        .groupBy(pair_cols)
    )
    scored_pairs = grouped.agg(
        F.expr("sum(shared) / (n_fans + rec_n_fans - sum(shared)) AS similarity")
    )
    return scored_pairs.filter(F.col("similarity") >= min_similarity).selectExpr(
        "least(uid, rec_uid) AS uid_a", "greatest(uid, rec_uid) AS uid_b", "similarity"
    )
