"""Exact counts of the fans shared by a seed and a candidate, with skew handling.

A fan of *s* seeds and *c* candidates lies on *s* x *c* paths seed <- fan -> candidate, so the cost
is dominated by fans who follow very many accounts. These fans are never dropped. Instead:

* A *wide* (high-degree) fan's paths are split into tiles of bounded size and distributed across tasks.
* The *giant* fans (supernodes) are not expanded at all. Each account gets a bitmask of the giants that
  follow it, and a pair's shared giants are counted by intersecting the two bitmasks.

The paths of an account with very many fans are partitioned by pair, so they never land in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.giants import (
    WORD_BITS,
    Giants,
    prune_candidate_edges,
    compute_follow_signatures,
)
from cofollow.operators.roles import (
    compute_audience_sizes,
    build_fan_edges,
    build_roles_from_ids,
)
from cofollow.scaling.ordering import with_rank
from cofollow.scaling.scratch import materialize, observe_metrics
from cofollow.scaling.skew import (
    join_skewed_to_summary,
    repartition_with_salt,
    compute_salt_bucket_counts,
    compute_task_count,
)

# Number of seeds, or candidates, per side of a tile.
TILE = 128
# Giants are the wide fans, or groups of identical ones, with the most paths. Bitmask encoding costs an edge scan, so it
# requires FOLD_FROM_PATHS paths. Masks grow by a word while the next giants hold FOLD_FROM_SHARE of the remaining paths.
MAX_GIANTS = 16 * WORD_BITS
FOLD_FROM_PATHS = 2_000_000
FOLD_FROM_SHARE = 0.1
# (min, max) paths per task: enough to justify the task, but few enough for its pairs to fit in memory.
PATHS_PER_TASK = (100_000, 1_000_000)

_TILE_KEY = ["fan", "seed_block", "candidate_block"]


@dataclass(frozen=True)
class CoFollows:
    """Materialized edges ``fan, uid, is_seed, is_candidate, ...`` and their fan-out statistics."""

    edges: DataFrame
    wide_fans: DataFrame
    n_paths: int
    giants: Giants | None = None

    @classmethod
    def of(cls, edges: DataFrame) -> "CoFollows":
        """Materialize the edges and compute each fan's degree. Edges must be unique per fan, account and role."""
        edges = materialize(edges)
        degrees = edges.groupBy("fan").agg(
            F.expr("count_if(is_seed) AS n_seeds"),
            F.expr("count_if(is_candidate) AS n_candidates"),
        )
        degrees, observation = observe_metrics(
            degrees, n_paths="sum(n_seeds * n_candidates)"
        )
        wide_fans = materialize(
            degrees.filter(f"greatest(n_seeds, n_candidates) > {TILE}")
        )
        return cls(edges, wide_fans, observation.get["n_paths"] or 0)

    def paths(self, seeds: DataFrame | None = None) -> DataFrame:
        """Return ``fan, uid, rec_uid`` for each path, optionally restricted to ``seeds``.

        Extra edge columns are passed through; those from the candidate's edge are prefixed with ``rec_``.
        """
        if seeds is not None:
            return self._around(seeds).paths()
        passthrough_cols = [
            name
            for name in self.edges.columns
            if name not in ("fan", "is_seed", "is_candidate")
        ]
        left = self._tiled("seed", "candidate", passthrough_cols)
        right = self._tiled(
            "candidate", "seed", [f"{name} AS rec_{name}" for name in passthrough_cols]
        )
        return (
            left.join(right, _TILE_KEY)
            .filter("uid != rec_uid")
            .drop("seed_block", "candidate_block")
        )

    def narrowed(
        self,
        min_overlap: int,
        k: int | None = None,
        *,
        within: Sequence[str] = (),
        by_jaccard: bool = False,
        min_jaccard: float = 0.0,
        excluded: DataFrame | None = None,
        always: bool = False,
    ) -> "CoFollows":
        """Encode the giants as bitmasks and prune their edges, preserving every required pair and its exact overlap.

        A required pair shares more than ``min_overlap`` fans and has a Jaccard index of at least ``min_jaccard``.
        If ``k`` is given, it must also be in its seed's top ``k``, by overlap or ``by_jaccard`` and then by id. The
        ranking is partitioned by the candidate columns in ``within`` and skips the ``excluded`` follows.

        A pair with an ordinary fan in common is found through that fan. A pair that shares only giants
        is found through the first of them, so a giant's edge is needed only if enough later giants follow
        the same account. Candidates with the same later giants rank in the same order for all such seeds, so only
        the top few can qualify. The encoding is discarded if it saves too few paths, unless ``always`` is set.
        """
        giants = self.find_giants()
        if not giants:
            return self
        masked_edges = giants.masked(self.edges)
        max_overlap = F.expr(giants.count("later"))
        giant_edges = masked_edges.filter("bit IS NOT NULL").withColumn(
            "later", F.expr(giants.from_own_bit("mask"))
        )
        prefix_edges = giant_edges.withColumn(
            "is_complete", max_overlap == F.expr(giants.count_from_own_bit())
        ).filter(
            (max_overlap > min_overlap)
            & (max_overlap / F.col("audience") >= min_jaccard)
        )
        seed_edges = prefix_edges.filter("is_seed").withColumn(
            "is_candidate", F.lit(False)
        )
        candidate_edges = prefix_edges.filter("is_candidate").withColumn(
            "is_seed", F.lit(False)
        )
        ordinary_edges = masked_edges.filter("bit IS NULL")
        sort_cols = ["audience", "uid"] if by_jaccard else ["uid"]
        # Keep k + 1 candidates, because one of the top k may be the seed itself.
        if k is None:
            retained_edges = _union_by_name(ordinary_edges, seed_edges, candidate_edges)
        elif excluded is None:
            retained_edges = _union_by_name(
                ordinary_edges,
                seed_edges,
                prune_candidate_edges(
                    candidate_edges, "later", sort_cols, k + 1, within
                ),
            )
        else:
            ranked_edges = with_rank(
                candidate_edges, ["bit", "later", *within], sort_cols
            )
            retained_edges = _build_tiered_edges(
                ordinary_edges, seed_edges, ranked_edges, excluded, k + 1
            )
        pruned = self.folded(giants, retained_edges)
        # Multi-word bitmasks can double the cost per path, so top-k pruning must at least halve the path count.
        is_too_costly = (
            k is not None
            and len(giants.copies) > WORD_BITS
            and 2 * pruned.n_paths > self.n_paths
        )
        return self if is_too_costly and not always else pruned

    def find_giants(self) -> Giants | None:
        """Return the giants worth encoding, if any. The widest get the last bits, so their paths are pruned first."""
        if self.n_paths < FOLD_FROM_PATHS:
            return None
        signatures = compute_follow_signatures(
            self.edges.join(self.wide_fans, "fan", "left_semi")
        )
        fans_with_signatures = materialize(signatures.join(self.wide_fans, "fan"))
        groups = fans_with_signatures.groupBy("signature").agg(
            F.min("fan").alias("fan"),
            F.count("*").alias("copies"),
            F.expr("sum(n_seeds * n_candidates) AS n_paths"),
        )
        top_groups = groups.orderBy(F.desc("n_paths"), "fan").take(MAX_GIANTS)
        giant_groups = top_groups[
            : _count_bitmask_groups(
                [group.n_paths for group in top_groups], self.n_paths
            )
        ]
        if not giant_groups:
            return None
        giant_groups.sort(key=lambda group: (group.n_paths // group.copies, group.fan))
        members = fans_with_signatures.select(
            "fan",
            (
                F.array_position(
                    F.lit([group.signature for group in giant_groups]),
                    F.col("signature"),
                )
                - 1
            ).alias("bit"),
            F.col("fan").isin([group.fan for group in giant_groups]).alias("speaks"),
        )
        members = members.filter("bit >= 0").withColumn("bit", F.col("bit").cast("int"))
        return Giants.of(
            self.edges, materialize(members), [group.copies for group in giant_groups]
        )

    def folded(self, giants: Giants, masked_edges: DataFrame) -> "CoFollows":
        """Build a subgraph from a subset of ``Giants.masked`` edges. Each pair found counts all its shared giants."""
        edges = masked_edges.selectExpr(
            *self.edges.columns, "mask", "bit IS NULL AS is_ordinary"
        )
        return replace(CoFollows.of(edges), giants=giants)

    def restricted(self, edges: DataFrame) -> "CoFollows":
        """Build a subgraph from a subset of the edges. Each pair found still counts all the giants in its bitmasks."""
        return replace(CoFollows.of(edges), giants=self.giants)

    def giants_are_costly(self) -> bool:
        """Return whether the giants still have at least ``FOLD_FROM_PATHS`` paths after bitmask encoding."""
        if not self.giants:
            return False
        remaining_paths = self.wide_fans.join(self.giants.members, "fan").selectExpr(
            "sum(n_seeds * n_candidates)"
        )
        return (remaining_paths.first()[0] or 0) >= FOLD_FROM_PATHS

    def overlaps(self, seeds: DataFrame | None = None) -> DataFrame:
        """Return ``uid, rec_uid, overlap`` for each pair connected by a path."""
        if not self.giants:
            return count_overlaps(self.paths(seeds))
        return (
            self.paths(seeds)
            .groupBy("uid", "rec_uid")
            .agg(F.expr(self._folded_overlap()))
        )

    def added_to(
        self, pairs: DataFrame, min_overlap: int, seeds: DataFrame | None = None
    ) -> DataFrame:
        """Add these fans to the partial counts in ``pairs`` and return ``uid, rec_uid, overlap`` above ``min_overlap``.

        Every row of a pair includes its shared giant count. A giant's path is therefore needed only if that count
        alone exceeds the threshold; the other giant paths are dropped before the shuffle.
        """
        paths = self.paths(seeds)
        if self.giants:
            shared_giants_expr = f"{self.giants.count('mask', 'rec_mask')} AS n_shared"
            increments = paths.selectExpr(
                "uid", "rec_uid", "bigint(is_ordinary) AS overlap", shared_giants_expr
            )
            combined = increments.filter(
                f"overlap > 0 OR n_shared > {min_overlap:d}"
            ).unionByName(self.giants.with_shared(pairs))
        else:
            increments = paths.selectExpr("uid", "rec_uid", "1L AS overlap")
            combined = increments.unionByName(pairs).withColumn("n_shared", F.lit(0))
        totals = combined.groupBy("uid", "rec_uid").agg(
            F.expr("sum(overlap) + max(n_shared) AS overlap")
        )
        return totals.filter(f"overlap > {min_overlap:d}")

    def n_tasks(self, n_extra_rows: int = 0) -> int:
        """Return the number of tasks needed to process the paths plus ``n_extra_rows`` other rows."""
        return compute_task_count(
            self.edges.sparkSession, self.n_paths + n_extra_rows, *PATHS_PER_TASK
        )

    def by_seed(self, pairs: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition ``uid, rec_uid`` rows by seed, adding ``task``. Skewed seeds are salted by candidate.

        The rows then compress well, and can be summed by pair and limited or written by seed after this one shuffle.
        """
        seed_edges = self.edges.filter("is_seed")
        return repartition_with_salt(
            pairs,
            "uid",
            compute_salt_bucket_counts(
                seed_edges, "uid", seed_edges.count() / n_partitions
            ),
            "rec_uid",
            n_partitions,
        )

    def weighted_overlaps(self, min_overlap: int, k: int) -> DataFrame:
        """Return ``uid, rec_uid, overlap, score``, where ``score`` sums each shared fan's ``weight`` from the edges.

        The result includes at least each seed's top ``k`` pairs above ``min_overlap``, by score and id.
        """
        pruned = self.narrowed(min_overlap, k)
        select_exprs = ["1 AS n_fans", "weight", "0L AS n_giants", "0L AS giant_weight"]
        if giants := pruned.giants:
            representatives = (
                self.edges.join(giants.members.filter("speaks"), "fan")
                .select("bit", "weight")
                .distinct()
            )
            weights = [weight for _, weight in sorted(representatives.take(MAX_GIANTS))]
            select_exprs = [
                "int(is_ordinary) AS n_fans",
                "IF(is_ordinary, weight, 0) AS weight",
                f"{giants.count('mask', 'rec_mask')} AS n_giants",
                f"{giants.count('mask', 'rec_mask', weights=weights)} AS giant_weight",
            ]
        paths = pruned.by_seed(
            pruned.paths().selectExpr("uid", "rec_uid", *select_exprs), pruned.n_tasks()
        )
        agg_exprs = (
            "sum(n_fans) + max(n_giants) AS overlap",
            "sum(weight) + max(giant_weight) AS score",
        )
        return (
            paths.groupBy("task", "uid", "rec_uid")
            .agg(*map(F.expr, agg_exprs))
            .drop("task")
        )

    def _folded_overlap(self) -> str:
        return f"count_if(is_ordinary) + max({self.giants.count('mask', 'rec_mask')}) AS overlap"

    def _around(self, seeds: DataFrame) -> "CoFollows":
        """Keep the edges to these seeds and from their fans to candidates, sizing tiles and tasks for that subgraph."""
        seed_edges = self.edges.filter("is_seed").join(
            seeds.select("uid"), "uid", "left_semi"
        )
        candidate_edges = self.edges.filter("is_candidate").join(
            seed_edges.select("fan"), "fan", "left_semi"
        )
        return self.restricted(
            seed_edges.withColumn("is_candidate", F.lit(False)).unionByName(
                candidate_edges.withColumn("is_seed", F.lit(False))
            )
        )

    def _tiled(self, role: str, other_role: str, columns: list[str]) -> DataFrame:
        """Hash each edge of ``role`` into one block and replicate it across all blocks of ``other_role``."""
        block_count_exprs = {
            name: f"greatest(int(ceil(n_{name}s / {TILE})), 1)"
            for name in (role, other_role)
        }
        tiles = (
            self.edges.filter(f"is_{role}")
            .join(self.wide_fans, "fan", "left")
            .selectExpr(
                "fan",
                *columns,
                f"pmod(xxhash64(uid), {block_count_exprs[role]}) AS {role}_block",
                f"explode(sequence(0L, {block_count_exprs[other_role]} - 1)) AS {other_role}_block",
            )
        )
        # The join's output is much larger than its input, so base the partition count on the output size.
        return tiles.repartition(self.n_tasks(), *_TILE_KEY)


def _count_bitmask_groups(top_path_counts: Sequence[int], n_paths: int) -> int:
    """Return how many of the largest groups get a bit, adding whole words until the rest are not worth encoding."""
    if sum(top_path_counts) < FOLD_FROM_PATHS:
        return 0
    for count in range(0, len(top_path_counts), WORD_BITS):
        if sum(top_path_counts[count:]) < FOLD_FROM_SHARE * (
            n_paths - sum(top_path_counts[:count])
        ):
            return count
    return len(top_path_counts)


def _build_tiered_edges(
    ordinary_edges: DataFrame,
    seed_edges: DataFrame,
    ranked_edges: DataFrame,
    excluded: DataFrame,
    depth: int,
) -> DataFrame:
    """Build edges that join a seed to a giant's candidates up to rank ``depth``, plus one per excluded follow.

    Each giant is split into virtual fans, each following a tier of ranks twice the size of the previous one.
    A seed joins only the tiers it needs, so a seed with many exclusions adds no work for the other seeds.
    """

    def build_tier_expr(rank_expr: str) -> str:
        return f"int(log2(ceil(({rank_expr}) / {depth:d})))"

    exclusion_counts = excluded.groupBy(F.col("src").alias("uid")).agg(
        F.count("*").alias("n_excluded")
    )
    max_tier = build_tier_expr(f"{depth:d} + coalesce(n_excluded, 0)")
    tiered_edges = _union_by_name(
        ordinary_edges.withColumn("tier", F.lit(0)),
        join_skewed_to_summary(seed_edges, exclusion_counts, "uid", "left").withColumn(
            "tier", F.expr(f"explode(sequence(0, {max_tier}))")
        ),
        ranked_edges.withColumn("tier", F.expr(build_tier_expr("rank"))),
    )
    return tiered_edges.withColumn("fan", F.concat_ws(":", "tier", "fan"))


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_co_follow_paths(
    follows: DataFrame, seeds: DataFrame, fans: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``uid, fan, rec_uid`` for each fan who follows both a seed and a different candidate.

    With a self-follow, the fan may be the seed or the candidate itself.
    """
    edges = build_fan_edges(follows, fans, build_roles_from_ids(seeds, candidates))
    return CoFollows.of(edges).paths().select("uid", "fan", "rec_uid")


def count_overlaps(paths: DataFrame, *partition_cols: str) -> DataFrame:
    """Count the paths between each pair within ``partition_cols``, returning ``uid, rec_uid, overlap``."""
    return (
        paths.groupBy(*partition_cols, "uid", "rec_uid")
        .agg(F.count("*").alias("overlap"))
        .drop(*partition_cols)
    )


def with_jaccard(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``score``: the overlap divided by the number of fans in ``edges`` who follow either account."""
    return _with_audience_sizes(pairs, edges).selectExpr(
        *pairs.columns, "overlap / (n_fans + rec_n_fans - overlap) AS score"
    )


def order_pair_by_audience_size(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each pair's accounts ``smaller`` and ``larger`` by their fan counts in ``edges``.

    Looking up shared fans from the smaller side avoids scanning a popular account's audience once per pair.
    """
    return _with_audience_sizes(pairs, edges).selectExpr(
        *pairs.columns,
        "IF(n_fans <= rec_n_fans, uid, rec_uid) AS smaller",
        "IF(n_fans <= rec_n_fans, rec_uid, uid) AS larger",
    )


def _with_audience_sizes(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    sizes = compute_audience_sizes(edges)
    return join_skewed_to_summary(
        join_skewed_to_summary(pairs, sizes, "uid"),
        sizes.toDF("rec_uid", "rec_n_fans"),
        "rec_uid",
    )
