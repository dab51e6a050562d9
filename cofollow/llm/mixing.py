"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate: its expected number of copies in the mix. Among all capped rates that give every
source its target token count, entropy balancing (Hainmueller, 2012) picks those with the lowest relative entropy to a
uniform rate of 1. The solution is ``min(cap, exp(tilt * size))``, where a source's tilt minimises the convex dual.
Long documents shift the most tokens per unit of entropy, so their rates deviate furthest from 1.

Each document belongs to one constraint, so the dual's Hessian is diagonal and a Newton step is a single aggregation.
The solver iterates over a histogram of sizes and produces one row per source; document text is never aggregated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.llm.columns import get_unique_column_name
from cofollow.scaling.ordering import (
    range_partition_if_skewed,
    with_rank,
    with_running_sums,
)
from cofollow.scaling.scratch import materialize, materialize_with_metrics

MAX_COPIES = 3

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 60
# Newton step multipliers for the line search, all evaluated in a single pass.
_STEP_LENGTHS = (0.0, 0.5, 1.0, 1.5, 2.5, 5.0)
# The logistic density is at most 1/4, so a bin holds at most 1/1024 of a source's sampling priorities.
_BINS_PER_UNIT = 256
# Documents above this fraction of their source's target are rounded first; smaller ones offset the rounding error.
_LARGE_DOC_FRACTION = 0.02


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def compute_document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize ``doc_id, source, size`` for each document. Null and negative sizes become 0."""
    return materialize(
        docs.select("doc_id", "source", _to_non_negative_bigint(size).alias("size"))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select(_source_join_key().alias("key"), "source")
        .distinct()
        .withColumn("whole", F.lit(0))
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    weight = F.get(F.array(*(F.lit(float(weight)) for weight in weights)), weight_index)
    return with_rank(sources, ["whole"], ["key"]).select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class SourceMix:
    """A solved sampling plan with one ``key, source_size, target, tilt, last_lots`` row per source.

    A document's copy count depends only on its id, its size and its source's row. Reruns are therefore deterministic,
    and rows that match on these values get the same count. Documents of size 0 get no copies.
    """

    sources: DataFrame
    max_copies: int
    seed: int

    def count_copies(self, sizes: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, rate, copies`` for each row of ``sizes``."""
        joined = sizes.select(
            "doc_id", "source", "size", _source_join_key().alias("key")
        ).join(self.sources, "key")
        with_rates = joined.withColumn(
            "rate", _sampling_rate(F.col("tilt"), F.col("size"), self.max_copies)
        )
        copies = self._copies(
            F.col("rate"), F.col("size"), F.col("target"), F.col("last_lots")
        )
        return with_rates.withColumn("copies", copies).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "rate",
            "copies",
        )

    def repeat_documents(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return the mixed corpus with one row per copy, appending a 1-based ``copy`` column.

        If ``docs`` already has a column of that name, the new one gets an underscore suffix.
        """
        size_col, plan_col, copy_col = (
            get_unique_column_name(docs, name) for name in ("size", "plan", "copy")
        )
        plans = self.sources.select(F.struct("*").alias(plan_col))
        joined = docs.withColumn(size_col, _to_non_negative_bigint(size)).join(
            plans, _source_join_key() == F.col(plan_col)["key"]
        )
        rate = _sampling_rate(F.col(plan_col)["tilt"], F.col(size_col), self.max_copies)
        copies = self._copies(
            rate,
            F.col(size_col),
            F.col(plan_col)["target"],
            F.col(plan_col)["last_lots"],
        )
        copy_numbers = F.slice(
            F.sequence(F.lit(1), F.lit(self.max_copies)), 1, copies.cast("int")
        )
        return joined.withColumn(copy_col, F.explode(copy_numbers)).drop(
            size_col, plan_col
        )

    def _copies(
        self, rate: Column, size: Column, target: Column, cutoffs: Column
    ) -> Column:
        cutoff = F.when(_is_large_document(size, target), cutoffs["bulky"]).otherwise(
            cutoffs["other"]
        )
        return F.floor(rate) + F.when(
            (rate % 1 > 0) & (_sampling_priority(rate, size, self.seed) <= cutoff), 1
        ).otherwise(0)


def balance_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> SourceMix:
    """Solve the sampling plan for the documents in ``sizes``, given a ``source, weight`` table.

    ``budget`` times the total token count is allocated to the sources by weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed. Null is treated as a regular source, and
    sources without a positive weight get no tokens. After rounding, each source is within half a document of its
    target, counting duplicate rows as one document. If a source has several weights, the largest is used.
    Empty input produces a mix with no sources.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "max_copies must be at least 1, and budget must not be negative"
        )
    keyed_sizes = sizes.select("doc_id", _source_join_key().alias("key"), "size")
    histogram = materialize(
        keyed_sizes.groupBy("key", "size").agg(F.count("*").alias("n_docs"))
    )
    targets = _compute_source_targets(histogram, weights, budget, max_copies)
    tilts = _solve_dual(
        histogram.filter("size > 0"), targets.filter("source_size > 0"), max_copies
    )
    sources = (
        targets.select("key", "source_size", "target")
        .join(tilts.select("key", "tilt"), "key", "left")
        .join(
            _find_rounding_cutoffs(
                _build_rounding_queue(keyed_sizes, histogram, tilts, max_copies, seed)
            ),
            "key",
            "left",
        )
    )
    return SourceMix(materialize(sources), max_copies, seed)


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size statistics and allocate its token target by water-filling.

    Sources reach their cap in order of size / weight. Assuming that only a prefix of them is capped never overestimates
    the tokens per unit of weight left for the rest, so the true water level is the maximum over all prefixes.
    """
    source_stats = histogram.groupBy("key").agg(
        F.expr("sum(size * n_docs) AS source_size"),
        F.expr("sum(n_docs) AS n_docs"),
        F.expr("min(nullif(size, 0)) AS shortest"),
        F.expr("max(size) AS longest"),
    )
    source_weights = weights.groupBy(_source_join_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    weighted, totals = materialize_with_metrics(
        source_stats.join(source_weights, "key", "left").withColumn(
            "weight", F.expr("greatest(double(weight), 0D)")
        ),
        size="coalesce(sum(source_size), 0)",
    )
    order = [F.expr("source_size / weight").desc(), "key"]
    uncapped_sums = with_running_sums(
        range_partition_if_skewed(
            weighted.filter("weight > 0").withColumn("whole", F.lit(0)),
            ["whole"],
            order,
        ),
        ["whole"],
        order,
        open_size=F.col("source_size"),
        open_weight=F.col("weight").cast("decimal(38, 18)"),
    )
    available_tokens = (
        weighted.filter("weight > 0").agg(F.sum("source_size")).first()[0] or 0
    )
    remaining_tokens = budget * totals["size"] - max_copies * (
        available_tokens - F.col("open_size")
    )
    water_level = (
        uncapped_sums.agg(
            F.max(remaining_tokens / F.col("open_weight").cast("double"))
        ).first()[0]
        or 0.0
    )
    return weighted.withColumn(
        "target",
        F.least(
            F.col("weight") * water_level, F.col("source_size") * float(max_copies)
        ),
    )


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Return ``key, target, tilt``, solved by Newton's method within a bracket that at least halves on each step."""
    log_ratio = F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-30)))
    at_limit = (F.col("target") == 0) | (
        F.col("target") >= F.col("source_size") * float(max_copies)
    )
    # These bracket the root: at one bound no rate has passed target / source_size, and at the other all have reached it.
    bounds = (
        log_ratio / F.col("shortest"),
        F.when(~at_limit, log_ratio / F.col("longest")),
    )
    state = targets.select(
        "key",
        "target",
        F.lit(0.0).alias("tilt"),
        (log_ratio * F.col("n_docs") / F.col("source_size") / 2).alias("step"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        state, metrics = materialize_with_metrics(
            _newton_step(histogram, state, max_copies),
            unmet=f"count_if(miss > {_TOLERANCE} * target + 0.01)",
        )
        if not metrics["unmet"]:
            return state.select("key", "target", "tilt")
    raise ArithmeticError(
        f"{metrics['unmet']} sources miss their target after {_MAX_NEWTON_STEPS} Newton steps"
    )


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Run a line search on the dual for each source and move to the tilt with the smallest absolute gradient."""
    step_tilts = [
        F.expr(f"greatest(low, least(high, tilt + {length}D * step))")
        for length in _STEP_LENGTHS
    ]
    candidate_tilts = F.array_distinct(
        F.array(*step_tilts, F.expr("signum(low) * sqrt(low * high)"))
    )
    candidates = state.select(
        "key", "target", "low", "high", F.explode(candidate_tilts).alias("tilt")
    )
    rate = _sampling_rate(F.col("tilt"), F.col("size"), max_copies)
    tokens = rate * F.col("size") * F.col("n_docs")
    derivatives = (
        histogram.join(candidates, "key")
        .groupBy(*candidates.columns)
        .agg(
            (_deterministic_sum(tokens) - F.col("target")).alias("gradient"),
            _deterministic_sum(F.when(rate < max_copies, tokens * F.col("size"))).alias(
                "hessian"
            ),
        )
    )
    best_candidate_sql = "min(struct(abs(gradient) AS miss, tilt, coalesce(try_divide(-gradient, hessian), 0D) AS step))"
    return (
        derivatives.groupBy("key", "target")
        .agg(
            F.expr(f"{best_candidate_sql} AS best"),
            F.expr("max(IF(gradient <= 0, tilt, low)) AS low"),
            F.expr("min(IF(gradient >= 0, tilt, high)) AS high"),
        )
        .select("key", "target", "best.*", "low", "high")
    )


def _build_rounding_queue(
    keyed_sizes: DataFrame,
    histogram: DataFrame,
    tilts: DataFrame,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute running size sums, in sampling priority (``lot``) order, over documents with a fractional rate.

    Large (``bulky``) and small (``other``) documents are summed separately. Each row also carries its source's token
    shortfall if all rates are rounded down (``short``) and the total size of its small queued documents (``all_other``).
    """
    size = F.col("size")
    rate = _sampling_rate(F.col("tilt"), size, max_copies)
    small_size = F.when(_is_large_document(size, F.col("target")), 0).otherwise(size)
    source_totals = (
        histogram.join(tilts, "key")
        .groupBy(*tilts.columns)
        .agg(
            (F.col("target") - F.sum(F.floor(rate) * size * F.col("n_docs"))).alias(
                "short"
            ),
            F.sum(F.when(rate % 1 > 0, small_size * F.col("n_docs"))).alias(
                "all_other"
            ),
        )
    )
    sizes_by_priority = (
        keyed_sizes.join(materialize(source_totals), "key")
        .filter(rate % 1 > 0)
        .groupBy(
            "key",
            "short",
            "all_other",
            _sampling_priority(rate, size, seed).alias("lot"),
        )
        .agg(F.sum(size - small_size).alias("bulky"), F.sum(small_size).alias("other"))
        .withColumn("slice", F.floor(F.col("lot") * _BINS_PER_UNIT))
    )
    return with_running_sums(
        sizes_by_priority,
        ["key"],
        ["lot"],
        bulky_so_far=F.col("bulky"),
        other_so_far=F.col("other"),
    )


def _find_rounding_cutoffs(queue: DataFrame) -> DataFrame:
    """Return ``key, last_lots``: the priority cutoffs for rounding up large (``bulky``) and small (``other``) documents.

    The first cutoff minimises the error that small documents cannot offset, breaking ties by distance to the target.
    A second cutoff is then chosen for the small documents alone.
    """

    def build_cutoff_sql(large_sum: str, small_sum: str, priority: str) -> str:
        residual_error = (
            f"greatest(0D, {large_sum} - short, short - {large_sum} - all_other)"
        )
        error = f"abs({large_sum} + {small_sum} - short)"
        return f"struct({residual_error} AS lasting_miss, {error} AS miss, {priority} AS lot, {large_sum} AS taken)"

    large_cutoff_sql = f"min(least({build_cutoff_sql('bulky_so_far', 'other_so_far', 'lot')}, {build_cutoff_sql('0L', '0L', 'double(NULL)')})) AS first_cut"
    small_cutoff_sql = (
        "max(IF(first_cut.taken + other_so_far - other / 2 <= short, lot, NULL))"
    )
    queue = materialize(queue)
    return (
        queue.join(
            materialize(queue.groupBy("key").agg(F.expr(large_cutoff_sql))), "key"
        )
        .groupBy("key")
        .agg(
            F.expr(
                f"struct(max(first_cut.lot) AS bulky, {small_cutoff_sql} AS other) AS last_lots"
            )
        )
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source`` that preserves its sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _to_non_negative_bigint(size: Column) -> Column:
    return F.greatest(size.cast("bigint"), F.lit(0))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 9)")).cast("double")


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    is_capped = tilt * size >= math.log(max_copies) - 1e-12
    return (
        F.when(size == 0, 0.0)
        .when(is_capped, float(max_copies))
        .otherwise(F.exp(tilt * size))
    )


def _is_large_document(size: Column, target: Column) -> Column:
    return size > _LARGE_DOC_FRACTION * target


def _sampling_priority(rate: Column, size: Column, seed: int) -> Column:
    """Return a deterministic priority for rounding up, lowest first, using Pareto order sampling (Rosen, 1997)."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12) + 0.5
    ) / float(2**52)
    fraction = F.greatest(rate % 1, F.lit(1e-9))
    return F.log(uniform / (1 - uniform)) - F.log(fraction / (1 - fraction))
