"""Joins and rankings that tolerate hot keys."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize, materialize_with_metrics

# Rows per key on each side of a tile, and the target (min, max) join output rows per task.
TILE_ROWS = 512
JOIN_ROWS_PER_TASK = (100_000, 20_000_000)
# Target (min, max) input rows for a task to sort, counting both sides of a join.
SORT_ROWS_PER_TASK = (100_000, 1_000_000)
# A key is hot if its row count exceeds this fraction of the rows per task.
HOT_KEY_SHARE = 0.25


def join_skewed_to_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed join key to a summary aggregated by that key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle. The aggregated side needs no further shuffle, which would leave the hot key in one task. Wrapping
    its keys in an identity expression that is opaque to the planner forces the shuffle, unless the summary
    is small enough to be broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    columns = (
        f"greatest({name}, {name}) AS {name}" if name in keys else name
        for name in summary.columns
    )
    return df.join(summary.selectExpr(*columns), keys, how)


def tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    A hot key's input can be too small for AQE to split, while its output is the Cartesian product of both sides.
    The product is therefore split into tiles, and the task count is derived from the output size.
    """
    sides = run_in_parallel(lambda: materialize(left), lambda: materialize(right))
    tagged_keys = (
        sides[0]
        .selectExpr(*keys, "true AS is_left")
        .union(sides[1].selectExpr(*keys, "false"))
    )
    counts = tagged_keys.groupBy(keys).agg(
        F.expr("count_if(is_left) AS _n0"), F.expr("count_if(NOT is_left) AS _n1")
    )
    counts, metrics = materialize_with_metrics(
        counts.filter("_n0 > 0 AND _n1 > 0"), n_joined="coalesce(sum(_n0 * _n1), 0)"
    )
    n_tasks = compute_task_count(
        left.sparkSession, metrics["n_joined"], *JOIN_ROWS_PER_TASK
    )
    tile_keys = [*keys, "_block0", "_block1"]

    def assign_tiles(side: int) -> DataFrame:
        df, other_side = sides[side], 1 - side
        block = F.pmod(
            F.xxhash64(*df.columns), F.ceil(F.col(f"_n{side}") / TILE_ROWS)
        ).alias(f"_block{side}")
        replicas = F.expr(
            f"explode(sequence(0L, ceil(_n{other_side} / {TILE_ROWS}) - 1)) AS _block{other_side}"
        )
        return (
            df.join(counts, keys)
            .select(*df.columns, block, replicas)
            .repartition(n_tasks, *tile_keys)
        )

    return assign_tiles(0).join(assign_tiles(1), tile_keys).drop("_block0", "_block1")


def copartition(keys: Sequence[str], *tables: DataFrame) -> list[DataFrame]:
    """Co-partition materialized tables by ``keys`` so they join in tasks of bounded size. Keys must not be skewed.

    AQE never splits an unskewed join into more tasks than the session has shuffle partitions.
    """
    n_rows = sum(run_in_parallel(*(table.count for table in tables)))
    n_tasks = compute_task_count(tables[0].sparkSession, n_rows, *SORT_ROWS_PER_TASK)
    return [table.repartition(n_tasks, *keys) for table in tables]


def with_match_flag(df: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Flag rows that match a row of ``lookup`` on all of the lookup's columns. Never duplicates rows."""
    matches = lookup.alias("other")
    for column in lookup.columns:
        matches = matches.filter(
            F.col(f"other.{column}") == F.col(f"row.{column}").outer()
        )
    return df.alias("row").withColumn(name, matches.exists())


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    Spark limits every group to ``k`` rows per task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn(name, row_number)
        .filter(f"{name} <= {k:d}")
        .withColumn(name, F.expr(f"bigint({name})"))
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count of at least two: one per core, adjusted to keep the rows per task within the bounds."""
    return max(
        2,
        math.ceil(n_rows / max_rows),
        min(spark.sparkContext.defaultParallelism, n_rows // min_rows),
    )


def compute_salt_bucket_counts(df: DataFrame, key: str, rows_per_task: float) -> Column:
    """Return an expression for the number of salt buckets per key.

    Rounding up to powers of two keeps the expression short for any number of hot keys. There are at most
    1 / ``HOT_KEY_SHARE`` hot keys per task, which bounds the list collected to the driver.
    """
    hot_keys = defaultdict(list)
    bucket_size = HOT_KEY_SHARE * rows_per_task
    for hot_key, n_rows in (
        df.groupBy(key).count().filter(F.col("count") > bucket_size).collect()
    ):
        hot_keys[2 ** math.ceil(math.log2(n_rows / bucket_size))].append(hot_key)
    return F.coalesce(
        *(
            F.when(F.col(key).isin(values), n_buckets)
            for n_buckets, values in hot_keys.items()
        ),
        F.lit(1),
    )


def repartition_with_salt(
    df: DataFrame, key: str, n_buckets: Column, salt_col: Column | str, n_tasks: int
) -> DataFrame:
    """Repartition by a ``task`` id hashed from ``key``, salting hot keys across ``n_buckets`` consecutive tasks.

    Rows with the same ``key`` and ``salt_col`` are co-located, and a grouping that includes ``task`` needs no
    further shuffle.
    """
    task = (
        F.pmod(F.xxhash64(key), F.lit(n_tasks)) + F.pmod(F.hash(salt_col), n_buckets)
    ) % n_tasks
    return df.withColumn("task", task.cast("int")).repartitionById(n_tasks, "task")
