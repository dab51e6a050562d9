"""Ordered window operations on groups that may be too large for one task.

A standard window sorts an entire group in one task. Here, a ``slice`` column splits each group into
contiguous ranges and must be non-decreasing in the sort order. Slices are processed in parallel, and
only one row per slice is shuffled by group. A DataFrame without that column is assumed to have only
small groups and uses a standard window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary

SortOrder = Sequence[Column | str]

MAX_GROUP_ROWS = 20_000

_SLICES_PER_E_FOLD = 16


def range_partition_if_skewed(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Materialize ``df``, adding a ``slice`` column of roughly equal-sized ranges if any group is large.

    Use this for sort orders with no natural slice, such as an hourly bucket. The slices are materialized
    too, because range boundaries are sampled and could change on recomputation.
    """
    df = materialize(df)
    if (
        df.groupBy(F.xxhash64(*keys))
        .count()
        .filter(f"count > {MAX_GROUP_ROWS}")
        .isEmpty()
    ):
        return df
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn("slice", F.spark_partition_id())
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: SortOrder, column: str, name: str
) -> DataFrame:
    """Add the lag of ``column`` within each group as ``name``. It is null for the group's first row."""
    if "slice" not in df.columns:
        return df.withColumn(
            name, F.lag(column).over(Window.partitionBy(*keys).orderBy(*order))
        )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = df.withColumns(
        {
            "_is_head": F.row_number().over(slice_window) == 1,
            "_previous": F.lag(column).over(slice_window),
            "_last": F.last(column).over(full_slice_window),
        }
    )
    boundary_window = Window.partitionBy(
        *keys, F.expr("IF(_is_head, NULL, slice)")
    ).orderBy("slice")
    previous = F.when(
        F.col("_is_head"), F.lag("_last").over(boundary_window)
    ).otherwise(F.col("_previous"))
    return lagged.withColumn(name, previous).drop("_is_head", "_previous", "_last")


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **exprs: Column
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression.

    Keys must not be null.
    """
    partition_cols = [*keys, "slice"] if "slice" in df.columns else keys
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
    )
    if "slice" not in df.columns:
        return local_sums
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = df.groupBy(*partition_cols).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    offset_struct = F.struct(
        *(
            F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
            for name in exprs
        )
    )
    offsets = slice_totals.select(*partition_cols, offset_struct.alias("_carried"))
    running_sums = {name: F.col(name) + F.col("_carried")[name] for name in exprs}
    return (
        local_sums.join(offsets, partition_cols)
        .withColumns(running_sums)
        .drop("_carried")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_sums(
        range_partition_if_skewed(df, keys, order), keys, order, **{name: F.lit(1)}
    ).drop("slice")


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute the exact median of a non-negative column for each group with a non-null value.

    For an even count, the two middle values are averaged. Spark's ``median`` holds a group's distinct
    values in one task's memory, so this uses cumulative value counts instead.
    """
    non_null = df.filter(F.col(column).isNotNull())
    value_counts = non_null.groupBy(*keys, column).agg(F.count("*").alias("_copies"))
    sliced = value_counts.withColumn(
        "slice", F.floor(F.log1p(column) * _SLICES_PER_E_FOLD)
    )
    group_sizes = non_null.groupBy(*keys).agg(F.count("*").alias("_size"))
    cumulative = join_skewed_to_summary(
        with_running_sums(sliced, keys, [column], _up_to=F.col("_copies")),
        group_sizes,
        list(keys),
    )
    middle_values = cumulative.filter(
        "2 * _up_to >= _size AND 2 * (_up_to - _copies) <= _size"
    )
    return middle_values.groupBy(*keys).agg(F.avg(column).alias(name))
