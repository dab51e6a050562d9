"""Order and deduplicate messages by arrival.

File messages have a single topic-wide ``seq``. Kafka messages also have a ``partition``, and their ``seq`` is only
comparable within that partition. Timestamps are used only across partitions, since producer clocks can go backwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.scaling.skew import top_k

POSITION_COLUMNS = ["seq", "partition", "arrived_at"]


def is_partitioned(messages: DataFrame) -> bool:
    """Return whether the messages have a ``partition`` column, in which case ``seq`` alone does not order them."""
    return "partition" in messages.columns


def get_position_columns(messages: DataFrame) -> list[str]:
    """Return the ``POSITION_COLUMNS`` present in the DataFrame."""
    return [name for name in POSITION_COLUMNS if name in messages.columns]


def with_position_columns(messages: DataFrame) -> DataFrame:
    """Add ``partition`` and ``arrived_at`` as null columns if they are missing."""
    column_types = {"partition": "int", "arrived_at": "timestamp"}
    missing_columns = (
        f"{dtype}(NULL) AS {name}"
        for name, dtype in column_types.items()
        if name not in messages.columns
    )
    return messages.selectExpr("*", *missing_columns)


def arrived_after(left: Column, right: Column) -> Column:
    """Return whether ``left`` arrived after ``right``. Both are structs with the ``POSITION_COLUMNS`` fields."""
    is_later_by_time = F.struct(left["arrived_at"], left["partition"]) > F.struct(
        right["arrived_at"], right["partition"]
    )
    return F.when(
        left["partition"].eqNullSafe(right["partition"]), left["seq"] > right["seq"]
    ).otherwise(is_later_by_time)


def deduplicate_by_first_arrival(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest message for each key, including all ``POSITION_COLUMNS``."""
    if not is_partitioned(messages):
        return with_position_columns(top_k(messages, keys, ["seq"], 1).drop("rank"))
    first_per_partition = top_k(messages, [*keys, "partition"], ["seq"], 1)
    return top_k(first_per_partition, keys, ["arrived_at", "partition"], 1).drop("rank")
