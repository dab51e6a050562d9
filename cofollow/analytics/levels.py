"""Level history from the daily dumps, and reconciliation of the incremental merge against them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.functions.times import local_time_to_epoch_ms
from cofollow.operators.users import get_latest_levels


def build_level_history(levels: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user levels: ``uid, valid_from, valid_to, user_level, previous_level``.

    Dumps that do not contain the user are skipped, and ``valid_to`` is null for the latest period.
    """
    user_window = Window.partitionBy("uid").orderBy("log_day")
    daily_levels = get_latest_levels(levels, ["uid", "log_day"]).withColumn(
        "previous_level", F.lag("user_level").over(user_window)
    )
    return daily_levels.filter("NOT user_level <=> previous_level").select(
        "uid",
        F.col("log_day").alias("valid_from"),
        F.lead("log_day").over(user_window).alias("valid_to"),
        "user_level",
        "previous_level",
    )


def reconcile_levels(
    users: DataFrame,
    levels: DataFrame,
    first_day: date,
    last_day: date,
    tz: str = "UTC",
) -> DataFrame:
    """Return ``uid, merged_level, dump_level`` where merging only daily changed rows differs from the last dump."""
    daily_levels = get_latest_levels(
        levels.filter(F.col("log_day").between(first_day, last_day)), ["uid", "log_day"]
    )
    merge_day = F.when(
        F.col("updated_ms") >= local_time_to_epoch_ms(F.col("log_day"), tz),
        F.col("log_day"),
    )
    dump_levels = daily_levels.groupBy("uid").agg(
        F.max_by("user_level", merge_day).alias("changed_level"),
        F.max(F.when(F.col("log_day") == last_day, F.col("user_level"))).alias(
            "dump_level"
        ),
    )
    comparison = users.join(dump_levels, "uid", "full").selectExpr(
        "uid", "coalesce(changed_level, user_level) AS merged_level", "dump_level"
    )
    return comparison.filter("NOT merged_level <=> dump_level")
