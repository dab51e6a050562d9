"""Data quality checks on the raw logs that feed the weekly run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.grids import create_date_spine
from cofollow.functions.text import parse_bigint, with_parsed_json
from cofollow.functions.times import DAY_MS, DAY_S


def audit_daily_partitions(
    activity_lines: DataFrame, rating_lines: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Report a ``missing`` flag and total, valid, late and duplicate line counts per source and day.

    A line is valid if it has a user ID and an integer timestamp, and late if that timestamp is before
    its partition date.
    """
    activity_report = _audit_log_source(
        activity_lines, "activity_lines", "UnixtimeStamp", DAY_MS, first_day, last_day
    )
    return activity_report.unionByName(
        _audit_log_source(
            rating_lines, "rating_lines", "timestamp", DAY_S, first_day, last_day
        )
    )


def _audit_log_source(
    lines: DataFrame,
    source: str,
    time_field: str,
    units_per_day: int,
    first_day: date,
    last_day: date,
) -> DataFrame:
    line_counts = (
        lines.filter(F.col("log_day").between(first_day, last_day))
        .groupBy("log_day", "raw_line")
        .count()
    )
    valid_time = F.when(
        F.expr("is_object AND json.uid != ''"), parse_bigint(F.col("json")[time_field])
    )
    metrics = (
        with_parsed_json(line_counts, "raw_line", ["uid", time_field])
        .withColumn("time", valid_time)
        .groupBy("log_day")
        .agg(
            F.expr("sum(count) AS n_lines"),
            F.expr("sum(IF(time IS NULL, 0, count)) AS n_valid"),
            F.expr(
                f"sum(IF(time < unix_date(log_day) * {units_per_day}L, count, 0)) AS n_late"
            ),
            F.expr("sum(count - 1) AS n_repeats"),
        )
    )
    all_days = create_date_spine(
        lines.sparkSession, "log_day", first_day, last_day
    ).join(metrics, "log_day", "left")
    report = all_days.select(
        F.lit(source).alias("source"),
        "log_day",
        F.isnull("n_lines").alias("missing"),
        *metrics.columns[1:],
    )
    return report.fillna(0)
