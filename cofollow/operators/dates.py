"""Normalise date and time columns and derive calendar columns from them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.times import (
    DATETIME_FORMAT,
    DAY_KEY_FORMAT,
    format_epoch_ms,
    parse_epoch_ms,
    local_time_to_epoch_ms,
)


def with_epoch_ms(
    df: DataFrame,
    column: str,
    fmt: str = DATETIME_FORMAT,
    tz: str = "UTC",
    name: str = "epoch_ms",
) -> DataFrame:
    """Add epoch milliseconds parsed from a datetime string in ``fmt`` and ``tz``; null if malformed or invalid."""
    # The CSV parser returns null for strings that only the legacy parser accepts, whereas ``try_to_timestamp`` raises.
    options = {"timestampNTZFormat": fmt, "sep": "\t", "quote": ""}
    csv_field = F.when(~F.col(column).contains("\t"), F.col(column))
    local_time = F.from_csv(csv_field, "value timestamp_ntz", options)["value"]
    return df.withColumn(name, local_time_to_epoch_ms(local_time, tz))


def with_formatted_time(
    df: DataFrame,
    column: str,
    fmt: str = DATETIME_FORMAT,
    tz: str = "UTC",
    name: str = "time_text",
) -> DataFrame:
    """Add a formatted time string from a column that mixes epoch seconds and milliseconds."""
    return df.withColumn(
        name, format_epoch_ms(parse_epoch_ms(F.col(column).cast("string")), fmt, tz)
    )


def with_week_bounds(df: DataFrame, column: str) -> DataFrame:
    """Add ``week_start`` and ``week_end``: the Monday and Sunday of a date's week."""
    monday = F.trunc(column, "week")
    return df.withColumns({"week_start": monday, "week_end": F.date_add(monday, 6)})


def with_month_bounds(df: DataFrame, column: str) -> DataFrame:
    """Add ``month_start`` and ``month_end``: the first and last day of a date's month."""
    return df.withColumns(
        {"month_start": F.trunc(column, "month"), "month_end": F.last_day(column)}
    )


def with_shifted_date(
    df: DataFrame,
    column: str,
    days: int,
    fmt: str = DAY_KEY_FORMAT,
    name: str = "shifted_key",
) -> DataFrame:
    """Add the date shifted by ``days``, which may be negative, as a formatted string."""
    return df.withColumn(name, F.date_format(F.date_add(column, days), fmt))


def with_run_time(
    df: DataFrame,
    fmt: str = "yyyyMMddHHmm",
    as_of: datetime | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Add ``run_stamp`` and ``run_ms`` for ``as_of``, which defaults to the current timestamp."""
    run_ms = F.unix_millis(F.current_timestamp() if as_of is None else F.lit(as_of))
    return df.withColumns(
        {"run_stamp": format_epoch_ms(run_ms, fmt, tz), "run_ms": run_ms}
    )


def with_reporting_week(df: DataFrame, column: str, tz: str = "UTC") -> DataFrame:
    """Add the reporting week for each run date: ``report_start, report_end, week_key, since_ms``."""
    sunday = F.date_sub(column, F.dayofweek(column) - 1)
    monday = F.date_sub(sunday, 6)
    return df.withColumns(
        {
            "report_start": monday,
            "report_end": sunday,
            "week_key": F.date_format(monday, DAY_KEY_FORMAT),
            "since_ms": local_time_to_epoch_ms(monday, tz),
        }
    )
