"""User activity reports. Epoch units (seconds or milliseconds) are inferred from length, and dates are UTC."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.functions.grids import create_date_spine
from cofollow.functions.text import fill_unknown
from cofollow.functions.times import format_epoch_ms, parse_epoch_ms, to_utc_date
from cofollow.operators.dates import with_month_bounds, with_week_bounds
from cofollow.scaling.skew import join_skewed_to_summary

LOOKBACK_DAYS = (1, 7, 30)


def add_activity_date(activity: DataFrame) -> DataFrame:
    """Add ``epoch_ms`` and ``day`` to parsed activity, dropping rows with out-of-range timestamps."""
    with_epoch = activity.withColumn(
        "epoch_ms", parse_epoch_ms(F.col("raw_time"), F.col("active_ms"))
    )
    return with_epoch.withColumn("day", to_utc_date(F.col("epoch_ms"))).filter(
        "day IS NOT NULL"
    )


def normalise_activity_times(activity: DataFrame) -> DataFrame:
    """Return each user's distinct raw timestamps with ``epoch_ms``, ``time_text`` and ``hour_key``."""
    times = (
        activity.select("uid", "raw_time")
        .distinct()
        .withColumn("epoch_ms", parse_epoch_ms(F.col("raw_time")))
    )
    epoch_ms = F.col("epoch_ms")
    return times.withColumns(
        {
            "time_text": format_epoch_ms(epoch_ms),
            "hour_key": format_epoch_ms(epoch_ms, "yyyyMMddHH"),
        }
    )


def count_active_users_by_period(activity: DataFrame) -> DataFrame:
    """Count distinct users per week and per month, by country and app version, with ``all`` for subtotals."""
    normalised = add_activity_date(activity).select(
        "uid",
        "day",
        fill_unknown(F.upper("country_code")).alias("country"),
        fill_unknown(F.upper("app_version")).alias("app_version"),
    )
    period_cols = ["period", "period_start", "period_end"]
    user_periods = (
        with_month_bounds(with_week_bounds(normalised, "day"), "day")
        .drop("day")
        .distinct()
    )
    unpivoted = user_periods.selectExpr(
        "uid",
        "country",
        "app_version",
        f"stack(2, 'week', week_start, week_end, 'month', month_start, month_end) AS ({', '.join(period_cols)})",
    )
    grouping_sets = [
        [*period_cols, *dims]
        for dims in (["country", "app_version"], ["country"], ["app_version"], [])
    ]
    counts = unpivoted.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count_distinct("uid").alias("n_users")
    )
    return counts.fillna("all", ["country", "app_version"])


def rolling_active_users(
    activity: DataFrame,
    first_day: date,
    last_day: date,
    lookbacks: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the exact number of active users in each lookback window ending on each ``report_day``.

    A user is counted once per report day, by their latest active day. Each active day therefore starts an
    interval that lasts until the user's next one. Intervals are aggregated before being exploded over
    report days, which avoids exploding per-user rows.
    """
    max_lookback = max(lookbacks)
    in_range = F.col("day").between(
        first_day - timedelta(days=max_lookback - 1), last_day
    )
    active_days = (
        add_activity_date(activity).filter(in_range).select("uid", "day").distinct()
    )
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy("uid").orderBy("day")), "day"
    )
    intervals = (
        active_days.withColumn("length", F.least(days_to_next, F.lit(max_lookback)))
        .groupBy("day", "length")
        .count()
    )
    exploded = intervals.selectExpr(
        "day", "count", "explode(sequence(0, length - 1)) AS age"
    )
    report_days = create_date_spine(
        activity.sparkSession, "report_day", first_day, last_day
    )
    joined = report_days.join(
        exploded.withColumn("report_day", F.date_add("day", "age")),
        "report_day",
        "left",
    )
    return joined.groupBy("report_day").agg(
        *(
            F.expr(f"sum(IF(age < {days:d}, count, 0)) AS users_{days:d}d")
            for days in lookbacks
        )
    )


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute the number and share of users first seen in ``cohort_week`` who are active ``weeks_later``."""
    active_weeks = (
        with_week_bounds(add_activity_date(activity), "day")
        .select("uid", "week_start")
        .distinct()
    )
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week_start").over(Window.partitionBy("uid"))
    )
    counts = cohorts.groupBy(
        "cohort_week",
        F.expr("int(datediff(week_start, cohort_week) DIV 7) AS weeks_later"),
    ).agg(F.count("*").alias("n_users"))
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("n_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn("retention", F.expr("n_users / cohort_size"))


def get_latest_countries(activity: DataFrame) -> DataFrame:
    """Return each user's latest country as ``uid, country``, by raw timestamp, breaking ties alphabetically."""
    by_user = activity.filter("country_code != ''").groupBy("uid")
    return by_user.agg(
        F.expr(
            "min(struct(-active_ms, upper(country_code) AS country)).country AS country"
        )
    )


def count_followers_by_country(edges: DataFrame, countries: DataFrame) -> DataFrame:
    """Count each account's fans in ``edges`` by country, returning ``uid, country, n_fans, share``."""
    with_country = join_skewed_to_summary(
        edges, countries.withColumnRenamed("uid", "fan"), "fan", "left"
    ).fillna("unknown", ["country"])
    counts = with_country.groupBy("uid", "country").agg(F.count("*").alias("n_fans"))
    return counts.withColumn(
        "share", F.col("n_fans") / F.sum("n_fans").over(Window.partitionBy("uid"))
    )
