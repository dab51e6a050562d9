"""Reports on broadcasts and rating rule outcomes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.functions.calendar import get_previous_day
from cofollow.functions.text import fill_unknown
from cofollow.functions.times import DAY_S, truncate_epoch, seconds_to_ms, to_utc_date
from cofollow.operators.dates import with_reporting_week, with_shifted_date
from cofollow.operators.follows import filter_timestamped_events
from cofollow.operators.parsing import parse_ratings
from cofollow.operators.ratings import (
    LOOKBACK_DAYS,
    RATING_ORDER,
    normalize_grade,
    latest_ratings,
    rule_verdicts,
)
from cofollow.scaling.ordering import (
    exact_median,
    range_partition_if_skewed,
    with_previous,
    with_rank,
    with_running_sums,
)
from cofollow.scaling.scratch import materialize


def evaluate_rating_rules(ratings: DataFrame) -> DataFrame:
    """Return each streamer's rating count, latest three ratings, rule results and minimum required level."""
    counts = ratings.groupBy("uid").agg(F.count("*").alias("n_ratings"))
    return counts.join(rule_verdicts(latest_ratings(ratings)).drop("latest_s"), "uid")


def label_rating_days(ratings: DataFrame) -> DataFrame:
    """Return each streamer's UTC broadcast days, with the partition keys and reporting week for a run on each."""
    by_day = ratings.groupBy(
        "uid", to_utc_date(seconds_to_ms(F.col("rated_s"))).alias("rated_day")
    )
    labelled = by_day.agg(F.count("*").alias("n_ratings")).filter(
        "rated_day IS NOT NULL"
    )
    for name, offset_days in {
        "previous_key": -1,
        "next_key": 1,
        "lookback_key": -LOOKBACK_DAYS,
    }.items():
        labelled = with_shifted_date(labelled, "rated_day", offset_days, name=name)
    return with_reporting_week(labelled, "rated_day")


def streamer_scorecard(ratings: DataFrame) -> DataFrame:
    """Compute broadcast count, gift income, airtime, median viewers and in-area income rank per area and streamer.

    Reports with the same video and timestamp are deduplicated into one broadcast, keeping the maximum of each metric.
    """
    metric_aggs = (
        F.expr(f"max(IF({name} >= 0, {name}, NULL)) AS {name}")
        for name in ("gold", "length", "watchnumuv")
    )
    deduplicated = ratings.groupBy("uid", "video_id", "rated_s").agg(
        fill_unknown(F.max("area")).alias("area"), *metric_aggs
    )
    broadcasts = materialize(deduplicated.drop("video_id", "rated_s"))
    streamer_key = ["area", "uid"]
    totals = broadcasts.groupBy(streamer_key).agg(
        F.expr("count(*) AS n_broadcasts"),
        F.expr("try_sum(coalesce(gold, 0)) AS total_gold"),
        F.expr("try_sum(coalesce(length, 0)) AS total_seconds"),
    )
    scorecards = totals.join(
        exact_median(broadcasts, streamer_key, "watchnumuv", "median_viewers"),
        streamer_key,
        "left",
    )
    return with_rank(scorecards, ["area"], [F.desc("total_gold"), "uid"], "area_rank")


def count_grade_transitions(ratings: DataFrame) -> DataFrame:
    """Count transitions between a streamer's consecutive grades, as ``n_transitions`` and as a ``share``."""
    grades = ratings.select(
        "uid",
        *RATING_ORDER,
        normalize_grade(F.col("rating"), "other").alias("to_grade"),
    )
    partitioned = range_partition_if_skewed(grades, ["uid"], RATING_ORDER)
    transitions = with_previous(
        partitioned, ["uid"], RATING_ORDER, "to_grade", "from_grade"
    ).filter("from_grade IS NOT NULL")
    counts = transitions.groupBy("from_grade", "to_grade").agg(
        F.count("*").alias("n_transitions")
    )
    return counts.withColumn(
        "share",
        F.expr("n_transitions / sum(n_transitions) OVER (PARTITION BY from_grade)"),
    )


def backtest_rating_rules(
    users: DataFrame, lines: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Replay the flag rules for every run date in a range, using the users' stored levels.

    Returns ``uid, n_days, first_day, last_day, n_flips`` for users who qualify at least once. Each distinct
    report is parsed once and then counted for every run date whose lookback window contains a copy of it.
    """
    in_range = F.col("log_day").between(
        first_run - timedelta(days=LOOKBACK_DAYS), get_previous_day(last_run)
    )
    ratings = parse_ratings(
        lines.filter(in_range)
        .groupBy("raw_line")
        .agg(F.collect_set("log_day").alias("log_days"))
    )
    per_run = ratings.withColumn(
        "run_date", F.explode(F.sequence(F.lit(first_run), F.lit(last_run)))
    )
    in_lookback = per_run.filter(
        f"exists(log_days, day -> datediff(run_date, day) BETWEEN 1 AND {LOOKBACK_DAYS})"
    )
    keys = ["uid", "run_date"]
    rule_results = rule_verdicts(latest_ratings(in_lookback, keys=keys), keys)
    qualified = rule_results.join(users, "uid").filter("user_level >= min_level")

    user_window = Window.partitionBy("uid").orderBy("run_date")
    run_date = F.col("run_date")
    gains_flag = (run_date > first_run) & ~F.lag(run_date).over(user_window).eqNullSafe(
        run_date - 1
    )
    loses_flag_next_run = (run_date < last_run) & ~F.lead(run_date).over(
        user_window
    ).eqNullSafe(run_date + 1)
    return (
        qualified.withColumn(
            "flips", gains_flag.cast("int") + loses_flag_next_run.cast("int")
        )
        .groupBy("uid")
        .agg(
            F.count("*").alias("n_days"),
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            F.sum("flips").alias("n_flips"),
        )
    )


def follows_during_broadcasts(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``uid, start_s, end_s, n_follows, n_unfollows`` for every broadcast, with inclusive bounds.

    To avoid a range join, each count is the difference between the streamer's running totals at the end of the
    broadcast and just before its start. The cost stays linear regardless of broadcast length or overlap.
    """
    broadcasts = ratings.filter("length >= 0").selectExpr(
        "uid", "rated_s - length AS start_s", "rated_s AS end_s"
    )
    boundaries = broadcasts.distinct().selectExpr(
        "*",
        "stack(2, end_s, 1, start_s - 1, -1) AS (at_s, sign)",
        "0L AS follows",
        "0L AS unfollows",
    )
    distinct_events = (
        filter_timestamped_events(events)
        .selectExpr("src", "dst AS uid", "is_follow", "event_s AS at_s")
        .distinct()
    )
    counts_per_second = distinct_events.groupBy("uid", "at_s").agg(
        F.expr("count_if(is_follow) AS follows"),
        F.expr("count_if(NOT is_follow) AS unfollows"),
    )
    timeline = boundaries.unionByName(counts_per_second, allowMissingColumns=True)
    running_totals = with_running_sums(
        materialize(timeline.withColumn("slice", truncate_epoch(F.col("at_s"), DAY_S))),
        ["uid"],
        ["at_s", F.asc_nulls_first("sign")],
        follows_so_far=F.col("follows"),
        unfollows_so_far=F.col("unfollows"),
    )
    return (
        running_totals.filter("sign IS NOT NULL")
        .groupBy("uid", "start_s", "end_s")
        .agg(
            F.expr("sum(sign * follows_so_far) AS n_follows"),
            F.expr("sum(sign * unfollows_so_far) AS n_unfollows"),
        )
    )
