"""Reports on broadcasts and their ratings."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.analytics import broadcasts
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive


def rating_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamer's latest three ratings, rule results and the minimum level required for a flag."""
    return broadcasts.evaluate_rating_rules(Archive(spark, folder).recent_ratings())


RATING_RULE_VERDICTS_SQL = f"""
WITH {sql.RATINGS_CTES}, {sql.build_rating_rule_ctes()}
SELECT uid, n_ratings, latest, three_b, two_a, min_level
FROM verdicts JOIN (SELECT uid, count(*) AS n_ratings FROM recent_ratings GROUP BY uid) USING (uid)"""


def streamer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each streamer's metrics over the last 30 days and rank by gift income within each area."""
    return broadcasts.streamer_scorecard(
        Archive(spark, folder).recent_ratings(details=True)
    )


STREAMER_SCORECARD_SQL = f"""
WITH {sql.RATINGS_CTES},
merged AS (
    SELECT uid, coalesce(nullif(max(area), ''), 'unknown') AS area, max(gold) FILTER (gold >= 0) AS gold,
           max(length) FILTER (length >= 0) AS length, max(watchnumuv) FILTER (watchnumuv >= 0) AS viewers
    FROM recent_ratings GROUP BY uid, video_id, rated_s)
SELECT area, uid, count(*) AS n_broadcasts, coalesce(sum(gold), 0)::BIGINT AS total_gold,
       coalesce(sum(length), 0)::BIGINT AS total_seconds, median(viewers::DOUBLE) AS median_viewers,
       row_number() OVER (PARTITION BY area ORDER BY total_gold DESC, uid) AS area_rank
FROM merged GROUP BY area, uid"""


def grade_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between a streamer's grades. The latest-three rules assume one grade predicts the next."""
    return broadcasts.count_grade_transitions(Archive(spark, folder).ratings())


GRADE_TRANSITIONS_SQL = f"""
WITH {sql.RATINGS_CTES},
steps AS (
    SELECT IF(rating IN ('S', 'A', 'B', 'C', 'D'), rating, 'other') AS from_grade,
           lead(from_grade) OVER (PARTITION BY uid ORDER BY rated_s, video_id NULLS FIRST, rating NULLS FIRST)
               AS to_grade
    FROM ratings)
SELECT from_grade, to_grade, count(*) AS n_transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_grade) AS share
FROM steps WHERE to_grade IS NOT NULL GROUP BY from_grade, to_grade"""


def backtest_rating_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often streamers would have gained or lost their flag over the last 15 run dates."""
    archive = Archive(spark, folder)
    lines = archive.table("rating_lines")
    return broadcasts.backtest_rating_rules(
        archive.users(), lines, archive.days_back(14), archive.run_date
    )


BACKTEST_RATING_RULES_SQL = f"""
WITH {sql.RATINGS_CTES},
runs AS (SELECT DATE '2024-01-17' + range::INT AS run_date FROM range(15)),
visible AS (SELECT DISTINCT * EXCLUDE (log_day) FROM runs JOIN rating_copies ON run_date - log_day BETWEEN 1 AND 30),
{sql.build_rating_rule_ctes("visible", "uid, run_date")},
outcomes AS (
    SELECT uid, run_date, coalesce(user_level >= min_level, false) AS qualifies,
           qualifies <> lag(qualifies) OVER (PARTITION BY uid ORDER BY run_date) AS flipped
    FROM (FROM graph_users, runs) LEFT JOIN verdicts USING (uid, run_date))
SELECT uid, count(*) FILTER (qualifies) AS n_days, min(run_date) FILTER (qualifies) AS first_day,
       max(run_date) FILTER (qualifies) AS last_day, count(*) FILTER (flipped) AS n_flips
FROM outcomes GROUP BY uid HAVING n_days > 0"""


def follows_during_broadcasts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the follows and unfollows that a streamer received during each broadcast."""
    archive = Archive(spark, folder)
    return broadcasts.follows_during_broadcasts(
        archive.ratings(details=True), archive.events()
    )


FOLLOWS_DURING_BROADCASTS_SQL = f"""
WITH {sql.RATINGS_CTES}, {sql.EVENTS_CTES}
SELECT uid, start_s, end_s, count(*) FILTER (is_follow) AS n_follows, count(*) FILTER (NOT is_follow) AS n_unfollows
FROM (SELECT DISTINCT uid, rated_s - length AS start_s, rated_s AS end_s FROM ratings WHERE length >= 0)
LEFT JOIN (SELECT DISTINCT src, dst, is_follow, event_s FROM timed_events)
    ON dst = uid AND event_s BETWEEN start_s AND end_s
GROUP BY uid, start_s, end_s"""
