"""Reports on recommendation list coverage, turnover and performance."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.analytics import coverage, lists
from cofollow.operators.parsing import parse_lists
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.recommenders.viewers import recommend_for_viewers


def eligibility_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each user is eligible for a published list this week, or the reason for exclusion."""
    archive = Archive(spark, folder)
    return coverage.eligibility_funnel(*archive.graph(), archive.since_ms)


ELIGIBILITY_FUNNEL_SQL = f"""
WITH {sql.RANKING_CTES},
best AS (SELECT uid, max(overlap) AS most, count(*) FILTER (overlap > 2) AS n_items FROM pairs GROUP BY uid)
SELECT uid,
       CASE WHEN uid NOT IN (SELECT uid FROM active) THEN 'inactive'
            WHEN uid NOT IN (SELECT uid FROM seeds) THEN 'low_level'
            WHEN n_fans IS NULL THEN 'no_active_fans'
            WHEN coalesce(n_items, 0) = 0 THEN 'low_overlap'
            WHEN n_items = 1 THEN 'one_item'
            ELSE 'published' END AS outcome,
       IF(uid IN (SELECT uid FROM seeds), coalesce(most, 0), NULL) AS best_overlap
FROM graph_users LEFT JOIN audiences USING (uid) LEFT JOIN best USING (uid)"""


def sweep_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute list coverage across a grid of level and overlap thresholds."""
    archive = Archive(spark, folder)
    return coverage.sweep_thresholds(*archive.graph(), archive.since_ms)


SWEEP_THRESHOLDS_SQL = f"""
WITH {sql.RANKING_CTES},
settings AS (SELECT min_level, unnest([0, 1, 2, 5]) AS min_overlap FROM (SELECT unnest([1, 4, 10, 15]) AS min_level)),
to_levelled AS MATERIALIZED (SELECT * FROM fan_edges JOIN active ON uid = dst WHERE user_level >= 1),
ungated AS (
    SELECT a.uid, c.user_level AS rec_level, count(*) AS overlap FROM to_levelled a JOIN to_levelled c USING (src)
    WHERE a.uid <> c.uid AND c.flag = 1 GROUP BY a.uid, c.uid, c.user_level),
lengths AS (
    SELECT min_level, min_overlap, uid, least(count(*), 30) AS n
    FROM settings JOIN ungated ON rec_level >= min_level AND overlap > min_overlap GROUP BY ALL),
gated AS (SELECT * FROM settings LEFT JOIN active ON user_level >= min_level)
SELECT min_level, min_overlap, count(uid) AS n_seeds, count(*) FILTER (flag = 1) AS n_candidates, count(n) AS n_lists,
       count(*) FILTER (n >= 2) AS n_publishable, count(*) FILTER (n = 30) AS n_full,
       coalesce(sum(n), 0)::BIGINT AS n_items
FROM gated LEFT JOIN lengths USING (min_level, min_overlap, uid) GROUP BY min_level, min_overlap"""


def candidate_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's exposure in the weekly lists, including candidates with no exposure."""
    archive = Archive(spark, folder)
    return coverage.candidate_exposure(*archive.graph(), archive.since_ms)


CANDIDATE_EXPOSURE_SQL = f"""
WITH {sql.VIEWER_LISTS_CTES}
SELECT c.uid, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, min(rank) AS best_rank,
       (SELECT count(*) FROM offered o WHERE o.rec_uid = c.uid) AS audience
FROM candidates c LEFT JOIN ranked r ON r.rec_uid = c.uid GROUP BY c.uid"""


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate personalized recommendations against each viewer's subsequent follows."""
    archive = Archive(spark, folder)
    users, follows = archive.graph()
    targets = lists.build_evaluation_targets(
        users, follows, archive.events(), archive.since_ms
    )
    return lists.evaluate_lists(
        recommend_for_viewers(users, follows, archive.since_ms), targets
    )


EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH {sql.VIEWER_LISTS_CTES}, {sql.EVENTS_CTES},
cutoffs AS (SELECT unnest([1, 5, 10, 30]) AS k),
targets AS (
    SELECT DISTINCT src AS uid, dst AS rec_uid FROM follow_events ANTI JOIN graph_follows USING (src, dst)
    WHERE is_follow AND src <> dst AND src IN (SELECT uid FROM active) AND dst IN (SELECT uid FROM candidates)),
per_user AS (
    SELECT k, uid, count(*) AS n_targets, count(*) FILTER (rank <= k) AS hits, min(rank) FILTER (rank <= k) AS best
    FROM cutoffs, (targets LEFT JOIN viewer_lists USING (uid, rec_uid)) GROUP BY k, uid)
SELECT k, count(uid) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(hits / k) AS mean_precision,
       avg(hits / n_targets) AS mean_recall, avg(coalesce(1 / best, 0)) FILTER (uid IS NOT NULL) AS mean_reciprocal_rank
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k"""


def list_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compare two weeks of list files by owner to show what publishing would change."""
    archive = Archive(spark, folder)
    return lists.compute_list_turnover(
        parse_lists(archive.table("list_lines")),
        archive.weeks_back(2),
        archive.weeks_back(1),
    )


LIST_TURNOVER_SQL = f"""
WITH {sql.LIST_FILES_CTES},
compared AS (
    SELECT uid, coalesce(o.rec_uids, []) AS earlier, coalesce(n.rec_uids, []) AS later
    FROM (FROM usable_lists WHERE week_start = DATE '2024-01-08') o
    FULL JOIN (FROM usable_lists WHERE week_start = DATE '2024-01-15') n USING (uid))
SELECT uid,
       CASE WHEN len(earlier) = 0 THEN 'added' WHEN len(later) = 0 THEN 'dropped' WHEN earlier = later THEN 'same'
            ELSE 'changed' END AS status,
       list_sort(list_distinct([item FOR item IN later IF NOT list_contains(earlier, item)])) AS entered,
       list_sort(list_distinct([item FOR item IN earlier IF NOT list_contains(later, item)])) AS departed,
       len(list_intersect(earlier, later)) AS n_kept
FROM compared"""


def served_list_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion rate by list position: how often a streamer's new fans follow the recommendation."""
    archive = Archive(spark, folder)
    return lists.served_list_conversion(archive.events(), archive.table("served_lists"))


SERVED_LIST_CONVERSION_SQL = f"""
WITH {sql.EVENTS_CTES}, {sql.SERVED_LISTS_CTES}
SELECT list_position, count(*) AS n_impressions,
       count(*) FILTER (later.followed_s - f.followed_s BETWEEN 1 AND 3600) AS n_conversions,
       n_conversions / n_impressions AS rate
FROM first_follows f JOIN served_items ON owner = f.dst
LEFT JOIN first_follows later ON later.src = f.src AND later.dst = rec_uid
WHERE expires_at IS NULL OR epoch(expires_at) > f.followed_s GROUP BY list_position"""
