"""Queries for publishing recommendation lists to the serving store and maintaining them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.analytics import reconciliation
from cofollow.functions.calendar import day_key
from cofollow.functions.times import DAY_KEY_FORMAT
from cofollow.operators import serving
from cofollow.operators.parsing import parse_lists
from cofollow.plans.cycle import Deployment, run_weekly_cycle
from cofollow.plans.publish import run_prune, run_publish
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.scaling.parallel import run_in_parallel
from cofollow.sources import shards
from cofollow.sources.list_stores import MirroredListStore
from cofollow.sources.logs import LogFolders
from cofollow.storage.versions import Version


def read_rec_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each well-formed line of the list files into an owner and a recommendation list."""
    return shards.read_rec_lists(
        spark, Archive(spark, folder).restore_list_files()
    ).drop("position")


READ_REC_LISTS_SQL = f"WITH {sql.LIST_FILES_CTES} SELECT uid, rec_uids FROM file_lists"


def serving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived list that meets the minimum length, with its cache key and TTL."""
    return serving.build_serving_rows(
        parse_lists(Archive(spark, folder).table("list_lines"))
    )


SERVING_ROWS_SQL = f"""
WITH {sql.LIST_FILES_CTES}
SELECT {sql.KEY_PREFIX} || uid AS cache_key, rec_uids, 2592000 AS ttl_s FROM file_lists WHERE len(rec_uids) >= 2"""


def publish_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest archived week's lists into the serving store and return its contents."""
    archive = Archive(spark, folder)
    store, list_files = run_in_parallel(
        archive.restore_list_store,
        lambda: archive.restore_list_files(archive.weeks_back(1)),
    )
    run_publish(spark, list_files, store, archive.quarantine(), archive.run_start)
    return store.read(archive.run_start)


PUBLISH_LISTS_SQL = f"""
WITH {sql.LIST_FILES_CTES},
newer AS (SELECT * FROM usable_lists WHERE week_start = DATE '2024-01-15'), {sql.build_publish_ctes("newer")}
SELECT * FROM store"""


def reconcile_served_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each owner's served list against the latest archived week's list files."""
    archive = Archive(spark, folder)
    lines = archive.table("list_lines").filter(
        F.col("week_start") == archive.weeks_back(1)
    )
    published = serving.get_latest_servable_lists(parse_lists(lines), "line_no")
    return reconciliation.reconcile_served_lists(
        published, archive.table("served_lists"), archive.run_start
    )


RECONCILE_SERVED_LISTS_SQL = f"""
WITH {sql.LIST_FILES_CTES}, {sql.SERVED_LISTS_CTES},
live AS (SELECT owner AS uid, * FROM owned_lists WHERE expires_at IS NULL OR expires_at > {sql.RUN_START})
SELECT uid,
       CASE WHEN owner IS NULL THEN 'missing' WHEN week_start IS NULL THEN 'left_over'
            WHEN l.rec_uids = f.rec_uids THEN 'served' WHEN l.rec_uids = repeat(f.rec_uids, 2) THEN 'doubled'
            ELSE 'different' END AS status,
       owner IS NOT NULL AND expires_at IS NULL AS never_expires
FROM (FROM usable_lists WHERE week_start = DATE '2024-01-15') f FULL JOIN live l USING (uid)"""


def prune_served_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Prune ineligible streamers from the serving store and return the result for each unexpired list."""
    archive = Archive(spark, folder)
    store = archive.restore_list_store()
    return run_prune(
        store.read(archive.run_start), archive.users(), store, archive.since_ms
    )


PRUNE_SERVED_LISTS_SQL = f"""
WITH {sql.SERVED_LISTS_CTES}, {sql.RANKING_CTES},
remaining AS (
    SELECT owner, list(rec_uid ORDER BY list_position) AS kept FROM served_items
    WHERE rec_uid <> owner AND rec_uid IN (SELECT uid FROM candidates) GROUP BY owner)
SELECT cache_key, coalesce(kept, []) AS rec_uids, (len(l.rec_uids) - len(coalesce(kept, [])))::INT AS n_removed,
       len(coalesce(kept, [])) >= 2 AS keep_serving, expires_at
FROM owned_lists l LEFT JOIN remaining USING (owner) WHERE expires_at IS NULL OR expires_at > {sql.RUN_START}"""


def publish_and_prune_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest archived week's lists to an external store, prune it and return its mirror table."""
    archive = Archive(spark, folder)
    external_store, mirror_store, list_files = run_in_parallel(
        archive.restore_list_store,
        archive.restore_list_store,
        lambda: archive.restore_list_files(archive.weeks_back(1)),
    )
    store = MirroredListStore(spark, mirror_store.table.versions.root, external_store)
    published = run_publish(
        spark, list_files, store, archive.quarantine(), archive.run_start
    )
    run_prune(store.read(archive.run_start), archive.users(), store, archive.since_ms)
    published_keys = published.selectExpr("cache_key", "true AS published")
    return (
        store.read(archive.run_start)
        .join(published_keys, "cache_key", "left")
        .fillna(False, ["published"])
    )


PUBLISH_AND_PRUNE_LISTS_SQL = f"""
WITH {sql.LIST_FILES_CTES}, {sql.RANKING_CTES},
newer AS (SELECT * FROM usable_lists WHERE week_start = DATE '2024-01-15'), {sql.build_publish_ctes("newer")},
items AS (
    SELECT cache_key, item, min(place) AS place
    FROM (SELECT cache_key, unnest(rec_uids) AS item, generate_subscripts(rec_uids, 1) AS place FROM store)
    WHERE starts_with(cache_key, {sql.KEY_PREFIX}) AND cache_key <> {sql.KEY_PREFIX} || item
      AND item IN (SELECT uid FROM candidates)
    GROUP BY ALL),
remaining AS (SELECT cache_key, list(item ORDER BY place) AS kept FROM items GROUP BY cache_key)
SELECT cache_key, coalesce(kept, rec_uids) AS rec_uids, expires_at,
       cache_key IN (SELECT cache_key FROM published) AS published
FROM store LEFT JOIN remaining USING (cache_key) WHERE len(kept) >= 2 OR NOT starts_with(cache_key, {sql.KEY_PREFIX})"""


def write_list_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a folder to which each week's lists were written in turn, beside a rerun that never finished."""
    archive = Archive(spark, folder)
    lines = archive.table("list_lines")
    output_dir = archive.scratch("lists")
    weeks = sorted(
        week for (week,) in lines.select("week_start").dropna().distinct().collect()
    )

    def stage_week(week: date) -> Version:
        return shards.stage_list_run(
            lines.filter(F.col("week_start") == week), output_dir, run=day_key(week)
        )

    for week in weeks or [archive.run.week.start]:
        shards.commit_list_run(spark, output_dir, stage_week(week))
    if weeks:
        stage_week(weeks[0])
    return shards.read_list_manifest(spark, output_dir).select(
        "shard",
        F.to_date("run", DAY_KEY_FORMAT).alias("week_start"),
        "n_lines",
        "n_bytes",
        "n_lists",
    )


WRITE_LIST_MANIFEST_SQL = """
SELECT shard, week_start, count(*) AS n_lines, sum(strlen(raw_line) + 1)::BIGINT AS n_bytes,
       count(*) FILTER (len(string_split(raw_line, chr(9))) = 2) AS n_lists
FROM list_lines GROUP BY shard, week_start QUALIFY week_start = max(week_start) OVER (PARTITION BY shard)"""


def weekly_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline, from the raw topic and logs to publishing, and return the serving store's contents."""
    archive = Archive(spark, folder)
    graph, store, *log_roots = run_in_parallel(
        archive.restore_graph,
        archive.restore_list_store,
        lambda: archive.restore_logs("activity_lines", archive.unmerged_days),
        lambda: archive.restore_logs("level_lines", archive.unmerged_days),
        lambda: archive.restore_logs("rating_lines", archive.last_30_days),
    )
    deployment = Deployment(
        messages=archive.message_stream(),
        checkpoint=archive.scratch("progress"),
        logs=LogFolders(*log_roots),
        graph=graph,
        quarantine=archive.quarantine(),
        output=archive.scratch("weeks"),
        store=store,
    )
    run_weekly_cycle(
        deployment, archive.run, archive.run_start, archive.unmerged_days[0]
    )
    return store.read(archive.run_start)


WEEKLY_CYCLE_SQL = f"""
WITH {sql.EVENTS_CTES}, {sql.ACTIVITY_CTES}, {sql.LEVELS_CTES}, {sql.RATINGS_CTES}, {sql.build_rating_rule_ctes()},
enlarged AS (SELECT * FROM graph_users FULL JOIN follow_ends USING (uid)), {sql.build_catch_up_ctes("enlarged")},
{sql.build_flag_refresh_ctes("caught_up")}, {sql.build_ranking_ctes("reflagged", "final_edges")}, {sql.build_publish_ctes("lists")}
SELECT * FROM store"""
