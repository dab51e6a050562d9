"""Queries for the weekly recommendation job, covering individual steps and end-to-end runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.operators import overlap, roles, serving
from cofollow.operators import recommend as ranking
from cofollow.plans import weekly
from cofollow.plans.overlaps import OverlapStore, compute_all_overlaps
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.sources import shards
from cofollow.sources.list_stores import TableListStore
from cofollow.storage.tables import write_versioned_table


def select_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Select the seed streamers to generate recommendation lists for this week."""
    archive = Archive(spark, folder)
    return roles.select_seeds(archive.users(), archive.since_ms)


SELECT_SEEDS_SQL = f"WITH {sql.RANKING_CTES} SELECT uid FROM seeds"


def active_fans(spark: SparkSession, folder: str) -> DataFrame:
    """Select the active users whose follows contribute to this week's overlap counts."""
    archive = Archive(spark, folder)
    return roles.select_active_fans(archive.users(), archive.since_ms)


ACTIVE_FANS_SQL = f"WITH {sql.RANKING_CTES} SELECT uid FROM active"


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Select the streamers eligible to be recommended this week."""
    archive = Archive(spark, folder)
    return roles.select_eligible_candidates(archive.users(), archive.since_ms)


ELIGIBLE_CANDIDATES_SQL = f"WITH {sql.RANKING_CTES} SELECT uid FROM candidates"


def co_follow_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return every path from a seed through an active fan to a candidate."""
    return overlap.build_co_follow_paths(
        Archive(spark, folder).follows(),
        select_seeds(spark, folder),
        active_fans(spark, folder),
        eligible_candidates(spark, folder),
    )


CO_FOLLOW_PATHS_SQL = f"WITH {sql.RANKING_CTES} SELECT * FROM paths"


def overlap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the shared active fan count per seed-candidate pair, with no threshold or limit."""
    archive = Archive(spark, folder)
    return write_versioned_table(
        compute_all_overlaps(*archive.graph(), archive.since_ms),
        archive.scratch("overlaps"),
    )


OVERLAP_COUNTS_SQL = f"WITH {sql.RANKING_CTES} SELECT * FROM pairs"


def update_overlaps_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the follow topic to a stored overlap table and return changed pairs with their old and new overlap."""
    archive = Archive(spark, folder)
    users, follows = archive.graph()
    store = OverlapStore(archive.scratch("overlaps"), users, archive.since_ms)
    store.build(follows)
    return store.update(
        archive.table("follow_messages"), f"week-{archive.run.week.key}"
    )


UPDATE_OVERLAPS_INCREMENTALLY_SQL = f"""
SELECT uid, rec_uid, coalesce(o.overlap, 0) AS old_overlap, coalesce(n.overlap, 0) AS new_overlap
FROM ({OVERLAP_COUNTS_SQL}) o
FULL JOIN (WITH {sql.EVENTS_CTES}, {sql.build_ranking_ctes(follows="final_edges")} SELECT * FROM pairs) n USING (uid, rec_uid)
WHERE old_overlap <> new_overlap"""


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return seed-candidate pairs with more than two shared active fans."""
    co_follows = overlap.CoFollows.of(Archive(spark, folder).audience())
    return ranking.filter_overlap(co_follows.narrowed(ranking.MIN_OVERLAP).overlaps())


FILTER_OVERLAP_SQL = f"WITH {sql.RANKING_CTES} SELECT * FROM pairs WHERE overlap > 2"


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seed's top 30 candidates that pass the overlap threshold, without writing any lists."""
    archive = Archive(spark, folder)
    return ranking.recommend(*archive.graph(), archive.since_ms)


TOP_CANDIDATES_SQL = f"WITH {sql.RANKING_CTES} SELECT * FROM ranked"


def collect_rec_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the top candidates into one list per seed, ordered by rank."""
    return ranking.collect_rec_lists(top_candidates(spark, folder))


COLLECT_REC_LISTS_SQL = f"WITH {sql.RANKING_CTES} SELECT * FROM lists"


def write_rec_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write the week's recommendation lists as text and read them back."""
    output_dir = Archive(spark, folder).scratch("lists")
    shards.write_rec_lists(collect_rec_lists(spark, folder), output_dir)
    return shards.read_rec_lists(spark, output_dir).drop("position")


WRITE_REC_LISTS_SQL = COLLECT_REC_LISTS_SQL


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly job, recommending up to 30 well-rated streamers per active streamer by shared active fans."""
    archive = Archive(spark, folder)
    return weekly.run_recommend(*archive.graph(), archive.scratch("weeks"), archive.run)


RECOMMEND_SQL = TOP_CANDIDATES_SQL


def write_seed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the week's seeds into 20 shard files and read them back."""
    archive = Archive(spark, folder)
    seed_shards_dir = weekly.run_seed_selection(
        archive.users(), archive.scratch("weeks"), archive.run
    )
    return shards.read_seed_shards(spark, seed_shards_dir).select(
        "uid", F.lit(archive.run.week.key).alias("week_key"), "shard"
    )


def recommend_given_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write recommendation lists for the streamers in the archived seed shards and return them by shard."""
    return shards.read_shard_lists(spark, _write_shard_lists(Archive(spark, folder)))


_GIVEN_LISTS = f"WITH named AS (SELECT DISTINCT shard, raw_line AS uid FROM shard_lines), {sql.build_ranking_ctes(seeds='named')}"

RECOMMEND_GIVEN_SHARDS_SQL = (
    f"{_GIVEN_LISTS} SELECT shard, uid, rec_uids FROM named JOIN lists USING (uid)"
)


def union_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Union the recommendation lists from all completed shards. A streamer in two shards appears twice."""
    return shards.union_shards(spark, _write_shard_lists(Archive(spark, folder)))


UNION_SHARDS_SQL = (
    f"{_GIVEN_LISTS} SELECT uid, rec_uids FROM named JOIN lists USING (uid)"
)


def recommend_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full sharded job and return each list with its cache key and TTL in the serving store."""
    archive = Archive(spark, folder)
    store = TableListStore(spark, archive.scratch("served"))
    lists = weekly.run_sharded_week(
        *archive.graph(),
        archive.scratch("weeks"),
        store,
        archive.run,
        archive.run_start,
    )
    ttl_s = (
        F.unix_seconds("expires_at") - F.unix_seconds(F.lit(archive.run_start))
    ).cast("int")
    cache_entries = serving.extract_list_owners(store.read(archive.run_start)).select(
        F.col("owner").alias("uid"), "cache_key", ttl_s.alias("ttl_s")
    )
    return lists.select(
        "uid", F.lit(archive.run.week.key).alias("week_key"), "rec_uids"
    ).join(cache_entries, "uid", "left")


RECOMMEND_SHARDED_SQL = f"""
WITH {sql.RANKING_CTES}
SELECT uid, '20240122' AS week_key, rec_uids, IF(len(rec_uids) >= 2, {sql.KEY_PREFIX} || uid, NULL) AS cache_key,
       IF(len(rec_uids) >= 2, 2592000, NULL) AS ttl_s
FROM lists"""


def _write_shard_lists(archive: Archive) -> str:
    output_dir = archive.scratch("shard-lists")
    weekly.run_shard_lists(
        *archive.graph(), archive.restore_work_files(), output_dir, archive.run
    )
    return output_dir
