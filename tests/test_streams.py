"""Each streaming job must match the batch result, regardless of how its input is batched, ordered or replayed."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cofollow import schemas
from cofollow.operators.overlap import CoFollows
from cofollow.operators.serving import KEY_PREFIX
from cofollow.queries.archive import Archive
from cofollow.queries.catalog import get_query_sql
from cofollow.sources.graph import GraphStore
from cofollow.sources.logs import stream_daily_logs
from cofollow.sources.topic import kafka_records_to_messages, read_follow_stream
from cofollow.storage import tables
from cofollow.streaming.follow_graph import (
    FollowerCountsJob,
    FollowGraph,
    LiveRecommendationsJob,
    maintain_follow_graph,
)
from cofollow.streaming.follow_signals import (
    FollowBacksJob,
    FollowBurstsJob,
    TrendingStreamersJob,
)
from cofollow.streaming.logs import (
    ActivitySessionsJob,
    RatingEligibilityJob,
    UserPropertiesJob,
    union_activity_and_levels,
)
from cofollow.streaming.messages import FollowSuggestionsJob, TopicHealthJob
from tests.archives import (
    SINCE_MS,
    YESTERDAY,
    make_activity_line,
    make_arrow_table,
    make_df,
    messages,
    make_edge_case_tables,
    make_payload,
    make_rating_line,
    write_log_file,
)
from tests.compare import assert_matches_sql, brute_force_lists, rows_of

NUM_INPUT_BATCHES = 3

# query name: (job factory, table whose commit is lost in the simulated crash)
JOBS = {
    "maintain_follow_graph": (
        lambda a, root: FollowGraph(create_stored_graph(a, root), a.quarantine()),
        "edges",
    ),
    "stream_follower_counts": (
        lambda a, root: FollowerCountsJob(root, a.table("graph_follows")),
        "counts",
    ),
    "stream_recommendations": (
        lambda a, root: LiveRecommendationsJob(root, *a.graph(), SINCE_MS),
        "lists",
    ),
    "stream_trending_streamers": (
        lambda a, root: TrendingStreamersJob(a.spark, root),
        "ranking",
    ),
    "stream_follow_backs": (lambda a, root: FollowBacksJob(a.spark, root), "matches"),
    "stream_follow_bursts": (lambda a, root: FollowBurstsJob(a.spark, root), "counts"),
    "stream_follow_suggestions": (
        lambda a, root: FollowSuggestionsJob(
            root, a.table("served_lists"), a.table("graph_follows")
        ),
        "answers",
    ),
    "stream_topic_health": (lambda a, root: TopicHealthJob(a.spark, root), "hours"),
    "stream_user_properties": (
        lambda a, root: UserPropertiesJob(
            root, create_stored_graph(a, root), a.quarantine()
        ),
        "users",
    ),
    "stream_activity_sessions": (
        lambda a, root: ActivitySessionsJob(a.spark, root),
        "sessions",
    ),
    "stream_rating_flags": (
        lambda a, root: RatingEligibilityJob(root, a.table("graph_users")),
        "verdicts",
    ),
}
LOG_INPUTS_BY_JOB = {
    "stream_user_properties": ["activity_lines", "level_lines"],
    "stream_activity_sessions": ["activity_lines"],
    "stream_rating_flags": ["rating_lines"],
}


def create_stored_graph(archive, root):
    graph = GraphStore(archive.spark, root)
    if not graph.users.exists():
        graph.load(*archive.graph())
    return graph


def write_input_batch(spark, landing_dir: Path, name: str, batch_id: int):
    """Write a third of the job's input, in random order, and return a stream over the landing directory."""
    tables = {
        table: rows[batch_id::NUM_INPUT_BATCHES]
        for table, rows in make_edge_case_tables().items()
    }
    if name not in LOG_INPUTS_BY_JOB:
        return write_message_batch(
            spark, landing_dir, tables["follow_messages"], batch_id
        )
    for log in LOG_INPUTS_BY_JOB[name]:
        for day in {day for day, _ in tables[log]}:
            write_log_file(
                landing_dir / log,
                day,
                [line for log_day, line in tables[log] if log_day == day],
                f"part-{batch_id}",
            )
    streams = [
        stream_daily_logs(spark, str(landing_dir / log))
        for log in LOG_INPUTS_BY_JOB[name]
    ]
    return streams[0] if len(streams) == 1 else union_activity_and_levels(*streams)


def write_message_batch(spark, landing_dir: Path, rows, batch_id: int):
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schemas.MESSAGES), landing_dir / "_incomplete"
    )
    (landing_dir / "_incomplete").rename(landing_dir / f"part-{batch_id}.parquet")
    return read_follow_stream(spark, "parquet", {"path": str(landing_dir)})


def inject_write_failure(job, table_path: Path):
    """Make the next batch fail with one table's write uncommitted and all other writes committed."""
    original_merge = job.merge

    def failing_merge(batch, label):
        original_merge(batch, label)
        (commit_dir,) = (
            path.parent
            for path in table_path.glob("commit=*/*.json")
            if label in path.read_text()
        )
        shutil.rmtree(commit_dir)
        raise OSError("made-up crash")

    job.merge = failing_merge
    return job


def run_interrupted(archive: Archive, name: str, folder: Path):
    make_job, failing_table = JOBS[name]
    state_dir = folder / "state"
    checkpoint = str(folder / "progress")
    for batch_id in range(NUM_INPUT_BATCHES):
        stream = write_input_batch(archive.spark, folder / "landing", name, batch_id)
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                inject_write_failure(
                    make_job(archive, str(state_dir)), state_dir / failing_table
                ).catch_up(stream, checkpoint)
        result = make_job(archive, str(state_dir)).catch_up(stream, checkpoint)
    return result.toArrow()


@pytest.fixture(scope="module")
def interrupted(spark, odd_archive, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        archive = Archive(spark, odd_archive)
        return {
            name: pool.submit(
                run_interrupted, archive, name, tmp_path_factory.mktemp(name)
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_stream_matches_batch_result(interrupted, odd_archive, name):
    assert_matches_sql(interrupted[name].result(), odd_archive, get_query_sql(name))


def test_graph_stream_adds_users_quarantines_invalid_rows_and_survives_checkpoint_loss(
    spark, graph, quarantine, tmp_path
):
    first = messages(
        [
            make_payload("a", "b"),
            make_payload("a", "0"),
            "not json",
            make_payload("x", "y", follow=False),
        ]
    )
    second = messages([make_payload("a", "b", follow=False)], first_seq=9)
    for batch_id, (rows, attempt) in enumerate(
        [(first, "one"), (second, "one"), (first, "two")]
    ):
        stream = write_message_batch(
            spark, tmp_path / f"landing-{attempt}", rows, batch_id
        )
        maintain_follow_graph(
            stream, graph, str(tmp_path / f"progress-{attempt}"), quarantine
        ).awaitTermination()
    assert rows_of(graph.edges.follows()) == [("a", "0")]
    assert rows_of(graph.all_users()) == [
        (uid, None, None, None) for uid in ("0", "a", "b")
    ]
    assert set(rows_of(quarantine.read().select("raw_text", "reason"))) == {
        ("not json", "malformed")
    }


def test_stream_with_trigger_interval_picks_up_new_files(
    spark, graph, quarantine, tmp_path
):
    stream = write_message_batch(
        spark, tmp_path / "landing", messages([make_payload("a", "b")]), 0
    )
    query = maintain_follow_graph(
        stream, graph, str(tmp_path / "progress"), quarantine, interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_message_batch(
            spark,
            tmp_path / "landing",
            messages([make_payload("b", "a")], first_seq=2),
            1,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(graph.edges.follows()) == [("a", "b"), ("b", "a")]


def test_emptied_list_is_removed_and_unaffected_lists_are_not_rewritten(
    spark, tmp_path
):
    users = [(uid, 1, 4, 1) for uid in "abcd"] + [
        (src, 1, None, None) for src in "123456"
    ]
    follows = [(src, dst) for src in "123" for dst in "ab"] + [
        (src, dst) for src in "456" for dst in "cd"
    ]
    job = LiveRecommendationsJob(
        str(tmp_path),
        make_df(spark, users, schemas.USERS),
        make_df(spark, follows, schemas.FOLLOWS),
        1,
    )
    job.prepare()
    job.merge(
        make_df(
            spark, messages([make_payload("1", "b", follow=False)]), schemas.MESSAGES
        ),
        "batch",
    )
    assert rows_of(job.result()) == [("c", "d", 3, 1), ("d", "c", 3, 1)]
    (batch_dir,) = (tmp_path / "lists").glob("*-batch")
    assert rows_of(spark.read.parquet(str(batch_dir)).select("uid")) == [("a",), ("b",)]


def test_live_lists_handle_high_and_low_degree_followers_without_storing_all_pairs(
    spark, tiny_limits, tmp_path
):
    rng = random.Random(2)
    seeds = [f"s{n}" for n in range(40)]
    bots = [f"bot{n}" for n in range(4)]
    followers = [f"fan{n}" for n in range(30)]
    candidates = seeds[3:]
    users = [
        (uid, 1, 4 if uid in seeds else None, int(uid in candidates))
        for uid in seeds + bots + followers
    ]
    follows = {
        *product(bots, seeds),
        *((src, seed) for src in followers for seed in rng.sample(seeds[:12], 2)),
    }
    graph_dfs = make_df(spark, users, schemas.USERS), make_df(
        spark, follows, schemas.FOLLOWS
    )
    job = LiveRecommendationsJob(str(tmp_path), *graph_dfs, 1)
    job.prepare()
    assert job._overlaps.read().count() <= 60
    for batch_id, batch_followers in enumerate(
        [followers, bots, bots[:1] + followers[:2]]
    ):
        toggled_edges = set(rng.sample(list(product(batch_followers, seeds[:12])), 8))
        follows ^= toggled_edges
        events = messages(
            [make_payload(*edge, follow=edge in follows) for edge in toggled_edges],
            first_seq=100 * batch_id,
        )
        job.merge(make_df(spark, events, schemas.MESSAGES), f"batch{batch_id}")
        assert rows_of(job.result()) == brute_force_lists(
            seeds, candidates, follows, 2, 30
        )


@pytest.fixture
def large_graph(spark, monkeypatch):
    """Build 20,000 streamers who each follow one hot-key account and two others, with a few hundred rows per bucket."""
    monkeypatch.setattr(tables, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(tables, "MAX_BUCKETS", 32)
    ids = spark.range(20_000, numPartitions=1)
    users = ids.selectExpr(
        "string(id) AS uid", "1L AS last_active_ms", "4 AS user_level", "1 AS flag"
    )
    dst_expr = "explode(array('0', string((id + 1) % 19999 + 1), string((id + 2) % 19999 + 1))) AS dst"
    return users, ids.selectExpr("string(id) AS src", dst_expr)


@pytest.fixture
def rows_scanned(monkeypatch):
    """Return a function that merges a batch and reports the largest row count of any single table scan."""

    def measure_max_scan_rows(job, batch_df):
        job.prepare()
        scanned_dfs, scan = [], tables.KeyedTable._scan
        monkeypatch.setattr(
            tables.KeyedTable,
            "_scan",
            lambda *args: scanned_dfs.append(scan(*args)) or scan(*args),
        )
        job.merge(batch_df, "small")
        return max(df.count() for df in scanned_dfs)

    return measure_max_scan_rows


@pytest.mark.parametrize("name", ["counts", "suggestions", "verdicts", "properties"])
def test_small_batch_avoids_full_state_scan(
    spark, large_graph, rows_scanned, graph, quarantine, tmp_path, name
):
    (users, follows), root = large_graph, str(tmp_path / "state")
    cache_exprs = ("array('0', '1') AS rec_uids", "timestamp(NULL) AS expires_at")
    served_lists = users.selectExpr(f"'{KEY_PREFIX}' || uid AS cache_key", *cache_exprs)
    graph.users.replace(users)
    follow_messages = make_df(
        spark, messages([make_payload("5", "9")]), schemas.MESSAGES
    )
    lines = make_df(
        spark,
        [(YESTERDAY, make_rating_line("5", "A", 7, UnixtimeStamp=7))],
        schemas.DAILY_LINES,
    )
    job, batch_df = {
        "counts": (FollowerCountsJob(root, follows), follow_messages),
        "suggestions": (
            FollowSuggestionsJob(root, served_lists, follows),
            follow_messages,
        ),
        "verdicts": (RatingEligibilityJob(root, users), lines),
        "properties": (
            UserPropertiesJob(root, graph, quarantine),
            union_activity_and_levels(lines, lines.limit(0)),
        ),
    }[name]
    assert 0 < rows_scanned(job, batch_df) < 2500


def test_live_lists_traverse_only_paths_through_changed_edge(
    spark, large_graph, rows_scanned, tmp_path, monkeypatch
):
    job = LiveRecommendationsJob(str(tmp_path), *large_graph, 1)
    path_counts = []
    original_paths = CoFollows.paths
    job.prepare()
    monkeypatch.setattr(
        CoFollows,
        "paths",
        lambda self, *seeds: path_counts.append(self.n_paths)
        or original_paths(self, *seeds),
    )
    assert (
        rows_scanned(
            job, make_df(spark, messages([make_payload("5", "9")]), schemas.MESSAGES)
        )
        < 40_000
    )
    assert 0 < sum(path_counts) <= 8


def test_graph_stream_skips_user_scan_and_deduplicates_new_users_on_compaction(
    spark, graph, quarantine, monkeypatch
):
    graph.load(
        make_df(spark, [("a", 1, 2, 0)], schemas.USERS),
        make_df(spark, [], schemas.FOLLOWS),
    )
    with monkeypatch.context() as patch:
        patch.setattr(graph.users, "_scan", None)
        FollowGraph(graph, quarantine).merge(
            make_df(spark, messages([make_payload("a", "b")]), schemas.MESSAGES),
            "batch",
        )
    assert rows_of(graph.all_users()) == [("a", 1, 2, 0), ("b", None, None, None)]
    graph.newcomers.compact()
    assert rows_of(graph.newcomers.read()) == [("b",)]


def test_late_event_merges_multi_day_sessions(spark, tmp_path):
    job = ActivitySessionsJob(spark, str(tmp_path))
    gap_ms = 1_800_000
    for batch_id, steps in enumerate([[*range(96), *range(97, 200)], [96], [200]]):
        lines = [
            (YESTERDAY, make_activity_line("a", SINCE_MS + step * gap_ms))
            for step in steps
        ]
        job.merge(make_df(spark, lines, schemas.DAILY_LINES), f"batch{batch_id}")
    assert rows_of(job.result()) == [("a", SINCE_MS, SINCE_MS + 200 * gap_ms, 201)]


# followed account: (events as (partition, offset, epoch ms, is_follow), whether the edge exists in the final state)
KAFKA_CASES = {
    "falling time": ([(0, 1, 9001, True), (0, 2, 9000, False)], False),
    "large offsets": ([(1, 2**21 - 1, 9000, True), (1, 2**21, 9000, False)], False),
    "tie of two partitions": ([(3, 7, 9000, True), (2, 7, 9000, False)], True),
    "later time, lower offset": ([(4, 900, 9000, True), (5, 1, 9001, False)], False),
    "delayed partition": ([(6, 1, 9001, True), (7, 900, 9000, False)], True),
    "both at once": (
        [(8, 1, 9010, True), (9, 1, 9007, True), (8, 2, 9005, False)],
        False,
    ),
}


@pytest.mark.parametrize(
    "batches",
    [[slice(None)], [slice(1), slice(1, None), slice(1)]],
    ids=["at once", "replayed"],
)
def test_orders_by_offset_within_partition_and_by_timestamp_across_partitions(
    spark, graph, quarantine, tmp_path, batches
):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    graph_job = FollowGraph(graph, quarantine)
    health_job = TopicHealthJob(spark, str(tmp_path / "health"))
    for batch_id, batch_slice in enumerate(batches):
        records = [
            (
                None,
                make_payload("f", dst, follow=is_follow).encode(),
                partition,
                offset,
                datetime.fromtimestamp(ms / 1000, UTC),
            )
            for dst, (events, _) in KAFKA_CASES.items()
            for partition, offset, ms, is_follow in events[batch_slice]
        ]
        for job in (graph_job, health_job):
            job.merge(
                kafka_records_to_messages(make_df(spark, records, schema)),
                f"batch{batch_id}",
            )
    assert {dst for _, dst in rows_of(graph_job.result())} == {
        dst for dst, (_, exists) in KAFKA_CASES.items() if exists
    }
    assert rows_of(health_job.result().selectExpr("n_messages - n_repeats")) == [(12,)]
