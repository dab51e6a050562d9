"""Test batch job behaviour on missing input, step failures and reruns."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from cofollow import schemas
from cofollow.plans import cycle, daily, loads, recovery, weekly
from cofollow.plans.overlaps import OverlapStore
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.queries.catalog import get_query_sql
from cofollow.sources import shards
from cofollow.sources.graph import write_graph
from cofollow.sources.list_stores import TableListStore
from cofollow.sources.logs import LogFolders
from tests.archives import (
    LAST_30_DAYS,
    RUN,
    RUN_START,
    SINCE_MS,
    UNMERGED_DAYS,
    make_activity_line,
    make_df,
    make_level_line,
    messages,
    make_payload,
    write_archive,
    write_log_file,
)
from tests.compare import assert_matches_sql, rows_of, fetch_sql_rows

FIRST = date(2024, 1, 29)
SECOND = date(2024, 1, 30)


def refuse(*arguments, **options):
    raise OSError("made-up failure")


def test_daily_job_quarantines_invalid_lines_idempotently(graph, quarantine, tmp_path):
    logs = write_log_file(
        tmp_path / "logs",
        SECOND,
        [make_activity_line("a", 5), make_activity_line("b", "x")],
    )
    write_log_file(tmp_path / "logs", FIRST, [make_activity_line("other day", 5)])
    for _ in range(2):
        daily.run_activity_refresh(graph, logs, quarantine, SECOND)
    assert rows_of(graph.users.read()) == [("a", 5, None, None)]
    assert rows_of(quarantine.read()) == [
        ("activity_lines", "daily-20240130", make_activity_line("b", "x"), "bad_time")
    ]


def test_level_cutoff_is_midnight_in_given_timezone(graph, quarantine, tmp_path):
    lines = [
        make_level_line("early", 5, "2024-01-29 23:59:59"),
        make_level_line("on time", 6, "2024-01-30 00:00:00"),
    ]
    daily.run_level_refresh(
        graph,
        write_log_file(tmp_path / "dumps", SECOND, lines),
        quarantine,
        SECOND,
        "Asia/Shanghai",
    )
    assert rows_of(graph.users.read()) == [("on time", None, 6, None)]


def test_catch_up_resumes_from_failed_day(graph, quarantine, tmp_path):
    logs = write_log_file(
        tmp_path / "logs",
        FIRST,
        [make_activity_line("a", 9), make_activity_line("b", 9)],
    )
    dumps = write_log_file(tmp_path / "dumps", FIRST, [make_level_line("a", 4)])
    write_log_file(tmp_path / "logs", SECOND, [make_activity_line("a", 1)])
    with pytest.raises(FileNotFoundError, match="20240130"):
        daily.run_catch_up(graph, logs, dumps, quarantine, FIRST, SECOND)
    assert rows_of(graph.users.read()) == [("a", 9, 4, None), ("b", 9, None, None)]

    write_log_file(tmp_path / "logs", FIRST, [make_activity_line("not read again", 9)])
    write_log_file(tmp_path / "dumps", SECOND, [])
    daily.run_catch_up(graph, logs, dumps, quarantine, FIRST, SECOND)
    assert rows_of(graph.users.read()) == [("a", 1, 4, None), ("b", 9, None, None)]


def test_backfill_reports_missing_days(spark, graph, quarantine, tmp_path):
    graph.users.replace(make_df(spark, [("a", 7, None, None)], schemas.USERS))
    logs = write_log_file(tmp_path / "logs", FIRST, [make_activity_line("a", 5)])
    assert daily.run_activity_backfill(graph, logs, quarantine, FIRST, SECOND) == [
        SECOND
    ]
    assert rows_of(graph.users.read()) == [("a", 7, None, None)]


def test_reloading_a_day_overwrites_only_its_partition(spark, quarantine, tmp_path):
    logs = write_log_file(tmp_path / "logs", FIRST, [make_activity_line("a", 1)])
    output = str(tmp_path / "typed")
    write_log_file(tmp_path / "logs", SECOND, [make_activity_line("b", 2)])
    loads.load_activity(spark, logs, output, quarantine)
    write_log_file(tmp_path / "logs", FIRST, [make_activity_line("not reloaded", 1)])
    write_log_file(tmp_path / "logs", SECOND, [make_activity_line("c", 3)])
    reloaded = loads.load_activity(spark, logs, output, quarantine, [SECOND])
    assert rows_of(reloaded.select("log_day", "uid")) == [(FIRST, "a"), (SECOND, "c")]


def test_incremental_load_preserves_earlier_events_and_rejects(
    spark, quarantine, tmp_path
):
    for first_seq in (1, 1000, 1000):
        batch = make_df(
            spark,
            messages([make_payload("a", "b"), f"broken {first_seq}"], first_seq),
            schemas.MESSAGES,
        )
        loaded = loads.load_follow_events(batch, str(tmp_path / "events"), quarantine)
    assert rows_of(loaded.select("seq")) == [(1,), (1000,)]
    assert rows_of(quarantine.read().select("raw_text")) == [
        ("broken 1",),
        ("broken 1000",),
    ]


def test_seed_selection_preserves_shards_of_other_weeks(spark, small_archive, tmp_path):
    users = Archive(spark, small_archive).table("graph_users")
    seeds_path = weekly.run_seed_selection(users, str(tmp_path), RUN)
    weekly.run_seed_selection(
        users, str(tmp_path), weekly.WeeklyRun(RUN.run_date + timedelta(days=7))
    )
    assert Path(seeds_path).parent.name == "20240122"
    assert rows_of(
        shards.read_seed_shards(spark, seeds_path).select("uid")
    ) == fetch_sql_rows(small_archive, get_query_sql("select_seeds"))


def test_failed_shard_blocks_publish_and_restart_retries_only_that_shard(
    spark, small_archive, tmp_path, monkeypatch
):
    store = TableListStore(spark, str(tmp_path / "served"))
    failing_shards = {1}
    written_groups = []

    def write_or_fail(lists, path, group, run):
        if failing_shards.intersection(group):
            refuse()
        shards.write_shard_lists(lists, path, group, run)
        written_groups.append(group)

    def run_job():
        graph = Archive(spark, small_archive).graph()
        return weekly.run_sharded_week(
            *graph, str(tmp_path / "weeks"), store, RUN, RUN_START, 4, shards_per_pass=2
        )

    monkeypatch.setattr(weekly, "write_shard_lists", write_or_fail)
    with pytest.raises(weekly.ShardsFailedError) as exc_info:
        run_job()
    assert exc_info.value.shards == [1] and sorted(written_groups) == [[0], [2, 3]]
    assert not store.table.exists()

    failing_shards.clear()
    written_groups.clear()
    lists = rows_of(run_job())
    assert written_groups == [[1]]
    assert lists == fetch_sql_rows(small_archive, get_query_sql("collect_rec_lists"))
    assert store.read(RUN_START).count() == sum(len(items) >= 2 for _, items in lists)


def test_shard_lists_raise_on_missing_directories(spark, small_archive, tmp_path):
    archive = Archive(spark, small_archive)
    with pytest.raises(ValueError, match="output folder"):
        weekly.run_shard_lists(*archive.graph(), archive.restore_work_files(), "", RUN)
    with pytest.raises(FileNotFoundError, match="no work files"):
        weekly.run_shard_lists(
            *archive.graph(), str(tmp_path / "absent"), str(tmp_path / "lists"), RUN
        )


def test_overlap_store_applies_messages_idempotently(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    store = OverlapStore(str(tmp_path), archive.table("graph_users"), SINCE_MS)
    store.build(archive.table("graph_follows"))
    store.update(archive.table("follow_messages"), "first")
    assert store.update(archive.table("follow_messages"), "again").isEmpty()
    recompute_query = f"WITH {sql.EVENTS_CTES}, {sql.build_ranking_ctes(follows='final_edges')} SELECT * FROM pairs"
    assert rows_of(store.overlaps.read()) == fetch_sql_rows(
        odd_archive, recompute_query
    )


def test_cycle_resumes_after_last_completed_job(
    spark, small_archive, quarantine, tmp_path, monkeypatch
):
    archive = Archive(spark, small_archive)
    days_by_table = {
        "activity_lines": UNMERGED_DAYS,
        "level_lines": UNMERGED_DAYS,
        "rating_lines": LAST_30_DAYS,
    }
    deployment = cycle.Deployment(
        messages=archive.message_stream(),
        checkpoint=str(tmp_path / "progress"),
        logs=LogFolders(
            *map(archive.restore_logs, days_by_table, days_by_table.values())
        ),
        graph=archive.restore_graph(),
        quarantine=quarantine,
        output=str(tmp_path / "weeks"),
        store=archive.restore_list_store(),
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(cycle, "run_recommend", refuse)
        cycle.run_weekly_cycle(deployment, RUN, RUN_START, UNMERGED_DAYS[0])
    assert rows_of(deployment.store.table.read()) == rows_of(
        archive.table("served_lists")
    )

    for completed_step in ("FollowGraph", "run_catch_up", "run_flag_refresh"):
        monkeypatch.setattr(cycle, completed_step, refuse)
    cycle.run_weekly_cycle(deployment, RUN, RUN_START)
    assert_matches_sql(
        deployment.store.read(RUN_START).toArrow(),
        small_archive,
        get_query_sql("weekly_cycle"),
    )
    assert {"follow_messages", "rating_lines"} <= {
        source for source, *_ in rows_of(quarantine.read())
    }


def test_consecutive_weekly_cycles_merge_all_seven_days(
    spark, graph, quarantine, empty_archive, tmp_path, monkeypatch
):
    days = [SECOND + timedelta(days=offset) for offset in range(8)]
    for day in days:
        activity_root = write_log_file(
            tmp_path / "logs", day, [make_activity_line(str(day), 1)]
        )
        logs = LogFolders(
            activity_root, write_log_file(tmp_path / "dumps", day, []), ""
        )
    for skipped_step in ("run_flag_refresh", "run_recommend", "run_publish"):
        monkeypatch.setattr(cycle, skipped_step, lambda *arguments: None)
    archive = Archive(spark, empty_archive)
    graph.load(*archive.graph())
    checkpoint = str(tmp_path / "progress")
    output = str(tmp_path / "weeks")
    deployment = cycle.Deployment(
        archive.message_stream(), checkpoint, logs, graph, quarantine, output, None
    )
    with pytest.raises(ValueError, match="first day must be given"):
        cycle.run_weekly_cycle(deployment, RUN, RUN_START)
    cycle.run_weekly_cycle(deployment, RUN, RUN_START, SECOND)
    cycle.run_weekly_cycle(
        deployment, weekly.WeeklyRun(RUN.run_date + timedelta(days=7)), RUN_START
    )
    assert [uid for uid, *_ in rows_of(graph.users.read())] == list(map(str, days))


def test_recovery_replays_processed_input_and_discards_bad_writes(
    spark, graph, quarantine, tmp_path
):
    tables = {
        "graph_users": [("a", 1, 1, None)],
        "graph_follows": [("a", "b")],
        "follow_messages": messages(
            [make_payload("a", "b", follow=False), make_payload("c", "a")]
        ),
    }
    archive = Archive(spark, write_archive(tmp_path, tables))
    snapshots = str(tmp_path / "snapshots")
    logs = write_log_file(tmp_path / "logs", SECOND, [make_activity_line("a", 999)])
    dumps = write_log_file(tmp_path / "dumps", SECOND, [make_level_line("a", 7)])
    replay = recovery.Replay(
        archive.message_stream(),
        str(tmp_path / "progress"),
        logs,
        dumps,
        SECOND,
        SECOND,
    )
    with pytest.raises(FileNotFoundError):
        recovery.run_recovery(snapshots, graph, replay, quarantine)
    write_graph(*archive.graph(), snapshots)
    for _ in range(2):
        recovery.run_recovery(snapshots, graph, replay, quarantine)
        assert list(map(rows_of, graph.read())) == [
            [("a", 999, 7, None), ("c", None, None, None)],
            [("c", "a")],
        ]
        graph.users.upsert(make_df(spark, [("damage", 0, 0, 0)], schemas.USERS))
        graph.add_users(make_df(spark, [("more damage",)], "uid string"), "bad load")
