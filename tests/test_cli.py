import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from cofollow import cli
from cofollow.commands import COMMANDS
from cofollow.queries.archive import Archive
from cofollow.queries.catalog import QUERIES, get_query_sql
from cofollow.sources.graph import GraphStore, write_graph
from cofollow.sources.shards import read_rec_lists, write_rec_lists
from tests.archives import LAST_30_DAYS, RUN_START, UNMERGED_DAYS
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command_line: cli.main(command_line.split())


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in QUERIES.values())


def test_every_command_succeeds(spark, run, small_archive, tmp_path):
    archive = Archive(spark, small_archive)
    write_graph(*archive.graph(), str(tmp_path / "snapshots"))
    GraphStore(spark, str(tmp_path / "graph")).load(*archive.graph())
    write_rec_lists(
        read_rec_lists(spark, archive.restore_list_files()), str(tmp_path / "lists")
    )
    shared_inputs = {
        "activity": archive.restore_logs("activity_lines", UNMERGED_DAYS),
        "levels": archive.restore_logs("level_lines", UNMERGED_DAYS),
        "ratings": archive.restore_logs("rating_lines", LAST_30_DAYS),
        "work_files": archive.restore_work_files(),
        "lists": tmp_path / "lists",
        "served": archive.restore_list_store().table.versions.root,
        "snapshots": tmp_path / "snapshots",
        "table": tmp_path / "snapshots",
        "users": f"{small_archive}/graph_users.parquet",
        "follows": f"{small_archive}/graph_follows.parquet",
        "messages": f"{small_archive}/follow_messages.parquet",
        "source": f"format=parquet path={small_archive}/follow_messages.*",
        "archive": small_archive,
        "name": "count_flagged",
        "run_date": "2024-01-31",
        **dict.fromkeys(["day", "first_day", "last_day"], "2024-01-30"),
    }

    def run_command(name):
        command_paths = {
            option: tmp_path / name / option
            for option in ("checkpoint", "output", "quarantine", "state", "store")
        }
        command_paths["graph"] = shutil.copytree(
            tmp_path / "graph", tmp_path / name / "graph"
        )
        values = shared_inputs | command_paths
        options = inspect.signature(COMMANDS[name]).parameters
        return run(
            name
            + "".join(
                f" --{key.replace('_', '-')} {values[key]}"
                for key in options
                if key in values
            )
        )

    with ThreadPoolExecutor(4) as pool:
        assert dict(
            zip(COMMANDS, pool.map(run_command, COMMANDS), strict=True)
        ) == dict.fromkeys(COMMANDS, 0)


def test_command_sequence_matches_weekly_cycle(spark, run, small_archive, tmp_path):
    archive = Archive(spark, small_archive)
    store = archive.restore_list_store()
    activity, levels = (
        archive.restore_logs(name, UNMERGED_DAYS)
        for name in ("activity_lines", "level_lines")
    )
    graph_arg = f"--graph {tmp_path}/graph"
    quarantine_arg = f"--quarantine {tmp_path}/rejects"
    date_arg = "--run-date 2024-01-31"
    source_arg = f"--source format=parquet path={small_archive}/follow_messages.*"
    week_dir = f"{tmp_path}/20240122"
    import_args = f"--users {small_archive}/graph_users.parquet --follows {small_archive}/graph_follows.parquet"
    for command_line in (
        f"import-graph {graph_arg} {import_args}",
        f"follow-graph {graph_arg} {quarantine_arg} {source_arg} --checkpoint {tmp_path}/progress",
        f"catch-up {graph_arg} {quarantine_arg} --activity {activity} --levels {levels} --first-day 20240128 --last-day 20240129",
        f"refresh-activity {graph_arg} {quarantine_arg} --activity {activity} --day 2024-01-30",
        f"refresh-levels {graph_arg} {quarantine_arg} --levels {levels} --day 2024-01-30",
        f"refresh-flags {graph_arg} {quarantine_arg} {date_arg} --ratings {archive.restore_logs('rating_lines', LAST_30_DAYS)}",
        f"snapshot-graph {graph_arg} --snapshots {tmp_path}/snapshots",
        f"reset-flags {graph_arg}",
        f"restore-graph {graph_arg} --snapshots {tmp_path}/snapshots",
        f"seed-shards {graph_arg} {date_arg} --output {tmp_path} --shards 3",
        f"shard-lists {graph_arg} {date_arg} --work-files {week_dir}/seeds --output {week_dir}/lists",
        f"publish {quarantine_arg} --lists {week_dir}/lists --store {store.table.versions.root} --at 2024-01-31T00:00Z",
    ):
        assert run(command_line) == 0, command_line
    assert_matches_sql(
        store.read(RUN_START).toArrow(), small_archive, get_query_sql("weekly_cycle")
    )


def test_query_writes_its_result(spark, run, small_archive, tmp_path):
    assert (
        run(
            f"query --name recommend --archive {small_archive} --output {tmp_path}/result"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result").toArrow(),
        small_archive,
        get_query_sql("recommend"),
    )


def test_failure_returns_nonzero_exit_code(run, tmp_path, caplog):
    assert run(f"recommend --graph {tmp_path}/absent --output {tmp_path}/weeks") == 1
    assert "no table under" in caplog.text


def test_rejects_missing_output_argument(run):
    with pytest.raises(SystemExit, match="2"):
        run("shard-lists --graph graph --work-files seeds")
