from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.files import Folder
from cofollow.sources import logs, shards
from cofollow.sources.graph import read_graph, write_graph
from cofollow.storage import tables
from cofollow.storage.tables import (
    KeyedTable,
    PartitionedTable,
    list_superseded_versions,
)
from cofollow.storage.versions import ConcurrentWriteError, VersionStore
from tests.archives import make_df, write_log_file
from tests.compare import rows_of

SCHEMA = "key string, value int"
LISTS_SCHEMA = "uid string, rec_uids array<string>"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, values.items(), SCHEMA)


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when a task evaluates it."""
    return df.repartition(2).withColumn(
        df.columns[0], F.raise_error("made-up failure").cast("string")
    )


def test_upserts_and_deletes_are_merged_with_snapshot_on_read(table, rows):
    assert rows_of(table.read()) == []
    table.replace(rows(a=1, b=1, c=1))
    table.upsert(rows(b=2, c=0, d=2), remove_if="value = 0")
    table.upsert(rows(a=0, c=3, d=3), remove_if="value = 0")
    assert rows_of(table.read()) == [("b", 2), ("c", 3), ("d", 3)]
    assert rows_of(table.lookup(rows(a=0, b=0).select("key"))) == [("b", 2)]


def test_labelled_write_is_idempotent_and_supports_time_travel(table, rows):
    table.upsert(rows(a=1), "first")
    table.upsert(rows(a=2), "second")
    table.compact()
    table.upsert(rows(a=9), "second")
    assert rows_of(table.read()) == rows_of(table.read(before="third")) == [("a", 2)]
    assert rows_of(table.read(before="second")) == [("a", 1)]


@pytest.mark.parametrize("bucket_bytes", [tables.BUCKET_BYTES, 1000])
def test_change_sets_are_merged_before_the_table_is_rewritten(
    spark, table, rows, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    table.replace(rows(k0=9, untouched=9))
    for step in range(1, 6):
        table.upsert(
            rows(**{"a": step, f"k{step}": step, f"k{step - 1}": 0}),
            remove_if="value = 0",
        )
        assert rows_of(table.read()) == [
            ("a", step),
            (f"k{step}", step),
            ("untouched", 9),
        ]
        assert rows_of(table.lookup(rows(a=0, k0=0, untouched=0).select("key"))) == [
            ("a", step),
            ("untouched", 9),
        ]
    assert table.lookup(rows().select("key")).isEmpty()
    kinds = [version.notes["kind"] for version in table.versions.newest_first()][::-1]
    assert kinds == ["full", *["changes", "changes", "merged"] * 2, "changes", "full"]

    assert list_superseded_versions(spark, table.versions.root) == []
    table.compact()
    superseded = list_superseded_versions(spark, table.versions.root)
    assert sorted(Path(path).name for path in superseded) == table.versions.names()[:-2]


def test_failed_write_leaves_the_table_readable(table, rows):
    table.replace(rows(a=1))
    with pytest.raises(Exception, match="made-up failure"):
        table.rewrite(lambda _: make_failing_df(rows(a=2)), "again")
    assert rows_of(table.read()) == [("a", 1)]
    table.rewrite(lambda _: rows(a=3), "again")
    assert rows_of(table.read()) == [("a", 3)]


def test_concurrent_write_raises(table, rows):
    with pytest.raises(ConcurrentWriteError), table.versions.writing("slow"):
        table.replace(rows(a=1))
    assert rows_of(table.read()) == [("a", 1)]


def test_exactly_one_writer_commits_when_all_pass_conflict_check(
    spark, tmp_path, monkeypatch
):
    versions = VersionStore(spark, str(tmp_path))
    pending_versions = [versions.begin() for _ in range(8)]
    with monkeypatch.context() as patch, ThreadPoolExecutor(8) as pool:
        patch.setattr(Folder, "exists", lambda *args: False)
        errors = [
            future.exception()
            for future in [
                pool.submit(versions.commit, version) for version in pending_versions
            ]
        ]
    assert Counter(map(type, errors)) == {type(None): 1, ConcurrentWriteError: 7}
    assert versions.newest() == pending_versions[errors.index(None)]


def test_latest_version_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    versions = VersionStore(spark, str(tmp_path))
    exists_calls = []
    original_exists = Folder.exists
    monkeypatch.setattr(Folder, "names", None)
    for number in range(1, 41):
        versions.commit(versions.begin())
        assert VersionStore(spark, str(tmp_path)).newest().number == number
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    VersionStore(spark, str(tmp_path)).newest()
    assert len(exists_calls) <= 12


def test_rewrite_retries_on_conflict_without_losing_concurrent_write(table, rows):
    def double_with_concurrent_upsert(current_df):
        table.upsert(rows(b=5), "other job")
        return current_df.withColumn("value", F.col("value") * 2)

    table.replace(rows(a=1))
    table.rewrite(double_with_concurrent_upsert)
    assert rows_of(table.read()) == [("a", 2), ("b", 10)]


def test_stream_and_batch_job_can_add_same_user_concurrently(spark, graph):
    def merge_with_concurrent_stream_write(users):
        graph.add_users(
            make_df(spark, [("both",), ("followed",)], "uid string"), "batch"
        )
        return users.union(make_df(spark, [("both", 5, None, None)], schemas.USERS))

    graph.users.rewrite(merge_with_concurrent_stream_write)
    assert rows_of(graph.all_users()) == [
        ("both", 5, None, None),
        ("followed", None, None, None),
    ]
    assert not any(
        "newcomers" in file
        for file in graph.all_users().filter("last_active_ms > 0").inputFiles()
    )


def test_reads_manually_created_seed_shards(spark, tmp_path):
    (tmp_path / "shard=7").mkdir()
    (tmp_path / "shard=7" / "ids.txt").write_text("a\n b\n")
    assert rows_of(shards.read_seed_shards(spark, str(tmp_path))) == [
        (7, " b"),
        (7, "a"),
    ]


def test_replace_overwrites_or_empties_only_given_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "value")
    table.replace(rows(a=1, b=2, c=3))
    table.replace(rows(d=2), values=[2, 3])
    assert rows_of(table.read()) == [("a", 1), ("d", 2)]
    assert sorted(table.partitions()) == ["1", "2", "3"]


def test_reads_latest_complete_snapshot(spark, tmp_path):
    def make_snapshot(uid):
        return make_df(spark, [(uid, 1, 2, None)], schemas.USERS), make_df(
            spark, [(uid, "x")], schemas.FOLLOWS
        )

    with pytest.raises(FileNotFoundError):
        read_graph(spark, str(tmp_path))
    write_graph(*make_snapshot("old"), str(tmp_path))
    write_graph(*make_snapshot("new"), str(tmp_path))
    users, follows = make_snapshot("unfinished")
    with pytest.raises(Exception, match="made-up failure"):
        write_graph(users, make_failing_df(follows), str(tmp_path))
    assert list(map(rows_of, read_graph(spark, str(tmp_path)))) == [
        [("new", 1, 2, None)],
        [("new", "x")],
    ]
    assert len(list(tmp_path.glob("version=*"))) == 3


def test_reads_only_requested_date_partitions(spark, tmp_path):
    for day in (1, 2, 4, 5):
        write_log_file(tmp_path, date(2024, 1, day), [f"line {day}", ""])
    lines = logs.read_daily_logs(
        spark, str(tmp_path), date(2024, 1, 4), days=3, skip_missing=True
    )
    assert rows_of(lines) == [
        (date(2024, 1, day), text) for day in (2, 4) for text in ("", f"line {day}")
    ]
    assert len(lines.inputFiles()) == 2
    with pytest.raises(FileNotFoundError, match="20240103"):
        logs.read_daily_logs(spark, str(tmp_path), date(2024, 1, 4), days=3)


def test_list_files_preserve_item_order_and_are_replaced_on_rerun(spark, tmp_path):
    shards.write_rec_lists(
        make_df(spark, [("old", ["x"])], LISTS_SCHEMA), str(tmp_path)
    )
    shards.write_rec_lists(
        make_df(spark, [("42", ["7", "19", "3"]), ("43", ["7"])], LISTS_SCHEMA),
        str(tmp_path),
        files=1,
    )
    assert rows_of(shards.union_shards(spark, str(tmp_path))) == [
        ("42", ["7", "19", "3"]),
        ("43", ["7"]),
    ]
    (part_file,) = max(tmp_path.iterdir()).rglob("part-*")
    assert sorted(part_file.read_text().splitlines()) == ["42\t7,19,3", "43\t7"]


def test_external_manifest_reader_sees_only_latest_committed_lines(spark, tmp_path):
    def stage_run(run_id, lines, cleared_shards=()):
        return shards.stage_list_run(
            make_df(spark, lines, schemas.SHARD_LINES),
            str(tmp_path),
            cleared_shards,
            run_id,
        )

    shards.commit_list_run(
        spark,
        str(tmp_path),
        stage_run("first", [(0, "a\told"), (1, "é\t"), (1, ""), (2, "gone\t1")]),
    )
    shards.commit_list_run(
        spark,
        str(tmp_path),
        stage_run("second", [(0, "a\tnew"), (0, "a\tb\tc")], cleared_shards=[2]),
    )
    stage_run("stopped", [(1, "never\tfinished")])
    entries = [
        line.split("\t")
        for line in max((tmp_path / "_manifests").glob("*.tsv"))
        .read_text()
        .splitlines()
    ]
    assert [[shard, *rest] for shard, _, *rest in entries] == [
        ["0", "second", "2", "12", "1"],
        ["1", "first", "2", "5", "1"],
        ["2", "second", "0", "0", "0"],
    ]
    text = "".join(
        file.read_text()
        for _, shard_dir, *_ in entries
        for file in Path(shard_dir).glob("part-*")
    )
    assert sorted(text.splitlines()) == ["", "a\tb\tc", "a\tnew", "é\t"]


def test_seed_shards_are_balanced_and_rerun_leaves_no_stale_shards(spark, tmp_path):
    seeds = spark.range(2000).selectExpr("string(id * 20) AS uid")
    shards.write_seed_shards(seeds, str(tmp_path))
    sizes = dict(
        rows_of(shards.read_seed_shards(spark, str(tmp_path)).groupBy("shard").count())
    )
    assert (
        sorted(sizes) == list(range(20))
        and sum(sizes.values()) == 2000
        and max(sizes.values()) <= 200
    )
    assert shards.read_seed_shards(spark, str(tmp_path), [3]).count() == sizes[3]
    shards.write_seed_shards(seeds, str(tmp_path), shards=2)
    assert shards.read_seed_shards(spark, str(tmp_path)).count() == 2000


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    root = tmp_path / "a,b c"
    names = ["a,b", "key=é", "x%20y z", "{}"]
    folder = Folder(spark, str(root))
    assert folder.names() == []
    folder.make()
    assert folder.names() == []
    for name in names:
        (root / name).mkdir()
    assert folder.names() == names
    assert folder.names("key=") == ["key=é"]
