import json
import sys
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest

from cofollow import schemas
from cofollow.operators.serving import KEY_PREFIX, build_serving_rows
from cofollow.plans.publish import run_prune, run_publish
from cofollow.sources.list_stores import (
    MirroredListStore,
    RedisListStore,
    TableListStore,
    connect_to_redis,
    open_list_store,
    publish_lists,
    send_entries,
)
from tests.archives import make_df
from tests.compare import rows_of

NOW = datetime(2024, 1, 31, tzinfo=UTC)
IN_30_DAYS = NOW + timedelta(days=30)


class RecordingClient:
    """Fake Redis client that records each transaction to a file, because Spark tasks run in separate processes."""

    def __init__(self, output_dir: Path):
        self._folder = output_dir
        self._commands = []

    def pipeline(self, transaction):
        assert transaction
        return RecordingClient(self._folder)

    def delete(self, key):
        self._commands.append(["delete", key])

    def rpush(self, key, *items):
        self._commands.append(["rpush", key, *items])

    def pexpireat(self, key, expires_at_ms):
        self._commands.append(["pexpireat", key, expires_at_ms])

    def execute(self):
        (self._folder / uuid4().hex).write_text(json.dumps(self._commands))

    def close(self):
        self._commands.clear()


def read_transactions(directory):
    return [json.loads(path.read_text()) for path in directory.iterdir()]


def make_serving_rows(spark, n_rows):
    return build_serving_rows(
        spark.range(n_rows, numPartitions=1).selectExpr(
            "string(id) AS uid", "array('z', 'a') AS rec_uids"
        )
    )


def test_redis_replaces_keys_atomically_in_batches_of_5000(spark, tmp_path):
    publish_lists(
        make_serving_rows(spark, 10_001),
        RedisListStore(partial(RecordingClient, tmp_path)),
        NOW,
    )
    last_batch, *full_batches = sorted(read_transactions(tmp_path), key=len)
    assert list(map(len, full_batches)) == [15_000, 15_000]
    key = f"{KEY_PREFIX}10000"
    assert last_batch == [
        ["delete", key],
        ["rpush", key, "z", "a"],
        ["pexpireat", key, IN_30_DAYS.timestamp() * 1000],
    ]


def test_redis_removes_empty_lists_and_keeps_lists_without_expiry(tmp_path):
    send_entries(
        iter([("gone", [], 5), ("kept", ["a"], None)]),
        partial(RecordingClient, tmp_path),
        batch=10,
    )
    assert read_transactions(tmp_path) == [
        [["delete", "gone"], ["delete", "kept"], ["rpush", "kept", "a"]]
    ]


def test_failed_write_fails_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        publish_lists(
            make_serving_rows(spark, 1),
            RedisListStore(partial(RecordingClient, tmp_path / "absent")),
            NOW,
        )


def test_store_is_mirrored_when_url_is_given(spark, tmp_path):
    assert isinstance(
        open_list_store(spark, str(tmp_path), "redis://cache.invalid/0"),
        MirroredListStore,
    )
    assert type(open_list_store(spark, str(tmp_path))) is TableListStore
    with pytest.raises(ValueError, match="table copy"):
        open_list_store(spark, "redis://cache.invalid/0")


def test_redis_connection_sets_socket_timeouts(monkeypatch):
    fake_redis = SimpleNamespace(
        Redis=SimpleNamespace(from_url=lambda url, **options: options)
    )
    monkeypatch.setitem(sys.modules, "redis", fake_redis)
    assert connect_to_redis("redis://cache.invalid/0") == {
        "socket_connect_timeout": 5,
        "socket_timeout": 1,
    }


def test_prune_uses_lists_published_to_redis_when_retried_after_failure(
    spark, tmp_path
):
    users = make_df(spark, [("a", 1, 4, 1), ("b", 1, 4, 1)], schemas.USERS)

    def make_store(server):
        redis_store = RedisListStore(partial(RecordingClient, tmp_path / server))
        return MirroredListStore(spark, str(tmp_path / "copy"), redis_store)

    for server in ("published", "pruned"):
        (tmp_path / server).mkdir()
    for items in (["a", "old", "b"], ["b", "new", "a"]):
        lists = make_df(spark, [("x", items)], "uid string, rec_uids array<string>")
        publish_lists(build_serving_rows(lists), make_store("published"), NOW)
    with pytest.raises(Exception, match="FileNotFoundError"):
        run_prune(make_store("down").read(NOW), users, make_store("down"), since_ms=1)
    run_prune(make_store("pruned").read(NOW), users, make_store("pruned"), since_ms=1)
    assert [commands[1] for commands in read_transactions(tmp_path / "pruned")] == [
        ["rpush", KEY_PREFIX + "x", "b", "a"]
    ]
    assert rows_of(make_store("pruned").read(NOW)) == [
        (KEY_PREFIX + "x", ["b", "a"], IN_30_DAYS)
    ]


def test_table_store_writes_files_of_5000_keys(spark, tmp_path):
    publish_lists(
        make_serving_rows(spark, 10_001), TableListStore(spark, str(tmp_path)), NOW
    )
    assert len(list(tmp_path.rglob("part-*"))) == 3


def test_publish_keeps_last_valid_line_across_shards_and_is_idempotent(
    spark, quarantine, tmp_path
):
    for shard, text in enumerate(
        ["a\t1,2\nb\t1,2\nb\t3,4\n", "a\t5,6\na\tonly\nbroken\n"]
    ):
        (tmp_path / "lists" / f"shard-{shard}").mkdir(parents=True)
        (tmp_path / "lists" / f"shard-{shard}" / "part-0").write_text(text)
    store = TableListStore(spark, str(tmp_path / "served"))
    for _ in range(2):
        run_publish(spark, str(tmp_path / "lists"), store, quarantine, NOW)
    assert rows_of(store.read(NOW)) == [
        (KEY_PREFIX + "a", ["5", "6"], IN_30_DAYS),
        (KEY_PREFIX + "b", ["3", "4"], IN_30_DAYS),
    ]
    assert store.read(IN_30_DAYS).isEmpty()
    assert rows_of(quarantine.read().select("raw_text", "reason")) == [
        ("broken", "malformed")
    ]


def test_prune_shortens_or_removes_lists_and_preserves_unrelated_keys(spark, tmp_path):
    users = make_df(
        spark, [("a", 1, 4, 1), ("b", 1, 4, 1), ("unflagged", 1, 4, 0)], schemas.USERS
    )
    unrelated_entry = ("cache:other:a", ["unflagged"], None)
    served = [
        (KEY_PREFIX + "x", ["b", "unflagged", "a", "b"], IN_30_DAYS),
        (KEY_PREFIX + "a", ["a", "b"], None),
        unrelated_entry,
    ]
    store = TableListStore(spark, str(tmp_path))
    store.write(make_df(spark, served, schemas.SERVED_LISTS))
    run_prune(store.read(NOW), users, store, since_ms=1)
    assert rows_of(store.read(NOW)) == [
        (KEY_PREFIX + "x", ["b", "a"], IN_30_DAYS),
        unrelated_entry,
    ]
