"""Key-value stores that serve recommendation lists to the app."""

from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.operators.serving import is_unexpired
from cofollow.storage.tables import KeyedTable

KEYS_PER_BATCH = 5_000
CONNECT_TIMEOUT_S = 5.0
SOCKET_TIMEOUT_S = 1.0


class ListStore(Protocol):
    """A store that replaces each key's list and expiry atomically."""

    def write(self, entries: DataFrame) -> None:
        """Upsert ``cache_key, rec_uids, expires_at``, one row per key. An empty list deletes its key."""


class TableListStore:
    """A Parquet-backed list store, used in place of a live store or for bulk loading into one.

    Each write is a single commit, with at most ``batch`` keys per file.
    """

    def __init__(self, spark: SparkSession, root: str, batch: int = KEYS_PER_BATCH):
        self.table = KeyedTable(spark, root, schemas.SERVED_LISTS, ["cache_key"])
        self._batch = batch

    def write(self, entries: DataFrame) -> None:
        """Upsert the entries, deleting keys with empty lists. Other keys are unchanged."""
        self.table.upsert(
            entries, remove_if="size(rec_uids) = 0", rows_per_file=self._batch
        )

    def read(self, as_of: datetime) -> DataFrame:
        """Return the entries that have not expired by ``as_of``."""
        return self.table.read().filter(is_unexpired(F.lit(as_of)))


class MirroredListStore(TableListStore):
    """A list store that writes to both an external store and a table replica, which other jobs read.

    Entries are staged in a pending table before either is updated. If a write fails partway, the next write
    replays them, so the store and its replica are consistent after every successful write.
    """

    def __init__(self, spark: SparkSession, root: str, external_store: ListStore):
        super().__init__(spark, root)
        self._outside = external_store
        self._pending = KeyedTable(
            spark, f"{root}/pending", schemas.SERVED_LISTS, ["cache_key"]
        )

    def write(self, entries: DataFrame) -> None:
        """Upsert or delete the entries in both the replica and the external store."""
        self._pending.upsert(entries)
        pending = self._pending.read()
        super().write(pending)
        self._outside.write(pending)
        self._pending.replace(pending.limit(0))


class RedisListStore:
    """A Redis-backed list store, written by the executors in transactions of at most ``batch`` keys.

    ``client_factory`` is called once per task and returns a client with the ``redis-py`` interface.
    """

    def __init__(self, client_factory: Callable[[], Any], batch: int = KEYS_PER_BATCH):
        self._send = partial(send_entries, client_factory=client_factory, batch=batch)

    def write(self, entries: DataFrame) -> None:
        """Upsert the entries, deleting keys with empty lists. A server error fails the task."""
        rows = entries.selectExpr(
            "cache_key", "rec_uids", "unix_millis(expires_at) AS expires_ms"
        )
        rows.foreachPartition(self._send)


def send_entries(
    entries: Iterator[Row], client_factory: Callable[[], Any], batch: int
) -> None:
    """Write a partition to Redis. Each key is deleted and rewritten in one transaction, so retries are idempotent."""
    client = client_factory()
    try:
        while chunk := list(islice(entries, batch)):
            transaction = client.pipeline(transaction=True)
            for key, items, expires_ms in chunk:
                transaction.delete(key)
                if items:
                    transaction.rpush(key, *items)
                if items and expires_ms is not None:
                    transaction.pexpireat(key, expires_ms)
            transaction.execute()
    finally:
        client.close()


def open_list_store(
    spark: SparkSession, folder: str, redis_url: str | None = None
) -> TableListStore:
    """Open the serving table in ``folder``, mirrored to Redis if ``redis_url`` is given."""
    if folder.startswith(("redis://", "rediss://")):
        raise ValueError(
            "the store is the folder of the table copy; give the Redis URL beside it"
        )
    if redis_url:
        return MirroredListStore(
            spark, folder, RedisListStore(partial(connect_to_redis, redis_url))
        )
    return TableListStore(spark, folder)


def publish_lists(
    serving_df: DataFrame, store: ListStore, published_at: datetime
) -> None:
    """Publish ``cache_key, rec_uids, ttl_s``. The TTL starts at ``published_at``, so retries set the same expiry."""
    expires_at = F.timestamp_micros(
        F.unix_micros(F.lit(published_at)) + F.col("ttl_s").cast("bigint") * 1_000_000
    )
    store.write(
        serving_df.select("cache_key", "rec_uids", expires_at.alias("expires_at"))
    )


def connect_to_redis(
    url: str, connect_s: float = CONNECT_TIMEOUT_S, answer_s: float = SOCKET_TIMEOUT_S
) -> Any:
    """Create a Redis client with connect and socket timeouts. Options in the URL query string take precedence."""
    try:
        import redis
    except ImportError as exc:
        raise RuntimeError(
            "publishing to Redis needs the redis package on every executor"
        ) from exc
    return redis.Redis.from_url(
        url, socket_connect_timeout=connect_s, socket_timeout=answer_s
    )
