"""Streaming jobs for time-based follow signals: trending accounts, follow-backs and follow bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.functions.times import (
    DAY_S,
    HOUR_S,
    truncate_epoch,
    seconds_to_ms,
    to_utc_date,
)
from cofollow.operators.follows import EDGE_KEY, filter_timestamped_events
from cofollow.operators.parsing import parse_follow_events
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import tiled_join, top_k
from cofollow.storage.tables import KeyedTable
from cofollow.streaming.job import StreamJob, truncate_to_day

QUARTER_HOUR_S = 900


class TrendingStreamersJob(StreamJob):
    """Maintains the top ``k`` accounts by new followers in one-hour windows that slide every 15 minutes.

    Counts never decrease, so only a window's previous top ``k`` and the accounts in the batch need re-ranking.
    """

    _ACCOUNT = ["day", "window_s", "uid"]

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        key_schema = "day bigint, window_s bigint, uid string"
        self._fans = KeyedTable(
            spark, f"{root}/fans", f"{key_schema}, src string", [*self._ACCOUNT, "src"]
        )
        self._ranking = KeyedTable(
            spark,
            f"{root}/ranking",
            f"{key_schema}, n_fans bigint, rank bigint",
            ["day", "window_s", "rank"],
        )
        self._k = k

    def merge(self, batch: DataFrame, label: str) -> None:
        follows = (
            parse_follow_events(batch)
            .filter("is_follow")
            .filter(to_utc_date(seconds_to_ms(F.col("event_s"))).isNotNull())
        )
        binned = follows.select(
            "src",
            "dst",
            truncate_epoch(F.col("event_s"), QUARTER_HOUR_S).alias("quarter_s"),
        )
        windowed = binned.distinct().selectExpr(
            f"explode(sequence(quarter_s - {HOUR_S - QUARTER_HOUR_S}, quarter_s, {QUARTER_HOUR_S})) AS window_s",
            "dst AS uid",
            "src",
        )
        incoming = materialize(
            windowed.distinct().select(truncate_to_day(F.col("window_s")), "*")
        )
        run_in_parallel(
            lambda: self._fans.upsert(incoming, label),
            lambda: self._rerank(incoming, label),
        )

    def result(self) -> DataFrame:
        return self._ranking.read().selectExpr(
            "timestamp_seconds(window_s) AS window_start", "uid", "n_fans", "rank"
        )

    def _rerank(self, incoming: DataFrame, label: str) -> None:
        existing = self._fans.lookup(incoming.select(self._ACCOUNT), before=label)
        followers = incoming.join(existing, incoming.columns, "left_anti").unionByName(
            existing
        )
        counts = followers.groupBy(self._ACCOUNT).agg(F.count("*").alias("n_fans"))
        prev_top_k = self._ranking.lookup(
            incoming.select("day", "window_s"), before=label
        ).drop("rank")
        candidates = (
            counts.unionByName(prev_top_k)
            .groupBy(self._ACCOUNT)
            .agg(F.max("n_fans").alias("n_fans"))
        )
        self._ranking.upsert(
            top_k(candidates, ["day", "window_s"], [F.desc("n_fans"), "uid"], self._k),
            label,
        )


class FollowBacksJob(StreamJob):
    """Tracks reciprocal follows where the second occurs within a day after the first, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        self._follows = KeyedTable(
            spark,
            f"{root}/follows",
            "day bigint, src string, dst string, event_s bigint",
            ["day", *EDGE_KEY, "event_s"],
        )
        self._matches = KeyedTable(
            spark,
            f"{root}/matches",
            "src string, dst string, followed_s bigint, returned_s bigint",
            [*EDGE_KEY, "followed_s", "returned_s"],
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        follows = filter_timestamped_events(parse_follow_events(batch)).filter(
            "is_follow AND src != dst"
        )
        incoming = materialize(
            follows.select(
                truncate_to_day(F.col("event_s")), *EDGE_KEY, "event_s"
            ).distinct()
        )
        new_follows = incoming.join(
            self._follows.lookup(incoming, before=label), incoming.columns, "left_anti"
        )
        run_in_parallel(
            lambda: self._follows.upsert(new_follows, label),
            lambda: self._matches.upsert(self._new_matches(new_follows, label), label),
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    def _new_matches(self, new_follows: DataFrame, label: str) -> DataFrame:
        adjacent_days = f"explode(array(day - {DAY_S}, day, day + {DAY_S})) AS day"
        reversed_edges = new_follows.selectExpr(
            adjacent_days, "dst AS src", "src AS dst", "event_s AS fresh_s"
        )
        existing = self._follows.lookup(reversed_edges.drop("fresh_s"), before=label)
        candidates = existing.withColumn("is_known", F.lit(True)).unionByName(
            new_follows.withColumn("is_known", F.lit(False))
        )
        matches = tiled_join(candidates, reversed_edges, ["day", *EDGE_KEY]).filter(
            f"abs(fresh_s - event_s) BETWEEN 1 AND {DAY_S}"
        )
        # Two new follows match in both directions; deduplicate by keeping the match from the later one.
        return matches.filter("is_known OR event_s < fresh_s").selectExpr(
            "IF(event_s < fresh_s, src, dst) AS src",
            "IF(event_s < fresh_s, dst, src) AS dst",
            "least(event_s, fresh_s) AS followed_s",
            "greatest(event_s, fresh_s) AS returned_s",
        )


class FollowBurstsJob(StreamJob):
    """Detects accounts that send at least ``min_follows`` follows in a one-hour tumbling window, by arrival time.

    Each batch increments the stored counts, so the result does not depend on the order in which a backlog is delivered.
    """

    _KEY = ["day", "hour_s", "uid"]

    def __init__(self, spark: SparkSession, root: str, min_follows: int = 10):
        schema = "day bigint, hour_s bigint, uid string, n_follows bigint"
        self._counts = KeyedTable(spark, f"{root}/counts", schema, self._KEY)
        self._min_follows = min_follows

    def merge(self, batch: DataFrame, label: str) -> None:
        hour_s = truncate_epoch(F.unix_seconds("arrived_at"), HOUR_S)
        follows = parse_follow_events(batch).filter(
            "is_follow AND arrived_at IS NOT NULL"
        )
        by_hour = follows.groupBy(
            truncate_to_day(hour_s), hour_s.alias("hour_s"), F.col("src").alias("uid")
        )
        batch_counts = materialize(by_hour.agg(F.count("*").alias("n_follows")))
        combined_counts = batch_counts.unionByName(
            self._counts.lookup(batch_counts.select(self._KEY), before=label)
        )
        self._counts.upsert(
            combined_counts.groupBy(self._KEY).agg(
                F.sum("n_follows").alias("n_follows")
            ),
            label,
        )

    def result(self) -> DataFrame:
        bursts = self._counts.read().filter(F.col("n_follows") >= self._min_follows)
        return bursts.selectExpr(
            "timestamp_seconds(hour_s) AS hour_start", "uid", "n_follows"
        )
