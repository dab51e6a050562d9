"""Streaming jobs over the daily logs: user properties, sessions and rating eligibility."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofollow.functions.times import DAY_S, parse_epoch_ms, truncate_epoch
from cofollow.operators.parsing import parse_activity, parse_levels, parse_ratings
from cofollow.operators.ratings import latest_ratings, rule_verdicts
from cofollow.operators.users import upsert_activity, upsert_levels
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.sources.graph import GraphStore
from cofollow.storage.quarantine import Quarantine
from cofollow.storage.tables import KeyedTable
from cofollow.streaming.job import (
    StreamJob,
    write_lookup_table,
    truncate_to_day,
    digest,
)

SESSION_GAP_MS = 1_800_000


def union_activity_and_levels(
    activity_lines: DataFrame, level_lines: DataFrame
) -> DataFrame:
    """Union both logs into one stream for ``UserPropertiesJob``, so that the user table has a single writer."""
    return activity_lines.withColumn("is_level", F.lit(False)).unionByName(
        level_lines.withColumn("is_level", F.lit(True))
    )


class UserPropertiesJob(StreamJob):
    """Upserts activity logs and level dumps into the user table, regardless of file arrival order.

    Timestamps never decrease. Each user's latest level record is stored under ``root``, so that a
    late-arriving older dump cannot overwrite a newer one.
    """

    def __init__(
        self, root: str, graph: GraphStore, quarantine: Quarantine, tz: str = "UTC"
    ):
        schema = "uid string, log_day date, updated_ms bigint, user_level int"
        self._levels = KeyedTable(graph.spark, f"{root}/levels", schema, ["uid"])
        self._users = graph.users
        self._quarantine = quarantine
        self._tz = tz

    def prepare(self) -> None:
        self._users.prepare_lookups()

    def merge(self, batch: DataFrame, label: str) -> None:
        quarantine = self._quarantine.for_run(label)
        activity, levels = run_in_parallel(
            lambda: parse_activity(
                batch.filter("NOT is_level").select("raw_line"), quarantine
            ),
            lambda: self._winning_lines(
                parse_levels(batch.filter("is_level"), self._tz, quarantine), label
            ),
        )
        affected_users = self._users.lookup(
            activity.select("uid").unionByName(levels.select("uid")), before=label
        )
        updated_users = upsert_levels(
            upsert_activity(affected_users, activity, monotonic=True), levels
        )
        run_in_parallel(
            lambda: self._users.upsert(updated_users, label),
            lambda: self._levels.upsert(levels, label),
        )

    def result(self) -> DataFrame:
        return self._users.read()

    def _winning_lines(self, levels: DataFrame, label: str) -> DataFrame:
        existing = self._levels.lookup(levels.select("uid"), before=label)
        by_user = existing.unionByName(levels.select(existing.columns)).groupBy("uid")
        latest = by_user.agg(
            F.expr("max(struct(log_day, updated_ms, user_level)) AS winner")
        )
        return materialize(latest.select("uid", "winner.*"))


class ActivitySessionsJob(StreamJob):
    """Sessionizes user activity, splitting on gaps longer than ``gap_ms``. A late event may merge two sessions.

    A session is stored under every day it spans, so a batch reads only the days within ``gap_ms`` of its events.
    """

    def __init__(self, spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS):
        self._times = KeyedTable(
            spark,
            f"{root}/times",
            "day bigint, uid string, epoch_ms bigint",
            ["day", "uid", "epoch_ms"],
        )
        sessions_schema = (
            "day bigint, uid string, start_ms bigint, end_ms bigint, n_times bigint"
        )
        self._sessions = KeyedTable(
            spark, f"{root}/sessions", sessions_schema, ["day", "uid", "start_ms"]
        )
        self._gap_ms = gap_ms

    def merge(self, batch: DataFrame, label: str) -> None:
        events = (
            parse_activity(batch)
            .select("uid", parse_epoch_ms(F.col("raw_time")).alias("epoch_ms"))
            .distinct()
        )
        incoming = materialize(events.select(_truncate_ms_to_day("epoch_ms"), "*"))
        new_events = incoming.join(
            self._times.lookup(incoming, before=label), incoming.columns, "left_anti"
        )
        run_in_parallel(
            lambda: self._times.upsert(new_events, label),
            lambda: self._extend_sessions(new_events, label),
        )

    def result(self) -> DataFrame:
        return (
            self._sessions.read()
            .filter(F.col("day") == _truncate_ms_to_day("start_ms"))
            .drop("day")
        )

    def _extend_sessions(self, new_events: DataFrame, label: str) -> None:
        # Events in the same gap-sized time bin always share a session. Pre-aggregating them leaves
        # only one interval per bin to sort, even for the most active user.
        bins = new_events.groupBy(
            "uid", truncate_epoch(F.col("epoch_ms"), self._gap_ms).alias("cell")
        ).agg(
            F.min("epoch_ms").alias("start_ms"),
            F.max("epoch_ms").alias("end_ms"),
            F.count("*").alias("n_times"),
        )
        lookup_keys = bins.select(
            _explode_days(f"start_ms - {self._gap_ms:d}", f"end_ms + {self._gap_ms:d}"),
            "uid",
        )
        existing = (
            self._sessions.lookup(lookup_keys, before=label).drop("day").distinct()
        )
        intervals = bins.unionByName(existing, allowMissingColumns=True)
        window = Window.partitionBy("uid").orderBy("start_ms")
        prev_max_end_ms = F.max("end_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundary_ms = F.expr(
            f"IF(start_ms - reached_ms <= {self._gap_ms:d}, NULL, start_ms)"
        )
        sessionized = intervals.withColumn("reached_ms", prev_max_end_ms).withColumn(
            "session_ms", F.max(boundary_ms).over(window)
        )
        sessions = sessionized.groupBy(
            "uid", F.col("session_ms").alias("start_ms")
        ).agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("n_times").alias("n_times"),
            F.count("cell").alias("n_new_cells"),
        )
        superseded = sessionized.filter(
            "cell IS NULL AND start_ms != session_ms"
        ).select("uid", "start_ms", "end_ms")
        changes = sessions.filter("n_new_cells > 0").unionByName(
            superseded, allowMissingColumns=True
        )
        self._sessions.upsert(
            changes.select("*", _explode_days("start_ms", "end_ms")),
            label,
            remove_if="n_times IS NULL",
        )


def _truncate_ms_to_day(epoch_ms: str) -> Column:
    return truncate_to_day(F.expr(f"({epoch_ms}) DIV 1000"))


def _explode_days(start_ms: str, end_ms: str) -> Column:
    return F.explode(
        F.sequence(
            _truncate_ms_to_day(start_ms), _truncate_ms_to_day(end_ms), F.lit(DAY_S)
        )
    ).alias("day")


class RatingEligibilityJob(StreamJob):
    """Tracks whether each rated user in ``users`` qualifies for the flag, storing their latest three ratings as state."""

    def __init__(self, root: str, users: DataFrame):
        spark = users.sparkSession
        ratings_schema = "uid string, rn bigint, digest binary, video_id string, rating string, rated_s bigint"
        self._latest = KeyedTable(
            spark, f"{root}/latest", ratings_schema, ["uid", "rn"]
        )
        self._verdicts = KeyedTable(
            spark,
            f"{root}/verdicts",
            "uid string, latest_s bigint, qualifies boolean",
            ["uid"],
        )
        self._levels = KeyedTable(
            spark, f"{root}/levels", "uid string, user_level int", ["uid"]
        )
        self._users = users

    def prepare(self) -> None:
        write_lookup_table(self._users, self._levels)

    def merge(self, batch: DataFrame, label: str) -> None:
        incoming = materialize(
            parse_ratings(batch.select(digest("raw_line"), "raw_line"))
        )
        existing = self._latest.lookup(incoming.select("uid"), before=label).drop("rn")
        latest = materialize(latest_ratings(incoming.unionByName(existing).distinct()))
        rule_results = rule_verdicts(latest).join(
            self._levels.lookup(latest.select("uid")), "uid"
        )
        qualifies = F.expr("coalesce(user_level >= min_level, false)")
        run_in_parallel(
            lambda: self._latest.upsert(latest, label),
            lambda: self._verdicts.upsert(
                rule_results.withColumn("qualifies", qualifies), label
            ),
        )

    def result(self) -> DataFrame:
        return self._verdicts.read()
