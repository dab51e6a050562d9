"""Streaming jobs that distinguish a payload's first delivery from its duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.functions.times import HOUR_S, truncate_epoch
from cofollow.operators.arrival import (
    POSITION_COLUMNS,
    arrived_after,
    deduplicate_by_first_arrival,
    get_position_columns,
)
from cofollow.operators.follows import EDGE_KEY
from cofollow.operators.parsing import decode_messages, parse_follow_events
from cofollow.operators.serving import is_unexpired, extract_list_owners
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary
from cofollow.storage.tables import KeyedTable
from cofollow.streaming.job import (
    StreamJob,
    write_lookup_table,
    truncate_to_day,
    digest,
)

LATE_THRESHOLD_S = 600

# Duplicate payloads have the same event time, so including the day in the key never separates them.
_DEDUP_KEYS = ["day", "digest"]
_DELIVERY_SCHEMA = (
    "day bigint, digest binary, seq bigint, partition int, arrived_at timestamp"
)


def _deduplicate_by_first_arrival(
    df: DataFrame, state_table: KeyedTable, label: str
) -> DataFrame:
    """Return the rows that are their payload's earliest arrival so far. ``displaced`` holds any stored row replaced."""
    stored = state_table.lookup(df.select(_DEDUP_KEYS), before=label).select(
        *_DEDUP_KEYS, F.struct("*").alias("displaced")
    )
    earliest = deduplicate_by_first_arrival(df, _DEDUP_KEYS).join(
        stored, _DEDUP_KEYS, "left"
    )
    displaced = F.col("displaced")
    return materialize(
        earliest.filter(
            displaced.isNull() | arrived_after(displaced, F.struct(*POSITION_COLUMNS))
        )
    )


class FollowSuggestionsJob(StreamJob):
    """Recommends the followed streamer's served list for each follow event, excluding accounts already followed.

    ``served`` and ``follows`` are snapshotted at startup, so restart the job after publishing new lists.
    """

    _SCHEMA = f"{_DELIVERY_SCHEMA}, src string, dst string, rec_uids array<string>"

    def __init__(self, root: str, served: DataFrame, follows: DataFrame):
        spark = served.sparkSession
        lists_schema = "dst string, served array<string>, expires_at timestamp"
        self._answers = KeyedTable(spark, f"{root}/answers", self._SCHEMA, _DEDUP_KEYS)
        self._lists = KeyedTable(spark, f"{root}/lists", lists_schema, ["dst"])
        self._edges = KeyedTable(spark, f"{root}/edges", schemas.FOLLOWS, EDGE_KEY)
        self._served = extract_list_owners(served).selectExpr(
            "owner AS dst", "rec_uids AS served", "expires_at"
        )
        self._follows = follows

    def prepare(self) -> None:
        run_in_parallel(
            lambda: write_lookup_table(self._served, self._lists),
            lambda: write_lookup_table(self._follows, self._edges),
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        follows = parse_follow_events(batch.select("*", digest("payload"))).filter(
            "is_follow"
        )
        deliveries = materialize(
            follows.select(
                truncate_to_day(F.col("event_s")),
                "digest",
                *get_position_columns(batch),
                *EDGE_KEY,
            )
        )
        new_follows = _deduplicate_by_first_arrival(
            deliveries, self._answers, label
        ).drop("displaced")
        rec_lists = self._lists.lookup(new_follows.select("dst"))
        enriched = join_skewed_to_summary(
            join_skewed_to_summary(new_follows, rec_lists, "dst", "left"),
            self._followed_items(new_follows, rec_lists),
            EDGE_KEY,
            "left",
        )
        recommendations = F.expr(
            "array_except(served, array(src, dst) || coalesce(followed, array()))"
        )
        self._answers.upsert(
            enriched.withColumn(
                "rec_uids", F.when(is_unexpired(F.col("arrived_at")), recommendations)
            ),
            label,
        )

    def result(self) -> DataFrame:
        return (
            self._answers.read()
            .filter("size(rec_uids) > 0")
            .select("seq", *EDGE_KEY, "rec_uids")
        )

    def _followed_items(
        self, new_follows: DataFrame, rec_lists: DataFrame
    ) -> DataFrame:
        """For each edge, collect the accounts in ``dst``'s served list that ``src`` already follows."""
        candidates = join_skewed_to_summary(
            new_follows.select(EDGE_KEY).distinct(), rec_lists, "dst"
        ).selectExpr(*EDGE_KEY, "explode(served) AS item")
        followed = self._edges.lookup(new_follows.select("src")).selectExpr(
            "src", "dst AS item"
        )
        return (
            candidates.join(followed, ["src", "item"])
            .groupBy(EDGE_KEY)
            .agg(F.collect_set("item").alias("followed"))
        )


class TopicHealthJob(StreamJob):
    """Maintains counts of malformed, duplicate and late messages per UTC arrival hour."""

    _COUNTS = (
        "n_messages",
        "n_broken",
        "n_follows",
        "n_unfollows",
        "n_repeats",
        "n_late",
    )

    def __init__(self, spark: SparkSession, root: str):
        metrics_schema = ", ".join(
            f"{name} bigint" for name in (*self._COUNTS, "max_lag_s")
        )
        self._hours = KeyedTable(
            spark,
            f"{root}/hours",
            f"hour_start timestamp, {metrics_schema}",
            ["hour_start"],
        )
        self._originals = KeyedTable(
            spark,
            f"{root}/originals",
            f"{_DELIVERY_SCHEMA}, hour_start timestamp",
            _DEDUP_KEYS,
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        arrived_s = F.unix_seconds("arrived_at")
        messages = materialize(
            decode_messages(batch).select(
                truncate_to_day(F.col("event_s")),
                digest("payload"),
                *get_position_columns(batch),
                F.timestamp_seconds(truncate_epoch(arrived_s, HOUR_S)).alias(
                    "hour_start"
                ),
                "is_object",
                F.expr(
                    "IF(is_object AND src != '' AND dst != '', is_follow, NULL) AS is_follow"
                ),
                (arrived_s - F.col("event_s")).alias("lag_s"),
            )
        )
        events = messages.filter("is_follow IS NOT NULL").select(
            *_DEDUP_KEYS, *get_position_columns(batch), "hour_start"
        )
        first_arrivals = _deduplicate_by_first_arrival(events, self._originals, label)
        run_in_parallel(
            lambda: self._originals.upsert(first_arrivals, label),
            lambda: self._hours.upsert(
                self._updated_hours(messages, first_arrivals, label), label
            ),
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    def _updated_hours(
        self, messages: DataFrame, first_arrivals: DataFrame, label: str
    ) -> DataFrame:
        batch_metrics = messages.groupBy("hour_start").agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count_if(NOT is_object) AS n_broken"),
            F.expr("count_if(is_follow) AS n_follows"),
            F.expr("count_if(NOT is_follow) AS n_unfollows"),
            F.expr("count(is_follow) AS n_repeats"),
            F.expr(
                f"count_if(is_follow IS NOT NULL AND lag_s > {LATE_THRESHOLD_S}) AS n_late"
            ),
            F.expr("max(IF(is_follow IS NULL, NULL, lag_s)) AS max_lag_s"),
        )
        # Every event was counted as a duplicate above. Subtract first arrivals and add back the rows they replace.
        corrections = first_arrivals.selectExpr(
            "hour_start", "-1L AS n_repeats"
        ).unionByName(
            first_arrivals.filter("displaced IS NOT NULL").selectExpr(
                "displaced.hour_start", "1L AS n_repeats"
            )
        )
        deltas = batch_metrics.unionByName(corrections, allowMissingColumns=True)
        stored = self._hours.lookup(deltas.select("hour_start"), before=label)
        totals = (F.sum(name).alias(name) for name in self._COUNTS)
        return (
            deltas.unionByName(stored)
            .groupBy("hour_start")
            .agg(*totals, F.max("max_lag_s").alias("max_lag_s"))
        )
