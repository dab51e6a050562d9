"""Recover a corrupted graph from a snapshot."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cofollow.plans.daily import run_catch_up
from cofollow.scaling.parallel import run_in_parallel
from cofollow.sources.graph import GraphStore, read_graph
from cofollow.storage.quarantine import Quarantine
from cofollow.streaming.follow_graph import FollowGraph


@dataclass(frozen=True)
class Replay:
    """Inputs to replay on a graph snapshot: topic messages and a date range of activity and level partitions."""

    messages: DataFrame
    checkpoint: str
    activity: str
    levels: str
    first_day: date
    last_day: date
    tz: str = "UTC"


def run_replay(graph: GraphStore, replay: Replay, quarantine: Quarantine) -> None:
    """Replay the messages and daily partitions that have not been applied since the graph was loaded."""
    date_bounds = (replay.first_day, replay.last_day)
    run_in_parallel(
        lambda: FollowGraph(graph, quarantine).catch_up(
            replay.messages, replay.checkpoint
        ),
        lambda: run_catch_up(
            graph, replay.activity, replay.levels, quarantine, *date_bounds, replay.tz
        ),
    )


def run_recovery(
    snapshots_path: str, graph: GraphStore, replay: Replay, quarantine: Quarantine
) -> None:
    """Restore the graph from the latest complete snapshot and replay all inputs, ignoring earlier progress.

    Fails without modifying the graph if no complete snapshot exists.
    """
    graph.load(*read_graph(graph.spark, snapshots_path))
    run_replay(graph, replay, quarantine)
