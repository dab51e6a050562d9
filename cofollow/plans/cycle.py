"""Orchestrate the weekly pipeline, from raw messages and logs to the recommendation lists the app serves."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from cofollow.files import Folder
from cofollow.functions.calendar import get_previous_day, day_key
from cofollow.plans.daily import get_first_unmerged_day, run_catch_up
from cofollow.plans.flags import run_flag_refresh
from cofollow.plans.publish import run_publish
from cofollow.plans.weekly import WeeklyRun, run_recommend
from cofollow.sources.graph import GraphStore
from cofollow.sources.list_stores import ListStore
from cofollow.sources.logs import LogFolders
from cofollow.storage.quarantine import Quarantine
from cofollow.streaming.follow_graph import FollowGraph

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deployment:
    """The sources, state locations and sinks used by the weekly cycle."""

    messages: DataFrame
    checkpoint: str
    logs: LogFolders
    graph: GraphStore
    quarantine: Quarantine
    output: str
    store: ListStore


def run_weekly_cycle(
    site: Deployment,
    run: WeeklyRun,
    published_at: datetime,
    first_day: date | None = None,
) -> None:
    """Drain the topic, merge daily logs from ``first_day``, refresh the flags, then generate and publish the lists.

    By default, merging resumes after the last merged day; the first cycle on a graph requires ``first_day``. A failed
    job stops the cycle. Each successful job writes a marker file, so a restart on the same run date and graph skips it.
    """
    graph = site.graph
    logs = site.logs
    quarantine = site.quarantine
    first_day, last_day = first_day or get_first_unmerged_day(graph), get_previous_day(
        run.run_date
    )
    lists_path = run.folder(site.output, "lists")
    jobs = {
        "follows": lambda: FollowGraph(graph, quarantine).catch_up(
            site.messages, site.checkpoint
        ),
        "daily": lambda: run_catch_up(
            graph, logs.activity, logs.levels, quarantine, first_day, last_day, run.tz
        ),
        "flags": lambda: run_flag_refresh(
            graph, logs.ratings, quarantine, run.run_date
        ),
        "lists": lambda: run_recommend(*graph.read(), site.output, run),
        "publish": lambda: run_publish(
            graph.spark, lists_path, site.store, quarantine, published_at
        ),
    }
    progress_folder_name = (
        f"progress-{day_key(run.run_date)}-{graph.users.generation()}"
    )
    progress_folder = Folder(graph.spark, run.folder(site.output, progress_folder_name))
    for name, job in jobs.items():
        if progress_folder.exists(name):
            log.info("%s is done already", name)
        else:
            job()
            progress_folder.write_note(name, "done")
