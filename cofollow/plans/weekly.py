"""Weekly job that generates recommendation lists, in a single pass or by shard."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.calendar import ReportingWeek, get_reporting_week
from cofollow.operators.recommend import (
    LIST_LENGTH,
    MIN_OVERLAP,
    Recommender,
    collect_rec_lists,
)
from cofollow.operators.roles import MIN_LEVEL, select_seeds
from cofollow.operators.serving import build_serving_rows
from cofollow.sources.list_stores import ListStore, publish_lists
from cofollow.sources.shards import (
    NUM_SHARDS,
    get_completed_shards,
    read_seed_shards,
    union_shards,
    write_rec_lists,
    write_seed_shards,
    write_shard_lists,
)
from cofollow.storage.tables import write_versioned_table

log = logging.getLogger(__name__)

# Each pass scans the prepared edges to find its fans' edges, so fewer passes cost less but lose more work on failure.
SHARDS_PER_PASS = 10


class ShardsFailedError(RuntimeError):
    """Raised when some shards could not be written. All other shards were written successfully."""

    def __init__(self, shards: list[int]):
        super().__init__(f"shards {shards} failed")
        self.shards = shards


@dataclass(frozen=True)
class WeeklyRun:
    """The date and thresholds of one weekly run."""

    run_date: date
    min_level: int = MIN_LEVEL
    min_overlap: int = MIN_OVERLAP
    k: int = LIST_LENGTH
    tz: str = "UTC"

    @property
    def week(self) -> ReportingWeek:
        """The reporting week, which gives the activity cutoff and the name of the output folder."""
        return get_reporting_week(self.run_date, self.tz)

    def folder(self, output: str, name: str) -> str:
        """Return the path of this week's ``name`` directory under the output root."""
        if not output:
            raise ValueError("an output folder must be given")
        return f"{output}/{self.week.key}/{name}"

    def recommender(
        self, users: DataFrame, follows: DataFrame, seeds: DataFrame | None = None
    ) -> Recommender:
        """Create a ``Recommender`` with this run's activity cutoff and thresholds."""
        return Recommender(
            users,
            follows,
            self.week.since_ms,
            self.min_level,
            self.min_overlap,
            self.k,
            seeds,
        )


def run_recommend(
    users: DataFrame,
    follows: DataFrame,
    output: str,
    run: WeeklyRun,
    files: int | None = None,
) -> DataFrame:
    """Write ranked pairs to the week's ``ranked`` directory and text-format lists to its ``lists`` directory."""
    ranked = write_versioned_table(
        run.recommender(users, follows).ranked(), run.folder(output, "ranked")
    )
    write_rec_lists(
        collect_rec_lists(ranked), run.folder(output, "lists"), files, run.week.key
    )
    return ranked


def run_seed_selection(
    users: DataFrame, output: str, run: WeeklyRun, shards: int = NUM_SHARDS
) -> str:
    """Write the week's seeds as shard files and return their directory."""
    work_files = run.folder(output, "seeds")
    write_seed_shards(
        select_seeds(users, run.week.since_ms, run.min_level), work_files, shards
    )
    return work_files


def run_shard_lists(
    users: DataFrame,
    follows: DataFrame,
    work_files: str,
    output: str,
    run: WeeklyRun,
    shards: Iterable[int] | None = None,
    shards_per_pass: int | None = None,
) -> None:
    """Write recommendation lists for the seeds in ``shards`` (default: all shards, in one pass).

    A failed pass is retried one shard at a time to isolate failures. ``ShardsFailedError`` reports them at the end.
    """
    if not output:
        raise ValueError("an output folder must be given")
    spark = users.sparkSession
    target_shards = sorted(
        get_completed_shards(spark, work_files) if shards is None else shards
    )
    seeds = read_seed_shards(spark, work_files, target_shards).distinct()
    recommender = run.recommender(users, follows, seeds)

    def try_write_shards(batch: list[int]) -> list[int]:
        batch_seeds = seeds.filter(F.col("shard").isin(batch))
        try:
            ranked = recommender.ranked(None if batch == target_shards else batch_seeds)
            write_shard_lists(
                collect_rec_lists(ranked).join(batch_seeds, "uid"),
                output,
                batch,
                run.week.key,
            )
        except Exception:
            log.exception("could not write shards %s", batch)
            return (
                batch
                if len(batch) == 1
                else [failed for shard in batch for failed in try_write_shards([shard])]
            )
        return []

    batches = map(
        list, batched(target_shards, shards_per_pass or len(target_shards) or 1)
    )
    failed_shards = [failed for batch in batches for failed in try_write_shards(batch)]
    if failed_shards:
        raise ShardsFailedError(failed_shards)


def recommend_sharded(
    users: DataFrame,
    follows: DataFrame,
    output: str,
    run: WeeklyRun,
    shards: int = NUM_SHARDS,
    shards_per_pass: int = SHARDS_PER_PASS,
) -> DataFrame:
    """Process any pending shards and return the week's ``uid, rec_uids`` from all shard files.

    A restart reuses the week's seeds and completed shards. Each week has its own directory and starts from scratch.
    """
    spark = users.sparkSession
    work_files = run.folder(output, "seeds")
    lists_path = run.folder(output, "shard-lists")
    if not get_completed_shards(spark, work_files):
        run_seed_selection(users, output, run, shards)
    pending_shards = get_completed_shards(spark, work_files) - get_completed_shards(
        spark, lists_path
    )
    if pending_shards:
        run_shard_lists(
            users, follows, work_files, lists_path, run, pending_shards, shards_per_pass
        )
    return union_shards(spark, lists_path)


def run_sharded_week(
    users: DataFrame,
    follows: DataFrame,
    output: str,
    store: ListStore,
    run: WeeklyRun,
    published_at: datetime,
    shards: int = NUM_SHARDS,
    shards_per_pass: int = SHARDS_PER_PASS,
) -> DataFrame:
    """Generate the week's lists by shard and publish them only if all shards succeed."""
    rec_lists = recommend_sharded(users, follows, output, run, shards, shards_per_pass)
    publish_lists(build_serving_rows(rec_lists), store, published_at)
    return rec_lists
