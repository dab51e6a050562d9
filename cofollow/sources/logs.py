"""Read and write text logs partitioned by day into ``yyyyMMdd`` directories."""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.files import Folder
from cofollow.functions.calendar import day_key, get_trailing_days
from cofollow.functions.times import DAY_KEY_FORMAT
from cofollow.sources.topic import MAX_FILES_PER_TRIGGER
from cofollow.storage.tables import create_empty_df

log = logging.getLogger(__name__)

# Matches a daily partition name. Must be valid as both a regular expression and a glob.
_DAY_FOLDER_GLOB = "[0-9]" * 8


@dataclass(frozen=True)
class LogFolders:
    """Root paths of the three daily logs."""

    activity: str
    levels: str
    ratings: str


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given text files and directories into a ``raw_line`` column."""
    return spark.read.schema("raw_line string").text(list(paths))


def list_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted partition dates under ``root``. A missing root is an error, not an empty log."""
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"no folder {root}")
    return [
        date.fromisoformat(name)
        for name in folder.names()
        if re.fullmatch(_DAY_FOLDER_GLOB, name)
    ]


def find_missing_days(
    spark: SparkSession, root: str, days: Iterable[date]
) -> list[date]:
    """Return the dates in ``days`` that have no partition."""
    return sorted(set(days) - set(list_days(spark, root)))


def read_log_partitions(
    spark: SparkSession, root: str, days: Sequence[date], skip_missing: bool = False
) -> DataFrame:
    """Read ``log_day, raw_line`` from only the partitions for ``days``.

    A missing partition raises ``FileNotFoundError``, or logs a warning if ``skip_missing`` is set.
    """
    missing = find_missing_days(spark, root, days)
    if missing:
        message = f"no folder under {root} for {', '.join(map(day_key, missing))}"
        if not skip_missing:
            raise FileNotFoundError(message)
        log.warning("%s; skipped", message)
    paths = [f"{root}/{day_key(day)}" for day in days if day not in missing]
    return (
        _with_log_day(read_lines(spark, paths))
        if paths
        else create_empty_df(spark, schemas.DAILY_LINES)
    )


def read_daily_logs(
    spark: SparkSession,
    root: str,
    end_day: date,
    days: int = 1,
    skip_missing: bool = False,
) -> DataFrame:
    """Read ``log_day, raw_line`` for the last ``days`` days, up to and including ``end_day``."""
    return read_log_partitions(
        spark, root, get_trailing_days(end_day, days), skip_missing
    )


def read_all_logs(spark: SparkSession, root: str) -> DataFrame:
    """Read ``log_day, raw_line`` from every daily partition under ``root``."""
    return read_log_partitions(spark, root, list_days(spark, root))


def stream_daily_logs(
    spark: SparkSession, root: str, files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream ``log_day, raw_line`` from files as they arrive in any daily partition."""
    reader = spark.readStream.schema("raw_line string").option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return _with_log_day(reader.text(f"{root}/{_DAY_FOLDER_GLOB}"))


def write_daily_logs(lines: DataFrame, root: str, days: Iterable[date] = ()) -> None:
    """Write ``log_day, raw_line`` by day under a new root. Each date in ``days`` gets a partition, even if empty."""
    keyed = lines.select(
        F.date_format("log_day", DAY_KEY_FORMAT).alias("day"), "raw_line"
    )
    keyed.hint("rebalance", "day").write.partitionBy("day").text(root)
    folder = Folder(lines.sparkSession, root)
    for name in folder.names("day="):
        folder.rename(name, name.removeprefix("day="))
    for day in find_missing_days(lines.sparkSession, root, days):
        folder.make(day_key(day))


def _with_log_day(lines: DataFrame) -> DataFrame:
    folder_name = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return lines.select(
        F.to_date(folder_name, DAY_KEY_FORMAT).alias("log_day"), "raw_line"
    )
