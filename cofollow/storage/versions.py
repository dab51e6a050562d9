"""Versioned outputs with atomic commits and optimistic concurrency control.

Plain files have no transactions, and a job cannot overwrite its own input. Every write therefore goes to a new
directory, which becomes visible once the writer claims the next commit number. A failed write leaves the previous
version readable, and nothing is ever deleted. Commit numbers are contiguous, so finding the latest needs no listing.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.files import Folder

_VERSION_PREFIX = "version="
_COMMIT_FILE = "commit.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a version during this write. The write should be retried."""


@dataclass
class Version:
    """A single write: its version number, directory name and path, and commit metadata (``notes``)."""

    number: int
    name: str
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class VersionStore:
    """Manages the ``version=<number>-<writer>-<label>`` directories under a root.

    Each committed version has a matching ``commit=<number>`` directory.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._newest_seen: Version | None = None

    def names(self) -> list[str]:
        """List all version directory names, committed or not, oldest first."""
        return self._folder.names(_VERSION_PREFIX)

    def numbered(self, number: int) -> Version | None:
        """Return the committed version with this number, or None for 0 (the state before the first commit)."""
        cached = self._newest_seen
        if cached and cached.number == number:
            return cached
        if number == 0:
            return None
        record = json.loads(
            self._folder.read_note(f"{_commit_name(number)}/{_COMMIT_FILE}")
        )
        return Version(
            number, record["name"], self._folder.child(record["name"]), record["notes"]
        )

    def newest(self) -> Version | None:
        """Return the latest committed version, if any, using exponential search over commit numbers."""
        number = self._newest_seen.number if self._newest_seen else 0
        step = 1
        while self._folder.exists(_commit_name(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            if self._folder.exists(_commit_name(number + step)):
                number += step
        self._newest_seen = self.numbered(number)
        return self._newest_seen

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions from newest to oldest, reading commits lazily."""
        latest = self.newest()
        return map(self.numbered, range(latest.number if latest else 0, 0, -1))

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.newest()
        if version is None:
            raise FileNotFoundError(f"no finished version under {self.root}")
        return version

    def begin(self, label: str = "") -> Version:
        """Return the next version with a unique output path. Readers ignore it until it is committed."""
        latest = self.newest()
        number = latest.number + 1 if latest else 1
        name = f"{_VERSION_PREFIX}{number:09d}-{uuid4().hex[:8]}-{label}"
        return Version(number, name, self._folder.child(name))

    def commit(self, version: Version) -> None:
        """Commit the version, or raise ``ConcurrentWriteError`` if another writer has claimed its number."""
        record = json.dumps({"name": version.name, "notes": version.notes})
        if not self._folder.claim(_commit_name(version.number), _COMMIT_FILE, record):
            raise ConcurrentWriteError(
                f"{self.root} changed while {version.name} was being written"
            )

    @contextmanager
    def writing(self, label: str = "") -> Iterator[Version]:
        """Begin a version, and commit it if the block succeeds."""
        version = self.begin(label)
        yield version
        self.commit(version)


def read_latest_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the latest version of every Parquet output under ``root``, recursively. Commits are read on executors."""

    def create_reader(pattern: str, file_schema: str):
        return spark.read.schema(file_schema).options(
            recursiveFileLookup=True, pathGlobFilter=pattern
        )

    path = F.col("_metadata.file_path")
    output_dir = F.regexp_extract(path, rf"^(.*/)commit=\d+/{_COMMIT_FILE}$", 1).alias(
        "output"
    )
    commits = (
        create_reader(_COMMIT_FILE, "name string").json(root).select(output_dir, "name")
    )
    latest_dirs = commits.groupBy("output").agg(
        F.concat("output", F.max("name")).alias("_folder")
    )
    df = (
        create_reader("*.parquet", schema)
        .parquet(root)
        .withColumn("_folder", F.regexp_replace(path, "/[^/]*$", ""))
    )
    return df.join(latest_dirs, "_folder", "left_semi").drop("_folder")


def parse_version_label(name: str) -> str:
    """Extract the label from a version directory name."""
    return name.split("-", 2)[2]


def _commit_name(number: int) -> str:
    return f"commit={number:09d}"
