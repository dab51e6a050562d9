"""Manifests that point external readers to the current recommendation list directories.

Reruns leave superseded and uncommitted directories next to the current ones, so globbing the output would return stale
and duplicate lists. Readers should instead use the last file in ``_manifests``, sorted by name. It has one
tab-separated line per shard, with the directory to read and control totals for validating the read.
"""

from typing import NamedTuple

from pyspark.sql import functions as F

from cofollow.files import Folder
from cofollow.storage.tables import PartitionedTable
from cofollow.storage.versions import parse_version_label

MANIFEST_DIR = "_manifests"
MANIFEST_SCHEMA = "shard int, folder string, run string, n_lines bigint, n_bytes bigint, n_lists bigint"


class ManifestEntry(NamedTuple):
    """The manifest record for one shard. ``n_lists`` counts the lines with exactly two tab-separated fields."""

    shard: int
    folder: str
    run: str
    n_lines: int = 0
    n_bytes: int = 0
    n_lists: int = 0


def get_or_create_manifest(table: PartitionedTable) -> str:
    """Return the manifest path for the latest committed version, creating the manifest if it is missing."""
    version = table.versions.current()
    manifests = Folder(table.spark, f"{table.versions.root}/{MANIFEST_DIR}")
    name = _manifest_file_name(version.number)
    if manifests.exists(name):
        return manifests.child(name)
    previous_name = _manifest_file_name(version.number - 1)
    lines = (
        manifests.read_note(previous_name).splitlines(keepends=True)
        if manifests.exists(previous_name)
        else []
    )
    previous_entries = {ManifestEntry(*line.split("\t")).folder: line for line in lines}
    folders = {
        int(shard): folder for shard, folder in table.partitions_of(version).items()
    }
    non_empty_folders = (
        folder
        for shard, folder in folders.items()
        if str(shard) not in version.notes["empty"]
    )
    stats = _compute_shard_stats(
        table,
        [folder for folder in non_empty_folders if folder not in previous_entries],
    )

    def format_entry(shard: int) -> str:
        entry = ManifestEntry(
            shard,
            folders[shard],
            parse_version_label(version.notes["partitions"][str(shard)]),
            *stats.get(shard, ()),
        )
        return previous_entries.get(entry.folder) or "\t".join(map(str, entry)) + "\n"

    manifests.write_note(name, "".join(map(format_entry, sorted(folders))))
    return manifests.child(name)


def _manifest_file_name(version_number: int) -> str:
    return f"lists-{version_number:09d}.tsv"


def _compute_shard_stats(
    table: PartitionedTable, folders: list[str]
) -> dict[int, tuple[int, ...]]:
    """Compute each shard's line, byte and list counts from the written files."""
    if not folders:
        return {}
    lines = (
        table.spark.read.schema("raw_line string, shard int")
        .option("basePath", table.versions.root)
        .text(folders)
    )
    stats = lines.groupBy("shard").agg(
        F.count("*"),
        F.sum(F.octet_length("raw_line") + 1),
        F.count_if(F.size(F.split("raw_line", "\t", 3)) == 2),
    )
    return {row[0]: row[1:] for row in stats.collect()}
