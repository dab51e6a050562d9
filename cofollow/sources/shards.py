"""Read and write the weekly job's seed work files and recommendation lists as text, partitioned by shard."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.operators.parsing import parse_lists
from cofollow.sources import manifest
from cofollow.storage.quarantine import Quarantine
from cofollow.storage.tables import PartitionedTable
from cofollow.storage.versions import Version

NUM_SHARDS = 20


def get_completed_shards(spark: SparkSession, path: str) -> set[int]:
    """Return the IDs of the committed shards under ``path``."""
    return set(map(int, _get_shard_table(spark, path).partitions()))


def write_work_files(lines: DataFrame, path: str, shards: Iterable[int] = ()) -> None:
    """Write ``shard, raw_line`` as text. Every shard in ``shards`` is overwritten, even if it has no rows."""
    _get_shard_table(lines.sparkSession, path).replace(
        lines.hint("rebalance", "shard"), shards
    )


def write_seed_shards(seeds: DataFrame, path: str, shards: int = NUM_SHARDS) -> None:
    """Hash-partition seeds into work files with one ID per line, overwriting all existing shards under ``path``."""
    shard = F.pmod(F.xxhash64("uid"), F.lit(shards)).cast("int")
    lines = seeds.select(shard.alias("shard"), F.col("uid").alias("raw_line"))
    write_work_files(
        lines, path, get_completed_shards(seeds.sparkSession, path).union(range(shards))
    )


def read_seed_shards(
    spark: SparkSession, path: str, shards: Collection[int] | None = None
) -> DataFrame:
    """Read ``shard, uid`` from the work files for ``shards`` (all by default). Other partitions are pruned."""
    table = _get_shard_table(spark, path)
    if not table.partitions():
        raise FileNotFoundError(f"no work files under {path}")
    seeds = table.read().withColumnRenamed("raw_line", "uid")
    if shards is None:
        return seeds
    if missing := set(shards) - get_completed_shards(spark, path):
        raise FileNotFoundError(
            f"no work files under {path} for shards {sorted(missing)}"
        )
    return seeds.filter(F.col("shard").isin(list(shards)))


def stage_list_run(
    lines: DataFrame, path: str, shards: Iterable[int] = (), run: str = ""
) -> Version:
    """Stage ``shard, raw_line`` as list files that are not visible to readers until the run is committed."""
    return _get_shard_table(lines.sparkSession, path).draft(lines, shards, run)


def commit_list_run(spark: SparkSession, path: str, staged_version: Version) -> None:
    """Commit a run's staged shards and record them in a new manifest."""
    table = _get_shard_table(spark, path)
    table.versions.commit(staged_version)
    manifest.get_or_create_manifest(table)


def read_list_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``shard, folder, run, n_lines, n_bytes, n_lists`` from the current manifest of a list job's output."""
    manifest_path = manifest.get_or_create_manifest(_get_shard_table(spark, path))
    return (
        spark.read.schema(manifest.MANIFEST_SCHEMA)
        .options(sep="\t", quote="")
        .csv(manifest_path)
    )


def write_shard_lists(
    lists: DataFrame, path: str, shards: Iterable[int], run: str = ""
) -> None:
    """Write ``shard, uid, rec_uids`` as ``uid<TAB>id,id,...`` and commit ``shards``. Other shards are unchanged."""
    commit_list_run(
        lists.sparkSession,
        path,
        stage_list_run(_serialize_lists(lists), path, shards, run),
    )


def read_shard_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``shard, uid, rec_uids`` from all committed shards."""
    return parse_lists(_get_shard_table(spark, path).read())


def write_rec_lists(
    lists: DataFrame, path: str, files: int | None = None, run: str = ""
) -> None:
    """Overwrite all lists under ``path``. ``files`` sets the number of output files (one per task by default)."""
    unsharded = (lists.repartition(files, "uid") if files else lists).withColumn(
        "shard", F.lit(0)
    )
    write_shard_lists(
        unsharded, path, get_completed_shards(lists.sparkSession, path) | {0}, run
    )


def read_rec_lists(
    spark: SparkSession, path: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read ``position, uid, rec_uids`` from this module's output or any other directory of list files.

    ``position`` sorts rows in input order: by file name, then by position within the file.
    """
    table = _get_shard_table(spark, path)
    is_versioned = bool(table.versions.names())
    if is_versioned and table.versions.newest() is None:
        raise FileNotFoundError(f"no finished lists under {path}")
    folders = table.folders() if is_versioned else [path]
    lines = (
        spark.read.schema("raw_line string")
        .option("recursiveFileLookup", True)
        .text(folders)
    )
    position = F.expr(
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS line)"
    )
    return parse_lists(lines.select(position.alias("position"), "raw_line"), quarantine)


def union_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``uid, rec_uids`` from all committed shards in a single scan."""
    return read_shard_lists(spark, path).drop("shard")


def _serialize_lists(lists: DataFrame) -> DataFrame:
    return lists.select(
        "shard",
        F.concat_ws("\t", "uid", F.array_join("rec_uids", ",")).alias("raw_line"),
    )


def _get_shard_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, schemas.SHARD_LINES, "shard", "text")
