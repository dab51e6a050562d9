"""Keyed and partitioned tables built on versioned directories."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.files import Folder
from cofollow.scaling.skew import join_skewed_to_summary, top_k
from cofollow.storage.versions import ConcurrentWriteError, Version, VersionStore

# Compaction threshold: this many deltas are merged into one, and this many merged deltas into a new snapshot.
MAX_CHANGE_SETS = 24
# Compacted data is hash-bucketed by its first key column. These cap the approximate bucket size and the bucket count.
BUCKET_BYTES = 2**23
MAX_BUCKETS = 2**16
REMEMBERED_LABELS = 500
REWRITE_ATTEMPTS = 3


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


class _Layer(NamedTuple):
    """A data directory of a keyed table: a ``full`` snapshot, a ``changes`` delta, or several ``merged`` deltas."""

    name: str
    kind: str
    n_buckets: int


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, stored as a base snapshot plus deltas.

    An upsert writes only the changed rows, and reads apply those deltas to the snapshot, which is
    rewritten only once every several hundred upserts. A write with a ``label`` is applied at most once,
    so retrying a daily run or micro-batch is idempotent.
    """

    file_options: ClassVar[dict[str, str]] = {}

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.versions = VersionStore(spark, root)
        self._schema = schema
        self._keys = list(keys)
        self._empty = create_empty_df(spark, schema)
        self._columns = self._empty.columns

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.newest() is not None

    def labels(self) -> list[str]:
        """Return the labels of the most recent writes since the table was last replaced."""
        return list(_get_table_state(self.versions.newest())["labels"])

    def generation(self) -> int:
        """Return how many times the table was replaced. External checkpoints are valid for one generation only."""
        return _get_table_state(self.versions.newest())["generation"]

    def read(self, before: str = "") -> DataFrame:
        """Read the table as of just before the write labelled ``before``, or its current rows if there is none."""
        return self._overlay(self._layers(before))

    def lookup(self, keys_df: DataFrame, before: str = "") -> DataFrame:
        """Return the rows matching ``keys_df``, which holds the first key column and optionally other key columns.

        In bucketed layers, only the buckets of the requested keys are scanned.
        """
        layers = self._layers(before)
        distinct_keys = keys_df.distinct()
        buckets = None
        if (max_buckets := max((layer.n_buckets for layer in layers), default=1)) > 1:
            buckets = [
                bucket
                for (bucket,) in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            # A full key matches one row. A partial key, such as an account, can be heavily skewed.
            if len(distinct_keys.columns) == len(self._keys):
                return df.join(distinct_keys, distinct_keys.columns, "left_semi")
            return join_skewed_to_summary(
                df, distinct_keys, distinct_keys.columns, "left_semi"
            )

        return self._overlay(layers, filter_by_keys, buckets)

    def n_stored_rows(self, before: str = "") -> int:
        """Count the rows that ``read`` has to scan, an upper bound on the number it returns."""
        return self._scan(self._layers(before)).count()

    def replace(self, df: DataFrame, n_buckets: int = 1) -> None:
        """Overwrite the table with ``df`` and clear the history of write labels.

        Bucketing does not shuffle here, so when setting ``n_buckets``, first use ``repartition_with_salt``
        to spread ``df`` over a multiple of that many partitions.
        """
        self._write(
            "full",
            lambda _: df.select(self._columns),
            n_buckets=n_buckets,
            is_fresh_start=True,
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> None:
        """Overwrite the table with its transformed rows. On a write conflict, retry from the latest version."""
        for attempt in range(1, REWRITE_ATTEMPTS + 1):
            try:
                self._write(
                    "full",
                    lambda layers: transform(self._overlay(layers)).select(
                        self._columns
                    ),
                    label,
                )
                return
            except ConcurrentWriteError:
                if attempt == REWRITE_ATTEMPTS:
                    raise

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        remove_if: str = "false",
        rows_per_file: int = 0,
    ) -> None:
        """Atomically upsert ``df``, whose keys must be unique. Input rows matching ``remove_if`` act as deletes."""
        changes = df.selectExpr(*self._columns, f"{remove_if} AS _removed")
        self._write("changes", lambda _: changes, label, rows_per_file=rows_per_file)
        layers = self._layers()
        if len(_filter_layers_by_kind(layers, "merged")) >= MAX_CHANGE_SETS:
            self.compact()
        elif (
            len(delta_layers := _filter_layers_by_kind(layers, "changes"))
            >= MAX_CHANGE_SETS
        ):
            self._write(
                "merged", self._merged, n_buckets=self._buckets_for(delta_layers)
            )

    def compact(self) -> None:
        """Compact all layers into a new bucketed snapshot."""
        n_buckets = self._buckets_for(self._layers())
        self._write(
            "full",
            lambda layers: self._worth_keeping(self._overlay(layers)),
            n_buckets=n_buckets,
        )

    def prepare_lookups(self) -> None:
        """Compact the table if its snapshot is large and not yet bucketed."""
        if (
            self._buckets_for(
                [
                    layer
                    for layer in _filter_layers_by_kind(self._layers(), "full")
                    if layer.n_buckets == 1
                ]
            )
            > 1
        ):
            self.compact()

    def _worth_keeping(self, df: DataFrame) -> DataFrame:
        return df

    def _write(
        self,
        kind: str,
        build_df: Callable[[list[_Layer]], DataFrame],
        label: str = "",
        *,
        n_buckets: int = 1,
        rows_per_file: int = 0,
        is_fresh_start: bool = False,
    ) -> None:
        version = self.versions.begin(label)
        state = _get_table_state(self.versions.numbered(version.number - 1))
        if label in state["labels"]:
            return
        layers = [_Layer(*layer) for layer in state["layers"]]
        df, partition_cols = build_df(layers), []
        if kind != "full":
            df = df.withColumn("_version", F.lit(version.number))
        if n_buckets > 1:
            df = df.withColumn("bucket", self._bucket(n_buckets))
            partition_cols = ["bucket"]
            if is_fresh_start:
                df = df.sortWithinPartitions("bucket", self._keys[0])
            else:
                df = df.hint("rebalance", "bucket")
        writer = df.write.options(maxRecordsPerFile=rows_per_file, **self.file_options)
        writer.partitionBy(partition_cols).parquet(version.path)

        retained_layers = {
            "full": [],
            "merged": _filter_layers_by_kind(layers, "full", "merged"),
            "changes": layers,
        }[kind]
        labels = (
            []
            if is_fresh_start
            else [
                *state["labels"].items(),
                *([(label, version.number)] if label else []),
            ]
        )
        version.notes.update(
            kind=kind,
            layers=[*retained_layers, _Layer(version.name, kind, n_buckets)],
            labels=dict(labels[-REMEMBERED_LABELS:]),
            generation=state["generation"] + is_fresh_start,
        )
        self.versions.commit(version)

    def _layers(self, before: str = "") -> list[_Layer]:
        state = _get_table_state(self.versions.newest())
        if before in state["labels"]:
            state = _get_table_state(
                self.versions.numbered(state["labels"][before] - 1)
            )
        return [_Layer(*layer) for layer in state["layers"]]

    def _overlay(
        self,
        layers: list[_Layer],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Apply the deltas to the snapshot. Filtering both sides first keeps the join as small as the result."""
        df = self._empty
        if snapshot_layers := _filter_layers_by_kind(layers, "full"):
            df = filter_rows(self._scan(snapshot_layers, buckets)).select(self._columns)
        if delta_layers := _filter_layers_by_kind(layers, "merged", "changes"):
            changes = filter_rows(self._scan(delta_layers, buckets))
            latest_changes = self._latest(changes) if len(delta_layers) > 1 else changes
            df = df.join(changes, self._keys, "left_anti").unionByName(
                latest_changes.filter("NOT _removed").select(self._columns)
            )
        return df.select(self._columns)

    def _scan(
        self, layers: list[_Layer], buckets: Collection[int] | None = None
    ) -> DataFrame:
        paths = []
        for layer in layers:
            path = f"{self.versions.root}/{layer.name}"
            if buckets is None or layer.n_buckets == 1:
                paths.append(path)
            else:
                bucket_dirs = {
                    f"bucket={bucket % layer.n_buckets}" for bucket in buckets
                }
                paths += [
                    f"{path}/{name}"
                    for name in Folder(self.spark, path).names()
                    if name in bucket_dirs
                ]
        reader = self.spark.read.schema(
            f"{self._schema}, _removed boolean, _version int"
        )
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _merged(self, layers: list[_Layer]) -> DataFrame:
        return self._latest(self._scan(_filter_layers_by_kind(layers, "changes")))

    def _latest(self, changes: DataFrame) -> DataFrame:
        return top_k(changes, self._keys, [F.desc("_version")], 1, "_age").drop("_age")

    def _bucket(self, n_buckets: int) -> Column:
        key_field = self._empty.schema[self._keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)), F.lit(n_buckets)
        )

    def _buckets_for(self, layers: list[_Layer]) -> int:
        return compute_bucket_count(
            sum(
                Folder(self.spark, f"{self.versions.root}/{layer.name}").size()
                for layer in layers
            )
        )


def compute_bucket_count(n_bytes: int) -> int:
    """Return a power-of-two bucket count, so a key's bucket in a finer layer determines its bucket in a coarser one."""
    return min(MAX_BUCKETS, 2 ** (n_bytes // BUCKET_BYTES).bit_length())


def _get_table_state(version: Version | None) -> dict:
    return version.notes if version else {"layers": [], "labels": {}, "generation": 0}


def _filter_layers_by_kind(layers: list[_Layer], *kinds: str) -> list[_Layer]:
    return [layer for layer in layers if layer.kind in kinds]


class PartitionedTable:
    """A table partitioned by one column, whose partitions can be overwritten independently.

    Each commit records the current directory of every partition. Partition values must be dates, numbers
    or simple strings. An unversioned directory, such as one created manually, is read as is.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        column: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.versions = VersionStore(spark, root)
        self._schema = schema
        self._column = column
        self._format = file_format
        self._empty = create_empty_df(spark, schema)

    def partitions(self) -> dict[str, str]:
        """Map each committed partition value, as a string, to its current directory."""
        latest = self.versions.newest()
        if latest is None:
            return self._subfolders(self.versions.root)
        return self.partitions_of(latest)

    def partitions_of(self, version: Version) -> dict[str, str]:
        """Map each partition value to its directory as of ``version``."""
        partition_versions = version.notes["partitions"].items()
        return {
            value: f"{self.versions.root}/{name}/{self._column}={value}"
            for value, name in partition_versions
        }

    def folders(self) -> list[str]:
        """Return the directories that hold the table's current rows."""
        latest = self.versions.newest()
        if latest is None:
            return sorted(self.partitions().values())
        return sorted(
            path
            for value, path in self.partitions_of(latest).items()
            if value not in latest.notes["empty"]
        )

    def read(self) -> DataFrame:
        """Read all committed partitions."""
        paths = self.folders()
        if not paths:
            return self._empty
        reader = self.spark.read.format(self._format).schema(self._schema)
        return (
            reader.option("basePath", self.versions.root)
            .load(paths)
            .select(self._empty.columns)
        )

    def replace(self, df: DataFrame, values: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate those in ``values`` that receive no rows."""
        self.versions.commit(self.draft(df, values))

    def draft(
        self, df: DataFrame, values: Iterable[object] = (), label: str = ""
    ) -> Version:
        """Stage a partition overwrite, which takes effect only if the returned version is committed."""
        version = self.versions.begin(label)
        df.select(self._empty.columns).write.format(self._format).partitionBy(
            self._column
        ).save(version.path)
        written = self._subfolders(version.path).keys()
        folder = Folder(self.spark, version.path)
        truncated = set(map(str, values)) - written
        for value in truncated:
            folder.make(f"{self._column}={value}")
        prev_version = self.versions.numbered(version.number - 1)
        prev_state = (
            prev_version.notes if prev_version else {"partitions": {}, "empty": []}
        )
        version.notes["partitions"] = prev_state["partitions"] | dict.fromkeys(
            sorted(written | truncated), version.name
        )
        version.notes["empty"] = sorted(set(prev_state["empty"]) - written | truncated)
        return version

    def _subfolders(self, path: str) -> dict[str, str]:
        folder = Folder(self.spark, path)
        prefix = f"{self._column}="
        return {
            name.removeprefix(prefix): folder.child(name)
            for name in folder.names(prefix)
        }


def write_versioned_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the latest version of a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with VersionStore(spark, root).writing() as version:
        df.write.parquet(version.path)
    return spark.read.schema(df.schema).parquet(version.path)


def list_superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """List the committed version directories under ``root`` that have been superseded twice and can be deleted.

    The previous copy of the data is retained for in-flight readers and retried batches.
    """
    versions = VersionStore(spark, root)
    n_snapshots = 0
    partition_copies = Counter()
    superseded = []
    existing_names = set(versions.names())
    for version in versions.newest_first():
        if "partitions" in version.notes:
            written_partitions = [
                value
                for value, name in version.notes["partitions"].items()
                if name == version.name
            ]
            is_retained = any(
                partition_copies[value] < 2 for value in written_partitions
            )
            partition_copies.update(written_partitions)
        else:
            is_retained = n_snapshots < 2
            n_snapshots += version.notes.get("kind", "full") == "full"
        if not is_retained and version.name in existing_names:
            superseded.append(version.path)
    return superseded
