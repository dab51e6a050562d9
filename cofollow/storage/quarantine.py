"""Quarantine malformed input for inspection instead of failing the job."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.files import Folder
from cofollow.storage.tables import create_empty_df
from cofollow.storage.versions import VersionStore, read_latest_versions


@dataclass(frozen=True)
class Quarantine:
    """A table of rejected rows, partitioned by source and run. A rerun overwrites its own partitions."""

    spark: SparkSession
    root: str
    run: str = "manual"

    def for_run(self, run: str) -> "Quarantine":
        """Return a copy of this quarantine that writes under the given run."""
        return replace(self, run=run)

    def set_aside(self, rejected_df: DataFrame, source: str) -> None:
        """Write ``raw_text, reason``, overwriting this run's rejected rows for ``source``."""
        lineage_cols = (F.lit(source).alias("source"), F.lit(self.run).alias("run"))
        with VersionStore(
            self.spark, f"{self.root}/source={source}/run={self.run}"
        ).writing() as version:
            rejected_df.select(*lineage_cols, "raw_text", "reason").write.parquet(
                version.path
            )

    def read(self) -> DataFrame:
        """Read ``source, run, raw_text, reason`` for all runs."""
        if not Folder(self.spark, self.root).exists():
            return create_empty_df(self.spark, schemas.REJECTS)
        return read_latest_versions(self.spark, self.root, schemas.REJECTS)
