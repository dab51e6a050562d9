"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and gives the planner
accurate size statistics, so that a downstream join broadcasts it only if it is actually small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cofollow.files import TemporaryFolder

_current_scratch_dir: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="cofollow-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch directory, or the checkpoint directory if none is set."""
    return f"{_current_scratch_dir.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the ``with`` block on exit.

    Write final results inside the block, since a DataFrame may still depend on those tables.
    """
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    try:
        with _use_scratch_dir(scratch_dir):
            yield
    finally:
        scratch_dir.remove()


@contextmanager
def _use_scratch_dir(space: TemporaryFolder) -> Iterator[None]:
    token = _current_scratch_dir.set(space.path)
    try:
        yield
    finally:
        _current_scratch_dir.reset(token)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once. ``options`` are passed to the writer."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects the given SQL aggregates during the next action."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        ),
        observation,
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate SQL aggregates over it in the same pass."""
    observed, observation = observe_metrics(df, **aggregates)
    return materialize(observed), observation.get


class IterationState:
    """Checkpointed state of an iterative algorithm. Each checkpoint is deleted once the next one is written."""

    def __init__(self) -> None:
        self._space: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state. The previous state is deleted and can no longer be read."""
        spark = df.sparkSession
        scratch_dir = TemporaryFolder(
            spark, _current_scratch_dir.get() or get_checkpoint_dir(spark)
        )
        with _use_scratch_dir(scratch_dir):
            materialized = materialize(df)
        if self._space:
            self._space.remove()
        self._space = scratch_dir
        return materialized

    def advance_with(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Advance to the next state and evaluate SQL aggregates over it in the same pass."""
        observed, observation = observe_metrics(df, **aggregates)
        return self.advance(observed), observation.get
