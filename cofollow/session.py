"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Splitting a hot account's skewed partition is worth an extra shuffle after the join.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code once and reuse it across iterations and streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    name: str = "cofollow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``SETTINGS`` affects only performance, never results."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> SparkSession:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    spark.conf.set(_FORCE_SKEW_JOIN_KEY, spark.conf.get(_FORCE_SKEW_JOIN_KEY, "true"))
    return spark
