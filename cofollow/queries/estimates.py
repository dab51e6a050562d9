"""Approximate queries based on sampling and bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.queries.archive import Archive
from cofollow.sketches import audiences, counting
from cofollow.storage.tables import write_versioned_table


def approx_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the weekly recommendation lists by sampling fans with a high out-degree."""
    return audiences.approx_recommend(Archive(spark, folder).audience())


def approx_similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Find streamer pairs with highly similar audiences, such as alternate accounts."""
    return audiences.find_similar_audiences(Archive(spark, folder).audience())


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's two-hop reach: its fans and their fans."""
    return counting.estimate_two_hop_reach(Archive(spark, folder).follows())


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users per country by merging stored daily sketches."""
    archive = Archive(spark, folder)
    sketches = counting.build_daily_user_sketches(archive.activity(details=True))
    return counting.estimate_active_users(
        write_versioned_table(sketches, archive.scratch("sketches"))
    )


def approx_broadcast_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of broadcast duration, viewers, watch time and gift income by area and grade."""
    return counting.estimate_broadcast_quantiles(
        Archive(spark, folder).ratings(details=True)
    )


def approx_hot_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: accounts that send or receive at least 0.5% of all follow and unfollow events."""
    return counting.find_heavy_hitters(Archive(spark, folder).events())
