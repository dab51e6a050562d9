"""Build and maintain recommendation lists in the app's serving format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The app looks up a list by this prefix plus its owner's id, and needs at least two items to display it.
KEY_PREFIX = "cache:guide:recommend:friends:"
MIN_ITEMS = 2
TTL_S = 2_592_000


def build_serving_rows(
    lists: DataFrame,
    prefix: str = KEY_PREFIX,
    min_items: int = MIN_ITEMS,
    ttl_s: int = TTL_S,
) -> DataFrame:
    """Return ``cache_key, rec_uids, ttl_s`` for lists with at least ``min_items`` items."""
    return lists.filter(F.size("rec_uids") >= min_items).select(
        F.concat(F.lit(prefix), "uid").alias("cache_key"),
        "rec_uids",
        F.lit(ttl_s).alias("ttl_s"),
    )


def get_latest_servable_lists(lists: DataFrame, order_col: str) -> DataFrame:
    """Return ``uid, rec_uids`` for each owner's last list by ``order_col``, among those long enough to display."""
    servable_lists = lists.filter(F.size("rec_uids") >= MIN_ITEMS)
    return servable_lists.groupBy("uid").agg(
        F.max_by("rec_uids", order_col).alias("rec_uids")
    )


def is_unexpired(as_of: Column) -> Column:
    """Return whether a stored entry is unexpired at ``as_of``. Entries with a null ``expires_at`` never expire."""
    return F.col("expires_at").isNull() | (F.col("expires_at") > as_of)


def extract_list_owners(
    cache_entries: DataFrame, prefix: str = KEY_PREFIX
) -> DataFrame:
    """Filter the cache entries to recommendation lists and extract each ``owner`` from its key."""
    key = F.col("cache_key")
    return cache_entries.filter(key.startswith(prefix)).withColumn(
        "owner", F.substr(key, F.lit(len(prefix) + 1))
    )


def explode_list_items(lists: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each list into one row per distinct ``rec_uid``, with its first ``list_position`` (1-based)."""
    first_positions_expr = (
        "transform(array_distinct(rec_uids), item -> "
        "named_struct('rec_uid', item, 'list_position', int(array_position(rec_uids, item))))"
    )
    return lists.selectExpr(*passthrough_cols, f"inline({first_positions_expr})")


def collect_list_items() -> Column:
    """Return an aggregate expression that collects ``explode_list_items`` rows back into ``rec_uids``."""
    return F.expr(
        "sort_array(collect_list(struct(list_position, rec_uid))).rec_uid AS rec_uids"
    )


def prune_lists(cache_entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Remove duplicates, self-recommendations and items that are no longer candidates from each served list.

    Returns ``cache_key, rec_uids, n_removed, keep_serving, expires_at``.
    """
    lists = extract_list_owners(cache_entries)
    items = explode_list_items(lists, "cache_key", "owner").filter("rec_uid != owner")
    eligible_items = items.join(
        candidates.selectExpr("uid AS rec_uid"), "rec_uid", "left_semi"
    )
    filtered_lists = eligible_items.groupBy("cache_key").agg(collect_list_items())
    list_metadata = lists.selectExpr(
        "cache_key", "size(rec_uids) AS n_before", "expires_at"
    )
    pruned = list_metadata.join(filtered_lists, "cache_key", "left").withColumn(
        "rec_uids", F.expr("coalesce(rec_uids, array())")
    )
    return pruned.selectExpr(
        "cache_key",
        "rec_uids",
        "n_before - size(rec_uids) AS n_removed",
        f"size(rec_uids) >= {MIN_ITEMS} AS keep_serving",
        "expires_at",
    )
