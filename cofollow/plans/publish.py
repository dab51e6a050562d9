"""Jobs that publish and prune recommendation lists in the serving store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cofollow.functions.calendar import day_key
from cofollow.operators.roles import MIN_LEVEL, select_eligible_candidates
from cofollow.operators.serving import (
    get_latest_servable_lists,
    prune_lists,
    build_serving_rows,
)
from cofollow.scaling.scratch import materialize_with_metrics
from cofollow.sources.list_stores import ListStore, publish_lists
from cofollow.sources.shards import read_rec_lists
from cofollow.storage.quarantine import Quarantine

log = logging.getLogger(__name__)


def run_publish(
    spark: SparkSession,
    lists_path: str,
    store: ListStore,
    quarantine: Quarantine,
    published_at: datetime,
) -> DataFrame:
    """Publish a directory of list files to the store with a 30-day TTL from ``published_at``.

    The latest servable list for each user is kept. Single-item lists are skipped and do not overwrite the
    served list; lines without exactly two fields are quarantined. Return the entries that were written.
    """
    rec_lists = read_rec_lists(
        spark, lists_path, quarantine.for_run(f"publish-{day_key(published_at.date())}")
    )
    entries = build_serving_rows(get_latest_servable_lists(rec_lists, "position"))
    publish_lists(entries, store, published_at)
    return entries


def run_prune(
    served_lists: DataFrame,
    users: DataFrame,
    store: ListStore,
    since_ms: int,
    min_level: int = MIN_LEVEL,
) -> DataFrame:
    """Remove streamers who are no longer candidates from ``served_lists``, the store's unexpired entries.

    Only changed lists are written. They keep their expiry time, or are deleted if too short to serve.
    Return the pruning result for each list.
    """
    pruned_lists, metrics = materialize_with_metrics(
        prune_lists(
            served_lists, select_eligible_candidates(users, since_ms, min_level)
        ),
        n_items="coalesce(sum(n_removed), 0)",
        n_lists="count_if(NOT keep_serving)",
    )
    changed_lists = pruned_lists.filter("n_removed > 0 OR NOT keep_serving")
    store.write(
        changed_lists.selectExpr(
            "cache_key", "IF(keep_serving, rec_uids, array()) AS rec_uids", "expires_at"
        )
    )
    log.info("removed %(n_items)d items and %(n_lists)d lists", metrics)
    return pruned_lists
