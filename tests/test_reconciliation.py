"""Reconciliation tests covering each type of mismatch between a store and its source, using synthetic rows."""

from datetime import timedelta

from cofollow import schemas
from cofollow.analytics.reconciliation import (
    reconcile_activity,
    reconcile_follows,
    reconcile_served_lists,
)
from cofollow.operators.parsing import parse_follow_events
from cofollow.operators.serving import KEY_PREFIX
from tests.archives import RUN_START, make_df, messages, make_payload
from tests.compare import rows_of


def test_reconcile_follows_uses_latest_message_before_snapshot(spark):
    events = [
        ("lost", True),
        ("kept", True),
        ("undone", True),
        ("undone", False),
        ("stuck", False),
        ("too late", True),
    ]
    rows = messages(
        make_payload("fan", dst, follow=is_follow) for dst, is_follow in events
    )
    follows = make_df(
        spark, [("fan", "kept"), ("fan", "stuck"), ("fan", "older")], schemas.FOLLOWS
    )
    mismatches = reconcile_follows(
        follows,
        parse_follow_events(make_df(spark, rows, schemas.MESSAGES)),
        as_of=rows[-1][2],
    )
    assert rows_of(mismatches) == [
        ("fan", "lost", 1, "missing"),
        ("fan", "stuck", 5, "lingering"),
    ]


def test_reconcile_served_lists_reports_every_status(spark):
    items = ["a", "b"]
    future_expiry = RUN_START + timedelta(seconds=1)
    published = [
        (uid, items) for uid in ("absent", "expired", "fine", "reordered", "twice")
    ]
    served = [
        (KEY_PREFIX + "expired", items, RUN_START),
        (KEY_PREFIX + "fine", items, future_expiry),
        (KEY_PREFIX + "old", items, None),
        (KEY_PREFIX + "reordered", items[::-1], future_expiry),
        (KEY_PREFIX + "twice", items * 2, future_expiry),
        ("cache:other:absent", items, future_expiry),
    ]
    lists = make_df(spark, published, "uid string, rec_uids array<string>")
    assert rows_of(
        reconcile_served_lists(
            lists, make_df(spark, served, schemas.SERVED_LISTS), RUN_START
        )
    ) == [
        ("absent", "missing", False),
        ("expired", "missing", False),
        ("fine", "served", False),
        ("old", "left_over", True),
        ("reordered", "different", False),
        ("twice", "doubled", False),
    ]


def test_reconcile_activity_reports_stale_or_missing_users_only_if_active_in_window(
    spark,
):
    stored = {"current": 100, "idle": 50, "put back": 99, "wrong clock": 50}
    users = make_df(
        spark,
        [(uid, last_ms, None, None) for uid, last_ms in stored.items()],
        schemas.USERS,
    )
    logged = [
        ("current", 150),
        ("idle", 99),
        ("put back", 100),
        ("unknown", 199),
        ("wrong clock", 200),
    ]
    mismatches = reconcile_activity(
        users, make_df(spark, logged, "uid string, active_ms bigint"), 100, 200
    )
    assert rows_of(mismatches) == [("put back", 99, 100), ("unknown", None, 199)]
