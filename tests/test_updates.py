"""Tests for user upserts and follow edge updates."""

from hypothesis import given
from hypothesis import strategies as st

from cofollow import schemas
from cofollow.operators import follows, users
from tests.archives import make_df
from tests.compare import rows_of

EVENTS_SCHEMA = "src string, dst string, is_follow boolean, event_s bigint, seq bigint"


def test_activity_upsert_overwrites_unless_monotonic(spark):
    users_df = make_df(
        spark, [("a", 500, 9, 1), ("idle", 7, None, None)], schemas.USERS
    )
    batch_df = make_df(
        spark, [("a", 100), ("a", 300), ("new", 1)], "uid string, active_ms bigint"
    )
    upserted_df = users.upsert_activity(users_df, batch_df)
    assert rows_of(upserted_df) == [
        ("a", 300, 9, 1),
        ("idle", 7, None, None),
        ("new", 1, None, None),
    ]
    assert rows_of(users.upsert_activity(upserted_df, batch_df)) == rows_of(upserted_df)
    assert rows_of(users.upsert_activity(users_df, batch_df, monotonic=True))[0] == (
        "a",
        500,
        9,
        1,
    )


def test_level_upsert_keeps_latest_value_even_if_lower(spark):
    users_df = make_df(spark, [("a", 5, 9, 1)], schemas.USERS)
    rows = [
        ("a", 8, 10),
        ("a", 3, 11),
        ("a", 2, 11),
        ("on cutoff", 1, 10),
        ("stale", 1, 9),
    ]
    batch_df = users.filter_changed_levels(
        make_df(spark, rows, "uid string, user_level int, updated_ms bigint"), 10
    )
    assert rows_of(users.upsert_levels(users_df, batch_df)) == [
        ("a", 5, 3, 1),
        ("on cutoff", None, 1, None),
    ]


def test_only_follow_events_create_users(spark):
    events = make_df(
        spark,
        [("a", "b", True, 1, 1), ("a", "b", False, 2, 2), ("c", "d", False, 3, 3)],
        EVENTS_SCHEMA,
    )
    users_df = users.ensure_users(
        make_df(spark, [("a", 5, 9, 1)], schemas.USERS), events
    )
    assert rows_of(users_df) == [("a", 5, 9, 1), ("b", None, None, None)]


def test_late_follow_is_ignored_in_event_time_order_and_applied_in_arrival_order(spark):
    events = make_df(
        spark,
        [("a", "b", True, 10, 1), ("a", "b", False, 30, 2), ("a", "b", True, 20, 3)],
        EVENTS_SCHEMA,
    )
    assert rows_of(follows.compact_follow_events(events)) == [
        ("a", "b", False, 30, 2, True)
    ]
    assert rows_of(follows.compact_follow_events(events, follows.ARRIVAL_ORDER)) == [
        ("a", "b", True, 20, 3, False)
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.sampled_from("abc"),
            st.booleans(),
            st.none() | st.integers(0, 3),
        ),
        min_size=15,
    )
)
def test_compaction_matches_sequential_replay(spark, event_log):
    rows = [(*event, seq) for seq, event in enumerate(event_log)]
    expected_by_arrival = {(src, dst): is_follow for src, dst, is_follow, _, _ in rows}
    expected_by_event_time = {
        row[:2]: row[2]
        for row in sorted(rows, key=lambda row: -1 if row[3] is None else row[3])
    }
    events = make_df(spark, reversed(rows), EVENTS_SCHEMA)
    assert {
        row[:2]: row[2] for row in rows_of(follows.compute_edge_states(events))
    } == expected_by_arrival
    assert {
        row[:2]: row[2] for row in rows_of(follows.compact_follow_events(events))
    } == expected_by_event_time
