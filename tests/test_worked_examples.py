"""Check reports and streams against hand-computed results, using synthetic inputs at each rule's boundaries."""

from datetime import UTC, date, datetime, timedelta

import pytest

from cofollow.operators.serving import KEY_PREFIX
from cofollow.queries.catalog import QUERIES
from tests.archives import (
    SINCE_MS,
    START_S,
    YESTERDAY,
    make_activity_line,
    messages,
    make_payload,
    make_rating_line,
    write_archive,
)
from tests.compare import rows_of

START = datetime.fromtimestamp(START_S, UTC)

# Users a to d are seeds, and all except a are candidates. Overlaps above 2: a-b = 4, a-c = 3 and b-c = 3.
STREAMERS = [
    ("a", SINCE_MS, 15, None),
    ("b", SINCE_MS, 10, 1),
    ("c", SINCE_MS, 4, 1),
    ("d", SINCE_MS, 4, 1),
]
VIEWERS = [("1", SINCE_MS, None, None), ("4", SINCE_MS + 2, 1, None)]
VIEWERS += [(uid, SINCE_MS + 1, None, None) for uid in "2356"]
FOLLOWS_BY_USER = {
    "1": "abc",
    "2": "abc",
    "3": "abc",
    "4": "ab",
    "5": "ad",
    "a": "c",
    "idle": "abcd",
}
GRAPH_TABLES = {
    "graph_users": [*STREAMERS, *VIEWERS, ("idle", SINCE_MS - 1, 20, 1)],
    "graph_follows": [
        (src, dst) for src, followed in FOLLOWS_BY_USER.items() for dst in followed
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, events=(), **tables):
        default_tables = {
            "follow_messages": messages(make_payload(*event) for event in events)
        }
        return rows_of(
            QUERIES[name](spark, write_archive(tmp_path, default_tables | tables))
        )

    return run_query


def test_follow_intervals_open_and_close_by_event_time(run):
    events = [
        ("f", "a", 30),
        ("f", "a", 5, False),
        ("f", "a", 10),
        ("f", "a", 15),
        ("f", "a", 20, False),
    ]
    events += [
        ("f", "a", 25, False),
        ("g", "a", 7),
        ("g", "a", 7, False),
        ("h", "a", None),
    ]
    assert run("follow_spells", events) == [
        ("f", "a", 1, 10, 20),
        ("f", "a", 2, 30, None),
        ("g", "a", 1, 7, 7),
    ]


def test_follower_growth_counts_only_edge_state_changes(run):
    midnight = START + timedelta(days=1)
    first_day_events = [("old", True), ("new", True), ("new", True), ("never", False)]
    events = [(midnight - timedelta(seconds=1), *event) for event in first_day_events]
    events += [
        (midnight, "old", False),
        (midnight, "new", False),
        (midnight, "a", True),
    ]
    rows = [
        (seq, None, ts, make_payload(src, "a", follow=is_follow))
        for seq, (ts, src, is_follow) in enumerate(events)
    ]
    assert run(
        "follower_growth_daily", follow_messages=rows, graph_follows=[("old", "a")]
    ) == [
        ("a", date(2024, 1, 24), 1, 0, 2),
        ("a", date(2024, 1, 25), 1, 2, 1),
    ]


def test_churn_requires_half_of_ten_follows_removed_within_one_day(run):
    followed_s = [0, 1, 3599, 3600, *range(100_000, 700_000, 100_000)]
    delays = {"churner": [0, 1, 2, 3, 86_400], "patient": [0, 1, 2, 3, 86_401, -1]}
    events = [(src, f"s{n}", ts) for src in delays for n, ts in enumerate(followed_s)]
    events += [
        (src, f"s{n}", followed_s[n] + delay, False)
        for src in delays
        for n, delay in enumerate(delays[src])
    ]
    assert run("follow_churn_accounts", events) == [("churner", 10, 5, 3)]


def test_conversion_window_is_one_second_to_one_hour_after_impression(run):
    served_lists = [(KEY_PREFIX + "a", ["b", "b", "c"], START + timedelta(seconds=10))]
    follows = {
        "f": {"a": 0, "b": 3600, "c": 3601},
        "g": {"a": 9, "b": 10, "c": 9},
        "too late": {"a": 10, "b": 11},
    }
    events = [
        (src, dst, START_S + delay_s)
        for src, delays in follows.items()
        for dst, delay_s in delays.items()
    ]
    assert run("served_list_conversion", events, served_lists=served_lists) == [
        (1, 2, 2, 1.0),
        (3, 2, 0, 0.0),
    ]


def test_evaluation_averages_over_users_with_new_follows(run):
    # Viewer 5 is recommended b, then c. Viewer 6 has no list. The ground truth excludes the last three follows.
    events = [("5", "c"), ("6", "b"), ("1", "b"), ("6", "a"), ("idle", "d")]
    assert run("evaluate_recommendations", events, **GRAPH_TABLES) == [
        (1, 2, 0, 0.0, 0.0, 0.0),
        *((k, 2, 1, pytest.approx(1 / k / 2), 0.5, 0.25) for k in (5, 10, 30)),
    ]


def test_sweep_applies_each_threshold_to_seeds_and_candidates(run):
    metrics_by_thresholds = {
        row[:2]: row[2:] for row in run("sweep_thresholds", **GRAPH_TABLES)
    }
    assert len(metrics_by_thresholds) == 16
    assert metrics_by_thresholds[1, 0] == (5, 3, 3, 1, 0, 5)
    assert (
        metrics_by_thresholds[4, 1] == metrics_by_thresholds[4, 2] == (4, 3, 3, 1, 0, 4)
    )
    assert metrics_by_thresholds[4, 5] == (4, 3, 0, 0, 0, 0)
    assert metrics_by_thresholds[10, 2] == (2, 1, 1, 0, 0, 1)
    assert metrics_by_thresholds[15, 0] == (1, 0, 0, 0, 0, 0)


def test_exposure_counts_potential_new_followers(run):
    assert run("candidate_exposure", **GRAPH_TABLES) == [
        ("b", 2, 2, 1, 2),
        ("c", 2, 1, 1, 2),
        ("d", 0, 0, None, 0),
    ]


def test_short_lists_are_filled_from_the_latest_country(run):
    activity = [
        ("a", 1, "de"),
        ("b", 1, "FR"),
        ("b", 1, "DE"),
        ("c", 1, "DE"),
        ("c", 2, "US"),
    ]
    activity += [("d", 1, "DE"), ("d", 2, "")]
    lines = [
        (YESTERDAY, make_activity_line(uid, ts, countryCode=country))
        for uid, ts, country in activity
    ]
    assert run("fill_short_lists", activity_lines=lines, **GRAPH_TABLES) == [
        ("a", "b", 1, "overlap"),
        ("a", "c", 2, "overlap"),
        ("a", "d", 3, "country"),
        ("b", "c", 1, "overlap"),
        ("b", "d", 2, "country"),
        ("c", "b", 1, "overlap"),
        ("d", "b", 1, "country"),
    ]


def test_explanations_list_most_recently_active_shared_followers(run):
    assert run("explain_recommendations", **GRAPH_TABLES) == [
        ("a", "b", 4, ["4", "2", "3"], False, False),
        ("a", "c", 3, ["2", "3", "1"], True, False),
        ("b", "c", 3, ["2", "3", "1"], False, True),
        ("c", "b", 3, ["2", "3", "1"], False, True),
    ]


def test_co_follow_rules_require_minimum_support_of_ten(run):
    follow_sets = ["abc"] * 10 + ["abd"] * 9 + ["ab"]
    users = STREAMERS + [(f"f{n}", SINCE_MS, None, None) for n in range(20)]
    follows = [
        (f"f{n}", dst) for n, followed in enumerate(follow_sets) for dst in followed
    ]
    assert run("co_follow_rules", graph_users=users, graph_follows=follows) == [
        ("a", "b", "c", 10, 0.5, pytest.approx(0.5 / (10 / 24))),
        ("a", "c", "b", 10, 1.0, pytest.approx(1 / (20 / 24))),
    ]


def test_backtest_includes_rating_for_thirty_days_starting_next_day(run):
    days = [date(2023, 12, 26), date(2024, 1, 10), date(2024, 1, 19)]
    lines = [(day, make_rating_line("c", "A", ts)) for ts, day in enumerate(days)]
    lines += [(day, make_rating_line("d", "A", 1)) for day in days]
    qualified = run("backtest_rating_rules", rating_lines=lines, **GRAPH_TABLES)
    assert qualified == [("c", 6, date(2024, 1, 20), date(2024, 1, 25), 2)]


def test_broadcast_interval_bounds_are_inclusive(run):
    lines = [
        (YESTERDAY, make_rating_line("a", "A", end, length=length))
        for end, length in [(200, 100), (200, 0), (900, 5)]
    ]
    events = [("f", "a", ts) for ts in (99, 100, 100, 200, 201)] + [
        ("f", "a", 200, False),
        ("f", "b", 150),
    ]
    assert run("follows_during_broadcasts", events, rating_lines=lines) == [
        ("a", 100, 200, 2, 1),
        ("a", 200, 200, 1, 1),
        ("a", 895, 900, 0, 0),
    ]


def test_rolling_windows_end_on_report_date(run):
    new_year_s = 1_704_067_200
    activity = [
        ("eve", new_year_s - 1),
        ("day", new_year_s * 1000),
        ("day", new_year_s + 5),
    ]
    lines = [(YESTERDAY, make_activity_line(uid, ts)) for uid, ts in activity]
    counts_by_day = {
        day.day: counts
        for day, *counts in run("rolling_active_users", activity_lines=lines)
    }
    expected = {
        1: [1, 2, 2],
        6: [0, 2, 2],
        7: [0, 1, 2],
        8: [0, 0, 2],
        29: [0, 0, 2],
        30: [0, 0, 1],
    }
    assert (
        len(counts_by_day) == 30
        and {day: counts_by_day[day] for day in expected} == expected
    )


def test_pagerank_redistributes_dangling_node_scores(run):
    # If the two accounts without followers each score x, the third scores 1.85x, and the scores sum to 1.
    scores = dict(
        run(
            "follow_pagerank",
            graph_users=[("alone", None, None, None)],
            graph_follows=[("fan", "star")],
        )
    )
    assert scores == pytest.approx(
        {"alone": 1 / 3.85, "fan": 1 / 3.85, "star": 1.85 / 3.85}
    )


def test_hits_scores_match_expected_fibonacci_ratios(run):
    follows = [("1", "a"), ("1", "b"), ("2", "a"), ("idle", "b")]
    assert run(
        "hubs_and_authorities",
        graph_users=GRAPH_TABLES["graph_users"],
        graph_follows=follows,
    ) == [
        ("1", pytest.approx(17711 / 28657, rel=1e-12), 0),
        ("2", pytest.approx(10946 / 28657, rel=1e-12), 0),
        ("a", 0, pytest.approx(10946 / 17711, rel=1e-12)),
        ("b", 0, pytest.approx(6765 / 17711, rel=1e-12)),
    ]


def test_trending_window_includes_start_and_excludes_end(run):
    events = [
        ("f", "b", START_S),
        ("f", "b", START_S + 1),
        ("g", "b", START_S + 3599),
        ("f", "a", START_S + 3600),
    ]
    windows = run("stream_trending_streamers", events)
    ranking = [
        ((start - START) // timedelta(minutes=1), *rest) for start, *rest in windows
    ]
    assert ranking == [
        *((minute, "b", 1, 1) for minute in (-45, -30, -15)),
        (0, "b", 2, 1),
        *(
            row
            for minute in (15, 30, 45)
            for row in [(minute, "a", 1, 1), (minute, "b", 1, 2)]
        ),
        (60, "a", 1, 1),
    ]


def test_follow_back_window_is_one_second_to_one_day_after_follow(run):
    follow_backs = [
        ("b", "a", START_S + delay_s) for delay_s in (0, 1, 1, 86_400, 86_401)
    ]
    matches = run(
        "stream_follow_backs", [("a", "b", START_S), ("a", "a", START_S), *follow_backs]
    )
    assert matches == [
        ("a", "b", START_S, START_S + 1),
        ("a", "b", START_S, START_S + 86_400),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(run):
    timestamps = [
        SINCE_MS // 1000,
        SINCE_MS,
        SINCE_MS + 1_800_000,
        SINCE_MS + 3_600_001,
    ]
    assert run(
        "stream_activity_sessions",
        activity_lines=[(YESTERDAY, make_activity_line("a", ts)) for ts in timestamps],
    ) == [
        ("a", SINCE_MS, SINCE_MS + 1_800_000, 2),
        ("a", SINCE_MS + 3_600_001, SINCE_MS + 3_600_001, 1),
    ]
