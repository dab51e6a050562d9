from datetime import date, timedelta

import pytest

from cofollow import schemas
from cofollow.functions.calendar import get_trailing_days
from cofollow.plans import flags
from tests.archives import make_df, make_rating_line, write_log_file
from tests.compare import rows_of

RUN_DATE = date(2024, 1, 31)
DAY = date(2024, 1, 30)

# name: (ratings from newest to oldest, level, flagged)
FLAG_CASES = {
    "three B at the gate": ("BBB", 15, True),
    "three B below the gate": ("BBB", 14, False),
    "two A ignore the third": ("AAD", 4, True),
    "two A below the gate": ("AAD", 3, False),
    "only two ratings": ("AA", 20, False),
    "three B only and too low": ("ABA", 10, False),
    "fails both": ("ACA", 20, False),
    "fourth is ignored": ("BABD", 15, True),
    "unknown and missing pass": (["S", None, "C"], 4, True),
    "lower case passes": (["b", "", "D"], 4, True),
    "letter inside a rating": (["A", "A,C", "A"], 20, False),
    "zero is no rating": (["A", "0", "A"], 20, False),
    "no level": ("AAA", None, False),
}


def make_rating_history(uid, ratings="AAA"):
    return [
        make_rating_line(uid, rating, 1000 - age) for age, rating in enumerate(ratings)
    ]


def collect_flags(users):
    return dict(rows_of(users.select("uid", "flag")))


def test_flag_rules(spark):
    users = make_df(
        spark,
        [(name, 1, level, 1) for name, (_, level, _) in FLAG_CASES.items()],
        schemas.USERS,
    )
    lines = [
        (DAY, line)
        for name, (ratings, _, _) in FLAG_CASES.items()
        for line in make_rating_history(name, ratings) + make_rating_history("stranger")
    ]
    refreshed = flags.refresh_flags(users, make_df(spark, lines, schemas.DAILY_LINES))
    assert collect_flags(refreshed) == {
        name: int(flagged) for name, (_, _, flagged) in FLAG_CASES.items()
    }


def test_deduplicates_only_identical_rating_lines(spark):
    users = make_df(
        spark, [("copied", 1, 4, None), ("varied", 1, 4, None)], schemas.USERS
    )
    lines = [make_rating_line("copied", "A", 5)] * 3 + [
        make_rating_line("varied", "A", 5, gold=gold) for gold in range(3)
    ]
    refreshed = flags.refresh_flags(
        users, make_df(spark, [(DAY, line) for line in lines], schemas.DAILY_LINES)
    )
    assert collect_flags(refreshed) == {"copied": None, "varied": 1}


def test_refresh_fails_on_missing_partition_unless_skipped(
    spark, graph, quarantine, tmp_path
):
    graph.users.replace(
        make_df(spark, [("old", 1, 4, 1), ("new", 1, 4, None)], schemas.USERS)
    )
    ratings_root = write_log_file(
        tmp_path / "ratings", DAY, [*make_rating_history("new"), "not json"]
    )
    write_log_file(tmp_path / "ratings", RUN_DATE, make_rating_history("old"))
    write_log_file(
        tmp_path / "ratings", RUN_DATE - timedelta(days=31), make_rating_history("old")
    )
    for day in get_trailing_days(DAY, 30)[1:-1]:
        write_log_file(tmp_path / "ratings", day, [])

    with pytest.raises(FileNotFoundError, match="20240101"):
        flags.run_flag_refresh(graph, ratings_root, quarantine, RUN_DATE)
    assert collect_flags(graph.users.read()) == {"old": 1, "new": None}

    flags.run_flag_refresh(graph, ratings_root, quarantine, RUN_DATE, skip_missing=True)
    assert collect_flags(graph.users.read()) == {"old": 0, "new": 1}
    assert len(graph.users.versions.names()) == 2
    assert rows_of(quarantine.read()) == [
        ("rating_lines", "flags-20240131", "not json", "malformed")
    ]


def test_missing_root_fails_before_writing_even_with_skip_missing(
    graph, quarantine, tmp_path
):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        flags.run_flag_refresh(
            graph, str(tmp_path / "mistyped"), quarantine, RUN_DATE, skip_missing=True
        )
    assert not graph.users.exists()


def test_reset_fails_if_users_remain_flagged(spark, graph, monkeypatch):
    graph.users.replace(make_df(spark, [("a", 1, 4, 1)], schemas.USERS))
    monkeypatch.setattr(flags, "reset_flags", lambda users: users)
    with pytest.raises(RuntimeError, match="1 users are still flagged"):
        flags.run_flag_reset(graph)
