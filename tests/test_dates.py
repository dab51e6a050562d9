from datetime import UTC, date, datetime

import pytest

from cofollow.functions.calendar import get_date_range, get_reporting_week
from cofollow.operators import dates
from tests.archives import make_df
from tests.compare import rows_of

MONDAY_MS = 1_705_881_600_000
# 02:30 on this date is valid in UTC but falls in the DST gap of the test session's time zone.
DST_GAP_CASE = ("2024-03-10 02:30:00", 1_710_037_800_000)


def make_text_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "text string")


def test_parses_datetime_strings_to_epoch_ms(spark):
    expected = {
        "2024-01-22 00:00:00": MONDAY_MS,
        "2024-02-30 00:00:00": None,
        "2024-01-22": None,
        "": None,
        None: None,
    }
    expected.update([DST_GAP_CASE])
    assert (
        dict(rows_of(dates.with_epoch_ms(make_text_df(spark, *expected), "text")))
        == expected
    )
    malformed = dict.fromkeys(['"2024-01-22 00:00:00"', "2024-01-22 00:00:00\tx"])
    assert (
        dict(rows_of(dates.with_epoch_ms(make_text_df(spark, *malformed), "text")))
        == malformed
    )
    shanghai_df = dates.with_epoch_ms(
        make_text_df(spark, "2024012208"), "text", "yyyyMMddHH", "Asia/Shanghai"
    )
    assert shanghai_df.first()[1] == MONDAY_MS
    assert (
        dates.with_epoch_ms(
            make_text_df(spark, "20240122"), "text", "yyyyMMdd"
        ).first()[1]
        == MONDAY_MS
    )


def test_formats_epoch_seconds_and_milliseconds(spark):
    expected = {
        "1705881600": "2024-01-22 00:00:00",
        "1705881600999": "2024-01-22 00:00:00",
        "99999999999": "5138-11-16 09:46:39",
        "100000000000": "1973-03-03 09:46:40",
        str(DST_GAP_CASE[1]): DST_GAP_CASE[0],
        "-1": None,
        "9" * 18: None,
        "soon": None,
    }
    assert (
        dict(rows_of(dates.with_formatted_time(make_text_df(spark, *expected), "text")))
        == expected
    )
    shanghai_df = dates.with_formatted_time(
        make_text_df(spark, "1705881600"), "text", "d MMM, HH:mm", "Asia/Shanghai"
    )
    assert shanghai_df.first().time_text == "22 Jan, 08:00"


def test_week_ends_on_sunday_and_month_ends_on_leap_day(spark):
    day_df = make_df(spark, [(date(2024, 2, 4),)], "day date")
    result_df = dates.with_shifted_date(
        dates.with_month_bounds(dates.with_week_bounds(day_df, "day"), "day"),
        "day",
        -35,
    )
    assert result_df.first()[1:] == (
        date(2024, 1, 29),
        date(2024, 2, 4),
        date(2024, 2, 1),
        date(2024, 2, 29),
        "20231231",
    )


@pytest.mark.parametrize(("day", "monday"), [(27, 15), (28, 22), (29, 22), (31, 22)])
def test_reporting_week_ends_on_the_latest_sunday(day, monday):
    week = get_reporting_week(date(2024, 1, day))
    assert (week.start, week.end, week.key) == (
        date(2024, 1, monday),
        date(2024, 1, monday + 6),
        f"202401{monday}",
    )


def test_with_reporting_week_matches_get_reporting_week(spark):
    days = get_date_range(date(2024, 3, 20), date(2024, 4, 15))
    result_df = dates.with_reporting_week(
        make_df(spark, [(day,) for day in days], "day date"), "day", "Europe/Berlin"
    )
    weeks = {day: get_reporting_week(day, "Europe/Berlin") for day in days}
    assert rows_of(result_df) == [
        (day, week.start, week.end, week.key, week.since_ms)
        for day, week in weeks.items()
    ]


def test_run_time_defaults_to_now(spark):
    row = dates.with_run_time(make_text_df(spark, "a")).first()
    assert abs(row.run_ms / 1000 - datetime.now(UTC).timestamp()) < 600
    assert row.run_stamp == datetime.fromtimestamp(row.run_ms // 1000, UTC).strftime(
        "%Y%m%d%H%M"
    )
