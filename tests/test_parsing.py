"""Parser tests using synthetic input, including deliberately malformed lines."""

from cofollow import schemas
from cofollow.operators import parsing
from tests.archives import (
    make_activity_line,
    make_df,
    make_level_line,
    messages,
    make_payload,
    make_rating_line,
)
from tests.compare import rows_of


def make_lines_df(spark, raw_lines):
    return make_df(spark, [(line,) for line in raw_lines], "raw_line string")


def collect_rejection_reasons(df, source):
    return dict(
        rows_of(parsing.get_rejected_rows(df, source).select("raw_text", "reason"))
    )


def test_parse_activity(spark):
    valid_lines = [
        make_activity_line("a", "5"),
        make_activity_line(42, -7),
        make_activity_line(" a", "9" * 18),
    ]
    expected_rejections = {
        "": "empty",
        " ": "malformed",
        "[]": "malformed",
        '{"uid":"a","UnixtimeStamp":"5"': "malformed",
        '{"UID":"a","UnixtimeStamp":"5"}': "no_id",
        make_activity_line("", None): "no_id",
        **{
            make_activity_line("a", ts): "bad_time"
            for ts in (None, "", " 5", "5\n", "+5", 5.0, "٥", "9" * 19)
        },
    }
    lines = make_lines_df(spark, [*valid_lines, *expected_rejections])
    parsed = parsing.parse_activity(lines).select("uid", "active_ms")
    assert rows_of(parsed) == [(" a", 10**18 - 1), ("42", -7), ("a", 5)]
    assert collect_rejection_reasons(lines, "activity_lines") == expected_rejections


def test_parse_levels(spark):
    valid_lines = [
        make_level_line(" a\x01", " 7 ", "1970-1-1 0:0:9.5", "NULL") + "\t\t",
        make_level_line("b", -1, *["1970-01-02 00:00:00"] * 2),
    ]
    expected_rejections = {
        make_level_line("a", 1)[:-1]: "malformed",
        make_level_line("a", 1)[:-2]: "malformed",
        make_level_line("a", 1) + "\t0": "malformed",
        make_level_line(" ", "x", "x"): "no_id",
        make_level_line("a", "x", "2024-02-30 00:00:00"): "bad_time",
        make_level_line("a", 1, "2024-01-30"): "bad_time",
        make_level_line("a", 1, "2024-01-30 24:00:00"): "bad_time",
        make_level_line("a", "\\N"): "bad_level",
        make_level_line("a", 10**9): "bad_level",
    }
    lines = make_lines_df(spark, [*valid_lines, *expected_rejections])
    assert rows_of(parsing.parse_levels(lines)) == [
        ("a", 7, None, 9000),
        ("b", -1, 86_400_000, 86_400_000),
    ]
    assert collect_rejection_reasons(lines, "level_lines") == expected_rejections


def test_level_timestamps_are_parsed_in_given_timezone(spark):
    parsed = parsing.parse_levels(
        make_lines_df(spark, [make_level_line("a", 1, "2024-01-22 08:00:00")]),
        "Asia/Shanghai",
    )
    assert parsed.first().updated_ms == 1_705_881_600_000


def test_rating_zero_is_skipped_but_not_rejected(spark):
    bad_time_line = make_rating_line("a", "A", "pending")
    raw_lines = [
        make_rating_line("a", None, "5", id=10**19),
        make_rating_line("a", "0", 5),
        make_rating_line(None, 0, None),
        bad_time_line,
    ]
    lines = make_lines_df(spark, raw_lines)
    assert rows_of(parsing.parse_ratings(lines)) == [(str(10**19), "a", None, 5)]
    assert collect_rejection_reasons(lines, "rating_lines") == {
        bad_time_line: "bad_time"
    }


def test_other_message_types_are_skipped_but_not_rejected(spark):
    payloads = [
        make_payload(0, "b ", "7"),
        make_payload("a", "b", "soon", False),
        make_payload("a", "b", type="USER_RELATION_FOLLOW"),
        "{}",
    ]
    messages_df = make_df(
        spark,
        messages([*payloads, None, "null", make_payload("a", "")]),
        schemas.MESSAGES,
    )
    events = parsing.parse_follow_events(messages_df).select(
        "seq", "src", "dst", "is_follow", "event_s"
    )
    assert rows_of(events) == [(1, "0", "b ", True, 7), (2, "a", "b", False, None)]
    assert collect_rejection_reasons(messages_df, "follow_messages") == {
        None: "empty",
        "null": "malformed",
        make_payload("a", ""): "no_id",
    }


def test_parse_lists_preserves_empty_fields_and_items(spark):
    lines = make_lines_df(spark, ["a\tb,,b, c,", "\t", "a", "a\tb\t"])
    assert rows_of(parsing.parse_lists(lines)) == [
        ("", [""]),
        ("a", ["b", "", "b", " c", ""]),
    ]
    assert collect_rejection_reasons(lines, "list_lines") == {
        "a": "malformed",
        "a\tb\t": "malformed",
    }


def count_stored_rows(spark, df):
    return spark.read.parquet(*df.inputFiles()).count()


def test_latest_activity_stores_one_row_per_user_and_quarantines_all_invalid_lines(
    spark, quarantine
):
    valid_lines = [make_activity_line(uid, ts) for uid in "ab" for ts in range(100)]
    lines = make_lines_df(
        spark, [*valid_lines, *["[]"] * 30, make_activity_line("a", "soon")]
    ).repartition(2)
    latest = parsing.parse_latest_activity(lines, quarantine)
    assert (
        rows_of(latest)
        == rows_of(parsing.parse_latest_activity(lines))
        == [("a", 99), ("b", 99)]
    )
    assert rows_of(quarantine.read().groupBy("reason").count()) == [
        ("bad_time", 1),
        ("malformed", 30),
    ]
    assert count_stored_rows(spark, latest) <= 5


def test_unchanged_levels_are_not_stored(spark, quarantine):
    def make_line(uid, year):
        return "\t".join(
            [
                "1",
                uid,
                "0",
                "7",
                "1970-01-01 00:00:00",
                f"{year}-01-01 00:00:00",
                "0",
                "0",
            ]
        )

    lines = make_lines_df(
        spark, [make_line("new", 1971), *[make_line("old", 1970)] * 20, "broken"]
    )
    changed = parsing.parse_changed_levels(
        lines, 365 * 86_400_000, quarantine=quarantine
    )
    assert rows_of(changed.select("uid", "user_level")) == [("new", 7)]
    assert rows_of(quarantine.read().select("raw_text", "reason")) == [
        ("broken", "malformed")
    ]
    assert count_stored_rows(spark, changed) == 2
