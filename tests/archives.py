"""Builders for small test inputs. All ids, addresses and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cofollow.functions.calendar import day_key, get_date_range
from cofollow.operators.parsing import (
    METRIC_FIELDS,
    FOLLOW_EVENT_TYPE,
    UNFOLLOW_EVENT_TYPE,
)
from cofollow.operators.serving import KEY_PREFIX
from cofollow.plans.weekly import WeeklyRun
from cofollow.queries.archive import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "null",
    "[]",
    '[{"uid":"9"}]',
    "42",
    "WARN writer lost",
    '{"uid":"9","timestamp":17',
]
START_S = 1_706_054_400

# The weekly run shared by all test archives.
RUN = WeeklyRun(date(2024, 1, 31))
RUN_START = datetime(2024, 1, 31, tzinfo=UTC)
SINCE_MS = 1_705_881_600_000
YESTERDAY = date(2024, 1, 30)
LAST_30_DAYS = get_date_range(date(2024, 1, 1), YESTERDAY)
UNMERGED_DAYS = LAST_30_DAYS[-3:]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from literal rows via Arrow, so no Python worker is needed."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_archive(archive_dir: Path, tables: Mapping[str, list]) -> str:
    """Write an archive as Parquet files and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def write_log_file(
    root: Path, day: date, lines: Iterable[str], filename: str = "part-0.txt"
) -> str:
    """Write a log file to the day's partition directory and return the root path."""
    partition_dir = root / day_key(day)
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(root)


def make_payload(src, dst, event_s=None, follow=True, **extra_fields) -> str:
    event_type = FOLLOW_EVENT_TYPE if follow else UNFOLLOW_EVENT_TYPE
    return json.dumps(
        {"followeruid": src, "followuid": dst, "timestamp": event_s, "type": event_type}
        | extra_fields
    )


def make_activity_line(uid, timestamp, **extra_fields) -> str:
    return json.dumps({"uid": uid, "UnixtimeStamp": timestamp} | extra_fields)


def make_rating_line(uid, rating, rated_s, **extra_fields) -> str:
    return json.dumps(
        {"uid": uid, "rating": rating, "timestamp": rated_s} | extra_fields
    )


def make_level_line(
    uid, level, updated_at="2024-01-30 08:00:00", created_at="2023-06-01 08:00:00"
) -> str:
    return f"1\t{uid}\t500\t{level}\t{created_at}\t{updated_at}\t0\t9"


def messages(payloads: Iterable[str | None], first_seq: int = 1) -> list[tuple]:
    """Build topic message rows with arrival times about ten minutes apart."""
    start = datetime.fromtimestamp(START_S, UTC)
    return [
        (seq, None, start + timedelta(seconds=600.5 * seq), payload)
        for seq, payload in enumerate(payloads, first_seq)
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Build tables with boundary values, nulls, duplicates and malformed text. The key "hot" has a third of each log."""
    rng = random.Random(7)
    streamers = [
        "hot",
        "9",
        "10",
        "0",
        " 9",
        "é",
        "猫",
        "\U0001f3a4",
        "～",
        *(f"s{n}" for n in range(45)),
    ]
    viewers = [f"v{n}" for n in range(50)]
    bots = [f"bot{n}" for n in range(4)]
    all_uids = [*streamers, *viewers, *bots, "unknown"]

    def sample_streamer():
        return (
            "hot"
            if rng.random() < 1 / 3
            else rng.choice(streamers[: rng.choice([5, 15, 54])])
        )

    def sample_user():
        return "hot" if rng.random() < 1 / 3 else rng.choice(all_uids)

    times_ms = [SINCE_MS, SINCE_MS + 1, SINCE_MS + 2] * 5 + [SINCE_MS - 1, None]
    users = [(uid, SINCE_MS, 15, 1) for uid in streamers[:5]] + [
        (uid, SINCE_MS, None, None) for uid in bots
    ]
    for uid in streamers[5:]:
        users.append(
            (
                uid,
                rng.choice(times_ms),
                rng.choice([4, 10, 15] * 6 + [3, None]),
                rng.choice([1] * 15 + [0, 2, None]),
            )
        )
    users += [
        (uid, rng.choice(times_ms), rng.choice([None, 1]), rng.choice([None, None, 1]))
        for uid in viewers
    ]
    users.append(("without fans", SINCE_MS, 4, 1))

    follows = {
        (follower, sample_streamer()) for follower in all_uids for _ in range(6)
    } | {("hot", uid) for uid in all_uids}
    follows |= {
        (bot, uid) for bot in bots for uid in streamers if rng.random() < 0.97
    } | {("9", "9"), ("v1", "gone")}
    for a, b in zip(viewers, viewers[1:12], strict=False):
        follows |= {(a, b), (b, a)}

    tables = {
        "graph_users": users,
        "graph_follows": sorted(follows),
        "follow_messages": _make_edge_case_messages(
            rng, sample_user, sample_streamer, streamers
        ),
        "activity_lines": _make_edge_case_activity(rng, sample_user),
        "rating_lines": _make_edge_case_ratings(rng, sample_streamer),
        "level_lines": _make_edge_case_levels(rng, sample_user),
        "shard_lines": [
            (rng.randrange(18), rng.choice([*streamers, "", "unknown", "s1 "]))
            for _ in range(80)
        ],
        **_make_edge_case_lists(rng, streamers),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_messages(
    rng, sample_user, sample_streamer, streamers
) -> list[tuple]:
    def sample_event_time():
        event_s = (
            START_S
            + rng.choice([0, 1, 899, 900, 3600, 86_400, 86_401])
            + 43_200 * rng.randrange(14)
        )
        return rng.choice(
            [event_s] * 12 + [str(event_s), None, "soon", 0, -5, 1.5, 10**17, 10**19]
        )

    payloads = [
        make_payload(
            sample_user(), sample_streamer(), sample_event_time(), rng.random() < 0.7
        )
        for _ in range(450)
    ]
    payloads += [
        make_payload("bot0", uid, START_S + 400 * n + offset_s, not offset_s)
        for n, uid in enumerate(streamers)
        for offset_s in (0, 60)
    ]
    payloads += [
        make_payload("v1", "hot", START_S, n % 3 > 0) for n in range(120)
    ] + rng.choices(payloads, k=60)
    payloads += [
        make_payload(0, 10, START_S),
        make_payload("", "9", START_S),
        make_payload("9", None, START_S),
        None,
        "{}",
        *INVALID_JSON_OBJECTS,
    ]
    payloads += [
        make_payload("new", "newer", START_S),
        make_payload("never", "9", START_S, False),
        make_payload("9", "10", type="gift_sent"),
    ]
    rng.shuffle(payloads)
    # These arrive before the edge snapshot was taken, and the first two conflict with it.
    pre_snapshot_payloads = [
        make_payload("v2", "lost"),
        make_payload("9", "9", follow=False),
        make_payload("hot", "9"),
    ]
    rows = messages(pre_snapshot_payloads, first_seq=-3) + messages(payloads)
    last_seq, _, last_arrival, _ = rows[-1]
    return rows + [
        (last_seq + n, None, last_arrival, make_payload("bot1", uid))
        for n, uid in enumerate(streamers[:20], 1)
    ]


def _make_edge_case_activity(rng, sample_user) -> list[tuple]:
    rows = []
    for _ in range(700):
        time_ms = (START_S + 86_400 * rng.randrange(-28, 8)) * 1000 + rng.choice(
            [0, 1_800_000, 3_600_001, 86_399_999]
        )
        raw_timestamp = rng.choice(
            [str(time_ms)] * 9
            + [time_ms, time_ms // 1000, None, "", "NaN", f"{time_ms}\n"]
        )
        client_ip = rng.choice(["192.0.2.1"] * 2 + [f"10.0.0.{rng.randrange(200)}"])
        extra_fields = {
            "countryCode": rng.choice(["XA", "XA", "xa", "XB", "", None]),
            "ver": rng.choice(["1.0", "2.0b", "", None]),
            "ip": rng.choice([client_ip, f" {client_ip} ,, 198.51.100.1\t", "", None]),
        }
        day = datetime.fromtimestamp(time_ms // 1000, UTC).date() + timedelta(
            days=rng.choice([0, 0, 0, 1, 9])
        )
        rows.append(
            (day, make_activity_line(sample_user(), raw_timestamp, **extra_fields))
        )
    edge_case_lines = [
        make_activity_line("far", 10**17),
        make_activity_line("early", -5),
        make_activity_line("", 5),
        make_activity_line(10, 5),
    ]
    rows += [
        (YESTERDAY, line) for line in [*edge_case_lines, *INVALID_JSON_OBJECTS]
    ] + rng.choices(rows, k=80)
    return [row for row in rows if row[0] != date(2024, 1, 9)]


def _make_edge_case_ratings(rng, sample_streamer) -> list[tuple]:
    rows = []
    for _ in range(450):
        rated_s = START_S + 43_200 * rng.randrange(-70, 15) + rng.choice([0, 900, 3600])
        rating = rng.choice([*"SSAAAABBCD", "b", "A+", "A,C", "", None, "0", 0])
        extra_fields = {
            name: rng.choice(
                [rng.randrange(5000), rng.randrange(9), 900, "7", -1, None, "n/a"]
            )
            for name in METRIC_FIELDS
        }
        extra_fields |= {
            "id": rng.choice(["1", "2", None]),
            "area": rng.choice(["A_XA", "A_XB", "", None]),
            "nickname": "é\t猫",
        }
        day = datetime.fromtimestamp(rated_s, UTC).date() + timedelta(
            days=rng.choice([0, 0, 2])
        )
        rows.append(
            (
                day,
                make_rating_line(
                    sample_streamer(),
                    rating,
                    rng.choice([rated_s] * 9 + [str(rated_s), None]),
                    **extra_fields,
                ),
            )
        )
    rows += [
        (day + timedelta(days=rng.choice([0, 20])), line)
        for day, line in rng.choices(rows, k=80)
    ]
    edge_case_lines = [
        make_rating_line("far", "A", 10**17, length=10**17),
        make_rating_line(None, "0", 1),
        make_rating_line("", "A", 1),
    ]
    streak_lines = [
        make_rating_line(uid, "A", START_S + 600_000 + n)
        for uid in ("s40", "s41", "unknown")
        for n in range(3)
    ]
    return rows + [
        (YESTERDAY, line)
        for line in [*edge_case_lines, *streak_lines, *INVALID_JSON_OBJECTS]
    ]


def _make_edge_case_levels(rng, sample_user) -> list[tuple]:
    timestamps = [
        "2024-01-30 00:00:00",
        "2024-01-29 23:59:59",
        "2024-1-28 7:5:9.0",
        "2024-01-20 10:00:00",
    ] * 3
    timestamps += ["2024-02-30 00:00:00", "2024-01-30", "NULL"]
    rows = []
    for _ in range(400):
        uid = rng.choice([sample_user()] * 9 + [f" {sample_user()}\x01", " "])
        line = make_level_line(
            uid,
            rng.choice([3, 4, 15] * 4 + [" 9 ", "-1", "", "\\N", "4.0", "1234567890"]),
            *rng.sample(timestamps, 2),
        )
        fuzzed_line = rng.choice(
            [line] * 12 + [line + "\t\t", line + "\t1", line[:-1], line[:-2], ""]
        )
        rows.append((YESTERDAY - timedelta(days=rng.randrange(4)), fuzzed_line))
    return rows + rng.choices(rows, k=30)


def _make_edge_case_lists(rng, streamers) -> dict[str, list]:
    def sample_items():
        return rng.choices(
            [*streamers[:15], "", "unknown"], k=rng.choice([0, 1, 2, 5, 9])
        )

    lines = [
        f"{rng.choice(streamers[:25])}\t{','.join(sample_items())}" for _ in range(90)
    ]
    lines += ["", "no tab", "a\tb,c\t", "\tb,c", *["same\t9,10"] * 8]
    expiries = [
        None,
        RUN_START,
        RUN_START + timedelta(microseconds=1),
        RUN_START - timedelta(days=4),
    ]
    keys = [KEY_PREFIX + uid for uid in streamers[1:40]] + ["cache:other:9", KEY_PREFIX]
    served = [(key, sample_items(), rng.choice(expiries)) for key in keys] + [
        (KEY_PREFIX + "hot", ["9", "hot", "10", "9"], None)
    ]
    weeks = [date(2024, 1, 8), date(2024, 1, 15)]
    return {
        "list_lines": [
            (7 * n, rng.choice(weeks), rng.randrange(20), line)
            for n, line in enumerate(lines)
        ],
        "served_lists": served,
    }
