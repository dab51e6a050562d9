"""Parse raw text into typed rows, recording a reason for every rejected line.

Each source has one validator, shared by its parser and ``get_rejected_rows``, so the two stay consistent.
Parsers replace the raw text with its fields and pass through other input columns, such as ``log_day``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.functions.text import parse_bigint, is_empty, trimmed, with_parsed_json
from cofollow.functions.times import parse_datetime_prefix_ms
from cofollow.scaling.scratch import materialize
from cofollow.storage.quarantine import Quarantine

# The two message types that change the graph.
FOLLOW_EVENT_TYPE = "user_relation_follow"
UNFOLLOW_EVENT_TYPE = "user_relation_unfollow"

# The integer fields of a broadcast report.
METRIC_FIELDS = (
    "gold",
    "watchnumpv",
    "watchnumuv",
    "hosts",
    "nofollower",
    "looktime",
    "smlook",
    "follower",
    "gifter",
    "length",
    "exp",
)

_LEVEL_FIELD_COUNT = 8
_MAX_LEVEL_DIGITS = 9


def parse_activity(
    lines: DataFrame, quarantine: Quarantine | None = None, details: bool = False
) -> DataFrame:
    """Parse valid activity lines into ``uid, raw_time, active_ms``, taking timestamps as is.

    ``details`` adds ``mcc, country_code, app_version, ip``.
    """
    return _quarantine_invalid_rows(
        _validate_activity(lines, details), "activity_lines", quarantine
    )


def parse_latest_activity(
    lines: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return the latest valid ``active_ms`` per ``uid``, aggregating before rejected rows are split off."""
    # Count duplicate rejected rows per input partition, so no single task has to explode them all again.
    source_partition = F.when(F.col("reason").isNotNull(), F.spark_partition_id())
    validated = _validate_activity(lines.select("raw_line"))
    max_active_ms = F.max("active_ms").alias("active_ms")
    if quarantine is None:
        return validated.filter("reason IS NULL").groupBy("uid").agg(max_active_ms)
    grouped = validated.withColumn("origin", source_partition).groupBy(
        "uid", "reason", "raw_text", "origin"
    )
    aggregated = materialize(grouped.agg(max_active_ms, F.count("*").alias("copies")))
    rejected = aggregated.filter("reason IS NOT NULL").withColumn(
        "copy", F.expr("explode(array_repeat(true, int(copies)))")
    )
    quarantine.set_aside(rejected, "activity_lines")
    return aggregated.filter("reason IS NULL").select("uid", "active_ms")


def parse_levels(
    lines: DataFrame, tz: str = "UTC", quarantine: Quarantine | None = None
) -> DataFrame:
    """Parse valid dump lines into ``uid, user_level, created_ms, updated_ms``, interpreting timestamps in ``tz``."""
    return _quarantine_invalid_rows(
        _validate_levels(lines, tz), "level_lines", quarantine
    )


def parse_changed_levels(
    lines: DataFrame,
    since_ms: int,
    tz: str = "UTC",
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Return the ``parse_levels`` rows updated at or after ``since_ms``. Older rows are validated but never stored."""
    validated = _validate_levels(lines.select("raw_line"), tz)
    return _quarantine_invalid_rows(
        validated.filter(f"reason IS NOT NULL OR updated_ms >= {since_ms:d}"),
        "level_lines",
        quarantine,
    )


def parse_ratings(
    lines: DataFrame, quarantine: Quarantine | None = None, details: bool = False
) -> DataFrame:
    """Parse valid reports into ``video_id, uid, rating, rated_s``, skipping those rated "0".

    ``details`` adds ``nickname``, ``area`` and the ``METRIC_FIELDS``.
    """
    return _quarantine_invalid_rows(
        _validate_ratings(lines, details), "rating_lines", quarantine
    )


def parse_follow_events(
    messages: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Parse follow and unfollow messages into ``src, dst, is_follow, event_s``; ``event_s`` may be null.

    Streaming DataFrames are supported when no quarantine is given.
    """
    return _quarantine_invalid_rows(
        _validate_messages(messages), "follow_messages", quarantine
    )


def parse_lists(lines: DataFrame, quarantine: Quarantine | None = None) -> DataFrame:
    """Parse lines with exactly two tab-separated fields into ``uid, rec_uids``, without trimming or dropping items."""
    return _quarantine_invalid_rows(_validate_lists(lines), "list_lines", quarantine)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object, src, dst, is_follow, event_s`` to every message; ``is_follow`` is null for unrelated types."""
    decoded = with_parsed_json(
        messages, "payload", ["followeruid", "followuid", "timestamp", "type"]
    )
    fields = {
        "src": F.col("json.followeruid"),
        "dst": F.col("json.followuid"),
        "is_follow": F.expr(
            f"CASE json.type WHEN '{FOLLOW_EVENT_TYPE}' THEN true WHEN '{UNFOLLOW_EVENT_TYPE}' THEN false END"
        ),
        "event_s": parse_bigint(F.col("json.timestamp")),
    }
    return decoded.withColumns(fields).drop("json")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on ``raw_line``, recording each line's ``first_day`` and its occurrence count in ``copies``."""
    return lines.groupBy("raw_line").agg(
        F.min("log_day").alias("first_day"), F.count("*").alias("copies")
    )


def parse_distinct_ratings(
    lines: DataFrame, quarantine: Quarantine | None = None, details: bool = False
) -> DataFrame:
    """Parse one rating per distinct report line. Lines that differ in any character are separate ratings."""
    return parse_ratings(
        deduplicate_lines(lines).select("raw_line"), quarantine, details
    )


def get_rejected_rows(lines: DataFrame, source: str) -> DataFrame:
    """Return ``source, raw_text, reason`` for each invalid row. ``source`` must be one of ``SOURCES``."""
    return _select_rejected_rows(_VALIDATORS[source](lines), source)


def _validate_activity(lines: DataFrame, details: bool = False) -> DataFrame:
    string_fields = {"uid": "uid", "raw_time": "UnixtimeStamp"}
    if details:
        string_fields |= {
            "mcc": "mcc",
            "country_code": "countryCode",
            "app_version": "ver",
            "ip": "ip",
        }
    fields = {name: F.col(f"json.{field}") for name, field in string_fields.items()}
    fields["active_ms"] = parse_bigint(fields["raw_time"])
    rejection_rules = {
        "malformed": ~F.col("is_object"),
        "no_id": is_empty(fields["uid"]),
        "bad_time": fields["active_ms"].isNull(),
    }
    return _apply_validation(
        with_parsed_json(lines, "raw_line", string_fields.values()),
        lines.columns,
        "raw_line",
        fields,
        rejection_rules,
    )


def _validate_ratings(lines: DataFrame, details: bool = False) -> DataFrame:
    string_fields = {"video_id": "id", "uid": "uid", "rating": "rating"}
    integer_fields = {"rated_s": "timestamp"}
    if details:
        string_fields |= {"nickname": "nickname", "area": "area"}
        integer_fields |= {name: name for name in METRIC_FIELDS}
    fields = {name: F.col(f"json.{field}") for name, field in string_fields.items()}
    fields |= {
        name: parse_bigint(F.col(f"json.{field}"))
        for name, field in integer_fields.items()
    }
    rejection_rules = {
        "malformed": ~F.col("is_object"),
        "no_id": is_empty(fields["uid"]),
        "bad_time": fields["rated_s"].isNull(),
    }
    decoded = with_parsed_json(
        lines, "raw_line", [*string_fields.values(), *integer_fields.values()]
    )
    rated = decoded.filter("NOT (is_object AND json.rating <=> '0')")
    return _apply_validation(rated, lines.columns, "raw_line", fields, rejection_rules)


def _validate_messages(messages: DataFrame) -> DataFrame:
    relevant_messages = decode_messages(messages).filter(
        "NOT is_object OR is_follow IS NOT NULL"
    )
    fields = {name: F.col(name) for name in ("src", "dst", "is_follow", "event_s")}
    rejection_rules = {
        "malformed": ~F.col("is_object"),
        "no_id": is_empty(fields["src"]) | is_empty(fields["dst"]),
    }
    return _apply_validation(
        relevant_messages, messages.columns, "payload", fields, rejection_rules
    )


def _validate_levels(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    raw_fields = F.split(F.rtrim("raw_line", F.lit("\t")), "\t")
    typed_struct = F.struct(
        F.size(raw_fields).alias("n_cells"),
        trimmed(F.get(raw_fields, 1)).alias("uid"),
        parse_bigint(trimmed(F.get(raw_fields, 3)), _MAX_LEVEL_DIGITS)
        .cast("int")
        .alias("user_level"),
        parse_datetime_prefix_ms(F.get(raw_fields, 5), tz).alias("updated_ms"),
        F.get(raw_fields, 4).alias("created"),
    )
    fields = {
        "uid": F.col("uid"),
        "user_level": F.col("user_level"),
        "created_ms": parse_datetime_prefix_ms(F.col("created"), tz),
        "updated_ms": F.col("updated_ms"),
    }
    rejection_rules = {
        "malformed": F.col("n_cells") != _LEVEL_FIELD_COUNT,
        "no_id": is_empty(fields["uid"]),
        "bad_time": fields["updated_ms"].isNull(),
        "bad_level": fields["user_level"].isNull(),
    }
    # As with JSON parsing, the generator blocks predicate pushdown, which would split the line once per field.
    parsed = lines.withColumn("typed", typed_struct).select(
        *lines.columns, F.inline(F.array("typed"))
    )
    return _apply_validation(parsed, lines.columns, "raw_line", fields, rejection_rules)


def _validate_lists(lines: DataFrame) -> DataFrame:
    raw_fields = F.split("raw_line", "\t")
    fields = {
        "uid": F.get(raw_fields, 0),
        "rec_uids": F.split(F.get(raw_fields, 1), ","),
    }
    return _apply_validation(
        lines, lines.columns, "raw_line", fields, {"malformed": F.size(raw_fields) != 2}
    )


_VALIDATORS = {
    "follow_messages": _validate_messages,
    "activity_lines": _validate_activity,
    "rating_lines": _validate_ratings,
    "level_lines": _validate_levels,
    "list_lines": _validate_lists,
}
SOURCES = tuple(_VALIDATORS)


def _apply_validation(
    df: DataFrame,
    input_cols: list[str],
    raw_col: str,
    fields: dict[str, Column],
    rejection_rules: dict[str, Column],
) -> DataFrame:
    """Select the typed fields, setting ``reason`` (the first matching rule) and ``raw_text`` on invalid rows."""
    reason = F.when(is_empty(F.col(raw_col)), "empty")
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    return df.select(
        *(name for name in input_cols if name != raw_col),
        *(value.alias(name) for name, value in fields.items()),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col(raw_col)).alias("raw_text"),
    )


def _quarantine_invalid_rows(
    validated: DataFrame, source: str, quarantine: Quarantine | None
) -> DataFrame:
    if quarantine is not None:
        validated = materialize(validated)
        quarantine.set_aside(_select_rejected_rows(validated, source), source)
    return validated.filter("reason IS NULL").drop("reason", "raw_text")


def _select_rejected_rows(validated: DataFrame, source: str) -> DataFrame:
    return validated.filter("reason IS NOT NULL").select(
        F.lit(source).alias("source"), "raw_text", "reason"
    )
