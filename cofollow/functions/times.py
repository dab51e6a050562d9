"""Time expressions. Time zones are passed explicitly; the session and system time zones are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cofollow.functions.text import parse_bigint

HOUR_S = 3_600
DAY_S = 86_400
DAY_MS = DAY_S * 1000

DAY_KEY_FORMAT = "yyyyMMdd"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_YEAR_1_MS = -62_135_596_800_000
_YEAR_10000_MS = 253_402_300_800_000
_MAX_EPOCH_SECONDS_CHARS = 11
_DATETIME_PREFIX_PATTERN = (
    r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)


def seconds_to_ms(seconds: Column) -> Column:
    """Convert epoch seconds to milliseconds, returning null on overflow."""
    return F.try_multiply(seconds, F.lit(1000))


def parse_epoch_ms(text: Column, parsed_value: Column | None = None) -> Column:
    """Parse an epoch string to milliseconds, treating values of up to 11 characters as seconds.

    Pass ``parsed_value`` if the string has already been parsed as a number.
    """
    unit_ms = F.when(F.length(text) > _MAX_EPOCH_SECONDS_CHARS, 1).otherwise(1000)
    return (parse_bigint(text) if parsed_value is None else parsed_value) * unit_ms


def truncate_epoch(epoch: Column, bucket_size: int) -> Column:
    """Round an epoch value down to a multiple of ``bucket_size``."""
    return epoch - F.pmod(epoch, F.lit(bucket_size))


def to_utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, returning null outside the years 1 to 9999."""
    day = F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).try_cast("int"))
    return F.when(epoch_ms.between(_YEAR_1_MS, _YEAR_10000_MS - 1), day)


def local_time_to_epoch_ms(local_time: Column, tz: str = "UTC") -> Column:
    """Convert a date or ``timestamp_ntz``, interpreted in ``tz``, to epoch milliseconds."""
    utc_time = F.convert_timezone(
        F.lit(tz), F.lit("UTC"), local_time.cast("timestamp_ntz")
    )
    seconds = (utc_time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )
    return F.floor(seconds * 1000).cast("bigint")


def parse_datetime_prefix_ms(text: Column, tz: str = "UTC") -> Column:
    """Parse a leading ``y-M-d H:m:s`` to epoch milliseconds, returning null if it is missing or invalid."""
    return local_time_to_epoch_ms(
        F.regexp_extract(text, _DATETIME_PREFIX_PATTERN, 0).try_cast("timestamp_ntz"),
        tz,
    )


def format_epoch_ms(
    epoch_ms: Column, fmt: str = DATETIME_FORMAT, tz: str = "UTC"
) -> Column:
    """Format epoch milliseconds as a string, returning null outside the years 1970 to 9999.

    Uses ``to_csv`` because it accepts a time zone, whereas ``date_format`` always uses the session time zone.
    """
    options = {"timestampFormat": fmt, "timeZone": tz, "sep": "\t"}
    formatted = F.to_csv(F.struct(F.timestamp_millis(epoch_ms)), options)
    return F.when(epoch_ms.between(0, _YEAR_10000_MS - 1), formatted)
