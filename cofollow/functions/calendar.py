"""Date arithmetic for job parameters: partition keys, cutoffs and date ranges."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo


def get_current_date(tz: str = "UTC") -> date:
    """Return the current date in the given time zone."""
    return datetime.now(ZoneInfo(tz)).date()


def get_previous_day(day: date) -> date:
    """Return the day before ``day``, which is the last complete day for a run starting on ``day``."""
    return day - timedelta(days=1)


def get_date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def get_trailing_days(last_day: date, n_days: int) -> list[date]:
    """Return the ``n_days`` dates ending on ``last_day``, inclusive."""
    return get_date_range(last_day - timedelta(days=n_days - 1), last_day)


def day_key(day: date) -> str:
    """Format a date as its ``yyyyMMdd`` partition folder name."""
    return day.isoformat().replace("-", "")


def start_of_day(day: date, tz: str = "UTC") -> datetime:
    """Return the start of the day in the given time zone."""
    return datetime.combine(day, time(), ZoneInfo(tz))


def start_of_day_s(day: date, tz: str = "UTC") -> int:
    """Return the start of the day in epoch seconds."""
    return int(start_of_day(day, tz).timestamp())


def start_of_day_ms(day: date, tz: str = "UTC") -> int:
    """Return the start of the day in epoch milliseconds."""
    return start_of_day_s(day, tz) * 1000


@dataclass(frozen=True)
class ReportingWeek:
    """The Monday-to-Sunday week that a weekly run reports on."""

    start: date
    end: date
    key: str
    since_ms: int


def get_reporting_week(run_date: date, tz: str = "UTC") -> ReportingWeek:
    """Return the week ending on the latest Sunday on or before ``run_date``.

    Users seen since the start of that week count as active.
    """
    end = run_date - timedelta(days=run_date.isoweekday() % 7)
    start = end - timedelta(days=6)
    return ReportingWeek(start, end, day_key(start), start_of_day_ms(start, tz))
