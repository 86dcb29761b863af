"""Timestamp arithmetic that does not depend on the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert ``TIMESTAMP_NTZ`` values through the session time zone
and shift those that fall into a daylight-saving gap, so they are avoided throughout.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    floor,
    hour,
    make_dt_interval,
    substring,
    unix_date,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an ``INTERVAL`` literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def day_of(timestamp: Column | str) -> Column:
    """Return the date of a ``TIMESTAMP_NTZ`` value."""
    return _to_column(timestamp).cast("date")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(day_of(timestamp)) * 24 + hour(timestamp)


def epoch_week(timestamp: Column | str) -> Column:
    """Return the number of whole weeks since the Unix epoch, used as the partition key of long-lived tables."""
    return floor(unix_date(day_of(timestamp)) / 7).cast("int")


def weeks_to_time_ranges(weeks: Iterable[int]) -> list[tuple[datetime, datetime]]:
    """Merge consecutive :func:`epoch_week` numbers into ``(start, end)`` time ranges."""
    weeks, epoch = set(weeks), datetime(1970, 1, 1)
    range_starts = sorted(
        epoch + timedelta(weeks=week) for week in weeks if week - 1 not in weeks
    )
    last_week_starts = sorted(
        epoch + timedelta(weeks=week) for week in weeks if week + 1 not in weeks
    )
    return [
        (start, last + min(timedelta(weeks=1), datetime.max - last))
        for start, last in zip(range_starts, last_week_starts)
    ]


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to a later ``end``, rounded down."""
    return (_to_column(end) - _to_column(start)).cast("long")


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(_to_column(timestamp).cast("string"), 1, 19)


def format_date(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return day_of(timestamp).cast("string")


@dataclass(frozen=True)
class Schedule:
    """The audit schedule. Run ``n`` audits capture ``n``, ``n`` periods after ``origin``, in local time.

    Audit logs are written in UTC. The offset to local time is fixed and cannot change during a store's lifetime.
    """

    origin: datetime = datetime(2024, 3, 1, 2)
    period_days: int = 7
    utc_offset: timedelta = timedelta(hours=2)

    @classmethod
    def from_json(cls, text: str) -> "Schedule":
        """Parse JSON such as ``{"origin": "2024-03-01 02:00", "period_days": 7, "utc_offset_hours": 2}``."""
        settings = json.loads(text)
        utc_offset = timedelta(hours=settings["utc_offset_hours"])
        return cls(
            datetime.fromisoformat(settings["origin"]),
            settings["period_days"],
            utc_offset,
        )

    def time_of(self, run_id: int) -> datetime:
        """Return the local time of the given run."""
        return self.origin + timedelta(days=self.period_days * run_id)

    def run_time(self, run_id: Column | str) -> Column:
        """Return the local time of each row's run as a column."""
        return timestamp_ntz_literal(self.origin) + make_dt_interval(
            _to_column(run_id) * self.period_days
        )

    def last_run(self, local_time: Column | str) -> Column:
        """Return the ID of the latest run at or before ``local_time``."""
        time_of_day = self.origin - datetime.combine(self.origin, time.min)
        elapsed_days = datediff(
            day_of(_to_column(local_time) - interval_literal(time_of_day)),
            day_of(timestamp_ntz_literal(self.origin)),
        )
        return floor(elapsed_days / self.period_days).cast("int")

    def next_run(self, local_time: Column | str) -> Column:
        """Return the ID of the first run after ``local_time``, which picks up activity from that time."""
        return self.last_run(local_time) + 1

    def to_local(self, utc_time: Column | str) -> Column:
        """Convert an audit log timestamp from UTC to local time."""
        return _to_column(utc_time) + interval_literal(self.utc_offset)

    def to_utc(self, local_time: Column | str) -> Column:
        """Convert a stored timestamp from local time back to UTC."""
        return _to_column(local_time) - interval_literal(self.utc_offset)


@dataclass(frozen=True)
class SingleRunSchedule(Schedule):
    """A schedule for a single run that takes place at ``origin``, regardless of its run ID."""

    def time_of(self, run_id: int) -> datetime:
        return self.origin

    def run_time(self, run_id: Column | str) -> Column:
        return timestamp_ntz_literal(self.origin)


WEEKLY = Schedule()
