"""Lenient parsing of ``yyyyMMddHHmmss`` call times.

Switch timestamps may name month 00, day 00 or 30 February. A lenient calendar rolls such fields
over: the time is 1 January of the year plus (month - 1) months, (day - 1) days and the given
hours, minutes and seconds, all in local wall-clock time of the zone. Month 00 is therefore
December of the year before, and 20180230 is 2 March.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(date: Column, start: int, length: int) -> Column:
    return F.substring(date, start, length).try_cast("int")


def is_date_text(date: Column) -> Column:
    """Exactly fourteen ASCII digits."""
    return date.isNotNull() & date.rlike(r"^[0-9]{14}\z")


def lenient_timestamp(date: Column, zone: str = "UTC") -> Column:
    """Instant of a fourteen-digit date read leniently in ``zone`` (null when not 14 digits).

    The wall-clock time is computed with plain date arithmetic (month and day offsets from
    1 January, then seconds), then shifted from ``zone`` to UTC once; no per-row parsing.
    """
    first_of_year = F.make_date(_field(date, 1, 4), F.lit(1), F.lit(1))
    day = F.date_add(F.add_months(first_of_year, _field(date, 5, 2) - 1), _field(date, 7, 2) - 1)
    seconds = (
        F.unix_date(day).cast("bigint") * 86400
        + _field(date, 9, 2) * 3600
        + _field(date, 11, 2) * 60
        + _field(date, 13, 2)
    )
    wall_clock = F.timestamp_seconds(seconds)
    instant = wall_clock if zone.upper() in ("UTC", "Z", "GMT", "+00:00") else F.to_utc_timestamp(wall_clock, zone)
    return F.when(is_date_text(date), instant)


def is_calendar_time(date: Column) -> Column:
    """Fourteen digits that name a real calendar time without any rollover."""
    year = _field(date, 1, 4)
    month = _field(date, 5, 2)
    day = _field(date, 7, 2)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, F.when(month.between(1, 12), month).otherwise(1), F.lit(1))))
    return (
        is_date_text(date)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= last_day)
        & _field(date, 9, 2).between(0, 23)
        & _field(date, 11, 2).between(0, 59)
        & _field(date, 13, 2).between(0, 59)
    )


def epoch_seconds(utc: str) -> int:
    """Epoch seconds of a time written ``yyyy-MM-dd HH:mm:ss`` in UTC, for use as a query parameter."""
    import datetime as dt

    return int(dt.datetime.fromisoformat(utc).replace(tzinfo=dt.timezone.utc).timestamp())


def utc_hour(ts: Column) -> Column:
    """Hour of the day in UTC, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def lenient_epoch_millis(date: str, zone: str = "UTC") -> int:
    """Epoch milliseconds of a fourteen-digit date read leniently, for use as a query parameter."""
    import calendar
    import datetime as dt
    from zoneinfo import ZoneInfo

    year, month, day = int(date[0:4]), int(date[4:6]), int(date[6:8])
    hour, minute, second = int(date[8:10]), int(date[10:12]), int(date[12:14])
    months = year * 12 + (month - 1)
    start = dt.datetime(months // 12, months % 12 + 1, 1)
    local = start + dt.timedelta(days=day - 1, hours=hour, minutes=minute, seconds=second)
    if zone.upper() == "UTC":
        return calendar.timegm(local.timetuple()) * 1000
    return int(local.replace(tzinfo=ZoneInfo(zone)).timestamp() * 1000)
