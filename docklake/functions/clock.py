"""Date, hour and duration helpers for timestamps.

Spark's ``to_date``, ``hour`` and ``date_trunc`` depend on the session time zone. These helpers use epoch
microseconds instead, so partition values are the same regardless of which session writes the table.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
ONE_SECOND = timedelta(seconds=1)
ONE_MINUTE = timedelta(minutes=1)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def floor_to_hour(dt: datetime) -> datetime:
    """Round ``dt``, which must be timezone-aware, down to a UTC hour boundary."""
    return EPOCH + (dt - EPOCH) // ONE_HOUR * ONE_HOUR


def ceil_to_hour(dt: datetime) -> datetime:
    """Return the first UTC hour boundary at or after ``dt``."""
    return floor_to_hour(dt - ONE_MICROSECOND) + ONE_HOUR


def date_range(start: datetime, end: datetime) -> list[date]:
    """Return the UTC dates from ``start`` to ``end``, inclusive."""
    start_date, end_date = (dt.astimezone(UTC).date() for dt in (start, end))
    return [
        start_date + offset * ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]


def collect_utc_timestamps(df: DataFrame, *aggregates: Column) -> list[datetime | None]:
    """Collect timestamp aggregates as UTC datetimes. Collecting them directly would return naive datetimes."""
    values = df.agg(*map(F.unix_micros, aggregates)).first()
    return [
        None if micros is None else EPOCH + micros * ONE_MICROSECOND
        for micros in values
    ]


def is_in_time_range(
    column: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether the timestamp is between ``start`` and ``end``, inclusive. None leaves that side unbounded."""
    start_filter = F.col(column) >= F.lit(start) if start else F.lit(True)
    return start_filter & (F.col(column) <= F.lit(end)) if end else start_filter


def is_on_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether the timestamp falls on one of the UTC dates. Includes a range filter to enable data skipping."""
    if not dates:
        return F.lit(False)
    return is_in_time_range(
        column, start_of_day(min(dates)), start_of_day(max(dates)) + ONE_DAY
    ) & utc_date(column).isin(list(dates))


def periods_since_epoch(instant: Column | str, period: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded down; negative before the epoch."""
    micros = F.unix_micros(instant)
    period_micros = F.lit(period // ONE_MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def hour_start(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return epoch_hour_to_timestamp(periods_since_epoch(instant, ONE_HOUR))


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Convert an hour index from :func:`periods_since_epoch` to the start of that hour."""
    return F.timestamp_seconds(epoch_hour * (ONE_HOUR // ONE_SECOND))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(periods_since_epoch(instant, ONE_DAY))


def utc_hour(instant: Column | str) -> Column:
    """Return the hour of the day in UTC, 0 to 23."""
    return F.pmod(periods_since_epoch(instant, ONE_HOUR), F.lit(24)).cast("int")


def to_local_time(instant: Column | str, time_zone: str) -> Column:
    """Convert the timestamp to wall-clock time in ``time_zone``, as a ``TIMESTAMP_NTZ``."""
    since_epoch = F.unix_micros(F.from_utc_timestamp(instant, time_zone)) * F.lit(
        ONE_MICROSECOND
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def local_hour(instant: Column | str, time_zone: str) -> Column:
    """Return the hour of the day in ``time_zone``, 0 to 23."""
    return utc_hour(F.from_utc_timestamp(instant, time_zone))


def is_weekend(instant: Column | str, time_zone: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in ``time_zone``."""
    return F.weekday(utc_date(F.from_utc_timestamp(instant, time_zone))) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
