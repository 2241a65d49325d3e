"""Helpers for snapshot file names: ``<feed>_<yyyyMMddHHmmss>.parquet``, timestamped in the city's local time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklake.functions import clock

SNAPSHOT_SUFFIX = ".parquet"
_TIMESTAMP_LENGTH = 14
_TIMESTAMP_SUFFIX_PATTERN = rf"_([0-9]{{{_TIMESTAMP_LENGTH}}})\.parquet\z"
# Position and width of year, month, day, hour, minute and second in a file timestamp.
_TIMESTAMP_FIELDS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def base_name(uri: Column | str) -> Column:
    """Return the text after the last slash, or the whole URI if there is none."""
    return F.substring_index(uri, "/", -1)


def extract_feed_name(file_name: Column | str) -> Column:
    """Return the text before the first underscore, or the whole name if there is none."""
    return F.substring_index(file_name, "_", 1)


def extract_file_timestamp(file_name: Column | str) -> Column:
    """Return the 14-digit timestamp suffix of a snapshot file name, or null if there is none."""
    return F.nullif(
        F.regexp_extract(file_name, _TIMESTAMP_SUFFIX_PATTERN, 1), F.lit("")
    )


def format_file_timestamp(instant: Column | str, time_zone: str) -> Column:
    """Format the timestamp as ``yyyyMMddHHmmss`` in ``time_zone``, as used in snapshot file names."""
    # Cast a TIMESTAMP_NTZ to string, because date_format would apply the session time zone.
    return F.left(
        F.translate(clock.to_local_time(instant, time_zone).cast("string"), "- :", ""),
        F.lit(_TIMESTAMP_LENGTH),
    )


def wall_time(file_timestamp: Column | str) -> Column:
    """Parse a file timestamp, treating its wall-clock time as UTC; null if the date or time is invalid."""
    fields = [
        F.substring(file_timestamp, start, width).cast("int")
        for start, width in _TIMESTAMP_FIELDS
    ]
    year, second = fields[0], fields[-1]
    # Spark accepts year 0 and second 60, which are not valid wall-clock values.
    return F.when(
        (year > 0) & (second < 60), F.try_make_timestamp(*fields, F.lit("UTC"))
    )


def local_time_to_utc_bounds(
    local_time: Column | str, time_zone: str
) -> tuple[Column, Column]:
    """Return the earliest and latest UTC timestamps that correspond to a :func:`wall_time` in ``time_zone``.

    Both are null in the spring DST gap, and they differ in the autumn DST overlap. Candidates are
    computed from the UTC offsets in effect one day before and one day after.
    """
    local_micros = F.unix_micros(local_time)

    def offset_at(micros: Column) -> Column:
        return (
            F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), time_zone))
            - micros
        )

    day_micros = clock.ONE_DAY // clock.ONE_MICROSECOND
    candidates = (
        local_micros - offset_at(local_micros - day_micros),
        local_micros - offset_at(local_micros + day_micros),
    )
    matches = [
        F.when(micros + offset_at(micros) == local_micros, F.timestamp_micros(micros))
        for micros in candidates
    ]
    return F.least(*matches), F.greatest(*matches)
