"""Date and time expressions. None of them depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fieldhouse.functions.text import fully_matches

# Timestamps are 64-bit microsecond counts, covering about 292,000 years either side of the epoch.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, or return null if it is malformed or not a valid date."""
    is_well_formed = fully_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_well_formed, text.try_cast("date"))


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check whether the epoch seconds are within the supported timestamp range."""
    return seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if they fail :func:`is_valid_epoch_seconds`."""
    return when(is_valid_epoch_seconds(seconds), timestamp_seconds(seconds))


def floor_timestamp(instant: Column, step_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``step_seconds`` since the epoch."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(step_seconds)))


def utc_date(instant: Column) -> Column:
    return _to_utc_timestamp_ntz(instant).cast("date")


def local_date(instant: Column, zone: Column) -> Column:
    """Return the date in an IANA time zone. Null or empty means UTC; an unknown zone is an error."""
    return convert_timezone(
        lit("UTC"), _zone_or_utc(zone), _to_utc_timestamp_ntz(instant)
    ).cast("date")


def local_midnight(date: Column, zone: Column) -> Column:
    """Return the start-of-day timestamp in ``zone``, which is handled as in :func:`local_date`."""
    utc_ntz = convert_timezone(
        _zone_or_utc(zone), lit("UTC"), date.cast("timestamp_ntz")
    )
    return timestamp_seconds((utc_ntz - expr(_EPOCH)).cast("bigint"))


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    return expr(_EPOCH) + unix_seconds(instant) * expr("INTERVAL 1 SECOND")


def _zone_or_utc(zone: Column) -> Column:
    return when(zone != "", zone).otherwise("UTC")
