"""Date parsing and UTC calendar fields, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions.text import strip

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# RFC 822 time zone names. Each maps to a fixed offset, regardless of daylight saving time.
ZONE_OFFSETS = {
    "UT": "+0000",
    "UTC": "+0000",
    "GMT": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_YEAR = r"(?!0000)\d{4}"
_RFC_822 = (
    rf"^(?:[A-Z]+ *, *|[A-Z]{{3}} +)?(\d\d? +[A-Z]{{3}} +{_YEAR} +\d\d?:\d\d(?::\d\d)? +)"
    rf"(?:[+-]\d\d:?\d\d|{'|'.join(ZONE_OFFSETS)})\z"
)
_ISO_MINUTE = rf"^{_YEAR}-\d\d-\d\dT\d\d:\d\d"
_ISO_SECOND = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_COLLECTED_TIMESTAMP = rf"^({_YEAR}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?)(?:Z*\z|[+.])"


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR), 24).cast("int")


def utc_month_start(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(ts), "month")


def format_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring_index(day.cast("string"), "-", 2)


def utc_month(ts: Column | str) -> Column:
    """Return a timestamp's UTC month as yyyy-MM."""
    return format_month(utc_day(ts))


def truncate_to_seconds(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(10**6)
    )


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Spark's intervals would follow local DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 10**6)


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ssZ."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    return F.concat(F.replace(datetime_str, F.lit(" "), F.lit("T")), F.lit("Z"))


def feed_time(published: Column | str) -> Column:
    """Parse a feed's RFC 822 or ISO 8601 date to a whole-second timestamp, or null if invalid.

    Offsets are applied, and an ISO time without a zone is treated as UTC. The weekday of an RFC 822
    date is ignored, since feeds often get it wrong.
    """
    text = F.upper(strip(published))
    return F.when(F.substring(text, 5, 1) == "-", _parse_iso_8601(text)).otherwise(
        _parse_rfc_822(text)
    )


def collected_time(published_raw: Column | str) -> Column:
    """Parse a collected article's publication time as UTC, or return null if it is invalid.

    Parsing is deliberately lossy, for consistency with previously stored articles: a trailing Z,
    fractional seconds and anything after '+' are discarded, never applied. The remainder must be
    a date, 'T' and a time, so a negative offset directly after the seconds yields null.
    """
    return _parse_as_utc(
        F.upper(F.regexp_extract(published_raw, _COLLECTED_TIMESTAMP, 1))
    )


def parse_publish_time(
    published_raw: Column | str = "published_raw",
    fetched_at: Column | str = "fetched_at",
) -> Column:
    """Parse the publication time with `collected_time`, falling back to `fetched_at`."""
    return F.coalesce(collected_time(published_raw), truncate_to_seconds(fetched_at))


def _parse_as_utc(datetime_str: Column) -> Column:
    return F.concat(datetime_str, F.lit("Z")).try_cast("timestamp")


def _parse_iso_8601(text: Column) -> Column:
    # Spark's cast accepts many non-ISO 8601 formats, but only allows a zone after the seconds.
    normalized = (
        F.when(text.rlike(rf"{_ISO_MINUTE}{_ISO_SECOND}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"{_ISO_MINUTE}{_ISO_SECOND}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"{_ISO_MINUTE}{_ISO_ZONE}\z"),
            F.regexp_replace(text, _ISO_MINUTE, "$0:00"),
        )
    )
    return truncate_to_seconds(normalized.try_cast("timestamp"))


def _parse_rfc_822(text: Column) -> Column:
    datetime_str = F.regexp_replace(F.regexp_extract(text, _RFC_822, 1), "  +", " ")
    zone = F.substring_index(text, " ", -1)
    offsets = F.map_from_arrays(
        F.lit(list(ZONE_OFFSETS)), F.lit(list(ZONE_OFFSETS.values()))
    )
    offset = F.coalesce(F.try_element_at(offsets, zone), F.replace(zone, F.lit(":")))
    return F.try_to_timestamp(
        F.concat(datetime_str, offset), F.lit("d MMM yyyy H:mm[:ss] Z")
    )
