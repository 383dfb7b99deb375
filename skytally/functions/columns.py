"""Scalar column functions.

Time functions work on epoch seconds with integer arithmetic and zone-free
timestamps, so hour labels and dates are UTC whatever the session time zone
is; library code never changes session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored in place of a missing or empty callsign.
DEFAULT_CALLSIGN = "UNKNOWN"

# Text form of an hour label, for example 2026-03-02 13:00:00.
HOUR_LABEL_FORMAT = "yyyy-MM-dd HH:00:00"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a number that is not null, NaN or +/- infinity.

    Written as a range so that Parquet scans receive it as pushed filters;
    Spark orders NaN above +infinity, so NaN fails ``< inf``.
    """
    c = _col(c)
    return (c > F.lit(float("-inf"))) & (c < F.lit(float("inf")))


def null_if_non_finite(c: Column | str) -> Column:
    """NaN and +/- infinity become null; every other value is kept."""
    c = _col(c)
    return F.when(is_finite(c), c)


def has_position(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """Both coordinates non-null and not NaN; (0, 0) and out-of-range values pass."""
    lat, lon = _col(latitude), _col(longitude)
    return lat.isNotNull() & ~F.isnan(lat) & lon.isNotNull() & ~F.isnan(lon)


def default_callsign(c: Column | str) -> Column:
    """Null or empty becomes ``UNKNOWN``; padding and blanks are kept as sent."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(DEFAULT_CALLSIGN)).otherwise(c)


# Dates are stored as a 32-bit number of days; instants beyond that have no date.
_LAST_DAY = 2**31 - 1


def epoch_hour_start(epoch_seconds: Column | str) -> Column:
    """Epoch seconds of the start of the UTC hour holding the instant; null stays null.

    Grouping on this long is cheaper than grouping on the text label; format
    the label after aggregation with :func:`hour_label`.
    """
    e = _col(epoch_seconds)
    return e - F.pmod(e, F.lit(_SECONDS_PER_HOUR))


def hour_label(hour_start: Column | str) -> Column:
    """Text label ``yyyy-MM-dd HH:00:00`` of an hour given in epoch seconds.

    Years after 9999 have a plus sign and more digits. An hour that no
    datetime can hold (some 290,000 years away) is an error, not a lost row.
    """
    s = _col(hour_start)
    ntz = F.timestamp_add("SECOND", s, F.expr(_EPOCH_NTZ))
    return F.date_format(ntz, HOUR_LABEL_FORMAT)


def hour_slot(epoch_seconds: Column | str) -> Column:
    """UTC hour label of an instant in epoch seconds; null stays null."""
    return hour_label(epoch_hour_start(epoch_seconds))


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an instant in epoch seconds; null stays null.

    An instant too far away for any date gives null instead of an error, so
    that its row can still be stored.
    """
    e = _col(epoch_seconds)
    days = F.floor((e - F.pmod(e, F.lit(_SECONDS_PER_DAY))) / F.lit(_SECONDS_PER_DAY))
    return F.when(F.abs(days) <= F.lit(_LAST_DAY), F.date_from_unix_date(days.cast("int")))


def parse_hour_slot(label: Column | str) -> Column:
    """Hour label back to a zone-less datetime with the same wall-clock value."""
    return F.to_timestamp_ntz(_col(label), F.lit("yyyy-MM-dd HH:mm:ss"))


def non_negative(c: Column | str) -> Column:
    """Negative values become 0.0; null stays null (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Round to ``scale`` decimals, halves to even.

    A half is judged on the decimal value as written (2.675 -> 2.68), not on
    its nearest binary double, which lies just below (and which Python's
    ``round`` would take to 2.67).
    """
    return F.bround(_col(c), scale)
