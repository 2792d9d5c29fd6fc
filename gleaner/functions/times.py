"""Parsing and formatting of timestamps held as text.

All parsing is guarded by a regular expression first, because Spark's casts
are lenient (a zone-less text would silently take the session zone) and
timestamps compared as text give wrong answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.text import strip_whitespace

# Zone-less date or date-time: YYYY-MM-DD, or YYYY-MM-DDTHH:MM:SS with up to
# six fraction digits.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

# RFC 3339 date-time with a mandatory zone: Z or +HH:MM / -HH:MM.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def is_blank(text: Column) -> Column:
    """Null, empty or only white space."""
    return text.isNull() | (strip_whitespace(text) == "")


def parse_local_datetime(text: Column) -> Column:
    """``timestamp_ntz`` from zone-less text; null when blank or not a valid
    date (month 13, day 30 of February, ``N/A``, ``03/01/2019``...)."""
    return F.when(text.rlike(LOCAL_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def local_parse_failed(text: Column) -> Column:
    """True when the text is present (not blank) yet does not parse."""
    return ~is_blank(text) & parse_local_datetime(text).isNull()


def parse_rfc3339(text: Column) -> Column:
    """The instant (``timestamp``) of RFC 3339 text; null unless the text has
    the full form with a zone and denotes a real date and time."""
    return F.when(text.rlike(RFC3339_PATTERN), text.try_cast("timestamp"))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), pattern)


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Instant truncated to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, rounded toward negative infinity."""
    d = F.unix_micros(end) - F.unix_micros(start)
    return ((d - F.pmod(d, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def _unit(n: Column, unit: str) -> Column:
    return F.concat(n.cast("string"), F.lit(" " + unit), F.when(n != 1, F.lit("s")).otherwise(F.lit("")))


def duration_label(seconds: Column) -> Column:
    """Readable duration floored to the largest of second, minute, hour or day,
    with a plural ``s`` unless the number is exactly 1 (``90`` -> ``1 minute``)."""
    s = seconds
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s < 60, _unit(s, "second"))
            .when(s < 3600, _unit(F.floor(s / 60), "minute"))
            .when(s < 86400, _unit(F.floor(s / 3600), "hour"))
            .otherwise(_unit(F.floor(s / 86400), "day")))
