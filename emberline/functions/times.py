"""Parsing and arithmetic for wall-clock (`timestamp_ntz`) timestamps.

Incident timestamps have no time zone, and some fall into daylight-saving gaps. Several Spark
functions (`try_to_timestamp`, `timestampdiff`, `date_trunc`, `date_format`) convert through the
session time zone and would shift those values; the expressions here do not.
"""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source date and timestamp formats, e.g. 2023/01/05 and 2023/01/05 09:07:00 PM.
DATE_FORMAT = "yyyy/M/d"
TIMESTAMP_FORMAT = "yyyy/M/d h:m:s a"

_FORMAT_TOKEN_PATTERN = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
_FORMAT_TOKEN_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    **dict.fromkeys("MdHhms", r"\d\d?"),
    "[": "(?:",
    "]": ")?",
}


def _matches_format(text: Column, pattern: str) -> Column:
    """Check the text against the pattern's digit counts; Spark alone would accept month `001`."""

    def token_to_regex(match: re.Match) -> str:
        token = match.group()
        return _FORMAT_TOKEN_REGEXES.get(
            token, ".+" if token.isalpha() else re.escape(token.strip("'"))
        )

    return text.rlike(rf"\A{_FORMAT_TOKEN_PATTERN.sub(token_to_regex, pattern)}\z")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def to_literal(value: object) -> Column:
    """Convert a Python value to a literal. Dates and naive datetimes skip time zone conversion."""
    if isinstance(value, datetime):
        return F.lit(value) if value.tzinfo else timestamp_ntz_literal(value)
    return (
        F.lit(value.isoformat()).cast("date")
        if isinstance(value, date)
        else F.lit(value)
    )


def parse_date(text: Column, pattern: str = DATE_FORMAT) -> Column:
    """Parse a date using a Spark datetime pattern, returning null for invalid input."""
    return F.when(_matches_format(text, pattern), F.try_to_date(text, pattern))


def parse_timestamp(text: Column, pattern: str = TIMESTAMP_FORMAT) -> Column:
    """Parse a `timestamp_ntz` using a Spark datetime pattern, returning null for invalid input."""
    # `to_timestamp_ntz` has no `try_` variant, so parse the text as a UTC timestamp instead.
    utc_text = F.when(_matches_format(text, pattern), F.concat(text, F.lit(" Z")))
    micros = F.unix_micros(F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")))
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + micros * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from `start` to `end` in whole seconds."""
    return (end - start).cast("bigint")


def seconds_since_year_one(timestamp: Column) -> Column:
    """Return the whole seconds elapsed since 0001-01-01, which was a Monday."""
    return seconds_between(timestamp_ntz_literal(datetime.min), timestamp)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the timestamp's bucket. `width` must be a whole number of seconds."""
    return F.floor(seconds_since_year_one(timestamp) / int(width.total_seconds()))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
