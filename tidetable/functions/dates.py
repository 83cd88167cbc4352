"""Strict date parsing and calendar fields.

Spark's built-in parsers are case-insensitive, accept partial dates and depend on the session time
zone. These functions validate the exact format first and are independent of session settings.
Malformed strings and invalid dates such as 30 February parse to null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    elt,
    expr,
    format_string,
    hour,
    lit,
    minute,
    raise_error,
    regexp_extract,
    timestamp_micros,
    trim,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from tidetable.functions.quoting import as_column

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_MONTH_ABBR_PATTERN = "|".join(name[:3] for name in MONTH_NAMES)
_DAY_ABBR_PATTERN = "|".join(name[:3] for name in DAY_NAMES)
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?: {_TIME_PATTERN})?\z"

# Supported strftime directives, each mapped to the field it sets and the regex it must match.
_DIRECTIVES = {
    "%Y": ("year", _YEAR_PATTERN),
    "%m": ("month", r"\d\d?"),
    "%b": ("month_name", _MONTH_ABBR_PATTERN),
    "%B": ("month_name", "|".join(MONTH_NAMES)),
    "%d": ("day", r"\d\d?"),
    "%H": ("hour", r"2[0-3]|[01]?\d"),
    "%M": ("minute", r"[0-5]?\d"),
    "%S": ("second", r"[0-5]?\d"),
    "%f": ("fraction", r"\d{1,6}"),
    "%a": ("weekday", _DAY_ABBR_PATTERN),
    "%A": ("weekday", "|".join(DAY_NAMES)),
    "%Z": ("zone", "GMT|UTC"),
}
_TWO_DIGIT_DIRECTIVES = ("%m", "%d", "%H", "%M", "%S")


def _month_digits(month_abbr: Column, around: str = "") -> Column:
    """Map 'Jan' through 'Dec' to '-01-' through '-12-', and anything else to null.

    The abbreviation must have ``around`` as both its prefix and its suffix.
    """
    entries = [
        f"'{around}{month[:3]}{around}', '-{number:02d}-'"
        for number, month in enumerate(MONTH_NAMES, 1)
    ]
    return try_element_at(expr(f"map({', '.join(entries)})"), month_abbr)


def _http_date_to_iso(text: Column) -> Column:
    """The day of text like 'Tue, 01 Jan 2013 00:00:00 GMT' as '2013-01-01'; null for other shapes.

    The pieces are checked at their fixed places, which is twice as fast as matching one pattern.
    The remaining digits and the calendar are checked by the cast that follows.
    """
    day = text.substr(6, 2)
    year = text.substr(13, 4)
    time_part = text.substr(17, 14)
    is_well_formed = (
        text.substr(1, 5).isin([f"{name[:3]}, " for name in DAY_NAMES])
        & text.substr(7, 1).between("0", "9")
        & (year != "0000")
        & (
            (time_part == " 00:00:00 GMT")
            | time_part.rlike(rf"\A {_TIME_PATTERN} GMT\z")
        )
    )
    return when(
        is_well_formed, concat(year, _month_digits(text.substr(8, 5), around=" "), day)
    )


def parse_http_date(text: Column | str) -> Column:
    """The UTC day of text like 'Tue, 01 Jan 2013 00:00:00 GMT'. The weekday may be wrong."""
    return _http_date_to_iso(as_column(text)).try_cast("date")


def parse_http_time(text: Column | str) -> Column:
    """Like ``parse_http_date``, but return the UTC wall-clock time as a ``timestamp_ntz``."""
    text = as_column(text)
    return concat(_http_date_to_iso(text), text.substr(17, 9)).try_cast("timestamp_ntz")


def ntz_to_utc_timestamp(timestamp_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    ts = as_column(timestamp_ntz)
    epoch_hours = unix_date(ts.cast("date")).cast("long") * 24 + hour(ts)
    micros = (F.extract(lit("SECOND"), ts) * 1_000_000).cast("long")
    return timestamp_micros((epoch_hours * 60 + minute(ts)) * 60_000_000 + micros)


def parse_with_pattern(
    text: Column | str, pattern: str, padded: bool = False
) -> Column:
    """Parse a string as a ``timestamp_ntz`` using a strftime ``pattern`` such as '%b:%d:%Y'.

    Surrounding spaces are ignored. Fields missing from the pattern default to 1900-01-01 00:00:00.
    With ``padded``, numbers must be zero-padded unless their directive has a dash, as in '%-d'.
    """
    regex, fields = "", []
    for token in re.split("(%-?.?)", pattern):
        if (directive := token.replace("%-", "%")) in _DIRECTIVES:
            field, field_regex = _DIRECTIVES[directive]
            fields.append(field)
            lookahead = r"(?=\d\d)" if padded and token in _TWO_DIGIT_DIRECTIVES else ""
            regex += f"{lookahead}({field_regex})"
        elif token.startswith("%") and token != "%%":
            raise ValueError(
                f"Unsupported directive {token!r}; use {' '.join(_DIRECTIVES)}."
            )
        else:
            regex += re.escape(token.replace("%%", "%"))
    regex = rf"\A{regex}\z"
    text = trim(as_column(text))

    def extract(field: str, default: str = "0") -> Column:
        if field not in fields:
            return lit(default)
        return regexp_extract(text, regex, fields.index(field) + 1)

    if "month_name" in fields:
        month = _month_digits(extract("month_name").substr(1, 3))
    else:
        month = concat(lit("-"), extract("month", "1"), lit("-"))
    date = concat(extract("year", "1900"), month, extract("day", "1"))
    second = concat_ws(".", extract("second"), extract("fraction"))
    iso = concat_ws(
        " ", date, concat_ws(":", extract("hour"), extract("minute"), second)
    )
    return when(text.rlike(regex), iso.try_cast("timestamp_ntz"))


def parse_common_formats(
    text: Column | str, strict: bool = False, extra_formats: Sequence[str] = ()
) -> Column:
    """Text like '2015-03-07', '2015-03-07 13:05:00' or 'Mar 7 2015', as a timestamp without zone.

    Surrounding spaces are ignored. Other text is tried in the ``further`` patterns in turn, which
    are ``padded`` ones. With ``strict``, non-null text that is still unreadable fails the job.
    """
    text = as_column(text)
    trimmed = trim(text)
    parsed = when(
        trimmed.rlike(_ISO_PATTERN), trimmed.try_cast("timestamp_ntz")
    ).otherwise(parse_with_pattern(text, "%b %d %Y"))
    parsed = coalesce(
        parsed, *[parse_with_pattern(text, fmt, padded=True) for fmt in extra_formats]
    )
    if not strict:
        return parsed
    parse_error = raise_error(format_string("Unreadable date text: '%s'", text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def day_name(timestamp: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return elt(weekday(as_column(timestamp)) + 1, *map(lit, DAY_NAMES))


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the date falls on a Saturday or Sunday."""
    return weekday(as_column(timestamp)) >= DAY_NAMES.index("Saturday")
