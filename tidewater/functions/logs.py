"""Column expressions for access-log lines.

A line is a request when its start matches the Common Log Format pattern
below (anything may follow the bytes field, so the combined format with
referrer and agent parses too) and its timestamp names a real date and time.
Times are kept as the wall clock written in the log: the offset is stored as
text and never applied, so days, months and sessions do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host ident user [time offset] "method url protocol" status bytes, anchored at
# the line start only.  \S, \s, \w and \d are the ASCII classes of Java regex.
LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] '
    r'"(\S+) (\S+)\s*(\S+)?\s*" (\d{3}) (\S+)'
)

# The bracketed time: dd/MMM/yyyy:HH:mm:ss ±hhmm with English month
# abbreviations, a 24-hour clock from 00 to 23, minutes and seconds 00 to 59.
LOG_TIME_PATTERN = (
    r"^\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:"
    r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+\-]\d{4}$"
)

# Month abbreviations in calendar order; the position of a name gives its number.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# A host written as an IPv4 address: four dot-separated groups of 1 to 3 digits,
# with no range check.
IPV4_SHAPE = r"^\d{1,3}(\.\d{1,3}){3}$"

# Columns of a parsed request, in output order.
REQUEST_FIELDS = (
    "host",
    "ident",
    "auth_user",
    "ts",
    "utc_offset",
    "method",
    "url",
    "protocol",
    "status",
    "bytes",
)


# The nine groups of a matching line, joined by two newlines.  The \\S fields
# hold no whitespace and the time field exactly one whitespace character
# between non-blank text, so two whitespace characters in a row only ever
# separate fields.
GROUP_SEPARATOR = "\n\n"
_GROUPS_REPLACEMENT = GROUP_SEPARATOR.join(f"${i}" for i in range(1, 10))
_WHOLE_LINE_PATTERN = "(?s)" + LOG_PATTERN + ".*"


def log_groups_text(line: Column) -> Column:
    """The nine groups of a matching line joined by :data:`GROUP_SEPARATOR`;
    a line that does not match comes back unchanged.

    One regular-expression pass per line: the replacement always differs from
    a matching line (its first separator stands where the line has a space),
    so comparing with the line tells whether it matched.
    """
    return F.regexp_replace(line, _WHOLE_LINE_PATTERN, _GROUPS_REPLACEMENT)


def log_groups(line: Column, groups_text: Column) -> Column:
    """Array of the nine groups, or null when the line does not match."""
    return F.when(groups_text != line, F.split(groups_text, GROUP_SEPARATOR, -1))


def _dash_to_null(c: Column) -> Column:
    return F.when(c != "-", c)


def log_time_to_timestamp(text: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss ±hhmm`` to a wall-clock ``timestamp_ntz``.

    Null when the text does not have that exact shape or names no real
    calendar date (for example 30/Feb).  Built from parts, so it never
    raises under ANSI mode and ignores the session time zone.
    """
    well_formed = text.rlike(LOG_TIME_PATTERN)
    month = (F.instr(F.lit(MONTH_ABBREVIATIONS), F.substring(text, 4, 3)) + 2) / 3
    return F.when(
        well_formed,
        F.try_make_timestamp_ntz(
            F.substring(text, 8, 4).cast("int"),
            month.cast("int"),
            F.substring(text, 1, 2).cast("int"),
            F.substring(text, 13, 2).cast("int"),
            F.substring(text, 16, 2).cast("int"),
            F.substring(text, 19, 2).cast("int"),
        ),
    )


def request_columns(groups: Column, ts: Column) -> dict[str, Column]:
    """Typed request fields from the group array and the parsed time, plus
    ``is_valid``.  Every field is null when the line is not a valid request."""
    valid = F.coalesce(ts.isNotNull(), F.lit(False))

    def field(c: Column) -> Column:
        return F.when(valid, c)

    def g(i: int) -> Column:
        return F.get(groups, i - 1)

    return {
        "host": field(g(1)),
        "ident": field(_dash_to_null(g(2))),
        "auth_user": field(_dash_to_null(g(3))),
        "ts": ts,
        "utc_offset": field(F.substring(g(4), 22, 5)),
        "method": field(g(5)),
        "url": field(g(6)),
        "protocol": field(F.when(g(7) != "", g(7))),
        "status": field(g(8).cast("int")),
        "bytes": field(g(9).try_cast("bigint")),
        "is_valid": valid,
    }


def is_ipv4_shaped(host: Column) -> Column:
    """True when ``host`` is written as an IPv4 address (no range check)."""
    return host.rlike(IPV4_SHAPE)


def url_basename(url: Column) -> Column:
    """The part of ``url`` after its last ``/`` or backslash."""
    return F.regexp_extract(url, r"[^/\\]*$", 0)
