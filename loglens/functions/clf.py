"""Column expressions that read fields out of Common Log Format lines.

Every function takes and returns a ``Column`` and is made of built-in Spark
expressions only, so parsing stays inside whole-stage code generation and
works the same on batch and streaming DataFrames. A field that is absent or
malformed is NULL, never empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clock time inside brackets: dd/MMM/yyyy:HH:mm:ss followed by a UTC offset.
CLF_TIME_GROUP = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\]"
CLF_CLOCK_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
CLF_INSTANT_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# White space as the line patterns use it (\s): space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The access-line prefix a behaviour record must start with to be valid: host,
# "- -", bracketed time with offset, a quoted request with an HTTP protocol, a
# three-digit status other than 000 and a numeric size. The group is the rest of
# the line from the size on.
VALID_LINE = (
    r"^\S+ - - \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "
    r"\"\w+\s+\S+\s+HTTP[^\"]*\" (?!000)\d{3} ((?s)\d.*)"
)


def _null_if_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def strip(line: Column) -> Column:
    """Remove white space around a line."""
    return F.trim(line, F.lit(WHITE_SPACE))


def strip_end(line: Column) -> Column:
    """Remove trailing CR, LF, blanks and other white space."""
    return F.rtrim(line, F.lit(WHITE_SPACE))


def host(line: Column) -> Column:
    """The first token, when another token follows it."""
    return _null_if_empty(F.regexp_extract(line, r"^(\S+)\s+\S", 1))


def clock_text(line: Column) -> Column:
    return _null_if_empty(F.regexp_extract(line, CLF_TIME_GROUP, 1))


def offset_text(line: Column) -> Column:
    return _null_if_empty(F.regexp_extract(line, CLF_TIME_GROUP, 2))


def event_time(line: Column) -> Column:
    """Clock time of the first bracketed time group, offset ignored.

    Read in the session time zone (UTC), so the value shows the time exactly
    as logged. Impossible dates such as 31 February give NULL.
    """
    return F.try_to_timestamp(clock_text(line), F.lit(CLF_CLOCK_FORMAT))


def event_instant(line: Column) -> Column:
    """The true instant of the first bracketed time group, offset honoured."""
    text = F.concat_ws(" ", clock_text(line), offset_text(line))
    return F.try_to_timestamp(text, F.lit(CLF_INSTANT_FORMAT))


def path(line: Column) -> Column:
    """The token after the method of a quoted ``"METHOD path HTTP..."`` request."""
    return _null_if_empty(F.regexp_extract(line, r"\"\w+\s+(\S+)\s+HTTP[^\"]*\"", 1))


def status(line: Column) -> Column:
    """The token after the last quote that a blank follows, as an integer."""
    token = F.regexp_extract(line, r"(?s)^.*\"\s+(\S+)", 1)
    return _null_if_empty(token).try_cast("int")


def content_size(line: Column) -> Column:
    """The last field of the line when it is all digits; ``-`` gives NULL."""
    digits = F.regexp_extract(line, r"(?:^|\s)(\d+)$", 1)
    return _null_if_empty(digits).try_cast("bigint")


def is_valid_behavior_line(line: Column) -> Column:
    """True when the line starts with a well-formed access-log prefix."""
    return F.coalesce(line.rlike(VALID_LINE), F.lit(False))


def behavior_rest(line: Column) -> Column:
    """A valid behaviour line from its size on; NULL for any other line."""
    return _null_if_empty(F.regexp_extract(line, VALID_LINE, 1))


def _behavior_time(line: Column) -> Column:
    """The bracketed time of a valid behaviour line, found without searching the line for it."""
    return F.regexp_extract(line, r"^\S+ - - \[([^\]]+)", 1)


def behavior_event_time(line: Column) -> Column:
    """``event_time`` of a valid behaviour line."""
    return F.try_to_timestamp(F.left(_behavior_time(line), F.lit(20)), F.lit(CLF_CLOCK_FORMAT))


def behavior_event_instant(line: Column) -> Column:
    """``event_instant`` of a valid behaviour line."""
    return F.try_to_timestamp(_behavior_time(line), F.lit(CLF_INSTANT_FORMAT))


def behavior_size(rest: Column) -> Column:
    """The response size (or time) that ``behavior_rest`` starts with."""
    return F.regexp_extract(rest, r"^\d+", 0).try_cast("bigint")


def behavior_tail(rest: Column) -> Column:
    """Blank-separated fields after the size that ``behavior_rest`` starts with.

    Split at single blanks, as Spark compiles a longer pattern again for every row.
    """
    blanks = F.translate(F.ltrim(rest, F.lit("0123456789")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(blanks, " "), "")


def tail_field(fields: Column, position: int) -> Column:
    """The 1-based field of ``behavior_tail``; missing fields are NULL."""
    return _null_if_empty(F.try_element_at(fields, F.lit(position)))


def last_match(line: Column, pattern: str) -> Column:
    """The last occurrence of ``pattern`` anywhere in the line, or NULL."""
    return _null_if_empty(F.regexp_extract(line, f"(?s)^.*({pattern})", 1))


def first_match(line: Column, pattern: str) -> Column:
    return _null_if_empty(F.regexp_extract(line, f"({pattern})", 1))
