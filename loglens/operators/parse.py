"""Turn raw log lines and topic records into typed rows.

Canonical schemas::

    access_log    host STRING, event_time TIMESTAMP, path STRING, status INT,
                  content_size BIGINT
    behavior_log  access_log + user_id, mid_id, user_event, device_status,
                  province, city (all STRING)

All parsing is built-in expressions on the line column; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import clf

ACCESS_FIELDS = ("host", "event_time", "path", "status", "content_size")
BEHAVIOR_TAIL = ("mid_id", "user_id", "user_event", "device_status", "province", "city")
BEHAVIOR_FIELDS = ACCESS_FIELDS + (
    "user_id", "mid_id", "user_event", "device_status", "province", "city",
)

# Values the old behaviour parser searched for anywhere in a line.
COMPAT_EVENTS = "order|follow|reg"
COMPAT_STATUSES = "online|offline|warn"
# A run of characters outside Latin-1: the old parser's notion of a place name.
NON_LATIN_RUN = r"[^\x00-\xff]+"


def is_eligible_file(file_path: Column) -> Column:
    """False for partial uploads (``*.filepart``) and files under a ``backup`` folder."""
    return ~(file_path.endswith(".filepart") | file_path.rlike(r"(^|/)backup(/|$)"))


def eligible_lines(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Lines of finished, live log files only."""
    return lines.filter(is_eligible_file(F.col(path_col)))


def access_field_map(line: Column) -> dict[str, Column]:
    return {
        "host": clf.host(line),
        "event_time": clf.event_time(line),
        "path": clf.path(line),
        "status": clf.status(line),
        "content_size": clf.content_size(line),
        "event_instant": clf.event_instant(line),
    }


def access_fields(line: Column, fields: tuple[str, ...] = ACCESS_FIELDS) -> list[Column]:
    m = access_field_map(line)
    return [m[name].alias(name) for name in fields]


def parsed_once(df: DataFrame, keep: tuple[str, ...], fields: list[Column]) -> DataFrame:
    """Project parsed fields so that later filters cannot re-run the parse.

    Catalyst pushes a filter on a computed column below its projection by
    substituting the expression, which would evaluate every regular
    expression twice (once in the filter, once in the projection). Emitting
    the fields through a one-row ``inline`` makes them the output of a
    generator, which filters on them cannot be pushed beneath. A generator's
    fields are not pruned, so callers ask only for the fields they read.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def parse_access_log(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                     fields: tuple[str, ...] = ACCESS_FIELDS) -> DataFrame:
    """Parse CLF lines into ``access_log`` rows (or the listed ``fields``), one per line.

    The line is stripped of surrounding white space first. Unparseable parts are
    NULL, so blank and junk lines survive as rows of NULLs that data-quality
    reports can count.
    """
    stripped = lines.select(*keep, clf.strip(F.col(value_col)).alias("_line"))
    return parsed_once(stripped, keep, access_fields(F.col("_line"), fields))


def with_event_time(lines: DataFrame, value_col: str = "value", honor_offset: bool = False,
                    name: str = "event_time") -> DataFrame:
    """Add the time of the first bracketed group: clock time, or true instant."""
    fn = clf.event_instant if honor_offset else clf.event_time
    return lines.withColumn(name, fn(F.col(value_col)))


def decode_records(records: DataFrame, value_col: str = "value") -> Column:
    """A topic value (binary or text) as UTF-8 text, nothing removed."""
    value = F.col(value_col)
    if dict(records.dtypes)[value_col] == "binary":
        return value.cast("string")
    return value


def split_valid_lines(records: DataFrame, value_col: str = "value",
                      keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Check each record: ``line`` (trailing CR/LF/blanks removed) and ``valid``.

    Rejected lines are kept, not dropped, so they can be quarantined. Only the
    prefix up to the size is checked; impossible dates still pass.
    """
    line = clf.strip_end(decode_records(records, value_col))
    with_line = records.select(*keep, line.alias("line"))
    return with_line.withColumn("valid", clf.is_valid_behavior_line(F.col("line")))


def behavior_field_map(line: Column, rest: Column | None = None) -> dict[str, Column]:
    """Access fields plus the six trailing fields read by position, by name, of a valid line.

    ``rest`` is the line from its size on, where a caller has it already.
    """
    rest = clf.behavior_rest(line) if rest is None else rest
    tail = clf.behavior_tail(rest)
    fields = {
        "host": clf.host(line),
        "event_time": clf.behavior_event_time(line),
        "path": clf.path(line),
        "status": clf.status(line),
        "content_size": clf.behavior_size(rest),
        "event_instant": clf.behavior_event_instant(line),
    }
    fields.update({name: clf.tail_field(tail, i + 1) for i, name in enumerate(BEHAVIOR_TAIL)})
    return fields


def behavior_fields(line: Column, fields: tuple[str, ...] = BEHAVIOR_FIELDS, rest: Column | None = None) -> list[Column]:
    m = behavior_field_map(line, rest)
    return [m[name].alias(name) for name in fields]


def compat_behavior_field_map(line: Column) -> dict[str, Column]:
    """The old search-the-whole-line reading of the trailing fields."""
    return {
        "host": clf.host(line),
        "event_time": clf.event_time(line),
        "path": clf.path(line),
        "status": clf.status(line),
        "content_size": clf.behavior_size(clf.behavior_rest(line)),
        "user_id": clf.last_match(line, r"user_\d+"),
        "mid_id": clf.last_match(line, r"mid_\d+"),
        "user_event": clf.last_match(line, COMPAT_EVENTS),
        "device_status": clf.last_match(line, COMPAT_STATUSES),
        "province": clf.first_match(line, NON_LATIN_RUN),
        "city": F.nullif(F.regexp_extract(line, f"({NON_LATIN_RUN})$", 1), F.lit("")),
    }


def compat_behavior_fields(line: Column, fields: tuple[str, ...] = BEHAVIOR_FIELDS) -> list[Column]:
    m = compat_behavior_field_map(line)
    return [m[name].alias(name) for name in fields]


def with_rest(checked: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, ``line`` and ``rest``: the line from its size on, which only valid lines have.

    One search both checks a line and finds its trailing fields.
    """
    return parsed_once(checked, tuple(dict.fromkeys((*keep, "line"))), [clf.behavior_rest(F.col("line")).alias("rest")])


def parse_behavior_lines(checked: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                         compat: bool = False, fields: tuple[str, ...] = BEHAVIOR_FIELDS) -> DataFrame:
    """Parse the valid rows of ``split_valid_lines`` into ``behavior_log`` rows
    (or only the listed ``fields``)."""
    if compat:
        return parsed_once(checked.filter(F.col("valid")), keep, compat_behavior_fields(F.col("line"), fields))
    valid = with_rest(checked, keep).filter("rest IS NOT NULL")
    return parsed_once(valid, keep, behavior_fields(F.col("line"), fields, F.col("rest")))


def parse_behavior_log(records: DataFrame, value_col: str = "value",
                       keep: tuple[str, ...] = ("partition", "offset"), compat: bool = False,
                       fields: tuple[str, ...] = BEHAVIOR_FIELDS) -> DataFrame:
    """Validate and parse behaviour records in one pass over the topic."""
    return parse_behavior_lines(split_valid_lines(records, value_col, keep), keep, compat, fields)


def timed(log: DataFrame) -> DataFrame:
    """Rows with a usable event time; the input of every windowed metric."""
    return log.filter(F.col("event_time").isNotNull())
