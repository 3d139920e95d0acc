"""Text labels for windows and time axes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats shown on the dashboard: full window end, and hour-minute axis labels.
ENDWINDOW_FORMAT = "yyyy-MM-dd HH:mm:ss"
AXIS_FORMAT = "HHmm"


def endwindow(ts: Column) -> Column:
    """The window end as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(ts, ENDWINDOW_FORMAT)


def axis_label(ts: Column) -> Column:
    """``HHmm`` label used on the minute-series axis."""
    return F.date_format(ts, AXIS_FORMAT)


def millis_range(start: Column, end: Column) -> Column:
    """``[S, E]`` with both bounds as whole epoch milliseconds."""
    return F.format_string("[%d, %d]", F.unix_millis(start), F.unix_millis(end))
