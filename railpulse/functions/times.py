"""Departure times as written in timetables: ``HH:mm`` local time in service order.

A day's service runs past midnight, written either as ``00:xx`` or as ``24:xx``; some times lack the
leading zero (``5:07``). A time is valid when it is ``H:MM`` or ``HH:MM`` with hour 0 to 29 and minute 0 to
59.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_TIME = r"^([0-9]|[01][0-9]|2[0-9]):[0-5][0-9]\z"


def is_valid_time(col: Column) -> Column:
    """True for a valid departure time, false for malformed text, false for null."""
    return F.coalesce(col.rlike(VALID_TIME), F.lit(False))


def written_hour(col: Column) -> Column:
    """The hour as written (0 to 29) of a valid time."""
    return F.substring_index(col, ":", 1).cast("int")


def hour_of_day(col: Column) -> Column:
    """Clock hour 0 to 23 of a valid time: the written hour mod 24, so 24:10 and 00:10 are both hour 0."""
    return F.pmod(written_hour(col), F.lit(24))


# The same rules for lambda variables inside array expressions (SQL text, applied to ``x``).
def valid_time_sql(x: str) -> str:
    return f"coalesce({x} rlike r'{VALID_TIME}', false)"


def written_hour_sql(x: str) -> str:
    return f"cast(substring_index({x}, ':', 1) as int)"


def minute_of_day_sql(x: str) -> str:
    return f"({written_hour_sql(x)} * 60 + cast(substring_index({x}, ':', -1) as int))"
