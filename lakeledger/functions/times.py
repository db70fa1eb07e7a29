"""Timestamp text parsing and whole-second differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, 'T' or a space, HH:MM:SS, then optionally Z or a +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):([0-5]\d)(Z|([+-])(\d{2}):(\d{2}))?\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def parse_utc_timestamp(text: Column) -> Column:
    """``timestamp_ntz`` in UTC from ISO-like text; NULL when the text or the calendar is invalid.

    An offset is applied so that the result is the UTC wall-clock time.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_TEXT, i)

    well_formed = text.rlike(TIMESTAMP_TEXT)
    local = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("int"),
    )
    sign = F.when(part(8) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        part(8) != "", sign * (part(9).cast("int") * 60 + part(10).cast("int"))
    ).otherwise(F.lit(0))
    return F.when(well_formed, F.timestamp_add("MINUTE", -offset_minutes, local))


def parse_date(text: Column) -> Column:
    """``date`` from exactly YYYY-MM-DD text; NULL for anything else or an impossible date."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def _ntz(ts: Column, hour: Column | None, minute: Column | None, second: Column | None) -> Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts),
        hour if hour is not None else zero, minute if minute is not None else zero, second if second is not None else zero,
    )


def floor_to(unit: str, ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to ``second``, ``hour`` or ``day``.

    Built from the wall-clock fields, so the result does not depend on the session time zone.
    """
    if unit == "second":
        return _ntz(ts, F.hour(ts), F.minute(ts), F.second(ts))
    if unit == "hour":
        return _ntz(ts, F.hour(ts), None, None)
    if unit == "day":
        return _ntz(ts, None, None, None)
    raise ValueError(f"unsupported unit {unit}")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` after truncating both to the second."""
    return F.timestamp_diff("SECOND", floor_to("second", start), floor_to("second", end))
