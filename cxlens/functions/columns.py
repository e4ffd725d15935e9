"""Column helpers for the few expressions that are easy to get wrong.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time helpers are written so that results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_week(d: str | Column) -> Column:
    """Two-digit ISO week number without the year ('01' .. '53')."""
    return F.lpad(F.weekofyear(_c(d)).cast("string"), 2, "0")


def week_start(d: str | Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(_c(d), "week")


def month_name(d: str | Column) -> Column:
    """English full month name, without the year."""
    return F.date_format(_c(d), "MMMM")


def month_start(d: str | Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(_c(d), "month")


def wall_clock(ts: str | Column, zone: str | Column) -> Column:
    """Local wall clock (timestamp_ntz) of a UTC instant in a zone.

    The instant is first rendered in the session zone, then converted from
    it, so the result is the same whatever the session zone is.
    """
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.current_timezone(), z, _c(ts).cast("timestamp_ntz"))


def utc_wall_clock(ts: str | Column) -> Column:
    """UTC wall clock (timestamp_ntz) of an instant."""
    return wall_clock(ts, "UTC")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero."""
    return F.timestamp_diff("SECOND", _c(earlier), _c(later))


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in whole minutes, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _c(earlier), _c(later))


def round_half_away(x: str | Column, places: int) -> Column:
    """Round half away from zero on the scaled double.

    Scaling first makes ``1.005`` (stored just below 1.005) round down, as
    its binary value says, rather than following its decimal spelling.
    """
    scale = float(10 ** places)
    return F.round(_c(x) * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is zero or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def sorted_join(col: str, sep: str) -> Column:
    """Aggregate: non-NULL strings of a group sorted by value, joined by ``sep``.

    NULL for a group with no non-NULL value.  Sorting makes the text
    deterministic whatever the partitioning.
    """
    quoted = sep.replace("'", "\\'")
    return F.expr(f"listagg(`{col}`, '{quoted}') WITHIN GROUP (ORDER BY `{col}`)")


def join_nonempty(arr: str | Column, sep: str) -> Column:
    """Join the non-NULL strings of an array; NULL when none is left."""
    a = F.filter(_c(arr), lambda x: x.isNotNull())
    return F.when(F.size(a) > 0, F.array_join(a, sep))


def flag(cond: Column) -> Column:
    """A boolean that is false, not NULL, when its condition is unknown."""
    return F.coalesce(cond, F.lit(False))


def contains_ci(col: str | Column, text: str) -> Column:
    """Substring test after lower-casing."""
    return F.lower(_c(col)).contains(text.lower())


# Money and ratings carry few decimals; summing them as decimals makes the
# total exact and independent of the order in which partitions are merged.
MONEY = "decimal(38,9)"


def money_sum(col: str | Column) -> Column:
    """Aggregate: exact sum of a double column, returned as a double."""
    return F.sum(_c(col).cast(MONEY)).cast("double")


def exact_mean(col: str | Column) -> Column:
    """Aggregate: mean of the non-NULL values via an exact decimal sum."""
    c = _c(col)
    return F.try_divide(F.sum(c.cast(MONEY)).cast("double"), F.count(c).cast("double"))
