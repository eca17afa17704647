"""Cleaning and feature expressions of the study, as plain Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double(col: Column | str) -> Column:
    """Numeric value as a double with NaN and unreadable values as null."""
    x = _c(col).try_cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def binarize(col: Column | str) -> Column:
    """0/1 flag: 1 when the value is a number above 0.5, else 0 (never null)."""
    return F.when(as_double(col) > 0.5, F.lit(1)).otherwise(F.lit(0))


# Southern-hemisphere seasons by calendar month.
SEASON_MONTHS = {
    "Summer": (12, 1, 2),
    "Autumn": (3, 4, 5),
    "Winter": (6, 7, 8),
    "Spring": (9, 10, 11),
}
SEASON_NAMES = tuple(SEASON_MONTHS)


def month_to_season(col: Column | str) -> Column:
    """Season name of a month number; other values (0, 13, null) give null."""
    m = _c(col).try_cast("int")
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def interval_flag(ts: Column, start: Column, end: Column) -> Column:
    """1 if start <= ts <= end with all three known, else 0."""
    inside = ts.isNotNull() & start.isNotNull() & end.isNotNull() & (ts >= start) & (ts <= end)
    return F.when(inside, F.lit(1)).otherwise(F.lit(0))


def seconds_since_end(ts: Column, end: Column) -> Column:
    """Seconds from ``end`` to ``ts`` when ``ts`` is strictly later, else null."""
    from cohortlab.functions.timeparse import seconds_between

    return F.when(ts > end, seconds_between(end, ts))


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` when ``den > 0``; otherwise ``num`` itself (null den too)."""
    n = num.cast("double")
    return F.when(den > 0, n / den).otherwise(n)


def smoothed_ratio(num: Column, den: Column, offset: float = 1) -> Column:
    """``num / (den + offset)``; null when either is null or the sum is 0."""
    return F.try_divide(num.cast("double"), den.cast("double") + F.lit(float(offset)))


def smoothed_reciprocal(x: Column, offset: float = 0.1) -> Column:
    """``1 / (x + offset)``; null when x is null or NaN or the sum is 0."""
    return F.try_divide(F.lit(1.0), as_double(x) + F.lit(offset))


def log1p_target(x: Column) -> Column:
    """ln(1 + x) where x > -1, else null."""
    v = as_double(x)
    return F.when(v > -1, F.log1p(v))


# Time-of-night bins, closed on the right, by hours after sunset.
NIGHT_BINS = (
    ("Early", 1, 0.0, 2.0),
    ("Mid-Early", 2, 2.0, 4.0),
    ("Mid-Late", 3, 4.0, 6.0),
    ("Late", 4, 6.0, 24.0),
)


def night_bin(hours: Column) -> tuple[Column, Column]:
    """(label, ordinal) of the time-of-night bin; out of range gives nulls."""
    h = as_double(hours)
    label = None
    ordinal = None
    for name, idx, lo, hi in NIGHT_BINS:
        cond = (h >= lo) & (h <= hi) if idx == 1 else (h > lo) & (h <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        ordinal = F.when(cond, F.lit(idx)) if ordinal is None else ordinal.when(cond, F.lit(idx))
    return label.otherwise(F.lit(None).cast("string")), ordinal.otherwise(F.lit(None).cast("int"))


def normalize_season_label(col: Column | str) -> Column:
    """Trimmed, case-folded season name written capitalised, or 'other'."""
    text = F.lower(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))
    expr = None
    for name in SEASON_NAMES:
        cond = text == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("other")))
