"""Null-safe column expressions.

Every helper returns a ``Column`` built from built-in Spark functions, so it stays
inside whole-stage code generation.  Missing values follow one rule throughout
the library: NaN is turned into SQL NULL on entry, and divisions never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Renewal ages of an identity document, in days: 0, 20, 25 and 45 years of 366 days.
RENEWAL_CUTS = (0, 7320, 9150, 16470)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_floating(data_type) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``a / b`` as a double; NULL on a NULL operand or a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def flag(predicate: Column) -> Column:
    """A comparison as 0/1 where an unknown (NULL) outcome counts as 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def status_level(status: Column | str) -> Column:
    """Monthly bureau status as a delinquency level.

    'X' (unknown) and 'C' (closed) are level 0, a digit string is its integer,
    NULL stays NULL.
    """
    s = _col(status)
    return F.when(s.isin("X", "C"), F.lit(0)).otherwise(s.try_cast("int"))


def previous_threshold(x: Column | str, cuts: tuple[int, ...] = RENEWAL_CUTS) -> Column:
    """Largest cut strictly below ``x``; NULL when ``x`` is NULL or no cut is below it."""
    v = _col(x)
    expr = None
    for cut in sorted(cuts, reverse=True):
        cond = v > F.lit(cut)
        expr = F.when(cond, F.lit(float(cut))) if expr is None else expr.when(cond, F.lit(float(cut)))
    return expr


def days_past_due(paid_day: Column | str, due_day: Column | str) -> tuple[Column, Column]:
    """(days paid after the due day, days paid before it); 0 when either day is missing."""
    d = _col(paid_day).cast("double") - _col(due_day).cast("double")
    return F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))


def split_fraction(key: Column | str, seed: int) -> Column:
    """A reproducible number in [0, 1) from a seeded MD5 of the key.

    The first eight hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    32-bit integer and divided by 2^32.  The same value comes out of any engine
    with MD5, so a split is stable across runs, clusters and partitionings.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
