"""Column-level building blocks of the click-model features.

Every function maps Spark ``Column`` objects to a ``Column`` built only from
native Spark SQL expressions, so Catalyst can fold, prune and code-generate
them.  They are usable on their own (``df.select(cross_text("a", "b"))``) and
are what the saveable ML stages in :mod:`clickforge.operators.stages` apply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text used for a missing member of a crossed pair.
NULL_TEXT = "null"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_text(c: str | Column) -> Column:
    """The category value as text: integers in plain decimal, strings as given.

    Null stays null and the empty string stays empty; callers decide whether
    those count as missing (see :func:`known_category`).
    """
    return _col(c).cast("string")


def empty_to_null(c: str | Column) -> Column:
    """Null when the value is null or exactly the empty string, else the value.

    No trimming: ``' '`` and values padded with spaces or no-break spaces are
    kept as they are.
    """
    return F.nullif(_col(c), F.lit(""))


def known_category(c: str | Column) -> Column:
    """Category text, or null when the value is null or the empty string."""
    return empty_to_null(category_text(c))


def cross_text(left: str | Column, right: str | Column, separator: str = "") -> Column:
    """Join two values into one crossed category.

    Each side is written as text and a null side is spelled ``'null'``, so the
    result is never null.  With the default empty separator different pairs can
    share a text, such as (1, 11) and (11, 1); that is the intended encoding.
    """
    parts = [F.coalesce(category_text(left), F.lit(NULL_TEXT)),
             F.coalesce(category_text(right), F.lit(NULL_TEXT))]
    if separator:
        return F.concat_ws(separator, *parts)
    return F.concat(*parts)


def presence_flag(c: str | Column) -> Column:
    """1.0 when the value is not null, else 0.0.  NaN, 0 and '' count as present."""
    return _col(c).isNotNull().cast("double")


def log_plus_one(c: str | Column) -> Column:
    """ln(x + 1), with x widened to double before the addition.

    Null for a null input and for x <= -1; NaN and +infinity pass through.
    The sum is formed before the logarithm, so x = 1e-20 gives 0.0.
    """
    return F.log(_col(c).cast("double") + F.lit(1.0))


def missing_number(c: str | Column) -> Column:
    """True when a numeric value is null or NaN, the values a mean fill replaces."""
    x = _col(c).cast("double")
    return x.isNull() | F.isnan(x)


def present_number(c: str | Column) -> Column:
    """The value as double, or null when it is null or NaN."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x)


def is_binary_label(c: str | Column) -> Column:
    """True exactly for labels 0.0 and 1.0 (null and NaN give false)."""
    x = _col(c).cast("double")
    return F.coalesce(x.isin(0.0, 1.0), F.lit(False))


def hour_start(c: str | Column) -> Column:
    """Start of the hour of a ``timestamp_ntz`` value, built from its own fields.

    No session time zone is involved, unlike ``date_trunc``, which works on
    zoned timestamps.
    """
    x = _col(c)
    return F.make_timestamp_ntz(F.year(x), F.month(x), F.dayofmonth(x), F.hour(x),
                                F.lit(0), F.lit(0))
