"""Numeric column expressions.

Means of ratings are computed exactly: values are summed as decimals, so the result does not
depend on the order in which partitions are combined, and rounding is half up on the exact
quotient.  A floating-point ``round(avg(x), 2)`` can land on either side of a tie such as 8.075
depending on summation order, so it could differ between two runs of the same job on a cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type a single value is held in while summing: six fractional digits hold ratings and
# counts exactly; the sum widens to decimal(34,6).
_VALUE_DECIMAL = "decimal(24,6)"
# Types used to divide for an ordering key: the quotient gets 19 fractional digits, which keeps
# any two distinct means of one-decimal values over groups of up to 10**9 rows apart.
_SUM_FOR_DIVISION = "decimal(20,6)"
_COUNT_FOR_DIVISION = "decimal(12,0)"

# ASCII blanks ignored around numbers held as text: space, tab, line feed, carriage return,
# form feed and vertical tab.
_ASCII_BLANKS = " \t\n\r\f\x0b"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_PLAIN_DECIMAL = f"^{_DECIMAL}$"
# A decimal number in units of ten thousand.
_TEN_THOUSANDS = f"^{_DECIMAL}万$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, with NaN turned into NULL so that aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``places``, as double.

    Both inputs must be exact (integers or decimals).  The rounding is integer arithmetic,
    ``floor((2 * 10**places * |n| + d) / (2 * d))``, so ties are resolved exactly.  NULL when the
    denominator is zero or NULL.
    """
    den = denominator.cast("decimal(20,0)")
    scaled = F.abs(numerator).cast("decimal(34,6)") * F.lit(2 * 10**places).cast("decimal(4,0)")
    units = F.call_function("div", scaled + den, den * F.lit(2))
    signed = F.when(numerator < 0, -units).otherwise(units)
    return F.when(den > 0, signed.cast("double") / F.lit(float(10**places)))


def rounded_mean(c: str | Column, places: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL, non-NaN values, rounded half up to ``places``.

    Values are held as ``decimal(24,6)``; the result is a double, NULL for a group without values.
    """
    v = nan_to_null(_col(c)).cast(_VALUE_DECIMAL)
    return rounded_ratio(F.sum(v), F.count(v), places)


def exact_mean(c: str | Column) -> Column:
    """Aggregate: mean of the non-NULL, non-NaN values as a decimal with 19 fractional digits.

    Used as an ordering key, where two groups with different true means must never tie.
    """
    v = nan_to_null(_col(c)).cast(_VALUE_DECIMAL)
    return F.sum(v).cast(_SUM_FOR_DIVISION) / F.count(v).cast(_COUNT_FOR_DIVISION)


def trunc_int(c: str | Column) -> Column:
    """Truncate toward zero to int; NULL for NULL, NaN and out-of-range values."""
    return _col(c).try_cast("int")


def strip_ascii_blanks(c: str | Column) -> Column:
    """The text without leading and trailing ASCII blanks."""
    return F.btrim(_col(c), F.lit(_ASCII_BLANKS))


def text_to_number(c: str | Column) -> Column:
    """Read text as a double, the way a careful reader of a CSV export would.

    Leading and trailing ASCII blanks are ignored; ``nan`` in any letter case is NaN; any other
    text that is not a plain decimal number (``''``, ``'NA'``, ``'1.2万'``, words) is NULL.
    """
    t = strip_ascii_blanks(c)
    return F.when(F.lower(t) == "nan", F.lit(float("nan"))).when(
        t.rlike(_PLAIN_DECIMAL), t.try_cast("double")
    )


def text_to_count(c: str | Column, ten_thousands: bool = False) -> Column:
    """Read text as a whole count, truncating a fraction toward zero (``'2313.0'`` gives 2313).

    With ``ten_thousands`` a number directly followed by ``万`` is 10,000 times that number, so
    ``'1.2万'`` gives 12000.  Only digits are moved and read, so large counts keep every digit and
    nothing is rounded up; NaN and unreadable text are NULL.
    """
    t = strip_ascii_blanks(c)
    whole = F.substring_index(t, ".", 1)
    count = F.when(
        t.rlike(_PLAIN_DECIMAL), F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("bigint"))
    )
    if not ten_thousands:
        return count
    number = F.concat(F.rtrim(t, F.lit("万")), F.lit("."))
    moved = F.rpad(F.substring(F.split_part(number, F.lit("."), F.lit(2)), 1, 4), 4, "0")
    digits = F.concat(F.split_part(number, F.lit("."), F.lit(1)), moved)
    return F.when(t.rlike(_TEN_THOUSANDS), digits.try_cast("bigint")).otherwise(count)
