"""Exact number parsing and rounding expressions.

Money stays decimal from the cell text to the report. Rounding is done
once, on exact integers, so no intermediate scale can round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from formlake.functions.text import strip_ws

# A plain decimal number, optionally with an exponent, as Python's Decimal
# reads it (after a comma has been turned into a point).
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Type of parsed item numbers: 16 digits before and after the point. The
# product of two always fits 38 digits and is rounded to 6 places.
PARSE_TYPE = "decimal(32,16)"
WIDE_TYPE = "decimal(38,18)"
TOLERANCE = Decimal("0.005")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Number from a cell value with a comma read as a point; null when blank
    or unparseable (``1.234,56`` is unparseable)."""
    t = F.replace(strip_ws(_col(c)), F.lit(","), F.lit("."))
    return F.when(t.rlike(_PLAIN_NUMBER), (t).try_cast(PARSE_TYPE))


def exact_decimal(c, scale: int, precision: int = 18) -> Column:
    """Decimal at the given scale when the text is exactly representable.

    Null when the text is blank, has a comma, is not a finite plain number,
    or would need rounding to fit ``decimal(precision, scale)``.
    """
    t = strip_ws(_col(c))
    wide = (t).try_cast(WIDE_TYPE)
    narrow = (t).try_cast(f"decimal({precision},{scale})")
    ok = t.rlike(_PLAIN_NUMBER) & wide.isNotNull() & narrow.isNotNull() & (wide == narrow)
    return F.when(ok, narrow)


def within_tolerance(a, b, tol: Decimal = TOLERANCE) -> Column:
    """``|a - b| <= tol`` evaluated in decimal."""
    return F.abs(_col(a) - _col(b)) <= F.lit(tol)


def round_half_up_ratio(num, den, places: int = 2, out_type: str = "decimal(18,2)") -> Column:
    """``num / den`` rounded once, half away from zero, to ``places``.

    Computed as ``(2|A| + |B|) div (2|B|)`` where ``A = num * 10^places``.
    Both sides are read as ``decimal(30,8)`` (8 decimals, magnitudes below
    10^22), so every product and sum stays within 38 digits and is exact;
    the integer quotient is ``(x - x % y) / y``, an exact multiple, so
    nothing is rounded before the final step. Null when ``den`` is zero.
    """
    n = _col(num).cast("decimal(30,8)")
    d = _col(den).cast("decimal(30,8)")
    scale = F.lit(10**places).cast(f"decimal({places + 1},0)")
    x = F.abs(n) * scale * F.lit(2).cast("decimal(1,0)") + F.abs(d)
    y = F.abs(d) * F.lit(2).cast("decimal(1,0)")
    safe_y = F.when(y != 0, y)
    whole = ((x - x % safe_y) / safe_y).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    step = F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, (signed * step).cast(out_type))


def percent(part, whole, places: int = 2, out_type: str = "decimal(9,2)") -> Column:
    """``100 * part / whole`` rounded once half up; null when ``whole`` is 0."""
    return round_half_up_ratio(_col(part) * F.lit(100), whole, places, out_type)


def money_mean(total, count) -> Column:
    """Mean rounded once, half up, to cents."""
    return round_half_up_ratio(total, count, 2, "decimal(18,2)")


def round_half_even(c, places: int = 2) -> Column:
    return F.bround(_col(c), places)


def half_up(c, places: int = 2, out_type: str = "decimal(18,2)") -> Column:
    """Round an exact decimal half away from zero (Spark's ``round``)."""
    return F.round(_col(c), places).cast(out_type)
