"""Text cleaning and comparison expressions.

Every function returns a Spark ``Column``, so the work stays inside the
JVM and whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space: Unicode white space plus the four ASCII
# information separators that ``str.strip`` also removes.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_EDGES = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"
_RUNS = r"(?U)" + WHITESPACE_CLASS + r"+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), _EDGES, "")


def clean_text(c) -> Column:
    """Trimmed text, with the empty string turned into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def collapse_ws(c) -> Column:
    """Join every run of white space into a single space."""
    return F.regexp_replace(_col(c), _RUNS, " ")


def casefold(c) -> Column:
    """Approximate Unicode case folding (``ß`` folds through ``SS``)."""
    return F.lower(F.upper(_col(c)))


def fold_label(c) -> Column:
    """Trimmed and case-folded label, used for sectors, headers and names."""
    return casefold(strip_ws(c))


def upper_label(c) -> Column:
    """Trimmed and upper-cased label, used for legacy keys and month names."""
    return F.upper(strip_ws(c))


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def comparison_text(value, kind=None) -> Column:
    """Tolerant comparison form of a cell value.

    White-space runs collapse to one space, the text is trimmed and case
    folded; accents stay. Null, the empty text and a numeric zero cell all
    compare as the empty string.
    """
    v = _col(value)
    folded = casefold(strip_ws(collapse_ws(v)))
    if kind is None:
        return F.coalesce(folded, F.lit(""))
    k = _col(kind)
    numeric_zero = (k == F.lit("number")) & (
        (v).try_cast("decimal(38,18)") == F.lit(0)
    )
    return F.when(F.coalesce(numeric_zero, F.lit(False)), F.lit("")).otherwise(
        F.coalesce(folded, F.lit(""))
    )
