"""Order-key patterns: the code written in a form and the code in a file name.

Patterns use ``(?U)`` so that ``\\d`` and ``\\s`` follow Unicode classes,
the same classes Python's ``re`` uses on text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order code as written in cell H2 of a form, found anywhere in the text.
ORDER_CODE_SEARCH = r"(?iU)OSM\.MQ/EQ-(\d+)F2"
# A whole cell that is exactly one order key, letters in any case.
ORDER_KEY_FULL = r"(?iU)\AOSM\.MQ/EQ-\d+F2\z"
# Loose file-name code: spaces and one separator allowed, any factory number.
FILENAME_CODE_LOOSE = r"(?iU)OSMMQEQ\s*[-_. ]?\s*(\d+)\s*F\s*(\d+)"
# Strict file-name code of a factory-2 form.
FILENAME_CODE_STRICT = r"(?iU)OSMMQEQ(\d+)F2"

ORDER_KEY_PREFIX = "OSM.MQ/EQ-"
ORDER_KEY_SUFFIX = "F2"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c, pattern: str, idx: int) -> Column:
    """Regex group, or null when the pattern does not match."""
    return F.when(
        _col(c).rlike(pattern), F.regexp_extract(_col(c), pattern, idx)
    )


def order_code_digits(c) -> Column:
    """Digits of the first order code in the text, as written (zeros kept)."""
    return _group(c, ORDER_CODE_SEARCH, 1)


def order_code(c) -> Column:
    """First order code in the text, rebuilt in upper case; null if none."""
    d = order_code_digits(c)
    return F.when(
        d.isNotNull(), F.concat(F.lit(ORDER_KEY_PREFIX), d, F.lit(ORDER_KEY_SUFFIX))
    )


def is_order_key(c) -> Column:
    """True when the whole text is one order key (case ignored)."""
    return F.coalesce(_col(c).rlike(ORDER_KEY_FULL), F.lit(False))


def filename_strict_digits(c) -> Column:
    """Digits of the strict file-name code, or null."""
    return _group(c, FILENAME_CODE_STRICT, 1)


def filename_has_loose_code(c) -> Column:
    return F.coalesce(_col(c).rlike(FILENAME_CODE_LOOSE), F.lit(False))


def filename_code(c) -> Column:
    """Normalised loose file-name code ``OSMMQEQ<n>F<f>``, zeros dropped."""
    number = _group(c, FILENAME_CODE_LOOSE, 1)
    factory = _group(c, FILENAME_CODE_LOOSE, 2)
    # Leading zeros are dropped by stripping them as text, so that codes
    # longer than any integer type stay exact.
    n = F.regexp_replace(number, r"^0+(?=.)", "")
    f = F.regexp_replace(factory, r"^0+(?=.)", "")
    return F.when(
        number.isNotNull(), F.concat(F.lit("OSMMQEQ"), n, F.lit("F"), f)
    )
