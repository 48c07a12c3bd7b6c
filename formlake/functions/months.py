"""Portuguese month names and month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case Portuguese month names, January to December.
MONTHS = (
    "JANEIRO", "FEVEREIRO", "MARÇO", "ABRIL", "MAIO", "JUNHO",
    "JULHO", "AGOSTO", "SETEMBRO", "OUTUBRO", "NOVEMBRO", "DEZEMBRO",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names() -> Column:
    return F.array(*[F.lit(m) for m in MONTHS])


def month_number(c) -> Column:
    """1-12 for an exact upper-case month name, else null."""
    return F.nullif(F.array_position(_names(), _col(c)), F.lit(0)).cast("int")


def month_name(c) -> Column:
    """Month name for a number 1-12, else null."""
    n = _col(c).cast("int")
    return F.when(n.between(1, 12), F.try_element_at(_names(), n))


def month_key(year, month) -> Column:
    """Year x 100 + month, as an int."""
    return (_col(year).cast("int") * 100 + _col(month).cast("int")).cast("int")
