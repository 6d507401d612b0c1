"""Text cleaning that touches only U+0020 spaces.

Spark's ``trim`` removes only the space character by default, which is what
the feed rules ask for: tabs and no-break spaces are content and stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def normalize_code(c: str | Column) -> Column:
    """Join code as compared on both sides: outer spaces removed, upper case."""
    return F.upper(F.trim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """Non-NULL text made only of U+0020 spaces (the empty string included)."""
    col = _col(c)
    return col.isNotNull() & (F.trim(col) == F.lit(""))


def is_padded(c: str | Column) -> Column:
    """Non-blank text that starts or ends with a U+0020 space."""
    col = _col(c)
    return (col.isNotNull() & (F.trim(col) != F.lit(""))
            & (col.startswith(" ") | col.endswith(" ")))
