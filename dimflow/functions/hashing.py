"""Row digests used for change detection.

``row_hash`` is the compatible digest: each tracked value cast to text,
NULL turned into the empty string, values joined with ``||`` and hashed
with SHA-256. NULL and '' therefore hash alike and the separator is not
escaped. ``strict_hash`` encodes every value with a NULL marker and its
length, so no two different tuples share an encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def canonical_text(columns: Sequence[str]) -> Column:
    """Values cast to text, NULL as '', joined by the separator."""
    return F.concat_ws(
        SEPARATOR, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    )


def row_hash(columns: Sequence[str], strict: bool = False) -> Column:
    """SHA-256 of ``canonical_text`` as 64 lower-case hex digits.

    With ``strict``, the unambiguous encoding of ``strict_text`` is hashed.
    """
    return F.sha2(strict_text(columns) if strict else canonical_text(columns), 256)


def strict_text(columns: Sequence[str]) -> Column:
    """Prefix-free encoding: 'N' for NULL, else 'S<length>:<value>'."""
    parts = []
    for c in columns:
        v = F.col(c).cast("string")
        parts.append(
            F.when(v.isNull(), F.lit("N"))
            .otherwise(F.concat(F.lit("S"), F.length(v).cast("string"), F.lit(":"), v))
        )
    return F.concat(*parts)


def strict_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of ``strict_text``: NULL differs from '' and separators cannot collide."""
    return F.sha2(strict_text(columns), 256)
