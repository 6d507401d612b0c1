"""Column expressions: text cleaning, time parsing and row digests."""

from dimflow.functions.hashing import canonical_text, row_hash, strict_hash, strict_text
from dimflow.functions.text import is_blank, is_padded, normalize_code, strip_spaces
from dimflow.functions.time import parse_source_time, ts_literal

__all__ = [
    "canonical_text", "row_hash", "strict_hash", "strict_text",
    "is_blank", "is_padded", "normalize_code", "strip_spaces",
    "parse_source_time", "ts_literal",
]
