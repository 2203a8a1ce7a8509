"""Column-level rules shared by every feed: cleaning, lenient casts and text formatting."""

from sparkfeeds.functions.cleaning import (
    MISSING_WORDS,
    clean,
    is_rejected,
    nullify,
    strip_edge_whitespace,
    to_bigint,
    to_decimal,
    to_double,
    to_timestamp_utc,
    trim_spaces,
    utc_text,
)

__all__ = [
    "MISSING_WORDS",
    "clean",
    "is_rejected",
    "nullify",
    "strip_edge_whitespace",
    "to_bigint",
    "to_decimal",
    "to_double",
    "to_timestamp_utc",
    "trim_spaces",
    "utc_text",
]
