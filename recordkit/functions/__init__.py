"""Column expressions shared by the operators. All are built-in Spark functions, so they stay in codegen."""

from recordkit.functions.coerce import (
    DECIMAL_NUMBER,
    INTEGER_LITERAL,
    PLAIN_DECIMAL,
    SCIENTIFIC_NUMBER,
    UNSIGNED_DIGITS,
    lenient_number,
    lenient_timestamp,
    matches,
    timestamp_ntz_literal,
)
from recordkit.functions.text import normalize_sex, strip_ws, title_case

__all__ = [
    "DECIMAL_NUMBER",
    "INTEGER_LITERAL",
    "PLAIN_DECIMAL",
    "SCIENTIFIC_NUMBER",
    "UNSIGNED_DIGITS",
    "lenient_number",
    "lenient_timestamp",
    "matches",
    "normalize_sex",
    "strip_ws",
    "timestamp_ntz_literal",
    "title_case",
]
