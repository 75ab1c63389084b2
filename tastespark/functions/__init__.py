"""Column expressions shared by the operators."""

from tastespark.functions.columns import (
    DIGITS,
    ISO_DATE,
    UNSIGNED_DECIMAL,
    date_code,
    is_long_digits,
    parse_iso_date,
)

__all__ = [
    "DIGITS",
    "ISO_DATE",
    "UNSIGNED_DECIMAL",
    "date_code",
    "is_long_digits",
    "parse_iso_date",
]
