"""Small column helpers: strict text validation, dates and guarded ratios.

Java regular expressions treat ``$`` as "end of input or before a final line
terminator", so a field ending in a carriage return would pass ``^[0-9]+$``.
The patterns below anchor with ``\\A`` and ``\\z`` so that only the exact text
matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A non-empty run of ASCII digits, nothing else.
DIGITS = r"\A[0-9]+\z"
# Digits, optionally followed by a dot and more digits; no sign, no space.
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
# The shape yyyy-MM-dd; calendar validity is checked by try_to_date.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_long_digits(c: Column) -> Column:
    """True when ``c`` is a run of digits that fits a signed 64-bit integer."""
    return F.coalesce(c.rlike(DIGITS) & c.try_cast("bigint").isNotNull(), F.lit(False))


def parse_iso_date(c: Column) -> Column:
    """The date written as yyyy-MM-dd when it is a real calendar date, else null."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def date_code(d: Column) -> Column:
    """Fold a date into one number: day + 32 * month + 1000 * year."""
    return (F.dayofmonth(d) + 32 * F.month(d) + 1000 * F.year(d)).cast("double")
