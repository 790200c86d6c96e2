"""Strict parsers for string columns. Each returns null for invalid input.

Spark's casts are lenient: they trim whitespace and accept `2024` as a date. Each parser therefore
validates the whole string against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, regexp_extract, rtrim, when

from ledgerline.schemas import MONEY

_DECIMAL_PATTERN = r"[+-]?\d++(?:\.\d++)?"
_MONEY_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?0*\d{1,4})?"
# Matches zero with any exponent, and numbers so small that expanding them would exhaust memory.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"[+-]?0++(?:\.0++)?[eE][+-]?\d++|{_DECIMAL_PATTERN}[eE]-0*+\d{{5,}}"
)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
INSTANT_PATTERN = _DATE_PATTERN + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def read_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as the integer type `kind`. Overflow returns null."""
    return when(_full_match(text, r"[+-]?\d++"), text.try_cast(kind))


def read_money(text: Column) -> Column:
    """Parse a decimal as `MONEY`, rounding half away from zero to cents. Overflow returns null."""
    rounded = when(_full_match(text, _MONEY_PATTERN), text.try_cast(MONEY))
    return coalesce(
        rounded, when(_full_match(text, _ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(MONEY))
    )


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return when(_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def read_instant(text: Column) -> Column:
    """Parse a valid UTC timestamp in `yyyy-MM-ddTHH:mm:ssZ` format."""
    return when(_full_match(text, INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_offset_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an explicit UTC offset and optional fractional seconds."""
    pattern = INSTANT_PATTERN.removesuffix("Z") + r"(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)"
    return when(_full_match(text, pattern), text.try_cast("timestamp"))


def parse_prefixed_id(text: Column, prefix: str) -> Column:
    """Extract the numeric ID from a string such as `user_123`, where `prefix` is `user`."""
    return regexp_extract(text, rf"\A{prefix}_(\d{{1,18}})\z", 1).try_cast("bigint")


def exceeds_varchar_limit(text: Column, limit: int) -> Column:
    """Check if `text` overflows `VARCHAR(limit)`, ignoring trailing spaces, which get truncated."""
    return length(rtrim(text)) > limit


def first_failure_reason(**checks: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return coalesce(*[when(failed, name) for name, failed in checks.items()])
