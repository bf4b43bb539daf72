"""Strict string parsing.

Spark's casts accept padding, missing components and trailing time zones. These functions return
null unless the input matches the expected format exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, try_validate_utf8

INTEGER_PATTERN = r"[+-]?[0-9]+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}(?:\.[0-9]{{3}})?"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string without altering them. Return null if they are not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer. Return null if it is invalid or overflows `data_type`."""
    return _full_match_or_empty(text, INTEGER_PATTERN).try_cast(data_type)


def parse_timestamp(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp with optional `.SSS`."""
    return _full_match_or_empty(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date. An optional `THH:mm:ss` suffix is validated and dropped."""
    return (
        _full_match_or_empty(text, f"{DATE_PATTERN}(?:T{TIME_OF_DAY_PATTERN})?")
        .try_cast("timestamp_ntz")
        .cast("date")
    )


def _full_match_or_empty(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches `pattern`, else '', which `try_cast` turns into null."""
    return regexp_extract(text, rf"\A{pattern}\z", 0)
