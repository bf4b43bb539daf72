"""Parse and validate lines of uploaded CSV files against the expected schema.

Spark's CSV reader pads short lines, trims numbers and tolerates malformed quotes. Uploads require
strict validation with every invalid line reported, so each full line is matched by a regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    inline,
    length,
    lit,
    replace,
    struct,
    substring,
    substring_index,
    when,
)

from depotflow.functions.text import INTEGER_PATTERN, TIMESTAMP_PATTERN

UPLOAD_COLUMNS = ("shk_id", "state_id", "wh_id", "dt")
UPLOAD_HEADER = ",".join(UPLOAD_COLUMNS)

BAD_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _optionally_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"{pattern}")'


# Possessive quantifiers keep matching time linear on very long lines.
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{_optionally_quoted(INTEGER_PATTERN)},{_TEXT_FIELD_PATTERN},{_optionally_quoted(INTEGER_PATTERN)},{_optionally_quoted(TIMESTAMP_PATTERN)}\r?\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the four typed columns, with `dt` truncated to seconds, and the line's `kind`.

    `kind` is 'header' for line 1, otherwise 'good', 'empty' or 'bad'. One trailing CR is ignored.
    """
    line = col("line_text")
    kind = (
        when(col("line_no") == 1, "header")
        .when(
            expr("shk_id is not null and wh_id is not null and dt is not null"), "good"
        )
        .when(line.isin("", "\r"), "empty")
        .otherwise("bad")
    )
    # Wrap the regex match in a generator so Spark does not inline it into every filter on `kind`.
    fields = inline(array(when(line.rlike(_LINE_PATTERN), _parse_fields(line))))
    return lines_df.select("*", fields).withColumn("kind", kind)


def is_expected_header(line: Column) -> Column:
    """Check whether a line is the expected header, allowing a leading BOM and a trailing CR."""
    headers = (UPLOAD_HEADER, f"\N{BYTE ORDER MARK}{UPLOAD_HEADER}")
    return line.isin(*headers, *(f"{header}\r" for header in headers))


def _parse_fields(line: Column) -> Column:
    """Parse a line that matches `_LINE_PATTERN`. Only the second field can contain commas."""
    first_field = substring_index(line, ",", 1)
    last_two_fields = substring_index(line, ",", -2)
    other_fields_length = length(first_field) + length(last_two_fields) + 2
    state_id = substring(
        line, length(first_field) + 2, length(line) - other_fields_length
    )
    other_fields = (
        first_field,
        substring_index(last_two_fields, ",", 1),
        substring_index(last_two_fields, ",", -1),
    )
    shk_id, wh_id, dt = (btrim(field, lit('"')) for field in other_fields)
    return struct(
        shk_id.try_cast("bigint").alias("shk_id"),
        _unquote(state_id).alias("state_id"),
        wh_id.try_cast("bigint").alias("wh_id"),
        substring(dt, 1, _WHOLE_SECONDS_LENGTH).try_cast("timestamp_ntz").alias("dt"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
