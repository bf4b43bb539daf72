"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return unhex(substring(sha2(text, 256), 1, 32))


def dedup_priority() -> Column:
    """Return the sort key for which document keeps duplicated content: `doc_id`, nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("seniority")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]
