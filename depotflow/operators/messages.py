"""Item-state messages: JSON objects in UTF-8, written from rows and read back into rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    substring_index,
    to_json,
    when,
)

from depotflow.functions.json_values import (
    integer_value,
    is_present,
    parse_object,
    quoted_or_bare_integer,
    get_string_value,
)
from depotflow.functions.text import TIMESTAMP_PATTERN, decode_utf8, parse_timestamp
from depotflow.schemas import (
    MESSAGES_SCHEMA,
    POSITION_COLUMNS,
    STATE_FIELD_TYPES,
    STATE_FIELDS,
)

# How times are written in messages; further digits are cut off.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# The log keeps barcodes and warehouses as unsigned numbers and the deletion flag in 16 bits.
OUT_OF_RANGE_CONDITION = "shk_id < 0 or wh_id < 0 or is_deleted not between 0 and 65535"

REQUIRED_FIELDS = ("shk_id", "dt", "is_deleted", "wh_id")

REJECTION_REASONS = ("empty", "malformed", "missing")
QUARANTINE_SCHEMA = f"{MESSAGES_SCHEMA}, reason string"

# Nearly all messages are laid out as the publisher writes them. Checking these with one pattern and
# cutting out their values is much cheaper than the JSON parser, which takes all the rest.
_NUMBER_PATTERN = "(?:0|[1-9][0-9]{0,18})"
_FAST_PATH_PATTERN = (
    rf'\A\{{"shk_id": ?{_NUMBER_PATTERN}, ?"dt": ?"{TIMESTAMP_PATTERN}", ?"is_deleted": ?{_NUMBER_PATTERN},'
    rf' ?"state_id": ?"[A-Za-z0-9 ]*", ?"wh_id": ?{_NUMBER_PATTERN}\}}\z'
)


def to_messages(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One `payload` per row: a JSON object of the fields in the given order, nulls included."""
    options = {"timestampNTZFormat": MESSAGE_TIME_FORMAT, "ignoreNullFields": "false"}
    return rows.select(
        to_json(struct(*fields), options).cast("binary").alias("payload")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Each message's position, its text (null if it is not UTF-8) and its size in bytes."""
    return messages.select(
        *POSITION_COLUMNS,
        decode_utf8(col("payload")).alias("message_text"),
        octet_length("payload").cast("bigint").alias("n_bytes"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `is_object`, the five state fields and the `reason` to reject a message.

    Each field is read on its own and is null if it is absent or not of its type. `reason` is null
    for a good message, and otherwise the first of these that applies:

    - 'empty': there are no bytes;
    - 'malformed': there is no strict JSON object, or a field has a value that it may not have;
    - 'missing': a field other than `state_id` is absent or null.

    Only rejected messages keep their `payload`, so that a cached batch stays small.
    """
    text = col("payload").cast("string")
    is_usual = col("_is_usual")
    body = col("_body")
    parsed = when(~is_usual, parse_object(decode_utf8(col("payload")), STATE_FIELDS))
    cut = _extract_fast_path_fields(text)
    read = _extract_json_fields(body, integer_value)
    typed = {
        name: when(is_usual, cut[name]).otherwise(read[name]) for name in STATE_FIELDS
    }
    unreadable = [
        isnull(name) & (body.isNull() | is_present(body[name])) for name in typed
    ]
    reason = (
        when(expr("payload is null or octet_length(payload) = 0"), "empty")
        .when(reduce(or_, unreadable) | expr(OUT_OF_RANGE_CONDITION), "malformed")
        .when(
            expr(" or ".join(f"{name} is null" for name in REQUIRED_FIELDS)), "missing"
        )
    )
    return (
        messages.withColumn("_is_usual", text.rlike(_FAST_PATH_PATTERN))
        # Behind a generator, the parsing is not copied into each filter on the fields.
        .withColumn("_body", explode(array(parsed)))
        .withColumns(
            {"is_object": coalesce(is_usual | body.isNotNull(), lit(False)), **typed}
        )
        .withColumn("reason", reason)
        .withColumn("payload", expr("if(reason is null, null, payload)"))
        .drop("_is_usual", "_body")
    )


def get_valid_messages(parsed: DataFrame) -> DataFrame:
    """Position, send time and state fields of the parsed messages that break no rule."""
    return parsed.filter("reason is null").select(
        *POSITION_COLUMNS, "msg_ts", *STATE_FIELDS
    )


def get_invalid_messages(parsed: DataFrame) -> DataFrame:
    """The other messages as the quarantine keeps them, their bytes unchanged."""
    return parsed.filter("reason is not null").select(
        *POSITION_COLUMNS, "msg_ts", "payload", "reason"
    )


def recover_quarantined_messages(quarantined: DataFrame) -> DataFrame:
    """Like `good_messages`, the bad ones whose only faults are single quotes or quoted numbers.

    These are slips of spelling that leave no doubt about a value. Nothing else is guessed.
    """
    parsed = parse_object(decode_utf8(col("payload")), STATE_FIELDS, single_quotes=True)
    body = col("_body")
    return (
        quarantined.withColumn("_body", explode(array(parsed)))
        .filter(
            get_string_value(body["state_id"]).isNotNull()
            | ~is_present(body["state_id"])
        )
        .withColumns(_extract_json_fields(body, quoted_or_bare_integer))
        .dropna(subset=REQUIRED_FIELDS)
        .filter(f"not ({OUT_OF_RANGE_CONDITION})")
        .select(*POSITION_COLUMNS, "msg_ts", *STATE_FIELDS)
    )


def _extract_fast_path_fields(text: Column) -> dict[str, Column]:
    """The typed fields of a message in the usual form."""

    def cut(name: str, end: str, n_ends: int = 1) -> Column:
        return substring_index(substring_index(text, f'"{name}":', -1), end, n_ends)

    def quoted(name: str) -> Column:
        return substring_index(cut(name, '"', 2), '"', -1)

    values = {
        "shk_id": cut("shk_id", ","),
        "dt": quoted("dt"),
        "is_deleted": cut("is_deleted", ","),
        "state_id": quoted("state_id"),
        "wh_id": cut("wh_id", "}"),
    }
    return {
        name: values[name].try_cast(data_type)
        for name, data_type in STATE_FIELD_TYPES.items()
    }


def _extract_json_fields(
    body: Column, integer: Callable[[Column, str], Column]
) -> dict[str, Column]:
    """The typed fields of a parsed object."""

    def read(value: Column, data_type: str) -> Column:
        if data_type == "string":
            return get_string_value(value)
        if data_type == "timestamp_ntz":
            return parse_timestamp(get_string_value(value))
        return integer(value, data_type)

    return {
        name: read(body[name], data_type)
        for name, data_type in STATE_FIELD_TYPES.items()
    }
