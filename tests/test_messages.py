"""Tests for parsing and serializing item-state messages. The malformed messages are synthetic."""

import hashlib
import json
from collections import Counter

import pytest

from depotflow.operators.messages import (
    decode_messages,
    get_invalid_messages,
    get_valid_messages,
    parse_messages,
    recover_quarantined_messages,
    to_messages,
)
from depotflow.plans.topic.inspection import profile_message_fields
from depotflow.plans.topic.queries import salvage_state_messages
from depotflow.schemas import MESSAGES_SCHEMA, STATE_FIELDS, STATE_MESSAGE_SCHEMA
from tests.support import (
    parse_ts,
    create_df,
    generate_mutations,
    collect_row_counts,
    parse_strict_integer,
    parse_strict_json,
    parse_strict_timestamp,
)

SENT_AT = parse_ts("2025-05-20 08:00:01")
VALID_FIELDS = dict(
    shk_id=1, dt="2025-05-20 08:00:00.250", is_deleted=0, state_id="A", wh_id=2
)
EXPECTED_VALUES = (1, parse_ts("2025-05-20 08:00:00.250"), 0, "A", 2)
VALID_PAYLOAD = json.dumps(VALID_FIELDS)


def make_payload(**overrides) -> str:
    return json.dumps({**VALID_FIELDS, **overrides})


def make_payload_with_extra(value: str) -> str:
    return f'{VALID_PAYLOAD[:-1]}, "extra": {value}}}'


def create_messages_df(spark, payloads):
    encoded_payloads = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return create_df(
        spark,
        [
            (0, offset, SENT_AT, payload)
            for offset, payload in enumerate(encoded_payloads)
        ],
        MESSAGES_SCHEMA,
    )


REJECT_REASON_BY_PAYLOAD = {
    VALID_PAYLOAD: None,
    f" \r\n\t{VALID_PAYLOAD}\n": None,
    make_payload(shk_id=2**63 - 1, is_deleted=65535, wh_id=2**31 - 1): None,
    make_payload(dt="2024-02-29 23:59:59"): None,
    make_payload(state_id=None): None,
    make_payload(seal=1, _shk_id="x", error="x", nested={"shk_id": "x"}): None,
    VALID_PAYLOAD.replace('"shk_id"', r'"shk_\u0069d"'): None,
    VALID_PAYLOAD.replace('"is_deleted": 0', '"is_deleted": -0'): None,
    make_payload_with_extra(f'"{"x" * 300_000}"'): None,
    make_payload_with_extra("[" * 100_000 + "]" * 100_000): None,
    make_payload_with_extra("9" * 1200): None,
    make_payload_with_extra(json.dumps('\\"' * 200_000)): None,
    make_payload_with_extra("1e999"): None,
    None: "empty",
    "": "empty",
    "  ": "malformed",
    "null": "malformed",
    f"[{VALID_PAYLOAD}]": "malformed",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}": "malformed",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "malformed",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}]": "malformed",
    f"{VALID_PAYLOAD} x": "malformed",
    VALID_PAYLOAD + ',{"seal":1}]} junk': "malformed",
    VALID_PAYLOAD
    + f',{{"seal":"{hashlib.sha256(VALID_PAYLOAD.encode()).hexdigest()}"}}]}} junk': "malformed",
    f"\N{BOM}{VALID_PAYLOAD}": "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    VALID_PAYLOAD[:-1] + ",}": "malformed",
    VALID_PAYLOAD.replace('"', "'"): "malformed",
    VALID_PAYLOAD.encode().replace(b'"A"', b'"\xc3"'): "malformed",
    VALID_PAYLOAD.encode("utf-16-le"): "malformed",
    make_payload_with_extra("NaN"): "malformed",
    make_payload(shk_id="1"): "malformed",
    make_payload(shk_id=1.0): "malformed",
    make_payload(shk_id=-1): "malformed",
    make_payload(shk_id=2**63): "malformed",
    VALID_PAYLOAD.replace('"wh_id": 2', '"wh_id": 2e0'): "malformed",
    VALID_PAYLOAD.replace('"wh_id": 2', '"wh_id": 02'): "malformed",
    make_payload(wh_id=2**31): "malformed",
    make_payload(is_deleted=65536): "malformed",
    make_payload(is_deleted=False): "malformed",
    make_payload(state_id=5): "malformed",
    VALID_PAYLOAD.replace('"A"', "[" * 100_000 + "]" * 100_000): "malformed",
    make_payload(dt="2025-02-29 08:00:00"): "malformed",
    make_payload(dt="2025-05-20 24:00:00"): "malformed",
    make_payload(dt="2025-05-20T08:00:00"): "malformed",
    make_payload(dt="2025-05-20 08:00:00.25"): "malformed",
    make_payload(dt="2025-05-20 08:00:00\n"): "malformed",
    make_payload(shk_id=None, wh_id=-1): "malformed",
    "{}": "missing",
    make_payload(dt=None): "missing",
    VALID_PAYLOAD.replace("wh_id", "WH_ID"): "missing",
}


def reference_parse_message(payload: str) -> tuple:
    try:
        body = parse_strict_json(payload)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return (False, None, None, None, None, None)
    return (
        True,
        parse_strict_integer(body.get("shk_id")),
        parse_strict_timestamp(body.get("dt")),
        parse_strict_integer(body.get("is_deleted"), bits=32),
        body.get("state_id") if isinstance(body.get("state_id"), str) else None,
        parse_strict_integer(body.get("wh_id"), bits=32),
    )


def test_parser_assigns_first_matching_reject_reason(spark):
    parsed_rows = (
        parse_messages(create_messages_df(spark, REJECT_REASON_BY_PAYLOAD))
        .orderBy("msg_offset")
        .collect()
    )
    assert (
        dict(
            zip(
                REJECT_REASON_BY_PAYLOAD,
                (row.reason for row in parsed_rows),
                strict=True,
            )
        )
        == REJECT_REASON_BY_PAYLOAD
    )


def test_parser_matches_strict_reference_on_fuzzed_messages(spark):
    tokens = [
        *"{}[]\",:\\ \t\n\x00'-+.eE0159Tné/",
        "",
        "null",
        "true",
        '"wh_id":3,',
        "9" * 19,
    ]
    compact_payload = json.dumps(VALID_FIELDS, separators=(",", ":"))
    payloads = generate_mutations(
        [VALID_PAYLOAD, compact_payload, make_payload_with_extra('{"a": [1.5, "b"]}')],
        tokens,
        20_000,
    )
    parsed_df = parse_messages(create_messages_df(spark, payloads)).orderBy(
        "msg_offset"
    )
    for payload, row in zip(
        payloads, parsed_df.select("is_object", *STATE_FIELDS).collect(), strict=True
    ):
        assert tuple(row) == reference_parse_message(payload), payload


def test_unparseable_field_does_not_affect_other_fields(spark):
    invalid_values = ["9" * 1200, '{"a":1,"a":2}', "[" * 1000 + "]" * 1000, "1e999"]
    payloads = [
        make_payload(**{field: "?"}).replace('"?"', value)
        for field in VALID_FIELDS
        for value in invalid_values
    ]
    parsed_df = parse_messages(create_messages_df(spark, payloads)).select(
        "is_object", *STATE_FIELDS
    )
    assert collect_row_counts(parsed_df) == {
        (True, *EXPECTED_VALUES[:i], None, *EXPECTED_VALUES[i + 1 :]): 4
        for i in range(5)
    }


def test_field_profile_counts_each_field_once_per_object(spark):
    payloads = [
        r'{"wh_\u0069d": "2", "": null, "x": 1, "x": [{"y": 1}], "seal": true}',
        "{}",
    ]
    payloads += [f'{{"wh_id": {"9" * 1200}, "x": [], "z": {{}}}}', '{"wh_id": 1e999}']
    payloads += ["[]", "{} x", None]
    assert collect_row_counts(
        profile_message_fields(create_messages_df(spark, payloads))
    ) == Counter(
        (*row, SENT_AT, SENT_AT)
        for row in [
            ("wh_id", "string", True, 1, 0.25),
            ("wh_id", "number", True, 2, 0.5),
            ("", "null", False, 1, 0.25),
            ("x", "array", False, 2, 0.5),
            ("z", "object", False, 1, 0.25),
            ("seal", "boolean", False, 1, 0.25),
        ]
    )


def test_quarantine_preserves_raw_payload_bytes(spark):
    parsed_df = parse_messages(
        create_messages_df(spark, [VALID_PAYLOAD, b"\xff\x00", None])
    )
    assert collect_row_counts(get_valid_messages(parsed_df)) == {
        (0, 0, SENT_AT, *EXPECTED_VALUES): 1
    }
    assert collect_row_counts(get_invalid_messages(parsed_df).select("payload")) == {
        (b"\xff\x00",): 1,
        (None,): 1,
    }


def test_text_is_null_only_for_missing_or_undecodable_bytes(spark):
    decoded_df = decode_messages(
        create_messages_df(spark, [" é\n", "", None, b"\xed\xa0\x80"])
    )
    expected = [(" é\n", 4), ("", 0), (None, None), (None, 3)]
    assert collect_row_counts(decoded_df.select("message_text", "n_bytes")) == Counter(
        expected
    )


@pytest.mark.parametrize("state", [None, 'Я "\\\n'])
def test_serialization_preserves_field_order_and_nulls_and_truncates_to_millis(
    spark, state
):
    df = create_df(
        spark,
        [(1, parse_ts("2025-03-09 02:30:00.938999"), 0, state, 2)],
        STATE_MESSAGE_SCHEMA,
    )
    actual = json.loads(to_messages(df, STATE_FIELDS).first().payload)
    expected = {**VALID_FIELDS, "dt": "2025-03-09 02:30:00.938", "state_id": state}
    assert list(actual.items()) == list(expected.items())


def test_recovery_fixes_only_quoting_errors(spark):
    recoverable = [
        VALID_PAYLOAD.replace('"', "'"),
        make_payload(shk_id="1", is_deleted="0", wh_id="2"),
    ]
    unrecoverable = [
        None,
        b"\xff",
        VALID_PAYLOAD[:-1],
        recoverable[0] + " x",
        make_payload(shk_id="-1"),
        make_payload(shk_id="1.0"),
        make_payload(shk_id="1", wh_id=None),
        make_payload(shk_id="1", state_id=5),
        make_payload(shk_id="1", dt="2025-02-30 08:00:00"),
    ]
    invalid_df = get_invalid_messages(
        parse_messages(
            create_messages_df(spark, [*recoverable, *unrecoverable, VALID_PAYLOAD])
        )
    )
    assert collect_row_counts(recover_quarantined_messages(invalid_df)) == {
        (0, 0, SENT_AT, *EXPECTED_VALUES): 1,
        (0, 1, SENT_AT, *EXPECTED_VALUES): 1,
    }


def test_sample_recovery_matches_parsing_with_normalized_quotes(spark, sample_dir):
    invalid_df = get_invalid_messages(
        parse_messages(spark.read.parquet(f"{sample_dir}/state_messages.parquet"))
    )
    normalized_df = invalid_df.filter("is_valid_utf8(string(payload))").selectExpr(
        "* except (payload, reason)",
        """binary(regexp_replace(replace(payload, "'", '"'), '"([0-9]+)"', '$1')) as payload""",
    )
    expected_df = get_valid_messages(parse_messages(normalized_df))
    assert (
        collect_row_counts(salvage_state_messages(spark, sample_dir))
        == collect_row_counts(expected_df)
        != Counter()
    )
