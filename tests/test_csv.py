"""Tests for CSV uploads, exports and the volume lookup. The malformed lines are synthetic."""

import csv
from collections import Counter

import pytest

from depotflow.operators.csv_lines import UPLOAD_COLUMNS, UPLOAD_HEADER, parse_lines
from depotflow.schemas import LAYER_SCHEMA, UPLOAD_LINES_SCHEMA
from depotflow.sources.csv_files import (
    list_uploads,
    read_layer_export,
    read_upload_lines,
    read_volume_lookup,
    write_layer_export,
)
from tests.support import (
    parse_ts,
    create_df,
    generate_mutations,
    collect_row_counts,
    parse_strict_integer,
    parse_strict_timestamp,
    with_settings,
)

TIME = "2025-05-20 08:00:00"


def parse(spark, texts):
    lines_df = create_df(
        spark,
        [(1, n, parse_ts(TIME), text) for n, text in enumerate(texts, 2)],
        UPLOAD_LINES_SCHEMA,
    )
    parsed_df = parse_lines(lines_df).orderBy("line_no").select("kind", *UPLOAD_COLUMNS)
    return [
        tuple(values) if kind == "good" else kind
        for kind, *values in parsed_df.collect()
    ]


def reference_parse_line(line: str) -> tuple | str:
    try:
        shk_id, state_id, wh_id, dt = next(csv.reader([line], strict=True))
    except (csv.Error, ValueError):
        return "bad"
    shk_id = parse_strict_integer(shk_id, quoted=True)
    wh_id = parse_strict_integer(wh_id, quoted=True)
    if None in (shk_id, wh_id, parse_strict_timestamp(dt)):
        return "bad"
    return shk_id, state_id, wh_id, parse_strict_timestamp(dt).replace(microsecond=0)


def test_line_parsing_is_strict(spark):
    long_state = 'a"' * 100_000
    expected = {
        f"2308229190,ARV,390,{TIME}.999": (2308229190, "ARV", 390, parse_ts(TIME)),
        f"-1,,2,{TIME}\r": (-1, "", 2, parse_ts(TIME)),
        f'"1"," a,""b"" ","2","{TIME}"': (1, ' a,"b" ', 2, parse_ts(TIME)),
        '1,"'
        + long_state.replace('"', '""')
        + f'",2,{TIME}': (1, long_state, 2, parse_ts(TIME)),
        "": "empty",
        "\r": "empty",
        UPLOAD_HEADER: "bad",
        f"1,ARV,2,{TIME}\r\r": "bad",
        f"1,ARV,2,{TIME},": "bad",
        f"1,ARV, 2,{TIME}": "bad",
        f"{2**63},ARV,2,{TIME}": "bad",
        f"١,ARV,2,{TIME}": "bad",
    }
    assert parse(spark, expected) == list(expected.values())


def test_fuzzed_lines_match_reference_parser(spark):
    valid_lines = [f"12,ARV,34,{TIME}.500", f'"12","A,""B""",-34,"{TIME}"']
    lines = generate_mutations(
        valid_lines, [*'",; \t\\-+.0139Té', "", '""', "9" * 18], 20_000
    )
    for line, parsed in zip(lines, parse(spark, lines), strict=True):
        assert parsed == reference_parse_line(line), line


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    texts = [UPLOAD_HEADER, "", *(f"line {n}\r" for n in range(3, 2001))]
    (tmp_path / "large.csv").write_bytes("\n".join(texts).encode())
    (tmp_path / "small [1] %.csv").write_text("only\n")
    file_ids = [row.file_id for row in list_uploads(spark, str(tmp_path)).collect()]
    (tmp_path / "must not be opened.csv.gz").write_text("no gzip")
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_upload_lines(spark, str(tmp_path), file_ids)
    expected = Counter([*enumerate(texts, 1), (1, "only")])
    assert collect_row_counts(lines_df.select("line_no", "line_text")) == expected
    assert lines_df.select("file_id").distinct().count() == 2


def test_export_round_trips_arbitrary_state_values(spark, tmp_path):
    tokens = [*"\",\\ \t\r\n#'я😀\N{BOM}", "", "\r\n", "null", "\\N"]
    states = [*tokens, '""', *generate_mutations(tokens, tokens, 2000)]
    rows = [
        (n, state, 2, parse_ts(TIME), parse_ts("2025-03-09 02:30:00"))
        for n, state in enumerate(states)
    ]
    write_layer_export(create_df(spark, rows, LAYER_SCHEMA), f"{tmp_path}/export")
    assert collect_row_counts(
        read_layer_export(spark, f"{tmp_path}/export")
    ) == Counter(rows)


def test_export_omits_header_and_truncates_timestamps(spark, tmp_path):
    df = create_df(
        spark,
        [(1, "ARV", 2, parse_ts(f"{TIME}.999"), parse_ts(f"{TIME}.5"))],
        LAYER_SCHEMA,
    )
    write_layer_export(df, f"{tmp_path}/export")
    csv_text = "".join(file.read_text() for file in tmp_path.glob("export/*.csv"))
    assert csv_text == f"1,ARV,2,{TIME},{TIME}\n"


@pytest.mark.parametrize("text", ["volume_ml,nm_id\n1,2\n", "nm_id,volume_ml\n1,big\n"])
def test_rejects_malformed_volume_lookup(spark, tmp_path, text):
    (tmp_path / "volumes.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_volume_lookup(spark, str(tmp_path)).collect()
