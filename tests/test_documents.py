"""Tests for JSON array documents of mart rows. The malformed documents are synthetic."""

import json
from datetime import date

from depotflow.plans.mart.documents import (
    ImportTables,
    import_documents,
    insert_missing_keys,
    load_and_send_documents,
    parse_documents,
    to_documents,
)
from depotflow.plans.mart.loading import open_mart
from depotflow.plans.mart.reporting import open_report
from depotflow.schemas import (
    CENTER_REPORTS_SCHEMA,
    EXPORT_MART_SCHEMA,
    IMPORT_DOCUMENTS_SCHEMA,
)
from tests.support import (
    parse_ts,
    crashing_after,
    create_df,
    generate_mutations,
    collect_row_counts,
    parse_strict_integer,
    parse_strict_json,
    parse_strict_timestamp,
)

DAY = date(2025, 5, 2)
MIDNIGHT = parse_ts("2025-05-02")


def make_element(wh_id=2, total=9) -> dict:
    return {"wh_id": wh_id, "dt_date": "2025-05-02T00:00:00", "total_qty_export": total}


def create_documents_df(spark, contents):
    texts = (
        json.dumps(content) if isinstance(content, list) else content
        for content in contents
    )
    return create_df(
        spark,
        [(n, MIDNIGHT, text) for n, text in enumerate(texts)],
        IMPORT_DOCUMENTS_SCHEMA,
    )


def reference_parse_document(text: str) -> list[tuple] | None:
    try:
        elements = parse_strict_json(text)
    except ValueError:
        return None
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return None
    rows = []
    for element in elements:
        raw_values = wh_id, day, total = [element.get(name) for name in make_element()]
        day = parse_strict_timestamp(day, r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?")
        row = (
            parse_strict_integer(wh_id, 32, True),
            day and day.date(),
            parse_strict_integer(total, 64, True),
        )
        if row.count(None) != raw_values.count(None):
            return None
        rows.append(row)
    return rows


def test_fuzzed_documents_match_reference_parser(spark):
    valid_documents = [
        json.dumps([make_element(), make_element(-3, 0)], separators=(",", ":")),
        json.dumps(
            [make_element("2", "-9"), {"dt_date": "2024-02-29", "note": [None]}]
        ),
    ]
    tokens = [
        *"{}[]\",:\\ \n'-+.eE0159T",
        "",
        "null",
        "null,",
        "{},",
        "9" * 10,
        "9" * 19,
    ]
    texts = [
        "[]",
        "[[]]",
        "{}",
        "[] []",
        "[],[]",
        *generate_mutations(valid_documents, tokens, 20_000),
    ]
    texts += [
        valid_documents[0] + ',[{"seal":1}]]} junk',
        f'[{{"note": {"9" * 1200}}}]',
    ]
    texts += [f'[{{"wh_id": 1, "note": {"[" * 1100 + "]" * 1100}}}]']
    parsed = (
        parse_documents(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    for text, row in zip(texts, parsed, strict=True):
        actual = None if row.reason else [element[:3] for element in row.elements]
        assert actual == reference_parse_document(text), text


def test_import_records_each_document_exactly_once_after_crash(spark, tmp_path):
    invalid_document = [make_element(), make_element(wh_id=2**31)]
    documents_df = create_documents_df(
        spark, [[make_element(), make_element()], invalid_document, [], None, "[{"]
    )
    report = open_report(spark, f"{tmp_path}/report")
    import_tables = ImportTables(spark, str(tmp_path))
    with crashing_after(report, "append"):
        import_documents(documents_df.filter("doc_id < 2"), report, import_tables)
    for _ in range(2):
        import_documents(documents_df, report, import_tables)

    assert collect_row_counts(report.read()) == {(None, 2, MIDNIGHT, 9): 2}
    assert sorted(collect_row_counts(import_tables.status.read()).elements()) == [
        (0, "accepted", 2),
        (1, "rejected", 0),
        (2, "accepted", 0),
        (3, "rejected", 0),
        (4, "rejected", 0),
    ]
    assert collect_row_counts(import_tables.quarantine.read()) == {
        (1, None, "unfit_value", json.dumps(invalid_document)): 1,
        (3, None, "empty", None): 1,
        (4, None, "malformed", "[{"): 1,
    }


def test_load_quarantines_only_out_of_range_elements(spark, tmp_path):
    reports = [(DAY, wh_id, None, 9, 0, 0, 0, 0, MIDNIGHT) for wh_id in (2, 2**31)]
    mart = open_mart(spark, f"{tmp_path}/mart")
    report = open_report(spark, f"{tmp_path}/report")
    assert (
        load_and_send_documents(
            mart,
            create_df(spark, reports, CENTER_REPORTS_SCHEMA),
            report,
            str(tmp_path),
        )
        == 1
    )
    [quarantined] = ImportTables(spark, str(tmp_path)).quarantine.read().collect()
    assert (quarantined.element_no, json.loads(quarantined.content)) == (
        1,
        make_element(wh_id=2**31),
    )


def test_insert_missing_keys_is_idempotent(spark, tmp_path):
    mart = open_mart(spark, f"{tmp_path}/mart")
    import_tables = ImportTables(spark, str(tmp_path))
    mart.merge(create_df(spark, [(1, DAY, 5, MIDNIGHT)], EXPORT_MART_SCHEMA))
    documents_df = create_documents_df(
        spark,
        [
            [
                make_element(1),
                make_element(2, None),
                make_element(2, 7),
                make_element(None),
            ],
            "x",
        ],
    )

    assert collect_row_counts(
        insert_missing_keys(documents_df, mart, import_tables)
    ) == {(2, DAY, 0, 0): 1}
    assert insert_missing_keys(documents_df, mart, import_tables).isEmpty()
    reasons = [row.reason for row in import_tables.quarantine.read().collect()]
    assert sorted(reasons) == ["malformed", "no_key"]
    assert insert_missing_keys(
        documents_df, mart, ImportTables(spark, f"{tmp_path}/anew")
    ).isEmpty()
    assert collect_row_counts(mart.versions.read().drop("dt_load")) == {
        (1, DAY, 5): 1,
        (2, DAY, 0): 1,
    }


def test_splits_large_duplicate_group_across_documents(spark, as_if_large):
    keys = [*range(20), *[7] * 25]
    mart_df = create_df(
        spark, [(wh_id, DAY, 9, MIDNIGHT) for wh_id in keys], EXPORT_MART_SCHEMA
    )
    documents = to_documents(mart_df, size=10).orderBy("doc_no").collect()
    assert [row.n_elements for row in documents] == [10, 10, 10, 10, 5]
    elements = [element for row in documents for element in json.loads(row.doc_text)]
    assert elements == [make_element(wh_id) for wh_id in sorted(keys)]
