"""Small edge-case input tables with nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic. Columns have low cardinality so that values often collide, and the tables
are skewed towards one item, warehouse, partition, file and load.
"""

import json
from datetime import date, datetime
from random import Random

from depotflow.functions.times import DAY, HOUR, SECOND
from depotflow.functions.times import MICROSECOND as TICK

# The date range includes 2025-03-09, when DST starts in the test session's time zone.
START = datetime(2025, 2, 26)
N_DAYS = 18
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 999_999)

HOT_ITEM, HUB = 77, 5
ITEMS = [-3, 0, *range(1, 30), 2**32 + 5, 2**63 - 1]
WAREHOUSES = [-1, 0, 1, 2, 3, 4, *range(6, 15), 2**31]
STATES = ["ARV", "DSP"] * 8 + ["SRT", "PUT", "HND", "LST"] * 2
EDGE_CASE_STATES = [
    "",
    "arv",
    " ARV ",
    "None",
    "АРВ",
    "A,B",
    '"q',
    "a\\",
    "a\r\nb",
    "\uffee",
    "😀",
]

DELAYS = [SECOND * n for n in (0, 0, 0, 1, 1, 60, 61)] + [
    DAY,
    DAY + TICK,
    -3 * HOUR,
    2 * DAY,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe{}",
    b"null",
    b"[]",
    b"{}",
    b"text",
    b'{"shk_id": 1',
]
INVALID_FIELD_VALUES = [
    None,
    "7",
    1.5,
    -1,
    2**40,
    True,
    [1],
    {"wh_id": 1},
    "2025-02-30 10:00:00",
]

HEADER = "shk_id,state_id,wh_id,dt"
MALFORMED_LINES = [
    "",
    "\r",
    " ",
    HEADER,
    "1,ARV,2",
    "1,ARV,2,2025-03-01 10:00:00,",
    "1;ARV;2;2025-03-01 10:00:00",
    " 1,ARV,2,2025-03-01 10:00:00",
    '1,"ARV,2,2025-03-01 10:00:00',
    "1,ARV,2,2025-02-30 10:00:00",
    f"{2**63},ARV,2,2025-03-01 10:00:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    log = _generate_state_log(rng)
    products = {
        item: rng.choice([None, 1, 1, 1, *range(2, 9)]) for item in [HOT_ITEM, *ITEMS]
    }
    flags = {wh_id: rng.choice([1, 1, 0, 2, None]) for wh_id in WAREHOUSES[:-3]}
    names = [
        None,
        "",
        " padded ",
        "Склад",
        "North",
        "north",
        'a "b",\n\\',
        "\uffee",
        "😀",
    ]
    return {
        "state_log": log,
        "state_messages": _messages(rng, log),
        "state_csv_lines": _generate_upload_lines(rng, log),
        "stage_log": _generate_stage_rows(rng, log),
        "warehouses": list((flags | {-1: 1, HUB: 1, 2**31: 1, 98: 1}).items()),
        "warehouse_names": _generate_pairs(
            rng, 16, [None, HUB, HUB, *WAREHOUSES, 99], names
        ),
        "partner_staff": _generate_pairs(
            rng, 160, range(40), [None, HUB, *WAREHOUSES[:8]]
        ),
        "shk_products": _with_duplicates(rng, list(products.items())[:-3]),
        "product_volumes": _generate_pairs(
            rng, 14, [None, *range(1, 8)], [None, 0, -5, 20, 21, 20_000]
        ),
        "center_daily": _generate_reports(rng),
        "export_mart": _generate_mart_rows(rng),
        "import_docs": _generate_documents(rng),
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_pairs(rng: Random, n_rows: int, keys, values) -> list[tuple]:
    rows = [(rng.choice(keys), rng.choice(values)) for _ in range(n_rows)]
    return _with_duplicates(rng, rows)


def _random_warehouse_id(rng: Random) -> int:
    return HUB if rng.random() < 0.35 else rng.choice(WAREHOUSES)


def _day(rng: Random, n_days: int = N_DAYS) -> date:
    return START.date() + rng.randrange(n_days) * DAY


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp on or near a half-hour boundary around midnight."""
    boundary = START + rng.randrange(N_DAYS) * DAY + rng.randrange(-3, 6) * HOUR / 2
    return boundary + rng.choice([0, 0, 0, 1, -1, 1000, 999_999]) * TICK


def _generate_state_log(rng: Random) -> list[tuple]:
    end = START + (N_DAYS + 2) * DAY
    times = [
        (dt, dt + rng.choice(DELAYS))
        for dt in (_random_timestamp(rng) for _ in range(600))
    ]
    times += [(end - rng.choice([0, 1, 600, 601]) * SECOND, end) for _ in range(20)]
    times += [
        (DST_GAP_TIME, DST_GAP_TIME),
        (datetime(1969, 12, 31, 23, 59, 59, 500), START),
    ] * 3
    rows = [
        (
            HOT_ITEM if rng.random() < 0.35 else rng.choice(ITEMS),
            dt,
            rng.choice([0] * 20 + [1, 1, 2, -1, 65536]),
            rng.choice(
                STATES if rng.random() < 0.8 else [None, None, *EDGE_CASE_STATES]
            ),
            _random_warehouse_id(rng),
            dt_load,
        )
        for dt, dt_load in times
    ]
    # Add two warehouses that only transfer items to each other, and one with no transfers.
    rows += [(500, START + wh_id * HOUR, 0, "ARV", wh_id, end) for wh_id in (20, 21)]
    return _with_duplicates(rng, [*rows, (501, START, 0, "PUT", 22, START)])


def _generate_payload(rng: Random, row: tuple) -> bytes | None:
    fields = dict(
        zip(("shk_id", "dt", "is_deleted", "state_id", "wh_id"), row, strict=False)
    )
    fields["dt"] = row[1].isoformat(" ", rng.choice(["milliseconds"] * 3 + ["seconds"]))
    match rng.randrange(20):
        case 0:
            return rng.choice(MALFORMED_PAYLOADS)
        case 1:
            return str(fields).encode()
        case 2:
            del fields[rng.choice(list(fields))]
        case 3 | 4:
            fields[rng.choice(list(fields))] = rng.choice(INVALID_FIELD_VALUES)
        case 5 | 6:
            fields = {
                "extra": {"shk_id": -1},
                **dict(reversed(fields.items())),
                "WH_ID": "x",
            }
    indent = rng.choice([None, None, 1])
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5, indent=indent).encode()


def _messages(rng: Random, log: list[tuple]) -> list[tuple]:
    offsets = {0: 0, 1: 2**40, 7: 12}
    messages = []
    for row in rng.choices([row for row in log if row[-1] > START + 3 * DAY], k=500):
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 8 + [2, 1000])
        messages.append(
            (partition, offsets[partition], row[-1], _generate_payload(rng, row))
        )
    return messages


def _generate_csv_line(rng: Random, row: tuple) -> str:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_LINES)
    state = (row[3] or "").replace("\n", "")
    fields = [str(row[0]), state, str(row[4]), row[1].isoformat(" ", "milliseconds")]
    needs_quotes = "," in state or '"' in state or rng.random() < 0.1
    if needs_quotes:
        fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    return ",".join(fields) + rng.choice(["", "", "\r"])


def _generate_upload_lines(rng: Random, log: list[tuple]) -> list[tuple]:
    headers = [
        HEADER,
        f"\N{BOM}{HEADER}\r",
        HEADER.upper(),
        _generate_csv_line(rng, log[0]),
        HEADER,
    ]
    files = [
        [header, *(_generate_csv_line(rng, row) for row in rng.choices(log, k=n_lines))]
        for header, n_lines in zip(headers, (200, 30, 10, 5, 0), strict=True)
    ]
    files += [files[1], files[1], files[4], [files[1][0], *reversed(files[1][1:])]]
    return [
        (50 - file_no, line_no, START, line)
        for file_no, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_stage_rows(rng: Random, log: list[tuple]) -> list[tuple]:
    load_times = [START + 16 * DAY] * 6 + [
        START + 2 * DAY,
        START + 3 * DAY - TICK,
        START + 3 * DAY,
    ]
    load_times += [START + rng.randrange(32) * DAY / 2 for _ in range(6)] + [
        DST_GAP_TIME
    ]
    rows = [
        (
            item,
            state or "",
            wh_id,
            dt + rng.choice([0] * 9 + [3]) * HOUR,
            rng.choice(load_times),
        )
        for item, dt, _, state, wh_id, _ in rng.sample(log, 500)
        if wh_id % 2
    ]
    return _with_duplicates(
        rng, rows + [(*row[:4], rng.choice(load_times)) for row in rows[:30]]
    )


def _generate_reports(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(400):
        day = _day(rng, 45)
        default_quantities = [None, 0, -4, 1, 5, 5, 30, 2**33]
        quantities = rng.choice([default_quantities] * 8 + [[0], [None]])
        delay = rng.choice([6.25, 20, 30.25, 200]) * HOUR + rng.choice([0, 0, 1]) * TICK
        dt_load = datetime.combine(day, START.time()) + delay
        office_id = rng.choice([None, 1, 2, 3, 4])
        rows.append(
            (
                day,
                _random_warehouse_id(rng),
                office_id,
                *rng.choices(quantities, k=5),
                dt_load,
            )
        )
    rows.append((date(1969, 12, 31), 30, None, *[None] * 5, START))
    return _with_duplicates(rng, rows)


def _generate_mart_rows(rng: Random) -> list[tuple]:
    load_times = [
        START + days * DAY + 6.25 * HOUR for days in (3, 4, 4.5, 9, 20, 20, 20)
    ]
    rows = [
        (
            _random_warehouse_id(rng),
            _day(rng) - 3 * DAY,
            rng.choice([-4, 0, 5, 30]),
            dt_load,
        )
        for dt_load in rng.choices(load_times, k=250)
    ]
    return _with_duplicates(rng, rows)


def _generate_document_element(rng: Random, is_invalid: bool) -> object:
    day = _day(rng, 30).isoformat() + rng.choice(["", "T00:00:00", "T13:45:10"])
    fields = {"wh_id": rng.randrange(-1, 7), "dt_date": day, "total_qty_export": 2**40}
    name = rng.choice(list(fields))
    if is_invalid:
        invalid_value = rng.choice(
            [1.5, 2**63, "", " 1", "2025-02-30", True, [1], {"a": 1}]
        )
        return rng.choice(
            [{**fields, name: invalid_value}, {**fields, "wh_id": 2**31}, None, 3]
        )
    overrides = [
        {},
        {},
        {name: None},
        {name: str(fields[name])},
        {"note": [{"wh_id": "x"}]},
    ]
    return rng.choice(
        [{**fields, **override} for override in overrides] + [{name: fields[name]}]
    )


def _generate_documents(rng: Random) -> list[tuple]:
    texts = [
        None,
        "",
        " ",
        "[]",
        "null",
        '{"wh_id": 1}',
        '[{"wh_id": 1}',
        '[{"wh_id": 1}] x',
    ]
    for doc_no in range(30):
        elements = [
            _generate_document_element(rng, doc_no % 3 == 0 and n == 2)
            for n in range(doc_no % 10 + 3)
        ]
        texts += [json.dumps(elements)] * rng.choice([1, 1, 2])
    rng.shuffle(texts)
    return [
        (doc_id, START + rng.randrange(3) * HOUR, text)
        for doc_id, text in enumerate(texts)
    ]
