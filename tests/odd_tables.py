"""Generate input tables by sampling from pools of edge-case values.

All data is synthetic test data, including the deliberately malformed JSON and HTML.
"""

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roomloom.sources.tables import FEED_COLUMNS, TABLES

Tables = dict[str, list[dict]]

MISSING_VALUES = [None, "", "  ", "(null)", " (null) ", "[(null)]"]
PROPERTIES = (
    ["P1"] * 8 + ["CHAMP"] * 5 + ["P2", " P1", "p1", "CH/AMP", 'Q"}é', None, "(null)"]
)
IDS = list("AABBCCDEFG") * 2 + [
    " SS8",
    "SS8",
    "A/B",
    "A;B",
    "AB",
    "A\n",
    "<>",
    "\uffee",
    "😀",
    None,
]
TEXTS = [
    *MISSING_VALUES,
    *["Hall", "hall", "HALL", "Hall ", "Éa", "éa", "(NULL)", "null", "#1"] * 2,
    'say "hi"',
    '"',
    "a|b^c",
    "one\r\ntwo\nthree\rfour",
    "\ttab\t",
    "\u00a0nbsp\u00a0",
    "line\u2028",
    "\x01\x1f\x7f\b\f",
    "a\\b",
    "a\\\\b\\\\",
    '\\\n\\\\"',
    r"a\;\b",
    "😀 x" * 300,
]
NUMBERS = [
    *MISSING_VALUES,
    *["100", "100", "100", "250.5", "30", "9.29", "80", "1.1"] * 3,
    *["0", "-0", "-3.9", "-.5", ".", "+", "+4", "5.", "007", "1e2", "1E-4", "0.001"],
    *["1,200", "20/25", ">40", "tbd", "1f", "NaN", "Infinity", "0x10"],
    *["1e50", "-1e50", "\uff11\uff12", "\t12\t", "12\u2028"],
    *[
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "99999999999",
        "123456789",
        "12000000",
    ],
]
FLAGS = [*MISSING_VALUES, "Y", "no", "TRUE", "f", "0", "1", "on", "\tyes", "Y/", "2"]
BOUNDS = [
    *MISSING_VALUES,
    *[
        "2024-03-01",
        "2024-03-09",
        "2024-03-10 02:30",
        "2024-11-11",
        "2024-11-12",
        "2024-11-15",
    ],
    *[
        "2024-11-14T23:59:59.999",
        "2024-06-01 08:30:15",
        "2023-12-31",
        "2024-01-01",
        "2024-12-31",
    ],
    *["2099-12-31", "2199-12-31", "2099-12-31 00:00:00", "9999-12-31", "1582-10-10"],
    *[
        "1900-01-01T00:00:00",
        "9999-12-31T23:59:59",
        "2024-02-30",
        "2024-3-1",
        "03/15/2024",
    ],
    *["2024-05-05 24:00", "2024-05-05T10:00Z", "2024-05-05\t"],
]
SETUP_NAMES = [
    *["Theatre", "Banquet"] * 6,
    *["theater", "THEATRE", "U-Shape", "U/Shape", "Class Room", "Cabarét", "Cabaret"],
    *["Banq.", "123", "x", "xy", "(null)", None],
    *["a long layout name " * 5, "A long layout name " * 4 + "a long layut nam"],
]
# Covers tied timestamps, a daylight-saving gap, fractional seconds and month boundaries.
TIMES = [
    datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 1, 15, 0, 500_000),
    datetime(2024, 7, 4, 12),
    datetime(2024, 11, 3, 1, 30),
]
DELAYS = [timedelta(seconds=s) for s in (-1.5, 0, 60, 3600, 3600.5, 200 * 86_400)]
STAGED_JSON = [
    None,
    "",
    "null",
    "7",
    "[]",
    '[{"functionRoomId":"A"}]',
    "{}",
    ' {"functionRoomId":"A"}\n',
    '{"functionroomid":"A","other":{"x":[1,null]}}',
    '{"functionRoomId":"A","areaInSquareFeet":"Infinity","functionRoomParts":null}',
    '{"functionRoomId":"B","functionRoomName":"é\\"","areaInSquareFeet":1.1,"maximumOccupancy":-3,'
    '"functionRoomSetupTypes":[{},{"setUpTypeCapacity":7}],"functionRoomParts":[{}],'
    '"functionRoomOOO":[]}',
    '{"functionRoomId":"A"',
    '{"functionRoomId":"A',
    '{"functionRoomId":"A"} x',
    '{"functionRoomId":"A"}]',
    '{"functionRoomId":"A"},{}',
    '{"functionRoomId":"A"}{}',
    '{"functionRoomId":"A",}',
    "{'functionRoomId':'A'}",
    '{"x":NaN}',
    '{"x":01}',
    '{"x":"\\q"}',
    '{"x":"\t"}',
]
MARKUP = [
    *[
        "<head>",
        "</HEAD >",
        "<header>",
        "<title a='1'>",
        "</Title>",
        "<title>T &amp; U</title>",
    ],
    *["<script src=x>", "</script>", "<STYLE>", "</style>", "<scripts>", "<!--", "-->"],
    *["<p>", "<", ">", "&amp;lt;", "&lt;b&gt;", "&nbsp;", "&quot;&apos;"],
    *[" ", "\n\t\x0b\f", "\u00a0"],
    *["Room", "room", "İstanbul", "Straße", "x_y", "½", "٣", "e\u0301", "😀"],
]

_VALUE_POOLS = {
    "propertycode": PROPERTIES,
    "functionroomid": IDS,
    "abbreviation": IDS,
    "basefunctionroomid": IDS,
    "functionroomname": ["Hall", "HALL", "Hall", "Éa", "éa", None],
    "functionroomsetuptypename": SETUP_NAMES,
    "areainsquarefeet": NUMBERS + ["100"] * 60,
    "statuscode": ["AV", "AV", " AV", "av", "NA", "OO", None],
    "combinationfunctionroom": FLAGS,
    "shareable": FLAGS,
    "startdatetime": BOUNDS,
    "enddatetime": BOUNDS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}


def _generate_feed_row(rng: random.Random, feed: str) -> dict:
    def get_value_pool(column: str) -> list:
        is_numeric = column.endswith(("feet", "meters", "occupancy", "capacity"))
        return _VALUE_POOLS.get(column, NUMBERS if is_numeric else TEXTS)

    return {column: rng.choice(get_value_pool(column)) for column in FEED_COLUMNS[feed]}


def _generate_run(rng: random.Random, run_id: int) -> dict:
    def sample_csv_values(pool: list[str]) -> str:
        return ",".join(rng.choices(pool, k=rng.randint(1, 5)))

    extracted_at = rng.choice(TIMES)
    return {
        "run_id": run_id,
        "extracted_at": extracted_at,
        "arrived_at": extracted_at + rng.choice(DELAYS),
        "property_code": sample_csv_values(
            ["P1", "P1", "CHAMP", "CHAMP", "P2", " P1", ""]
        ),
        "uuid": sample_csv_values(
            ["u1", "u1", "", "../a b:c%2F*+", ' "q"^\\', "x\r\ny", "back\\", "Unknown"]
        ),
        "sync_type": sample_csv_values(
            ["FULL", "FULL", "DELTA", "full", "", " ", "\r"]
        ),
    }


def _generate_feed_file(rng: random.Random, feed: str) -> str:
    def format_field(value: str | None) -> str:
        value = value or ""
        needs_quotes = value.startswith('"') or any(char in value for char in "|\r\n")
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else value
        )

    if rng.random() < 0.05:
        return rng.choice(["", "\n\r\n"])
    columns = [
        *FEED_COLUMNS[feed],
        *rng.sample(["Éxtra", "a|b", "propertycode"], rng.randint(0, 2)),
    ]
    columns = rng.sample(columns, len(columns) - (rng.random() < 0.1))
    records = [[rng.choice([column, column.upper()]) for column in columns]]
    for _ in range(rng.choice([0, 15, 25, 25])):
        row = _generate_feed_row(rng, feed)
        values = [row.pop(column, "?") for column in columns] + ["surplus"]
        records.append(values[: rng.choice([-1] * 8 + [0, 1, -2, len(values)])])
    text = "".join(
        "|".join(map(format_field, record)) + rng.choice(["\n", "\r\n"])
        for record in records
    )
    return rng.choice(["", "\n"]) + rng.choice([text, text.rstrip("\r\n")])


def _generate_inbox(rng: random.Random) -> list[dict]:
    run_feed_pairs = [
        (run_id, feed)
        for run_id in range(1, 15)
        for feed in FEED_COLUMNS
        for _ in range(rng.choice([0] + [1] * 8 + [2] * 3))
    ]
    return [
        {
            "file_id": file_id,
            "run_id": run_id,
            "arrived_at": TIMES[4] + rng.choice(DELAYS),
            "feed": feed,
            "file_path": f"../{feed}.csv",
            "file_text": _generate_feed_file(rng, feed.lower()),
        }
        for file_id, (run_id, feed) in enumerate(
            [*run_feed_pairs, (1, "Rooms"), (99, "SETUPS")]
        )
    ]


def generate_tables(seed: int = 1) -> Tables:
    """Generate random rows for every input table. Runs 13 and 14 are missing from ``export_runs``."""
    rng = random.Random(seed)

    def generate_feed_rows(feed: str, count: int) -> list[dict]:
        return [
            {"run_id": rng.randint(1, 14), **_generate_feed_row(rng, feed)}
            for _ in range(count)
        ]

    def generate_markup() -> str | None:
        return (
            "".join(rng.choices(MARKUP, k=rng.randint(0, 25)))
            if rng.random() < 0.9
            else None
        )

    def generate_staging_record(staging_id: int) -> dict:
        return {
            "staging_id": staging_id,
            "staged_at": rng.choice(TIMES),
            "json_type": rng.choice(["F"] * 6 + ["f", "G", None]),
            "property_code": rng.choice(PROPERTIES),
            "json_id": rng.choice(["A", "B", "GONE", None]),
            "json_content": STAGED_JSON[staging_id % len(STAGED_JSON)],
            **{
                column: rng.choice(TEXTS)
                for column in ("sync_type", "status", "create_id", "uuid")
            },
        }

    def generate_upload(upload_id: int) -> dict:
        suffix = rng.choice(
            [".html", ".html", ".HTM", ".txt", ".Md", ".pdf", "html", ".md\n"]
        )
        return {
            "upload_id": upload_id,
            "modified_at": rng.choice(TIMES),
            "arrived_at": rng.choice(TIMES),
            "file_path": f"content/{rng.choice(['P1/a', 'b', 'P1/A'])}{suffix}",
            "file_text": generate_markup(),
        }

    rooms = generate_feed_rows("rooms", 400)
    setups = generate_feed_rows("setups", 900)
    return {
        "export_runs": [_generate_run(rng, run_id) for run_id in range(13)],
        "room_headers": [
            {"record_id": n, **row} for n, row in enumerate(rooms + rooms[:30])
        ],
        "room_components": generate_feed_rows("components", 450),
        "room_setups": setups + setups[:50],
        "inbox_files": _generate_inbox(rng),
        "staging_records": [generate_staging_record(n) for n in range(120)],
        "content_files": [generate_upload(n) for n in range(200)],
        "override_rules": [
            {
                "rule_id": rule_id,
                "propertycode": rng.choice(["P1", "CHAMP", None]),
                "column_name": rng.choice(
                    ["functionroomid", "propertycode", "Status", "run_id"]
                ),
                "old_value": rng.choice(["A", "B", "P1", "Hall", "1", None]),
                "new_value": rng.choice(["A", "B", "CHAMP", None]),
            }
            for rule_id in range(120)
        ],
        "documents": [{"doc_id": n, "text": generate_markup()} for n in range(40)],
        "pages": [
            {"page_id": n, "url": f"page/{n}", "html": generate_markup()}
            for n in range(40)
        ],
    }


def write(data_dir: Path, tables: Tables) -> str:
    """Append one Parquet file to each input table in ``data_dir``. Missing columns are null."""
    for name, table in TABLES.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in table.types.items()
            }
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)
