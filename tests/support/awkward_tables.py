"""Generate a small dataset in which nearly every value is an edge case.

All values, including the malformed ones, are synthetic. They are sampled from short lists so that
ties, duplicates and nulls are common in every column.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from brickledger.schema import COLUMNS, HOUSE_SCHEMA, RAW_SCHEMA
from brickledger.sources import datasets

MISSING_VALUES = [None, "", "NA", "nan", "#N/A N/A"]
MALFORMED_NUMBERS = "?|inf|1e999|12d|0x1p3|1_0|١٢|.|+|1e| |1\x00|--1".split("|")
EDGE_CASE_STRINGS = [
    "\\N",
    "d:\\temp\\new\\",
    "tab\there",
    "two\nlines\r\n",
    "lone\rreturn",
    'дом "А", «Б»',
    '"',
    " padded ",
    "Њ\u2028\U0001f3e0\u0085",
    "\u0d15\u0a00\u0100\u0a15\u0400",
    "\uffee",
    "Null",
]
HOUSE_IDS = [*map(str, range(1, 90)), "007", "7 ", "10-А", "\U0001f3e0", "\uffee"]
REGION_NAME_VARIANTS = [
    "Южный край",
    "ЮЖНЫЙ КРАЙ",
    " Южный\u00a0 край",
    "Южныи\u0306 край",
]
REGIONS = [*REGION_NAME_VARIANTS, "Север", "a/b=c", " "]
LOCALITIES = ["Ёлкино", "Елкино", "село Дальнее", "Озёрск", "Озёрск "]
FULL_ADDRESSES = [
    pattern.format(number)
    for number in range(1, 150)
    for pattern in (
        "г. Озёрск, ул. Мира, д. {}",
        "Г ОЗЕРСК  УЛ МИРА Д.{} ",
        "пер. Тихий_{}²",
    )
]

RAW_COLUMN_VALUES = {
    "house_id": HOUSE_IDS,
    "latitude": [
        "55.75",
        "55.751",
        "55.7535",
        "-0.001",
        "0",
        "-0",
        "90",
        "90.01",
        "57.9",
        "55,7",
    ],
    "longitude": [
        "37.62",
        "37.621",
        "37.6235",
        "-0.001",
        "0",
        "180",
        "-180",
        "181",
        "1e30",
    ],
    "maintenance_year": [
        *[
            "1799",
            "1800",
            "1959",
            "1960",
            "1961.9",
            " 1975\t",
            "2e3",
            "2025",
            "2026",
            "-5",
            "0",
        ],
        *["2147483647", "2147483648", "-2147483648", "+1987", "1987.", "1950-е"],
    ],
    "square": [
        *[
            "60",
            "60.01",
            "1 234,50",
            "1,234",
            "1,234.5",
            "0",
            "-0,0",
            "-3",
            "1.2e3",
            ".5",
            "70",
        ],
        *["1\u00a0200", "75", "80", "85", "90", "950000", "12 м²", "\t64\n"],
    ],
    "population": ["1", "2", "75.0", "1 150", "0", "-1", "2147483647", "-0.9"],
    "region": REGIONS,
    "locality_name": LOCALITIES,
    "address": ["ул. Мира, д. 1", "ул. Мира 2", *EDGE_CASE_STRINGS],
    "full_address": [*FULL_ADDRESSES, "...", " , "],
    "communal_service_id": [
        "17",
        "17.0",
        "17,0",
        "3",
        "0",
        "-0.0",
        "1e-320",
        "1.7e308",
    ],
    "description": [
        *[
            "Сдан в 1987 году",
            "№ 12345 года, 1960 год",
            "1700 года,\n1959 года",
            "x\n2025 года",
        ],
        *["1987  года", "1987 Года", *EDGE_CASE_STRINGS],
    ],
}

NAN, INF = float("nan"), float("inf")
STORED_COLUMN_VALUES = {
    "house_id": [*HOUSE_IDS[30:], "gone", "", "NA"],
    "latitude": [55.75, 0.0, -0.0, NAN, 5e-324],
    "longitude": [37.62, 0.1 + 0.2, -INF],
    "maintenance_year": [None, 1959, 1960, -5, -2147483648, 1410],
    "square": [None, 60.0, 60.01, 1234.5, NAN, INF, -3.0, 1e7, 950000.0],
    "population": [None, 1, 2147483647],
    "region": [*REGIONS, "", "Запад"],
    "locality_name": [None, "", *LOCALITIES],
    "address": [None, "", *EDGE_CASE_STRINGS],
    "full_address": [None, FULL_ADDRESSES[0]],
    "communal_service_id": [None, 17.0, NAN],
    "description": [None, "", *EDGE_CASE_STRINGS],
}

ESCAPE_SEQUENCES = [
    "\\N",
    "\\\\N",
    "",
    "nan",
    "a\\tb",
    "\\\\t",
    "\\\\\\n",
    "\\x\\",
    "\\r\\N",
]
ESCAPED_FIELDS = [*ESCAPE_SEQUENCES, "я" * 250]
NUMERIC_FIELDS = [
    "1",
    " 2.5",
    "1e3",
    "\\N",
    "nan",
    "inf",
    "3000000000",
    "1,5",
    "",
    "NaN",
]


def write_test_dataset(output_dir: Path, rows: int, seed: int = 7) -> str:
    rng = random.Random(seed)
    stored_rows = _add_duplicates(
        rng, [_generate_stored_row(rng) for _ in range(rows // 4)]
    )
    raw_rows = _add_duplicates(rng, [generate_raw_row(rng) for _ in range(rows)])
    for old, new in _generate_overlapping_snapshots(rng, rows // 10):
        stored_rows.append(old)
        raw_rows.append(new)
    tables = {
        "register_rows": (RAW_SCHEMA, raw_rows),
        "register_files": (datasets.FILE_SCHEMA, _generate_files(rng, rows // 15)),
        "export_lines": (datasets.LINE_SCHEMA, _generate_export_lines(rng, rows // 2)),
        "stored_houses": (HOUSE_SCHEMA, stored_rows),
        "register_changes": (datasets.CHANGE_SCHEMA, _generate_changes(rng, rows // 3)),
        "new_entries": (
            RAW_SCHEMA,
            _add_duplicates(rng, [generate_raw_row(rng) for _ in range(rows // 6)]),
        ),
        "resent_rows": (
            RAW_SCHEMA,
            _add_duplicates(rng, raw_rows[len(raw_rows) // 2 :]),
        ),
    }
    for name, (schema, records) in tables.items():
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_raw_row(rng):
    def generate_value(name):
        p = rng.random()
        if p < 0.15:
            return rng.choice(MISSING_VALUES)
        is_numeric = HOUSE_SCHEMA[name].dataType != RAW_SCHEMA[name].dataType
        return rng.choice(
            MALFORMED_NUMBERS if is_numeric and p < 0.25 else RAW_COLUMN_VALUES[name]
        )

    return {name: generate_value(name) for name in COLUMNS}


def generate_csv_file(rng, num_records: int) -> bytes:
    """Generate CSV bytes with a random encoding and header, and randomly injected corruption."""
    header = rng.sample(COLUMNS, len(COLUMNS)) + rng.choice(
        [[], [], ["sheet"], ["", "Region"]]
    )
    if rng.random() < 0.1:
        del header[rng.randrange(12)]
    line_end = rng.choice(["\n", "\r\n"])
    lines = [
        ",".join(rng.choice(["{}", " {}\t", '"{}"']).format(name) for name in header)
    ]
    for _ in range(num_records):
        row = generate_raw_row(rng)
        fields = [_format_csv_field(rng, row.get(name)) for name in header]
        lines.append(
            ",".join(rng.choice([fields] * 8 + [fields[:5], [*fields, ""], [""] * 12]))
        )
    for _ in range(3):
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", " \t", "\t"]))
    text = line_end.join(lines) + rng.choice(
        ["", "\r", line_end, f'{line_end}1,"open{line_end}']
    )
    bom, encoding = rng.choice(
        [
            ("\ufeff", "utf-16-le"),
            ("\ufeff", "utf-16-be"),
            ("\ufeff", "utf-8"),
            ("", "utf-8"),
        ]
    )
    return (bom + text).encode(encoding) + rng.choice(
        [b""] * 12 + [b"\xd8", b"\xd8\xd8"]
    )


def _format_csv_field(rng, value):
    value = value or ""
    quoted = '"' + value.replace('"', '""') + '"'
    if rng.random() < 0.03:
        return rng.choice(
            [f"\t{quoted}", f" {quoted}", f'{quoted} tail"', f"x{quoted}"]
        )
    return (
        quoted if rng.random() < 0.1 or any(char in value for char in '",\n') else value
    )


def _generate_files(rng, count):
    contents = [generate_csv_file(rng, rng.choice([0, 3, 30])) for _ in range(count)]
    if count:
        contents += [b"", b"", b"\xff\xfe", b"\xff", b"\n \n", contents[0], contents[0]]
    file_ids = rng.sample(range(1000), len(contents))
    return [
        {"file_id": file_id, "file_name": f"file {file_id}.csv", "file_bytes": content}
        for file_id, content in zip(file_ids, contents)
    ]


def _generate_export_lines(rng, count):
    def generate_field(name):
        if name == "region":
            return rng.choice([*REGIONS[2:], "Восток", "", "\\N"])
        if HOUSE_SCHEMA[name].dataType == RAW_SCHEMA[name].dataType:
            return rng.choice(ESCAPED_FIELDS)
        return rng.choice(NUMERIC_FIELDS)

    def generate_line():
        fields = [generate_field(name) for name in COLUMNS]
        return "\t".join(rng.choice([fields] * 6 + [fields[:11], [*fields, ""], []]))

    return [
        {"line_id": i, "line_text": generate_line()}
        for i in rng.sample(range(-50, 9999), count)
    ]


def _generate_changes(rng, count):
    month_starts = [
        datetime(*month, 1, tzinfo=UTC) for month in [(2025, 2), (2025, 6), (1970, 1)]
    ]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=13),
        timedelta(days=3),
    ]
    delays = [
        timedelta(0),
        timedelta(1),
        timedelta(1, microseconds=1),
        timedelta(hours=-1),
    ]

    def generate_change(change_id):
        changed_at = rng.choice(month_starts) + rng.choice(offsets)
        return generate_raw_row(rng) | {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": changed_at + rng.choice([*delays, timedelta(days=200)]),
            "change_kind": rng.choice(["upsert", "upsert", "delete", "DELETE"]),
        }

    return _add_duplicates(
        rng, [generate_change(i) for i in rng.sample(range(9999), count)]
    )


def _generate_stored_row(rng):
    return {name: rng.choice(STORED_COLUMN_VALUES[name]) for name in COLUMNS}


def _generate_overlapping_snapshots(rng, count):
    """Yield (stored, raw) row pairs with low-cardinality values so the snapshots often match."""
    for _ in range(count):
        shared = {"house_id": f"both-{rng.randrange(count // 2)}", "region": "Север"}
        old = {"latitude": rng.choice([0.0, -0.0]), "longitude": rng.choice([1.0, 2.0])}
        new = {
            "latitude": rng.choice(["0", "-0"]),
            "longitude": rng.choice(["1", "2.0"]),
        }
        old["population"], new["population"] = rng.choice([None, 5]), rng.choice(
            [None, "5"]
        )
        yield shared | old, shared | new


def _add_duplicates(rng, rows):
    with_duplicates = rows + [rng.choice(rows) for _ in range(len(rows) // 5)]
    return rng.sample(with_duplicates, len(with_duplicates))


def write_delivery_with_invalid_files(output_dir) -> list[tuple[str, str]]:
    """Write valid and invalid files, and return (name, reason) for each invalid one.

    Each non-empty file has a single record containing its own name.
    """
    invalid_files = {
        "_c.csv": "hidden name",
        "north/.d.csv": "hidden name",
        "_old/deep/e.csv": "hidden name",
        "north/empty.csv": "no readable header",
        "plain.csv.gz": "compressed",
    }
    for name in ["a.csv", "north/k=v/b.csv", "_SUCCESS", *invalid_files]:
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "" if "empty" in name else f"{','.join(COLUMNS)}\n{name}"
        )
    return list(invalid_files.items())
