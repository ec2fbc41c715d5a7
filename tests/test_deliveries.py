"""Tests for reading CSV deliveries, checked against a character-by-character reference parser."""

import gzip
import math
import random
import re
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from brickledger.functions import csv
from brickledger.functions.cells import MISSING_MARKERS
from brickledger.jobs import analysis, intake
from brickledger.plans import audits
from brickledger.schema import COLUMNS, RAW_SCHEMA
from brickledger.sources import datasets, deliveries, folders, large_files
from brickledger.sources.tables import Table
from brickledger.streaming import ingest
from tests.support import awkward_tables
from tests.support.brute_force import parse_csv
from tests.support.compare import assert_same_rows, expected, read_table, collect_rows
from tests.support.frames import HEADER, ids
from tests.support.sessions import (
    with_read_counter,
    get_final_plan,
    count_scanned_rows,
    settings,
)


def parse_delivered_files(data_dir, skip_padding=False):
    files = read_table(data_dir, "register_files").to_pylist()
    return {
        file["file_id"]: parse_csv(file["file_bytes"], skip_padding) for file in files
    }


def to_register_table(files) -> pa.Table:
    rows = [row for file in files for row in file.rows()]
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMA))


def cells(row):
    return [row[name] for name in COLUMNS]


def test_columns_are_mapped_by_each_file_header(spark, data_dir):
    files = parse_delivered_files(data_dir)
    expected_rows = [
        (file_id, *cells(row)) for file_id, file in files.items() for row in file.rows()
    ]
    assert_same_rows(intake.read_register_files(spark, data_dir), expected_rows)


def test_ragged_records_are_flagged(spark, data_dir):
    expected_rows = [
        (
            file_id,
            row["house_id"],
            width,
            field_count,
            "short" if field_count < width else "long",
        )
        for file_id, file in parse_delivered_files(data_dir).items()
        for row in file.rows()
        if (field_count := row["fields"]) != (width := len(file.header))
    ]
    assert_same_rows(intake.ragged_csv_records(spark, data_dir), expected_rows)


def test_padded_quotes_are_repaired(spark, data_dir):
    columns = ["house_id", "locality_name", "description"]
    expected_rows = [
        (file_id, *[row[name] for name in columns], row["fields"] != len(file.header))
        for file_id, file in parse_delivered_files(data_dir, skip_padding=True).items()
        for row in file.rows()
    ]
    assert_same_rows(intake.repair_padded_quotes(spark, data_dir), expected_rows)


def test_audit_describes_every_file(spark, data_dir):
    expected_rows, first_id_by_content = [], {}
    for file_id, _, content in sorted(
        collect_rows(read_table(data_dir, "register_files"))
    ):
        file = parse_csv(content)
        extra_columns = [name for name in file.header if name not in COLUMNS]
        ragged_count = sum(len(record) != len(file.header) for record in file.records)
        header = (",".join(file.missing), ",".join(extra_columns), not file.missing)
        counts = (len(file.records), ragged_count)
        duplicate_of = first_id_by_content.get(content)
        expected_rows.append(
            (file_id, file.encoding, len(content), *header, *counts, duplicate_of)
        )
        first_id_by_content.setdefault(content, file_id)
    assert_same_rows(audits.register_file_audit(spark, data_dir), expected_rows)


def infer_narrowest_type(values):
    def all_match(pattern, predicate):
        return all(
            re.fullmatch(rf"\s*{pattern}\s*", v, re.ASCII) and predicate(v)
            for v in values
        )

    if not values:
        return "void"
    if all_match(r"[+-]?\d+", lambda value: -(2**63) <= int(value) < 2**63):
        return "bigint"
    if all_match(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        lambda value: math.isfinite(float(value)),
    ):
        return "double"
    return "string"


def test_types_are_inferred_per_file(spark, data_dir):
    expected_rows = []
    for file_id, file in parse_delivered_files(data_dir).items():
        for name in [] if file.missing else COLUMNS:
            values = [
                row[name]
                for row in file.rows()
                if (row[name] or "") not in MISSING_MARKERS
            ]
            expected_rows.append(
                (file_id, name, len(values), infer_narrowest_type(values))
            )
    assert_same_rows(audits.infer_column_types(spark, data_dir), expected_rows)


def test_inferred_types_can_be_applied(spark):
    raw_df = spark.createDataFrame(
        [
            (" 7", "1", "9223372036854775808", "1,5", "NA"),
            ("-8", "2.5", None, "2", None),
        ],
        "whole string, mixed string, huge string, local string, unknown string",
    )
    typed_df = audits.with_inferred_types(raw_df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "void",
    ]
    assert_same_rows(
        typed_df, [(7, 1.0, 2.0**63, "1,5", None), (-8, 2.5, None, "2", None)]
    )


def test_streamed_files_are_loaded_exactly_once(spark, data_dir):
    groups = defaultdict(list)
    for file_id, file in parse_delivered_files(data_dir).items():
        cleaned = expected(
            "clean_houses", data_dir, register_rows=to_register_table([file])
        )
        for house in cleaned.to_pylist():
            groups[file_id, house["region"]].append(house)
    expected_rows = []
    for key, houses in groups.items():
        invalid_years = sum(
            not 1800 <= (house["maintenance_year"] or 0) <= 2025 for house in houses
        )
        areas = [house["square"] for house in houses if house["square"] is not None]
        expected_rows.append(
            (*key, len(houses), invalid_years, sum(areas) if areas else None)
        )
    assert_same_rows(
        ingest.stream_register_files(spark, data_dir), expected_rows, tolerance=1e-11
    )


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Force a block boundary after nearly every line of a large file."""
    monkeypatch.setattr(large_files, "BLOCK_LINES", 2)
    monkeypatch.setattr(large_files, "BLOCK_BYTES", 3)


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "shared"])
@pytest.mark.parametrize("skip_padding", [False, True])
def test_fuzzed_csv_matches_reference_parser(
    spark, tiny_blocks, skip_padding, whole_file_bytes
):
    # The malformed records are synthetic.
    rng = random.Random(1)
    texts = [
        HEADER + "\n" + "".join(rng.choices('",,\n\r \tя', k=30)) for _ in range(2000)
    ]
    files = [(file_id, "", text.encode("utf-16")) for file_id, text in enumerate(texts)]
    files_df = spark.createDataFrame(files, datasets.FILE_SCHEMA)
    records_df = deliveries.parse_file_table(files_df, skip_padding, whole_file_bytes)
    parsed_df = deliveries.with_cells(records_df, skip_padding)
    expected_rows = [
        (file_id, *cells(row), row["fields"])
        for file_id, _, content in files
        for row in parse_csv(content, skip_padding).rows()
    ]
    register_df = deliveries.register_rows(parsed_df)
    assert_same_rows(
        register_df.select("file_id", *COLUMNS, "record_fields"), expected_rows
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 30, 0], ids=["whole", "shared"])
def test_very_long_fields_are_not_truncated(spark, whole_file_bytes):
    description = 'ё""\r\n, ' * 100_000
    content = f'{HEADER}\n1,,,,,,,,,,,"{description}"'.encode("utf-16")
    files_df = spark.createDataFrame([(1, "long.csv", content)], datasets.FILE_SCHEMA)
    records_df = deliveries.parse_file_table(
        files_df, whole_file_bytes=whole_file_bytes
    )
    [row] = deliveries.register_rows(deliveries.with_cells(records_df)).collect()
    assert row.description == description.replace('""', '"')


def test_file_table_split_and_whole_file_reads_match(
    spark, awkward_dir, as_if_large, tiny_blocks
):
    files_df = datasets.register_files(spark, awkward_dir)
    split_df = deliveries.parse_file_table(files_df, whole_file_bytes=0)
    assert_same_rows(split_df, deliveries.parse_file_table(files_df))


@pytest.mark.parametrize(
    ("whole_file_bytes", "split_bytes", "skip_padding"),
    [(1 << 20, 1 << 20, False), (0, 1501, False), (2000, 4096, True)],
    ids=["whole", "shared", "mixed"],
)
def test_directory_read_is_independent_of_split_boundaries(
    spark,
    tmp_path,
    as_if_large,
    tiny_blocks,
    whole_file_bytes,
    split_bytes,
    skip_padding,
):
    rng = random.Random(split_bytes)
    contents = [
        awkward_tables.generate_csv_file(rng, rng.choice([0, 2, 25])) for _ in range(25)
    ] + [b""]
    for file_id, content in enumerate(contents):
        (tmp_path / f"part {file_id} [50%+].csv").write_bytes(content)
    files = [parse_csv(content, skip_padding) for content in contents]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = deliveries.read_records(
            spark, str(tmp_path), skip_padding, whole_file_bytes
        )
        file_id = F.regexp_extract("file_name", r"part (\d+) \[50%\+\]", 1).cast("int")
        parsed_df = deliveries.with_cells(records_df, skip_padding).withColumn(
            "file_id", file_id
        )
        parsed_df = parsed_df.checkpoint()
    assert_same_rows(
        deliveries.register_rows(parsed_df).select(
            "file_id", *COLUMNS, "record_fields"
        ),
        [
            (i, *cells(row), row["fields"])
            for i, file in enumerate(files)
            for row in file.rows()
        ],
    )
    assert_same_rows(
        deliveries.unusable_files(parsed_df).select("file_id", "missing_columns"),
        [(i, ",".join(file.missing)) for i, file in enumerate(files) if file.missing],
    )


def test_large_file_without_multiline_records_is_split_without_shuffle(spark, tmp_path):
    lines = [HEADER, *[f'{i},,,,,,Њ,,"a, b",,,' for i in range(3000)]]
    (tmp_path / "big.csv").write_bytes("\r\n".join(lines).encode("utf-16"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_001}):
        records_df = deliveries.read_large_files(spark, [str(tmp_path / "big.csv")])
        records_df = records_df.dropna(subset="record")
        partition_counts = records_df.groupBy(F.spark_partition_id()).count().collect()
        assert "Exchange hashpartitioning" not in get_final_plan(records_df)
    assert sum(row["count"] for row in partition_counts) == 3000
    assert max(row["count"] for row in partition_counts) < 300


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n1,a\r\n \t\n\n2,b\r",
        f"{HEADER}\n1,a\n\ufeff{HEADER}\n{HEADER}\n",
        f"\n{HEADER}\n1,a\n",
        f'"two\nlines",{HEADER}\n1,a\n',
        f"{HEADER}\n1,\u0a15\u0400\u0a15\n2,b",
    ],
    ids=[
        "last_return",
        "header_again",
        "blank_start",
        "broken_header",
        "false_line_feed",
    ],
)
def test_handles_header_and_line_boundary_edge_cases(
    spark, tmp_path, tiny_blocks, text
):
    content = text.encode("utf-16")
    (tmp_path / "big.csv").write_bytes(content)
    records_df = deliveries.read_records(spark, str(tmp_path), whole_file_bytes=0)
    parsed_df = deliveries.with_cells(records_df)
    expected_rows = [cells(row) for row in parse_csv(content).rows()]
    assert_same_rows(
        deliveries.register_rows(parsed_df).select(*COLUMNS), expected_rows
    )


def test_side_outputs_contain_unusable_files_and_ragged_records(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "good.csv").write_text(f"{HEADER}\n1,2,3\n")
    (source / "narrow.csv").write_text(HEADER.replace("square,", "") + "\n1\n")
    assert intake.read_delivery(spark, str(source), str(output)).count() == 1
    [unusable] = Table(spark, f"{output}/unusable_files").read().collect()
    assert (
        unusable.file_name.endswith("narrow.csv")
        and unusable.missing_columns == "square"
    )
    [ragged] = intake.quarantine_ragged_records(
        spark, str(source), str(output)
    ).collect()
    assert (ragged.record, ragged.damage) == ("1,2,3", "short")


def test_missing_source_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        intake.read_delivery(spark, str(tmp_path / "absent"), str(tmp_path))


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert intake.parse_delivery(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "shared"])
def test_every_file_in_directory_is_loaded_or_reported(
    spark, tmp_path, whole_file_bytes
):
    source = tmp_path / "_delivery [1]"
    expected_rows = awkward_tables.write_delivery_with_invalid_files(source)
    (source / "real.csv.gz").write_bytes(gzip.compress(f"{HEADER}\nzipped".encode()))
    store = deliveries.make_cell_store(lambda raw_df: raw_df)
    parsed_df = deliveries.read_records(
        spark, str(source), False, whole_file_bytes, store
    )
    assert ids(deliveries.register_rows(parsed_df)) == ["a.csv", "north/k=v/b.csv"]
    relative_path = F.substring_index("file_name", "[1]/", -1)
    unusable_df = deliveries.unusable_files(parsed_df).select(relative_path, "reason")
    assert_same_rows(unusable_df, [*expected_rows, ("real.csv.gz", "compressed")])


def test_only_files_with_multiline_records_are_shuffled(spark, tmp_path):
    texts = {"plain.csv": "1,a\n2,b", "other.csv": "3,c", "broken.csv": '4,"d\ne"'}
    for name, text in texts.items():
        (tmp_path / name).write_text(f"{HEADER}\n{text}")
    splits = large_files.split_stored_files(
        spark, [str(tmp_path / n) for n in texts], "UTF-8"
    )
    is_direct_scan = {
        s.records.count(): "FileScan text" in get_final_plan(s.records) for s in splits
    }
    assert is_direct_scan == {3: True, 1: False}


def test_read_first_lines_returns_one_line_per_file(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_text(f"{name}\n" + "more\n" * 200_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = folders.read_first_lines(
            spark, [str(tmp_path / name) for name in "abc"]
        )
        assert_same_rows(lines_df.select("content"), [(b"a",), (b"b",), (b"c",)])


def test_read_first_lines_splits_large_file_across_partitions(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("first\n" + "more\n" * 20_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        lines_df = folders.read_first_lines(spark, [str(path)])
        assert lines_df.rdd.getNumPartitions() >= path.stat().st_size / 10_000
        assert_same_rows(lines_df.select("content"), [(b"first",)])


def test_read_first_lines_scans_at_most_one_line_per_task(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("first\n" + "more\n" * 20_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        lines_df = folders.read_first_lines(spark, [str(path)])
        assert (
            0
            < count_scanned_rows(spark, lines_df.collect)
            <= math.ceil(path.stat().st_size / 10_000)
        )


def test_first_line_may_be_blank_unterminated_repeated_or_longer_than_a_split(
    spark, tmp_path
):
    contents = {
        "blank": b"\nsecond\n",
        "unended": b"only",
        "repeated": b"same\n" * 100,
        "long": b"x" * 250 + b"\nsecond\n",
        "mark": "".encode("utf-16"),
        "wide": ("Њ\r\n" * 100).encode("utf-16"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        lines_df = folders.read_first_lines(
            spark, [str(tmp_path / name) for name in contents]
        )
    expected_rows = [
        (name, content.partition(b"\n")[0]) for name, content in contents.items()
    ]
    assert_same_rows(
        lines_df.select(F.substring_index("file_name", "/", -1), "content"),
        expected_rows,
    )


@pytest.mark.parametrize("encoding", csv.BYTE_ORDER_MARKS)
def test_try_decode_matches_strict_python_decoding(spark, encoding):
    def decode_or_none(content):
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            return None

    # The malformed byte sequences are synthetic.
    contents = [
        bytes(sequence)
        for n in range(6)
        for sequence in product(b"\n\xd8\xdc", repeat=n)
    ]
    contents += [bytes(unit) for byte in range(256) for unit in ((byte, 0), (0, byte))]
    expected_rows = [
        (None, None),
        *[(content, decode_or_none(content)) for content in contents],
    ]
    df = spark.createDataFrame(pa.table({"content": [None, *contents]}))
    decoded = csv.try_decode(F.col("content"), F.lit(encoding))
    assert_same_rows(df.select("content", decoded), expected_rows)


def test_try_decode_skips_regex_for_text_without_surrogates(spark, monkeypatch):
    monkeypatch.setitem(csv._WELL_FORMED, "UTF-16LE", "matches neither")
    contents = [F.lit(text.encode("UTF-16LE")) for text in ("дом", "дом 🏠")]
    texts = [csv.try_decode(content, F.lit("UTF-16LE")) for content in contents]
    assert spark.range(1).select(*texts).first() == ("дом", None)


def test_unclosed_quote_over_size_limit_reports_file(
    spark, tmp_path, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 100)
    (tmp_path / "open.csv").write_text(f'{HEADER}\n1,"' + "line\n" * 100)
    with pytest.raises(Exception, match=r"open\.csv is left open"):
        deliveries.read_records(spark, str(tmp_path), whole_file_bytes=0)


def test_materialized_delivery_is_scanned_once(spark, ordinary_dir):
    files_df, get_scan_count = with_read_counter(
        datasets.register_files(spark, ordinary_dir)
    )
    parsed_df = deliveries.parse_file_table(
        files_df, store=deliveries.make_cell_store(lambda raw_df: raw_df)
    )
    assert (
        deliveries.register_rows(parsed_df).count()
        > deliveries.unusable_files(parsed_df).count()
    )
    assert get_scan_count() == 1
