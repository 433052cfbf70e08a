"""Validate CSV reads and writes against Python's csv module, using synthetic and deliberately malformed files."""

import csv
import io
import random
from pathlib import Path

import pytest

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tillroll.sources import export_csv
from tillroll.sources.snapshots import Snapshot

EDGE_CASE_TEXTS = ["", " a ", "NULL", '"', '""', '"a"', "\\", '\\"', "a,b", "#a"]
EDGE_CASE_TEXTS += ["a\r", "\r\n", "\n\n", "a\x00", "見本", "\x85"]


def parse_reference_records(file_no: int, text: str) -> list[tuple]:
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return [
        (file_no, record_no, *(record[header.index(column)] for column in shop.HEADER))
        for record_no, record in enumerate(records, 1)
        if sorted(header) == sorted(shop.HEADER) and len(record) == 8
    ]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    multiline_rows = [
        shop.row(description='a "long",\n\nnote\r\n' * 400),
        *([text] * 8 for text in EDGE_CASE_TEXTS),
    ]
    rng = random.Random(4)
    raw_fields = [
        '12" PLATE',
        'a""b',
        '"two\n,lines,"',
        '"\n"',
        '""',
        '"""\n"""',
        "plain",
        "",
    ]
    stray_quotes_csv = shop.csv_text([]) + "\n".join(
        ",".join(rng.choices(raw_fields, k=8)) for _ in range(200)
    )
    return [text for _, text in shop.generate_edge_case_tables()["export_files"]] + [
        shop.csv_text(multiline_rows * 2),
        stray_quotes_csv,
    ]


def test_parse_files_matches_python_csv_reader(spark, texts):
    records_df = export_csv.parse_files(
        shop.create_df(spark, "export_files", list(enumerate(texts)))
    )
    expected = [
        record for file in enumerate(texts) for record in parse_reference_records(*file)
    ]
    assert_same_rows(export_csv.filter_valid_records(records_df), expected)


@pytest.mark.parametrize("whole_file_bytes", [0, 5000, export_csv.WHOLE_FILE_BYTES])
def test_whole_file_and_split_reads_return_same_records(
    spark, configure, tmp_path, texts, whole_file_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file_no, text in enumerate(texts):
        (tmp_path / f"export {file_no:02d}+é%20.csv").write_bytes(text.encode())
    expected = export_csv.parse_files(
        shop.create_df(spark, "export_files", list(enumerate(texts, 1)))
    )
    assert_same_rows(
        export_csv.read_folder(spark, str(tmp_path), whole_file_bytes), expected
    )


def generate_malformed_files() -> list[str]:
    rng, header = random.Random(8), shop.csv_text([])
    valid_fields = ["plain"] * 25 + ['"a,b"', '"two\nlines"', '""', '"x\r\n\ny"']
    malformed_fields = [
        '"OPEN MUG',
        '"a"b',
        '12"',
        '"',
        "a\rb",
        '"a"\r',
        '"""',
        '"a\n"b',
        "\ufeff",
        "\r",
    ]
    files = ["\ufeff", "\ufeff\n", "\ufeff\ufeff" + header, '"' + header]
    for i in range(24):
        records = [
            ",".join(rng.choices(valid_fields * (i % 6) + malformed_fields, k=8))
            for _ in range(rng.randrange(60))
        ]
        files.append(
            "\ufeff" * (i % 2) + header + rng.choice(["\n", "\r\n"]).join(records)
        )
    return files + [header + "".join(rng.choices('a,,""\n\r', k=500)) for _ in range(6)]


@pytest.mark.parametrize("whole_file_bytes", [0, export_csv.WHOLE_FILE_BYTES])
def test_whole_file_and_split_reads_agree_on_malformed_files(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file_no, text in enumerate(generate_malformed_files()):
        (tmp_path / f"{file_no:02d}.csv").write_bytes(text.encode())
    expected = export_csv.parse_files(
        shop.create_df(
            spark, "export_files", list(enumerate(generate_malformed_files(), 1))
        )
    )
    assert_same_rows(
        export_csv.read_folder(spark, str(tmp_path), whole_file_bytes), expected
    )


@pytest.mark.parametrize("whole_file_bytes", [0, export_csv.WHOLE_FILE_BYTES])
def test_byte_order_mark_and_unclosed_quotes_do_not_drop_records(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    descriptions = ['"OPEN MUG', *["mug"] * 200, '"a,\nb"', '"OPEN JUG', *["jug"] * 200]
    lines = [shop.HEADER, *(shop.row(description=text) for text in descriptions)]
    (tmp_path / "export.csv").write_text(
        "\n".join(map(",".join, lines)), encoding="utf-8-sig"
    )
    records_df = export_csv.filter_valid_records(
        export_csv.read_folder(spark, str(tmp_path), whole_file_bytes)
    )
    expected = [
        (record_no, text.replace('"a,\nb"', "a,\nb"))
        for record_no, text in enumerate(descriptions, 1)
    ]
    assert_same_rows(records_df.select("record_no", "description"), expected)


def test_rejected_records_include_file_and_record_number(spark):
    files = [
        (1, ""),
        (2, "a,b\n1,2\n"),
        (3, shop.csv_text([shop.row(), ["x"], shop.row()], lineterminator="\n")),
    ]
    rejected_df = export_csv.refused_records(
        export_csv.parse_files(shop.create_df(spark, "export_files", files))
    )
    assert_same_rows(
        rejected_df,
        [
            (1, 0, "bad_header", ""),
            (2, 0, "bad_header", "a,b"),
            (3, 2, "ragged_record", "x"),
        ],
    )


def test_large_field_with_quotes_and_newlines_is_not_truncated(spark):
    description = '",\n' * 400_000
    files_df = shop.create_df(
        spark, "export_files", [(1, shop.csv_text([shop.row(description=description)]))]
    )
    assert collect_rows(
        export_csv.filter_valid_records(export_csv.parse_files(files_df)).select(
            "description"
        )
    ) == [(description,)]


def test_export_order_is_preserved_for_extreme_file_numbers(spark):
    file_numbers = [-(2**63), -1, 0, 2**63 - 1]
    files_df = shop.create_df(
        spark,
        "export_files",
        [(file_no, shop.csv_text([shop.row()] * 2)) for file_no in file_numbers],
    )
    src_seq_df = export_csv.records_to_export(export_csv.parse_files(files_df)).select(
        "src_seq"
    )
    positions_df = (
        export_csv.with_source_position(src_seq_df).orderBy("src_seq").drop("src_seq")
    )
    assert collect_rows(positions_df) == [
        (file_no, record_no) for file_no in file_numbers for record_no in (1, 2)
    ]


def test_round_trip_preserves_special_characters_and_row_order(
    spark, location, many_partitions
):
    rows = [(text,) * 8 for text in [*EDGE_CASE_TEXTS, None]]
    expected = [tuple(field or "" for field in row) for row in rows]
    folder = export_csv.write_export(shop.export(spark, rows).repartition(3), location)

    texts = [path.read_bytes().decode() for path in sorted(Path(folder).glob("*.csv"))]
    assert len(texts) > 1 and all(
        text.startswith(",".join(shop.HEADER) + "\n") for text in texts
    )
    assert [
        record[2:] for text in texts for record in parse_reference_records(0, text)
    ] == expected
    assert_same_rows(
        export_csv.read_export(spark, location),
        [(seq, *row) for seq, row in enumerate(expected, 1)],
    )


def test_write_export_replaces_previous_export_and_keeps_unrelated_files(
    spark, location
):
    export_csv.write_export(shop.export(spark, shop.SAMPLE_EXPORT_ROWS), location)
    unrelated_paths = [
        Path(location, "notes.txt"),
        Path(location, "export", "notes.txt"),
    ]
    for path in unrelated_paths:
        path.write_text("kept")
    export_csv.write_export(shop.export(spark, [shop.row()]), location)
    assert collect_rows(export_csv.read_export(spark, location)) == [(1, *shop.row())]
    remaining = [
        record
        for path in Path(location).rglob("*.csv")
        for record in parse_reference_records(0, path.read_text())
    ]
    assert remaining == [(0, 1, *shop.row())] and all(
        path.read_text() == "kept" for path in unrelated_paths
    )


def test_export_from_previous_run_is_superseded_and_listed_as_stale(
    spark, location, monkeypatch
):
    previous_folder = export_csv.write_export(
        shop.export(spark, shop.SAMPLE_EXPORT_ROWS), location
    )
    monkeypatch.setattr(export_csv, "_written_folders", set())
    export_csv.write_export(shop.export(spark, [shop.row()]), location)
    assert (
        export_csv.filter_valid_records(export_csv.read_folder(spark, location)).count()
        == 1
    )
    assert Snapshot.latest(spark, location).stale_folders() == [previous_folder]


def test_large_export_is_split_into_files_within_whole_file_limit(
    spark, location, monkeypatch
):
    monkeypatch.setattr(export_csv, "WHOLE_FILE_BYTES", 20_000)
    rows = [
        shop.row(invoice_no=str(i), description='a "mug",\nred') for i in range(3000)
    ]
    folder = export_csv.write_export(shop.export(spark, rows), location)
    assert max(path.stat().st_size for path in Path(folder).glob("*.csv")) <= 20_000
    assert_same_rows(
        export_csv.read_export(spark, location),
        [(seq, *row) for seq, row in enumerate(rows, 1)],
    )


def test_files_stay_within_whole_file_limit_with_skewed_row_sizes(
    spark, location, monkeypatch
):
    monkeypatch.setattr(export_csv, "WHOLE_FILE_BYTES", 40_000)
    rows = [
        shop.row(
            invoice_no=str(i), description="mug " * (250 if 1000 <= i < 1300 else 1)
        )
        for i in range(3000)
    ]
    folder = export_csv.write_export(shop.export(spark, rows).repartition(3), location)
    assert max(path.stat().st_size for path in Path(folder).glob("*.csv")) <= 40_000
    assert_same_rows(
        export_csv.read_export(spark, location),
        [(seq, *row) for seq, row in enumerate(rows, 1)],
    )
