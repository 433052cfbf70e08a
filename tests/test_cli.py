"""End-to-end CLI tests, covering CSV ingestion, reporting and CSV export."""

import re
from pathlib import Path

import pytest

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tillroll.cli import main
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import open_model


def exports(directory: Path, *records: tuple) -> str:
    directory.mkdir()
    (directory / "export.csv").write_text(shop.csv_text(list(records)), newline="")
    return str(directory)


def test_load_report_merge_query_and_export_end_to_end(spark, tmp_path, capsys):
    model_dir, reloaded_dir, output_dir = (
        str(tmp_path / name) for name in ("model", "copy", "count")
    )
    assert (
        main(
            [
                "run",
                exports(tmp_path / "first", *shop.SAMPLE_EXPORT_ROWS[2:]),
                model_dir,
                str(tmp_path / "reports"),
            ]
        )
        == 0
    )
    assert "cancellation_rate_by_country" in capsys.readouterr().out
    assert (
        main(["show", str(tmp_path / "reports"), "monthly_revenue_running_total"]) == 0
    )
    assert re.findall(r"2023-\d+", capsys.readouterr().out) == [
        "2023-01",
        "2023-02",
        "2023-04",
        "2023-11",
    ]

    assert (
        main(
            [
                "merge",
                exports(tmp_path / "second", shop.row(invoice_no="200"), ("ragged",)),
                model_dir,
            ]
        )
        == 0
    )
    assert Snapshot.latest(spark, model_dir).read("merge_refused_records").count() == 1
    assert (
        main(
            [
                "sql",
                model_dir,
                "SELECT count(*) AS invoices FROM invoices",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [(7,)]

    assert main(["export", model_dir, str(tmp_path / "export")]) == 0
    assert main(["load", str(tmp_path / "export"), reloaded_dir, "--strict"]) == 0
    assert_same_rows(
        open_model(spark, reloaded_dir).invoice_lines,
        open_model(spark, model_dir).invoice_lines,
    )


def test_withdraws_file_by_name_then_erases_inactive_customers(
    spark, tmp_path, location
):
    input_dir = exports(tmp_path / "in", shop.row())
    Path(input_dir, "faulty.csv").write_text(
        shop.csv_text([shop.row(invoice_no="7", customer_id="7")]), newline=""
    )
    assert (
        main(["load", input_dir, location]) == 0
        and main(["withdraw", input_dir, location, "other.csv"]) == 1
    )
    assert (
        main(["withdraw", input_dir, location, "faulty.csv"])
        == main(["erase", location, "2024-01-01"])
        == 0
    )
    assert collect_rows(
        open_model(spark, location).invoices.select("invoice_no", "customer_id")
    ) == [("100", -1)]


def test_strict_load_reports_rejection_reason(spark, tmp_path, capsys):
    input_dir = exports(tmp_path / "in", shop.row(unit_price="2,50"))
    assert main(["load", input_dir, str(tmp_path / "model"), "--strict"]) == 1
    assert "File 1, record 1: malformed unit_price '2,50'" in capsys.readouterr().err


def test_empty_input_directory_does_not_overwrite_model(spark, tmp_path, capsys):
    assert main(["load", str(tmp_path), str(tmp_path / "model")]) == 1
    assert "no files" in capsys.readouterr().err


def test_load_reports_rejected_files_and_fails_if_all_are_rejected(
    spark, tmp_path, capsys
):
    model_dir = str(tmp_path / "model")
    mixed_dir = tmp_path / "mixed"
    invalid_dir = tmp_path / "wrong"
    exports(mixed_dir, shop.row(), ("ragged",))
    invalid_dir.mkdir()
    for input_dir in (mixed_dir, invalid_dir):
        (input_dir / "other.csv").write_text("a,b")
    assert main(["load", str(mixed_dir), model_dir]) == 0
    assert re.search(
        "(?s)export.csv: 1 ragged.*other.csv: refused", capsys.readouterr().err
    )
    assert (
        main(["load", str(invalid_dir), model_dir])
        == main(["run", str(invalid_dir), model_dir, model_dir])
        == 1
    )
    assert main(["load", str(invalid_dir), str(tmp_path / "new")]) == 1
    assert (
        "No file has the header" in capsys.readouterr().err
        and open_model(spark, model_dir).invoices.count() == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_buyers",
        "load_customers",
        "restate_monthly_revenue",
        "sample_model_by_customer",
        "store_model_by_month",
        "upsert_staged_rows",
    ],
)
def test_query_writes_tables_to_given_location(spark, small_dir, location, name):
    assert main(["query", name, small_dir, "--location", location]) == 0
    snapshot = Snapshot.latest(spark, location)
    assert any(
        not snapshot.read(table).isEmpty()
        for table in snapshot.folders
        if ":/" not in snapshot.folders[table][-1]
    )


def test_stream_resumes_from_existing_location(spark, small_dir, location):
    for _ in range(2):
        assert main(["stream", "stream_order_sessions", small_dir, location]) == 0
    assert Snapshot.latest(spark, location).version == 1
    with pytest.raises(SystemExit):
        main(["stream", "cohort_retention", small_dir, location])


def test_lists_and_runs_named_queries(spark, small_dir, capsys):
    assert main(["list"]) == 0 and "cohort_retention" in capsys.readouterr().out
    assert (
        main(["query", "cohort_retention", small_dir]) == 0
        and "cohort_size" in capsys.readouterr().out
    )
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", small_dir])
