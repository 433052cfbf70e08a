"""Test the state persisted by load, merge and report jobs after rejected input, interruptions and reruns."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.stops import stopped
from tillroll.operators import cleaning, normalize
from tillroll.operators.constraints import (
    ConstraintError,
    check_constraints,
    enforce_constraints,
)
from tillroll.plans import (
    erasure,
    history,
    ingest,
    load,
    merge,
    reports,
    staged,
    withdrawal,
)
from tillroll.presentation import format_output
from tillroll.schema import EXPORT_FIELDS, MODEL_SCHEMAS
from tillroll.sources import export_csv
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import clone_model, open_model
from tillroll.sources.tables import read_model, read_raw_export, read_table


@pytest.fixture
def nine_rows(spark):
    return shop.export(spark, shop.SAMPLE_EXPORT_ROWS)


@pytest.fixture
def cloned(spark, awkward_dir, location) -> str:
    clone_model(spark, awkward_dir, location)
    return location


def assert_same_model(actual, expected):
    for name, table in actual.tables().items():
        assert_same_rows(table, expected.tables()[name])


def test_load_overwrites_model_with_declared_schemas(
    spark, awkward_dir, nine_rows, location
):
    load.load_export(read_raw_export(spark, awkward_dir), location)
    audit_df = load.load_export(nine_rows, location)
    assert dict(collect_rows(audit_df)) == {
        "rows_read": 9,
        "duplicates_dropped": 1,
        "malformed_rows": 0,
        "bad_price_rows": 1,
        "customers": 3,
        "products": 4,
        "invoices": 6,
        "invoice_lines": 8,
    }
    snapshot = Snapshot.latest(spark, location)
    assert snapshot.read("quarantine").isEmpty()
    for name, schema in MODEL_SCHEMAS.items():
        assert spark.read.parquet(*snapshot.paths(name)).schema == schema


def test_rejected_interrupted_or_invalid_load_preserves_previous_model(
    spark, nine_rows, location
):
    load.load_export(nine_rows, location, strict=True)
    previous_model = open_model(spark, location)
    export_df = shop.export(spark, [shop.row(), shop.row(customer_id="12.0")])

    with pytest.raises(load.MalformedExportError, match="customer_id '12.0'"):
        load.load_export(export_df, location, strict=True)
    with pytest.raises(load.MalformedExportError, match="bad_header"):
        load.load_records(
            export_csv.parse_files(shop.create_df(spark, "export_files", [(1, "")])),
            location,
            strict=True,
        )
    with stopped():
        load.load_export(export_df, location)
    empty_customers_patch = patch.dict(
        normalize.TABLE_BUILDERS,
        customers=lambda lines: previous_model.customers.limit(0),
    )
    with empty_customers_patch, pytest.raises(
        ConstraintError, match="fk:invoices.customer_id"
    ):
        load.load_export(export_df, location)
    assert_same_model(open_model(spark, location), previous_model)

    load.load_export(export_df, location)
    assert open_model(spark, location).invoice_lines.count() == 1
    assert collect_rows(
        Snapshot.latest(spark, location).read("quarantine").select("customer_id")
    ) == [("12.0",)]


def test_injected_constraint_violations_are_counted(spark):
    model = shop.build_model(spark, [("1", 1, "2023-01-01", ["A"])])
    enforce_constraints(model)
    invalid_df = shop.create_df(
        spark, "invoices", [("1", 1, None, 0), ("1", 9, None, 0), (None, None, None, 0)]
    )
    violations_df = check_constraints(
        replace(model, invoices=model.invoices.union(invalid_df))
    )
    assert dict(collect_rows(violations_df.filter("violations > 0"))) == {
        "pk:invoices": 2,
        "fk:invoices.customer_id": 1,
        "not_null:invoices.invoice_no": 1,
        "not_null:invoices.customer_id": 1,
        "not_null:invoices.invoice_date": 3,
    }


def test_duplicate_ids_are_counted_across_full_int64_range(spark):
    ids = [*range(-130, 130), -(2**63), 2**63 - 1]
    customers_df = shop.create_df(
        spark,
        "customers",
        [(key, "") for key in [*ids, -1, 63, 63, 2**63 - 1, None, None]],
    )
    violations = dict(
        collect_rows(
            check_constraints(
                replace(shop.build_model(spark, []), customers=customers_df)
            )
        )
    )
    assert (
        violations["pk:customers"],
        violations["not_null:customers.customer_id"],
    ) == (4, 2)


def test_materialized_reports_match_reference_sql(spark, awkward_dir, location):
    reports.materialize_reports(read_model(spark, awkward_dir), location)
    snapshot = Snapshot.latest(spark, location)
    for name in reports.REPORTS:
        assert_matches_sql(format_output(snapshot.read(name)), awkward_dir, name)


def test_corrupt_invoice_lines_fail_only_dependent_reports(spark, tmp_path, location):
    data_dir = shop.write_tables(tmp_path, shop.generate_edge_case_tables())
    (tmp_path / "invoice_lines.parquet").write_text(
        "corrupted on purpose for this test"
    )
    log = reports.materialize_reports(read_model(spark, data_dir), location).collect()
    assert {row.report for row in log if row.error is None} == {
        "cohort_retention",
        "cancellation_rate_by_country",
    }


def test_failed_report_is_logged_and_its_stale_table_is_unpublished(
    spark, small_dir, location
):
    model = read_model(spark, small_dir)
    reports.materialize_reports(
        model, location, {"at_run_time": lambda model: model.customers}
    )
    report_builders = {
        "at_run_time": lambda model: model.customers.select(
            F.col("country").cast("int")
        ),
        "when_planned": lambda model: model.customers.select("missing"),
        "empty": lambda model: model.customers.limit(0),
    }
    log = (
        reports.materialize_reports(model, location, report_builders)
        .orderBy("report_no")
        .collect()
    )
    assert [(row.row_count, row.error is None) for row in log] == [
        (None, False),
        (None, False),
        (0, True),
    ]
    assert set(Snapshot.latest(spark, location).folders) == {"empty", "report_log"}


def test_reports_can_be_published_to_model_location(spark, nine_rows, location):
    load.load_export(nine_rows, location)
    reports.run_reports(spark, location, location)
    assert {*MODEL_SCHEMAS, *reports.REPORTS} <= set(
        Snapshot.latest(spark, location).folders
    )


def test_reports_require_complete_model(spark, nine_rows, location, tmp_path):
    with stopped():
        load.load_export(nine_rows, location)
    with pytest.raises(FileNotFoundError):
        reports.run_reports(spark, location, str(tmp_path / "reports"))


def test_pipeline_rerun_reloads_only_when_input_files_change(spark, location, tmp_path):
    export_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "reports")
    export_dir.mkdir()
    (export_dir / "1.csv").write_text(
        shop.csv_text(shop.SAMPLE_EXPORT_ROWS), newline=""
    )
    with stopped(after_publishing=True):
        reports.run_pipeline_from_folder(spark, str(export_dir), location, output_dir)
    first_result = collect_rows(
        reports.run_pipeline_from_folder(spark, str(export_dir), location, output_dir)
    )
    assert Snapshot.latest(spark, location).version == 1

    (export_dir / "2.csv").write_text(
        shop.csv_text(shop.SAMPLE_EXPORT_ROWS), newline=""
    )
    assert_same_rows(
        reports.run_pipeline_from_folder(spark, str(export_dir), location, output_dir),
        first_result,
    )
    assert Snapshot.latest(spark, location).version == 2


def test_merge_preserves_existing_rows_and_is_idempotent(spark, awkward_dir, cloned):
    export_df = read_raw_export(spark, awkward_dir)
    existing = read_model(spark, awkward_dir)
    with stopped():
        merge.merge_export(export_df, cloned)
    assert_matches_sql(
        merge.merge_export(export_df, cloned), awkward_dir, "merge_export_into_model"
    )
    assert {
        row.rows_added for row in merge.merge_export(export_df, cloned).collect()
    } == {0}
    quarantined_count = (
        Snapshot.latest(spark, cloned)
        .read("merge_quarantine")
        .agg(F.sum("copies"))
        .first()[0]
    )
    assert (
        quarantined_count == cleaning.malformed(cleaning.parse_rows(export_df)).count()
    )

    merged = open_model(spark, cloned)
    assert all(
        table.exceptAll(merged.tables()[name]).isEmpty()
        for name, table in existing.tables().items()
    )
    max_id = existing.invoice_lines.agg(F.max("invoice_line_id")).first()[0]
    new_lines_df = merge.filter_new_invoice_lines(
        cleaning.clean_lines(export_df), existing
    ).orderBy("src_seq")
    expected = enumerate(
        collect_rows(new_lines_df.select(existing.invoice_lines.columns[1:])),
        max_id + 1,
    )
    assert_same_rows(
        merged.invoice_lines.exceptAll(existing.invoice_lines),
        [(key, *row) for key, row in expected],
    )


def test_repeated_invoice_replacement_preserves_values_and_unique_ids(
    spark, awkward_dir, cloned
):
    merge.replace_resent_invoices(read_raw_export(spark, awkward_dir), cloned)
    first_model = open_model(spark, cloned)
    merge.replace_resent_invoices(read_raw_export(spark, awkward_dir), cloned)
    second_model = open_model(spark, cloned)
    assert_same_rows(second_model.invoice_values(), first_model.invoice_values())
    assert (
        check_constraints(second_model)
        .filter("constraint_name LIKE 'pk:%' AND violations > 0")
        .isEmpty()
    )


def test_upsert_products_is_idempotent(spark, awkward_dir, cloned):
    first_df = merge.upsert_products(read_raw_export(spark, awkward_dir), cloned).drop(
        "action"
    )
    merge.upsert_products(read_raw_export(spark, awkward_dir), cloned)
    assert_same_rows(open_model(spark, cloned).products, first_df)


def test_upsert_batch_is_idempotent(spark, awkward_dir, cloned):
    batch = [
        read_table(spark, awkward_dir, name)
        for name in ("staged_invoices", "staged_lines")
    ]
    with stopped():
        staged.upsert_batch(*batch, cloned)
    assert_same_model(open_model(spark, cloned), read_model(spark, awkward_dir))
    assert {row.action for row in staged.upsert_batch(*batch, cloned).collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    first_model = open_model(spark, cloned)
    assert {row.action for row in staged.upsert_batch(*batch, cloned).collect()} == {
        "unchanged"
    }
    assert_same_model(open_model(spark, cloned), first_model)
    assert not Snapshot.latest(spark, cloned).read("rejected_lines").isEmpty()


def test_revenue_restatement_is_idempotent(spark, awkward_dir, location):
    lines_df = cleaning.clean_lines(read_raw_export(spark, awkward_dir))
    model = read_model(spark, awkward_dir)
    first_df, second_df = (
        history.restate_monthly_revenue(lines_df, model, location) for _ in range(2)
    )
    revenue_cols = ["month", "monthly_revenue", "running_total_revenue"]
    assert_same_rows(
        second_df.select(*revenue_cols, "status"),
        first_df.select(*revenue_cols, F.lit("unchanged")),
    )


@pytest.mark.parametrize("stops", [(-100, -6), (3, 9)])
def test_ingest_ledger_is_independent_of_resume_points(
    spark, awkward_dir, location, stops
):
    files_df = read_table(spark, awkward_dir, "export_files")
    for last_file_no in stops:
        ingest.ingest_files(files_df.filter(F.col("file_no") <= last_file_no), location)
    with stopped():
        ingest.ingest_files(files_df, location)
    ingest.ingest_files(files_df, location)

    assert_matches_sql(
        ingest.ingest_files(files_df, location).drop("digest"),
        awkward_dir,
        "resume_file_ingest",
    )
    landing_df = Snapshot.latest(spark, location).read("landing").select(EXPORT_FIELDS)
    assert_same_rows(
        landing_df,
        export_csv.filter_valid_records(export_csv.parse_files(files_df))
        .select(landing_df.columns)
        .distinct(),
    )


def test_ingest_folder_tracks_files_by_name_regardless_of_arrival_order(
    spark, location, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "march.csv").write_text(shop.csv_text(shop.SAMPLE_EXPORT_ROWS), newline="")
    ingest.ingest_folder(spark, str(inbox), location)

    (inbox / "april [1].csv").write_text(
        shop.csv_text([shop.SAMPLE_EXPORT_ROWS[0], shop.row()]), newline=""
    )
    (inbox / "empty.csv").touch()
    (inbox / "march{again}.csv").write_text(
        shop.csv_text(shop.SAMPLE_EXPORT_ROWS, lineterminator="\n")
    )
    with stopped():
        ingest.ingest_folder(spark, str(inbox), location)
    for _ in range(2):
        assert_same_rows(
            ingest.ingest_folder(spark, str(inbox), location).drop("digest"),
            [
                (1, "march.csv", 9, 8, None),
                (2, "april [1].csv", 2, 1, None),
                (3, "empty.csv", 0, 0, None),
                (4, "march{again}.csv", 9, 0, 1),
            ],
        )


def test_strict_load_rejects_invalid_files_and_skips_already_loaded_files(
    spark, location
):
    files = [
        (1, shop.csv_text(shop.SAMPLE_EXPORT_ROWS)),
        (2, shop.csv_text([shop.row(), shop.row(quantity="two")])),
    ]
    for num_files in (1, 2):
        records_df = export_csv.parse_files(
            shop.create_df(spark, "export_files", files[:num_files])
        )
        status_df = ingest.load_files_strictly(records_df, location)
    assert_same_rows(status_df, [(1, "loaded", None, 8), (2, "bad_record", 2, 0)])
    assert collect_rows(
        Snapshot.latest(spark, location).read("lines").groupBy("file_no").count()
    ) == [(1, 8)]


def test_withdraw_files_reverts_only_their_rows_and_derived_values(
    spark, tmp_path, location
):
    file1_rows = [
        shop.row(description="cup", country="Spain", unit_price="9"),
        shop.row(stock_code="B"),
    ]
    file2_rows = [shop.row(), shop.row(stock_code="B")]
    file3_rows = [shop.row(invoice_no="7", customer_id="7", stock_code="C")]
    files_df = shop.create_df(
        spark,
        "export_files",
        list(enumerate(map(shop.csv_text, (file1_rows, file2_rows, file3_rows)), 1)),
    )
    records_df = export_csv.parse_files(files_df)
    load.load_records(records_df, location)

    def withdraw(*file_numbers: int):
        return withdrawal.withdraw_files(
            records_df, files_df.filter(F.col("file_no").isin(*file_numbers)), location
        )

    with stopped():
        withdraw(2)
    changed = [
        ("customers", "1", "changed", "country"),
        ("products", "A1", "changed", "description,unit_price_avg"),
    ]
    assert_same_rows(withdraw(1), [*changed, ("invoice_lines", "1", "removed", "")])
    removed = [
        ("customers", "7"),
        ("products", "C"),
        ("invoices", "7"),
        ("invoice_lines", "4"),
    ]
    assert_same_rows(withdraw(3), [(*key, "removed", "") for key in removed])
    assert withdraw(1, 3).isEmpty()
    assert_same_rows(
        open_model(spark, location).invoice_lines.select("invoice_line_id"),
        [(2,), (3,)],
    )
    with pytest.raises(ConstraintError, match="don't come from these deliveries"):
        withdrawal.withdraw_files(
            records_df.filter("file_no = 3"), files_df.limit(0), location
        )


def test_erasure_reassigns_invoices_to_new_guest_customer_exactly_once(
    spark, tmp_path, location
):
    invoices = [
        ("1", 1, "2022-12-31 23:59", ["A", "POST"]),
        ("2", 2, "2022-01-01", ["A"]),
        ("C3", 2, "2023-01-01", []),
    ]
    clone_model(
        spark, shop.write_tables(tmp_path / "in", shop.build_tables(invoices)), location
    )
    with stopped():
        erasure.erase_inactive_customers(spark, location, "2023-01-01")
    for reassigned_count in (1, 0):
        remaining_df = format_output(
            erasure.erase_inactive_customers(spark, location, "2023-01-01")
        )
        assert_same_rows(
            remaining_df,
            [(-1, "", 1, reassigned_count, 2.0), (2, "Ruritania", 2, 0, 1.0)],
        )
