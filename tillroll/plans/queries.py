"""Named query entry points for the jobs. Each takes a Spark session and the directory of input tables.

Queries return the written data or its audit. They publish to ``location`` and never modify the input. The default
location is a scratch directory that is deleted when the application exits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import zero_if_null
from tillroll.operators import cleaning, normalize
from tillroll.operators.combine import union_by_name
from tillroll.operators.sampling import sample_by_customer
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
from tillroll.sources import export_csv, monthly
from tillroll.sources.scratch import materialize, create_scratch_folder
from tillroll.sources.snapshots import Snapshot, publish_table
from tillroll.sources.stored_model import clone_model, open_model, write_model
from tillroll.sources.tables import read_model, read_raw_export, read_table


def _publish_result(df: DataFrame, location: str | None, table: str) -> DataFrame:
    return format_output(
        publish_table(
            df, location or create_scratch_folder(df.sparkSession, table), table
        )
    )


def _ensure_writable_model(
    spark: SparkSession, data_dir: str, location: str | None
) -> str:
    """Return a location containing a model, cloning the one in ``data_dir`` if the location has none."""
    location = location or create_scratch_folder(spark, "model")
    if "invoices" not in Snapshot.latest(spark, location):
        clone_model(spark, data_dir, location)
    return location


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_raw_export(spark, data_dir))


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_csv.parse_files(read_table(spark, data_dir, "export_files"))


def _read_staged_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "staged_invoices"), read_table(
        spark, data_dir, "staged_lines"
    )


def load_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and publish the model from the export table, and return the load audit."""
    return load.load_export(
        read_raw_export(spark, data_dir),
        location or create_scratch_folder(spark, "model"),
    )


def load_model_from_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and publish the model from the CSV files, and return the load audit."""
    return load.load_records(
        _read_csv_records(spark, data_dir),
        location or create_scratch_folder(spark, "model"),
    )


def load_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and write the ``customers`` table from the export."""
    lines = cleaning.clean_lines_with_duplicates(read_raw_export(spark, data_dir))
    return _publish_result(normalize.build_customers(lines), location, "customers")


def load_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and write the ``products`` table from the export."""
    return _publish_result(
        normalize.build_products(_read_export_lines(spark, data_dir)),
        location,
        "products",
    )


def load_invoices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and write the ``invoices`` table from the export."""
    lines = cleaning.clean_lines_with_duplicates(read_raw_export(spark, data_dir))
    return _publish_result(normalize.build_invoices(lines), location, "invoices")


def load_invoice_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and write the ``invoice_lines`` table from the export."""
    lines = materialize(_read_export_lines(spark, data_dir))
    return _publish_result(
        normalize.build_invoice_lines(lines), location, "invoice_lines"
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return its audit without publishing anything."""
    return load.dry_run(read_raw_export(spark, data_dir))


def quarantine_malformed_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine all malformed export rows, including duplicates, and return each row's position and parse error."""
    malformed = cleaning.malformed(
        cleaning.parse_rows(read_raw_export(spark, data_dir))
    )
    return _publish_result(malformed, location, "quarantine").select(
        "src_seq", "bad_field", "bad_value", "bad_field_count"
    )


def strict_load_per_file(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load or reject each CSV file as a whole, and return the status of each file."""
    return ingest.load_files_strictly(
        _read_csv_records(spark, data_dir),
        location or create_scratch_folder(spark, "deliveries"),
    )


def resume_file_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the first half of the CSV files, resume with the full set, and return the ingestion log."""
    export_files = read_table(spark, data_dir, "export_files")
    location = location or create_scratch_folder(spark, "landing")
    (median_file_no,) = export_files.agg(F.percentile_approx("file_no", 0.5)).first()
    ingest.ingest_files(
        export_files.filter(F.col("file_no") <= F.lit(median_file_no)), location
    )
    return ingest.ingest_files(export_files, location).drop("digest")


def run_all_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the nine standard reports for the stored model, and return each report's row count or error."""
    return reports.materialize_reports(
        read_model(spark, data_dir), location or create_scratch_folder(spark, "reports")
    )


def csv_to_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the CSV files into a new model, run the nine reports, and return the monthly revenue trend."""
    location = location or create_scratch_folder(spark, "model")
    reports.run_pipeline_from_files(
        read_table(spark, data_dir, "export_files"), location, output=location
    )
    snapshot = Snapshot.latest(spark, location)
    growth = snapshot.read("month_over_month_growth").drop("monthly_revenue")
    return format_output(
        snapshot.read("monthly_revenue_running_total").join(growth, "month")
    )


def merge_export_into_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the export's new invoices to a copy of the model, and return each table's row count changes."""
    return merge.merge_export(
        read_raw_export(spark, data_dir),
        _ensure_writable_model(spark, data_dir, location),
    )


def upsert_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the export's products into a copy of the model, and return every product with its ``action``."""
    location = _ensure_writable_model(spark, data_dir, location)
    return format_output(
        merge.upsert_products(read_raw_export(spark, data_dir), location)
    )


def replace_resent_invoices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the export into a copy of the model, overwriting re-sent invoices, and return every invoice."""
    location = _ensure_writable_model(spark, data_dir, location)
    origins = merge.replace_resent_invoices(read_raw_export(spark, data_dir), location)
    return format_output(
        origins.join(open_model(spark, location).invoice_values(), "invoice_no")
    )


def reconcile_export_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the export's re-sent invoices and their stored versions."""
    return format_output(
        merge.reconcile_export(
            read_raw_export(spark, data_dir), read_model(spark, data_dir)
        )
    )


def reject_staged_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the staged batch's accepted and rejected rows to separate tables, and return the rejections."""
    stored = read_model(spark, data_dir)
    batch = staged.quarantine_batch(
        *_read_staged_batch(spark, data_dir),
        stored,
        location or create_scratch_folder(spark, "batch")
    )
    return union_by_name(
        rows.select(
            F.lit(table).alias("table_name"),
            rows[0].cast("string").alias("row_key"),
            "reason",
            "copies",
        )
        for table, rows in (
            ("staged_invoices", batch.rejected_invoices),
            ("staged_lines", batch.rejected_lines),
        )
    )


def upsert_staged_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the staged batch into a copy of the model, and return every invoice with its ``action``."""
    location = _ensure_writable_model(spark, data_dir, location)
    invoices = staged.upsert_batch(*_read_staged_batch(spark, data_dir), location)
    return format_output(open_model(spark, location).invoice_values(invoices))


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the model's monthly revenue, restate it using the export, and return the change per month."""
    lines = _read_export_lines(spark, data_dir)
    stored = read_model(spark, data_dir)
    return format_output(
        history.restate_monthly_revenue(
            lines, stored, location or create_scratch_folder(spark, "revenue")
        )
    )


def customer_country_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each customer's country history as effective-dated versions (SCD Type 2)."""
    lines = cleaning.clean_lines_with_duplicates(read_raw_export(spark, data_dir))
    versions = history.customer_country_history(
        lines, read_table(spark, data_dir, "customers")
    )
    return _publish_result(versions, location, "countries")


def store_model_by_month(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write invoices and lines partitioned by month, and return row counts and revenue per partition."""
    model, location = read_model(spark, data_dir), location or create_scratch_folder(
        spark, "months"
    )
    monthly.write_by_month(model.invoices, model.invoice_lines, location)
    rows = union_by_name(
        monthly.read_months(spark, location, table)
        for table in ("invoices", "invoice_lines")
    )
    monthly_totals = rows.groupBy("month").agg(
        F.count("is_cancelled").alias("invoice_count"),
        F.count("line_revenue").alias("line_count"),
        zero_if_null(F.sum("line_revenue")).alias("revenue"),
    )
    return format_output(monthly_totals)


def sample_model_by_customer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a model with a 10% sample of customers and their full histories, and return totals per customer."""
    sample = write_model(
        sample_by_customer(read_model(spark, data_dir)),
        location or create_scratch_folder(spark, "sample"),
    )
    totals = (
        sample.invoices.join(sample.line_totals(), "invoice_no", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("lifetime_revenue"),
        )
    )
    return format_output(sample.customers.join(totals, "customer_id", "left").fillna(0))


def withdraw_export_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load all CSV files, roll back those containing a malformed record, and return the change log."""
    records = materialize(_read_csv_records(spark, data_dir))
    location = location or create_scratch_folder(spark, "model")
    if "invoices" not in Snapshot.latest(spark, location):
        load.load_records(records, location)
    invalid_files = ingest.validate_files(records).filter(
        F.col("status") == "bad_record"
    )
    return withdrawal.withdraw_files(records, invalid_files, location)


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Erase customers with no invoice since 2023 from a copy of the model, and return the remaining customers."""
    location = _ensure_writable_model(spark, data_dir, location)
    return format_output(
        erasure.erase_inactive_customers(spark, location, cutoff="2023-01-01")
    )
