"""Readers and writers exposed as named queries. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.presentation import format_output
from tillroll.sources import export_csv, stored_model, tables
from tillroll.sources.scratch import create_scratch_folder


def read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the input CSV files as raw strings, with their file and record numbers."""
    return export_csv.filter_valid_records(
        export_csv.parse_files(tables.read_table(spark, data_dir, "export_files"))
    )


def refused_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV files and individual records that can't be parsed, for follow-up with the sender."""
    return export_csv.refused_records(
        export_csv.parse_files(tables.read_table(spark, data_dir, "export_files"))
    )


def write_export_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the export table as CSV files, and return the rows as read back from them."""
    location = location or create_scratch_folder(spark, "export")
    export_csv.write_export(tables.read_raw_export(spark, data_dir), location)
    return export_csv.read_export(spark, location)


def read_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in the stored model."""
    return tables.read_model(spark, data_dir).row_counts()


def write_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish a full copy of the stored model, and return the invoices and their values as read back from the copy."""
    published_model = stored_model.write_model(
        tables.read_model(spark, data_dir),
        location or create_scratch_folder(spark, "model"),
    )
    return format_output(published_model.invoice_values())
