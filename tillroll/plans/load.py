"""Full load: deduplicate, clean, normalize, validate, and overwrite the stored model.

In addition to the four model tables, a load publishes ``quarantine`` (malformed rows) and ``load_audit``
(row counts). A CSV load also publishes ``refused_records``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import normalize_invoice_no
from tillroll.functions.numbers import zero_if_null
from tillroll.model import Model
from tillroll.operators import cleaning, normalize
from tillroll.operators.combine import broadcast_if_small, union_by_name
from tillroll.operators.constraints import enforce_constraints
from tillroll.schema import EXPORT_HEADER
from tillroll.session import run_concurrently
from tillroll.sources import export_csv, scratch
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import read_snapshot_model

# Broadcast up to this many skipped invoices in the anti join to avoid shuffling the export again.
_MAX_BROADCAST_INVOICES = 2_000_000


class MalformedExportError(ValueError):
    """Raised when no input file is readable, or a strict load finds a malformed file, record or value."""


def stage_export(
    export: DataFrame, skipped_invoices: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and parse an export, and materialize it as a scratch table for reuse downstream.

    Valid rows of ``skipped_invoices`` are excluded. Only malformed rows retain their raw text.
    """
    rows = cleaning.parse_rows(cleaning.dedup_exact(export))
    rows = rows.withColumn("raw", F.when(F.isnotnull("bad_field"), F.col("raw")))
    if skipped_invoices is not None:
        export_keys = export.select(
            normalize_invoice_no(F.coalesce("invoice_no", F.lit(""))).alias(
                "invoice_no"
            )
        ).distinct()
        skipped_keys = export_keys.join(
            skipped_invoices, "invoice_no", "left_semi"
        ).toDF("skipped")
        is_skipped = (F.col("invoice_no") == F.col("skipped")) & F.isnull("bad_field")
        rows = rows.join(
            broadcast_if_small(skipped_keys, _MAX_BROADCAST_INVOICES),
            is_skipped,
            "left_anti",
        )
    return scratch.materialize(rows)


def load_audit(staged: DataFrame, model: Model) -> DataFrame:
    """Return the ingestion metrics of a staged export and the row count of each model table.

    Rows read equal duplicates dropped plus malformed rows plus invoice lines.
    """
    metrics = staged.agg(
        zero_if_null(F.sum("copies")).alias("rows_read"),
        zero_if_null(F.sum(F.col("copies") - 1)).alias("duplicates_dropped"),
        F.count("bad_field").alias("malformed_rows"),
        F.count_if(F.isnull("bad_field") & (F.col("bad_price") == 1)).alias(
            "bad_price_rows"
        ),
    )
    return union_by_name(
        [
            metrics.unpivot([], None, "metric", "value"),
            model.row_counts().toDF("metric", "value"),
        ]
    )


def dry_run(export: DataFrame) -> DataFrame:
    """Compute the load audit for an export without publishing anything or assigning line IDs."""
    staged = stage_export(export)
    lines = cleaning.select_valid_lines(staged)
    parent_tables = (
        normalize.build_customers(lines),
        normalize.build_products(lines),
        normalize.build_invoices(lines),
    )
    return load_audit(staged, Model(*parent_tables, invoice_lines=lines))


def load_export(export: DataFrame, location: str, strict: bool = False) -> DataFrame:
    """Replace the model in ``location`` with one built from an export table, and return the audit.

    Malformed rows are quarantined, or abort the load if ``strict`` is set. The load is atomic: the
    previous model stays readable until the new one is complete, even on failure.
    """
    snapshot = Snapshot.latest(export.sparkSession, location).emptied()
    with scratch.scope():
        staged = stage_export(export)
        quarantine = cleaning.malformed(staged, "copies")
        if strict and (
            first_error := quarantine.select("src_seq", _format_error_message())
            .orderBy("src_seq")
            .first()
        ):
            raise MalformedExportError(
                f"Row {first_error.src_seq}: {first_error.problem}"
            )
        return _publish_model(snapshot, staged, quarantine=quarantine)


def load_records(
    records: DataFrame,
    location: str,
    strict: bool = False,
    source: str = "",
    needs_file: bool = False,
) -> DataFrame:
    """Load parsed CSV records like ``load_export``, and store ``source`` in the snapshot metadata.

    If no file is accepted, the load fails rather than empty an existing model. With ``needs_file``, so does an initial load.
    """
    previous_snapshot = Snapshot.latest(records.sparkSession, location)
    snapshot = previous_snapshot.emptied()
    snapshot.notes["source"] = source
    with scratch.scope():
        is_accepted_file = (F.col("record_no") == 0) & F.isnull("problem")
        records, metrics = scratch.materialize_with_metrics(
            records, files=F.count_if(is_accepted_file)
        )
        if not metrics["files"] and (needs_file or "invoices" in previous_snapshot):
            raise MalformedExportError(
                f"No file has the header {','.join(EXPORT_HEADER.values())}: bad_header"
            )
        staged = stage_export(export_csv.records_to_export(records))
        rejected_records = export_csv.refused_records(records)
        quarantine = export_csv.with_source_position(
            cleaning.malformed(staged, "copies")
        )
        errors = union_by_name(
            [
                rejected_records,
                quarantine.select("file_no", "record_no", _format_error_message()),
            ]
        )
        if strict and (first_error := errors.orderBy("file_no", "record_no").first()):
            raise MalformedExportError(
                f"File {first_error.file_no}, record {first_error.record_no}: {first_error.problem}"
            )
        return _publish_model(
            snapshot, staged, quarantine=quarantine, refused_records=rejected_records
        )


def load_folder(
    spark: SparkSession, export_folder: str, location: str, strict: bool = False
) -> DataFrame:
    """Load a folder of CSV files like ``load_export``. Files are numbered from 1 in filename order."""
    with scratch.scope():
        return load_records(
            export_csv.read_folder(spark, export_folder),
            location,
            strict,
            needs_file=True,
        )


def _format_error_message() -> Column:
    return F.format_string("malformed %s '%s'", "bad_field", "bad_value").alias(
        "problem"
    )


def _publish_model(
    snapshot: Snapshot, staged: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    """Write the four model tables, validate and audit the written data, and only then publish."""
    lines = cleaning.select_valid_lines(staged)

    def write_table(table: str) -> None:
        snapshot.replace(table, normalize.TABLE_BUILDERS[table](lines))

    write_tasks = {
        table: partial(write_table, table) for table in normalize.TABLE_BUILDERS
    }
    run_concurrently(
        snapshot.spark,
        {**write_tasks, "further": partial(snapshot.replace_all, extra_tables)},
    )
    written_model = read_snapshot_model(snapshot)
    post_write_tasks = {
        "check": lambda: enforce_constraints(written_model),
        "audit": lambda: snapshot.replace(
            "load_audit", load_audit(staged, written_model)
        ),
    }
    audit = run_concurrently(snapshot.spark, post_write_tasks)["audit"]
    snapshot.publish()
    return audit
