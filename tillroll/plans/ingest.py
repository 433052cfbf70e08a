"""Incremental ingestion of CSV files, with a ledger of processed files.

The data and the ledger are published atomically, so a failure at any point never loses or duplicates a record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.clock import calendar_date
from tillroll.functions.fields import parse_invoice_date
from tillroll.functions.hashing import group_fingerprint
from tillroll.operators import cleaning
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.schema import EXPORT_FIELDS
from tillroll.sources import export_csv, scratch
from tillroll.sources.snapshots import Snapshot


def ingest_files(export_files: DataFrame, location: str) -> DataFrame:
    """Append records not seen in any earlier file to ``landing``, and return the full ``ledger``.

    Files already in the ledger are skipped, so it is safe to pass all files delivered so far. Values
    are not validated. For a duplicate file, ``same_as_file`` holds the file number of the original.
    """
    snapshot = Snapshot.latest(export_files.sparkSession, location)
    pending = export_files
    if "ledger" in snapshot:
        pending = export_files.join(snapshot.read("ledger"), "file_no", "left_anti")
    if "ledger" not in snapshot or not pending.isEmpty():
        digests = pending.select("file_no", F.sha2("csv_text", 256).alias("digest"))
        with scratch.scope():
            _publish_new_records(
                snapshot, digests, scratch.materialize(export_csv.parse_files(pending))
            )
    return snapshot.read("ledger")


def ingest_folder(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Like ``ingest_files``, but read the files from a drop folder.

    The ledger tracks files by ``file_name`` and numbers them in discovery order. Files with identical records are duplicates.
    """
    snapshot = Snapshot.latest(spark, location)
    file_names = export_csv.list_file_names(spark, folder)
    first_file_no = 1
    if file_names and "ledger" in snapshot:
        ledger = snapshot.read("ledger")
        new_files = export_csv.number_files(spark, file_names).join(
            ledger, "file_name", "left_anti"
        )
        file_names = sorted(row.file_name for row in new_files.collect())
        first_file_no = ledger.count() + 1
    if file_names or "ledger" not in snapshot:
        with scratch.scope():
            records = scratch.materialize(
                export_csv.read_folder(
                    spark, folder, names=file_names, first=first_file_no
                )
            )
            digest = F.to_json(
                group_fingerprint("record_no", *EXPORT_FIELDS, "record_text")
            ).alias("digest")
            digests = export_csv.number_files(spark, file_names, first_file_no).join(
                records.groupBy("file_no").agg(digest), "file_no"
            )
            _publish_new_records(snapshot, digests, records)
    return snapshot.read("ledger")


def _publish_new_records(
    snapshot: Snapshot, digests: DataFrame, records: DataFrame
) -> None:
    """Deduplicate a batch of records against ``landing``, and publish the new ones with their files' ledger entries."""
    rows = export_csv.records_to_export(records)
    known_digests = digests
    invoice_day = calendar_date(parse_invoice_date(F.col("invoice_date")))
    new_rows = export_csv.with_source_position(cleaning.dedup_exact(rows))
    if "ledger" in snapshot:
        # A duplicate has the same date as its original, so only the days in this batch need to be scanned.
        (batch_days,) = rows.agg(F.collect_set(invoice_day)).first()
        existing_rows = snapshot.read("landing").filter(
            F.col("invoice_day").isin(batch_days) | F.isnull("invoice_day")
        )
        new_rows = new_rows.join(existing_rows, EXPORT_FIELDS, "left_anti")
        known_digests = union_by_name([digests, snapshot.read("ledger")])
    landing_rows = new_rows.select(
        "file_no", "record_no", *EXPORT_FIELDS, invoice_day.alias("invoice_day")
    )
    appended_rows = snapshot.append(
        "landing", landing_rows.sortWithinPartitions("invoice_day")
    )

    ledger_entries = (
        join_summary(
            digests,
            known_digests.groupBy("digest").agg(F.min("file_no").alias("original")),
            "digest",
        )
        .join(
            rows.groupBy("file_no").agg(F.count("*").alias("record_count")),
            "file_no",
            "left",
        )
        .join(
            appended_rows.groupBy("file_no").agg(F.count("*").alias("new_records")),
            "file_no",
            "left",
        )
        .fillna(0)
        .withColumn("same_as_file", F.nullif("original", "file_no"))
    )
    snapshot.append(
        "ledger",
        ledger_entries.select(
            *digests.columns, "record_count", "new_records", "same_as_file"
        ),
    )
    snapshot.publish()


def load_files_strictly(records: DataFrame, location: str) -> DataFrame:
    """Append the clean lines of every valid file to ``lines``, and return the ``verdicts`` table for all files.

    Each file is validated independently. An invalid header, or any ragged or malformed record, rejects the whole
    file. File numbers already in ``verdicts`` are skipped, so a corrected file needs a new file number.
    """
    snapshot = Snapshot.latest(records.sparkSession, location)
    if "verdicts" in snapshot:
        records = records.join(snapshot.read("verdicts"), "file_no", "left_anti")

    with scratch.scope():
        records = scratch.materialize(records)
        parsed = scratch.materialize(_parse_rows_per_file(records))
        verdicts = snapshot.append("verdicts", _build_file_verdicts(records, parsed))
        valid_files = verdicts.filter(F.col("status") == "loaded")
        lines = cleaning.select_valid_lines(parsed, "file_no").join(
            valid_files, "file_no", "left_semi"
        )
        snapshot.append("lines", lines.withColumnRenamed("src_seq", "record_no"))
    snapshot.publish()
    return snapshot.read("verdicts")


def validate_files(records: DataFrame) -> DataFrame:
    """Return the per-file validation results of ``load_files_strictly`` as a dry run, without loading anything."""
    return _build_file_verdicts(records, _parse_rows_per_file(records))


def _parse_rows_per_file(records: DataFrame) -> DataFrame:
    rows = export_csv.filter_valid_records(records).withColumnRenamed(
        "record_no", "src_seq"
    )
    return cleaning.parse_rows(cleaning.dedup_exact(rows, "file_no")).drop("raw")


def _build_file_verdicts(records: DataFrame, parsed: DataFrame) -> DataFrame:
    structure_checks = records.filter(
        F.isnotnull("problem") | (F.col("record_no") == 0)
    )
    value_checks = parsed.select(
        "file_no",
        F.col("src_seq").alias("record_no"),
        F.col("bad_field").alias("problem"),
    )
    all_checks = union_by_name(
        [structure_checks.select(*value_checks.columns), value_checks]
    )
    file_stats = all_checks.groupBy("file_no").agg(
        F.min(F.when(F.isnotnull("problem"), F.col("record_no"))).alias("fault"),
        F.count_if(F.col("record_no") > 0).alias("lines"),
    )
    first_bad_record = F.col("fault")
    return file_stats.select(
        "file_no",
        F.when(first_bad_record == 0, "bad_header")
        .when(first_bad_record > 0, "bad_record")
        .otherwise("loaded")
        .alias("status"),
        F.when(first_bad_record > 0, first_bad_record).alias("first_bad_record"),
        F.when(first_bad_record.isNull(), F.col("lines"))
        .otherwise(0)
        .alias("lines_loaded"),
    )
