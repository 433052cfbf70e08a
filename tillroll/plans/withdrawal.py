"""Roll back invalid CSV files from the model they were loaded into.

In addition to the repaired tables, ``withdrawn_files`` tracks every file withdrawn so far, so withdrawing files
together or one at a time gives the same result. ``withdrawal_changes`` logs every removed or changed row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning, normalize
from tillroll.operators.combine import union_by_name
from tillroll.operators.constraints import ConstraintError, enforce_constraints
from tillroll.operators.ordering import with_row_number_by_key
from tillroll.plans.load import load_audit
from tillroll.schema import EXPORT_FIELDS, PRIMARY_KEYS
from tillroll.sources import export_csv, scratch
from tillroll.sources.rewrite import delete_keys
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import read_snapshot_model


def withdraw_files(records: DataFrame, files: DataFrame, location: str) -> DataFrame:
    """Roll back ``files``, identified by ``file_no``, from the model loaded from ``records``, and return the change log.

    A line and its ID are retained if any remaining file contains its record. Customers, products and invoices are
    rebuilt from the remaining files. Each change lists the table, key, action (``removed`` or ``changed``) and
    changed columns. Raises ``ConstraintError`` if the model contains lines from any other source.
    """
    snapshot = Snapshot.latest(records.sparkSession, location)
    stored = read_snapshot_model(snapshot)
    with scratch.scope():
        snapshot.append("withdrawn_files", files.select("file_no"))
        withdrawn_files = snapshot.read("withdrawn_files").distinct()
        rows = scratch.materialize(_deduplicate_records(records, withdrawn_files))
        source_lines = with_row_number_by_key(
            cleaning.select_valid_lines(rows, "loaded_at", "copies"),
            "loaded_at",
            "invoice_line_id",
        )
        lines, metrics = scratch.materialize_with_metrics(
            stored.invoice_lines.join(
                source_lines, stored.invoice_lines.columns, "left"
            ).select("invoice_line_id", "copies"),
            foreign=F.count_if(F.isnull("copies")),
        )
        if metrics["foreign"]:
            raise ConstraintError(
                f"{metrics['foreign']} lines of the model don't come from these deliveries."
            )

        removed_keys = lines.filter(F.col("copies") == 0).drop("copies")
        remaining_rows = rows.filter(F.col("copies") > 0)
        delete_keys(snapshot, {"invoice_lines": removed_keys})
        parent_tables = ("customers", "products", "invoices")
        snapshot.replace_all(
            {
                **{
                    table: normalize.TABLE_BUILDERS[table](
                        cleaning.select_valid_lines(remaining_rows)
                    )
                    for table in parent_tables
                },
                "quarantine": export_csv.with_source_position(
                    cleaning.malformed(remaining_rows, "copies")
                ),
                "refused_records": export_csv.refused_records(records).join(
                    withdrawn_files, "file_no", "left_anti"
                ),
            }
        )
        repaired = read_snapshot_model(snapshot)
        enforce_constraints(repaired)
        changes = [
            _changes(table, stored.tables()[table], repaired.tables()[table])
            for table in parent_tables
        ]
        changes.append(_changes("invoice_lines", removed_keys, removed_keys.limit(0)))
        snapshot.replace("load_audit", load_audit(remaining_rows, repaired))
        change_log = snapshot.append("withdrawal_changes", union_by_name(changes))
    snapshot.publish()
    return change_log


def _deduplicate_records(records: DataFrame, withdrawn_files: DataFrame) -> DataFrame:
    """Deduplicate and parse records. ``loaded_at`` is the original position; ``src_seq`` and ``copies`` exclude withdrawn files."""
    flagged = export_csv.records_to_export(records).join(
        withdrawn_files.withColumn("withdrawn", F.lit(True)), "file_no", "left"
    )
    remaining_seq = F.when(F.isnull("withdrawn"), F.col("src_seq"))
    min_positions = [
        F.min("src_seq").alias("loaded_at"),
        F.min(remaining_seq).alias("src_seq"),
    ]
    return cleaning.parse_rows(
        flagged.groupBy(*EXPORT_FIELDS).agg(
            *min_positions, F.count(remaining_seq).alias("copies")
        )
    )


def _changes(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[table]
    old, new = (
        rows.select(key, F.struct("*").alias(name))
        for name, rows in (("old", before), ("new", after))
    )
    changed_columns = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in sorted(before.columns)
    )
    is_removed = F.isnull("new")
    return (
        old.join(new, key, "left")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("row_key"),
            F.when(is_removed, "removed").otherwise("changed").alias("action"),
            F.when(is_removed, "")
            .otherwise(F.concat_ws(",", *changed_columns))
            .alias("changed_columns"),
        )
    )
