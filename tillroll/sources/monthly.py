"""Storage for invoices and invoice lines, partitioned by calendar month.

Months can be read or overwritten without touching the files in other partitions.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.clock import format_month
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.snapshots import Snapshot

# Partition value for orphaned lines that have no matching invoice.
UNKNOWN_MONTH = "unknown"


def write_by_month(
    invoices: DataFrame,
    lines: DataFrame,
    location: str,
    months: Collection[str] | None = None,
) -> None:
    """Publish both tables partitioned by invoice month, replacing the existing data at ``location``.

    If ``months`` is given, only those partitions are overwritten, and input rows from other months are ignored.
    """
    invoices_with_month = invoices.withColumn("month", format_month("invoice_date"))
    lines_with_month = lines.join(
        invoices_with_month.select("invoice_no", "month"), "invoice_no", "left"
    )
    tables = {
        "invoices": invoices_with_month,
        "invoice_lines": lines_with_month.fillna(UNKNOWN_MONTH, "month").select(
            *lines.columns, "month"
        ),
    }
    snapshot = Snapshot.latest(invoices.sparkSession, location)
    writes = {
        name: partial(_overwrite_month_partitions, snapshot, name, rows, months)
        for name, rows in tables.items()
    }
    run_concurrently(snapshot.spark, writes)
    snapshot.publish()


def _overwrite_month_partitions(
    snapshot: Snapshot, table: str, rows: DataFrame, months: Collection[str] | None
) -> None:
    retained_partitions = []
    if months is not None:
        rows = rows.filter(F.col("month").isin(*months))
        retained_partitions = [
            folder
            for folder in snapshot.folders.get(table, [])
            if _parse_partition_month(folder) not in months
        ]
    output_folder = snapshot.fresh_folder(table)
    path = f"{snapshot.location}/{output_folder}"
    # The rebalance hint keeps the file count per month low while still splitting skewed months across tasks.
    rows.hint("rebalance", "month").withColumn(
        "period", F.col("month")
    ).write.partitionBy("period").parquet(path)
    new_partitions = [
        f"{output_folder}/{name}"
        for name in files.list_dir(snapshot.spark, path)
        if name.startswith("period=")
    ]
    snapshot.define(table, retained_partitions + new_partitions, rows.schema)


def _parse_partition_month(folder: str) -> str:
    return folder.rpartition("=")[2]


def read_months(
    spark: SparkSession,
    location: str,
    table: str,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Read ``invoices`` or ``invoice_lines`` with their ``month`` column, pruning partitions to ``months`` if given."""
    snapshot = Snapshot.latest(spark, location)
    paths = [
        path
        for path in snapshot.paths(table)
        if months is None or _parse_partition_month(path) in months
    ]
    return snapshot.read(table, paths)
