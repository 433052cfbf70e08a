"""Reporting job: run the nine standard reports on the stored model and publish them in one snapshot."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics import (
    customers,
    orders,
    products,
    quality,
    retention,
    returns,
    revenue,
    rfm,
)
from tillroll.functions.hashing import group_fingerprint
from tillroll.model import Model
from tillroll.plans.load import load_records
from tillroll.session import run_concurrently
from tillroll.sources import export_csv, scratch
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import open_model

Report = Callable[[Model], DataFrame]

REPORTS: Mapping[str, Report] = {
    "data_quality_report": quality.data_quality_report,
    "monthly_revenue_running_total": revenue.monthly_revenue_running_total,
    "month_over_month_growth": revenue.month_over_month_growth,
    "top_products_by_country": products.top_products_by_country,
    "rfm_segments": rfm.rfm_segments,
    "cohort_retention": retention.cohort_retention,
    "lapsed_customers": customers.lapsed_customers,
    "orders_above_customer_average": orders.orders_above_customer_average,
    "cancellation_rate_by_country": returns.cancellation_rate_by_country,
}

_LOG_SCHEMA = pa.schema(
    {
        "report": pa.string(),
        "report_no": pa.int64(),
        "row_count": pa.int64(),
        "error": pa.string(),
    }
)


def materialize_reports(
    model: Model, output: str, reports: Mapping[str, Report] = REPORTS
) -> DataFrame:
    """Publish one table per report, overwriting the previous run, and return the ``report_log`` table.

    Reports run concurrently. If one fails, its error is logged and its table is dropped so that no stale
    result remains. The other reports continue.
    """
    snapshot = Snapshot.latest(model.spark, output)

    def write_report(report_no: int, name: str) -> dict:
        entry = {"report": name, "report_no": report_no}
        try:
            return {
                **entry,
                "row_count": snapshot.replace(name, reports[name](model)).count(),
            }
        except Exception as error:
            snapshot.forget(name)
            return {**entry, "error": f"{type(error).__name__}: {error}"}

    with scratch.scope():
        # If pre-aggregating the lines fails, each report that needs them hits the same error and logs it.
        with suppress(PySparkException, Py4JJavaError):
            model = model.summed()
        results = run_concurrently(
            model.spark,
            {name: partial(write_report, i, name) for i, name in enumerate(reports)},
        )
    log_df = model.spark.createDataFrame(
        pa.Table.from_pylist(list(results.values()), _LOG_SCHEMA)
    )
    report_log = snapshot.replace("report_log", log_df.coalesce(1))
    snapshot.publish()
    return report_log


def run_reports(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Run ``materialize_reports`` on the latest model published in ``location``."""
    return materialize_reports(open_model(spark, location), output)


def run_pipeline_from_folder(
    spark: SparkSession, export_folder: str, location: str, output: str
) -> DataFrame:
    """Load a folder of CSV exports into ``location``, and publish the reports to ``output``.

    The load is skipped if the existing model was loaded from the same files, for example when a previous
    run was interrupted during the reporting step.
    """
    folder = export_csv.resolve_export_folder(spark, export_folder)
    file_listing = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return _load_and_report(
        file_listing,
        lambda: export_csv.read_folder(spark, folder),
        location,
        output,
        needs_file=True,
    )


def run_pipeline_from_files(
    export_files: DataFrame, location: str, output: str
) -> DataFrame:
    """Load and report like ``run_pipeline_from_folder``, with files given as rows of ``file_no`` and ``csv_text``."""
    return _load_and_report(
        export_files, lambda: export_csv.parse_files(export_files), location, output
    )


def _load_and_report(
    file_listing: DataFrame,
    read_records: Callable[[], DataFrame],
    location: str,
    output: str,
    needs_file: bool = False,
) -> DataFrame:
    spark = file_listing.sparkSession
    (fingerprint,) = file_listing.agg(
        F.to_json(group_fingerprint(*file_listing.columns))
    ).first()
    if Snapshot.latest(spark, location).notes.get("source") != fingerprint:
        with scratch.scope():
            load_records(
                read_records(), location, source=fingerprint, needs_file=needs_file
            )
    return run_reports(spark, location, output)
