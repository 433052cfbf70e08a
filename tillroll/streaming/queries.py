"""Named queries for the streaming jobs. Each takes a Spark session and the directory of input tables.

Each query streams an input table's files and returns the result table it maintains. By default it starts from empty
state in a scratch folder. When rerun with the same ``location``, it resumes and processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.presentation import format_output
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.tables import (
    BATCH_BYTES,
    read_model,
    read_raw_export,
    read_table,
    stream_table,
)
from tillroll.streaming import activity, alerts, intake, revenue
from tillroll.streaming.runner import BatchStep, replay_in_order, run_stream


def _run_table_stream(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    table: str,
    step: BatchStep,
) -> Snapshot:
    return run_stream(
        stream_table(spark, data_dir, table),
        location or create_scratch_folder(spark, "stream"),
        step,
    )


def stream_clean_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Clean and deduplicate export rows as they arrive."""
    return format_output(
        _run_table_stream(
            spark, data_dir, location, "raw_export", intake.append_clean_lines
        ).read("lines")
    )


def stream_upsert_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the model incrementally from export rows and return its invoices with country and value."""
    model = intake.read_live_model(
        _run_table_stream(spark, data_dir, location, "raw_export", intake.upsert_model)
    )
    invoices = model.invoices.join(model.customers, "customer_id").select(
        *model.invoices.columns, "country"
    )
    return format_output(model.invoice_values(invoices))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute net product revenue per day and country, updating it as late lines arrive."""
    snapshot = _run_table_stream(
        spark, data_dir, location, "raw_export", revenue.update_daily_revenue
    )
    return format_output(revenue.DAILY_REVENUE.read(snapshot))


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    part_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay the export in order, closing each day after a one-week grace period, and return all daily totals.

    The replay only covers the export as of the first run in ``location``.
    """
    location = location or create_scratch_folder(spark, "stream")
    for stream in replay_in_order(
        read_raw_export(spark, data_dir), "src_seq", location, part_bytes
    ):
        run_stream(stream, location, revenue.close_days)
    snapshot = Snapshot.latest(spark, location)
    revenue.close_remaining_days(snapshot)
    return format_output(revenue.closed_day_totals(snapshot))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count guest, cancelled, fee and bad-price lines per month as they arrive."""
    step = partial(alerts.monitor_quality, stored=read_model(spark, data_dir))
    return format_output(
        alerts.monthly_quality(
            _run_table_stream(spark, data_dir, location, "invoice_lines", step)
        )
    )


def stream_cancellation_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the countries and four-week sliding windows with a cancellation rate above 8%."""
    step = partial(
        alerts.watch_cancellation_rates,
        customers=read_table(spark, data_dir, "customers"),
    )
    return format_output(
        _run_table_stream(spark, data_dir, location, "invoices", step).read(
            "cancellation_alerts"
        )
    )


def stream_large_order_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return incoming orders worth more than twice the customer's stored mean order value."""
    step = partial(alerts.watch_large_orders, stored=read_model(spark, data_dir))
    return format_output(
        alerts.LARGE_ORDERS.read(
            _run_table_stream(spark, data_dir, location, "raw_export", step)
        )
    )


def stream_order_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each customer's multi-order sessions, using a 30-minute inactivity gap."""
    snapshot = _run_table_stream(
        spark, data_dir, location, "invoices", activity.track_sessions
    )
    return format_output(activity.read_multi_order_sessions(snapshot))


def stream_lapse_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each period in which a customer placed no order for over 90 days, and when they next ordered."""
    return format_output(
        activity.LAPSES.read(
            _run_table_stream(
                spark, data_dir, location, "invoices", activity.track_lapses
            )
        )
    )


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return cancellations made within an hour after an order by the same customer."""
    snapshot = _run_table_stream(
        spark, data_dir, location, "invoices", activity.track_quick_cancellations
    )
    return format_output(activity.QUICK_CANCELLATIONS.read(snapshot))
