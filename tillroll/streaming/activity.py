"""Customer activity patterns based on invoice timestamps: sessions, lapses and quick cancellations.

Invoices may arrive out of order. They are evaluated by event time, so a late invoice can retract earlier results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import (
    DAY,
    MINUTE,
    clock_time,
    calendar_date,
    elapsed_minutes,
    add_seconds,
    seconds_between,
    time_bucket,
)
from tillroll.functions.windows import rows_before, cumulative_window
from tillroll.model import exclude_guests
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.sources.scratch import materialize
from tillroll.sources.snapshots import Snapshot
from tillroll.streaming.keyed import KeyedTable, append_sorted

SESSIONS = KeyedTable("sessions", ("customer_id", "first_order_date"))
ACTIVE_SPELLS = KeyedTable("active_spells", ("customer_id", "first_order_date"))
LAPSES = KeyedTable("lapses", ("customer_id", "last_order_date"))
QUICK_CANCELLATIONS = KeyedTable("quick_cancellations", ("cancellation_no",))


def _filter_customer_orders(invoices: DataFrame) -> DataFrame:
    return exclude_guests(invoices).filter(F.col("is_cancelled") == 0)


def _get_time_range(invoices: DataFrame) -> tuple[str | None, str | None]:
    return invoices.agg(
        F.min("invoice_date").cast("string"), F.max("invoice_date").cast("string")
    ).first()


def _append_by_day(
    snapshot: Snapshot, table: str, df: DataFrame, time_col: str
) -> DataFrame:
    """Append rows sorted by day for ``_read_between``. Spark can skip Parquet pages by date, but not by TIMESTAMP_NTZ."""
    return append_sorted(
        snapshot,
        table,
        df.withColumn("day", calendar_date(time_col)),
        "day",
        "customer_id",
    ).drop("day")


def _read_between(
    snapshot: Snapshot, table: str, time_col: str, start: Column, end: Column
) -> DataFrame:
    prefiltered = snapshot.read(table).filter(
        F.col("day").between(calendar_date(start), calendar_date(end))
    )
    return prefiltered.filter(F.col(time_col).between(start, end)).drop("day")


def sessionize_orders(
    sessions: DataFrame | None, orders: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge orders into sessions, in which a customer's consecutive orders are at most ``gap_seconds`` apart.

    Rows that start in the same time bucket of ``gap_seconds`` always share a session and are pre-aggregated before
    the shuffle. The window therefore processes at most one row per bucket, however many orders a customer has.
    """
    start_col = "first_order_date"
    end_col = "last_order_date"
    order_time = F.col("invoice_date")
    order_intervals = orders.select(
        "customer_id",
        order_time.alias(start_col),
        order_time.alias(end_col),
        F.lit(1).alias("order_count"),
    )
    session_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum("order_count").alias("order_count"),
    ]
    intervals = (
        order_intervals
        if sessions is None
        else union_by_name([order_intervals, sessions])
    )
    buckets = intervals.groupBy(
        "customer_id", time_bucket(start_col, gap_seconds).alias("slot")
    ).agg(*session_aggs)

    previous_end = F.max(end_col).over(rows_before(["customer_id"], "slot"))
    return (
        buckets.withColumn(
            "follows_gap", seconds_between(previous_end, start_col) > gap_seconds
        )
        .withColumn(
            "spell",
            F.count_if("follows_gap").over(cumulative_window(["customer_id"], "slot")),
        )
        .groupBy("customer_id", "spell")
        .agg(*session_aggs)
        .drop("spell")
    )


def track_sessions(batch: DataFrame, snapshot: Snapshot, gap_minutes: int = 30) -> None:
    """Batch step: sessionize orders with an inactivity gap of ``gap_minutes`` and upsert them into ``SESSIONS``."""
    orders = _filter_customer_orders(batch)
    gap_seconds = gap_minutes * MINUTE
    stored_sessions = None
    if SESSIONS.log in snapshot:
        earliest, _ = _get_time_range(orders)
        is_recent = F.col("last_order_date") >= add_seconds(
            clock_time(earliest), -gap_seconds
        )
        stored_sessions = SESSIONS.read(
            snapshot, orders.select("customer_id").distinct(), since=is_recent
        )
    SESSIONS.upsert(
        snapshot,
        sessionize_orders(stored_sessions, orders, gap_seconds),
        instead_of=stored_sessions,
    )


def read_multi_order_sessions(snapshot: Snapshot) -> DataFrame:
    """Return sessions with at least two orders. Single-order sessions are stored only in case they are extended."""
    return SESSIONS.read(snapshot).filter(F.col("order_count") >= 2)


def track_lapses(batch: DataFrame, snapshot: Snapshot, days: int = 90) -> None:
    """Batch step: record in ``LAPSES`` each period in which a customer placed no order for more than ``days``.

    The current time is the latest invoice timestamp seen. Each batch re-evaluates the customers who ordered in it
    and those who may have lapsed as it advanced the current time. ``spell_ends`` indexes the latter by date.
    """
    orders = _filter_customer_orders(batch)
    gap_seconds = days * DAY
    previous_time, (_, latest) = snapshot.notes.get("present"), _get_time_range(batch)
    current_time = snapshot.notes["present"] = max(
        filter(None, (previous_time, latest)), default=None
    )

    stored_periods = stored_lapses = None
    if ACTIVE_SPELLS.log in snapshot:
        cutoffs = (
            add_seconds(clock_time(timestamp), -gap_seconds)
            for timestamp in (previous_time, current_time)
        )
        lapse_candidates = _read_between(
            snapshot, "spell_ends", "last_order_date", *cutoffs
        )
        customers = materialize(
            union_by_name([orders, lapse_candidates]).select("customer_id").distinct()
        )
        stored_periods = ACTIVE_SPELLS.read(snapshot, customers)
        stored_lapses = LAPSES.read(snapshot, customers)
    active_periods = ACTIVE_SPELLS.upsert(
        snapshot,
        sessionize_orders(stored_periods, orders, gap_seconds),
        instead_of=stored_periods,
    )
    _append_by_day(
        snapshot,
        "spell_ends",
        active_periods.select("customer_id", "last_order_date"),
        "last_order_date",
    )

    next_period_start = F.lead("first_order_date").over(
        Window.partitionBy("customer_id").orderBy("first_order_date")
    )
    period_ends = active_periods.select(
        "customer_id",
        "last_order_date",
        add_seconds("last_order_date", gap_seconds).alias("lapsed_at"),
        next_period_start.alias("returned_at"),
    )
    LAPSES.upsert(
        snapshot,
        period_ends.filter(F.col("lapsed_at") < clock_time(current_time)),
        instead_of=stored_lapses,
    )


def track_quick_cancellations(
    batch: DataFrame, snapshot: Snapshot, minutes: int = 60
) -> None:
    """Batch step: upsert cancellations within ``minutes`` after the same customer's order into ``QUICK_CANCELLATIONS``.

    Orders are pre-aggregated per customer and minute and joined on a time bucket, so each cancellation is compared
    with at most two buckets of per-minute rows instead of the customer's full order history.
    """
    lookback_seconds = minutes * MINUTE
    join_keys = ["customer_id", "slot"]
    by_minute = _filter_customer_orders(batch).groupBy(
        "customer_id", F.col("invoice_date").alias("order_date")
    )
    order_times = by_minute.agg(
        F.max("invoice_no").alias("order_no"), F.count("*").alias("orders")
    )
    cancelled = exclude_guests(batch).filter(F.col("is_cancelled") == 1)
    orders = _append_by_day(snapshot, "order_times", order_times, "order_date")
    cancellations = _append_by_day(snapshot, "cancellations", cancelled, "invoice_date")

    def add_order_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("slot", time_bucket("order_date", lookback_seconds))

    def explode_lookback_buckets(df: DataFrame) -> DataFrame:
        bucket = time_bucket("invoice_date", lookback_seconds)
        return df.withColumn("slot", F.explode(F.array(bucket - 1, bucket)))

    if QUICK_CANCELLATIONS.log in snapshot:
        earliest, latest = map(clock_time, _get_time_range(batch))
        end = add_seconds(latest, lookback_seconds)
        stored_cancellations = _read_between(
            snapshot, "cancellations", "invoice_date", earliest, end
        )
        new_buckets = add_order_bucket(orders).select(*join_keys).distinct()
        affected = join_summary(
            explode_lookback_buckets(stored_cancellations),
            new_buckets,
            join_keys,
            "left_semi",
        ).drop("slot")
        cancellations = union_by_name([cancellations, affected]).distinct()
        orders = _read_between(
            snapshot,
            "order_times",
            "order_date",
            add_seconds(earliest, -lookback_seconds),
            end,
        )

    matches = (
        explode_lookback_buckets(cancellations)
        .join(add_order_bucket(orders), join_keys)
        .filter(
            seconds_between("order_date", "invoice_date").between(0, lookback_seconds)
        )
        .groupBy(F.col("invoice_no").alias("cancellation_no"), "customer_id")
        .agg(
            F.max(F.struct("order_date", "order_no"))["order_no"].alias("order_no"),
            F.min(elapsed_minutes("order_date", "invoice_date")).alias("minutes_after"),
            F.sum("orders").alias("candidate_count"),
        )
    )
    QUICK_CANCELLATIONS.upsert(snapshot, matches)
