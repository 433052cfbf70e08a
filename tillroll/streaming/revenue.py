"""Daily revenue from a stream of export rows: live and always corrected, or closed and never changed.

Each line counts under its own date and country, since its invoice's first line may not have arrived yet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import flag_product
from tillroll.functions.numbers import sum_if
from tillroll.operators.combine import union_by_name
from tillroll.sources.scratch import materialize_with_metrics
from tillroll.sources.snapshots import Snapshot
from tillroll.streaming.intake import select_new_lines, ingest_batch
from tillroll.streaming.keyed import KeyedTable

DAILY_REVENUE = KeyedTable("daily_revenue", ("invoice_day", "country"))


def update_daily_revenue(batch: DataFrame, snapshot: Snapshot) -> None:
    """Batch step: add new product lines to ``DAILY_REVENUE``, however late they are."""
    lines = select_new_lines(ingest_batch(batch, snapshot)).filter(
        flag_product(F.col("stock_code")) == 1
    )
    added = lines.groupBy(*DAILY_REVENUE.keys).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("net_units"),
        F.sum("line_revenue").alias("net_revenue"),
    )
    DAILY_REVENUE.accumulate(snapshot, added)


def _is_closed(snapshot: Snapshot) -> Column:
    first_open_day = snapshot.notes.get("first_open_day")
    return (
        F.col("invoice_day") < F.lit(first_open_day).cast("date")
        if first_open_day
        else F.lit(False)
    )


def _advance_watermark(snapshot: Snapshot, day: str | None) -> None:
    snapshot.notes["first_open_day"] = max(
        day or "", snapshot.notes.get("first_open_day", "")
    )


def _to_daily_totals(lines: DataFrame) -> DataFrame:
    return lines.select(
        "invoice_day",
        F.lit(1).alias("line_count"),
        F.col("line_revenue").alias("revenue"),
    )


def close_days(batch: DataFrame, snapshot: Snapshot, grace_days: int = 7) -> None:
    """Batch step: append a day to ``closed_days`` once a line dated ``grace_days`` after its end is read.

    Until then its totals grow in ``open_days``. Afterwards its lines go to ``diverted_lines``, where a
    watermark would drop them.
    """
    lines = select_new_lines(ingest_batch(batch, snapshot))
    diverted = lines.filter(_is_closed(snapshot))
    on_time = lines.filter(~_is_closed(snapshot))
    still_open = [snapshot.read("open_days")] if "open_days" in snapshot else []
    totals = (
        union_by_name([_to_daily_totals(on_time), *still_open])
        .groupBy("invoice_day")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )
    days, found = materialize_with_metrics(
        totals, first_open_day=(F.max("invoice_day") - grace_days).cast("string")
    )
    _advance_watermark(snapshot, found["first_open_day"])
    closed = _is_closed(snapshot)
    snapshot.forget("open_days")
    snapshot.append_all(
        {
            "closed_days": days.filter(closed),
            "open_days": days.filter(~closed),
            "diverted_lines": diverted,
        }
    )


def close_remaining_days(snapshot: Snapshot) -> None:
    """Close and publish all days that ``close_days`` has left open, because the input has ended."""
    days = snapshot.read("open_days")
    _advance_watermark(
        snapshot, days.agg((F.max("invoice_day") + 1).cast("string")).first()[0]
    )
    snapshot.append("closed_days", days)
    snapshot.define("open_days", [], days.schema)
    snapshot.publish()


def closed_day_totals(snapshot: Snapshot) -> DataFrame:
    """Each closed day's true totals, and the part of them that came too late to be published."""
    diverted = _to_daily_totals(snapshot.read("diverted_lines")).withColumn(
        "diverted", F.lit(True)
    )
    return (
        union_by_name([snapshot.read("closed_days"), diverted])
        .groupBy("invoice_day")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            sum_if(F.col("diverted"), "line_count").alias("diverted_lines"),
            sum_if(F.col("diverted"), "revenue").alias("diverted_revenue"),
        )
    )
