"""Apply a data retention period to the stored model while preserving total revenue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.clock import clock_time
from tillroll.model import Model, exclude_guests
from tillroll.operators.combine import union_by_name
from tillroll.operators.constraints import ConstraintError
from tillroll.schema import GUEST_ID
from tillroll.sources import scratch
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import read_snapshot_model


def erase_inactive_customers(
    spark: SparkSession, location: str, cutoff: str | datetime
) -> DataFrame:
    """Delete customers with no invoice on or after ``cutoff``, and reassign their invoices to the guest customer.

    The guest row is inserted if missing. Returns each remaining customer with their ``invoice_count``, the number of
    invoices reassigned in this run as ``invoices_taken_over``, and their ``lifetime_revenue``. The job is idempotent.

    Files from earlier snapshot versions still contain the erased IDs until they are deleted; see ``Snapshot.stale_folders``.
    """
    snapshot = Snapshot.latest(spark, location)
    stored = read_snapshot_model(snapshot)
    with scratch.scope():
        last_activity = (
            exclude_guests(_get_customer_references(stored))
            .groupBy("customer_id")
            .agg(F.max("invoice_date").alias("latest"))
        )
        is_inactive = F.isnull("latest") | (F.col("latest") < clock_time(cutoff))
        inactive_ids = scratch.materialize(
            last_activity.filter(is_inactive).select("customer_id")
        )
        reassigned_count = stored.invoices.join(
            inactive_ids, "customer_id", "left_semi"
        ).count()

        # Fully rewrite both tables so that no folder in the new version has a file containing an erased ID.
        flagged_invoices = stored.invoices.join(
            inactive_ids.withColumn("heir", F.lit(GUEST_ID)), "customer_id", "left"
        )
        invoices = flagged_invoices.withColumn(
            "customer_id", F.coalesce("heir", "customer_id")
        ).select(stored.invoices.columns)
        guest = spark.range(GUEST_ID, GUEST_ID + 1).select(
            F.col("id").alias("customer_id"), F.lit("").alias("country")
        )
        missing_guest = guest.join(
            stored.customers.filter(F.col("customer_id") == GUEST_ID),
            "customer_id",
            "left_anti",
        )
        customers = union_by_name(
            [
                stored.customers.join(inactive_ids, "customer_id", "left_anti"),
                missing_guest,
            ]
        )
        snapshot.replace_all({"customers": customers, "invoices": invoices})

        updated_model = read_snapshot_model(snapshot)
        if (
            not _get_customer_references(updated_model)
            .join(inactive_ids, "customer_id", "left_semi")
            .isEmpty()
        ):
            raise ConstraintError("An erased customer is still in the model.")
    snapshot.publish()

    aggregates = [
        F.count("*").alias("invoice_count"),
        F.sum("invoice_value").alias("lifetime_revenue"),
    ]
    customer_totals = (
        updated_model.invoice_values().groupBy("customer_id").agg(*aggregates)
    )
    summary = updated_model.customers.join(customer_totals, "customer_id", "left")
    reassigned_col = (
        F.when(F.col("customer_id") == GUEST_ID, reassigned_count)
        .cast("long")
        .alias("invoices_taken_over")
    )
    return summary.select(
        "customer_id", "country", "invoice_count", reassigned_col, "lifetime_revenue"
    ).fillna(0)


def _get_customer_references(model: Model) -> DataFrame:
    """Return every ``customer_id`` in the invoices and customers tables, with ``invoice_date`` for invoice rows."""
    return union_by_name(
        [
            model.invoices.select("customer_id", "invoice_date"),
            model.customers.select("customer_id"),
        ]
    )
