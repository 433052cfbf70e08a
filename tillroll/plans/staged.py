"""Validate a staged batch of typed invoices and lines, and upsert it into the model by primary key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model import Model
from tillroll.operators.combine import join_summary
from tillroll.operators.normalize import HEADER_COLUMNS
from tillroll.schema import MODEL_SCHEMAS, PRIMARY_KEYS
from tillroll.sources import scratch
from tillroll.sources.rewrite import delete_keys
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import read_snapshot_model


@dataclass(frozen=True)
class ValidatedBatch:
    """The deduplicated rows of a batch. Rejected rows also have a ``reason`` and an occurrence count, ``copies``."""

    accepted_invoices: DataFrame
    accepted_lines: DataFrame
    rejected_invoices: DataFrame
    rejected_lines: DataFrame


def validate_batch(
    invoices: DataFrame, lines: DataFrame, stored: Model
) -> ValidatedBatch:
    """Split a batch into accepted rows and rows that would violate the model's constraints.

    The rejection reason is the first failed check: null value, primary key shared with a different staged row, or
    unmatched foreign key. Lines of a rejected invoice are also rejected, unless that invoice is already stored.
    """
    checked_invoices = _with_rejection_reason(
        invoices, "invoices", unknown_customer=stored.customers.select("customer_id")
    )
    accepted_invoices = _select_accepted(checked_invoices)
    valid_invoice_keys = stored.invoices.select("invoice_no").union(
        accepted_invoices.select("invoice_no")
    )
    checked_lines = _with_rejection_reason(
        lines,
        "invoice_lines",
        unknown_invoice=valid_invoice_keys,
        unknown_product=stored.products.select("stock_code"),
    )
    is_rejected = F.isnotnull("reason")
    return ValidatedBatch(
        accepted_invoices,
        _select_accepted(checked_lines),
        checked_invoices.filter(is_rejected),
        checked_lines.filter(is_rejected),
    )


def _with_rejection_reason(
    staged: DataFrame, table: str, **parent_keys_by_reason: DataFrame
) -> DataFrame:
    """Deduplicate the rows and add ``copies`` and a rejection ``reason``, which is null for valid rows."""
    columns = MODEL_SCHEMAS[table].names
    primary_key = PRIMARY_KEYS[table]
    rows = staged.groupBy(*columns).agg(F.count("*").alias("copies"))
    conflicting_keys = (
        rows.groupBy(primary_key)
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    rows = join_summary(rows, conflicting_keys, primary_key, "left")
    has_null = F.greatest(*(F.isnull(column) for column in columns))
    reason = F.when(has_null, "null_value").when(
        F.isnotnull("versions"), "conflicting_key"
    )
    for reason_code, parent_keys in parent_keys_by_reason.items():
        (foreign_key,) = parent_keys.columns
        # The stored table is much larger than the batch, so filter it to the referenced keys first.
        referenced_keys = parent_keys.join(
            staged.select(foreign_key).distinct(), foreign_key, "left_semi"
        ).distinct()
        rows = join_summary(
            rows,
            referenced_keys.withColumn(reason_code, F.lit(False)),
            foreign_key,
            "left",
        )
        reason = reason.when(F.isnull(reason_code), reason_code)
    return scratch.materialize(rows.select(*columns, "copies", reason.alias("reason")))


def _select_accepted(checked_rows: DataFrame) -> DataFrame:
    return checked_rows.filter(F.isnull("reason")).drop("reason", "copies")


def quarantine_batch(
    invoices: DataFrame, lines: DataFrame, stored: Model, output: str
) -> ValidatedBatch:
    """Publish the four tables from ``validate_batch`` to ``output`` without modifying the model."""
    snapshot = Snapshot.latest(stored.spark, output)
    with scratch.scope():
        written_tables = snapshot.replace_all(
            vars(validate_batch(invoices, lines, stored))
        )
    snapshot.publish()
    return ValidatedBatch(**written_tables)


def upsert_batch(invoices: DataFrame, lines: DataFrame, location: str) -> DataFrame:
    """Upsert a batch's accepted rows into the model, and publish its rejected rows in the same snapshot.

    A row with an existing key fully replaces the stored row and nothing is deleted, so the upsert is
    idempotent. Returns every invoice in the new model with an ``action``: inserted, updated or unchanged.
    """
    snapshot = Snapshot.latest(invoices.sparkSession, location)
    stored = read_snapshot_model(snapshot)
    with scratch.scope():
        batch = validate_batch(invoices, lines, stored)
        accepted = {
            "invoices": batch.accepted_invoices,
            "invoice_lines": batch.accepted_lines,
        }
        rejected = {
            "rejected_invoices": batch.rejected_invoices,
            "rejected_lines": batch.rejected_lines,
        }
        delete_keys(
            snapshot,
            {name: rows.select(PRIMARY_KEYS[name]) for name, rows in accepted.items()},
        )
        snapshot.forget(*rejected)
        snapshot.append_all({**accepted, **rejected})
    snapshot.publish()

    header = F.struct(*HEADER_COLUMNS)
    previous_headers = stored.invoices.select("invoice_no", header.alias("before"))
    action = F.when(F.isnull("before"), "inserted").when(
        header != F.col("before"), "updated"
    )
    changes = read_snapshot_model(snapshot).invoices.join(
        previous_headers, "invoice_no", "left"
    )
    return changes.withColumn("action", action.otherwise("unchanged")).drop("before")
