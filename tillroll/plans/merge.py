"""Incremental merge of a new export into a stored model.

An export contains both new and re-sent invoices. For re-sent invoices, ``merge_export`` keeps the stored version,
``replace_resent_invoices`` takes the exported version, and ``reconcile_export`` reports the differences.
Each job is idempotent and publishes its changes atomically. Malformed rows are published as
``merge_quarantine``, and rejected CSV records as ``merge_refused_records``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import normalize_invoice_no
from tillroll.functions.hashing import group_fingerprint
from tillroll.functions.numbers import zero_if_null, sum_if
from tillroll.model import Model
from tillroll.operators import cleaning, normalize
from tillroll.operators.combine import union_by_name
from tillroll.operators.constraints import enforce_constraints
from tillroll.plans.load import stage_export
from tillroll.sources import scratch
from tillroll.sources.rewrite import delete_keys
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import read_snapshot_model


def filter_new_invoice_lines(lines: DataFrame, stored: Model) -> DataFrame:
    """Return the cleaned lines whose invoice is not yet in the stored model."""
    return lines.join(stored.invoices, "invoice_no", "left_anti")


def _append_lines(snapshot: Snapshot, stored: Model, lines: DataFrame) -> Model:
    """Normalize ``lines`` into the model tables, append them, and validate and return the appended rows.

    Line IDs continue from the highest stored ID, and only new customers and products are inserted.
    """
    (max_line_id,) = stored.invoice_lines.agg(
        zero_if_null(F.max("invoice_line_id"))
    ).first()
    delta = Model(
        normalize.build_customers(lines).join(
            stored.customers, "customer_id", "left_anti"
        ),
        normalize.build_products(lines).join(
            stored.products, "stock_code", "left_anti"
        ),
        normalize.build_invoices(lines),
        normalize.build_invoice_lines(lines, max_line_id + 1),
    )
    appended = Model(**snapshot.append_all(delta.tables()))
    enforce_constraints(appended, parents=read_snapshot_model(snapshot))
    return appended


def _quarantine_malformed(
    snapshot: Snapshot, staged: DataFrame, rejected_records: DataFrame | None
) -> DataFrame:
    """Quarantine malformed rows and rejected records unless already quarantined, and return the valid lines."""
    # The decimal type is wide enough for source positions from both export tables and CSV files.
    malformed = cleaning.malformed(staged, "copies").withColumn(
        "src_seq", F.col("src_seq").cast("decimal(38,0)")
    )
    for table, rows in (
        ("merge_quarantine", malformed),
        ("merge_refused_records", rejected_records),
    ):
        if rows is not None:
            snapshot.append(
                table,
                rows.subtract(snapshot.read(table)) if table in snapshot else rows,
            )
    return cleaning.select_valid_lines(staged)


def merge_export(
    export: DataFrame, location: str, rejected_records: DataFrame | None = None
) -> DataFrame:
    """Append an export's new invoices to the model, and return each table's before, added and after row counts.

    The merge is insert-only, so only the new rows need to be written and validated.
    """
    snapshot = Snapshot.latest(export.sparkSession, location)
    stored = read_snapshot_model(snapshot)
    with scratch.scope():
        lines = _quarantine_malformed(
            snapshot,
            stage_export(export, skipped_invoices=stored.invoices),
            rejected_records,
        )
        appended = _append_lines(snapshot, stored, lines)
    snapshot.publish()
    return (
        stored.row_counts()
        .toDF("table_name", "rows_before")
        .join(appended.row_counts().toDF("table_name", "rows_added"), "table_name")
        .withColumn("rows_after", F.col("rows_before") + F.col("rows_added"))
    )


def replace_resent_invoices(
    export: DataFrame, location: str, rejected_records: DataFrame | None = None
) -> DataFrame:
    """Merge an export, replacing the stored header and all stored lines of each re-sent invoice.

    Returns every invoice number in the merged model with its ``origin``: stored, replaced or new.
    """
    snapshot = Snapshot.latest(export.sparkSession, location)
    stored = read_snapshot_model(snapshot)
    with scratch.scope():
        lines = _quarantine_malformed(snapshot, stage_export(export), rejected_records)
        export_keys = scratch.materialize(lines.select("invoice_no").distinct())
        delete_keys(snapshot, {"invoices": export_keys, "invoice_lines": export_keys})
        appended = _append_lines(snapshot, stored, lines)
    snapshot.publish()

    stored_flags = stored.invoices.select("invoice_no", F.lit(True).alias("stored"))
    export_flags = appended.invoices.select("invoice_no", F.lit(True).alias("sent"))
    origin = (
        F.when(F.isnull("sent"), "stored")
        .when(F.isnull("stored"), "new")
        .otherwise("replaced")
    )
    return stored_flags.join(export_flags, "invoice_no", "full").select(
        "invoice_no", origin.alias("origin")
    )


def reconcile_export(export: DataFrame, stored: Model) -> DataFrame:
    """Compare the header and lines of each re-sent invoice in an export with its stored version.

    Lines are compared by stock code, quantity and price. Duplicates are counted and order is ignored.
    """
    compare_columns = ["invoice_no", "stock_code", "quantity", "unit_price"]
    # Few invoices are re-sent, so filter to their rows before deduplicating and parsing.
    is_stored = normalize_invoice_no(F.coalesce("invoice_no", F.lit(""))) == F.col(
        "stored_no"
    )
    resent_rows = export.join(
        stored.invoices.select(F.col("invoice_no").alias("stored_no")),
        is_stored,
        "left_semi",
    )
    lines = cleaning.clean_lines(scratch.materialize(resent_rows))
    resent_lines = scratch.materialize(
        lines.select(
            "src_seq", *compare_columns, "line_revenue", *normalize.HEADER_COLUMNS
        )
    )
    header = F.struct(*normalize.HEADER_COLUMNS)
    resent_headers = scratch.materialize(
        normalize.build_invoices(resent_lines).select(
            "invoice_no", header.alias("sent")
        )
    )

    stored_lines = stored.invoice_lines.join(resent_headers, "invoice_no", "left_semi")
    sign, count_diff = F.col("sign"), F.col("surplus")
    line_diffs = (
        union_by_name(
            [
                resent_lines.withColumn("sign", F.lit(1)),
                stored_lines.withColumn("sign", F.lit(-1)),
            ]
        )
        .groupBy(*compare_columns)
        .agg(
            F.sum(sign).alias("surplus"),
            F.sum(sign * F.col("line_revenue")).alias("revenue"),
        )
        .groupBy("invoice_no")
        .agg(
            sum_if(count_diff < 0, -count_diff).alias("lines_only_stored"),
            sum_if(count_diff > 0, count_diff).alias("lines_only_exported"),
            F.sum("revenue").alias("revenue_change"),
        )
    )
    headers = stored.invoices.join(resent_headers, "invoice_no")
    header_diffs = headers.select(
        "invoice_no", (header != F.col("sent")).alias("header_differs")
    )
    return header_diffs.join(line_diffs, "invoice_no")


def recompute_products(new_votes: DataFrame, stored: Model) -> DataFrame:
    """Update products from the ``description_votes`` of new lines, with ``action`` kept, inserted or recomputed.

    The most frequent description is chosen. Each stored line counts toward its product's stored description,
    which also wins ties. Average prices are computed over both stored and new lines.
    """
    affected_products = stored.products.join(
        new_votes.select("stock_code").distinct(), "stock_code", "left_semi"
    )
    stored_totals = stored.invoice_lines.groupBy("stock_code").agg(
        *normalize.line_vote_aggregates()
    )
    # The stored description has a null ``first_src_seq``, so it sorts before every exported description.
    stored_votes = affected_products.select("stock_code", "description").join(
        stored_totals, "stock_code", "left"
    )
    grouped_votes = union_by_name([new_votes, stored_votes.fillna(0)]).groupBy(
        "stock_code", "description"
    )
    recomputed_products = normalize.build_products_from_votes(
        grouped_votes.agg(*normalize.vote_total_aggregates())
    )

    old, new = (
        table.select(
            "stock_code",
            F.struct("description", "is_product", "unit_price_avg").alias(name),
        )
        for name, table in (("old", stored.products), ("new", recomputed_products))
    )
    current = F.coalesce("new", "old")
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("recomputed")
    )
    return old.join(new, "stock_code", "full").select(
        "stock_code",
        current["description"].alias("description"),
        F.coalesce("old.is_product", "new.is_product").alias("is_product"),
        current["unit_price_avg"].alias("unit_price_avg"),
        action.alias("action"),
    )


def upsert_products(export: DataFrame, location: str) -> DataFrame:
    """Upsert products from an export's new invoices, and return the ``recompute_products`` result.

    Description counts and prices are recomputed from the lines, so nothing is double-counted. The write is
    skipped if the model's latest version was produced from the same lines.
    """
    snapshot = Snapshot.latest(export.sparkSession, location)
    stored = read_snapshot_model(snapshot)
    with scratch.scope():
        votes = normalize.description_votes(
            filter_new_invoice_lines(cleaning.clean_lines(export), stored)
        )
        votes, metrics = scratch.materialize_with_metrics(
            votes, source=F.to_json(group_fingerprint(*votes.columns))
        )
        if snapshot.notes.get("recount") != [metrics["source"], snapshot.version]:
            actions = snapshot.replace(
                "product_actions", recompute_products(votes, stored)
            )
            snapshot.replace("products", actions.drop("action"))
            snapshot.notes["recount"] = [metrics["source"], snapshot.version + 1]
            snapshot.publish()
    return snapshot.read("product_actions")
