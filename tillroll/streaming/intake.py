"""Deduplicate and clean a stream of export rows, and incrementally update the model from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import calendar_date
from tillroll.functions.fields import parse_invoice_date
from tillroll.model import Model
from tillroll.operators import cleaning, normalize
from tillroll.operators.combine import (
    broadcast_if_small,
    prepare_for_skew_join,
    union_by_name,
)
from tillroll.schema import EXPORT_FIELDS, MODEL_SCHEMAS
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.snapshots import Snapshot
from tillroll.streaming.keyed import SMALL_PAGE_OPTIONS, KeyedTable

CUSTOMERS = KeyedTable("customers", ("customer_id",))
PRODUCTS = KeyedTable("products", ("stock_code",))
INVOICES = KeyedTable("invoices", ("invoice_no",))
VOTES = KeyedTable("description_votes", ("stock_code", "description"))

# Maximum number of candidate duplicate hashes to broadcast. Broadcasting avoids shuffling the non-matching rows.
_MAX_BROADCAST_HASHES = 2_000_000


def ingest_batch(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Deduplicate and parse a batch, append it to ``arrivals``, and return the written rows.

    ``is_new`` is false for a line seen in any earlier batch, however old. Duplicates share the same date, so only
    the days present in the batch are looked up. Rows are stored in date order to support that lookup.
    """
    if "arrivals" in snapshot:
        deduped = _dedup_against(batch, snapshot.read("arrivals"))
    else:
        deduped = cleaning.dedup_exact(batch).withColumn("is_new", F.lit(True))
    parsed = cleaning.parse_rows(deduped)
    rows = parsed.select(
        *parsed.drop("is_new").columns,
        calendar_date("invoice_date").alias("invoice_day"),
        "is_new",
    )
    return snapshot.append(
        "arrivals", rows.sortWithinPartitions("invoice_date"), SMALL_PAGE_OPTIONS
    )


def _dedup_against(batch: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Deduplicate a batch and add ``is_new``. Only rows whose hash matches a stored row are compared field by field."""
    dates = batch.select("invoice_date").distinct()
    (days,) = dates.agg(
        F.collect_set(calendar_date(parse_invoice_date(F.col("invoice_date"))))
    ).first()
    stored_rows = materialize(
        arrivals.filter(F.col("is_new") & F.col("invoice_day").isin(days)).select(
            "raw.*"
        )
    )

    row_hash = F.xxhash64(*EXPORT_FIELDS)
    batch_hashes, stored_hashes = (
        df.select(row_hash.alias("shared_hash"))
        for df in (batch.fillna("", EXPORT_FIELDS), stored_rows)
    )
    shared_hashes = broadcast_if_small(
        stored_hashes.join(batch_hashes.distinct(), "shared_hash", "left_semi"),
        _MAX_BROADCAST_HASHES,
    )
    hash_matches = row_hash == F.col("shared_hash")

    deduped = cleaning.dedup_exact(batch)
    stored_candidates = stored_rows.join(
        shared_hashes, hash_matches, "left_semi"
    ).withColumn("is_new", F.lit(False))
    batch_candidates = deduped.join(shared_hashes, hash_matches, "left_semi").join(
        stored_candidates, EXPORT_FIELDS, "left"
    )
    return union_by_name(
        [deduped.join(shared_hashes, hash_matches, "left_anti"), batch_candidates]
    ).fillna(True, "is_new")


def select_new_lines(arrivals: DataFrame) -> DataFrame:
    """Return the valid lines not seen in an earlier batch, including their ``invoice_day``."""
    return cleaning.select_valid_lines(arrivals.filter("is_new"), "invoice_day")


def append_clean_lines(batch: DataFrame, snapshot: Snapshot) -> None:
    """Batch step: append new lines to ``lines``, and malformed rows with their duplicate counts to ``quarantine``."""
    arrivals = ingest_batch(batch, snapshot)
    lines = select_new_lines(arrivals).drop("src_seq", "bad_price", "invoice_day")
    snapshot.append_all(
        {"lines": lines, "quarantine": cleaning.malformed(arrivals, "copies")}
    )


def upsert_model(batch: DataFrame, snapshot: Snapshot) -> None:
    """Batch step: upsert into the model so that ``read_live_model`` matches a full load, except for the line IDs.

    A late duplicate adds no new line, but a lower ``src_seq`` can still make that line the first for its key.
    """
    arrivals = ingest_batch(batch, snapshot)
    lines = cleaning.select_valid_lines(arrivals, "is_new")
    new_lines = (
        select_new_lines(arrivals)
        .withColumnRenamed("src_seq", "invoice_line_id")
        .to(MODEL_SCHEMAS["invoice_lines"])
    )

    def upsert_products() -> None:
        votes = normalize.description_votes(lines, counted=F.col("is_new"))
        affected_codes = (
            VOTES.accumulate(snapshot, votes, *normalize.vote_total_aggregates())
            .select("stock_code")
            .distinct()
        )
        PRODUCTS.upsert(
            snapshot,
            normalize.build_products_from_votes(
                materialize(VOTES.read(snapshot, materialize(affected_codes)))
            ),
        )

    country_aggs = normalize.first_row_aggregates("country")
    header_aggs = normalize.first_row_aggregates(*normalize.HEADER_COLUMNS)
    writes = {
        "customers": lambda: CUSTOMERS.accumulate(
            snapshot, normalize.get_first_countries(lines), *country_aggs
        ),
        "products": upsert_products,
        "invoices": lambda: INVOICES.accumulate(
            snapshot, normalize.get_first_headers(lines), *header_aggs
        ),
        "invoice_lines": lambda: snapshot.append("invoice_lines", new_lines),
        "quarantine": lambda: snapshot.append(
            "quarantine", cleaning.malformed(arrivals, "copies")
        ),
    }
    run_concurrently(snapshot.spark, writes)


def read_live_model(snapshot: Snapshot) -> Model:
    """Read the model maintained by ``upsert_model``, with its parent tables prepared for skew joins."""
    parent_tables = (
        prepare_for_skew_join(table.read(snapshot), *table.keys)
        for table in (CUSTOMERS, PRODUCTS, INVOICES)
    )
    return Model(
        *(table.drop("src_seq") for table in parent_tables),
        snapshot.read("invoice_lines"),
    )
