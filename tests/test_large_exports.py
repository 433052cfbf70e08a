"""Test per-task data volume and shuffle behavior on tables too large for a single task. All data is synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import shop
from tests.compare import assert_matches_sql, assert_same_rows
from tillroll.catalog import get_named_queries
from tillroll.learning import recommend
from tillroll.operators import cleaning, combine, ordering
from tillroll.sources.scratch import materialize
from tillroll.sources.snapshots import Snapshot
from tillroll.streaming import intake

DEDUP_QUERIES = [
    "dedup_export_rows",
    "load_audit",
    "load_model",
    "build_invoice_lines",
    "clean_export_lines",
    "late_lines_by_month",
    "load_invoice_lines",
    "near_duplicate_lines",
    "flag_product",
]


@pytest.fixture
def small_parts(monkeypatch):
    """Lower the size thresholds so that a few thousand rows span many partitions."""
    monkeypatch.setattr(combine, "SMALL_BYTES", 0, raising=False)
    monkeypatch.setattr(combine, "ROWS_PER_PART", 400, raising=False)


@pytest.fixture
def shuffled(monkeypatch, capsys, configure):
    """Capture the input columns of each shuffle planned for a Parquet write, with a 1-byte auto-broadcast threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def capture_shuffles_and_write(writer, path):
        writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles_and_write)
    return shuffles


@pytest.mark.parametrize("size", [2_000, 10_000])
def test_distinct_rows_per_task_stay_bounded_as_export_grows(spark, small_parts, size):
    # Skew the data: one invoice has a third of the rows, and one row is repeated a thousand times.
    rows = [
        shop.row(invoice_no=str(i // 5 if i % 3 else "long"), quantity=str(i))
        for i in range(size)
    ]
    rows += [*rows[::50], *[shop.row(country=None), shop.row(country="")] * 500]
    normalized = [tuple(field or "" for field in row) for row in rows]
    first_seq = {row: 10 * i for i, row in reversed(list(enumerate(normalized, 1)))}
    actual = (
        cleaning.dedup_exact(shop.export(spark, rows))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:-1] for row in actual) == [
        (first_seq[row], *row, count) for row, count in Counter(normalized).items()
    ]
    assert max(Counter(row.task for row in actual).values()) < 600


@pytest.mark.parametrize("name", DEDUP_QUERIES)
def test_partitioned_deduplication_matches_reference_sql(
    spark, small_dir, small_parts, shuffled, name
):
    assert_matches_sql(
        materialize(get_named_queries()[name](spark, small_dir)), small_dir, name
    )
    assert any({"_part", "description"} <= columns for columns in shuffled)


def test_multi_file_export_is_read_back_without_shuffling_text_columns(
    spark, awkward_dir, shuffled
):
    name = "write_export_csv"
    assert_matches_sql(
        materialize(get_named_queries()[name](spark, awkward_dir)), awkward_dir, name
    )
    assert shuffled and not any(
        {"value", "csv_text", "description"} & columns for columns in shuffled
    )


def test_late_lines_are_sorted_in_blocks_of_bounded_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 100, raising=False)
    materialized, name = [], "late_lines_by_month"
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert_matches_sql(get_named_queries()[name](spark, small_dir), small_dir, name)
    (blocks_df,) = materialized
    block_sizes = [
        row["count"] for row in blocks_df.groupBy("_block").count().collect()
    ]
    assert sum(block_sizes) > 2000 and max(block_sizes) < 150


def test_duplicate_keys_are_counted_per_partition(spark, small_parts, shuffled):
    df = spark.range(3000).select("id", (F.col("id") % 2990).alias("key"))
    duplicates_df = combine.find_duplicate_keys(df, ["key"], F.min("id").alias("first"))
    assert_same_rows(
        duplicates_df,
        [(key, key + offset, 2, key) for key in range(10) for offset in (0, 2990)],
    )
    assert {"_part", "key", "id"} in shuffled


def test_merge_skips_existing_invoices_without_reshuffling_rows(
    spark, awkward_dir, shuffled
):
    name = "merge_export_into_model"
    assert_matches_sql(get_named_queries()[name](spark, awkward_dir), awkward_dir, name)
    assert sum({"description", "country"} <= columns for columns in shuffled) == 1


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_stream_deduplicates_across_batches_without_shuffling_parsed_rows(
    spark, location, shuffled, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda first_col, *_: F.length(first_col).cast("long")
        )
    snapshot = Snapshot.latest(spark, location)
    existing_row = shop.row(invoice_no="1", country="")
    intake.ingest_batch(
        shop.export(spark, [existing_row, shop.row(invoice_no="2")]), snapshot
    )
    next_batch = [
        shop.row(invoice_no="1", country=None),
        shop.row(invoice_no="3"),
        existing_row,
        shop.row(invoice_no="2 "),
    ]
    ingested_df = intake.ingest_batch(shop.export(spark, next_batch), snapshot)
    assert_same_rows(
        ingested_df.select("src_seq", "copies", "is_new"),
        [(10, 2, False), (20, 1, True), (40, 1, True)],
    )
    assert not any("line_revenue" in columns for columns in shuffled)


@pytest.mark.parametrize("wide_range", [8, 5000])
def test_recommendations_sum_all_rules_without_shuffling_partial_scores(
    spark, shuffled, monkeypatch, wide_range
):
    monkeypatch.setattr(recommend, "WIDE_RANGE", wide_range, raising=False)
    rng = random.Random(7)
    codes = [f"P{i}" for i in range(20)]
    baskets = [rng.sample(codes, rng.choice([1, 3, 7])) for _ in range(40)]
    buyer_counts = Counter(code for basket in baskets for code in basket)
    pair_counts = Counter(
        (antecedent, consequent)
        for basket in baskets
        for antecedent in basket
        for consequent in basket
    )
    rule_weights = Counter(
        {
            pair: round(1e7 * count / (buyer_counts[pair[0]] + 10))
            for pair, count in pair_counts.items()
            if count >= 3
        }
    )
    expected = []
    for customer, purchased in enumerate(baskets):
        ranked = sorted(
            (
                -sum(rule_weights[antecedent, code] for antecedent in purchased),
                -buyer_counts[code],
                code,
            )
            for code in buyer_counts.keys() - purchased
        )
        expected += [
            (customer, rank, code, 0) for rank, (*_, code) in enumerate(ranked[:3], 1)
        ]
    model = shop.build_model(
        spark, [(str(i), i, "2023-01-01", basket) for i, basket in enumerate(baskets)]
    )
    assert_same_rows(
        materialize(recommend.recommend_products(model, count=3)), expected
    )
    assert not any({"customer_id", "place", "sum"} <= columns for columns in shuffled)
