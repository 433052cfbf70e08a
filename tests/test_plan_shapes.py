"""Test the physical plan properties that the jobs need in order to scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import shop
from tests.compare import assert_same_rows
from tillroll.catalog import get_named_queries
from tillroll.operators.combine import broadcast_if_small, join_summary, look_up_flag
from tillroll.operators.ordering import with_preceding_aggregates
from tillroll.operators.pieces import chunk_groups
from tillroll.plans.reports import REPORTS
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.tables import read_model
from tillroll.streaming import intake

# Make a few megabytes behave like a table too large to broadcast in an untuned session.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or original_write(self, path),
    )
    return written_dfs


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame in which one hot key holds a third of the rows."""
    configure(LARGE_DATA_CONF)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(0, 90_000, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def largest_task_share(df, *columns: str) -> float:
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), *map(F.max, columns))
        .collect()
    )
    return max(stats.rows for stats in partition_stats) / sum(
        stats.rows for stats in partition_stats
    )


@pytest.mark.parametrize(
    "name", [*REPORTS, "clean_export_lines", "read_export_csv", "product_pair_affinity"]
)
def test_plan_has_no_python_udf_or_cross_join(spark, small_dir, plan_of, name):
    plan = plan_of(get_named_queries()[name](spark, small_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of, written):
    get_named_queries()["orders_above_customer_average"](spark, small_dir)
    (plan,) = map(plan_of, written)
    assert (
        "EqualTo(is_cancelled,0)" in plan
        and "struct<invoice_no:string,line_revenue:decimal(18,2)>" in plan
    )
    assert "GreaterThanOrEqual(invoice_date," in plan_of(
        get_named_queries()["filter_date_range"](spark, small_dir)
    )


def test_load_writes_lines_twice_and_dry_run_skips_sort(
    spark, small_dir, plan_of, written
):
    get_named_queries()["load_model"](spark, small_dir)
    assert sum("line_revenue" in df.columns for df in written) == 2
    written.clear()
    plan = plan_of(get_named_queries()["load_audit"](spark, small_dir))
    assert len(written) == 1 and not re.search(
        r"src_seq#\w+ ASC", plan + plan_of(written[0])
    )


@pytest.mark.parametrize("name", ["orders_above_customer_average", "correlated_having"])
def test_invoices_are_joined_to_line_totals_once(
    spark, small_dir, configure, plan_of, written, name
):
    configure(LARGE_DATA_CONF)
    result_df = get_named_queries()[name](spark, small_dir)
    (order_values_df,) = written
    assert not any(
        "invoice" in path.rpartition("/")[2] for path in result_df.inputFiles()
    )
    assert plan_of(order_values_df).partition("Initial Plan")[0].count("Join") == 1


def test_cleaning_shuffles_once_and_csv_read_shuffles_only_to_fill_idle_cores(
    spark, small_dir, plan_of, configure
):
    def count_shuffles(name: str) -> int:
        return len(
            re.findall(
                r"\) ShuffleQueryStage",
                plan_of(get_named_queries()[name](spark, small_dir)),
            )
        )

    assert (
        count_shuffles("clean_export_lines") == count_shuffles("read_export_csv") == 1
    )
    configure({"spark.sql.files.maxPartitionBytes": "32"})
    assert count_shuffles("read_export_csv") == 0


def test_top_products_apply_rank_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"rank\(.*, 2, Partial",
        plan_of(get_named_queries()["top_products_by_country"](spark, small_dir)),
    )


@pytest.mark.parametrize(("max_rows", "broadcasts"), [(5, True), (4, False)])
def test_broadcast_if_small_respects_row_limit(spark, plan_of, max_rows, broadcasts):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(5), max_rows), "id", "left_anti"
    )
    assert ("Broadcast" in plan_of(joined_df)) == broadcasts and joined_df.count() == 95


def test_join_summary_splits_hot_key(lopsided):
    summary_df = lopsided.groupBy("key").count()
    assert largest_task_share(lopsided.join(summary_df, "key"), "value", "count") > 0.3
    assert (
        largest_task_share(join_summary(lopsided, summary_df, "key"), "value", "count")
        < 0.1
    )


@pytest.mark.parametrize(("max_exceptions", "joins"), [(3, False), (2, True)])
def test_flag_lookup_skips_join_when_exceptions_are_few(
    spark, awkward_dir, configure, plan_of, max_exceptions, joins
):
    configure(LARGE_DATA_CONF)
    model = read_model(spark, awkward_dir)
    flags_df = model.products.select("stock_code", "is_product")
    flagged_df = look_up_flag(model.invoice_lines, flags_df, 1, max_exceptions)
    assert ("Join" in plan_of(flagged_df)) == joins
    assert_same_rows(
        flagged_df,
        model.invoice_lines.join(flags_df, "stock_code", "left").select(
            flagged_df.columns
        ),
    )


def test_live_model_joins_split_hot_customer_and_product_keys(
    spark, lopsided, location
):
    columns = {name: F.lit(value) for name, value in shop.VALID_ROW.items()}
    columns |= {
        "invoice_no": F.col("value"),
        "customer_id": F.col("key"),
        "stock_code": F.col("key"),
    }
    string_columns = {name: column.cast("string") for name, column in columns.items()}
    export_df = lopsided.withColumns(string_columns).select(
        F.col("value").alias("src_seq"), *string_columns
    )
    snapshot = Snapshot.latest(spark, location)
    for batch_no in range(2):
        intake.upsert_model(
            export_df.where(F.pmod("src_seq", F.lit(2)) == batch_no), snapshot
        )
        snapshot.publish()
    model = intake.read_live_model(snapshot)
    assert (
        largest_task_share(
            model.invoices.join(model.customers, "customer_id"), "invoice_no", "country"
        )
        < 0.1
    )
    assert (
        largest_task_share(
            model.invoice_lines.join(model.products, "stock_code"),
            "invoice_no",
            "is_product",
        )
        < 0.1
    )


def test_running_totals_split_hot_key(lopsided):
    running_counts_df = with_preceding_aggregates(
        lopsided, ["key"], ["value"], sums={"before": F.lit(1)}
    )
    assert largest_task_share(running_counts_df, "before") < 0.1


def test_chunk_groups_limits_array_size_for_hot_key(lopsided):
    max_size, total_size = (
        chunk_groups(lopsided, "key", "value")
        .agg(F.max(F.size("members")), F.sum(F.size("members")))
        .first()
    )
    assert max_size < 400 and total_size == 90_000
