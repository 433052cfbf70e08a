"""Test block-wise ordering against Spark's single-task window functions, with a hot key on half of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.functions.numbers import zero_if_null
from tillroll.operators.ordering import (
    as_of,
    with_ntiles,
    with_row_number,
    with_preceding_aggregates,
    with_range_bucket,
    with_row_number_by_key,
)
from tillroll.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("many_partitions")


def numbers(spark, num_rows: int):
    key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.pmod(F.hash("id"), 40))
    return spark.range(num_rows).select(
        "id", key.alias("key"), (F.hash("id", "id") % 20).alias("value")
    )


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_row_number_matches_window_function(spark, count):
    df = numbers(spark, count)
    order_by = [F.desc("value"), "id"]
    expected_df = df.select(F.row_number().over(Window.orderBy(*order_by)) + 99, "*")
    assert_same_rows(with_row_number(df, order_by, "position", first=100), expected_df)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sums_and_maxima_carry_across_blocks(spark, keys):
    df = numbers(spark, 1000)
    sparse_id = F.when(F.col("id") % 300 == 0, F.col("id"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_preceding_aggregates(
            df,
            keys,
            ["id"],
            sums={"total": F.col("value")},
            maxima={"previous": sparse_id},
        ),
        df.select(
            "*",
            zero_if_null(F.sum("value").over(preceding_window)),
            F.max(sparse_id).over(preceding_window),
        ),
    )


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_matches_full_history_scan(spark, inclusive):
    df = numbers(spark, 200)
    history_df = numbers(spark, 600).withColumns(
        {"total": F.col("id"), "top": F.col("id")}
    )
    history_rows, expected = history_df.collect(), []
    for row in df.collect():
        prior_ids = [
            entry.id
            for entry in history_rows
            if entry.key == row.key and entry.value < row.value + inclusive
        ]
        expected.append((*row, sum(prior_ids), max(prior_ids, default=None)))
    assert_same_rows(
        as_of(df, history_df, ["key"], "value", "id", ["total"], ["top"], inclusive),
        expected,
    )


@pytest.mark.parametrize("count", [0, 1, 4, 5, 6, 503])
def test_ntiles_match_window_function(spark, count):
    df = numbers(spark, count)
    measures = {"up": F.col("value"), "down": -F.col("key")}
    expected_df = df.select(
        "*",
        *(
            F.ntile(5).over(Window.orderBy(measure, "id"))
            for measure in measures.values()
        ),
    )
    assert_same_rows(with_ntiles(df, measures, "id", 5), expected_df)


@pytest.mark.parametrize(("count", "files"), [(0, 1), (2, 5), (1000, 1), (1000, 7)])
def test_row_number_by_key_handles_keys_beyond_double_precision(spark, count, files):
    key = F.col("value").cast("decimal(10,0)") * 10**18 + F.col("id")
    df = materialize(numbers(spark, count).select(key.alias("key")).repartition(files))
    expected_df = df.select(F.row_number().over(Window.orderBy("key")) + 99, "*")
    assert_same_rows(
        with_row_number_by_key(df, "key", "number", first=100), expected_df
    )


def test_range_buckets_are_balanced_and_use_literal_bounds(spark, capsys):
    bucketed_df = with_range_bucket(
        spark.range(7000).select((F.col("id") ** 3).alias("key")), "key", 7, "range"
    )
    assert [
        row["count"] for row in bucketed_df.groupBy("range").count().collect()
    ] == pytest.approx([1000] * 7, abs=50)
    bucketed_df.explain()
    assert "json" not in capsys.readouterr().out.lower()


def test_ntiles_with_large_cluster_config(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    df = numbers(spark, 40_000)
    expected_df = df.select("*", F.ntile(5).over(Window.orderBy("value", "id")))
    assert_same_rows(with_ntiles(df, {"tile": F.col("value")}, "id", 5), expected_df)
