"""Test that the cost of a small micro-batch stays roughly constant as a stream's stored state grows."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.model import Model
from tillroll.operators.flatten import flatten_export
from tillroll.schema import MODEL_SCHEMAS
from tillroll.sources.snapshots import Snapshot
from tillroll.streaming import activity, alerts, intake, keyed

# Vectored reads would bypass the file system's bytes-read counter, and a large buffer would inflate every page read.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}


def build_synthetic_model(spark, start: int, end: int) -> Model:
    """Build a model of synthetic invoices one hour apart, each with a unique customer and product."""
    id_hash = F.xxhash64("id")
    unique_key = F.format_string("%07d-%x", "id", F.xxhash64("id"))
    df = spark.range(start, end, numPartitions=2).select(
        *(
            unique_key.alias(name)
            for name in ("invoice_no", "stock_code", "description")
        ),
        *(F.col("id").alias(name) for name in ("customer_id", "invoice_line_id")),
        *(
            (1 + F.pmod(id_hash, F.lit(10**6))).alias(name)
            for name in ("unit_price", "unit_price_avg", "line_revenue")
        ),
        *(F.lit(1).alias(name) for name in ("quantity", "is_product")),
        F.expr("timestamp_ntz '2020-01-01' + make_dt_interval(0, int(id))").alias(
            "invoice_date"
        ),
        F.lit(0).alias("is_cancelled"),
        F.hex(id_hash).alias("country"),
    )
    return Model(**{name: df.to(schema) for name, schema in MODEL_SCHEMAS.items()})


def get_bytes_read(spark) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@pytest.mark.parametrize(
    ("step", "streamed", "needs_model"),
    [
        (intake.upsert_model, flatten_export, False),
        (alerts.watch_large_orders, flatten_export, True),
        (alerts.monitor_quality, lambda model: model.invoice_lines, True),
        (activity.track_lapses, lambda model: model.invoices, False),
    ],
)
def test_batch_bytes_read_less_than_doubles_with_20x_history(
    spark, configure, tmp_path, step, streamed, needs_model
):
    configure({**READ_METRICS_CONF, "spark.sql.shuffle.partitions": "2"})
    bytes_read = []
    for size in (5_000, 100_000):
        snapshot = Snapshot.latest(spark, str(tmp_path / str(size)))
        process_batch = partial(
            step,
            snapshot=snapshot,
            **(
                {"stored": build_synthetic_model(spark, 0, size // 2)}
                if needs_model
                else {}
            ),
        )
        process_batch(streamed(build_synthetic_model(spark, 0, size)))
        snapshot.publish()
        bytes_before = get_bytes_read(spark)
        process_batch(
            streamed(build_synthetic_model(spark, 300, 304)).union(
                streamed(build_synthetic_model(spark, size, size + 4))
            )
        )
        bytes_read.append(get_bytes_read(spark) - bytes_before)
    assert 0 < bytes_read[1] < 2 * bytes_read[0]


def test_prefilter_uses_range_predicates_for_many_keys(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 10)
    keys_df = spark.range(500, 700, 2)
    candidates_df = keyed.prefilter_by_keys(spark.range(2000), keys_df, "id")
    assert_same_rows(candidates_df.join(keys_df, "id"), keys_df)
    assert candidates_df.count() < 200
