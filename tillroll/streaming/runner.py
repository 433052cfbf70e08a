"""Run Structured Streaming queries with exactly-once batch processing."""

import json
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ordering import with_range_bucket
from tillroll.session import estimate_size_bytes
from tillroll.sources import files, scratch
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.tables import BATCH_BYTES

# Writes one micro-batch's changes to a snapshot without publishing it.
BatchStep = Callable[[DataFrame, Snapshot], None]


class ForeignProgressError(ValueError):
    """The streaming checkpoint does not match the tables published at the same location."""


def run_stream(
    stream_df: DataFrame,
    location: str,
    batch_step: BatchStep,
    interval: str | None = None,
) -> Snapshot:
    """Apply ``batch_step`` to all data that has arrived since the last run and return the published snapshot.

    If ``interval`` is set (e.g. ``"5 minutes"``), the query keeps running on that trigger interval instead. Each batch
    ID is published with its tables, so batches that Spark replays after a restart are skipped. Batch IDs are only valid
    for the checkpoint that assigned them, so any other checkpoint raises ``ForeignProgressError``.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{location}/_progress"
    snapshot = Snapshot.latest(spark, location)
    committed_batch_ids = [
        int(name)
        for name in files.list_dir(spark, f"{checkpoint_dir}/commits")
        if name.isdigit()
    ]
    is_checkpoint_ahead = max(committed_batch_ids, default=-1) > snapshot.notes.get(
        "batch_no", -1
    )
    if is_checkpoint_ahead or snapshot.notes.get("query_id") not in (
        None,
        _query_id(spark, checkpoint_dir),
    ):
        raise ForeignProgressError(
            f"{checkpoint_dir} isn't the record of the stream that published the tables beside it."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= snapshot.notes.get("batch_no", -1):
            return
        with scratch.scope():
            batch_step(batch_df, snapshot)
        snapshot.notes.update(
            batch_no=batch_id, query_id=_query_id(spark, checkpoint_dir)
        )
        snapshot.publish()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    return snapshot


def _query_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    if "metadata" not in files.list_dir(spark, checkpoint_dir):
        return None
    return json.loads(files.read_text(spark, f"{checkpoint_dir}/metadata"))["id"]


def replay_in_order(
    df: DataFrame,
    order_col: str,
    location: str,
    part_bytes: int = BATCH_BYTES,
    min_partitions: int = 3,
) -> Iterator[DataFrame]:
    """Replay a table with unordered files as an ordered stream, to backfill a job that depends on arrival order.

    The table is staged once under ``location``, range-partitioned by ``order_col`` into partitions of about
    ``part_bytes``. The same streaming DataFrame is then yielded each time the next partition is moved into its input
    directory. Progress is tracked by which partitions have been moved, so an interrupted replay resumes where it stopped.
    """
    spark = df.sparkSession
    replay_snapshot = Snapshot.latest(spark, f"{location}/_replay")
    if "parts" not in replay_snapshot:
        num_partitions = max(
            math.ceil(estimate_size_bytes(df) / part_bytes), min_partitions
        )
        replay_snapshot.define(
            "parts", [replay_snapshot.fresh_folder("parts")], df.schema
        )
        with_range_bucket(df, order_col, num_partitions, "part").write.partitionBy(
            "part"
        ).parquet(*replay_snapshot.paths("parts"))
        replay_snapshot.publish()
    (staging_dir,), input_dir = (
        replay_snapshot.paths("parts"),
        f"{replay_snapshot.location}/inbox",
    )
    pending_partitions = [
        name for name in files.list_dir(spark, staging_dir) if name.startswith("part=")
    ]
    if not pending_partitions and not files.list_dir(spark, input_dir):
        df.limit(0).write.parquet(f"{input_dir}/empty")

    stream_df = spark.readStream.schema(df.schema).parquet(f"{input_dir}/*")
    if files.list_dir(spark, input_dir):
        yield stream_df
    for partition_id in sorted(
        int(name.removeprefix("part=")) for name in pending_partitions
    ):
        files.move(
            spark, f"{staging_dir}/part={partition_id}", f"{input_dir}/{partition_id}"
        )
        yield stream_df
