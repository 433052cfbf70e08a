"""Helpers for unioning, repartitioning, aggregating and joining DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import zero_if_null
from tillroll.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from tillroll.sources.scratch import materialize, materialize_with_metrics

# Target rows per task in ``aggregate_high_cardinality``. Inputs estimated at ``SMALL_BYTES`` or less use a plain groupBy.
ROWS_PER_PART = 250_000
SMALL_BYTES = 16 * 1024**2
_SAMPLES_PER_PARTITION = 200


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by input bytes and would otherwise concentrate the work in a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(*keys).agg(*aggregates)`` for mostly unique keys, with bounded memory per task.

    Map-side aggregation would load each input split into a hash table while barely reducing it. Instead, rows are first
    split into partitions of about ``ROWS_PER_PART`` rows: by the first key, which keeps its rows co-located for later
    steps, or by all keys where the first is a hot key. Only hot groups are aggregated before the shuffle. A separate
    sampling pass determines the partitioning; the result doesn't depend on the sample.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggregates)

    if rows.isStreaming or estimate_size_bytes(rows) <= SMALL_BYTES:
        return aggregate(rows)
    first_key_hash = F.xxhash64(keys[0])
    full_key_hash = F.xxhash64(*keys)
    sampled_hashes = rows.sample(_SAMPLES_PER_PARTITION / ROWS_PER_PART, seed=0).select(
        F.explode(F.array(first_key_hash, full_key_hash))
    )
    hash_counts = sampled_hashes.toDF("hash").groupBy("hash").count()
    hash_if_hot = F.when(F.col("count") > _SAMPLES_PER_PARTITION / 4, F.col("hash"))
    sample_size, hot_hashes = hash_counts.agg(
        zero_if_null(F.sum("count")) / 2, F.collect_list(hash_if_hot)
    ).first()
    if sample_size <= _SAMPLES_PER_PARTITION:
        return aggregate(rows)

    num_partitions = max(
        math.ceil(sample_size / _SAMPLES_PER_PARTITION),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    partition_id = F.pmod(
        F.when(first_key_hash.isin(hot_hashes), full_key_hash).otherwise(
            first_key_hash
        ),
        F.lit(num_partitions),
    ).cast("int")
    partitioned = (
        rows.filter(~full_key_hash.isin(hot_hashes))
        .withColumn("_part", partition_id)
        .repartitionById(num_partitions, "_part")
    )
    rare_groups = partitioned.groupBy("_part", *keys).agg(*aggregates).drop("_part")
    return (
        rare_groups.union(aggregate(rows.filter(full_key_hash.isin(hot_hashes))))
        if hot_hashes
        else rare_groups
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int, otherwise: str = "merge"
) -> DataFrame:
    """Materialize a narrow DataFrame for a join and mark it for broadcast if it has at most ``max_rows`` rows.

    Larger inputs get the shuffle join hint ``otherwise``, which is always used if the session disables broadcasts.
    """
    materialized, metrics = materialize_with_metrics(rows, count=F.count("*"))
    can_broadcast = (
        metrics["count"] <= max_rows and get_broadcast_threshold(rows.sparkSession) >= 0
    )
    return F.broadcast(materialized) if can_broadcast else materialized.hint(otherwise)


def prepare_for_skew_join(summary: DataFrame, *keys: str) -> DataFrame:
    """Repartition an aggregate so that a join on its keys can handle skew on the other side.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join come directly from
    a shuffle. An aggregate is already partitioned by its keys, so it would be joined in place and prevent this.
    Changing its partitioning forces the join to shuffle it, or to broadcast it if it turns out to be small.
    """
    return summary.repartition(F.xxhash64(*keys))


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on its grouping keys, allowing for key skew in ``rows``."""
    keys = [keys] if isinstance(keys, str) else keys
    return rows.join(prepare_for_skew_join(summary, *keys), keys, how)


def find_duplicate_keys(
    rows: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return rows whose keys occur more than once, with the count as ``repeats`` and any additional aggregates.

    Duplicate keys are usually rare. Materializing them first lets Spark broadcast them and avoid reshuffling the rows.
    """
    materialized = materialize(rows)
    groups = aggregate_high_cardinality(
        materialized, keys, F.count("*").alias("repeats"), *aggregates
    )
    return materialized.join(materialize(groups.filter(F.col("repeats") > 1)), keys)


def look_up_flag(
    rows: DataFrame, flags: DataFrame, usual: int, max_exceptions: int = 1000
) -> DataFrame:
    """Left-join ``rows`` to a lookup table of unique keys and a flag that equals ``usual`` for nearly all keys.

    If the lookup table can't be broadcast, a join would shuffle every row for just a few keys. Instead, the exceptions
    that occur in ``rows`` are collected using only the key column and inlined as ``isin`` conditions. Falls back to
    the join if there are more than ``max_exceptions``.
    """
    key_col, flag_col = flags.columns
    joined = rows.join(flags, key_col, "left").select(*rows.columns, flag_col)
    if fits_broadcast(flags):
        return joined
    referenced_flags = rows.select(key_col).distinct().join(flags, key_col, "left")
    exceptions = (
        referenced_flags.filter(~F.col(flag_col).eqNullSafe(usual))
        .limit(max_exceptions + 1)
        .collect()
    )
    if len(exceptions) > max_exceptions:
        return joined

    flag_expr = F.lit(usual)
    for value in {row[flag_col] for row in exceptions}:
        keys = [row[key_col] for row in exceptions if row[flag_col] == value]
        flag_expr = F.when(F.col(key_col).isin(keys), value).otherwise(flag_expr)
    return rows.withColumn(flag_col, flag_expr)
