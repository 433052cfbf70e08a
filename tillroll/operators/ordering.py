"""Skew-resistant row numbers, running totals, n-tiles and as-of lookups.

A window function sends all rows of a key to one task, or the whole table if it has no partition keys. These operators
instead range-partition the rows into sorted *blocks* of roughly equal size, so a hot key spans many blocks.
Each block is processed independently, and state from earlier blocks is carried over through a summary with at most two
rows per block. There is only one block per task, so the summary is small enough to broadcast.

Keys must be non-null, and the key and order columns together must uniquely identify each distinct row.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.functions.generators import with_pushdown_barrier
from tillroll.functions.hashing import hash_uniform
from tillroll.functions.numbers import zero_if_null
from tillroll.functions.windows import rows_before
from tillroll.operators.combine import union_by_name
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import materialize, materialize_with_metrics

# Approximate maximum block size, applied when the row count is known.
ROWS_PER_BLOCK = 500_000

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_INDEX_MASK = 2**33 - 1

# Approximate sample size per bucket, and cap on the total sample size, for ``with_weighted_range_bucket``.
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 2_000_000


def _sort_into_blocks(
    rows: DataFrame, order_by: Sequence[Column | str], row_count: int = 0
) -> DataFrame:
    """Range-partition and sort, adding ``_block`` and ``_index``. Materialized because sampled bounds vary between runs."""
    if row_count > ROWS_PER_BLOCK:
        block_count = max(
            math.ceil(row_count / ROWS_PER_BLOCK),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned = rows.repartitionByRange(block_count, *order_by)
    else:
        partitioned = rows.repartitionByRange(*order_by)
    ordered = partitioned.sortWithinPartitions(*order_by)
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return materialize(
        ordered.withColumns({"_block": F.spark_partition_id(), "_index": index})
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add a consecutive global row number in the given order, starting at ``first``."""
    blocks = _sort_into_blocks(rows, order_by)
    offset = zero_if_null(F.sum("count").over(rows_before([], "_block")))
    offsets = blocks.groupBy("_block").count().select("_block", offset.alias("_offset"))
    row_number = F.col("_offset") + F.col("_index") + first
    return blocks.join(F.broadcast(offsets), "_block").select(
        row_number.alias(name), *rows.columns
    )


def with_range_bucket(
    rows: DataFrame, key: str, num_buckets: int, name: str
) -> DataFrame:
    """Split a numeric key into ranges with roughly equal row counts, and add each row's zero-based bucket number.

    The bounds are computed eagerly in one scan of the key, so bucket assignments are stable across re-evaluations.
    """
    value = F.col(key).cast("double")
    bounds = rows.agg(
        F.percentile_approx(
            value, [i / num_buckets for i in range(num_buckets)], 50 * num_buckets
        )
    )
    return _bucketize(rows, value, bounds, name)


def with_weighted_range_bucket(
    rows: DataFrame, key: str, weight: Column, total: int, num_buckets: int, name: str
) -> DataFrame:
    """Like ``with_range_bucket``, but balance the buckets by ``weight``, which must sum to ``total``.

    The bounds come from a size-capped sample in which each key is drawn in proportion to its row's weight.
    """
    sample_rate = min(num_buckets * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / max(total, 1)
    sample_count = (weight * sample_rate + hash_uniform(0, "bound", F.col(key))).cast(
        "int"
    )
    sampled = rows.select(F.explode(F.array_repeat(key, sample_count)).alias("key"))
    sorted_keys = sampled.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    bucket_ids = F.sequence(F.lit(0), F.lit(num_buckets - 1))
    bounds = sorted_keys.select(
        F.transform(
            bucket_ids,
            lambda i: F.get("keys", (i / num_buckets * F.size("keys")).cast("int")),
        )
    )
    return _bucketize(rows, F.col(key), bounds, name)


def _bucketize(rows: DataFrame, key: Column, bounds: DataFrame, name: str) -> DataFrame:
    """Assign buckets by binary search of the single sorted array in ``bounds``. Keys below all bounds go to bucket 0."""
    (bounds_json,), bucket = bounds.toDF("bounds").select(
        F.to_json("bounds")
    ).first(), F.col(name)
    bounds_array = F.from_json(F.lit(bounds_json or "[]"), bounds.schema[0].dataType)
    num_bounds = len(json.loads(bounds_json or "[]"))
    bucketed = rows.withColumn(name, F.lit(0))
    for step in (
        2**power for power in reversed(range(max(num_bounds - 1, 0).bit_length()))
    ):
        bucketed = bucketed.withColumn(
            name,
            bucket
            + F.when(key >= F.get(bounds_array, bucket + step), step).otherwise(0),
        )
    # Block predicate pushdown: a filter on the bucket would double in expression size with each search step.
    return bucketed.select(*rows.columns, with_pushdown_barrier(**{name: bucket}))


def with_row_number_by_key(
    stored: DataFrame, key: str, name: str, first: int = 1
) -> DataFrame:
    """Like ``with_row_number``, for a materialized table ordered by a unique numeric key. Avoids rewriting the table.

    Two scans of the key column compute the block bounds (one block per input file) and the block sizes. Row numbers
    are then assigned lazily, as the rows are sorted for the downstream consumer.
    """
    block_count = max(len(stored.inputFiles()), 1)
    blocks = with_range_bucket(stored, key, block_count, "_block")
    block_id = F.col("_block")
    block_sizes = dict(blocks.groupBy("_block").count().collect())
    offsets = list(
        accumulate((block_sizes.get(i, 0) for i in range(block_count)), initial=first)
    )
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    ordered = blocks.repartitionById(block_count, "_block").sortWithinPartitions(key)
    return ordered.select(
        (F.lit(offsets)[block_id] + index).alias(name), *stored.columns
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add named running sums and maxima over the preceding rows of each key, excluding the current row.

    On a key's first row, sums are 0 and maxima are null. To emulate ``lag``, take the maximum of a struct that
    starts with the order columns. Pass ``row_count`` so that larger inputs produce more blocks
    rather than larger ones.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.max, value) for name, value in maxima.items()]
    blocks = _sort_into_blocks(rows, [*keys, *order_by], row_count)

    # Only the first key in a block can have rows in earlier blocks.
    boundary_rows = blocks
    if keys:
        boundary_keys = blocks.filter(F.col("_index") == 0).select(*keys)
        boundary_rows = blocks.join(F.broadcast(boundary_keys), list(keys), "left_semi")
    block_aggregates = boundary_rows.groupBy("_block", *keys).agg(
        *(agg_func(value).alias(name) for name, agg_func, value in measures)
    )
    carry_over_cols = [
        agg_func(name).over(rows_before(keys, "_block")).alias(name)
        for name, agg_func, _ in measures
    ]
    carry_over = block_aggregates.select(
        "_block", *keys, F.struct(*carry_over_cols).alias("_carried")
    )

    preceding_window = rows_before(["_block", *keys], "_index")
    running_sums = [
        (
            zero_if_null(F.sum(value).over(preceding_window))
            + zero_if_null(f"_carried.{name}")
        ).alias(name)
        for name, value in sums.items()
    ]
    running_maxima = [
        F.greatest(F.max(value).over(preceding_window), f"_carried.{name}").alias(name)
        for name, value in maxima.items()
    ]
    partitioned = blocks.repartitionById(len(blocks.inputFiles()), "_block")
    joined = partitioned.join(F.broadcast(carry_over), ["_block", *keys], "left")
    return joined.select(*rows.columns, *running_sums, *running_maxima)


def as_of(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    on: str,
    row_id: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Add to each row the sums and maxima over ``history`` records with the same key and a lower ``on`` value.

    With ``inclusive``, records with an equal ``on`` value are included. The inputs are unioned and sorted
    rather than joined, so the cost scales with the sum of their sizes, not the product.
    """
    history_aggregates = history.groupBy(*keys, on).agg(
        *(F.sum(name).alias(f"_{name}") for name in sums),
        *(F.max(name).alias(f"_{name}") for name in maxima),
    )
    combined = union_by_name(
        [
            rows.withColumn("_asks", F.lit(True)),
            history_aggregates.withColumn("_asks", F.lit(False)),
        ]
    )
    aggregated = with_preceding_aggregates(
        combined,
        keys,
        [on, F.asc("_asks") if inclusive else F.desc("_asks"), row_id],
        sums={name: F.col(f"_{name}") for name in sums},
        maxima={name: F.col(f"_{name}") for name in maxima},
    )
    return aggregated.filter("_asks").select(*rows.columns, *sums, *maxima)


def with_ntiles(
    rows: DataFrame, measures: Mapping[str, Column], row_id: str, num_tiles: int
) -> DataFrame:
    """Add a column per named measure that exactly matches ``ntile(num_tiles)`` ordered by the measure and ``row_id``.

    Collects the boundary row that starts each tile, then scores every row against those boundaries, avoiding a join.
    """
    values = {name: value.cast("decimal(38,6)") for name, value in measures.items()}
    rows, metrics = materialize_with_metrics(rows, count=F.count("*"))
    row_count = metrics["count"]
    tile_size, remainder = divmod(row_count, num_tiles)
    measure_by_boundary = {
        measure_index * row_count + tile * tile_size + min(tile, remainder): name
        for measure_index, name in enumerate(values)
        for tile in range(1, min(num_tiles, row_count))
    }
    unpivoted = rows.select(
        F.posexplode(F.array(*values.values())).alias("_measure", "_value"), row_id
    )

    scores = dict.fromkeys(values, F.lit(1).cast("long"))
    for position, _, boundary_value, boundary_id in _get_rows_at_positions(
        unpivoted, len(values) * row_count, list(measure_by_boundary)
    ):
        name = measure_by_boundary[position]
        passes_tiebreak = (values[name] == boundary_value) & (
            F.col(row_id) >= boundary_id
        )
        scores[name] = scores[name] + (
            (values[name] > boundary_value) | passes_tiebreak
        ).cast("long")
    return rows.withColumns(scores)


def _get_rows_at_positions(
    rows: DataFrame, row_count: int, positions: Sequence[int]
) -> list[Row]:
    """Collect the rows at a few zero-based positions when sorted by all columns, each prefixed with its position.

    Rows are bucketed by sampled bounds and counted, so only buckets containing a requested position need sorting.
    """
    if not positions:
        return []
    key = F.struct(*rows.columns)
    num_buckets = 8 * get_shuffle_partitions(rows.sparkSession)
    bounds = rows.filter(hash_uniform(0, "bound", key) * row_count < num_buckets).agg(
        F.sort_array(F.collect_list(key))
    )
    bucketed = _bucketize(rows, key, bounds, "_range")
    bucket_ids, bucket_sizes = zip(
        *sorted(bucketed.groupBy("_range").count().collect())
    )
    offsets = list(accumulate(bucket_sizes, initial=0))
    target_offsets = {
        bucket_ids[i]: offsets[i]
        for i in (bisect_right(offsets, position) - 1 for position in positions)
    }

    offset = F.map_from_arrays(
        F.lit(list(target_offsets)), F.lit(list(target_offsets.values()))
    )[F.col("_range")]
    position = (
        offset.cast("long")
        + F.row_number().over(Window.partitionBy("_range").orderBy(key))
        - 1
    )
    numbered = bucketed.filter(F.col("_range").isin(*target_offsets)).select(
        position.alias("_position"), *rows.columns
    )
    return numbered.filter(F.col("_position").isin(*positions)).collect()
