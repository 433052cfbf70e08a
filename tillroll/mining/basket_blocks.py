"""Iterative aggregation over products that share a basket, without reshuffling the baskets.

Baskets are hash-partitioned into *blocks* and stock codes into the same number of *shards*. Both are indexed once as
position arrays and cached. In each iteration, shards scatter product values to the blocks, each block sums them over
its baskets, and the shards gather the partial sums. Only one value per product and block is shuffled in each direction.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import zero_if_null
from tillroll.sources.scratch import materialize
from tillroll.sources.shipping import ship_package

# Approximate maximum number of basket items per block, which bounds task memory.
BLOCK_ITEMS = 4_000_000
# Blocks are made smaller to provide one per core, but not below this size.
_MIN_BLOCK_ITEMS = 1_000_000

_MESSAGE_SCHEMA = "block int, shard int, numbers binary"


@contextmanager
def neighbour_sums(baskets: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Index materialized baskets (one complete basket per row) and yield a function that computes neighbour sums.

    The function takes ``stock_code`` and ``value`` rows. For each stock code in the baskets it returns ``around``: the
    values of the other members, summed over its baskets. Codes missing from the input count as 0. The indexes stay
    cached on the executors until the context exits.
    """
    spark = baskets.sparkSession
    ship_package(spark)
    (num_items,) = baskets.agg(zero_if_null(F.sum(F.size("members")))).first()
    num_partitions = max(
        math.ceil(num_items / BLOCK_ITEMS),
        min(num_items // _MIN_BLOCK_ITEMS, spark.sparkContext.defaultParallelism),
        1,
    )

    def partition_by(key: str, df: DataFrame) -> DataFrame:
        return df.repartitionById(num_partitions, key)

    def cogroup_apply(
        key: str, df: DataFrame, index: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            partition_by(key, df)
            .groupBy(key)
            .cogroup(index.toDF(*index.columns).groupBy(key))
            .applyInArrow(func, schema)
        )

    partitioned = partition_by(
        "block",
        baskets.select(
            F.pmod(F.hash("invoice_no"), F.lit(num_partitions)).alias("block"),
            "members",
        ),
    )
    block_index = materialize(
        partitioned.groupBy("block").applyInArrow(
            lambda block: _build_block_index(block, num_partitions),
            "block int, sizes binary, slots binary, codes array<array<string>>",
        )
    )
    routes = block_index.select(
        "block", F.posexplode("codes").alias("shard", "codes")
    ).filter(F.size("codes") > 0)
    routes_by_shard = partition_by("shard", routes).groupBy("shard")
    shards = routes_by_shard.applyInArrow(
        _build_shard_index,
        "shard int, codes array<string>, blocks binary, slots array<binary>",
    )
    blocks, shards = (
        partition_by("block", block_index.drop("codes")).persist(),
        partition_by("shard", materialize(shards)).persist(),
    )

    def sum_neighbours(vector: DataFrame) -> DataFrame:
        shard = (F.crc32("stock_code") % num_partitions).cast("int").alias("shard")
        messages = cogroup_apply(
            "shard",
            vector.select(shard, "stock_code", "value"),
            shards,
            _scatter_values,
            _MESSAGE_SCHEMA,
        )
        partial_sums = cogroup_apply(
            "block", messages, blocks, _sum_baskets, _MESSAGE_SCHEMA
        )
        return cogroup_apply(
            "shard",
            partial_sums,
            shards,
            _gather_sums,
            "stock_code string, around double",
        )

    try:
        yield sum_neighbours
    finally:
        blocks.unpersist()
        shards.unpersist()


def _build_block_index(baskets: pa.Table, num_shards: int) -> pa.Table:
    """Return one row: the block's distinct ``codes`` by shard, each item's index into them, and basket ``sizes``."""
    members = baskets["members"].combine_chunks()
    items = members.flatten().dictionary_encode()
    code_bytes = items.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    shard_ids = np.fromiter(map(zlib.crc32, code_bytes), np.int64) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    offsets = np.searchsorted(shard_ids[order], np.arange(num_shards + 1)).astype(
        np.int32
    )
    return pa.table(
        {
            "block": baskets["block"][:1],
            "sizes": _pack_arrays([members.value_lengths().to_numpy()], np.int32),
            "slots": _pack_arrays(
                [np.argsort(order)[items.indices.to_numpy()]], np.int32
            ),
            "codes": _to_single_list_array(
                pa.ListArray.from_arrays(offsets, items.dictionary.take(order))
            ),
        }
    )


def _build_shard_index(routes: pa.Table) -> pa.Table:
    """Return one row: the shard's distinct ``codes``, the ``blocks`` that use them, and each block's code indices."""
    codes_by_block = routes["codes"].combine_chunks()
    codes = codes_by_block.flatten().dictionary_encode()
    slots = np.split(
        codes.indices.to_numpy(),
        np.cumsum(codes_by_block.value_lengths().to_numpy())[:-1],
    )
    return pa.table(
        {
            "shard": routes["shard"][:1],
            "codes": _to_single_list_array(codes.dictionary),
            "blocks": _pack_arrays([routes["block"].to_numpy()], np.int32),
            "slots": _to_single_list_array(_pack_arrays(slots, np.int32)),
        }
    )


def _scatter_values(vector: pa.Table, shard: pa.Table) -> pa.Table:
    row_indices = pc.index_in(
        pc.list_flatten(shard["codes"]), vector["stock_code"].combine_chunks()
    )
    values = np.append(vector["value"].to_numpy(), 0.0)[
        row_indices.fill_null(len(vector)).to_numpy()
    ]
    block_ids = _unpack_and_concat(shard["blocks"], np.int32)
    payloads = _pack_arrays(
        (
            values[slots]
            for slots in _unpack_arrays(pc.list_flatten(shard["slots"]), np.int32)
        ),
        np.float64,
    )
    return pa.table(
        {
            "block": block_ids,
            "shard": np.repeat(shard["shard"].to_numpy(), len(block_ids)),
            "numbers": payloads,
        }
    )


def _sum_baskets(messages: pa.Table, block: pa.Table) -> pa.Table:
    messages = messages.sort_by("shard")
    sizes = _unpack_and_concat(block["sizes"], np.int32)
    slots = _unpack_and_concat(block["slots"], np.int32)
    values = _unpack_and_concat(messages["numbers"], np.float64)[slots]
    basket_ids = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.bincount(slots, np.bincount(basket_ids, values)[basket_ids] - values)
    ends = np.cumsum(
        [len(payload) for payload in _unpack_arrays(messages["numbers"], np.float64)],
        dtype=np.int64,
    )
    return messages.drop_columns("numbers").append_column(
        "numbers", _pack_arrays(np.split(sums, ends)[:-1], np.float64)
    )


def _gather_sums(messages: pa.Table, shard: pa.Table) -> pa.Table:
    ordered = messages.take(
        pc.index_in(
            _unpack_and_concat(shard["blocks"], np.int32),
            messages["block"].combine_chunks(),
        )
    )
    sums = np.bincount(
        _unpack_and_concat(pc.list_flatten(shard["slots"]), np.int32),
        _unpack_and_concat(ordered["numbers"], np.float64),
    )
    return pa.table(
        {
            "stock_code": pc.list_flatten(shard["codes"]),
            "around": sums.astype(np.float64),
        }
    )


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _pack_arrays(arrays: Iterable[np.ndarray], dtype: type) -> pa.Array:
    return pa.array(
        [array.astype(dtype, copy=False).tobytes() for array in arrays], pa.binary()
    )


def _unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in packed]


def _unpack_and_concat(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *_unpack_arrays(packed, dtype)])
