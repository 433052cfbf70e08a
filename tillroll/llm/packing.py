"""Pack tokenized documents into as few training sequences as possible, without splitting any that fits into one.

Document chunks are hash-partitioned into bounded-size *shards*. Several *islands*, each one task's worth of work,
evolve packings of the same shard with the genetic algorithm in ``bins``. Between epochs, a shuffle migrates each
island's best packing to the next island in the ring. A shard's unused capacity ends up in a few underfilled sequences.
These are pooled across shards and repacked in progressively fewer shards, so sharding costs almost no efficiency.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bins import Island
from tillroll.llm.subwords import Subwords
from tillroll.llm.texts import lengths_to_offsets, map_groups
from tillroll.operators.combine import union_by_name
from tillroll.sources.scratch import materialize_with_metrics

_POPULATION_SCHEMA = "shard long, island int, items array<long>, sizes array<long>, packings array<array<int>>"
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_loose boolean"
)

# Repack enough of a shard's least-filled sequences to cover this fraction of its chunks, but never more than half.
_UNDERFILL_THRESHOLD = 1 / 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. A larger search budget saves a few more sequences; all give a valid packing."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 30
    seed: int = 0


def chunk_documents(
    docs: DataFrame, tokenizer: Subwords, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and return chunks: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only documents longer than ``capacity`` tokens are split. The first chunk holds the remainder and the rest are full.
    An empty or null text gives one chunk with just ``end_id``. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    encoded = docs.select(
        "doc_id", tokenizer.ids(docs.sparkSession, end_id).alias("ids")
    )
    last_index = (F.length("ids") / 4).cast("long") - 1
    chunks = encoded.select(
        "*",
        F.explode(F.sequence(F.lit(0), (last_index / capacity).cast("int"))).alias(
            "piece"
        ),
    )
    end = last_index % capacity + 1 + F.col("piece").cast("long") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.substring(
        "ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    return chunks.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, overwriting columns of those names.

    The rows of a sequence are contiguous and their total ``length`` is at most ``capacity``. Duplicate rows are placed
    separately. A row whose length is null, below 1 or above the capacity gets null in both columns.
    """
    needs_packing = F.col("length").between(1, capacity - 1)
    indexed = chunks.select(
        F.monotonically_increasing_id().alias("item"),
        F.col("length").cast("long"),
        F.struct("*").alias("piece"),
    )
    indexed, metrics = materialize_with_metrics(
        indexed, loose=F.count_if(needs_packing)
    )
    full_chunks = indexed.filter(F.col("length") == capacity)
    finalized = [
        full_chunks.select(
            "item",
            F.col("item").alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    ]

    pending, num_pending_sequences = indexed.filter(needs_packing), math.inf
    is_sequence_start = F.col("offset") == 0
    needs_repacking = F.col("is_loose")
    for level in count():
        num_shards = max(math.ceil(metrics["loose"] / evolution.shard_pieces), 1)
        packed, metrics = materialize_with_metrics(
            _pack_shards(pending, num_shards, level, capacity, evolution),
            sequences=F.count_if(is_sequence_start),
            loose=F.count_if(needs_repacking),
            loose_sequences=F.count_if(is_sequence_start & needs_repacking),
        )
        if metrics["sequences"] > num_pending_sequences:
            break
        finalized.append(packed.filter(~needs_repacking))
        pending, num_pending_sequences = (
            packed.filter(needs_repacking),
            metrics["loose_sequences"],
        )
        if num_shards == 1:
            break

    placements = union_by_name(
        df.select("item", "sequence_id", "offset") for df in [*finalized, pending]
    )
    placed_chunk = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(placements, "item", "left")
        .select(placed_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training sequences: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
    )
    return sequences.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _pack_shards(
    items: DataFrame,
    num_shards: int,
    level: int,
    capacity: int,
    evolution: EvolutionConfig,
) -> DataFrame:
    shard = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(num_shards)).alias("shard")
    sharded = items.groupBy(shard).agg(
        F.sort_array(F.collect_list(F.struct("length", "item"))).alias("pieces")
    )
    populations = sharded.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("pieces.item").alias("items"),
        F.col("pieces.length").alias("sizes"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(evolution.epochs):
        run_epoch = partial(
            _run_epoch, epoch=epoch, capacity=capacity, evolution=evolution
        )
        populations = map_groups(
            populations, ["shard", "island"], _POPULATION_SCHEMA, run_epoch
        )
    return map_groups(
        populations,
        ["shard"],
        _PLACEMENT_SCHEMA,
        partial(_place_best_packing, capacity=capacity),
    )


def _collect_population(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a shard's items, their sizes and all packings in ``rows``, sorted to be independent of shuffle order."""
    items, sizes = (
        rows[name].drop_null()[0].values.to_numpy() for name in ("items", "sizes")
    )
    packings = [
        packing.values.to_numpy()
        for row_packings in rows["packings"]
        for packing in row_packings
    ]
    return items, sizes, sorted(packings, key=np.ndarray.tobytes)


def _run_epoch(
    rows: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    """Evolve an island's population, including its migrant, and emit a copy of the best packing for the next island."""
    shard_id = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    items, sizes, population = _collect_population(rows)
    island = Island(
        sizes,
        capacity,
        np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
    )
    population = population or island.founders(evolution.population)
    population = island.evolve(population, evolution.population, evolution.generations)
    return pa.table(
        {
            "shard": [shard_id, shard_id],
            "island": pa.array(
                [island_id, (island_id + 1) % evolution.islands], pa.int32()
            ),
            "items": [items, None],
            "sizes": [sizes, None],
            "packings": [population, population[:1]],
        }
    )


def _place_best_packing(rows: pa.Table, capacity: int) -> pa.Table:
    """Return the placements for a shard's fittest packing. Each sequence takes the item ID of its first chunk."""
    items, sizes, population = _collect_population(rows)
    island = Island(sizes, capacity, np.random.default_rng(0))
    packing = max(population, key=island.fitness)
    sequence_lengths = island.fills(packing)
    order = np.lexsort((-sizes, packing, sequence_lengths[packing]))
    items = items[order]
    sizes = sizes[order]
    packing = packing[order]

    first_indices = np.flatnonzero(np.diff(packing, prepend=-1))
    counts = np.diff(first_indices, append=len(items))
    starts = lengths_to_offsets(sizes)[:-1]
    needs_repacking = (first_indices < _UNDERFILL_THRESHOLD * len(items)) & (
        2 * (first_indices + counts) <= len(items)
    )
    needs_repacking &= sequence_lengths[packing[first_indices]] < capacity
    return pa.table(
        {
            "item": items,
            "length": sizes,
            "sequence_id": np.repeat(items[first_indices], counts),
            "offset": starts - np.repeat(starts[first_indices], counts),
            "is_loose": np.repeat(needs_repacking, counts),
        }
    )
