"""Test that packing round-trips exactly through the tokenizer and keeps the sequence count near its lower bound."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm import corpus
from tillroll.llm import packing, queries
from tillroll.llm.bins import Island, inject_bins


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that no sequence has gaps or overlaps or exceeds ``capacity``, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_query_chunks_and_packs_every_document(spark, small_dir, subwords):
    tokenizer = Tokenizer.from_str(subwords.definition)
    expected = []
    for doc in corpus.read(small_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        chunk_ends = sorted(range(len(token_ids), 0, -2048))
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed_rows = queries.packed_sequences(spark, small_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == expected and any(
        row.piece for row in packed_rows
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )


def test_edge_case_documents_round_trip_through_sequences(spark, subwords):
    rows = [
        *enumerate(text for _, text in corpus.make_edge_case_rows()),
        (None, "no id"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    chunks_df = packing.chunk_documents(docs, subwords, capacity=500)
    packed_df = packing.pack(chunks_df, capacity=500)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_str(subwords.definition)
    assert {
        doc_id: (tokenizer.decode(tokens[:-1]), tokens[-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {doc_id: (text or "", 0) for doc_id, text in rows}


def test_packing_is_near_optimal_with_many_small_shards(spark):
    lengths = np.random.default_rng(0).integers(1, 60, 1500).tolist()
    config = packing.EvolutionConfig(
        shard_pieces=100, islands=2, epochs=2, generations=3
    )
    packed_rows = packing.pack(
        corpus.table(spark, {"length": pa.int64()}, zip(lengths)), 200, config
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert (
        validate_and_count_sequences(packed_rows, 200)
        <= math.ceil(sum(lengths) / 200) + 2
    )


def test_rows_with_invalid_length_get_null_offset(spark):
    schema = {"length": pa.int64(), "offset": pa.string()}
    input_df = corpus.table(
        spark, schema, [(length, "old") for length in (None, 0, 11, 10, 5, 5)]
    )
    packed_df = packing.pack(
        corpus.with_conflicting_columns(input_df), capacity=10
    ).select("length", "offset", "item", "`a.b`")
    expected_placements = {(None, None), (0, None), (11, None), (10, 0), (5, 0), (5, 5)}
    assert set(collect_rows(packed_df)) == {
        (*placement, "item", "a.b") for placement in expected_placements
    }


def test_empty_input_produces_no_sequences(spark, subwords):
    packed_df = packing.pack(
        packing.chunk_documents(corpus.documents(spark, []), subwords)
    )
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]


def test_crossover_injects_whole_bins_and_unassigns_remaining_items_of_conflicting_bins():
    offspring = inject_bins(
        np.array([0, 0, 1, 1, 2, 2]), np.array([0, 1, 0, 1, 2, 2]), np.array([0])
    )
    assert offspring.tolist() == [3, -1, 3, -1, 2, 2]


def test_genetic_algorithm_beats_best_fit_decreasing_on_adversarial_input():
    island = Island(
        np.repeat([51, 27, 26, 23], [12, 12, 12, 24]), 100, np.random.default_rng(0)
    )
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 300)[0]
    assert (
        len(island.fills(initial_population[0])) == 22 and len(island.fills(best)) < 22
    )
    assert island.fills(best).max() <= 100 and best.min() == 0


def test_elite_migrates_to_next_island_and_survives_selection():
    poor_packing = [0, 1, 2, 3]
    elite_packing = [0, 0, 1, 1]
    columns = {
        "shard": [7, 7],
        "island": [2, 2],
        "items": [None, [1, 2, 3, 4]],
        "sizes": [None, [5] * 4],
    }
    config = packing.EvolutionConfig(population=1, generations=0)
    result = packing._run_epoch(
        pa.table({**columns, "packings": [[elite_packing], [poor_packing]]}),
        0,
        10,
        config,
    ).to_pydict()
    assert result["island"] == [2, 0] and result["packings"] == [
        [elite_packing],
        [elite_packing],
    ]
