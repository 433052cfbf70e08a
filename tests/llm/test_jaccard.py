"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpus
from tillroll.llm import jaccard, queries, set_groups
from tillroll.llm.jaccard import SimilarityConfig


def brute_force_components(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    width, shingle_sets = config.shingle_words, []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= config.min_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in components
    ]
    component_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def make_near_duplicates() -> list[tuple]:
    """Generate a near-duplicate cluster around the threshold, a chain of edits, and texts sharing a long passage."""
    rng, texts = random.Random(0), []
    for seed, is_chain in ((1, False), (2, True)):
        base_words = corpus.generate_text(seed, 100).split()
        for _ in range(70):
            words = base_words if is_chain else list(base_words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(corpus.WORDS)
            texts.append(" ".join(words))
    texts += [
        f"{corpus.generate_text(3, 60)} {corpus.generate_text(seed, 10 * (seed % 3))}"
        for seed in range(10, 40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def crowd(words: list[str], count: int, prefix: str) -> list[str]:
    """Generate ``count`` distinct near-duplicate texts, each with one word replaced."""
    positions = (i % len(words) for i in range(count))
    return [
        " ".join([*words[:pos], f"{prefix}{i}", *words[pos + 1 :]])
        for i, pos in enumerate(positions)
    ]


def brute_force_deduplicate(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    return [
        row
        for row, (doc_id, _, component_id, _) in zip(
            rows, brute_force_components(rows, config)
        )
        if doc_id == component_id
    ]


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the number of group pairs compared in each pass."""
    original_meet, pair_counts = jaccard._meet, []

    def meet_spy(groups, pairs, similarity):
        pair_counts.append(pairs.count())
        return original_meet(groups, pairs, similarity)

    monkeypatch.setattr(jaccard, "_meet", meet_spy)
    return pair_counts


@pytest.mark.parametrize(
    ("similarity", "threshold"),
    [
        (SimilarityConfig(4, 85, group_sets=8), "-1"),
        (SimilarityConfig(2, 50, group_tokens=2000), "10m"),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, configure, similarity, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rows = [
        *make_near_duplicates(),
        *corpus.make_edge_case_rows(),
        (8000, corpus.generate_text(1, 60_000) + " more"),
    ]
    rows += rows[:3]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    assert_same_rows(
        jaccard.find_similarity_components(docs, similarity),
        brute_force_components(rows, similarity),
    )


def test_keeps_first_document_per_component_with_inclusive_threshold(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    retained_rows = [
        (1, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    retained_rows += [(5, ""), (5, ""), (6, None), (7, "x"), (None, "y")]
    duplicate_rows = [
        (2, make_text("a", 100)),
        (7, "x"),
        (8, "X "),
        (None, "x"),
        (None, "y"),
    ]
    docs, expected = (
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    assert_same_rows(jaccard.drop_near_duplicates(docs), expected)


def test_deduplication_without_link_counts_preserves_connectivity(
    spark, no_broadcasts, meetings
):
    # Two clusters that are connected only through the last two texts.
    words = [f"w{i}" for i in range(250)]
    texts = [*crowd(words[:200], 100, "a"), *crowd(words[30:230], 100, "b")]
    texts += [" ".join(words[5:205]), " ".join(words[25:225])]
    rows = [*make_near_duplicates(), *enumerate(texts, 1000)]
    config = SimilarityConfig(group_sets=8)
    expected = brute_force_deduplicate(rows, config)
    assert [doc_id for doc_id, _ in expected if doc_id >= 1000] == [1000]
    assert_same_rows(
        jaccard.drop_near_duplicates(corpus.documents(spark, rows), config), expected
    )
    assert len(meetings) == 2


def test_group_comparisons_scale_linearly_with_cluster_size(spark, meetings):
    rows = list(enumerate(crowd([f"w{i}" for i in range(120)], 2400, "edit")))
    assert_same_rows(
        jaccard.drop_near_duplicates(
            corpus.documents(spark, rows), SimilarityConfig(group_sets=24)
        ),
        rows[:1],
    )
    # Comparing all pairs of the 100 groups would take 4,950 comparisons.
    assert sum(meetings) < 600


def test_empty_input_produces_no_components(spark):
    components_df = jaccard.find_similarity_components(corpus.documents(spark, []))
    assert components_df.isEmpty() and components_df.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    ]


def test_skips_group_when_token_union_rules_out_a_match(monkeypatch):
    def make_group(*token_sets: range) -> set_groups.SetGroup:
        members = [
            {"node": 0, "size": len(tokens), "copies": 1, "tokens": list(tokens)}
            for tokens in token_sets
        ]
        return set_groups.SetGroup.of(pa.array(members))

    group = make_group(range(10), range(5, 15))
    token_union = np.arange(15)
    assert set_groups.find_similar_pairs(
        make_group(range(9), range(3, 13)), group, token_union, 80
    ).tolist() == [[1, 0], [0, 0]]
    monkeypatch.delattr(set_groups, "_incidence")
    assert not set_groups.find_similar_pairs(
        make_group(range(8, 18)), group, token_union, 80
    ).any()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.near_copy_classes(spark, medium_dir),
        corpus.fetch_sql_rows(medium_dir, "near_copy_classes"),
    )
