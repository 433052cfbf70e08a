"""Test the segment search against brute force and the classifier on held-out documents. All toxic text is synthetic."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tillroll.llm import queries, toxicity
from tillroll.llm.segments import ChanceSegments, find_maximal_segments

INSULTS = ["numpty", "dolt", "nitwit", "schwachkopf"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = corpus.generate_text(seed).split()
    for i in rng.sample(range(len(words)), 4):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def brute_force_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (sum(scores[low:high]), low - high, low, high)
        for low, high in combinations(range(start, end + 1), 2)
    ]
    score, _, low, high = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *brute_force_segments(scores, start, low),
        (low, high, score),
        *brute_force_segments(scores, high, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    # Include many near-duplicates of one toxic text. The model must not learn their benign words as toxic.
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else corpus.generate_text(seed)
        for seed in range(400)
    ]
    texts += [f"{texts[0]} {i}" for i in range(300)]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(700)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*enumerate(texts), *corpus.make_edge_case_rows()])
    )
    label_rows += [(1, None), (None, 1), (2, 0), (9000, 0), (9003, 0)]
    return toxicity.fit_toxicity(docs, corpus.labels(spark, label_rows))


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(1500):
        scores = rng.choices(range(-5, 5), k=rng.randrange(16))
        assert find_maximal_segments(scores) == brute_force_segments(
            scores, 0, len(scores)
        )


def test_p_values_are_calibrated_under_null_hypothesis():
    sequences = [
        find_maximal_segments(scores.tolist())
        for scores in np.random.default_rng(0).laplace(-2, 1, (1000, 200))
    ]
    scores = np.array(
        [segment.score for segments in sequences[:500] for segment in segments]
    )
    null_model = ChanceSegments.fit(scores, 500 * 200, least_score=0)
    p_values = [
        math.exp(null_model.log_p_value(max(score for *_, score in segments), 200))
        for segments in sequences[500:]
    ]
    assert np.mean(np.array(p_values) < 0.1) == pytest.approx(0.1, abs=0.05)


def test_classifies_unseen_documents(spark, model):
    docs = corpus.documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_toxic_text(doc_id)
                    if doc_id % 2
                    else corpus.generate_text(doc_id)
                ),
            )
            for doc_id in range(1000, 1200)
        ],
    )
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in toxicity.score_toxicity(docs, model).collect()
    )
    assert {
        term for term in model.lexicon.terms.to_pylist() if not term.endswith("*")
    } == set(INSULTS)


def test_finds_offsets_of_all_toxic_passages_in_long_document(spark, model):
    passages = ["Numpty, DOLT and “nitwit", "dolt dolt schwachköpfe"]
    text = f"{corpus.generate_text(1, 20_000)} \U0001f600 {passages[0]}” {corpus.generate_text(2, 20_000)} {passages[1]}"
    *_, row = toxicity.score_toxicity(
        corpus.documents(spark, [(0, "é dolt"), (1, "é"), (2, text)]), model
    ).collect()
    assert (
        row.score > 0.9
        and [text[passage.start : passage.end] for passage in row.passages] == passages
    )


def test_edge_case_documents_are_non_toxic_and_pass_filter_unchanged(spark, model):
    clean_df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    toxic_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [(1, generate_toxic_text(1))])
    )
    scores = toxicity.score_toxicity(clean_df, model).collect()
    assert len(scores) == len(corpus.make_edge_case_rows()) and all(
        0 < row.score < 0.5 and row.passages == [] for row in scores
    )
    assert_same_rows(toxicity.drop_toxic(clean_df.union(toxic_df), model), clean_df)


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_flags_nothing_when_training_labels_lack_a_class(spark, known):
    docs = corpus.documents(spark, [(1, generate_toxic_text(1))])
    empty_model = toxicity.fit_toxicity(docs, corpus.labels(spark, known))
    assert collect_rows(toxicity.drop_toxic(docs, empty_model)) == collect_rows(docs)
    assert toxicity.score_toxicity(docs.limit(0), empty_model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in corpus.read(large_dir, "labels")
    }
    predictions = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in true_labels
    ]
    assert outcomes.count((1, 1)) > 9 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
