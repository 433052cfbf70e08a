"""Test the attention model against a per-token reference and numerical gradients, and unigram scores against SQL."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm import corpus
from tillroll.llm import attention, language_model, queries, unigram
from tillroll.llm.attention import AttentionModel, Optimizer
from tillroll.llm.texts import Words, lengths_to_offsets, apply_word_functions
from tillroll.llm.word_pieces import WordPieces, encode_words

END_ID = 399


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    untrained_model = AttentionModel.untrained(
        rng.integers(0, 50, END_ID + 1),
        rng.permutation(END_ID + 1),
        6,
        stride=4,
        seed=0,
    )
    return replace(
        untrained_model, weights=rng.normal(0, 0.5, untrained_model.weights.shape)
    )


@pytest.fixture(scope="module")
def pieces():
    return WordPieces.load()


def block(*texts) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts).astype(int), lengths_to_offsets(list(map(len, texts)))


def reference_log_probability(model: AttentionModel, token_ids: list[int]) -> float:
    embeddings, query_proj, value_proj, output_proj, position_bias = model.parts
    log_prob = 0.0
    for position, target in enumerate(token_ids):
        window_start = max(position // model.stride - 1, 0) * model.stride
        context = embeddings[[END_ID, *token_ids][window_start : position + 1]]
        weights = np.exp(
            context @ (context[-1] @ query_proj) / len(query_proj)
            + position_bias[: len(context)][::-1]
        )
        hidden = np.tanh(context[-1] + weights / weights.sum() @ context @ value_proj)
        target_class = model.classes[target]
        digit_scores = np.exp(
            output_proj @ hidden + model.priors[target_class]
        ).reshape(2, 16)
        log_prob += sum(
            math.log(scores[digit] / scores.sum())
            for scores, digit in zip(digit_scores, divmod(target_class, 16))
        )
        log_prob += math.log(
            model.shares[target] / model.shares[model.classes == target_class].sum()
        )
    return log_prob


def test_encoding_round_trips_words_and_appends_end_token(pieces):
    texts = [text or "" for _, text in corpus.make_edge_case_rows()] + [
        "It's <|endoftext|> 12,5\x85%"
    ]
    for text, encoded in zip(
        texts,
        encode_words(Words.of(pa.array(texts)), pieces.spellings).to_pylist(),
        strict=True,
    ):
        *token_ids, last_id = np.frombuffer(encoded, "<u2")
        expected = b"".join(b" " + word for word in text.encode().split())
        assert (
            b"".join(pieces.spellings[token_id] for token_id in token_ids) == expected
            and last_id == pieces.end_id
        )


def test_batched_scoring_matches_per_token_causal_reference(model, monkeypatch):
    monkeypatch.setattr(attention, "_BATCH_TOKENS", 12)
    texts = [
        [*np.random.default_rng(size).integers(0, END_ID, size), END_ID]
        for size in (0, 3, 4, 30, 0, 7)
    ]
    assert model.log_probabilities(*block(*texts)) == pytest.approx(
        [reference_log_probability(model, text) for text in texts]
    )


def test_next_token_probabilities_sum_to_one(model):
    prefix = [3, 1, 4, 1, 5, 9]
    log_probs = model.log_probabilities(
        *block(prefix, *([*prefix, next_id] for next_id in range(END_ID + 1)))
    )
    assert np.exp(log_probs[1:] - log_probs[0]).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    texts = block([1, 2, 3, 1, 2, 7, 8, 9, 1, 2, END_ID], [5, END_ID])
    (windows,) = model.batches(*texts)
    input_grads, other_grads = attention._ForwardPass(model, windows).gradients()
    gradient = np.vstack([np.zeros((END_ID + 1, 6)), other_grads])
    np.add.at(gradient, windows.inputs, input_grads)
    for seed in range(5):
        step = np.random.default_rng(seed).normal(0, 1e-6, gradient.shape)
        perturbed_models = (
            replace(model, weights=model.weights + sign * step) for sign in (-1, 1)
        )
        log_probs_minus, log_probs_plus = (
            perturbed.log_probabilities(*texts) for perturbed in perturbed_models
        )
        assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_attention_learns_dependencies_beyond_previous_token():
    # Each text alternates a single token ID with ID 0.
    texts = [
        [*[token_id, 0] * 20, END_ID]
        for token_id in np.random.default_rng(0).integers(1, 9, 12_000)
    ]
    trained_model = AttentionModel.untrained(
        np.bincount(np.concatenate(texts)), np.arange(END_ID + 1), 16, stride=4, seed=0
    )
    optimizer = Optimizer(trained_model, rate=0.01)
    for windows in trained_model.batches(*block(*texts)):
        optimizer.learn(windows)
    assert (
        trained_model.log_probabilities(*block(*texts[:50])).mean()
        > 20 * math.log(1 / 8) / 3
    )


def test_query_unigram_scores_match_reference_sql(spark, small_dir):
    scored_rows = queries.language_model_scores(spark, small_dir).collect()
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        corpus.fetch_sql_rows(small_dir, "word_count_scores"),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_unigram_scores_are_independent_of_broadcast_limit(
    spark, small_dir, broadcast_words
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sql_rows = corpus.fetch_sql_rows(small_dir, "word_count_scores")
    held_out = F.col("doc_id").isin(
        [doc_id for doc_id, is_held_out, *_ in sql_rows if is_held_out]
    )
    word_counts = unigram.count_words(docs.filter(~held_out), broadcast_words)
    scored_df = unigram.with_base_scores(
        unigram.look_up_words(docs, word_counts), word_counts
    )
    expected = [
        (doc_id, n_tokens, n_known, score)
        for doc_id, _, n_tokens, n_known, _, score in sql_rows
    ]
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )


def test_distributed_training_improves_held_out_likelihood(spark, medium_dir, pieces):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    encoded_df = (
        docs.select(
            "doc_id",
            apply_word_functions(spark, ids=pieces.ids(spark))["ids"].alias("ids"),
        )
        .repartition(2)
        .cache()
    )
    trained_model = language_model.train_attention(
        encoded_df.filter("doc_id >= 100"), pieces
    )
    baseline_model = replace(
        trained_model, weights=np.zeros_like(trained_model.weights)
    )
    log_prob_sums = (
        F.sum(language_model.log10_probability(spark, model))
        for model in (trained_model, baseline_model)
    )
    trained_log_prob, baseline_log_prob = (
        encoded_df.filter("doc_id < 100").agg(*log_prob_sums).first()
    )
    encoded_df.unpersist()
    assert trained_log_prob > 0.97 * baseline_log_prob


def test_scores_edge_case_documents(spark, pieces):
    rows = [*corpus.make_edge_case_rows(), (1, "one  two"), (2, "\nONE two ")]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    scored_rows = language_model.score_corpus(
        docs, F.col("doc_id") < 9000, pieces
    ).collect()
    rows_by_id = {row.doc_id: row[1:] for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        -math.inf < row.score < 0 for row in scored_rows
    )
    assert rows_by_id[9000] == pytest.approx(rows_by_id[9002]) and rows_by_id[9000][
        :3
    ] == (False, 1, 1)
    assert (
        rows_by_id[1] == pytest.approx(rows_by_id[2]) and rows_by_id[None][0] is False
    )


def test_token_distribution_is_uniform_without_training_data(spark, pieces):
    (row,) = language_model.score_corpus(
        corpus.documents(spark, [(1, "the")]), F.lit(True), pieces
    ).collect()
    assert row == pytest.approx(
        (1, True, 2, 0, 0, 0.0, -2 * math.log10(pieces.end_id + 1)), rel=1e-5
    )
    assert language_model.score_corpus(
        corpus.documents(spark, []), F.lit(False), pieces
    ).isEmpty()
