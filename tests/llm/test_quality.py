"""Test the discriminant against the closed-form formula and the quality classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpus
from tillroll.llm import quality, queries
from tillroll.llm.examples import sample_labelled_examples


def test_cholesky_log_density_matches_gaussian_formula():
    points = np.random.default_rng(0).normal(size=(50, 4)) @ np.triu(np.ones((4, 4)))
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    squared_distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -(squared_distances + np.linalg.slogdet(covariance)[1]) / 2
    assert quality.Gaussian.of(mean, covariance).log_density(points) == pytest.approx(
        expected
    )


def test_discriminant_separates_concentric_classes_despite_constant_feature():
    labels = np.arange(2000) % 2
    points = (
        np.random.default_rng(0).normal(size=(2000, 6))
        * np.where(labels, 1, 6)[:, None]
        * [1, 1, 1, 1, 1, 0]
    )
    discriminant = quality.Discriminant.fit(
        points[:1000], labels[:1000], pooling=0.0, sphering=0.01
    )
    assert np.mean((discriminant.evidence(points[1000:]) > 0) == labels[1000:]) > 0.97


def test_text_statistics_are_finite_and_independent_of_batching():
    texts = [text or "" for _, text in corpus.make_edge_case_rows()] + [
        "a a a a",
        "a a",
        "a B! c\n7",
    ]
    batch_stats = quality.compute_text_statistics(pa.array(texts))
    assert (
        batch_stats.shape == (len(texts), len(quality.STATISTICS))
        and np.isfinite(batch_stats).all()
    )
    assert batch_stats == pytest.approx(
        np.vstack([quality.compute_text_statistics(pa.array([text])) for text in texts])
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    label_rows = corpus.read(medium_dir, "labels")
    scored_rows = queries.quality_scores(spark, medium_dir).collect()
    predictions = {row.doc_id: row.predicted for row in scored_rows if row.held_out}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["quality"]
                for row in label_rows
                if row["doc_id"] in predictions
            ]
        )
        > 0.97
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in predictions)}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), map(tuple, scored_rows)
    )


@pytest.mark.parametrize(
    "known",
    [[], [(9003, 1)], [(9000, 0), (9009, 1), (9009, 1), (9001, None), (None, 1)]],
)
def test_scores_edge_case_documents_with_few_or_no_labels(spark, known):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    model = quality.fit_quality(docs, corpus.labels(spark, known))
    scores = [row.score for row in quality.score_quality(docs, model).collect()]
    assert (
        len(scores) == len(corpus.make_edge_case_rows())
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
    )
    assert (len(set(scores)) == 1) == (len(known) < 2) and (known or scores[0] == 0.5)
    assert quality.score_quality(docs.limit(0), model).isEmpty()


def test_sampled_examples_are_capped_and_deduplicated(spark):
    docs = corpus.documents(
        spark, [(doc_id, corpus.generate_text(doc_id % 30)) for doc_id in range(90)]
    )
    labels_df = corpus.labels(spark, [(doc_id, 1) for doc_id in range(1000)])
    assert sample_labelled_examples(docs, labels_df).count() == 30
    assert 5 < sample_labelled_examples(docs, labels_df, max_examples=10).count() <= 10
