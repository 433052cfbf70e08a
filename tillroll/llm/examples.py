"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import hash_uniform
from tillroll.llm.texts import (
    Words,
    to_list_array,
    mix_hashes,
    apply_text_udf,
    sanitize_text,
)
from tillroll.sources.scratch import materialize, materialize_with_metrics

MAX_EXAMPLES = 50_000

# Number of MinHash values per text, computed over five-word shingles. Texts that match on any one are near-duplicates.
_NUM_MINHASHES = 3


def sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample the ``text`` and ``label`` of up to ``max_examples`` documents, each with a deterministic random ``draw``.

    ``labels_df`` has the columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 1. Exact and near-duplicates are removed so that one heavily duplicated text can't dominate its class.
    """
    valid_labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid_labels_df, metrics = materialize_with_metrics(
        valid_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi"),
        count=F.count("*"),
    )
    # Downsample first, so the single task that applies the limit doesn't receive max_examples rows from every partition.
    sample_key = hash_uniform(0, "example", "doc_id")
    sampled_labels_df = (
        valid_labels_df.filter(sample_key * metrics["count"] < 2 * max_examples + 50)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(materialize(sampled_labels_df)), "doc_id"
    )
    minhashes = apply_text_udf(docs_df.sparkSession, "array<long>", _compute_minhashes)
    draw = F.xxhash64("doc_id", "text")
    sample_df = materialize(
        texts_df.select(draw.alias("draw"), "label", "text", minhashes.alias("marks"))
    )

    bucket_minima_df = (
        sample_df.select("draw", F.posexplode("marks"))
        .groupBy("pos", "col")
        .agg(F.min("draw").alias("draw"))
    )
    representatives_df = (
        bucket_minima_df.groupBy("draw")
        .count()
        .filter(F.col("count") == _NUM_MINHASHES)
        .orderBy("draw")
        .limit(max_examples)
    )
    deduplicated_df = sample_df.join(
        F.broadcast(representatives_df), "draw", "left_semi"
    )
    return deduplicated_df.select("draw", "label", "text").dropDuplicates(["draw"])


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = Words.of(texts).shingles(5)
    signatures = np.zeros((len(texts), _NUM_MINHASHES), np.uint64)
    has_shingles = np.diff(offsets) > 0
    for i in range(_NUM_MINHASHES):
        hashes = mix_hashes(hashes)
        signatures[has_shingles, i] = np.minimum.reduceat(
            hashes, offsets[:-1][has_shingles]
        )
    return to_list_array(
        signatures.view(np.int64).ravel(), _NUM_MINHASHES * np.arange(len(texts) + 1)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    scores: np.ndarray, labels: np.ndarray, prior: tuple[float, float]
) -> tuple[float, float]:
    """Fit the intercept and slope that map scores to log-odds. L2 regularization keeps them near ``prior`` on small samples."""
    design_matrix = np.column_stack([np.ones(len(labels)), scores])

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ coefs)).sum()
            + ((coefs - prior) ** 2).sum() / 2
        )

    coefs, step = np.array(prior, float), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + coefs - prior
        )
        while loss(coefs - step) >= loss(coefs) and np.abs(step).max() > 1e-8:
            step /= 2
        coefs = coefs - step
    return float(coefs[0]), float(coefs[1])
