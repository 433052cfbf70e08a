"""Train the attention model on a full corpus and score texts with it.

Training makes one pass over the training texts, split into a few rounds of increasing size. In each round, every task
starts from the same weights and trains on its own partition, and an aggregation averages the weight updates. Failed
tasks can therefore be retried, and only the model, whose size is independent of the corpus, is broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.hashing import hash_uniform
from tillroll.llm import unigram
from tillroll.llm.attention import AttentionModel, Optimizer
from tillroll.llm.texts import (
    blocks,
    map_batches,
    prepare_workers,
    get_bytes_and_offsets,
)
from tillroll.llm.word_pieces import WordPieces, get_token_id_type


@dataclass(frozen=True)
class TrainingConfig:
    """The model's ``width`` and ``stride``, and a (fraction of texts, learning rate) pair for each training round."""

    width: int = 16
    stride: int = 16
    rounds: tuple[tuple[float, float], ...] = ((0.1, 0.005), (0.3, 0.004), (0.6, 0.002))
    seed: int = 0


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    tokenizer: WordPieces,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents that aren't ``held_out``, then score all documents.

    Each row has its ``doc_id``, ``held_out``, the attention model's log10 probability as ``score``, and the metrics of
    the ``unigram`` baseline, whose training token count is ``train_tokens``. The two scores are on different scales:
    only the attention model is penalized for spelling out an unseen word. A null ``held_out`` is treated as false.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    word_counts = unigram.count_words(docs.filter(~held_out))
    encoded = unigram.look_up_words(
        docs, word_counts, held_out.alias("held_out"), ids=tokenizer.ids(spark)
    )
    model = train_attention(encoded.filter(~F.col("held_out")), tokenizer, config)
    scored = unigram.with_base_scores(
        encoded.withColumn("score", log10_probability(spark, model)).drop("ids"),
        word_counts,
    )
    train_tokens = F.lit(word_counts.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_attention(
    encoded: DataFrame, tokenizer: WordPieces, config: TrainingConfig = TrainingConfig()
) -> AttentionModel:
    """Train the attention model on every token in the ``ids`` column, as encoded by ``tokenizer``.

    The input is read once per round, so materialize it first. With no training text, all token IDs are equally likely.
    """
    prepare_workers(encoded.sparkSession)
    encoded = encoded.select("ids")
    token_counts = _count_ids(encoded, tokenizer.end_id)
    model = AttentionModel.untrained(
        token_counts, tokenizer.alphabetical(), config.width, config.stride, config.seed
    )
    boundaries = np.cumsum([0, *(fraction for fraction, _ in config.rounds)]).tolist()
    split_key = boundaries[-1] * hash_uniform(config.seed, "round", "ids")
    for start, end, (_, learning_rate) in zip(
        boundaries, boundaries[1:], config.rounds
    ):
        model = _train_round(
            encoded.filter((split_key >= start) & (split_key < end)),
            model,
            learning_rate,
        )
    return model


def log10_probability(spark: SparkSession, model: AttentionModel) -> Column:
    """Return the log10 probability of the ``ids`` column. An empty text is scored as an immediate end of text."""
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def score(encoded: pa.Array) -> pa.Array:
        block_scores = [
            broadcast_model.value.log_probabilities(*block)
            for block in _iter_token_blocks(encoded, broadcast_model.value.end_id)
        ]
        return pa.array(np.concatenate(block_scores) / np.log(10))

    return F.arrow_udf(score, "double")("ids")


def _iter_token_blocks(
    encoded: pa.Array, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token IDs and per-text offsets for each block of texts."""
    for rows in blocks(encoded):
        data, offsets = get_bytes_and_offsets(encoded[rows])
        ids = data.view(get_token_id_type(end_id))
        yield ids, offsets // ids.itemsize


def _count_ids(encoded: DataFrame, end_id: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        counts = sum(
            np.bincount(ids, minlength=end_id + 1)
            for ids, _ in _iter_token_blocks(batch["ids"], end_id)
        )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    batch_counts = map_batches(encoded, "id long, count long", count_batch)
    totals = batch_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), end_id + 1)


def _train_round(
    encoded: DataFrame, model: AttentionModel, learning_rate: float
) -> AttentionModel:
    """Update each row of the weights by the mean delta of the tasks that changed it, weighted by their token counts."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    delta_columns = [f"change_{column}" for column in range(model.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = replace(
            broadcast_model.value, weights=broadcast_model.value.weights.copy()
        )
        optimizer = Optimizer(local_model, learning_rate)
        num_tokens = 0
        for batch in batches:
            for ids, offsets in _iter_token_blocks(batch["ids"], local_model.end_id):
                num_tokens += len(ids)
                for windows in local_model.batches(ids, offsets):
                    optimizer.learn(windows)
        deltas = num_tokens * (
            local_model.weights - broadcast_model.value.weights
        ).astype(float)
        changed_rows = np.flatnonzero(deltas.any(axis=1))
        yield pa.record_batch(
            [
                changed_rows,
                np.full(len(changed_rows), num_tokens),
                *deltas[changed_rows].T,
            ],
            ["row", "tokens", *delta_columns],
        )

    task_deltas = encoded.mapInArrow(
        train_partition,
        ", ".join(
            ["row long, tokens long", *(f"{name} double" for name in delta_columns)]
        ),
    )
    mean_deltas = (
        task_deltas.groupBy("row")
        .agg(*((F.sum(name) / F.sum("tokens")).alias(name) for name in delta_columns))
        .toArrow()
    )
    broadcast_model.unpersist()
    weights = model.weights.copy()
    weights[mean_deltas["row"].to_numpy()] += np.column_stack(
        [mean_deltas[name].to_numpy() for name in delta_columns]
    )
    return replace(model, weights=weights)
