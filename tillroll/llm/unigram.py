"""Word-level unigram model with additive smoothing, used as a baseline for stronger language models.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with one end-of-text token.
The counts table can be any size: only the most frequent words are broadcast, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import (
    WordFunction,
    Words,
    blocks,
    apply_word_functions,
    to_list_array,
    map_batches,
    sum_segments,
    sanitize_text,
)
from tillroll.sources.scratch import materialize, materialize_with_metrics

SMOOTHING = 0.1

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_LOOKUP_SCHEMA = "struct<count: long, gain: double, rare: array<string>>"


@dataclass(frozen=True)
class WordCounts:
    """The ``count`` of each ``word`` in a corpus, with the total numbers of tokens, distinct tokens and texts."""

    table: DataFrame
    frequent_from: int  # minimum count for a word to be broadcast
    tokens: int
    distinct: int
    texts: int


def count_words(docs: DataFrame, max_broadcast_words: int = 300_000) -> WordCounts:
    """Count the tokens in all texts. ``max_broadcast_words`` caps the frequent words and does not affect scores."""
    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        "word string, count long",
        _count_words_in_batch,
    )
    table, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=F.count("*"),
        texts=F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count"))),
    )
    totals = {name: value or 0 for name, value in metrics.items()}
    return WordCounts(
        table, _find_min_frequent_count(table, max_broadcast_words), **totals
    )


def look_up_words(
    docs: DataFrame, counts: WordCounts, *extra_cols: Column, **extra_fns: WordFunction
) -> DataFrame:
    """Materialize the input for ``with_base_scores``, with ``doc_id``, ``extra_cols`` and ``extra_fns`` results."""
    spark = docs.sparkSession
    frequent = (
        counts.table.filter(F.col("count") >= counts.frequent_from)
        .toArrow()
        .combine_chunks()
    )
    frequent_bc = spark.sparkContext.broadcast(frequent)
    lookup_fn = WordFunction(
        _LOOKUP_SCHEMA, lambda words: _look_up_frequent_words(words, frequent_bc.value)
    )
    df = docs.select(
        "doc_id",
        *extra_cols,
        apply_word_functions(spark, words=lookup_fn, **extra_fns).alias("found"),
    )
    return materialize(
        df.select("*", "found.*", F.monotonically_increasing_id().alias("row")).drop(
            "found"
        )
    )


def with_base_scores(df: DataFrame, counts: WordCounts) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``base_score`` to the output of ``look_up_words``.

    The score is the sum over tokens of log10((c + 0.1) / (N + 0.1 * (V + 1))), where c is the token's count, N the
    total token count and V the vocabulary size. A token is known if c > 0. Empty or null texts have only the end token.
    """
    rare_words = df.select("row", F.explode("words.rare").alias("word")).hint("merge")
    rare_matches = rare_words.join(
        counts.table.filter(F.col("count") < counts.frequent_from), "word"
    ).groupBy("row")
    gain = F.log10(1 + F.col("count") / SMOOTHING)
    rare_stats = rare_matches.agg(
        F.count("*").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )

    # Each token's score is the out-of-vocabulary log probability plus a gain that depends on its count.
    oov_log_prob = math.log10(
        SMOOTHING / (counts.tokens + SMOOTHING * (counts.distinct + 1))
    )
    n_tokens = F.col("words.count") + 1
    partial_cols = {
        "n_tokens": n_tokens,
        "n_known": F.col("words.count") - F.size("words.rare") + int(counts.texts > 0),
        "base_score": n_tokens * oov_log_prob
        + F.col("words.gain")
        + math.log10(1 + counts.texts / SMOOTHING),
    }
    joined = (
        df.withColumns(partial_cols)
        .drop("words")
        .join(rare_stats, "row", "left")
        .fillna(0, rare_stats.columns[1:])
    )
    total_cols = {
        "n_known": F.col("n_known") + F.col("rare_known"),
        "base_score": F.col("base_score") + F.col("rare_gain"),
    }
    return joined.withColumns(total_cols).drop(*rare_stats.columns)


def _count_words_in_batch(batch: pa.RecordBatch) -> Iterator[dict]:
    for rows in blocks(batch["text"]):
        words = Words.of(pc.ascii_lower(batch["text"][rows]))
        yield {"word": words.distinct, "count": np.bincount(words.codes)}
    yield {"word": [_END_TOKEN], "count": [len(batch)]}


def _find_min_frequent_count(counts: DataFrame, max_words: int) -> int:
    """Return the lowest count threshold that selects at most ``max_words`` words.

    The histogram is safe to collect because N tokens have fewer than sqrt(2 N) distinct counts.
    """
    total_words = 0
    for count, num_words in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (total_words := total_words + num_words) > max_words:
            return count + 1
    return 1


def _look_up_frequent_words(words: Words, frequent: pa.Table) -> pa.Array:
    indices = pc.index_in(frequent["word"], words.distinct).fill_null(-1).to_numpy()
    counts = np.zeros(len(words.distinct))
    counts[indices[indices >= 0]] = frequent["count"].to_numpy()[indices >= 0]
    rare_positions = np.flatnonzero((counts == 0)[words.codes])
    columns = {
        "count": np.diff(words.bounds),
        "gain": sum_segments(
            np.log10(1 + counts / SMOOTHING)[words.codes], words.bounds, np.float64
        ),
        "rare": to_list_array(
            words.distinct.take(words.codes[rare_positions]),
            np.searchsorted(rare_positions, words.bounds),
        ),
    }
    return pa.record_batch(columns).to_struct_array()
