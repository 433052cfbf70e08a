"""Toxic passage detection and document-level toxicity scoring.

Each word is scored by its log-odds of occurring in toxic versus clean text. A scan finds all maximal-scoring segments,
so a few abusive lines are detected regardless of document length. Each passage gets a p-value from the extreme value
distribution of segment scores in clean text, and a document's p-values are combined into its score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.examples import (
    MAX_EXAMPLES,
    fit_logistic,
    sample_labelled_examples,
    sigmoid,
)
from tillroll.llm.segments import ChanceSegments, Segment, find_maximal_segments
from tillroll.llm.texts import (
    Words,
    blocks,
    is_ascii_letter,
    is_digit,
    map_batches,
    owners,
    sorted_unique,
    get_bytes_and_offsets,
    apply_text_udf,
)
from tillroll.sources import scratch

# Out-of-vocabulary words fall back to their longest stem in the lexicon, which covers rare inflections.
STEM_LENGTHS = (6, 5, 4)
# Dirichlet prior: the pseudo-count per term, split between the classes in proportion to their sizes.
PRIOR_COUNT = 2.0
# Terms below this log-odds threshold are pooled with all non-lexicon words.
MIN_LOG_ODDS = 1.5
# Calibration uses out-of-fold scores: each example is scored with a lexicon trained on the other folds.
_NUM_FOLDS = 5

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_SCORE_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic terms, with a slightly negative default (``other``) for all remaining words."""

    terms: pa.Array
    log_odds: np.ndarray
    other: float

    def passages(self, words: Words) -> list[list[Segment]]:
        """Return the maximal-scoring segments of each text, with bounds as word offsets into the whole block."""
        term_indices = pc.coalesce(
            *(
                pc.index_in(terms, self.terms)
                for terms in _extract_terms(words.distinct)
            )
        )
        term_indices = term_indices.fill_null(-1).to_numpy()[words.codes]
        hit_positions = np.flatnonzero(term_indices >= 0)
        segments_by_text = []
        for hits in np.split(
            hit_positions, np.searchsorted(hit_positions, words.bounds[1:-1])
        ):
            if not len(hits):
                segments_by_text.append([])
                continue
            # Collapse each run of non-lexicon words between two hits into a single scan step.
            steps = np.empty(2 * len(hits) - 1)
            steps[::2], steps[1::2] = self.log_odds[term_indices[hits]], self.other * (
                np.diff(hits) - 1
            )
            segments = find_maximal_segments(steps.tolist())
            segments_by_text.append(
                [
                    Segment(hits[start // 2], hits[end // 2] + 1, score)
                    for start, end, score in segments
                ]
            )
        return segments_by_text


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its passage scores in clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    chance: ChanceSegments
    intercept: float
    slope: float

    def verdict(self, spark: SparkSession, max_p_value: float = 0.05) -> Column:
        """Return a struct column with the ``score`` and significant ``passages`` of the ``text`` column."""
        return apply_text_udf(
            spark, _SCORE_SCHEMA, partial(self._judge, max_p_value=max_p_value)
        )

    def _judge(self, texts: pa.Array, max_p_value: float) -> pa.Array:
        normalized = _normalize_text(texts)
        words, (content, text_offsets) = Words.of(
            normalized, _is_word_byte
        ), get_bytes_and_offsets(normalized)
        continuation_offsets = np.flatnonzero(content & 0xC0 == 0x80)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for row, segments in enumerate(self.lexicon.passages(words)):
            for start_word, end_word, score in segments:
                log_p_value = self.chance.log_p_value(
                    score, words.bounds[row + 1] - words.bounds[row]
                )
                evidence[row] -= log_p_value
                if math.exp(log_p_value) <= max_p_value:
                    byte_offsets = np.array(
                        [
                            text_offsets[row],
                            words.starts[start_word],
                            words.ends[end_word - 1],
                        ]
                    )
                    text_start, start, stop = byte_offsets - np.searchsorted(
                        continuation_offsets, byte_offsets
                    )
                    passages[row].append(
                        (
                            start - text_start,
                            stop - text_start,
                            score,
                            math.exp(log_p_value),
                        )
                    )
        scores = sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return pa.StructArray.from_arrays(
            [scores, pa.array(passages, pa.list_(_PASSAGE_TYPE))], ["score", "passages"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents that have a ``label`` in ``labels`` (1 means toxic).

    The lexicon is limited to the ``max_terms`` most discriminative terms. If either class is missing, the lexicon is
    empty and all documents get the same score. With no examples at all, every document scores as clean.
    """
    with scratch.scope():
        examples = sample_labelled_examples(docs, labels, max_examples).withColumn(
            "fold", F.pmod("draw", F.lit(_NUM_FOLDS))
        )
        examples, metrics = scratch.materialize_with_metrics(
            examples, count=F.count("*")
        )
        # Larger samples have more rare terms that could look significant by chance, so scale the threshold with size.
        *by_fold, lexicon = _fit_lexicons(
            examples, math.log(2 + metrics["count"] / 6), max_terms
        )
        score_batch = partial(_score_held_out_examples, by_fold=by_fold)
        scored = map_batches(
            examples,
            "draw long, label int, words long, scores array<double>",
            score_batch,
        ).toArrow()

    scored = scored.sort_by("draw")
    clean = scored.filter(pc.equal(scored["label"], 0))
    clean_scores = pc.list_flatten(clean["scores"]).to_numpy()
    null_dist = ChanceSegments.fit(
        clean_scores, int(clean["words"].to_numpy().sum()), MIN_LOG_ODDS
    )
    evidence = [
        -sum(null_dist.log_p_value(score, row["words"]) for score in row["scores"])
        for row in scored.to_pylist()
    ]
    # The prior places the decision boundary at a p-value of about 0.002; the training data can move it.
    coefficients = fit_logistic(
        np.log1p(evidence), scored["label"].to_numpy(), prior=(-4.0, 2.0)
    )
    return ToxicityModel(lexicon, null_dist, *coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and all ``passages`` with a p-value up to ``max_p_value``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. Empty or null texts
    have no passages and get the same score as any other text without passages.
    """
    prediction = model.verdict(docs.sparkSession, max_p_value)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``min_score``. Does not shuffle."""
    return docs.filter(model.verdict(docs.sparkSession)["score"] < min_score)


def _normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII punctuation with spaces, preserving code point offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def _is_word_byte(content: np.ndarray) -> np.ndarray:
    return is_ascii_letter(content) | is_digit(content) | (content >= 0x80)


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words, then one array of ``*``-suffixed stems per stem length (null unless the word is longer)."""
    lengths = pc.utf8_length(words)
    term_arrays = [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        term_arrays.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return term_arrays


def _count_terms(examples: pa.RecordBatch) -> Iterator[dict]:
    """Yield the document frequency of each term, with one column per (fold, label) pair."""
    for rows in blocks(examples["text"]):
        block = examples[rows]
        words = Words.of(_normalize_text(block["text"]), _is_word_byte)
        cell_ids = 2 * block["fold"].to_numpy() + block["label"].to_numpy()
        word_doc_keys = sorted_unique(
            words.codes.astype(np.int64) * len(block) + owners(words.bounds)
        )
        word_ids, word_docs = np.divmod(word_doc_keys, len(block))
        for encoded in map(pc.dictionary_encode, _extract_terms(words.distinct)):
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            )
            term_ids, term_docs = np.divmod(
                sorted_unique((term_ids * len(block) + word_docs)[term_ids >= 0]),
                len(block),
            )
            num_terms = len(encoded.dictionary)
            counts = np.bincount(
                cell_ids[term_docs] * num_terms + term_ids,
                minlength=2 * _NUM_FOLDS * num_terms,
            )
            columns = counts.reshape(2 * _NUM_FOLDS, -1)
            yield {
                "term": encoded.dictionary,
                **{f"cell_{cell}": column for cell, column in enumerate(columns)},
            }


def _fit_lexicons(
    examples: DataFrame, min_evidence: float, max_terms: int
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all examples."""
    cells = [f"cell_{cell}" for cell in range(2 * _NUM_FOLDS)]
    counts = map_batches(
        examples,
        ", ".join(["term string", *(f"{cell} long" for cell in cells)]),
        _count_terms,
    )
    is_word = ~F.col("term").endswith("*")
    counts, totals = scratch.materialize_with_metrics(
        counts.groupBy("term").agg(*(F.sum(cell).alias(cell) for cell in cells)),
        **{cell: F.sum(F.when(is_word, F.col(cell))) for cell in cells},
    )

    class_sizes, fold_stats = [], []
    for held_out in range(_NUM_FOLDS + 1):
        by_label = [
            [cells[2 * fold + label] for fold in range(_NUM_FOLDS) if fold != held_out]
            for label in (0, 1)
        ]
        class_sizes.append(
            [sum(totals[cell] or 0 for cell in names) + 1 for names in by_label]
        )
        fold_stats.append(
            _term_statistics(
                *(sum(map(F.col, names)) for names in by_label),
                *class_sizes[-1],
                min_evidence,
            )
        )
    evidence = F.greatest(*(stats["evidence"] for stats in fold_stats))
    top_terms = (
        counts.filter(evidence > 0).orderBy(evidence.desc(), "term").limit(max_terms)
    )
    table = top_terms.select(
        "term",
        *(stats.alias(f"without_{fold}") for fold, stats in enumerate(fold_stats)),
    ).toArrow()

    lexicons = []
    for held_out, (clean_size, toxic_size) in enumerate(class_sizes):
        terms = pa.Table.from_struct_array(
            table[f"without_{held_out}"].combine_chunks()
        )
        terms = terms.append_column("term", table["term"]).filter(
            pc.field("evidence") > 0
        )
        words = terms.filter(pc.invert(pc.ends_with(terms["term"], "*")))
        clean = words["clean"].to_numpy().sum()
        toxic = words["toxic"].to_numpy().sum()
        default_log_odds = math.log(
            (1 - (toxic + 0.5) / toxic_size) / (1 - clean / clean_size)
        )
        lexicons.append(
            Lexicon(
                terms["term"].combine_chunks().cast(pa.string()),
                terms["log_odds"].to_numpy(),
                default_log_odds,
            )
        )
    return lexicons


def _term_statistics(
    clean: Column, toxic: Column, clean_size: int, toxic_size: int, min_evidence: float
) -> Column:
    """Return a struct of a term's counts, log-odds and log-likelihood ratio (0 if excluded from the lexicon)."""
    share = toxic_size / (clean_size + toxic_size)
    toxic_rate = (toxic + PRIOR_COUNT * share) / share
    clean_rate = (clean + PRIOR_COUNT * (1 - share)) / (1 - share)
    log_odds = F.log(toxic_rate / clean_rate)
    evidence = sum(
        F.when(
            count > 0, count * F.log(count / ((clean + toxic) * expected))
        ).otherwise(0.0)
        for count, expected in ((toxic, share), (clean, 1 - share))
    )
    evidence = F.when(
        (log_odds >= MIN_LOG_ODDS) & (evidence >= min_evidence), evidence
    ).otherwise(0.0)
    return F.struct(
        clean.alias("clean"),
        toxic.alias("toxic"),
        log_odds.alias("log_odds"),
        evidence.alias("evidence"),
    )


def _score_held_out_examples(
    examples: pa.RecordBatch, by_fold: Sequence[Lexicon]
) -> Iterator[dict]:
    for fold, lexicon in enumerate(by_fold):
        held_out = examples.filter(pc.equal(examples["fold"], fold))
        for rows in blocks(held_out["text"]) if len(held_out) else []:
            words = Words.of(_normalize_text(held_out["text"][rows]), _is_word_byte)
            scores = [
                [segment.score for segment in segments]
                for segments in lexicon.passages(words)
            ]
            yield {
                "draw": held_out["draw"][rows],
                "label": held_out["label"][rows],
                "words": np.diff(words.bounds),
                "scores": pa.array(scores, pa.list_(pa.float64())),
            }
