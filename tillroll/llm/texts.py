"""Utilities for operators that process texts as flat NumPy and Arrow arrays inside Spark tasks."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.combine import repartition_by_keys
from tillroll.sources.shipping import ship_package

# Texts are processed in blocks of about this size to bound task memory. A longer text gets its own block.
BLOCK_BYTES = 2 * 1024**2

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark includes the row that exceeds this limit in the batch, so stay just under two blocks to fit most batches in two.
_BATCH_BYTES = 15 * BLOCK_BYTES // 8


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured.

    Several copies of each batch are held at once, off-heap in the JVM and in Python. At Spark's default size, text
    batches would use more memory than the processing itself.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column)), F.lit(""))


def apply_text_udf(
    spark: SparkSession, returns: str, compute: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``compute`` to the ``text`` column one block at a time, as an Arrow UDF with return type ``returns``."""
    prepare_workers(spark)

    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[block]) for block in blocks(texts)])

    return F.arrow_udf(process_blocks, returns)(sanitize_text())


def map_batches(
    rows: DataFrame, returns: str, compute: Callable[[pa.RecordBatch], Iterator[dict]]
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch. It must yield dicts of columns matching the ``returns`` schema."""
    prepare_workers(rows.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, compute(batch))

    return rows.mapInArrow(process_batches, returns)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    returns: str,
    compute: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``compute`` to each group, repartitioning by ``keys`` to use all tasks. Groups must be of bounded size."""
    prepare_workers(rows.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return compute(group)

    return (
        repartition_by_keys(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, returns)
    )


def blocks(texts: pa.Array) -> list[slice]:
    """Split the rows into contiguous slices of similar byte size, each up to about ``BLOCK_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    total = ends.max(initial=0) + 1
    block_ids = ends * math.ceil(total / BLOCK_BYTES) // total
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the per-value offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a NumPy array at the given element offsets."""
    offsets_buffer = pa.array(offsets * content.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(content)]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Equivalent to ``np.unique``, but much faster on large integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def is_not_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


def is_ascii_letter(content: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters, in either case."""
    return (content | 0x20) - np.uint8(ord("a")) < 26


def is_digit(content: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII digits."""
    return content - np.uint8(ord("0")) < 10


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block of texts. The words of text ``i`` span ``bounds[i]:bounds[i + 1]``."""

    distinct: pa.Array
    codes: np.ndarray  # index of each word in ``distinct``
    bounds: np.ndarray
    starts: np.ndarray  # start and end byte offsets of each word within the block
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes matching ``is_word_byte``, which must match all non-ASCII bytes."""
        content, text_offsets = get_bytes_and_offsets(texts)
        word_mask = is_word_byte(content)
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        words = (
            to_binary_array(content[word_mask], lengths_to_offsets(ends - starts))
            .view(pa.string())
            .dictionary_encode()
        )
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every ``width``-word shingle and the per-text offsets into the hashes.

        A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
        """
        vocabulary = self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        word_counts = np.diff(self.bounds)
        # Zero-pad between texts so that a short text still forms a full shingle.
        padded = np.zeros(len(self.codes) + width * (len(word_counts) + 1), np.uint64)
        padded[np.arange(len(self.codes)) + width * owners(self.bounds)] = word_hashes[
            self.codes
        ]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for position in range(width):
            hashes = mix_hashes(hashes ^ padded[position : position + len(hashes)])
        offsets = lengths_to_offsets(
            np.maximum(word_counts - width + 1, word_counts > 0)
        )
        shifts = self.bounds[:-1] + width * np.arange(len(word_counts)) - offsets[:-1]
        return (
            hashes[np.arange(offsets[-1]) + np.repeat(shifts, np.diff(offsets))],
            offsets,
        )


@dataclass(frozen=True)
class WordFunction:
    """A function that computes one value of type ``returns`` per text from its ASCII-lowercased words."""

    returns: str
    compute: Callable[[Words], pa.Array]


def apply_word_functions(spark: SparkSession, **functions: WordFunction) -> Column:
    """Tokenize the ``text`` column once, apply all the functions, and return a struct with one field per function."""

    def compute(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        return pa.StructArray.from_arrays(
            [function.compute(words) for function in functions.values()],
            list(functions),
        )

    return apply_text_udf(
        spark,
        ", ".join(f"{name} {functions[name].returns}" for name in functions),
        compute,
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit values."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
