"""Byte-level BPE tokenization with a cache, so that a previously seen word costs only a lookup.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex before merging bytes. The text can therefore be split
wherever that regex is guaranteed to split, and each distinct *fragment* encoded once. The resulting token IDs are
identical to those from encoding the whole text.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillroll.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    is_ascii_letter,
    to_list_array,
    get_bytes_and_offsets,
    apply_text_udf,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Number of fragments cached per Python worker, and number passed to the tokenizer per call.
_FRAGMENT_CACHE_SIZE = 2**20
_FRAGMENTS_PER_CALL = 2048


@dataclass(frozen=True)
class Subwords:
    """A serialized tokenizer definition that is broadcast to the executors."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Subwords":
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "The tokenizer must be byte-level, with no normalizer and no added prefix space."
            )
        return cls(definition)

    def ids(self, spark: SparkSession, end_id: int) -> Column:
        """Tokenize the ``text`` column, append ``end_id``, and pack the IDs as little-endian uint32 binary."""
        broadcast_tokenizer = spark.sparkContext.broadcast(self)

        def encode(texts: pa.Array) -> pa.Array:
            ids, offsets = broadcast_tokenizer.value._encoder.encode(texts)
            return to_binary_array(
                np.insert(ids, offsets[1:], end_id).astype("<u4"),
                offsets + np.arange(len(offsets)),
            )

        return apply_text_udf(spark, "binary", encode)

    @cached_property
    def _encoder(self) -> "FragmentEncoder":
        """The encoder, cached on the broadcast value so a Python worker reuses it across tasks but not across jobs."""
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return FragmentEncoder(self.definition)


class FragmentEncoder:
    """A tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, definition: str, remembered: int = _FRAGMENT_CACHE_SIZE) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered = remembered
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets into them."""
        content, text_offsets = get_bytes_and_offsets(texts)
        is_split_point = _find_safe_split_points(content)
        # Added tokens are matched before pre-tokenization, so a text that contains one is kept as a single fragment.
        for token in self._added_tokens:
            for row in np.flatnonzero(
                pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
            ):
                is_split_point[text_offsets[row] : text_offsets[row + 1]] = False
        is_split_point[text_offsets] = True
        splits = np.flatnonzero(is_split_point)
        fragments = (
            to_binary_array(content, splits).view(pa.string()).dictionary_encode()
        )
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(splits, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.Array:
        if len(self._fragments) > self._remembered:
            # Evict the newest entries, since the fragments seen first tend to be the most frequent.
            self._fragments, self._ids = (
                self._fragments[: self._remembered // 2],
                self._ids[: self._remembered // 2],
            )
        input_indices = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses[i : i + _FRAGMENTS_PER_CALL])
            for i in range(0, len(misses), _FRAGMENTS_PER_CALL)
        ]
        self._fragments, self._ids = pa.concat_arrays(
            [self._fragments, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            fragments.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(list(map(len, ids))),
        )


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer regex splits regardless of the surrounding text."""
    is_letter = is_ascii_letter(content)
    is_visible = (content > 0x20) & (content < 0x7F)
    is_space = content == 0x20
    is_split_point = np.zeros(len(content) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_split_point[1:-1] |= is_visible[:-1] & (is_space[1:] | (content[1:] == 0x0A))
    is_split_point[:-2] |= is_space[:-1] & is_visible[1:]
    return is_split_point
