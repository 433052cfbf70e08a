"""Subword tokenization of a text's words for the language model, ignoring letter case and whitespace differences."""

import base64
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from tillroll.llm.texts import (
    WordFunction,
    Words,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    get_bytes_and_offsets,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# BPE merges apply separately to runs of letters, digits and other characters, each with its leading space.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


@dataclass(frozen=True)
class WordPieces:
    """A byte-level BPE vocabulary in merge order. The id after the last token is the end-of-text id."""

    spellings: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "WordPieces":
        """Load a ``tiktoken`` rank file, defaulting to ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token))
            for token, rank in map(bytes.split, lines)
        )
        return cls(tuple(token for _, token in ranked_tokens))

    @property
    def end_id(self) -> int:
        """The end-of-text id, which is the highest token id."""
        return len(self.spellings)

    def alphabetical(self) -> np.ndarray:
        """Return all ids sorted by token bytes, with the end-of-text id first."""
        return np.array(
            [self.end_id, *sorted(range(self.end_id), key=self.spellings.__getitem__)]
        )

    def ids(self, spark: SparkSession) -> WordFunction:
        """Return a function that encodes each word of a text with a leading space and appends the end-of-text id.

        A text's ids are packed into one binary value, using the dtype from ``get_token_id_type``.
        """
        vocab_bc = spark.sparkContext.broadcast(self.spellings)
        return WordFunction("binary", lambda words: encode_words(words, vocab_bc.value))


def get_token_id_type(end_id: int) -> str:
    """Return the narrowest dtype (uint16 or uint32) that holds all token ids."""
    return "<u2" if end_id < 2**16 else "<u4"


def encode_words(words: Words, spellings: tuple[bytes, ...]) -> pa.Array:
    """Encode a block's distinct words in one call, split the ids by token byte length, and look up each occurrence."""
    tokenizer, token_lengths = _tokenizer(spellings)
    content, word_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", words.distinct, "")
    )
    tokens = tokenizer.encode_to_numpy(content.tobytes().decode()).astype(
        get_token_id_type(len(spellings))
    )
    ids_by_word = to_list_array(
        tokens, np.searchsorted(lengths_to_offsets(token_lengths[tokens]), word_offsets)
    ).take(words.codes)
    text_offsets = ids_by_word.offsets.to_numpy()[words.bounds]
    ids = np.insert(ids_by_word.flatten().to_numpy(), text_offsets[1:], len(spellings))
    return to_binary_array(ids, text_offsets + np.arange(len(text_offsets)))


@lru_cache(maxsize=1)
def _tokenizer(spellings: tuple[bytes, ...]) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = {token: rank for rank, token in enumerate(spellings)}
    tokenizer = tiktoken.Encoding(
        "words", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer, np.array([len(token) for token in spellings])
