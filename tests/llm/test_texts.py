"""Test batched word splitting, shingling and subword encoding against plain Python and the reference tokenizer."""

import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import texts
from tillroll.llm.subwords import FragmentEncoder, Subwords

SPACES = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\N{EM SPACE}", "\x1c", "\x85"]
TEXT_FRAGMENTS = ["a", "Be", "é", "見", "7", *SPACES, "'s", "'", ".", "!?", "\x00"]


def random_texts(seed: int, fragments: list[str] = TEXT_FRAGMENTS) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]


def test_words_are_split_on_ascii_whitespace():
    inputs = random_texts(0)
    words = texts.Words.of(pa.array(["skipped", *inputs])[1:])
    actual = texts.to_list_array(
        words.distinct.take(words.codes), words.bounds
    ).to_pylist()
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in inputs]


@pytest.mark.parametrize("width", [1, 4])
def test_shingle_hashes_match_iff_words_match(width):
    inputs = random_texts(1, ["a ", "b ", "ab ", " "])
    hashes, offsets = texts.Words.of(pa.array(inputs)).shingles(width)
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(str.split, inputs)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    pairs = set(
        zip(hashes.tolist(), (shingle for shingles in expected for shingle in shingles))
    )
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


def test_blocks_cover_all_rows_with_bounded_size(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 100)
    inputs = ["x" * length for length in (30, 30, 30, 30, 500, 0, 10, 95, 95)]
    blocks = [inputs[row_slice] for row_slice in texts.blocks(pa.array(inputs))]
    assert sum(blocks, []) == inputs and all(
        block and sum(map(len, block[1:])) < 100 for block in blocks
    )


def test_fragment_encoder_matches_tokenizer_with_small_cache(subwords):
    tokenizer = Tokenizer.from_str(subwords.definition)
    encoder = FragmentEncoder(subwords.definition, remembered=300)
    for seed in range(3):
        inputs = random_texts(seed, [*TEXT_FRAGMENTS * 4, "<|endoftext|>"])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(inputs, add_special_tokens=False)
        ]
        assert (
            texts.to_list_array(*encoder.encode(pa.array(inputs))).to_pylist()
            == expected
        )


def test_rejects_tokenizer_with_normalizer(subwords, tmp_path):
    (tmp_path / "lower.json").write_text(
        json.dumps(json.loads(subwords.definition) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        Subwords.load(str(tmp_path / "lower.json"))


def test_replaces_invalid_utf8_bytes(spark):
    # The input is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(texts.sanitize_text()).first()[0] == "a\ufffdb"
