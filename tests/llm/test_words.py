"""Tests for vectorized word tokenization and the ragged-array helpers."""

import numpy as np
import pyarrow as pa

from ledgersift.llm import arrays
from ledgersift.llm.words import TokenizedWords


def test_word_hashes_ignore_case_punctuation_and_position():
    words = TokenizedWords(pa.array(["“Été”—ÉTÉ, x2", "", "été 日本 ΟΔΟΣ οδος"]))
    tokens = words.spellings(np.arange(len(words))).to_pylist()
    assert tokens == ["été", "été", "x2", "été", "日", "本", "οδοσ", "οδοσ"]
    assert words.offsets.tolist() == [0, 3, 3, 8]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )
    assert TokenizedWords(pa.array(["X2"])).hashes[0] == words.hashes[2]


def test_neighbours_and_spans_respect_document_boundaries():
    words = TokenizedWords(pa.array(["a b", " c d"]))
    a, b, c, d = words.hashes.tolist()
    assert words.neighbours(1).tolist() == [b, 0, d, 0]
    assert words.neighbours(-1).tolist() == [0, a, 0, c]
    assert np.ravel(words.spans(np.array([2]), np.array([3]))).tolist() == [1, 4]


def test_blocks_preserve_all_rows_and_isolate_oversized_rows():
    texts = ["x" * size for size in (10, 10, 500, 10, 10, 10)]
    blocks = [block.to_pylist() for block in arrays.iter_blocks(pa.array(texts), 100)]
    assert sum(blocks, []) == texts and [texts[2]] in blocks


def test_empty_rows_sum_to_zero():
    sums = arrays.row_sums(
        np.array([1, 2, 4]), arrays.lengths_to_offsets([0, 2, 0, 1, 0])
    )
    assert sums.tolist() == [0, 3, 0, 4, 0]
