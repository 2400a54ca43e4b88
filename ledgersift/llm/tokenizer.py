"""Load the merge rules and pre-tokenization settings from a byte-level BPE tokenizer file."""

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tokenizers

from ledgersift.llm.arrays import lengths_to_offsets, utf8_bytes

# Split patterns for the two supported tokenizer layouts. The first leaves text unchanged. The
# second applies NFC normalization and lowercasing, and drops whitespace.
_VERBATIM_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PROBE_TEXT = "It's  2024,\tÉté ﬁne ΟΔΟΣ!\n\n we'LL 日本 "

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")


def get_vocabulary_path(name: str) -> str:
    """Return the path to a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_ranked_words(path: str) -> list[str]:
    """Load whole words, most frequent first, from a vocabulary with an end-of-word suffix."""
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    word_pattern = re.compile(f"([a-z]+){re.escape(model['end_of_word_suffix'])}")
    matches = map(
        word_pattern.fullmatch, sorted(model["vocab"], key=model["vocab"].get)
    )
    return [match[1] for match in matches if match]


class MergeRules:
    """BPE merge rules. A rule's rank is its index in the list, and lower ranks apply first.

    Attributes:
        left, right, made: The two input token ids and the merged token id, indexed by rank.
        never: Sentinel rank for pairs with no merge rule.
        nothing: Sentinel token id that never merges.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]], vocab_size: int):
        self.left, self.right, self.made = (
            np.array(rules, np.int64).reshape(-1, 3).T.copy()
        )
        self.never, self.nothing = len(rules), vocab_size

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge ranks for a batch of token pairs."""
        indices = self._index.get_indexer(left * (self.nothing + 1) + right)
        return np.where(indices < 0, self.never, indices)

    def rank(self, left: int, right: int) -> int:
        """Return the merge rank for a single token pair."""
        return self._by_pair.get((left, right), self.never)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.left * (self.nothing + 1) + self.right)

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], int]:
        return dict(zip(zip(self.left.tolist(), self.right.tolist()), count()))


class PreTokenizedTexts(NamedTuple):
    """Texts split into dictionary-encoded pieces. Merges never cross piece boundaries.

    Attributes:
        ordinary: The distinct non-special pieces. Their ids follow those of the special tokens.
        numbers, offsets: The flattened piece ids, and each text's offset into them.
    """

    ordinary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


class Tokenizer:
    """A tokenizer loaded eagerly from a ``tokenizers`` JSON file. Its tables are shipped to tasks.

    Attributes:
        specials: Mapping from special token to token id.
        verbatim: Whether tokenization preserves the input text exactly.
        spellings, separator: The decoded bytes for each id, and the bytes inserted between tokens.

    Raises:
        ValueError: If the file is not a byte-level BPE in one of the two supported layouts.
    """

    def __init__(self, path: str):
        raw_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        hf_tokenizer = tokenizers.Tokenizer.from_str(raw_json)
        model = spec["model"]
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._pattern = regex.compile(
            _LOWERCASE_SPLIT_PATTERN if self._lowers else _VERBATIM_SPLIT_PATTERN
        )
        if not _is_plain_bpe(spec) or self._split_quickly(
            _PROBE_TEXT
        ) != self._split_by_library(_PROBE_TEXT):
            raise ValueError(f"{path} is not a byte-level BPE of a known layout")

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.verbatim = not self._lowers and not suffix
        escaped_specials = sorted(map(re.escape, self.specials), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(escaped_specials) or '(?!)'})")

        full_vocab = vocab | self.specials
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], len(full_vocab)
        )
        alphabet = _byte_level_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet])

        tokens = sorted(full_vocab, key=full_vocab.get)
        if spec["decoder"]:
            byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
            tokens = [
                token.translate(byte_decoder).encode("latin-1") for token in tokens
            ]
        self.spellings = pa.array(tokens, pa.binary())
        self.separator = b"" if spec["decoder"] else b" "

    def split(self, texts: Iterable[str]) -> PreTokenizedTexts:
        """Split texts on special tokens, then apply the split pattern to the text between them."""
        special_piece_ids = dict(zip(self.specials, count()))
        piece_to_id = defaultdict(count(len(self.specials)).__next__)
        piece_ids, lengths = [], []
        for text in texts:
            start = len(piece_ids)
            for i, part in enumerate(self._special_pattern.split(text)):
                if i % 2:
                    piece_ids.append(special_piece_ids[part])
                else:
                    split = (
                        self._split_quickly
                        if _is_unicode_stable(part)
                        else self._split_by_library
                    )
                    piece_ids += map(piece_to_id.__getitem__, split(part))
            lengths.append(len(piece_ids) - start)
        ordinary = pa.array(list(piece_to_id), pa.string())
        return PreTokenizedTexts(
            ordinary, np.array(piece_ids, np.int32), lengths_to_offsets(lengths)
        )

    def symbols(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged token ids, one per byte, and the piece offsets."""
        data, offsets = utf8_bytes(pieces)
        symbols = self._inner_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._final_ids[data[last_byte_idx]]
        return symbols, offsets

    @property
    def _lowers(self) -> bool:
        return self._normalizer is not None

    def _split_quickly(self, text: str) -> list[str]:
        # The normalizer lowercases per character, so it does not apply the Greek final sigma rule.
        return self._pattern.findall(
            text.replace("Σ", "σ").lower() if self._lowers else text
        )

    def _split_by_library(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._lowers else text
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _is_plain_bpe(spec: dict) -> bool:
    """Return whether all merges apply unconditionally and special tokens match literally."""
    model, flags = spec["model"], ["single_word", "lstrip", "rstrip"]
    flags += ["normalized"] if spec["normalizer"] else []
    options = list(
        map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
    )
    options += [token[flag] for token in spec["added_tokens"] for flag in flags]
    return model["type"] == "BPE" and not any(options)


def _is_unicode_stable(text: str) -> bool:
    """Return whether text is stable across Unicode versions: NFC with no unassigned code points."""
    non_latin_chars = set(_NON_LATIN_PATTERN.findall(text))
    all_assigned = "Cn" not in map(unicodedata.category, non_latin_chars)
    return not non_latin_chars or (
        all_assigned and unicodedata.is_normalized("NFC", text)
    )


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 upwards."""
    fallback_code_points = count(256)
    is_visible = [
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    ]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]
