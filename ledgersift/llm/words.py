"""Tokenize a batch of texts into arrays of word positions and hashes."""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgersift.llm.arrays import lengths_to_offsets, owners, splitmix64

# Character classes. DIGIT and above are word characters.
SPACE, PUNCTUATION, SYMBOL, DIGIT, SMALL, CAPITAL, IDEOGRAPH = range(7)

# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
_DECORATIVE_CHARS = "#%&*/@\\_•"

_HASH_MODULUS = 1 << 64
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedWords:
    """Case-insensitive tokens of letters, marks and digits. Each ideograph or kana is its own word.

    The texts are concatenated, each followed by a newline, and positions are code point offsets
    into the concatenated string.

    Attributes:
        kinds: The class of each character.
        starts, ends: The span of each word.
        text_offsets: The position of each text's first character.
        offsets: The index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self._joined = "\n".join([*strings, ""])
        self._codes = np.frombuffer(self._joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._codes)).tolist()
        self._folding = {code: ord(chr(code).casefold()[0]) for code in self._alphabet}
        self.kinds = self._translate(
            [_classify_character(chr(code)) for code in self._alphabet], np.uint8
        )

        is_word_char = self.kinds >= DIGIT
        is_joinable = is_word_char & (self.kinds != IDEOGRAPH)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_char & np.append(True, is_boundary))
        self.ends = np.flatnonzero(is_word_char & np.append(is_boundary, True)) + 1
        self.text_offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        self.offsets = self.starts.searchsorted(self.text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return owners(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return case-insensitive, position-independent hashes of the given text spans."""
        prefix_sums, powers = self._polynomial
        inverse_power = np.uint64(pow(_HASH_BASE, -len(powers), _HASH_MODULUS))
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * powers[::-1][starts]
            * inverse_power
        )

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the hash of the word at a signed ``offset`` from each word, or 0 outside its text."""
        indices = np.arange(offset, len(self) + offset)
        in_bounds = (self.offsets[self.owners] <= indices) & (
            indices < self.offsets[self.owners + 1]
        )
        return self.hashes.take(indices, mode="clip") * in_bounds

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings, case-folded the same way as for hashing."""
        spans = map(slice, self.starts[indices].tolist(), self.ends[indices].tolist())
        joined_words = " ".join(map(self._joined.__getitem__, spans))
        return pa.array(joined_words.translate(self._folding).split(), pa.string())

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of word runs, relative to their own text."""
        text_starts = self.text_offsets[self.owners[first]]
        return self.starts[first] - text_starts, self.ends[last] - text_starts

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(self._codes)))
        terms = self._translate(list(self._folding.values()), np.uint64)
        terms *= powers
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        return prefix_sums, powers

    def _translate(self, alphabet_values: list[int], dtype: type) -> np.ndarray:
        lookup_table = np.zeros(max(self._alphabet, default=0) + 1, dtype)
        lookup_table[self._alphabet] = alphabet_values
        return lookup_table.take(self._codes)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and _is_cjk_or_kana(character):
        return IDEOGRAPH
    if category[0] in "LM":
        return CAPITAL if character.isupper() else SMALL
    if category[0] == "N":
        return DIGIT
    if category[0] == "P" and character not in _DECORATIVE_CHARS:
        return PUNCTUATION
    return SPACE if character.isspace() else SYMBOL


def _is_cjk_or_kana(character: str) -> bool:
    return unicodedata.name(character, "").startswith(("CJK", "HIRAGANA", "KATAKANA"))
