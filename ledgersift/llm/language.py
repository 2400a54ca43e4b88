"""Language identification using unigram models over a fixed vocabulary of byte pieces.

Each language is modelled as a distribution over pieces. The likelihood of a text is the product of
its piece probabilities, summed over all segmentations with the forward algorithm. Pieces never
cross word boundaries, so the likelihood factorises over words and each distinct word in a block is
scored only once.

Training runs expectation-maximisation over the same lattice. The corpus is aggregated into word
counts once; each iteration reads those counts and returns only totals per language and piece.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgersift.llm import arrays
from ledgersift.llm.columns import (
    blockwise_udf,
    map_blocks,
    clean_text,
    with_struct_fields,
)
from ledgersift.session import get_min_parallelism
from ledgersift.sources import storage

UNDETERMINED = "und"

# The model is sent to every task and takes four bytes per (language, piece) pair.
MAX_LANGUAGES = 500

# Pseudo-count added to each piece so that no text has zero probability in any language.
SMOOTHING = 0.05

# Longer runs of letters are split into separate words to bound the lattice depth.
MAX_WORD_LENGTH = 100

_BLOCK_BYTES = 10 << 20
_CELLS_PER_BATCH = 1 << 20


class Vocabulary:
    """A trie of byte pieces. Includes every single byte so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        valid_pieces = [piece for piece in pieces if b" " not in piece[1:]]
        self.pieces = pa.array(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *valid_pieces])
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces.to_pylist():
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            terminal_nodes.append(node)
        self._steps = np.array(list(children))
        self._piece_at = np.full(len(children), -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a rank file with one Base64-encoded piece and its rank per line."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return all piece matches in the words as edge groups (src, dst, piece), left to right.

        The position before byte i of word w is node ``offsets[w] + w + i``.
        """
        edges, word_ids = [], np.arange(len(offsets) - 1)
        for start in range(np.diff(offsets).max(initial=0)):
            word_ids = word_ids[offsets[word_ids] + start < offsets[word_ids + 1]]
            pos = offsets[word_ids] + start
            end = offsets[word_ids + 1]
            src, node, length = pos + word_ids, -1, 0
            while len(pos):
                node = self._trie.get_indexer(node * 256 + data[pos].astype(int))
                length = length + 1
                matched = np.flatnonzero((node >= 0) & (self._piece_at[node] >= 0))
                edges.append(
                    (src[matched], src[matched] + length, self._piece_at[node[matched]])
                )
                active = np.flatnonzero((node >= 0) & (pos + 1 < end))
                pos = pos[active] + 1
                end = end[active]
                src = src[active]
                node = node[active]
        return edges

    @cached_property
    def _trie(self) -> pd.Index:
        return pd.Index(self._steps)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language (from document counts) and log probabilities per (piece, language)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using only each full text.

        Returns 'und' and 0 if the text is null or has no letters, or the model has no languages.
        Ties are broken by language name in ascending order.
        """
        predict = blockwise_udf(
            self._predict, "lang_pred string, score double", _BLOCK_BYTES
        )
        return with_struct_fields(docs, predict(clean_text()))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood per word and language, marginalised over all segmentations."""
        result = np.zeros((len(words), len(self.languages)), np.float32)
        cells_per_word = pc.binary_length(words).to_numpy() * np.int64(
            len(self.languages)
        )
        for batch in arrays.iter_batch_slices(cells_per_word, _CELLS_PER_BATCH):
            lattice = _Lattice(self.vocabulary, words[batch])
            result[batch] = lattice.forward(self.log_probabilities)[lattice.lasts]
        return result

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(rows_with_letters):
            words, word_ids, offsets = _split(texts.take(rows_with_letters))
            word_scores = self.log_likelihoods(words).T
            text_scores = np.column_stack(
                [arrays.row_sums(row[word_ids], offsets) for row in word_scores]
            )
            log_joint = text_scores + self.log_priors
            predictions[rows_with_letters] = log_joint.argmax(axis=1)
            scores[rows_with_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return arrays.struct_array(lang_pred=labels.take(predictions), score=scores)


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of each row, skipping rows with a null ``lang``.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), clean_text().alias("text")
    ).dropna(subset="lang")
    lang_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    doc_counts = np.array([n_docs for _, n_docs in lang_counts], float)
    counts = np.zeros((len(vocabulary.pieces), len(lang_counts)))
    log_priors = np.log(doc_counts / doc_counts.sum())
    model = LanguageModel(
        vocabulary,
        [lang for lang, _ in lang_counts],
        log_priors,
        _to_log_probabilities(counts),
    )

    count_words = partial(_count_words, model.languages)
    block_counts = map_blocks(
        labelled, count_words, "language long, word string, n long", _BLOCK_BYTES
    )
    partitioned = block_counts.repartition(
        get_min_parallelism(docs.sparkSession), "word"
    )
    totals = partitioned.groupBy("language", "word").agg(F.sum("n").alias("n"))
    with storage.temporary_copy(totals, "word-counts") as word_counts:
        for _ in range(iterations):
            expected = word_counts.mapInArrow(
                partial(_compute_expected_counts, model), "cell long, n double"
            )
            summed = expected.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
            counts = np.zeros_like(counts)
            counts.flat[summed["cell"].to_numpy()] = summed["n"].to_numpy()
            model = replace(model, log_probabilities=_to_log_probabilities(counts))
    return model


class _Lattice:
    """Segmentation lattice for a batch of words."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = arrays.utf8_bytes(words)
        self._edges = vocabulary.lattice(data, offsets)
        bounds = offsets + np.arange(len(offsets))
        self._size = bounds[-1]
        self._firsts = bounds[:-1]
        self.lasts = bounds[1:] - 1

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability over all paths from the start of its word."""
        log_alpha = np.full(
            (self._size, *log_probabilities.shape[1:]), -np.inf, np.float32
        )
        log_alpha[self._firsts] = 0
        for src, dst, piece in self._edges:
            old = log_alpha.take(dst, axis=0)
            new = log_alpha.take(src, axis=0) + log_probabilities.take(piece, axis=0)
            log_alpha[dst] = np.maximum(old, new) + np.log1p(np.exp(-np.abs(old - new)))
        return log_alpha

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by propagating word weights back through the lattice."""
        log_alpha = self.forward(log_probabilities)
        node_counts = np.zeros(self._size)
        node_counts[self.lasts] = weights
        counts = np.zeros(len(log_probabilities))
        for src, dst, piece in reversed(self._edges):
            edge_counts = node_counts[dst] * np.exp(
                log_alpha[src] + log_probabilities[piece] - log_alpha[dst]
            )
            node_counts[src] += edge_counts
            np.add.at(counts, piece, edge_counts)
        return counts


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into distinct space-prefixed words, word ids and per-text offsets.

    Words are lowercased, and non-letter characters within a word are replaced with a space.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = pc.binary_replace_slice(pc.utf8_lower(encoded.dictionary), 0, 0, " ")
    words = pc.replace_substring_regex(words, r"[^\pL\pM]+", " ")
    if pc.max(pc.binary_length(words)).as_py() > MAX_WORD_LENGTH:
        words = pc.replace_substring_regex(
            words, f"([^ ]{{{MAX_WORD_LENGTH}}})", r"\1 "
        )
    distinct = pc.ascii_rtrim_whitespace(words).dictionary_encode()
    word_ids = distinct.indices.take(encoded.indices).to_numpy()
    return distinct.dictionary, word_ids, arrays.list_offsets(tokens)


def _count_words(languages: list[str], block: pa.RecordBatch) -> pa.RecordBatch:
    words, word_ids, offsets = _split(block["text"])
    lang_ids = (
        pc.index_in(block["lang"], pa.array(languages)).to_numpy().astype(np.int64)
    )
    pairs, counts = np.unique_counts(
        np.repeat(lang_ids * len(words), np.diff(offsets)) + word_ids
    )
    language, word = np.divmod(pairs, len(words))
    return pa.record_batch(
        {"language": language, "word": words.take(word), "n": counts}
    )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.log_probabilities.shape)
    for batch in batches:
        for block in arrays.iter_blocks(batch, _CELLS_PER_BATCH):
            for language in pc.unique(block["language"]).to_pylist():
                lang_rows = block.filter(pc.equal(block["language"], language))
                counts[:, language] += _Lattice(
                    model.vocabulary, lang_rows["word"]
                ).expected_counts(
                    model.log_probabilities[:, language], lang_rows["n"].to_numpy()
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts.take(nonzero_indices)})


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
