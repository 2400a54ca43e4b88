"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristic labelling functions vote on each document, ``weak_labels`` estimates their
accuracies, and the resulting soft labels train a logistic regression on hashed features. The
classifier uses features the heuristics do not, such as the words and their exact separators, so it
generalises to documents where the labelling functions abstain or disagree.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, broadcast, col, expr, pmod, xxhash64

from ledgersift.llm import arrays
from ledgersift.llm.columns import (
    blockwise_udf,
    map_blocks,
    clean_text,
    with_struct_fields,
)
from ledgersift.llm.weak_labels import LabelModel, fit_label_model, sigmoid, vote
from ledgersift.llm.words import (
    CAPITAL,
    DIGIT,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    TokenizedWords,
)
from ledgersift.operators.ordering import top_rows
from ledgersift.session import get_target_task_count
from ledgersift.sources import storage

MAX_TRAINING_ROWS = 20_000
NUM_HASH_BUCKETS = 1 << 16
THRESHOLD = 0.5

# Fraction of a text's words that have each feature; see ``_WordFeatures``.
RATIO_COLUMNS = (
    "flowing",
    "pausing",
    "decorated",
    "shouted",
    "numeric",
    "short",
    "echoed",
    "rehashed",
)

_ROWS_PER_SHARD = 2_000
# Five features and the intercept each sum to 1 over a text, which bounds the curvature by 6 / 4.
_STEP = 1.0
_MOMENTUM = 0.97
_ITERATIONS = 200
_L2_PENALTY = 1e-5


def default_labelling_functions() -> dict[str, Column]:
    """Return prose quality heuristics over the columns added by ``with_text_statistics``."""
    prose, punctuated, symbols, uppercase, numeric, short, dup_words, dup_bigrams = map(
        col, RATIO_COLUMNS
    )
    has_min_words = col("n_words") >= 20
    return {
        "running_text": vote(prose > 0.5, has_min_words & (prose < 0.35)),
        "sentences": vote(
            punctuated.between(0.05, 0.4) & (dup_words < 0.2),
            has_min_words & (punctuated < 0.02),
        ),
        "function_words": vote(
            short.between(0.2, 0.7) & (prose > 0.4), has_min_words & (short < 0.1)
        ),
        "noise": vote(
            symbols + uppercase + dup_words < 0.2,
            symbols + uppercase + dup_words > 0.45,
        ),
        "symbols": vote(negative=symbols > 0.4),
        "capitals": vote(negative=uppercase > 0.4),
        "numbers": vote(negative=numeric > 0.5),
        "stutter": vote(negative=has_min_words & (dup_words > 0.3)),
        "repetition": vote(negative=has_min_words & (dup_bigrams > 0.75)),
    }


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights per hash bucket, and the label model used to train them."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability the full text is high quality (0 if no words)."""
        return docs.withColumn("quality_score", self._scores())

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to documents scoring at least ``threshold``, leaving the schema unchanged."""
        return docs.where(self._scores() >= threshold)

    def _scores(self) -> Column:
        return blockwise_udf(self._score_block, "double")(clean_text())

    def _score_block(self, texts: pa.Array) -> pa.Array:
        words = TokenizedWords(texts)
        word_scores = sum(
            self.weights[buckets] for buckets in _WordFeatures(words).buckets()
        )
        n_words = np.diff(words.offsets)
        means = arrays.row_sums(word_scores, words.offsets) / np.maximum(n_words, 1)
        return pa.array(sigmoid(self.intercept + means) * (n_words > 0))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and the ``RATIO_COLUMNS``; all are 0 if the text is null or has no words."""
    schema = ", ".join(["n_words long", *(f"{name} double" for name in RATIO_COLUMNS)])
    return with_struct_fields(
        docs, blockwise_udf(_compute_text_statistics, schema)(clean_text())
    )


def fit_quality(
    docs: DataFrame,
    labelling_functions: Mapping[str, Column] | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on its soft labels.

    Only ``text`` is read, and texts without words are excluded. If none remain, the model scores
    any text that has words as 0.5.

    Args:
        max_training_rows: Maximum number of distinct texts used to train the classifier.
            Duplicates count once, and sampling is by hash, so reruns select the same texts.
    """
    votes = labelling_functions or default_labelling_functions()
    texts = docs.select(clean_text().alias("text"))
    text_stats = with_text_statistics(texts).where("n_words > 0")
    label_matrix = text_stats.select(xxhash64("text"), array(*votes.values())).toDF(
        "key", "votes"
    )
    vote_columns = {name: col("votes")[i] for i, name in enumerate(votes)}
    with storage.temporary_copy(label_matrix, "votes") as stored_matrix:
        label_model = fit_label_model(stored_matrix, vote_columns)
        # Prefilter by hash to a small multiple of the sample size, regardless of corpus size.
        candidates = stored_matrix.where(
            pmod("key", label_model.n_rows + 1) < 4 * max_training_rows
        )
        sample = top_rows(candidates.distinct(), [asc("key")], max_training_rows)
        targets = sample.select(
            "key", label_model.posterior(vote_columns).alias("target")
        )
        training_docs = texts.withColumn("key", xxhash64("text")).join(
            broadcast(targets), "key"
        )
        n_shards = max(min(label_model.n_rows, max_training_rows) // _ROWS_PER_SHARD, 1)
        weights = _fit_scorer(training_docs.distinct(), n_shards)
    return QualityModel(
        label_model, weights[:NUM_HASH_BUCKETS], weights[NUM_HASH_BUCKETS]
    )


def _fit_scorer(training_docs: DataFrame, n_shards: int) -> np.ndarray:
    """Fit one regression per random shard and average them (Zinkevich et al., NIPS 2010)."""
    schema = "key long, target double, buckets array<int>, values array<double>"
    examples = map_blocks(training_docs, _featurise, schema).withColumn(
        "shard", pmod("key", n_shards)
    )
    sharded = examples.repartition(
        get_target_task_count(training_docs.sparkSession), "shard"
    ).groupBy("shard")
    shard_weights = sharded.applyInArrow(
        _fit_shard, "bucket long, weight double, n_rows long"
    )
    summed = shard_weights.groupBy("bucket").agg(
        expr("sum(weight * n_rows)"), F.sum("n_rows")
    )
    buckets, sums, n_rows = (column.to_numpy() for column in summed.toArrow().columns)
    return np.bincount(buckets, sums, NUM_HASH_BUCKETS + 1) / n_rows.max(initial=1)


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Minimise the cross-entropy against the soft targets. The last weight is the intercept."""
    shard = shard.sort_by("key")
    buckets, values = (shard[name].combine_chunks() for name in ("buckets", "values"))
    offsets = arrays.list_offsets(buckets)
    targets = shard["target"].to_numpy()
    buckets = buckets.flatten().to_numpy().astype(np.intp)
    values = values.flatten().to_numpy()
    weights, velocity = np.zeros((2, NUM_HASH_BUCKETS + 1))
    for _ in range(_ITERATIONS):
        margins = arrays.row_sums(weights[buckets] * values, offsets) + weights[-1]
        errors = (sigmoid(margins) - targets) / len(targets)
        loss_gradient = np.bincount(
            buckets, values * np.repeat(errors, np.diff(offsets)), NUM_HASH_BUCKETS
        )
        gradient = np.append(loss_gradient + _L2_PENALTY * weights[:-1], errors.sum())
        velocity = _MOMENTUM * velocity - gradient
        weights += _STEP * velocity
    active_buckets = np.append(np.flatnonzero(weights[:-1]), NUM_HASH_BUCKETS)
    n_rows = np.full(len(active_buckets), len(targets))
    return pa.table(
        {"bucket": active_buckets, "weight": weights[active_buckets], "n_rows": n_rows}
    )


class _WordFeatures:
    """Boolean features for each word in a block.

    Attributes:
        flowing: Followed by at most one space and a different word; neither word is ``shouted``,
            ``numeric`` or ``echoed``.
        pausing: Followed by exactly one punctuation mark.
        decorated: Followed by a symbol or by multiple punctuation marks.
        shouted: Has multiple characters and ends in an uppercase letter.
        numeric: Starts with a digit.
        short: Has at most three characters.
        echoed: Repeats the previous word.
        rehashed: Ends a bigram that appeared earlier in the text.
    """

    def __init__(self, words: TokenizedWords):
        self._words = words
        char_classes = words.kinds
        starts = words.starts
        ends = words.ends
        text_ends = words.text_offsets[words.owners + 1]
        self._gap_ends = np.minimum(
            np.append(starts[1:], len(char_classes))[: len(words)], text_ends
        )
        # Punctuation has weight 1 and symbols 2, so a normal word separator totals at most 1.
        positions = np.flatnonzero(
            (char_classes == PUNCTUATION) | (char_classes == SYMBOL)
        )
        gap_ids = ends.searchsorted(positions, "right") - 1
        positions = positions[gap_ids >= 0]
        gap_ids = gap_ids[gap_ids >= 0]
        weights = np.where(char_classes[positions] == SYMBOL, 2, 1) * (
            positions < self._gap_ends[gap_ids]
        )
        self._clutter = np.minimum(np.bincount(gap_ids, weights, len(words)), 2).astype(
            np.int64
        )

        prev_hashes = words.neighbours(-1)
        bigram_hashes = words.hashes + arrays.splitmix64(
            prev_hashes + words.owners.astype(np.uint64)
        )
        self.pausing, self.decorated = self._clutter == 1, self._clutter > 1
        self.shouted = (char_classes[ends - 1] == CAPITAL) & (ends - starts > 1)
        self.numeric = char_classes[starts] == DIGIT
        self.short = ends - starts <= 3
        self.echoed = words.hashes == prev_hashes
        self.rehashed = pd.Index(bigram_hashes).duplicated()
        is_plain = ~(self.shouted | self.numeric | self.echoed)
        is_adjacent = (self._gap_ends == ends) | (self._gap_ends == ends + 1) & (
            char_classes[ends] == SPACE
        )
        self.flowing = (
            is_plain
            & np.roll(is_plain, -1)
            & is_adjacent
            & (self._gap_ends < text_ends)
        )

    def buckets(self) -> list[np.ndarray]:
        """Return hash buckets for each word, its trailing separator and three shape features."""
        words = self._words
        shapes = (
            self._clutter + 3 * self.flowing,
            self.echoed + 2 * self.rehashed,
            self.shouted + 2 * self.short + 4 * words.kinds[words.starts],
        )
        hashes = [words.hashes, words.hash_spans(words.ends, self._gap_ends)]
        shape_hashes = arrays.splitmix64(np.arange(32 * len(shapes)) + 1).reshape(
            -1, 32
        )
        hashes += map(np.take, shape_hashes, shapes)
        return [(h % np.uint64(NUM_HASH_BUCKETS)).view(np.int64) for h in hashes]


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedWords(texts)
    features = _WordFeatures(words)
    n_words = np.diff(words.offsets)
    totals = {
        name: arrays.row_sums(getattr(features, name), words.offsets)
        for name in RATIO_COLUMNS
    }
    ratios = {name: total / np.maximum(n_words, 1) for name, total in totals.items()}
    return arrays.struct_array(n_words=n_words, **ratios)


def _featurise(block: pa.RecordBatch) -> pa.RecordBatch:
    """Build a sparse vector of hash bucket counts for each text, normalised by word count."""
    words = TokenizedWords(block["text"])
    flat_indices = np.concatenate(
        [
            words.owners * NUM_HASH_BUCKETS + ids
            for ids in _WordFeatures(words).buckets()
        ]
    )
    unique_indices, counts = np.unique_counts(flat_indices)
    rows, buckets = np.divmod(unique_indices, NUM_HASH_BUCKETS)
    offsets = rows.searchsorted(np.arange(len(block) + 1))
    return pa.record_batch(
        {
            "key": block["key"],
            "target": block["target"],
            "buckets": arrays.list_array(buckets.astype(np.int32), offsets),
            "values": arrays.list_array(counts / np.diff(words.offsets)[rows], offsets),
        }
    )
