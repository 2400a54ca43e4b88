"""Detect toxic passages as maximal-scoring word runs and predict document-level toxicity.

Each word is scored by its log-odds of occurring in a toxic rather than a clean document, estimated
under a Dirichlet prior (Monroe et al., "Fightin' words", 2008). Most words score slightly below
zero, so a run scores high only where toxic words are dense, regardless of how much clean text
surrounds it. One linear scan finds all maximal runs (Ruzzo and Tompa, 1999). The top run score of
a clean text follows an extreme-value distribution (Karlin and Altschul, 1990), which gives each run
a length-adjusted p-value. The significant runs are then combined into a document probability.

Both calibration steps are fitted on out-of-fold scores to avoid label leakage.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from math import log
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    length,
    lit,
    log1p,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgersift.llm import arrays
from ledgersift.llm.bloom import BloomFilter
from ledgersift.llm.columns import (
    blockwise_udf,
    map_blocks,
    clean_text,
    with_struct_fields,
)
from ledgersift.llm.weak_labels import sigmoid
from ledgersift.llm.words import TokenizedWords
from ledgersift.operators.skew import MAX_BROADCAST_IDS, ensure_min_parallelism
from ledgersift.sources import storage

Counts = TypeVar("Counts", np.ndarray, Column)

SIGNIFICANCE = 0.05

# The lexicon is shipped to every task and takes about 60 MB at this limit.
MAX_TERMS = 1_000_000

# Longer words are also counted under a prefix of this length, to cover unseen inflections.
STEM_LETTERS = 5

FOLDS = 4

# Dirichlet pseudo-count per term, split between the classes in proportion to their word counts.
_PRIOR_USES = 1.0
# A term gets its own score only if its log-odds exceed the minimum by this many standard errors.
_MIN_LOG_ODDS, _STANDARD_ERRORS = 1.5, 2.0
_RUNS = "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"

_CLASSES = ("clean", "toxic")
_CELLS = [f"{label}_{fold}" for label in _CLASSES for fold in range(FOLDS)]
# Term counts are keyed by hash. This sentinel key holds the total over all words.
_ALL_WORDS = 0


class Lexicon:
    """Log-odds of significant words and stems. All other words share one pooled, negative score.

    Args:
        terms: Words, and stems suffixed with '*'.
        term_counts: Occurrence counts by term, fold and class (clean, toxic).
        total_counts: Occurrence counts of all words by fold and class.
    """

    def __init__(
        self, terms: pa.Array, term_counts: np.ndarray, total_counts: np.ndarray
    ):
        self.terms = terms
        # Column f is fitted with fold f held out; the last column is fitted on all folds.
        clean, toxic = np.moveaxis(_leave_one_fold_out_counts(term_counts), -1, 0)
        clean_total, toxic_total = (
            _leave_one_fold_out_counts(total_counts[None])[0].T + 1.0
        )
        toxic, log_odds, is_significant = _estimate_log_odds(
            clean, toxic, clean_total, toxic_total, np.log
        )

        is_stem = np.array(pc.ends_with(terms, "*"), bool)
        covered_counts = [
            (toxic * is_significant)[mask].sum(axis=0) for mask in (is_stem, ~is_stem)
        ]
        pooled_score = -np.log1p(np.maximum(*covered_counts) / toxic_total)
        self.scores = np.vstack(
            [np.where(is_significant, log_odds, pooled_score), pooled_score]
        )
        self._keys = pd.Index(_term_keys(terms).to_numpy())

    def runs(self, text: Column, held_out_fold: Column | None = None) -> Column:
        """Return a struct of ``n_words`` and ``passages`` (all maximal runs, as code point spans)."""
        fold = lit(FOLDS) if held_out_fold is None else held_out_fold
        return blockwise_udf(self._scan, _RUNS)(
            struct(text.alias("text"), fold.alias("fold"))
        )

    def _scan(self, rows: pa.StructArray) -> pa.StructArray:
        words = TokenizedWords(rows.field("text"))
        folds = rows.field("fold").to_numpy()
        word_idx, stem_idx = map(self._keys.get_indexer, _word_and_stem_keys(words))

        # Runs start and end on positive-scoring words, so the gaps between them only need a length.
        hits = np.flatnonzero((word_idx >= 0) | (stem_idx >= 0))
        fold = folds[words.owners[hits]]
        scores = np.maximum(
            self.scores[word_idx[hits], fold], self.scores[stem_idx[hits], fold]
        )
        hits = hits[scores > 0]
        scores = scores[scores > 0]
        hit_offsets = hits.searchsorted(words.offsets)
        runs = []
        for text_idx in np.flatnonzero(np.diff(hit_offsets)):
            text_slice = slice(hit_offsets[text_idx], hit_offsets[text_idx + 1])
            positives = zip(hits[text_slice].tolist(), scores[text_slice].tolist())
            runs += find_maximal_runs(positives, self.scores[-1, folds[text_idx]])

        first, last, log_odds = np.array(runs).reshape(-1, 3).T
        start, end = words.spans(first.astype(int), last.astype(int))
        passages = arrays.struct_array(start=start, end=end, log_odds=log_odds)
        return arrays.struct_array(
            n_words=np.diff(words.offsets),
            passages=arrays.list_array(passages, first.searchsorted(words.offsets)),
        )


def find_maximal_runs(
    positives: Iterable[tuple[int, float]], gap_score: float
) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring runs as (first index, last index, score) in amortised linear time.

    Args:
        positives: The (index, score) pairs of a sequence's positive entries, in index order.
        gap_score: The score of each entry between them.
    """
    # Each candidate holds its first and last index, the cumulative score before and after it, and
    # the stack index of the nearest earlier candidate that starts at a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for index, score in positives:
        start_total = total + gap_score * (index - stack[-1][1] - 1) if stack else 0.0
        first, total, predecessor = index, start_total + score, len(stack) - 1
        while True:
            while predecessor >= 0 and stack[predecessor][2] >= start_total:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= total:
                break
            first, _, start_total, _, next_predecessor = stack[predecessor]
            del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((first, index, start_total, total, predecessor))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model: a clean n-word text averages ``rate * n * exp(-decay * s)`` runs above score s."""

    rate: float
    decay: float

    def surprise(self, passage: Column) -> Column:
        """Return the surprisal, -log P(a clean text of ``n_words`` has a run scoring this high)."""
        excess = self.decay * passage["log_odds"] - F.log(self.rate * col("n_words"))
        return when(excess > 30, excess).otherwise(-F.log(-expm1(-exp(-excess))))

    def evidence(self, significance: float) -> Column:
        """Return log1p of the total surprisal of significant ``passages``, or of the max if none."""
        surprisals = transform("passages", self.surprise)
        significant = F.filter(surprisals, lambda x: x >= -log(significance))
        total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
        return log1p(greatest(total, array_max(surprisals)))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: a lexicon, a null model of run scores, and a logistic calibration."""

    lexicon: Lexicon
    law: ExtremeValueModel
    significance: float
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1), ``n_words`` and the significant ``passages``.

        Each passage has ``start`` and ``end`` in code points, ``log_odds`` and ``p_value``. Only
        the text is used. Null or empty text has no passages and scores like text with no toxic words.
        """
        runs_df = with_struct_fields(docs, self.lexicon.runs(clean_text()))
        log_odds = self.intercept + self.slope * self.law.evidence(self.significance)
        with_p_values = transform(
            "passages",
            lambda run: run.withField("p_value", exp(-self.law.surprise(run))),
        )
        return runs_df.withColumns(
            {
                "score": 1 / (1 + exp(-log_odds)),
                "passages": F.filter(
                    with_p_values, lambda run: run["p_value"] <= self.significance
                ),
            }
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    significance: float = SIGNIFICANCE,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels are ignored, and an id with both labels is treated as toxic. With no labelled
    documents, the model finds no passages and scores every text 0.1.

    Raises:
        ValueError: If more than ``max_terms`` terms are significant. The lexicon is never truncated.
    """
    # Assign folds by text hash so that duplicates cannot leak labels across folds.
    fold = pmod(xxhash64("text"), FOLDS).alias("fold")
    examples = labelled_texts(docs, labels).select("text", "toxic", fold)
    with storage.temporary_copy(examples, "labelled-texts") as staged_df:
        examples = ensure_min_parallelism(staged_df, "text")
        lexicon = _fit_lexicon(examples, max_terms)
        runs_df = with_struct_fields(
            examples, lexicon.runs(col("text"), col("fold"))
        ).drop("text")
        with storage.temporary_copy(runs_df, "held-out-runs") as held_out_df:
            null_model = _fit_extreme_value_model(held_out_df.where("toxic = 0"))
            link_params = _fit_logistic_link(
                held_out_df, null_model.evidence(significance)
            )
    return ToxicityModel(lexicon, null_model, significance, *link_params)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``toxic`` for the labelled documents.

    Up to ``max_broadcast_ids`` labels use a broadcast join. Larger label sets use a shuffle join,
    with the documents pre-filtered by a Bloom filter of the labelled ids.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1))
    join_key = col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    doc_labels = valid_labels.groupBy(join_key).agg(
        F.max("toxic").cast("long").alias("toxic")
    )
    texts = docs.select("doc_id", clean_text().alias("text"))
    label_count = valid_labels.count()
    if label_count <= max_broadcast_ids:
        return texts.join(broadcast(doc_labels), "doc_id")
    id_hash = xxhash64("doc_id")
    maybe_labelled = BloomFilter(doc_labels.select(id_hash), label_count).may_hold(
        id_hash
    )
    return texts.where(maybe_labelled).join(doc_labels, "doc_id")


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Fit the lexicon, counting each toxic occurrence once per distinct context.

    Without this deduplication, copies of a toxic text would make all its words look toxic. Exact
    deduplication shuffles every (word, context) pair, so a first pass leaves some duplicates in,
    which can only overestimate toxicity. Terms that look significant are then recounted exactly.
    """
    toxic_texts = examples.where("toxic = 1")
    is_total = col("key") == _ALL_WORDS
    _, toxic_count = _counts_in_folds(list(range(FOLDS)))
    term_counts = _count_terms(examples).where((toxic_count > 1) | is_total)
    with storage.temporary_copy(term_counts, "term-counts") as terms:
        totals_row = terms.where(is_total).first()
        clean_totals = totals_row["clean"] if totals_row else [0] * FOLDS
        totals = np.column_stack([clean_totals, _count_toxic_contexts(toxic_texts)])
        is_significant = (
            ~is_total & (toxic_count > 1) & _is_significant_in_any_lexicon(totals)
        )
        with storage.temporary_copy(
            terms.where(is_significant), "candidate-terms"
        ) as candidates:
            selected = _collect_terms(
                _compute_exact_toxic_counts(candidates, toxic_texts).where(
                    is_significant
                ),
                max_terms,
            )
    counts = np.column_stack(
        [selected[label].combine_chunks().flatten() for label in _CLASSES]
    )
    return Lexicon(
        selected["term"].combine_chunks(), counts.reshape(-1, FOLDS, 2), totals
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count occurrences per ``key`` and fold. ``clean`` is exact; ``toxic`` is an upper bound."""
    schema = ", ".join(f"{name} long" for name in ["key", *_CELLS])
    fold_sums = (
        array(*(F.sum(f"{label}_{fold}") for fold in range(FOLDS))).alias(label)
        for label in _CLASSES
    )
    return (
        map_blocks(examples, _count_occurrences, schema, 1 << 21)
        .groupBy("key")
        .agg(*fold_sums)
    )


def _count_toxic_contexts(toxic_texts: DataFrame) -> list[int]:
    """Count distinct toxic contexts per fold. The hash includes the word, so no text is shuffled."""
    contexts = map_blocks(toxic_texts, _extract_contexts, "wording long, fold long")
    distinct_contexts = contexts.groupBy("wording").agg(F.min("fold").alias("fold"))
    return distinct_contexts.agg(_count_by_fold()).first()[0]


def _compute_exact_toxic_counts(
    candidates: DataFrame, toxic_texts: DataFrame
) -> DataFrame:
    """Add exact ``toxic`` counts and the ``term`` text to candidate rows from ``_count_terms``."""
    key_filter = BloomFilter(candidates.select("key"), candidates.count())
    schema = "word string, wording long, fold long"
    contexts = map_blocks(
        toxic_texts, partial(_extract_term_contexts, key_filter), schema
    )
    distinct_contexts = contexts.groupBy("word", "wording").agg(
        F.min("fold").alias("fold")
    )

    word = col("word")
    stem = when(
        length(word) > STEM_LETTERS, concat(word.substr(1, STEM_LETTERS), lit("*"))
    )
    terms = distinct_contexts.select(
        explode(array(word, stem)).alias("term"), "fold"
    ).dropna()
    term_counts = terms.groupBy("term").agg(_count_by_fold().alias("toxic"))
    # Counts are only guaranteed complete for candidates; the inner join drops all other terms.
    keyed_counts = term_counts.withColumn(
        "key", blockwise_udf(_term_keys, "long")(col("term"))
    )
    return candidates.drop("toxic").join(keyed_counts, "key")


def _collect_terms(significant_terms: DataFrame, max_terms: int) -> pa.Table:
    with storage.temporary_copy(significant_terms, "telling-terms") as staged_df:
        if (n_terms := staged_df.count()) > max_terms:
            raise ValueError(
                f"the lexicon needs {n_terms} terms, but max_terms is {max_terms}"
            )
        return staged_df.toArrow().sort_by("term")


def _count_by_fold() -> Column:
    return array(*(count_if(col("fold") == fold) for fold in range(FOLDS)))


def _counts_in_folds(folds: list[int]) -> list[Column]:
    """Sum a term's clean and toxic counts over the given folds."""
    return [sum(col(label)[fold] for fold in folds) for label in _CLASSES]


def _is_significant_in_any_lexicon(totals: np.ndarray) -> Column:
    """Check whether a term is significant in the full lexicon or any leave-one-fold-out lexicon."""

    def is_significant_without(held_out_fold: int) -> Column:
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        clean_total, toxic_total = (totals[folds].sum(axis=0) + 1.0).tolist()
        return _estimate_log_odds(
            *_counts_in_folds(folds), clean_total, toxic_total, F.log
        )[-1]

    return greatest(*map(is_significant_without, range(FOLDS + 1)))


def _estimate_log_odds(
    clean: Counts,
    toxic: Counts,
    clean_total: np.ndarray | float,
    toxic_total: np.ndarray | float,
    log_fn: Callable[[Counts], Counts],
) -> tuple[Counts, Counts, Counts]:
    """Return a term's smoothed toxic count, its log-odds, and whether it is significant."""
    toxic_ratio = toxic_total / (clean_total + toxic_total)
    clean = clean + _PRIOR_USES * (1 - toxic_ratio)
    toxic = toxic + _PRIOR_USES * toxic_ratio
    log_odds = log_fn(toxic / toxic_total) - log_fn(clean / clean_total)
    standard_error = (1 / toxic + 1 / clean) ** 0.5
    return toxic, log_odds, log_odds - _STANDARD_ERRORS * standard_error > _MIN_LOG_ODDS


class _WordOccurrences:
    """The words in a batch of labelled texts, each with its ``toxic`` label and ``fold``.

    Attributes:
        wording: The context hash of each word, covering the word, the previous one and the next two.
        places: Word indices after deduplication: the first occurrence of each context within a
            clean text, or across the batch's toxic texts in the same fold.
    """

    def __init__(self, block: pa.RecordBatch):
        self.words = words = TokenizedWords(block["text"])
        self.toxic = block["toxic"].to_numpy()[words.owners]
        self.fold = block["fold"].to_numpy()[words.owners]
        context_hash = words.hashes
        for offset in (-1, 1, 2):
            context_hash = arrays.splitmix64(context_hash) + words.neighbours(offset)
        self.wording = context_hash.view(np.int64)
        dedup_scope = np.where(self.toxic == 1, self.fold, FOLDS + words.owners)
        self.places = np.flatnonzero(
            ~pd.Index(context_hash + arrays.splitmix64(dedup_scope)).duplicated()
        )


def _count_occurrences(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count occurrences by class and fold, with one row per term plus a totals row."""
    occurrences = _WordOccurrences(block)
    word_keys, stem_keys = (
        keys[occurrences.places] for keys in _word_and_stem_keys(occurrences.words)
    )
    cells = (FOLDS * occurrences.toxic + occurrences.fold)[occurrences.places]
    has_stem = stem_keys != word_keys
    key_idx, keys = pd.factorize(np.append(word_keys, stem_keys[has_stem]))
    counts = np.zeros((len(_CELLS), len(keys) + 1), np.int64)
    np.add.at(counts, (np.append(cells, cells[has_stem]), key_idx), 1)
    counts[:, -1] = np.bincount(cells, minlength=len(_CELLS))
    return pa.record_batch([np.append(keys, _ALL_WORDS), *counts], ["key", *_CELLS])


def _extract_contexts(block: pa.RecordBatch) -> pa.RecordBatch:
    occurrences = _WordOccurrences(block)
    return pa.record_batch(
        [occurrences.wording[occurrences.places], occurrences.fold[occurrences.places]],
        ["wording", "fold"],
    )


def _extract_term_contexts(
    wanted: BloomFilter, block: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per occurrence whose word key or stem key passes the Bloom filter."""
    occurrences = _WordOccurrences(block)
    matches = (
        wanted.passing(keys[occurrences.places])
        for keys in _word_and_stem_keys(occurrences.words)
    )
    indices = occurrences.places[np.union1d(*matches)]
    columns = [
        occurrences.words.spellings(indices),
        occurrences.wording[indices],
        occurrences.fold[indices],
    ]
    return pa.record_batch(columns, ["word", "wording", "fold"])


def _word_and_stem_keys(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of each word and its stem. They are equal for words too short to stem."""
    stem_ends = np.minimum(words.starts + STEM_LETTERS, words.ends)
    stem_hashes = words.hash_spans(words.starts, stem_ends) + (stem_ends < words.ends)
    return words.hashes.view(np.int64), stem_hashes.view(np.int64)


def _term_keys(terms: pa.Array) -> pa.Array:
    """Hash words and '*'-suffixed stems to the same keys as ``_word_and_stem_keys``."""
    is_stem = np.array(pc.ends_with(terms, "*"), bool)
    return pa.array((TokenizedWords(terms).hashes + is_stem).view(np.int64))


def _leave_one_fold_out_counts(counts: np.ndarray) -> np.ndarray:
    total = counts.sum(axis=1, keepdims=True)
    return np.concatenate([total - counts, total], axis=1)


def _fit_extreme_value_model(clean_df: DataFrame) -> ExtremeValueModel:
    """Fit runs as a Poisson process with exponential scores, smoothed by one pseudo-run of score 1."""
    score_sum = aggregate("passages.log_odds", lit(0.0), lambda acc, x: acc + x)
    totals = clean_df.agg(
        F.sum(size("passages")), F.sum(score_sum), F.sum("n_words")
    ).first()
    n_runs, total_score, n_words = (1 + (total or 0) for total in totals)
    return ExtremeValueModel(rate=n_runs / n_words, decay=n_runs / total_score)


def _fit_logistic_link(held_out_df: DataFrame, evidence: Column) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method on a histogram of a few hundred bins."""
    bins = held_out_df.groupBy(F.round(20 * evidence) / 20).agg(
        avg("toxic"), count("*")
    )
    # Two pseudo-observations keep the fit finite under perfect separation or with no labels.
    x, toxic_rate, counts = np.array(
        [*sorted(bins.collect()), (0, 0.1, 1), (3, 0.9, 1)]
    ).T
    design = np.column_stack([np.ones_like(x), x])
    weights = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ weights)
        hessian = design.T * (counts * fitted * (1 - fitted)) @ design
        weights += np.linalg.solve(hessian, design.T @ (counts * (toxic_rate - fitted)))
    return tuple(weights.tolist())
