"""Compute exact token counts for every prefix of a text using dynamic programming.

Removing a prefix's last token leaves the tokens of a shorter prefix, so only the last token of
each prefix is needed: ``count[i] = count[i - length(last[i])] + 1``. That token starts as the
final byte and extends left as long as a merge across its left boundary applies before its left
operand is consumed by another merge. No prefix is ever encoded, and the resulting table gives the
truncation point for any token budget. Counts can decrease as a prefix grows, so this is not
equivalent to taking the first tokens of the full text.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, transform, when

from ledgersift.llm import arrays
from ledgersift.llm.bpe import MAX_BATCHED_PIECE_LENGTH, PIECE_BLOCK_BYTES
from ledgersift.llm.columns import blockwise_udf, clean_text, with_struct_fields
from ledgersift.llm.tokenizer import PreTokenizedTexts, Tokenizer

_COUNTS_SCHEMA = (
    "n_tokens long, fits array<struct<budget: long, n_chars: long, n_tokens: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, budgets: Sequence[int] = ()
) -> DataFrame:
    """Add ``n_tokens`` and ``fits``, which describes the longest prefix within each token budget.

    Each ``fits`` entry has ``budget``, ``n_chars`` (code points) and ``n_tokens``. Special tokens
    count as one token each. Null or empty texts have zero tokens, and there is no length limit.
    """
    if min(budgets, default=0) < 0:
        raise ValueError("a budget cannot be negative")
    summarise = partial(
        _summarise_token_counts, PrefixCounter(tokenizer), list(budgets)
    )
    return with_struct_fields(
        docs, blockwise_udf(summarise, _COUNTS_SCHEMA, PIECE_BLOCK_BYTES)(clean_text())
    )


def truncate(docs: DataFrame, tokenizer: Tokenizer, budget: int) -> DataFrame:
    """Run ``count_tokens`` and add the longest prefix within ``budget`` as ``truncated_text``."""
    with_counts = count_tokens(docs, tokenizer, [budget])
    return with_counts.withColumn(
        "truncated_text", F.left(clean_text(), col("fits")[0]["n_chars"])
    )


def with_prefix_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``prefix_tokens``, where entry i is the token count of the first i code points.

    Store it alongside the texts to query other budgets in plain SQL; see ``max_prefix_length``.
    """
    counter = PrefixCounter(tokenizer)

    def build_tables(texts: pa.Array) -> pa.Array:
        return pa.array(counter.tables(texts.to_pylist()), pa.list_(pa.int32()))

    return docs.withColumn(
        "prefix_tokens",
        blockwise_udf(build_tables, "array<int>", 1 << 22)(clean_text()),
    )


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Look up the length in code points of the longest prefix within ``budget``."""
    return array_max(
        transform(
            prefix_tokens, lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
        )
    )


class PrefixCounter:
    """Builds prefix token count tables for a block of texts.

    Raises:
        ValueError: If the tokenizer alters text, or multiple merges produce the same token.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merges = tokenizer.merges
        merges = tokenizer.merges
        ranks = np.arange(tokenizer.merges.never)
        # For each token, store the merge rank that produces it (-1 for a byte) and its byte length.
        self._birth = np.full(merges.nothing, -1)
        self._birth[merges.made] = ranks
        operands_precede = (
            np.maximum(self._birth[merges.left], self._birth[merges.right]) < ranks
        )
        if not (
            tokenizer.verbatim
            and all(operands_precede & (self._birth[merges.made] == ranks))
        ):
            raise ValueError(
                "prefix counts need a verbatim tokenizer with one merge per token"
            )
        self._sizes = pc.binary_length(tokenizer.spellings).to_numpy().astype(np.int64)

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... code points of each text."""
        pieces = self._tokenizer.split(texts)
        counts, bounds = self._running_counts(pieces)

        starts, ends = self._unstable_cuts(pieces, bounds)
        joined = "".join(texts)
        tails = self._tokenizer.split(
            joined[start:end] for start, end in zip(starts, ends)
        )
        tail_counts, tail_bounds = self._running_counts(tails)
        counts[ends] = counts[starts] + np.diff(tail_counts[tail_bounds[tails.offsets]])
        return [
            counts[a : b + 1] - counts[a]
            for a, b in pairwise(bounds[pieces.offsets].tolist())
        ]

    def _running_counts(
        self, pieces: PreTokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cumulative token counts per code point and piece offsets for the joined texts."""
        symbols, offsets = self._tokenizer.symbols(pieces.ordinary)
        byte_deltas = np.diff(self._count_prefixes(symbols, offsets), prepend=0)
        byte_deltas[offsets[:-1]] = 1
        char_starts = np.flatnonzero(
            arrays.is_utf8_start_byte(arrays.utf8_bytes(pieces.ordinary)[0])
        )
        char_deltas = arrays.row_sums(
            byte_deltas, np.append(char_starts, len(byte_deltas))
        ).astype(np.int32)
        ordinary_deltas = arrays.list_array(
            char_deltas, char_starts.searchsorted(offsets)
        )
        special_deltas = [
            [0] * (len(special) - 1) + [1] for special in self._tokenizer.specials
        ]

        deltas_by_id = pa.concat_arrays(
            [pa.array(special_deltas, ordinary_deltas.type), ordinary_deltas]
        )
        deltas = deltas_by_id.take(pieces.numbers)
        counts = np.zeros(len(deltas.values) + 1, np.int32)
        np.cumsum(deltas.values.to_numpy(), dtype=np.int32, out=counts[1:])
        return counts, deltas.offsets.to_numpy()

    def _unstable_cuts(
        self, pieces: PreTokenizedTexts, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span of the last two pieces of each prefix that splits differently on its own.

        These prefixes end inside a special token or a contraction such as "'re", or at the end of
        a whitespace run, whose last character attaches to the next word only if that is present.
        """
        specials = list(self._tokenizer.specials)
        piece_ids = pieces.numbers
        distinct_pieces = pa.concat_arrays(
            [pa.array(specials, pa.string()), pieces.ordinary]
        )
        is_unstable = np.array(pc.match_substring_regex(distinct_pieces, "^'[a-z]{2}$"))
        is_unstable[: len(specials)] = True
        is_space = np.array(pc.utf8_is_space(distinct_pieces))
        has_leading_space = np.array(
            pc.utf8_is_space(pc.utf8_slice_codeunits(distinct_pieces, 0, 1))
        )

        unstable_idx = np.flatnonzero(is_unstable[piece_ids])
        n_inner_cuts = bounds[unstable_idx + 1] - bounds[unstable_idx] - 1
        after_space_idx = (
            np.flatnonzero(is_space[piece_ids[:-1]] & has_leading_space[piece_ids[1:]])
            + 1
        )
        cut_piece_idx = np.append(
            np.repeat(unstable_idx, n_inner_cuts), after_space_idx
        )
        ends = np.append(
            arrays.concat_ranges(bounds[unstable_idx] + 1, n_inner_cuts),
            bounds[after_space_idx] + 1,
        )
        first_piece_idx = pieces.offsets[
            pieces.offsets.searchsorted(cut_piece_idx, "right") - 1
        ]
        return bounds[np.maximum(cut_piece_idx - 1, first_piece_idx)], ends

    def _count_prefixes(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, return the token count of its piece up to and including that byte."""
        last_tokens = symbols.copy()
        counts = np.ones(len(symbols), np.int32)
        is_batched = np.diff(offsets) <= MAX_BATCHED_PIECE_LENGTH
        for start, end in zip(offsets[:-1][~is_batched], offsets[1:][~is_batched]):
            counts[start:end] = self._count_one(symbols[start:end].tolist())

        starts = offsets[:-1][is_batched]
        ends = offsets[1:][is_batched]
        length = 1
        while (is_longer := ends - starts > length).any():
            starts, ends = starts[is_longer], ends[is_longer]
            piece_starts = starts
            pos = starts + length
            left_pos = starts + length - 1
            while len(pos):
                ranks = self._crossings(last_tokens[left_pos], last_tokens[pos])
                can_merge = ranks < self._merges.never
                counts[pos[~can_merge]] = counts[left_pos[~can_merge]] + 1
                piece_starts = piece_starts[can_merge]
                pos = pos[can_merge]
                last_tokens[pos] = self._merges.made[ranks[can_merge]]
                left_pos = pos - self._sizes[last_tokens[pos]]
                in_bounds = left_pos >= piece_starts
                piece_starts = piece_starts[in_bounds]
                pos = pos[in_bounds]
                left_pos = left_pos[in_bounds]
            length += 1
        return counts

    def _crossings(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank at which ``right`` first merges into a text whose last token is ``left``.

        While ``left`` was being built, each token on the right spine of its merge tree ended the
        text in turn. Each can merge with ``right`` only at a rank below that of its leftward merge.
        """
        best_ranks = np.full(len(left), self._merges.never)
        rows = np.arange(len(left))
        rank_limits = best_ranks.copy()
        while len(rows):
            ranks = self._merges.ranks(left, right[rows])
            eligible_idx = np.flatnonzero(ranks < rank_limits)
            best_ranks[rows[eligible_idx]] = ranks[eligible_idx]
            merged_idx = np.flatnonzero(self._birth[left] >= 0)
            rows = rows[merged_idx]
            rank_limits = self._birth[left[merged_idx]]
            left = self._merges.right[rank_limits]
        return best_ranks

    def _count_one(self, symbols: list[int]) -> list[int]:
        """Scalar version of ``_count_prefixes`` for a single long piece."""
        merges = self._merges
        last_tokens = [-1]
        counts = [0]
        for end, token in enumerate(symbols, 1):
            while token_start := end - self._sizes.item(token):
                left = last_tokens[token_start]
                rank_limit = merges.never
                best_rank = merges.never
                while rank_limit >= 0:
                    if (rank := merges.rank(left, token)) < rank_limit:
                        best_rank = rank
                    rank_limit = self._birth.item(left)
                    left = merges.right.item(rank_limit)
                if best_rank == merges.never:
                    break
                token = merges.made.item(best_rank)
            last_tokens.append(token)
            counts.append(counts[token_start] + 1)
        return counts[1:]


def _summarise_token_counts(
    counter: PrefixCounter, budgets: list[int], texts: pa.Array
) -> pa.StructArray:
    tables = counter.tables(texts.to_pylist())
    longest_prefixes = [
        (
            budget,
            prefix_length := np.flatnonzero(table <= budget)[-1],
            table[prefix_length],
        )
        for table in tables
        for budget in budgets
    ]
    budget, n_chars, n_tokens = np.array(longest_prefixes, np.int64).reshape(-1, 3).T
    return arrays.struct_array(
        n_tokens=np.array([table[-1] for table in tables], np.int64),
        fits=arrays.list_array(
            arrays.struct_array(budget=budget, n_chars=n_chars, n_tokens=n_tokens),
            np.arange(len(tables) + 1) * len(budgets),
        ),
    )
