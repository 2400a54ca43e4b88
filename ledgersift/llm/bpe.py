"""Byte-pair encoding (BPE) using segment trees, and the corresponding decoding.

Each pre-tokenized piece has a segment tree with one leaf per pair of adjacent tokens. A leaf stores
``rank * width + position`` and an internal node stores the minimum of its children, so the root
identifies the leftmost pair with the lowest rank. A merge updates three leaves, and each update
propagates to the root in logarithmic time. Encoding runs in a single stage with no shuffle and
merges each distinct piece only once per block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from ledgersift.llm import arrays
from ledgersift.llm.columns import blockwise_udf, clean_text, with_struct_fields
from ledgersift.llm.tokenizer import MergeRules, Tokenizer

# Larger blocks deduplicate more pieces but use more memory.
PIECE_BLOCK_BYTES = 10 << 20

# Longer pieces are too rare to benefit from vectorization, so they are merged individually.
MAX_BATCHED_PIECE_LENGTH = 255

_LEAVES_PER_BATCH = 1 << 16


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column by tokenizing each text without truncation.

    Special token strings in the text map to their ids; no special tokens are added automatically.
    Null or empty text produces an empty list.
    """
    return docs.withColumn("token_ids", _token_ids(tokenizer))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded_text`` column by decoding ``token_ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, a null list produces an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoded = blockwise_udf(partial(decode_ids, tokenizer), "binary")(col("token_ids"))
    return df.withColumn("decoded_text", make_valid_utf8(decoded.cast("string")))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one Python worker per task, using much less memory.

    Also adds ``token_bytes``: the ids packed as little-endian unsigned 32-bit integers, the format
    used in training shards.
    """
    schema = "token_ids array<int>, token_bytes binary, decoded_text binary"
    result = blockwise_udf(partial(_pack_and_decode, tokenizer), schema)(
        _token_ids(tokenizer)
    )
    return with_struct_fields(docs, result).withColumn(
        "decoded_text", clean_text("decoded_text")
    )


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode a block of texts into lists of token ids."""
    pieces = tokenizer.split(texts.to_pylist())
    special_ids = pa.array(
        [[token] for token in tokenizer.specials.values()], pa.list_(pa.int32())
    )
    ordinary_ids = _merge_pieces(tokenizer.merges, *tokenizer.symbols(pieces.ordinary))
    ordered_ids = pa.concat_arrays([special_ids, ordinary_ids]).take(pieces.numbers)
    return arrays.list_array(
        ordered_ids.values, ordered_ids.offsets.to_numpy()[pieces.offsets]
    )


def decode_ids(tokenizer: Tokenizer, token_ids: pa.ListArray) -> pa.Array:
    """Decode a block of token id lists into bytes."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (0 <= ids) & (ids < len(tokenizer.spellings))
    offsets = arrays.lengths_to_offsets(
        arrays.row_sums(in_vocab, arrays.list_offsets(token_ids))
    )
    decoded_tokens = arrays.list_array(tokenizer.spellings.take(ids[in_vocab]), offsets)
    return pc.binary_join(decoded_tokens, tokenizer.separator)


def _token_ids(tokenizer: Tokenizer) -> Column:
    return blockwise_udf(
        partial(encode_texts, tokenizer), "array<int>", PIECE_BLOCK_BYTES
    )(clean_text())


def _pack_and_decode(tokenizer: Tokenizer, token_ids: pa.ListArray) -> pa.StructArray:
    ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = arrays.list_offsets(token_ids)
    return arrays.struct_array(
        token_ids=token_ids,
        token_bytes=pa.array(
            [row_ids.tobytes() for row_ids in np.split(ids, offsets[1:-1])]
        ),
        decoded_text=decode_ids(tokenizer, token_ids),
    )


def _merge_pieces(
    merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the merged token ids of each piece, batching pieces by segment tree width."""
    lengths = np.diff(offsets)
    # Reserve at least one padding leaf as a sentinel neighbour for both ends of the piece.
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths).tolist():
        bucket = np.flatnonzero(widths == width)
        for batch in arrays.iter_batch_slices(widths[bucket], _LEAVES_PER_BATCH):
            piece_idx = bucket[batch]
            symbol_idx = arrays.concat_ranges(offsets[piece_idx], lengths[piece_idx])
            padded_idx = arrays.concat_ranges(
                np.arange(len(piece_idx)) * width, lengths[piece_idx]
            )
            padded = np.full((len(piece_idx), width), merges.nothing)
            padded.flat[padded_idx] = symbols[symbol_idx]
            if width - 1 <= MAX_BATCHED_PIECE_LENGTH:
                padded = _merge_batch(merges, padded)
            else:
                padded = np.array(
                    [_merge_piece(merges, tokens) for tokens in padded.tolist()]
                )
            symbols[symbol_idx] = padded.take(padded_idx)
    is_token = symbols != merges.nothing
    counts = arrays.row_sums(is_token, offsets)
    return arrays.list_array(
        symbols[is_token].astype(np.int32), arrays.lengths_to_offsets(counts)
    )


def _merge_piece(merges: MergeRules, tokens: list[int]) -> list[int]:
    """Merge one padded piece in place. Each merged token replaces the left token of its pair."""
    width = len(tokens)
    prev_idx = [(idx - 1) % width for idx in range(width)]
    next_idx = [(idx + 1) % width for idx in range(width)]

    def leaf_key(idx: int) -> int:
        return merges.rank(tokens[idx], tokens[next_idx[idx]]) * width + idx

    tree = [0] * width + [leaf_key(idx) for idx in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < merges.never * width:
        rank, left = divmod(tree[1], width)
        right = next_idx[left]
        tokens[left], tokens[right] = int(merges.made[rank]), merges.nothing
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for idx in (prev_idx[left], left, right):
            node, min_key = width + idx, leaf_key(idx)
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])
    return tokens


def _merge_batch(merges: MergeRules, padded: np.ndarray) -> np.ndarray:
    """Vectorized ``_merge_piece``: each iteration applies one merge to every unfinished row."""
    n_pieces, width = padded.shape
    height = width.bit_length() - 1
    tokens = padded.ravel()
    indices = np.arange(padded.size).reshape(padded.shape)
    prev_idx = np.roll(indices, 1, axis=1).ravel()
    next_idx = np.roll(indices, -1, axis=1).ravel()

    def leaf_keys(idx: np.ndarray) -> np.ndarray:
        return merges.ranks(tokens[idx], tokens[next_idx[idx]]) << height | idx & (
            width - 1
        )

    trees = np.empty((n_pieces, 2 * width), np.int32)
    trees[:, width:] = leaf_keys(indices.ravel()).reshape(padded.shape)
    for level in reversed(range(height)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    nodes, row_starts = trees.ravel(), indices[:, 0]
    while len(
        row_starts := row_starts[nodes[2 * row_starts + 1] < merges.never << height]
    ):
        roots = nodes[2 * row_starts + 1]
        left = row_starts + (roots & (width - 1))
        right = next_idx[left]
        tokens[left], tokens[right] = merges.made[roots >> height], merges.nothing
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for changed in (prev_idx[left], left, right):
            node = width + changed - row_starts
            min_keys = leaf_keys(changed).astype(np.int32)
            for _ in range(height):
                flat_idx = 2 * row_starts + node
                nodes[flat_idx] = min_keys
                node = node >> 1
                min_keys = np.minimum(min_keys, nodes[flat_idx ^ 1])
            nodes[2 * row_starts + 1] = min_keys
    return padded
