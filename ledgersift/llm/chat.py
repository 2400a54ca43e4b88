"""Format chat turns as training text with a loss mask, and parse that text back into turns.

Spark sorts and escapes the turns and groups them into parts of bounded size. Each task then builds
all texts in a block at once: it computes byte offsets from a prefix sum of the segment lengths and
scatters headers and content into a single preallocated Arrow buffer.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby, islice
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    char_length,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ledgersift.llm import arrays
from ledgersift.llm.columns import (
    BLOCK_BYTES,
    blockwise_udf,
    clean_text,
    with_struct_fields,
)

TURNS_PER_PART = 1024
BYTES_PER_PART = 4 << 20

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opener + role + separator + text + closer``.

    Control strings in a role or text are escaped by inserting a backslash after their first
    character, even if backslashes are already there. This prevents turn injection, is reversible,
    and leaves all other text unchanged.

    Attributes:
        reserved: Additional strings that tokenizers treat as control strings.
        trained_role: The role whose text contributes to the training loss.
    """

    opener: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closer: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        prefixes = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or prefixes & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "a control string must begin with a sign that none has further on"
            )

    def escape(self, text: Column) -> Column:
        """A text without any control string."""
        return _replace_if_contains(text, self._leads, self._after_lead(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return _replace_if_contains(text, "\\", self._after_lead(r"\\"), "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opener, self.separator, self.closer, *self.reserved

    @property
    def _leads(self) -> str:
        return "".join(sorted({control[0] for control in self._controls}))

    def _after_lead(self, suffix_pattern: str) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        # The initial lookahead avoids trying every control string at every character.
        return f"(?=[{re.escape(self._leads)}])({'|'.join(patterns)}){suffix_pattern}"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns.

    Returns:
        ``conv_id``, ``part``, ``formatted`` and ``loss_spans`` (the ``start`` and ``end`` code
        point offsets of each text from the trained role). A typical conversation has one part.
        Very large ones are split at turn boundaries to spread them across tasks; concatenate their
        parts in ``part`` order to get the full text.
    """
    section = coalesce(floor(col("turn") / turns_per_part), lit((1 << 63) - 1))
    cleaned_turns = turns.select(
        "conv_id",
        section.alias("section"),
        "turn",
        clean_text("role").alias("role"),
        clean_text().alias("text"),
    )
    window = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    marker_length = len(template.opener + template.separator + template.closer)
    turn_length = octet_length("role") + octet_length("text") + marker_length
    # A minimum size per turn also caps the turns per part, even with duplicate turn numbers.
    size = greatest(turn_length, lit(bytes_per_part // turns_per_part))
    offset = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size
    escaped = (template.escape(col(name)).alias(name) for name in ("role", "text"))
    parts = (
        cleaned_turns.withColumn("before", offset)
        .groupBy(
            "conv_id", "section", floor(col("before") / bytes_per_part).alias("piece")
        )
        .agg(sort_array(collect_list(struct("before", *escaped))).alias("turns"))
        .select("conv_id", struct("section", "piece").alias("part"), "turns")
    )
    schema = "formatted string, loss_spans array<struct<start: long, end: long>>"
    assemble_udf = blockwise_udf(partial(_assemble_parts, template), schema)
    return with_struct_fields(parts, assemble_udf(col("turns"))).drop("turns")


def parse_formatted_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` (role and text) and ``loss_texts``, parsed from the formatted parts alone."""

    def split_turn(raw_turn: Column) -> Column:
        return split(substr(raw_turn, lit(len(template.opener) + 1)), separator)

    def parse_turn(fields: Column) -> Column:
        role, text = (template.unescape(fields[idx]) for idx in (0, 1))
        return struct(role.alias("role"), text.alias("text"))

    separator = re.escape(template.separator)
    raw_turns = array_remove(split("formatted", re.escape(template.closer)), "")
    # With a single transform, Spark would re-evaluate the split on every field access.
    turns = transform(transform(raw_turns, split_turn), parse_turn)
    loss_texts = transform(
        "loss_spans",
        lambda span: substr("formatted", span.start + 1, span.end - span.start),
    )
    return parts.withColumns(
        {"turns": turns, "loss_texts": transform(loss_texts, template.unescape)}
    )


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the ``parse_formatted_parts`` output.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the concatenated loss texts. Hashing is order-dependent, so all parts of a conversation
    stream through a single task, which holds one block in memory at a time.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_parts = parse_formatted_parts(parts, template).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        char_length("formatted").alias("n_chars"),
        array_join(lines, "").alias("lines"),
        array_join("loss_texts", "").alias("loss"),
    )
    sorted_parts = (
        parsed_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    id_type = parts.schema["conv_id"].dataType.simpleString()
    return sorted_parts.mapInArrow(
        _digest_batches, f"conv_id {id_type}, {_DIGEST_SCHEMA}"
    )


def _replace_if_contains(
    text: Column, chars: str, pattern: str, replacement: str
) -> Column:
    """Replace ``pattern`` only in text containing one of ``chars``, to avoid decoding the rest."""
    contains_char = reduce(or_, map(text.contains, chars))
    return when(contains_char, regexp_replace(text, pattern, replacement)).otherwise(
        text
    )


def _assemble_parts(template: ChatTemplate, parts: pa.ListArray) -> pa.StructArray:
    turns = parts.flatten()
    turn_offsets = arrays.list_offsets(parts)
    opener, separator, closer = (
        pa.repeat(marker, len(turns))
        for marker in (template.opener, template.separator, template.closer)
    )
    segments = [opener, turns.field("role"), separator, turns.field("text"), closer]
    stride, text_idx = len(segments), 3

    # One row per turn and one column per segment, so row-major order matches the output order.
    sources = [arrays.utf8_bytes(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    byte_offsets = arrays.lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for column, (data, _) in enumerate(sources):
        output[
            arrays.concat_ranges(byte_offsets[column:-1:stride], lengths[:, column])
        ] = data
    part_offsets = pa.py_buffer(byte_offsets[turn_offsets * stride].astype(np.int32))

    char_offsets = arrays.lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    loss_turns = np.flatnonzero(pc.equal(turns.field("role"), template.trained_role))
    base_offsets = char_offsets[
        turn_offsets[arrays.owners(turn_offsets)[loss_turns]] * stride
    ]
    start, end = (
        char_offsets[loss_turns * stride + text_idx + step] - base_offsets
        for step in (0, 1)
    )
    return arrays.struct_array(
        formatted=pa.StringArray.from_buffers(len(parts), part_offsets, buffer),
        loss_spans=arrays.list_array(
            arrays.struct_array(start=start, end=end),
            loss_turns.searchsorted(turn_offsets),
        ),
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_type = None

    def iter_parts() -> Iterator[dict]:
        nonlocal id_type
        for batch in batches:
            id_type = batch["conv_id"].type
            for block in arrays.iter_blocks(batch, BLOCK_BYTES):
                yield from block.to_pylist()

    digests = (
        _digest_conversation(*group)
        for group in groupby(iter_parts(), lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, 10_000)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(id_type))


def _digest_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["n_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
