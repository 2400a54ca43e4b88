"""Tests for BPE and prefix token counts against the Hugging Face tokenizers library."""

import json
import random
import struct
import unicodedata
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql.functions import col

from ledgersift.llm import bpe, queries, token_counts
from ledgersift.llm.tokenizer import Tokenizer, get_vocabulary_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, values

FRAGMENTS = " |  |\n|\n\n|\x1c|\x85|\xa0|'|re|'ll|'ve|a|aaaa|the|ing|=|!|12|é|é|Σ|İ|日本|😀".split(
    "|"
) + [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]


def generate_fuzz_texts(count):
    rng = random.Random(1)
    short_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]
    return [
        *short_texts,
        "a" * 255,
        "a" * 256,
        "ab" * 300 + " x",
        "=" * 700,
        " " * 400 + "x",
    ]


def load(name):
    path = get_vocabulary_path(name)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def encode_with_library(hf_tokenizer, texts):
    encodings = hf_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def either(request):
    return load(request.param)


@pytest.fixture(scope="module")
def verbatim():
    return load(queries.BYTE_TOKENIZER)


def test_encode_and_decode_match_reference(spark, either):
    tokenizer, hf_tokenizer = either
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(1000)
    docs = add_conflicting_columns(documents(spark, texts), "token_ids", "decoded_text")
    rows = collect_by_doc_id(bpe.decode(bpe.encode(docs, tokenizer), tokenizer))
    expected_ids = encode_with_library(hf_tokenizer, texts)
    assert [row["token_ids"] for row in rows] == expected_ids
    expected_texts = hf_tokenizer.decode_batch(expected_ids, skip_special_tokens=False)
    assert [row["decoded_text"] for row in rows] == expected_texts
    assert not tokenizer.verbatim or expected_texts == [text or "" for text in texts]
    assert (
        collect_by_doc_id(bpe.encode_and_decode(docs, tokenizer).drop("token_bytes"))
        == rows
    )
    assert bpe.encode_and_decode(docs.limit(0), tokenizer).isEmpty()


def test_round_trip_plan_has_one_python_eval_and_no_shuffle(spark, verbatim):
    plan = get_executed_plan(
        bpe.encode_and_decode(documents(spark, ["a"]), verbatim[0])
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_unicode_splitting_and_normalization_match_reference(either):
    tokenizer, hf_tokenizer = either
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    characters.sort(key=lambda char: unicodedata.category(char) == "Cn")
    texts = [
        "".join(f"q{char}!1{char} " for char in characters[i : i + 20])
        for i in range(0, len(characters), 20)
    ]
    assert bpe.encode_texts(
        tokenizer, pa.array(texts)
    ).to_pylist() == encode_with_library(hf_tokenizer, texts)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, verbatim):
    tokenizer, hf_tokenizer = verbatim
    partial_emoji_ids = hf_tokenizer.encode("😀").ids[:1]
    rows = [(None,), ([64, None, -1, 10**6, 65],), (partial_emoji_ids,)]
    decoded_df = bpe.decode(create_df(spark, "token_ids array<int>", rows), tokenizer)
    assert values(decoded_df, "decoded_text") == ["", "ab", "�"]


def test_encode_treats_invalid_utf8_as_replacement_characters(spark, verbatim):
    tokenizer, hf_tokenizer = verbatim
    encoded_df = bpe.encode(spark.sql("SELECT string(X'61FF62') AS text"), tokenizer)
    assert values(encoded_df, "token_ids") == encode_with_library(hf_tokenizer, ["a�b"])


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    spec = json.loads(
        Path(get_vocabulary_path(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    spec["pre_tokenizer"] = {"type": "Whitespace"}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="known layout"):
        Tokenizer(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="verbatim"):
        token_counts.PrefixCounter(load(queries.WORD_TOKENIZER)[0])


def test_prefix_counts_match_encoding_each_prefix_separately(spark, verbatim):
    tokenizer, hf_tokenizer = verbatim
    texts = generate_fuzz_texts(600)
    budgets = [0, 1, 4]
    docs = token_counts.with_prefix_tokens(documents(spark, texts), tokenizer)
    docs = docs.withColumn(
        "stored_fit", token_counts.max_prefix_length(col("prefix_tokens"), 4)
    )
    rows = collect_by_doc_id(token_counts.count_tokens(docs, tokenizer, budgets))
    for text, row in zip(texts, rows, strict=True):
        prefixes = [text[:end] for end in range(len(text) + 1)]
        counts = list(map(len, encode_with_library(hf_tokenizer, prefixes)))
        assert row["prefix_tokens"] == counts and row["n_tokens"] == counts[-1]
        for budget, fit in zip(budgets, row["fits"], strict=True):
            max_length = max(end for end, count in enumerate(counts) if count <= budget)
            assert fit == {
                "budget": budget,
                "n_chars": max_length,
                "n_tokens": counts[max_length],
            }
        assert row["stored_fit"] == row["fits"][-1]["n_chars"]
    assert any(sorted(row["prefix_tokens"]) != row["prefix_tokens"] for row in rows)


def test_edge_case_texts_are_fully_counted_and_truncated_to_budget(spark, verbatim):
    tokenizer, hf_tokenizer = verbatim
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens", "fits", "truncated_text"
    )
    rows = collect_by_doc_id(token_counts.truncate(docs, tokenizer, 5))
    assert [row["n_tokens"] for row in rows] == list(
        map(len, encode_with_library(hf_tokenizer, EDGE_CASE_TEXTS))
    )
    truncated_ids = encode_with_library(
        hf_tokenizer, [row["truncated_text"] for row in rows]
    )
    assert list(map(len, truncated_ids)) == [row["fits"][0]["n_tokens"] for row in rows]
    assert max(map(len, truncated_ids)) == 5
    assert token_counts.count_tokens(docs.limit(0), tokenizer).isEmpty()
    assert collect_by_doc_id(token_counts.count_tokens(docs, tokenizer), "fits") == [
        []
    ] * len(EDGE_CASE_TEXTS)


def test_query_hashes_and_counts_match_reference_on_sample_corpus(
    spark, tiny_data, verbatim
):
    texts = collect_by_doc_id(queries.read_documents(spark, tiny_data), "text")
    hf_tokenizer = load(queries.WORD_TOKENIZER)[1]
    rows = collect_by_doc_id(queries.bpe_round_trip(spark, tiny_data))
    for row, ids in zip(rows, encode_with_library(hf_tokenizer, texts), strict=True):
        decoded = hf_tokenizer.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"] == sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == sha256(decoded.encode()).hexdigest()

    rows = collect_by_doc_id(queries.token_budgets(spark, tiny_data))
    for row, text, ids in zip(
        rows, texts, encode_with_library(verbatim[1], texts), strict=True
    ):
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(ids))
        assert (
            row["over_limit"]
            == (len(ids) > 512)
            == (row["chars_within_limit"] < len(text))
        )
