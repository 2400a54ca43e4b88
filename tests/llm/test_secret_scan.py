"""Tests for secret detection and guess cost estimation. All credentials here are fake."""

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from ledgersift.llm import guessing, queries, secret_scan
from ledgersift.llm.guessing import GuessEstimator
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    add_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "ſecret",
        "api_key",
        "APIKEY",
        "token",
        " ",
        "=",
        ":",
        '"',
        "\n",
    ),
    *("AKIA", "EXAMPLE0", "0123456789abcdef", "x", "é", "😀"),
]


def find_fixed_format_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    for kind, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)):
        matches = (
            match for match in re.finditer(pattern, text) if len(match[0]) >= min_length
        )
        spans += [(match.start(), kind, match.end()) for match in matches]
    return [
        f"{secret_scan.FIXED_KINDS[kind]}:{start}:{end}"
        for start, kind, end in sorted(spans)
    ]


def test_query_reports_all_fixed_format_findings(spark, tmp_path):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_doc_id(queries.secret_findings(spark, str(tmp_path)))
    for text, row in zip(texts, rows, strict=True):
        spans = find_fixed_format_spans(text or "")
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert re.findall("(?:assign|access|hex)[:0-9]+", row["spans"]) == spans
        for kind in secret_scan.FIXED_KINDS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    for kind in (*secret_scan.FIXED_KINDS, secret_scan.GUESSED_KIND):
        assert any(kind in row["spans"] for row in rows)


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon1987", ["word", "date"]),
        ("24.12.1999", ["date"]),
        ("xq7xq7xq7xq7", ["repeat"]),
        ("asdfghjk", ["walk"]),
        ("dragonZ8k2qwerty", ["word", "brute", "walk"]),
    ],
)
def test_segments_values_by_pattern(value, kinds):
    assert [
        segment.kind for segment in GuessEstimator(["dragon"]).cheapest(value)[1]
    ] == kinds


def test_finds_minimum_cost_segmentation():
    estimator = GuessEstimator(["dragon", "drag", "gone"])
    rng = random.Random(1)

    def reference_min_cost(value):
        patterns = list(estimator.patterns(value))

        @cache
        def min_suffix_cost(start):
            steps = [
                (pattern.end, pattern.cost)
                for pattern in patterns
                if pattern.start == start
            ]
            for end in range(start + 1, len(value) + 1):
                steps.append(
                    (end, sum(map(guessing.brute_force_cost, value[start:end])))
                )
            return min(
                (
                    cost + guessing.SEGMENT_COST + min_suffix_cost(end)
                    for end, cost in steps
                ),
                default=0,
            )

        return min_suffix_cost(0) - guessing.SEGMENT_COST

    for _ in range(300):
        value = "".join(
            rng.choices(["Drag", "on", "e", "19", "87", "qwe", "11", "!", "İ"], k=7)
        )
        cost, segments = estimator.cheapest(value)
        assert cost == pytest.approx(reference_min_cost(value))
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


def test_redacts_secrets_and_keeps_low_entropy_values(spark):
    redactions = {
        "é password is x7#Kq9!mZ2.": "é password is [REDACTED].",
        "db://app:Zr4$w9Lq1x@host/name": "db://app:[REDACTED]@host/name",
        "run --passphrase 'k8 Vq2 zz91 Lm' now": "run --passphrase '[REDACTED]' now",
        "Authorization: Bearer q8Zk3vN1xT7r": "Authorization: Bearer [REDACTED]",
        f'token = "{"0f" * 20}" ok': 'token = "[REDACTED]" ok',
        "password=Qz8k3vN1#x7!Lp next": "password=[REDACTED] next",
        "secret: changeme": "secret: [REDACTED]",
        "pwd=" + "k3Z" * 3 + "9qL2x" + "a" * 30_000: "pwd=[REDACTED]",
    }
    low_entropy_texts = [
        "A password is required.",
        "pwd: xxxxxxxxxxxx",
        "the secret is patience",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, *low_entropy_texts]
    docs = add_conflicting_columns(
        documents(spark, [*redactions, *clean_texts]), "secrets"
    )
    redacted_df = secret_scan.redact_secrets(docs, queries.load_common_words())
    assert redacted_df.columns == docs.columns
    assert collect_by_doc_id(redacted_df, "text") == [
        *redactions.values(),
        *clean_texts,
    ]
    assert not any(
        collect_by_doc_id(
            secret_scan.find_secrets(redacted_df, queries.load_common_words()),
            "secrets",
        )
    )
    assert secret_scan.find_secrets(docs.limit(0)).isEmpty()


def test_redacts_secrets_after_key_name_in_value_position(spark):
    redactions = {
        "secret: password: x7#Kq9!mZ2": "secret: [REDACTED]: [REDACTED]",
        "token: secret: k8Vq2zz91Lm": "token: secret: [REDACTED]",
        "the secret is password is x7#Kq9!mZ2": "the secret is password is [REDACTED]",
        "--token --password x7#Kq9!mZ2": "--token --password [REDACTED]",
        "pwd=" * 20_000 + " x7#Kq9!mZ2": "pwd=[REDACTED] [REDACTED]",
    }
    redacted_df = secret_scan.redact_secrets(
        documents(spark, redactions), queries.load_common_words()
    )
    assert collect_by_doc_id(redacted_df, "text") == list(redactions.values())
