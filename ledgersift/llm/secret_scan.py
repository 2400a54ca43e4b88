"""Detect and redact credentials in text.

Matches of three fixed patterns are always reported. Any other value in a credential context is
scored by ``GuessEstimator`` and reported if it is hard to guess: "password is required" is ignored,
while "password is x7#Kq9!mZ2" is flagged. Scanning runs in a single stage with no shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ledgersift.llm.columns import blockwise_udf, clean_text
from ledgersift.llm.guessing import GuessEstimator

MIN_LOG_GUESSES = 8.0
REDACTED = "[REDACTED]"

# Finding kinds, in tie-break order for findings with the same start offset.
FIXED_KINDS = ("assign", "access", "hex")
GUESSED_KIND = "guess"

_FIXED_PATTERNS = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    r"(AKIA[A-Z0-9]{12,})",
    r"([0-9a-f]{32,})",
)
_MIN_FIXED_VALUE_LENGTH = 8

_SECRET_NAME_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[ _-]?key"
_UNQUOTED_VALUE_PATTERN = r"""[^\s"'`,;()<>\[\]{}]*[^\s"'`,;()<>\[\]{}.:]"""
_VALUE_PATTERN = rf"""(?:"([^"\n]+)"|'([^'\n]+)'|({_UNQUOTED_VALUE_PATTERN}))"""
# Credential contexts: assignments, prose, command-line options, auth headers and URLs.
_CONTEXT_PATTERNS = (
    rf"""(?i)(?:{_SECRET_NAME_PATTERN})\w{{0,16}}["']?[ \t]*(?:=>|[:=]=?)[ \t]*{_VALUE_PATTERN}""",
    rf"(?i)(?:{_SECRET_NAME_PATTERN}) (?:is|was):? {_VALUE_PATTERN}",
    rf"(?i)--(?:{_SECRET_NAME_PATTERN}) +{_VALUE_PATTERN}",
    rf"(?i)(?:\bbearer|authorization: basic) +({_UNQUOTED_VALUE_PATTERN})",
    r"://[^\s/:@]*:([^\s/@\[\]]+)@",
)
# Upper bound on the length of a name in those patterns, including trailing word characters.
_MAX_NAME_LENGTH = 32

# Every pattern above requires one of these, so a single regex pass can filter out other texts.
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_NAME_PATTERN}|bearer|authorization)|://[^/ ]*@|AKIA|[0-9a-f]{{32}}"
)

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long, "
    "log_guesses: double, segments: string>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "log_guesses": pa.float64(),
        "segments": pa.string(),
    }
)


def find_secrets(
    docs: DataFrame,
    ranked_words: Iterable[str] = (),
    min_log_guesses: float = MIN_LOG_GUESSES,
) -> DataFrame:
    """Add ``secrets``, the findings in each full text sorted by start offset (empty for null text).

    Each finding has a ``kind`` and a span from ``start`` to ``end`` in code points. The secret
    itself begins at ``value_start``, since an assignment's span includes the name. Values in a
    credential context also have ``log_guesses`` and the kinds of their lowest-cost ``segments``.

    Args:
        ranked_words: Common words, most frequent first, that make a value easier to guess.
    """
    scanner = _SecretScanner(GuessEstimator(ranked_words), min_log_guesses)

    def scan_block(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), pa.list_(_FINDING_ARROW_TYPE))

    return docs.withColumn(
        "secrets", blockwise_udf(scan_block, _FINDINGS_SCHEMA, 1 << 22)(clean_text())
    )


def redact_secrets(
    docs: DataFrame,
    ranked_words: Iterable[str] = (),
    min_log_guesses: float = MIN_LOG_GUESSES,
) -> DataFrame:
    """Replace every value detected by ``find_secrets`` with ``REDACTED``. Null texts stay null."""
    redact = partial(
        _redact, _SecretScanner(GuessEstimator(ranked_words), min_log_guesses)
    )
    redacted_text = blockwise_udf(redact, "string", 1 << 22)(clean_text())
    return docs.withColumn("text", coalesce(redacted_text, "text"))


class _SecretScanner:
    def __init__(self, estimator: GuessEstimator, min_log_guesses: float):
        self._guesser = estimator
        self._min_log_guesses = min_log_guesses

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return [
            (
                sorted(self._findings(texts[row].as_py()), key=lambda f: f["start"])
                if is_candidate
                else []
            )
            for row, is_candidate in enumerate(candidate_mask)
        ]

    def _findings(self, text: str) -> Iterator[dict]:
        covered = bytearray(len(text))

        def record_finding(kind: str, start: int, value_start: int, end: int) -> dict:
            covered[value_start:end] = b"\1" * (end - value_start)
            return {
                "kind": kind,
                "start": start,
                "end": end,
                "value_start": value_start,
            }

        for kind, pattern in zip(FIXED_KINDS, _FIXED_PATTERNS):
            for match in re.finditer(pattern, text):
                if len(match[1]) >= _MIN_FIXED_VALUE_LENGTH:
                    score = self._price(match[1]) if kind == "assign" else {}
                    yield record_finding(kind, match.start(), *match.span(1)) | score
        for pattern in _CONTEXT_PATTERNS:
            for start, end in _find_value_spans(re.compile(pattern), text):
                if not all(covered[start:end]) and text[start:end] != REDACTED:
                    score = self._price(text[start:end])
                    if score["log_guesses"] >= self._min_log_guesses:
                        yield record_finding(GUESSED_KIND, start, start, end) | score

    def _price(self, value: str) -> dict:
        log_guesses, segments = self._guesser.cheapest(value)
        return {
            "log_guesses": log_guesses,
            "segments": "+".join(segment.kind for segment in segments),
        }


def _find_value_spans(
    context_pattern: re.Pattern, text: str
) -> Iterator[tuple[int, int]]:
    """Yield the span of each value captured by a context pattern.

    A captured value may be the name of the next secret, as in "secret: password: ...", so the end
    of each value is rescanned. Rescanning only the end keeps the scan linear.
    """
    search_pos = 0
    while match := context_pattern.search(text, search_pos):
        start, end = match.span(match.lastindex)
        yield start, end
        search_pos = max(start, end - _MAX_NAME_LENGTH)


def _redact(scanner: _SecretScanner, texts: pa.Array) -> pa.Array:
    """Return redacted texts, with null for unchanged rows to avoid sending them back to the JVM."""
    redacted = [None] * len(texts)
    for row, findings in enumerate(scanner.scan(texts)):
        if findings:
            text, parts, cursor = texts[row].as_py(), [], 0
            for start, end in sorted(
                (finding["value_start"], finding["end"]) for finding in findings
            ):
                if start >= cursor:
                    parts += [text[cursor:start], REDACTED]
                cursor = max(cursor, end)
            redacted[row] = "".join([*parts, text[cursor:]])
    return pa.array(redacted, pa.string())
