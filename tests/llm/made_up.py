"""Synthetic documents and helpers for the corpus tests."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df, collect_dicts

_SYLLABLES = "ba do ke li mo nu pa ri sa tu ve zo lan mer tis".split()
_STOP_WORDS = "the of and to in a is it".split()

# Null, blank, punctuation-only, single-character, duplicate, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "a",
    "same text twice",
    "same text twice",
    "İstanbul ΟΔΟΣ 日本語 😀 é \x00 ﻿",
    "word " * 60_000,
    "x" * 20_000,
]


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(count, seed):
    """Generate ``count`` random words, including stop words, grouped into sentences."""
    rng = random.Random(seed)
    stop_words = rng.choices(_STOP_WORDS, k=count)
    tokens = [
        rng.choice([word, word, stop_word])
        for word, stop_word in zip(words(count, seed), stop_words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "a.b", "count")})


def collect_by_doc_id(df, column=None):
    """Collect rows sorted by ``doc_id``, as dicts or as the values of one column."""
    sorted_rows = sorted(collect_dicts(df), key=lambda row: row["doc_id"])
    return [row[column] for row in sorted_rows] if column else sorted_rows
