"""End-to-end tests for the corpus pipeline."""

import subprocess
import sys

import pytest
import tokenizers
from pyspark import cloudpickle

import corpus_pipeline
from ledgersift.llm import queries
from ledgersift.llm.tokenizer import Tokenizer, get_vocabulary_path
from tests.llm.made_up import generate_prose, add_conflicting_columns
from tests.support import create_df, collect_dicts

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_prose(25, seed=-1)

# Synthetic test data, including the password and the corrupted text.
INJECTED_TEXTS = {
    100: None,
    101: "BUY!! NOW!! " * 50,
    102: generate_prose(3000, seed=102),
    103: generate_prose(3000, seed=102) + " Thanks.",
    104: f"{generate_prose(50, seed=104)} {BENCHMARK_ITEM} {generate_prose(50, seed=204)}",
    105: f"{generate_prose(50, seed=105)} password=k8Vq2zz91Lm {generate_prose(50, seed=205)}",
}


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "made up", text and len(text)) for doc_id, text in texts
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "fingerprint", "original", "row"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_prose(100, seed=doc_id + 2) for doc_id in range(40)}
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean_texts.items(), *INJECTED_TEXTS.items(), (0, clean_texts[0])],
    )
    rows = collect_dicts(corpus_pipeline.run(spark, data_dir))

    expected = {
        **clean_texts,
        102: INJECTED_TEXTS[102],
        105: INJECTED_TEXTS[105].replace("k8Vq2zz91Lm", "[REDACTED]"),
    }
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path(queries.WORD_TOKENIZER)
    )
    assert sorted(row["doc_id"] for row in rows) == list(expected)
    for row in rows:
        text = expected[row["doc_id"]]
        assert row["token_ids"] == hf_tokenizer.encode(text).ids and row[
            "n_chars"
        ] == len(text)
        assert row["fingerprint"] == row["original"] == row["row"] == "extra"


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    docs = queries.read_documents(spark, data_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir).dtypes == docs.dtypes
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_executors_do_not_need_package_installed():
    unpickle_code = "import pickle, sys; sys.modules['ledgersift'] = None; pickle.load(sys.stdin.buffer)"
    pickled_tokenizer = cloudpickle.dumps(
        Tokenizer(get_vocabulary_path(queries.WORD_TOKENIZER))
    )
    subprocess.run(
        [sys.executable, "-c", f"{unpickle_code}.split(['a'])"],
        input=pickled_tokenizer,
        check=True,
    )


def test_error_names_missing_tokenizer_dir_variable(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        queries.load_common_words()
