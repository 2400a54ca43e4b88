"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the ``documents``
schema. Results are materialized between stages, so losing an executor only reruns its active tasks.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ledgersift.llm import decontamination, quality, queries, secret_scan, simhash
from ledgersift.plans.inputs import read_table
from ledgersift.sources import storage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Arrow batches can reach 64 MB by default, and the JVM and Python each hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Set the session's Arrow batch size limit before a stage runs, unless already configured."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the documents, then drop those it rejects and those with no words."""
    return quality.fit_quality(docs).keep_good(docs)


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table under ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@_with_arrow_batch_limit
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for changed documents. No rows are dropped."""
    packed_df = docs.select("text", struct("*").alias("original"))
    redacted_df = secret_scan.redact_secrets(packed_df, queries.load_common_words())
    original, text = col("original"), col("text")
    updated = original.withField("text", text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(text != original["text"], updated).otherwise(original)
    return redacted_df.select(row.alias("row")).select("row.*")


@_with_arrow_batch_limit
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ids, plus digests of the ids and of the decoded text."""
    return queries.encode_and_digest(docs).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = storage.materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
