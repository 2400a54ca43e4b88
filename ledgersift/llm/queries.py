"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents``, ``benchmark``, ``labels``, ``embeddings`` and ``conversations``.
Vocabularies are read from the directory set by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from ledgersift.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from ledgersift.llm.columns import clean_text
from ledgersift.llm.tokenizer import Tokenizer, load_ranked_words, get_vocabulary_path
from ledgersift.operators.skew import ensure_min_parallelism
from ledgersift.plans.inputs import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"

CONTEXT_TOKENS = 512


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item, and its largest overlap."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.report_contamination(
        read_documents(spark, data_dir), benchmark
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the unlabelled corpus."""
    docs = read_documents(spark, data_dir)
    meets_threshold = col("quality_score") >= quality.THRESHOLD
    scored = quality.fit_quality(docs).score(docs)
    return scored.select("doc_id", "quality_score", meets_threshold.alias("keep"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_and_digest(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    vocabulary = language.Vocabulary.read(get_vocabulary_path(MULTILINGUAL_PIECES))
    predicted = language.fit_language_model(docs.filter(~held_out), vocabulary).predict(
        docs
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of fixed-pattern secrets, plus all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    scanned = secret_scan.find_secrets(
        read_documents(spark, data_dir), load_common_words()
    )
    fixed_kinds = secret_scan.FIXED_KINDS
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        sha2(format_spans(filter_by_kind(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.log_guesses").alias("max_log_guesses"),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in 512 tokens."""
    docs = read_documents(spark, data_dir)
    tokenizer = Tokenizer(get_vocabulary_path(BYTE_TOKENIZER))
    return token_counts.count_tokens(docs, tokenizer, [CONTEXT_TOKENS]).select(
        "doc_id",
        octet_length(clean_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col("fits")[0]["n_chars"].alias("chars_within_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of one of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and group within its label, at cosine similarity >= 0.98."""
    return embedding_dedup.group_similar_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def find_simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def load_common_words() -> list[str]:
    """Load the frequent words used to identify easily guessed values."""
    return load_ranked_words(get_vocabulary_path(WORD_TOKENIZER))


def encode_and_digest(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and SHA-256 digests for verifying a shard.

    ``ids_sha256`` hashes the ids as little-endian unsigned 32-bit integers, and ``decoded_sha256``
    hashes the decoded text as UTF-8.
    """
    tokenizer = Tokenizer(get_vocabulary_path(WORD_TOKENIZER))
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2("token_bytes", 256),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    encoded = bpe.encode_and_decode(docs, tokenizer)
    return encoded.withColumns(digests).drop("token_bytes", "decoded_text")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids get no fold and are excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds
