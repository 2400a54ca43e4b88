"""Validation, filtering and profiling of labelled transactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from ledgersift.functions.numbers import safe_divide
from ledgersift.schema import FEATURE_COLUMNS, NUMERIC_COLUMNS, require_columns

CLASS_NAMES = {0: "Legit", 1: "Fraud"}


def require_labelled_columns(labelled: DataFrame) -> DataFrame:
    """Return the input unchanged, or raise an error naming missing id, feature or label columns."""
    require_columns(
        labelled.columns, ["row_id", *FEATURE_COLUMNS, "is_fraud"], "the labelled data"
    )
    return labelled


def class_sizes(df: DataFrame, label_col: str = "is_fraud") -> dict[int, int]:
    """Return the row counts for labels 0 and 1, omitting empty classes."""
    return dict(
        df.filter(col(label_col).isin(0, 1)).groupBy(label_col).count().collect()
    )


def require_both_classes(sizes: Mapping[int, int]) -> None:
    """Raise ``ValueError`` unless both fraud and legitimate rows are present."""
    for label, class_name in ((1, "fraud"), (0, "legitimate")):
        if not sizes.get(label):
            raise ValueError(
                f"the labelled data has no {class_name} rows (is_fraud = {label})"
            )


def labelled_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return labelled.filter(col("is_fraud").isin(0, 1))


def filter_usable_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows with a valid label and all five numeric features, for training or testing."""
    return labelled_rows(require_labelled_columns(labelled)).dropna(
        subset=NUMERIC_COLUMNS
    )


def label_distribution(labelled: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Return the count and share of each non-null label, with the overall fraud ratio."""
    counts = labelled.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    fraud_count = when(col(label_col) == 1, col("count"))
    totals = counts.agg(
        struct(F.sum("count").alias("rows"), F.sum(fraud_count).alias("frauds"))
    )
    total_rows = col("totals.rows")
    total_frauds = col("totals.frauds")
    counts_with_totals = counts.withColumn("totals", totals.scalar())
    return counts_with_totals.select(
        label_col,
        col("count").alias("txn_count"),
        total_rows.alias("labelled_rows"),
        (col("count") / total_rows).alias("label_share"),
        safe_divide(total_frauds, total_rows).alias("fraud_ratio"),
    ).orderBy(label_col)


def class_counts(
    df: DataFrame, group_col: str = "split", label_col: str = "is_fraud"
) -> DataFrame:
    """Return total and per-class counts and the fraud ratio by ``group_col``, plus an 'all' row."""
    counts = df.groupBy(group_col).agg(
        count_if(col(label_col) == 1).alias("frauds"),
        count_if(col(label_col) == 0).alias("legit"),
    )
    fraud_count = F.sum("frauds")
    legit_count = F.sum("legit")
    summary = counts.rollup(group_col).agg(
        (fraud_count + legit_count).alias("txn_count"),
        fraud_count.alias("frauds"),
        legit_count.alias("legit"),
        safe_divide(fraud_count, fraud_count + legit_count).alias("fraud_ratio"),
    )
    return summary.fillna({group_col: "all"})


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and null and non-null counts."""
    total_rows = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            total_rows.alias("total_rows"),
            count(df[name]).alias("non_null_rows"),
            (total_rows - count(df[name])).alias("null_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
