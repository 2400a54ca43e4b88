"""Queries that profile, sample, split and encode the labelled transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.models.encoding import FeatureEncoding
from ledgersift.operators import labels, sampling
from ledgersift.plans.inputs import read_table
from ledgersift.reporting import report


def labelled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled data's row count and each column's data type and null count."""
    return labels.profile(_read_labelled(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each label to show the class imbalance."""
    return labels.label_distribution(_read_labelled(spark, data_dir))


def sample_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 200,000 rows, capped at half the input."""
    sample_df = sampling.sample_rows(_read_labelled(spark, data_dir), max_share=0.5)
    report({"Labels in the sample": labels.label_distribution(sample_df)})
    return sample_df


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split, stratified by fraud label."""
    split_df = sampling.stratified_split(_read_labelled(spark, data_dir))
    report({"Sides of the split": labels.class_counts(split_df)})
    return split_df.select("row_id", "is_fraud", "split")


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every fraudulent transaction and randomly sample five legitimate ones for each."""
    labelled_df = _read_labelled(spark, data_dir)
    undersampled_df = sampling.undersample(labelled_df)
    before_df, after_df = (
        labels.label_distribution(df) for df in (labelled_df, undersampled_df)
    )
    report({"Before undersampling": before_df, "After undersampling": after_df})
    return undersampled_df


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode holdout transactions using categories and scaling fitted on the labelled data."""
    encoding = FeatureEncoding.learn(_read_labelled(spark, data_dir))
    feature_exprs = {
        "type_indicators": encoding.indicators("txn_type"),
        **encoding.standardised(),
    }
    encoded_df = read_table(spark, data_dir, "holdout_scores").withColumns(
        feature_exprs
    )
    return encoded_df.select("holdout_id", *feature_exprs)


def _read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_transactions")
