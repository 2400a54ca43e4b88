"""Logistic regression, the baseline model for the random forest.

A saved model is a folder with a JSON configuration and ``model_terms.parquet``, which has a row for
the intercept and for each category and numeric feature. Scoring uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from operator import mul
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, covar_pop, exp, lit, when

from ledgersift.functions.risk import DEFAULT_THRESHOLD
from ledgersift.models import config
from ledgersift.models.encoding import (
    MAX_CATEGORIES,
    Category,
    FeatureEncoding,
    ScalingParams,
)
from ledgersift.reporting import log
from ledgersift.schema import require_columns
from ledgersift.sources.frames import iter_bounded_rows, create_small_df

MAX_ITERATIONS = 200
ROWS_PER_TASK = 100_000

TERMS_TABLE = "model_terms.parquet"
TERMS_SCHEMA = (
    "term_no bigint, source_column string, category string, "
    "center double, spread double, limit double, coefficient double"
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model.

    Attributes:
        coefficients: In the same order as ``encoding.names()``.
        objective: Final value of the training objective; not persisted when the model is saved.
    """

    encoding: FeatureEncoding
    coefficients: Sequence[float]
    intercept: float
    objective: float | None = None

    def terms(self) -> dict[str, float]:
        """Return the intercept and the coefficient of each category and standardised feature."""
        return {
            "intercept": self.intercept,
            **dict(zip(self.encoding.names(), self.coefficients)),
        }

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``ml_score`` to a batch or streaming DataFrame; null if a numeric feature is null."""
        return self._with_probability(transactions, "ml_score")

    def predict(self, df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``predicted`` class."""
        predicted = (col("probability") >= threshold).cast("int")
        return self._with_probability(df, "probability").withColumn(
            "predicted", predicted
        )

    def save(self, spark: SparkSession, folder: str, threshold: float) -> None:
        """Write the terms table, including encoding and scaling, and the configuration."""
        encoding = self.encoding
        no_scaling = (None, None, None)
        term_specs = [
            (None, None, *no_scaling),
            *((*category, *no_scaling) for category in encoding.categories),
        ]
        term_specs += [(name, None, *scale) for name, scale in encoding.scales.items()]
        weights = [self.intercept, *self.coefficients]
        rows = [(idx, *spec, weights[idx]) for idx, spec in enumerate(term_specs)]
        create_small_df(spark, rows, TERMS_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/{TERMS_TABLE}"
        )
        config.write_config(
            spark, folder, threshold, encoding.categorical, list(encoding.scales)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in ``folder``."""
        model_config = config.read_config(spark, folder)
        terms_df = spark.read.schema(TERMS_SCHEMA).parquet(f"{folder}/{TERMS_TABLE}")
        max_terms = 1 + MAX_CATEGORIES + len(model_config["numerical"])
        intercept, *terms = sorted(iter_bounded_rows(terms_df, max_terms, "terms"))
        categories = [Category(*term[1:3]) for term in terms if term[2] is not None]
        scales = {
            term[1]: ScalingParams(*term[3:6]) for term in terms if term[2] is None
        }
        encoding = FeatureEncoding(model_config["categorical"], categories, scales)
        return cls(encoding, [term[-1] for term in terms], intercept[-1])

    def _with_probability(self, df: DataFrame, output_column: str) -> DataFrame:
        encoding = self.encoding
        feature_columns = [*encoding.categorical, *encoding.scales]
        require_columns(df.columns, feature_columns, "the data to score")
        numeric_weights = self.coefficients[len(encoding.categories) :]
        margin = self.intercept + sum(
            map(mul, encoding.standardised().values(), numeric_weights)
        )
        weight_columns = {
            column: f"_weight_{column}" for column in encoding.categorical
        }
        for column, weight_column in weight_columns.items():
            category_weights = zip(encoding.categories, self.coefficients)
            weights = [
                weight
                for category, weight in category_weights
                if category.column == column
            ]
            df = encoding.with_looked_up(df, column, weights, weight_column)
            margin += coalesce(weight_column, lit(0.0))
        return df.withColumn(output_column, 1 / (1 + exp(-margin))).drop(
            *weight_columns.values()
        )


def fit_logistic(
    df: DataFrame,
    encoding: FeatureEncoding,
    label_column: str = "is_fraud",
    balanced: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression.

    Minimises the summed logistic loss plus half the sum of squared coefficients, excluding the
    intercept. If ``balanced``, rows are weighted so that both classes have the same total weight.
    Logs a warning if the fit reaches ``max_iterations``.
    """
    scaled_features = encoding.standardised()
    covariances = array(
        *(covar_pop(x, y) for x in scaled_features for y in scaled_features)
    )
    stats_df = df.withColumns(scaled_features).agg(
        count("*"), F.sum(label_column), covariances
    )
    row_count, positive_count, covariance_values = stats_df.first()
    if not row_count:
        raise ValueError("there are no rows to learn from")
    weight = (
        _balanced_class_weight(col(label_column), row_count, positive_count)
        if balanced
        else lit(1.0)
    )
    axes = _principal_axes(
        np.reshape(covariance_values, (len(scaled_features), -1)), row_count
    )
    # Spark minimises the mean loss, not the sum, so divide the penalty by the row count too.
    estimator = LogisticRegression(
        labelCol=label_column,
        weightCol="weight",
        family="binomial",
        regParam=1 / row_count,
        standardization=False,
        maxIter=max_iterations,
    )
    rotated_features = [
        sum(map(mul, scaled_features.values(), axis)) for axis in axes.tolist()
    ]
    # Every iteration is a Spark job, so coalesce to avoid the overhead of small partitions.
    train_df = encoding.with_features(
        df.coalesce(ceil(row_count / ROWS_PER_TASK)), rotated_features
    )
    model = estimator.fit(train_df.withColumn("weight", weight))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The regression has not converged after %d iterations", max_iterations
        )

    category_coefficients, axis_coefficients = np.split(
        model.coefficients.toArray(), [-len(axes)]
    )
    coefficients = np.append(category_coefficients, axis_coefficients @ axes).tolist()
    objective = row_count * model.summary.objectiveHistory[-1]
    return LogisticModel(encoding, coefficients, model.intercept, objective)


def _principal_axes(covariances: np.ndarray, row_count: int) -> np.ndarray:
    """Return the principal axes that decorrelate the standardised numeric features.

    Balances before and after a payment are nearly collinear, which slows convergence. Rotating
    the features changes neither the loss nor the penalty, and roughly halves the number of passes.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    # Spark divides a feature's penalty by its variance, so a zero-variance axis would stall the fit.
    return (
        eigenvectors.T
        if row_count * eigenvalues.min() >= 1
        else np.eye(len(eigenvalues))
    )


def _balanced_class_weight(
    label: Column, row_count: int, positive_count: int
) -> Column:
    num_classes = (positive_count > 0) + (positive_count < row_count)
    return (
        row_count
        / num_classes
        / when(label == 1, positive_count).otherwise(row_count - positive_count)
    )
