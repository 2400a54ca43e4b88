"""Classification metrics derived from a confusion matrix."""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from ledgersift.functions.numbers import safe_divide

# Minimum precision and recall for a 'good' model, and minimum precision for an 'acceptable' one.
GOOD_QUALITY_THRESHOLD = 0.7
ACCEPTABLE_PRECISION = 0.5


class ConfusionMatrix(NamedTuple):
    """Confusion counts with fraud as the positive class. Ratios with a zero denominator are 0."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def of_columns(
        cls, tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn"
    ) -> Self:
        """Build a matrix from the named count columns."""
        return cls(col(tp), col(fp), col(fn), col(tn))

    def of_other_class(self) -> Self:
        """Return the matrix with legitimate transactions as the positive class."""
        return type(self)(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp)

    def positives(self) -> Column:
        """Return the number of actual positives."""
        return self.tp + self.fn

    def flagged(self) -> Column:
        """Return the number of predicted positives."""
        return self.tp + self.fp

    def total(self) -> Column:
        """Return the total row count."""
        return self.tp + self.fp + self.fn + self.tn

    def accuracy(self) -> Column:
        """Return the fraction of correct predictions."""
        return safe_divide(self.tp + self.tn, self.total())

    def quality(self) -> dict[str, Column]:
        """Return precision, recall and F1, keyed by their standard output column names."""
        predicted_positives = self.flagged()
        actual_positives = self.positives()
        return {
            "precision_value": safe_divide(self.tp, predicted_positives),
            "recall_value": safe_divide(self.tp, actual_positives),
            "f1_score": safe_divide(
                2 * self.tp, predicted_positives + actual_positives
            ),
        }


def verdict() -> Column:
    """Rate a model 'good', 'acceptable' or 'retrain' from ``ConfusionMatrix.quality`` columns."""
    precision = col("precision_value")
    recall = col("recall_value")
    return (
        when(
            (precision >= GOOD_QUALITY_THRESHOLD) & (recall >= GOOD_QUALITY_THRESHOLD),
            "good",
        )
        .when(precision >= ACCEPTABLE_PRECISION, "acceptable")
        .otherwise("retrain")
    )
