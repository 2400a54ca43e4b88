"""Feature encoding: one-hot encode categorical columns and standardise numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    transform,
    when,
)

from ledgersift.functions.generators import explode_rows
from ledgersift.schema import NUMERIC_COLUMNS, get_wire_name

# Cardinality is capped because a model has a coefficient per category and is sent to every executor.
MAX_CATEGORIES = 2_000_000

# Robust scaling maps the 10th-90th percentile range to _UNITS_PER_SPAN units, and clips values at
# _MOST_SPANS times that range from the median.
_UNITS_PER_SPAN, _MOST_SPANS = 1000, 200

_ALL_ROWS_KEY = {"column": "", "value": ""}


class Category(NamedTuple):
    """One value of a categorical column, stored as its exact string."""

    column: str
    value: str

    @property
    def name(self) -> str:
        """The one-hot feature name, such as 'type_TRANSFER'."""
        return f"{get_wire_name(self.column)}_{self.value}"


class ScalingParams(NamedTuple):
    """A numeric column's centre (None if it had no values), scale, and optional clipping limit."""

    center: float | None
    spread: float
    limit: float | None = None

    def apply(self, number: Column) -> Column:
        """Centre and scale a column, clipping the result to +/- ``limit`` if set."""
        scaled = (number - lit(self.center)) / self.spread
        if self.limit is None:
            return scaled
        return when(F.abs(scaled) > self.limit, signum(scaled) * self.limit).otherwise(
            scaled
        )


@dataclass(frozen=True)
class FeatureEncoding:
    """An encoding fitted on training data. Null and unseen categories encode as all zeros.

    Attributes:
        categories: Sorted by column, then by value in byte order.
    """

    categorical: Sequence[str]
    categories: Sequence[Category]
    scales: Mapping[str, ScalingParams]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        categorical: Sequence[str] = ("txn_type",),
        numerical: Sequence[str] = NUMERIC_COLUMNS,
        robust: bool = False,
        max_categories: int = MAX_CATEGORIES,
    ) -> Self:
        """Fit the categories and each numeric column's mean and population stddev in one scan.

        Args:
            robust: Scale by quantiles instead, so that extreme outliers cannot stall training.

        Raises:
            ValueError: If there are more than ``max_categories`` categories.
        """
        stats_fn, scale_fn = (
            (_quantiles, _robust_scale) if robust else (_moments, _standard_scale)
        )
        # Explode each row into its category keys, plus a sentinel key for global numeric statistics.
        group_keys = explode_rows(
            *({"column": name, "value": F.col(name)} for name in categorical),
            _ALL_ROWS_KEY,
        )
        is_global = F.col("column") == _ALL_ROWS_KEY["column"]
        stats_expr = array(
            *(stats_fn(when(is_global, F.col(name))) for name in numerical)
        )
        grouped = (
            df.select(group_keys, *numerical)
            .dropna(subset="value")
            .groupBy("column", "value")
        )
        summary = grouped.agg(stats_expr).limit(max_categories + 2).toArrow()
        if len(summary) > max_categories + 1:
            raise ValueError(
                f"{', '.join(categorical)}: more than {max_categories} categories"
            )

        categories = []
        scales = dict.fromkeys(numerical, ScalingParams(None, 1.0))
        for column, value, group_stats in zip(*summary.to_pydict().values()):
            if column == _ALL_ROWS_KEY["column"]:
                scales |= {
                    name: scale_fn(*stats)
                    for name, stats in zip(numerical, group_stats)
                    if stats
                }
            else:
                categories.append(Category(column, value))
        return cls(categorical, sorted(categories), scales)

    def names(self) -> list[str]:
        """Return the feature names in ``features`` vector order."""
        return [*(category.name for category in self.categories), *self.scales]

    def values(self, column: str) -> list[str]:
        """Return the known categories of a column."""
        return [
            category.value for category in self.categories if category.column == column
        ]

    def indicators(self, column: str) -> Column:
        """One-hot encode a column as an array with a 0 or 1 per category."""
        vocabulary = lit(self.values(column)).cast("array<string>")
        return transform(
            vocabulary, lambda value: value.eqNullSafe(F.col(column)).cast("int")
        )

    def standardised(self) -> dict[str, Column]:
        """Return the scaled numeric columns, keyed by ``z_<column>``."""
        return {
            f"z_{name}": scale.apply(F.col(name)) for name, scale in self.scales.items()
        }

    def with_looked_up(
        self,
        df: DataFrame,
        column: str,
        lookup_values: Sequence[float],
        output_col: str,
    ) -> DataFrame:
        """Add ``output_col`` by mapping each category to its lookup value; null if unmatched."""
        lookup_data = {column: pa.array(self.values(column), pa.string())}
        lookup_data[output_col] = pa.array(lookup_values, pa.float64())
        # Small enough to broadcast: at most MAX_CATEGORIES rows.
        lookup_df = broadcast(df.sparkSession.createDataFrame(pa.table(lookup_data)))
        return df.join(lookup_df, column, "left").select(*df.columns, output_col)

    def with_features(self, df: DataFrame, numeric_cols: Sequence[Column]) -> DataFrame:
        """Add ``features`` for ``pyspark.ml``: one-hot vectors, then ``numeric_cols`` (no nulls)."""
        encoded_df, one_hot_cols = df, []
        for column in sorted({category.column for category in self.categories}):
            one_hot_cols.append(f"_indicators_{column}")
            encoded_df = self._with_indicator_vector(
                encoded_df, column, one_hot_cols[-1]
            )
        scaled_cols = {
            f"_number_{index}": col for index, col in enumerate(numeric_cols)
        }
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *scaled_cols], outputCol="features"
        )
        return assembler.transform(encoded_df.withColumns(scaled_cols)).select(
            *df.columns, "features"
        )

    def _with_indicator_vector(
        self, df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        n_categories = len(self.values(column))
        indexed_df = self.with_looked_up(df, column, range(n_categories), "_place")
        # Null and unseen values get an extra last index, which the encoder drops. Providing the
        # cardinality as metadata lets the encoder fit without scanning the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": n_categories + 1}}
        indexed_df = indexed_df.fillna(n_categories, "_place").withMetadata(
            "_place", metadata
        )
        encoder = OneHotEncoder(
            inputCol="_place", outputCol=output_col, dropLast=True
        ).fit(indexed_df)
        return encoder.transform(indexed_df).drop("_place")


def _moments(number: Column) -> Column:
    return array(avg(number), stddev_pop(number))


def _standard_scale(mean: float | None, deviation: float | None) -> ScalingParams:
    return ScalingParams(mean, deviation or 1.0)


def _quantiles(number: Column) -> Column:
    return percentile_approx(number, [0.1, 0.5, 0.9])


def _robust_scale(low: float, median: float, high: float) -> ScalingParams:
    if low == high:
        return ScalingParams(median, 1.0)
    return ScalingParams(
        median, (high - low) / _UNITS_PER_SPAN, float(_UNITS_PER_SPAN * _MOST_SPANS)
    )
