"""An actuarial rating model: a GLM refined by credibility-weighted factors.

Claims data has low-cardinality features, such as claim type, and high-cardinality factors, such as procedure or
provider. MLlib's GLM fits the former. Each level of the latter then gets an adjustment estimated from its own
observations, shrunk towards no effect where data is sparse (Ohlsson and Johansson, 2010). Adjustments are lookup
tables built by aggregation and applied by join, so cardinality is not limited by a single machine's memory, and
null or unseen levels get no adjustment.

The training data is scanned once. Rows with identical features and factors are aggregated into one weighted
rating cell, which gives the same fit, and all later passes run over the cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.measures import count_total
from claimloom.operators.joins import checkpoint_for_lookup, salted_lookup
from claimloom.operators.partitioning import HOT_KEY_MIN_SHARE, HotKeys
from claimloom.session import checkpoint_with_metrics


def one_hot_encode(column: Column, categories: Iterable) -> list[Column]:
    """Return one boolean indicator column per category."""
    return [column.eqNullSafe(category) for category in categories]


@dataclass(frozen=True)
class RatingSpec:
    """Specification of a rating model.

    ``features`` are numeric or boolean expressions; nulls are treated as 0. ``factors`` maps each high-cardinality
    column to the weight of its no-effect prior, and is applied in order. Adjustments are additive for the gaussian
    family; for the binomial family they multiply the odds, keeping probabilities in [0, 1]. ``ridge`` is scaled by
    the label's standard deviation. ``fallback`` is the prediction when there is no training data.
    """

    family: Literal["gaussian", "binomial"]
    features: Sequence[Column]
    factors: Mapping[str, float] = field(default_factory=dict)
    ridge: float = 1e-4
    fallback: float = 0.0

    def feature_values(self) -> dict[str, Column]:
        """Return the feature expressions cast to double, keyed by column name."""
        zero = F.lit(0.0)
        return {
            f"_x{index}": F.coalesce(feature.cast("double"), zero)
            for index, feature in enumerate(self.features)
        }

    def adjusted(self, prediction: Column, count: Column | int = 1) -> Column:
        """Apply the joined ``adjustment`` column to a prediction, or to a sum of ``count`` predictions."""
        if self.family == "gaussian":
            return prediction + F.coalesce("adjustment", F.lit(0.0)) * count
        scaled = prediction * F.coalesce("adjustment", F.lit(1.0))
        return count * scaled / (count - prediction + scaled)

    def adjustment(self, prior_weight: float) -> Column:
        """Estimate a factor level's adjustment from its observed and expected totals, shrunk towards no effect."""
        observed = F.sum("observed")
        expected = F.sum("expected")
        row_count = F.sum("rows")
        if self.family == "gaussian":
            return (observed - expected) / (row_count + prior_weight)
        # The prior adds enough pseudo-observations to contribute ``prior_weight`` expected events.
        expected_odds = F.try_divide(expected, row_count - expected)
        return (observed + prior_weight) / (
            (row_count - observed) * expected_odds + prior_weight
        )

    def fit(self, df: DataFrame, label: Column) -> RatingModel:
        """Fit a model that predicts ``label`` from the features and factors in ``df``. Labels must not be null."""
        features = self.feature_values()
        cells, metrics = checkpoint_with_metrics(
            df.withColumns(features)
            .groupBy(*features, *self.factors)
            .agg(
                F.count("*").alias("rows"),
                F.sum(label.cast("double")).alias("observed"),
            ),
            all_rows=count_total("rows"),
        )
        model = self._fit_glm(cells, list(features))
        adjustments = {}
        hot_keys = {}
        cells = cells.select(
            *self.factors,
            "rows",
            "observed",
            (model.base() * F.col("rows")).alias("expected"),
        )
        for factor, prior_weight in self.factors.items():
            cells_by_level = cells.dropna(subset=factor).groupBy(factor)
            lookup_df, factor_metrics = checkpoint_for_lookup(
                cells_by_level.agg(
                    self.adjustment(prior_weight).alias("adjustment"),
                    F.sum("rows").alias("rows"),
                ),
                hot=F.collect_list(
                    F.when(
                        F.col("rows") >= metrics["all_rows"] * HOT_KEY_MIN_SHARE,
                        F.col(factor),
                    )
                ),
            )
            adjustments[factor], hot_keys[factor] = (
                lookup_df.drop("rows"),
                factor_metrics["hot"],
            )
            joined = salted_lookup(cells, adjustments[factor], factor, hot_keys)
            cells = joined.withColumn(
                "expected", self.adjusted(F.col("expected"), F.col("rows"))
            ).drop("adjustment")
        return replace(model, adjustments=adjustments, hot=hot_keys)

    def _fit_glm(self, cells: DataFrame, feature_columns: list[str]) -> RatingModel:
        label_means = cells.groupBy(*feature_columns).agg(
            F.sum("rows").alias("weight"),
            (F.sum("observed") / F.sum("rows")).alias("label"),
        )
        train_df, metrics = checkpoint_with_metrics(
            label_means.select(
                array_to_vector(F.array(*feature_columns)).alias("features"),
                "weight",
                "label",
            ),
            lowest=F.min("label"),
            highest=F.max("label"),
            spread=F.stddev_pop("label"),
        )
        if metrics["lowest"] == metrics["highest"]:
            return RatingModel(
                self, self.fallback if metrics["lowest"] is None else metrics["lowest"]
            )
        penalty = self.ridge * metrics["spread"]
        glm = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=penalty
        ).fit(train_df)
        return RatingModel(self, glm.intercept, glm.coefficients.toArray().tolist())


@dataclass(frozen=True)
class RatingModel:
    """A fitted rating model. With constant labels, ``coefficients`` is empty and ``intercept`` is the prediction."""

    spec: RatingSpec
    intercept: float
    coefficients: Sequence[float] = ()
    adjustments: Mapping[str, DataFrame] = field(default_factory=dict)
    hot: HotKeys = field(default_factory=dict)

    def base(self) -> Column:
        """Return the unadjusted GLM prediction as an arithmetic expression over the feature columns."""
        terms = (
            F.col(f"_x{index}") * coefficient
            for index, coefficient in enumerate(self.coefficients)
        )
        linear_predictor = sum(terms, F.lit(float(self.intercept)))
        return (
            1 / (1 + F.exp(-linear_predictor))
            if self.coefficients and self.spec.family == "binomial"
            else linear_predictor
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the expected value of the label."""
        features = self.spec.feature_values()
        scored = (
            df.withColumns(features)
            .withColumn("prediction", self.base())
            .drop(*features)
        )
        for factor, lookup_df in self.adjustments.items():
            joined = salted_lookup(scored, lookup_df, factor, self.hot)
            scored = joined.withColumn(
                "prediction", self.spec.adjusted(F.col("prediction"))
            ).drop("adjustment")
        return scored
