"""Linear and logistic models that are fitted with MLlib and applied as column expressions."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The last digits of floating-point sums depend on task order. Rounding the coefficients well
# above that noise makes scores reproducible.
_COEFFICIENT_DIGITS = 5


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


def _fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator_cls: type[Estimator],
    baseline_fn: Callable[[float, int], float],
) -> LinearModel:
    """Fit a model on the rows with a non-null ``label``.

    Constant features are dropped, since their weights would reflect only rounding noise. If no
    features remain or the label is constant, return an intercept-only model, with ``baseline_fn``
    computing the intercept from the label sum and count.
    """
    examples = examples.dropna(subset="label").select("label", *feature_cols).persist()
    try:
        varies_exprs = (
            F.expr(f"min({name}) < max({name}) AS {name}") for name in examples.columns
        )
        label_sum, count, varies = examples.agg(
            F.zeroifnull(F.sum("label")), F.count("*"), F.struct(*varies_exprs)
        ).first()
        feature_cols = [feature for feature in feature_cols if varies[feature]]
        if not (feature_cols and varies["label"]):
            return LinearModel(baseline_fn(label_sum, count))
        vectors = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(examples)
        model = estimator_cls(regParam=1 / count).fit(vectors)
    finally:
        examples.unpersist()
    weights = (
        round(float(weight), _COEFFICIENT_DIGITS) for weight in model.coefficients
    )
    intercept = round(model.intercept, _COEFFICIENT_DIGITS)
    return LinearModel(intercept, dict(zip(feature_cols, weights, strict=True)))


def fit_logistic(examples: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit lightly regularized logistic regression to a 0/1 ``label``. Features must not be null."""

    def smoothed_log_odds(positives: float, count: int) -> float:
        return math.log((positives + 1) / (count - positives + 1))

    return _fit(examples, feature_cols, LogisticRegression, smoothed_log_odds)


def fit_linear(examples: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit lightly regularized least squares to a numeric ``label``. Features must not be null."""

    def mean(label_sum: float, count: int) -> float:
        return label_sum / max(count, 1)

    return _fit(examples, feature_cols, GeneralizedLinearRegression, mean)
