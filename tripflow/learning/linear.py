"""Linear and logistic models, fitted with MLlib and applied as plain column expressions.

Rows with identical features are first aggregated into one weighted example. With binned features, the trips are
scanned once and the cost of the fit itself does not grow with the row count. No sampling is used, so results are
independent of row order and partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.scratch import ScratchDir

_RIDGE_PENALTY = 1e-3
# Floating-point sums vary slightly with summation order, so round coefficients well above that noise level.
_DECIMALS = 7


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Sequence[float]

    def score(self, features: Sequence[Column]) -> Column:
        """Return the prediction, or the log-odds for a logistic model. Null features are treated as 0."""
        terms = (
            weight * _null_to_zero(feature)
            for weight, feature in zip(self.weights, features)
            if weight
        )
        return reduce(add, terms, F.lit(self.intercept))


def fit_linear(
    df: DataFrame, features: Sequence[Column], label: Column, intercept: bool = True
) -> LinearModel:
    """Fit a ridge regression. The model predicts 0 if `df` is empty, or the label's value if it is constant."""
    return _fit(df, features, label, "gaussian", intercept)


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label. If only one class is present, it gets a probability of 0.99."""
    return _fit(df, features, label, "binomial", True)


def _fit(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    intercept: bool,
) -> LinearModel:
    feature_names = [f"x{i}" for i in range(len(features))]
    labelled = df.select(*map(_null_to_zero, features), label.cast("double")).toDF(
        *feature_names, "label"
    )
    aggregated = labelled.groupBy(*feature_names).agg(
        F.avg("label").alias("label"), F.count("*").alias("rows")
    )
    with ScratchDir(df.sparkSession) as scratch:
        examples = scratch.keep(aggregated)
        variation_checks = (
            F.expr(f"min({name}) < max({name})") for name in (*feature_names, "label")
        )
        label_mean, *feature_varies, label_varies = examples.agg(
            F.expr("sum(label * rows) / sum(rows)"), *variation_checks
        ).first()
        # Drop constant features, which would make the normal equations singular.
        selected_features = [
            name for name, varies in zip(feature_names, feature_varies) if varies
        ]
        if not (selected_features and label_varies):
            return LinearModel(
                _baseline_intercept(label_mean, family), [0.0] * len(feature_names)
            )
        training_data = examples.select(
            array_to_vector(F.array(*selected_features)).alias("features"),
            "label",
            "rows",
        )
        regression = GeneralizedLinearRegression(
            family=family, fitIntercept=intercept, regParam=_RIDGE_PENALTY
        )
        model = regression.setWeightCol("rows").fit(training_data)
    weights = dict(
        zip(selected_features, model.coefficients.toArray().round(_DECIMALS).tolist())
    )
    return LinearModel(
        round(model.intercept, _DECIMALS),
        [weights.get(name, 0.0) for name in feature_names],
    )


def _baseline_intercept(label_mean: float | None, family: str) -> float:
    if label_mean is None:
        return 0.0
    if family == "gaussian":
        return round(label_mean, _DECIMALS)
    probability = min(max(label_mean, 0.01), 0.99)
    return round(math.log(probability / (1 - probability)), _DECIMALS)


def _null_to_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
