"""Logistic regression with a base-rate fallback for empty or single-class training data."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.workspace import checkpoint_with_counts


def fit_logistic_regression(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a model on ``examples`` and return the probability of ``label`` as an expression over ``features``.

    Features must not be null. Scoring is plain arithmetic, so it runs in generated code on any DataFrame
    with the same columns. Regularization decreases as the training set grows. If either class is
    missing, the result is the Laplace-smoothed positive rate.
    """
    feature_cols = [feature.cast("double") for feature in features.values()]
    training, counts = checkpoint_with_counts(
        examples.select(
            F.array(*feature_cols).alias("values"), label.cast("int").alias("label")
        ),
        positives=F.col("label") == 1,
    )
    row_count = counts["rows"]
    positive_count = counts["positives"]
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    # With few features, iteratively reweighted least squares needs a tenth as many passes as gradient methods.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=max(5 / row_count, 0.001), tol=1e-4
    )
    model = estimator.fit(training.withColumn("features", array_to_vector("values")))
    terms = (
        feature * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients.toArray())
    )
    log_odds = sum(terms, F.lit(model.intercept))
    # Round for reproducibility: floating-point sums across partitions vary slightly between runs.
    return F.round(1 / (1 + F.exp(-log_odds)), 8)
