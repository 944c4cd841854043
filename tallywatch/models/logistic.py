"""Logistic regression, trained with MLlib and applied as a plain column expression."""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tallywatch.functions.measures import total

# Gradients are summed in task completion order, which adds floating-point noise. Rounding the
# fitted coefficients keeps the model deterministic.
DECIMALS = 4
MAX_ITERATIONS = 50


def fit_logistic(
    train_df: DataFrame,
    label_col: str,
    features: Sequence[Column],
    penalty: float,
    copies: str | None = None,
) -> Column:
    """Fit a logistic regression and return the positive-class probability as an expression over ``features``.

    Features must be non-null. ``copies`` names an optional frequency weight column. ``train_df`` is
    scanned more than once, so pass a materialized DataFrame. If either class is missing, training is
    skipped and every row gets the smoothed base rate.
    """
    vectors = train_df.select(
        col(label_col).cast("double").alias("label"),
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        (col(copies) if copies else lit(1)).alias("copies"),
    )
    num_examples, num_positives = vectors.agg(
        total("copies"), total("copies", col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(
        regParam=penalty, maxIter=MAX_ITERATIONS, tol=1e-5, weightCol="copies"
    ).fit(vectors)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"logistic regression had not converged after {MAX_ITERATIONS} steps",
            stacklevel=2,
        )
    weights = model.coefficients.toArray().round(DECIMALS).tolist()
    margin = round(model.intercept, DECIMALS) + sum(
        w * feature for w, feature in zip(weights, features)
    )
    return 1 / (1 + exp(-margin))
