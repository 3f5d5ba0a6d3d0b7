"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit


def fit_probability(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label`` is true.

    The ``features`` columns must be non-null. Falls back to the Laplace-smoothed positive rate if
    ``examples`` does not contain both classes.
    """
    num_examples, num_positive = examples.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if num_positive in (0, num_examples):
        return lit((num_positive + 1) / (num_examples + 2))
    model = LogisticRegression(maxIter=30, regParam=1e-4, tol=1e-5).fit(
        examples.select(
            array_to_vector(array(*features)).alias("features"),
            col(label).cast("double").alias("label"),
        )
    )
    terms = [
        f"{weight!r}D * {name}"
        for weight, name in zip(model.coefficients.tolist(), features)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
