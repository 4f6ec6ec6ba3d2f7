"""Helpers for assembling feature vectors and fitting generalised linear models."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

log = logging.getLogger(__name__)


def feature_vector(expressions: Iterable[str]) -> Column:
    """Assemble SQL expressions into a ``features`` vector. Size metadata saves MLlib a job to infer the size."""
    values = [f"double({expression})" for expression in expressions]
    vector = array_to_vector(expr(f"array({', '.join(values)})"))
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": len(values)}})


def fit_and_predict(
    family: str, train_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Fit a GLM of ``label`` on ``features`` using ``train_df``, and add a ``prediction`` column to ``scoring_df``.

    Use the 'binomial' family for a 0/1 label and 'poisson' for a count. Both need only a few passes over the
    data. If no model can be fitted because the training set is empty or its label is constant, every row gets
    the same prediction: the smoothed mean label.
    """
    row_count, label_varies, label_sum = train_df.selectExpr(
        "count(*)", "min(label) < max(label)", "zeroifnull(sum(label))"
    ).first()
    if not label_varies:
        log.warning(
            "no model is fitted: the %d rows to learn from do not differ in their label",
            row_count,
        )
        return scoring_df.withColumn(
            "prediction", lit((label_sum + 1) / (row_count + 2))
        )
    examples = train_df.select("features", "label").persist()
    try:
        return (
            GeneralizedLinearRegression(family=family, regParam=0.001, tol=0.001)
            .fit(examples)
            .transform(scoring_df)
        )
    finally:
        examples.unpersist()
