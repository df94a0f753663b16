"""Generalized linear models, fitted by MLlib and applied as a plain column expression."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from stockloom.functions.sql import comma_separated, literal
from stockloom.operators.relational import project

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 0.01
_TOLERANCE = 1e-3
# Partial sums merge in nondeterministic order, so a coefficient's low-order bits vary between runs.
_COEFFICIENT_DECIMAL_PLACES = 5


def fit_linear_predictor(
    examples: DataFrame,
    family: str,
    label: str,
    features: Sequence[str],
    weight: str = "1",
) -> str | None:
    """Fit a GLM with the family's canonical link and return its linear predictor as SQL.

    The ridge penalty allows fitting on small training sets. Logs a warning and returns None only
    if there are no examples or the label is constant.
    """
    training_df = project(
        examples,
        label=f"double({label})",
        weight=f"double({weight})",
        features=f"array({comma_separated(f'double({feature})' for feature in features)})",
    ).persist()
    try:
        example_count, has_label_variance = training_df.selectExpr(
            "count(*)", "min(label) < max(label)"
        ).first()
        if not has_label_variance:
            log.warning(
                "no model of %s: none of the %d examples differ in it",
                label,
                example_count,
            )
            return None
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=_TOLERANCE
        ).fit(training_df.withColumn("features", array_to_vector("features")))
    finally:
        training_df.unpersist()
    terms = zip([model.intercept, *model.coefficients], ["1", *features], strict=True)
    weighted_terms = (
        f"{literal(round(float(coefficient), _COEFFICIENT_DECIMAL_PLACES))} * double({feature})"
        for coefficient, feature in terms
    )
    return f"({' + '.join(weighted_terms)})"
