"""Robust linear regression for plausibility checks on data with extreme outliers."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from martspark.runtime import materialize

# Residuals below this fraction of the target's scale get squared loss, which keeps the weights finite.
_MIN_RESIDUAL = 1e-3
_CONVERGENCE_TOLERANCE = 5e-4


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    slopes: Mapping[str, float]

    def predict(self) -> Column:
        """Return the predicted value, clamped to the finite double range on overflow."""
        prediction = sum(
            (slope * col(feature) for feature, slope in self.slopes.items()),
            lit(self.intercept),
        )
        return greatest(
            least(prediction, lit(sys.float_info.max)), lit(-sys.float_info.max)
        )


def fit_median_regression(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    *,
    usual_spreads: float = 10.0,
    max_iter: int = 30,
) -> LinearModel | None:
    """Regress ``target`` on a few finite features by least absolute deviations. Return ``None`` for empty input.

    All rows are used. Those more than ``usual_spreads`` interquartile ranges from a column's median are
    downweighted by their squared distance, so outliers cannot dominate the fit. Runs iteratively reweighted
    least squares (IRLS) until convergence, with one aggregation per iteration to sum the normal equations.
    """
    columns = [*features, target]
    quartiles = df.agg(
        *(percentile_approx(column, [0.25, 0.5, 0.75], 1000) for column in columns)
    ).first()
    if quartiles[-1] is None:
        return None
    q1, medians, q3 = np.array(quartiles, dtype=float).T
    scales = np.where(q3 > q1, q3 - q1, np.where(medians != 0, np.abs(medians), 1.0))

    # Apply the damping factor before squaring anything, so even the largest double cannot overflow.
    deviations = [
        col(column) - median for column, median in zip(columns, medians.tolist())
    ]
    dev_scales = list(zip(deviations, scales.tolist()))
    damping = least(
        lit(1.0),
        *(
            try_divide(lit(usual_spreads * scale), F.abs(dev))
            for dev, scale in dev_scales
        ),
    )
    terms = [damping, *(dev * damping / scale for dev, scale in dev_scales)]
    damped_df = materialize(
        df.select(*(term.alias(f"term{i}") for i, term in enumerate(terms))), "damped"
    ).rows
    *x_columns, y_column = damped_df.columns

    coefs = np.zeros(len(x_columns))
    for _ in range(max_iter):
        fitted_expr = " + ".join(
            f"{coef!r}D * {name}" for coef, name in zip(coefs.tolist(), x_columns)
        )
        residual_expr = f"greatest(abs({y_column} - ({fitted_expr})), {_MIN_RESIDUAL}D)"
        weighted_df = damped_df.selectExpr("*", f"term0 / {residual_expr} AS weight")
        sums = weighted_df.selectExpr(
            *(
                f"sum(weight * {x} * {column})"
                for x in x_columns
                for column in damped_df.columns
            )
        )
        equations = np.array(sums.first()).reshape(len(x_columns), -1)
        prev_coefs, coefs = coefs, np.linalg.lstsq(
            equations[:, :-1], equations[:, -1], rcond=1e-9
        )[0].round(9)
        if np.abs(coefs - prev_coefs).max() < _CONVERGENCE_TOLERANCE:
            break

    slopes = coefs[1:] * scales[-1] / scales[:-1]
    intercept = medians[-1] + coefs[0] * scales[-1] - slopes @ medians[:-1]
    return LinearModel(float(intercept), dict(zip(features, slopes.tolist())))
