"""Weighted least squares per group, from cross products aggregated in a single pass."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf, when

from labourscope.functions.weighted import alias_expressions

# Regressors whose correlation matrix has an eigenvalue below this count as linearly dependent.
_SINGULARITY_TOLERANCE = 1e-10


def _solve_normal_equations(
    cross_products: np.ndarray, num_variables: int
) -> np.ndarray | None:
    """Return slopes and R squared from upper-triangle cross products of (1, regressors, outcome)."""
    moments = np.zeros((num_variables, num_variables))
    moments[np.triu_indices(num_variables)] = cross_products
    moments = (moments + np.triu(moments, 1).T) / moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    if np.diag(covariance).min() <= 0:
        return None
    stddev = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddev, stddev)
    corr_xx = correlation[:-1, :-1]
    corr_xy = correlation[:-1, -1]
    if np.linalg.eigvalsh(corr_xx)[0] < _SINGULARITY_TOLERANCE:
        return None
    standardized_coefs = np.linalg.solve(corr_xx, corr_xy)
    return np.append(
        standardized_coefs * stddev[-1] / stddev[:-1], standardized_coefs @ corr_xy
    )


def weighted_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    regressors: Mapping[str, str],
    min_rows: int,
) -> DataFrame:
    """Fit the outcome on an intercept and the regressors, all SQL expressions, weighted by `fexp`.

    Returns `sample_rows`, `<name>_coef` for each regressor and `r_squared`. The fit is null with
    too few rows, a constant outcome or collinear regressors. Centre values near 0 for numerical
    stability.
    """
    variables = {"constant": "1D", **regressors, "outcome": outcome}
    pairs = combinations_with_replacement(variables, 2)
    moments_df = (
        df.selectExpr(
            *keys,
            "fexp",
            *(f"double({sql}) AS {name}" for name, sql in variables.items()),
        )
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                sample_rows="count(*)",
                products=f"array({', '.join(f'sum(fexp * {a} * {b})' for a, b in pairs)})",
                all_vary=" AND ".join(
                    f"min({name}) < max({name})" for name in list(variables)[1:]
                ),
            )
        )
    )
    num_variables = len(variables)

    @pandas_udf("array<double>")
    def solve(products: pd.Series) -> pd.Series:
        return products.map(
            lambda upper_triangle: _solve_normal_equations(
                upper_triangle, num_variables
            )
        )

    fit = when(expr(f"all_vary AND sample_rows >= {min_rows}"), solve("products"))
    result_cols = [*(f"{name}_coef" for name in regressors), "r_squared"]
    return moments_df.withColumn("fit", fit).selectExpr(
        *keys,
        "sample_rows",
        *(f"fit[{i}] AS {name}" for i, name in enumerate(result_cols)),
    )
