"""Adjust survey weights by raking to known totals and trimming extreme values."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from labourscope.functions.weighted import alias_expressions
from labourscope.operators.distributions import cumulative_distribution
from labourscope.operators.joins import join_lookup
from labourscope.schemas import DOUBLE, fields

MAX_RAKING_SWEEPS = 1_000_000


def rake(
    cells_df: DataFrame,
    keys: Sequence[str],
    margins: Sequence[str],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Scale `start_weight` into `raked_weight` so its marginal totals match those of `target`.

    `cells_df` has one row per combination of margin categories, so group size depends on the
    cardinality of the questionnaire codes rather than the number of persons.
    """

    def rake_group(pdf: pd.DataFrame) -> pd.DataFrame:
        margin_codes = [pd.factorize(pdf[margin])[0] for margin in margins]
        targets = [np.bincount(codes, pdf["target"]) for codes in margin_codes]
        weights = pdf["start_weight"].to_numpy(copy=True)
        for _ in range(MAX_RAKING_SWEEPS):
            totals = (np.bincount(codes, weights) for codes in margin_codes)
            if all(
                np.allclose(actual, expected, rtol=tolerance, atol=0)
                for actual, expected in zip(totals, targets)
            ):
                return pdf.assign(raked_weight=weights)
            for codes, target in zip(margin_codes, targets):
                weights *= (target / np.bincount(codes, weights))[codes]
        raise ArithmeticError(
            f"Raking does not converge for {pdf[list(keys)].iloc[0].to_dict()}"
        )

    schema = StructType(cells_df.schema.fields + fields(DOUBLE, "raked_weight"))
    return cells_df.groupBy(*keys).applyInPandas(rake_group, schema)


def with_trimmed_weights(
    df: DataFrame, keys: Sequence[str], cap_multiplier: float
) -> DataFrame:
    """Add `final_weight = min(cap, factor * fexp)`, preserving each group's total weight.

    Iterative capping and rescaling has a closed form. If exactly the rows above some weight were
    capped, the rest would need the factor `(total - capped rows * cap) / uncapped weight`. Each
    candidate is a lower bound on the true factor and the correct threshold attains it, so the
    factor is their maximum, found in one pass over the sorted weights.
    """
    cap = f"{cap_multiplier}D * weight_all / cases_all"
    candidate_factor = f"(weight_all - (cases_all - cases_upto) * {cap}) / weight_upto"
    trim_params_df = (
        cumulative_distribution(df, keys, "fexp")
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                cap=f"max({cap})", factor=f"greatest(max({candidate_factor}), 1)"
            )
        )
    )
    final_weight = expr("least(cap, factor * fexp)")
    return join_lookup(df, trim_params_df, keys).withColumn(
        "final_weight", final_weight
    )
