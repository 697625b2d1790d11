"""Small area estimation for parishes with few or no sampled persons, by hierarchical shrinkage.

Each parish's rate is pooled over its own and nearby periods, then rolled up to cantons, provinces
and the country. From the top down, each area's estimate is the average of its own rate and its
parent's estimate, weighted by the area's effective sample size and the prior strength (empirical
Bayes with nested effects; Rao and Molina, 2015).

The prior strength is the sampling variance divided by the between-area variance. Both are estimated
from split halves of the households, so reinterviews of the same persons are not treated as
independent observations.
"""

from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from labourscope.functions.periods import month_index
from labourscope.functions.weighted import alias_expressions, total
from labourscope.operators.geography import LEVEL_WIDTHS, explode_geo_levels, geo_code
from labourscope.operators.sampling import uniform_draw
from labourscope.sources.workspace import checkpoint

# Pool periods up to this many months away, halving their weight every `HALF_LIFE_MONTHS`.
POOLING_WINDOW_MONTHS = 12
HALF_LIFE_MONTHS = 6
# Bounds on the prior strength, as an equivalent sample size in persons.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 10_000.0

# Keys that assign a household to a split half, in priority order. Only loaded tables have `row_no`.
_HOUSEHOLD_IDS = ("id_hogar", "id_persona", "row_no")
_PLACE_MONTH_KEY = ["geo_level", "place", "month"]
_LOWER_LEVELS = list(LEVEL_WIDTHS)[1:]


def _pooled_rates(cells_df: DataFrame, months_sql: str) -> DataFrame:
    """Compute the `rate` pooled over nearby periods and effective sample size `n` per area and month.

    The same statistics for each split half of the households have the suffix `_a` or `_b`.
    """
    agg_exprs = {}
    for suffix, condition in {"": "true", "_a": "half", "_b": "NOT half"}.items():
        weight = total(condition, "say * x")
        agg_exprs[f"rate{suffix}"] = (
            f"try_divide({total(condition, 'say * y')}, {weight})"
        )
        agg_exprs[f"n{suffix}"] = (
            f"try_divide(pow({weight}, 2), {total(condition, 'say * say * xx')})"
        )
    return (
        explode_geo_levels(cells_df, "place")
        .groupBy(*_PLACE_MONTH_KEY, "half")
        .agg(*alias_expressions(x="sum(x)", y="sum(y)", xx="sum(xx)"))
        .selectExpr(
            "*",
            f"explode(sequence(-{POOLING_WINDOW_MONTHS}, {POOLING_WINDOW_MONTHS})) AS shift",
        )
        .withColumn("month", expr("month + shift"))
        .filter(f"month IN ({months_sql})")
        .withColumn("say", expr(f"pow(0.5D, abs(shift) / {HALF_LIFE_MONTHS})"))
        .groupBy(*_PLACE_MONTH_KEY)
        .agg(*alias_expressions(**agg_exprs))
    )


def _expected_variance(estimate: float, std_error: float) -> float:
    """Return the expected variance as the mean of a normal distribution truncated at 0.

    Clipping a negative estimate to 0 would imply that all areas are known to be identical.
    """
    z = max(estimate / std_error, -6) if std_error else 0
    normal = NormalDist()
    return (
        std_error * (z + normal.pdf(z) / normal.cdf(z))
        if std_error
        else max(estimate, 0)
    )


def _estimate_noise_and_prior_strengths(
    pooled_df: DataFrame,
) -> tuple[float, dict[str, float]]:
    """Estimate the per-person sampling variance and each level's prior strength in persons.

    Differences between an area's halves measure sampling variance; their covariance across sibling
    areas measures between-area variance.
    """
    parent_widths = ", ".join(
        f"'{level}', {width - 2}" for level, width in LEVEL_WIDTHS.items()
    )
    sibling_stats_df = (
        pooled_df.filter("n_a > 0 AND n_b > 0")
        .withColumn("h", expr("n_a * n_b / (n_a + n_b)"))
        .groupBy(
            "geo_level", "month", expr(f"left(place, map({parent_widths})[geo_level])")
        )
        .agg(
            *alias_expressions(
                places="count(*)",
                discord="sum(h * pow(rate_a - rate_b, 2))",
                accord="sum(h * rate_a * rate_b) - sum(h * rate_a) * sum(h * rate_b) / sum(h)",
                size="IF(count(*) > 1, sum(h) - sum(h * h) / sum(h), 0)",
                chance="(count(*) - 1) * avg(h * h / n_a / n_b)",
            )
        )
    )
    noise_sql = "sum(discord) / sum(places)"
    # Nearby months share respondents, so only distinct years count as independent measurements.
    months_per_year = "count(DISTINCT month) / count(DISTINCT (month - 1) DIV 12)"
    variances_df = sibling_stats_df.groupBy("geo_level").agg(
        *alias_expressions(
            noise=noise_sql,
            real="try_divide(sum(accord), sum(size))",
            error=f"try_divide({noise_sql} * sqrt(sum(chance) * {months_per_year}), sum(size))",
        )
    )
    # Without data, default to the Bernoulli variance at p = 0.5 and no between-area variance.
    stats_by_level = dict.fromkeys(LEVEL_WIDTHS, (0.25, 0, 0))
    stats_by_level |= {
        level: stats for level, *stats in variances_df.fillna(0).collect()
    }
    sampling_variance = stats_by_level["parish"][0]
    prior_strengths = {}
    for level in _LOWER_LEVELS:
        between_variance = _expected_variance(*stats_by_level[level][1:])
        strength = (
            sampling_variance / between_variance if between_variance else MAX_STRENGTH
        )
        prior_strengths[level] = min(max(strength, MIN_STRENGTH), MAX_STRENGTH)
    return sampling_variance, prior_strengths


def _roll_up_rates(
    parishes_df: DataFrame, prior_strengths: dict[str, float]
) -> DataFrame:
    """Roll up the parish `rate` and effective sample size `n` to every geographic level.

    An area's contribution to its parent is bounded by the prior strength, whatever its sample size.
    """
    level_df = all_levels_df = parishes_df.select(*_PLACE_MONTH_KEY, "n", "rate")
    for parent, level in reversed(list(pairwise(LEVEL_WIDTHS))):
        weight = f"n * {prior_strengths[level]}D / (n + {prior_strengths[level]}D)"
        keys = alias_expressions(
            geo_level=f"'{parent}'", place=f"left(place, {LEVEL_WIDTHS[parent]})"
        )
        level_df = level_df.groupBy(*keys, "month").agg(
            *alias_expressions(
                n=f"sum({weight})", rate=f"sum({weight} * rate) / sum({weight})"
            )
        )
        all_levels_df = all_levels_df.unionByName(level_df)
    return all_levels_df


def _shrink_estimates(grid_df: DataFrame, pooled_df: DataFrame) -> DataFrame:
    """Compute the estimate `p`, its `variance` and `own_share` per parish and month of the grid."""
    sampling_variance, prior_strengths = _estimate_noise_and_prior_strengths(pooled_df)
    pivot_exprs = {
        f"{level}_{name}": total(f"geo_level = '{level}'", name)
        for level in LEVEL_WIDTHS
        for name in ("n", "rate")
    }
    estimates_df = (
        explode_geo_levels(grid_df, "place")
        .join(
            _roll_up_rates(pooled_df.filter("geo_level = 'parish'"), prior_strengths),
            _PLACE_MONTH_KEY,
            "left",
        )
        .groupBy("geo_code", "month")
        .agg(*alias_expressions(**pivot_exprs))
        .selectExpr(
            "*", "country_rate AS p", f"{sampling_variance}D / country_n AS variance"
        )
    )
    for level, strength in prior_strengths.items():
        posterior_n = f"({level}_n + {strength}D)"
        own_share = f"({level}_n / {posterior_n})"
        updates = {
            "own_share": own_share,
            "p": f"{own_share} * {level}_rate + (1 - {own_share}) * p",
            "variance": f"{sampling_variance}D / {posterior_n} + pow(1 - {own_share}, 2) * variance",
        }
        estimates_df = estimates_df.withColumns(
            {name: expr(sql) for name, sql in updates.items()}
        )
    return estimates_df


def small_area_rates(df: DataFrame, parishes_df: DataFrame, cohort: str) -> DataFrame:
    """Estimate the cohort's weighted percentage for every parish in every period of `df`.

    `parishes_df` lists additional `geo_code` values to estimate. Returns the `estimate`, its
    `std_error`, the parish's `sample_rows` and `direct` rate, and `own_share`: the weight of the
    parish's own sample in the estimate.
    """
    id_cols_sql = ", ".join(name for name in _HOUSEHOLD_IDS if name in df.columns)
    household_key = f"CAST(coalesce({id_cols_sql}) AS STRING)"
    split_half = expr(f"{uniform_draw(0, household_key)} < 0.5 AS half")
    cells_df = checkpoint(
        df.groupBy(geo_code(), month_index("periodo").alias("month"), split_half).agg(
            *alias_expressions(
                cases="count(*)", x="sum(fexp)", y=total(cohort), xx="sum(fexp * fexp)"
            )
        )
    )
    # Safe to collect: four-digit years span at most 120,000 months. Month 0 avoids an empty list.
    months = sorted(row.month for row in cells_df.select("month").distinct().collect())
    months_sql = ", ".join(map(str, months or [0]))
    grid_df = (
        cells_df.select("geo_code")
        .union(parishes_df.select("geo_code"))
        .distinct()
        .selectExpr("geo_code", f"explode(array({months_sql})) AS month")
        .filter("month > 0")
    )
    direct_df = cells_df.groupBy("geo_code", "month").agg(
        *alias_expressions(cases="sum(cases)", direct="100 * sum(y) / sum(x)")
    )
    estimates_df = _shrink_estimates(
        grid_df, checkpoint(_pooled_rates(cells_df, months_sql))
    )
    return estimates_df.join(direct_df, ["geo_code", "month"], "left").selectExpr(
        "geo_code",
        "format_string('%04d%02d', (month - 1) DIV 12, (month - 1) % 12 + 1) AS periodo",
        "coalesce(cases, 0) AS sample_rows",
        "direct",
        "100 * p AS estimate",
        "100 * sqrt(variance) AS std_error",
        "own_share",
    )
