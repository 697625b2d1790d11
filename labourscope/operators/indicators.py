"""Labour and poverty indicators, each defined as arithmetic over additive weighted sums.

Unlike percentages, sums can be re-aggregated. One definition therefore supports any grouping,
rollups from parish to national level, and incremental table updates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from labourscope.functions import cohorts as who
from labourscope.functions.weighted import (
    alias_expressions,
    percent,
    relative_gap,
    sum_where,
    total,
    round_two_decimals,
)


@dataclass(frozen=True)
class IndicatorSet:
    """SQL aggregates over person rows (`sums`) and expressions derived from them (`measures`)."""

    sums: Mapping[str, str]
    measures: Mapping[str, str]

    def __or__(self, other: IndicatorSet) -> IndicatorSet:
        return IndicatorSet(
            {**self.sums, **other.sums}, {**self.measures, **other.measures}
        )

    def summarize(self, persons_df: DataFrame, *keys: Column | str) -> DataFrame:
        """Compute the sums per key. Partial aggregation means skewed groups add no extra cost."""
        return persons_df.groupBy(*keys).agg(*alias_expressions(**self.sums))

    def merge(self, sums_df: DataFrame, *keys: Column | str) -> DataFrame:
        """Roll up sums from finer-grained groups or separate loads to the given keys."""
        return sums_df.groupBy(*keys).agg(
            *alias_expressions(**{name: f"sum({name})" for name in self.sums})
        )

    def finish(self, sums_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select `passthrough_cols` (column names or SQL expressions), followed by the measures."""
        return sums_df.selectExpr(
            *passthrough_cols,
            *(f"{sql} AS {name}" for name, sql in self.measures.items()),
        )

    def compute(self, persons_df: DataFrame, *keys: str) -> DataFrame:
        """Compute the measures per key in a single aggregation."""
        return self.finish(self.summarize(persons_df, *keys), *keys)


def _zero_if_undefined(**measures: str) -> dict[str, str]:
    return {name: f"coalesce({sql}, 0)" for name, sql in measures.items()}


_POPULATION_SUMS = {"sample_rows": "count(*)", "population": "sum(fexp)"}

# Definitions for the dashboard tables. Labour force membership depends only on activity status,
# sector and industry numerators are not limited to the employed, and undefined measures are 0.
# Empty sums stay null, because the adequate-employment gap distinguishes no rows from zero weight.
LABOUR = IndicatorSet(
    sums={
        **_POPULATION_SUMS,
        "w_working_age": sum_where(who.WORKING_AGE),
        "w_active_of_age": sum_where(f"{who.WORKING_AGE} AND {who.ACTIVE}"),
        "w_active": sum_where(who.ACTIVE),
        "w_unemployed": sum_where(who.UNEMPLOYED),
        "w_employed": sum_where(who.EMPLOYED),
        "w_formal": sum_where(who.FORMAL),
        "w_informal": sum_where(who.INFORMAL),
        "w_adequate": sum_where(who.ADEQUATE),
        "w_underemployed": sum_where(who.UNDEREMPLOYED),
        "w_unpaid": sum_where(who.UNPAID),
        "w_other_non_full": sum_where(who.OTHER_NON_FULL),
        "w_men_active": sum_where(f"{who.MAN} AND {who.ACTIVE}"),
        "w_men_adequate": sum_where(f"{who.MAN} AND {who.ADEQUATE}"),
        "w_men_earning": sum_where(f"{who.MAN} AND ingrl > 0"),
        "w_men_income": sum_where(f"{who.MAN} AND ingrl > 0", "fexp * ingrl"),
        "w_women_active": sum_where(f"{who.WOMAN} AND {who.ACTIVE}"),
        "w_women_adequate": sum_where(f"{who.WOMAN} AND {who.ADEQUATE}"),
        "w_women_earning": sum_where(f"{who.WOMAN} AND ingrl > 0"),
        "w_women_income": sum_where(f"{who.WOMAN} AND ingrl > 0", "fexp * ingrl"),
        "w_youths": sum_where(who.YOUTH),
        "w_youths_out_of_school": sum_where(f"{who.YOUTH} AND coalesce(p07, 2) = 2"),
        "w_young_active": sum_where(f"{who.YOUNG_ADULT} AND {who.ACTIVE}"),
        "w_young_unemployed": sum_where(f"{who.YOUNG_ADULT} AND {who.UNEMPLOYED}"),
        "w_children": sum_where(who.CHILD),
        "w_working_children": sum_where(who.WORKING_CHILD),
        "w_manufacturing": sum_where(who.MANUFACTURING),
    },
    measures=_zero_if_undefined(
        tpg=percent("w_active_of_age", "w_working_age"),
        tpb=percent("w_active", "population"),
        td=percent("w_unemployed", "w_active"),
        empleo_total=percent("w_employed", "w_active"),
        formal=percent("w_formal", "w_employed"),
        informal=percent("w_informal", "w_employed"),
        adecuado=percent("w_adequate", "w_active"),
        subempleo=percent("w_underemployed", "w_active"),
        no_remunerado=percent("w_unpaid", "w_active"),
        otro_no_pleno=percent("w_other_non_full", "w_active"),
        brecha_adecuado_hm=(
            f"{percent('w_men_adequate', 'w_men_active')}"
            f" - {percent('w_women_adequate', 'w_women_active')}"
        ),
        brecha_salarial_hm=relative_gap(
            "try_divide(w_men_income, w_men_earning)",
            "try_divide(w_women_income, w_women_earning)",
        ),
        nini=percent("w_youths_out_of_school", "w_youths"),
        desempleo_juvenil=percent("w_young_unemployed", "w_young_active"),
        trabajo_infantil=percent("w_working_children", "w_children"),
        manufactura_empleo=percent("w_manufacturing", "w_employed"),
    ),
)


def poverty(
    poverty_line: float | str = who.POVERTY_LINE,
    extreme_line: float | str = who.EXTREME_POVERTY_LINE,
) -> IndicatorSet:
    """Define the poverty and extreme poverty rates, with lines given as numbers or column names.

    Persons without a positive income are not counted as poor but remain in the denominator.
    """
    return IndicatorSet(
        sums={
            **_POPULATION_SUMS,
            "w_poor": sum_where(who.poor(poverty_line)),
            "w_extremely_poor": sum_where(who.poor(extreme_line)),
        },
        measures=_zero_if_undefined(
            tasa_pobreza_ingresos=percent("w_poor", "population"),
            tasa_pobreza_extrema_ingresos=percent("w_extremely_poor", "population"),
        ),
    )


POVERTY = poverty()
LABOUR_AND_POVERTY = LABOUR | POVERTY


def _share(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage that is null unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN {percent(numerator, denominator)} END"


_WEIGHTED_WORKING_AGE = f"{who.WORKING_AGE} AND fexp > 0"
_LABOUR_FORCE = f"{_WEIGHTED_WORKING_AGE} AND {who.ACTIVE}"
_EMPLOYED = f"{_WEIGHTED_WORKING_AGE} AND {who.EMPLOYED}"
_EMPLOYED_WITH_INCOME = f"{_EMPLOYED} AND {who.REPORTED_INCOME}"

# Definitions for the published report. The labour force is 15 or older with a positive weight,
# every numerator is a subset of its denominator, unreported incomes are excluded, and undefined
# measures are null. Unlike the dashboard definitions, these need the boolean `not_studying` column.
UNROUNDED_REPORT = IndicatorSet(
    sums={
        "r_everyone": total(),
        "r_working_age": total(_WEIGHTED_WORKING_AGE),
        "r_active": total(_LABOUR_FORCE),
        "r_unemployed": total(f"{_WEIGHTED_WORKING_AGE} AND {who.UNEMPLOYED}"),
        "r_employed": total(_EMPLOYED),
        "r_formal": total(f"{_EMPLOYED} AND {who.FORMAL}"),
        "r_informal": total(f"{_EMPLOYED} AND {who.INFORMAL}"),
        "r_adequate": total(f"{_WEIGHTED_WORKING_AGE} AND {who.ADEQUATE}"),
        "r_underemployed": total(f"{_WEIGHTED_WORKING_AGE} AND {who.UNDEREMPLOYED}"),
        "r_unpaid": total(f"{_WEIGHTED_WORKING_AGE} AND {who.UNPAID}"),
        "r_other_non_full": total(f"{_WEIGHTED_WORKING_AGE} AND {who.OTHER_NON_FULL}"),
        "r_men_active": total(f"{who.MAN} AND {_LABOUR_FORCE}"),
        "r_men_adequate": total(
            f"{who.MAN} AND {_WEIGHTED_WORKING_AGE} AND {who.ADEQUATE}"
        ),
        "r_men_earning": total(f"{who.MAN} AND {_EMPLOYED_WITH_INCOME}"),
        "r_men_income": total(f"{who.MAN} AND {_EMPLOYED_WITH_INCOME}", "fexp * ingrl"),
        "r_women_active": total(f"{who.WOMAN} AND {_LABOUR_FORCE}"),
        "r_women_adequate": total(
            f"{who.WOMAN} AND {_WEIGHTED_WORKING_AGE} AND {who.ADEQUATE}"
        ),
        "r_women_earning": total(f"{who.WOMAN} AND {_EMPLOYED_WITH_INCOME}"),
        "r_women_income": total(
            f"{who.WOMAN} AND {_EMPLOYED_WITH_INCOME}", "fexp * ingrl"
        ),
        "r_youths": total(who.YOUTH),
        "r_idle_youths": total(f"{who.YOUTH} AND not_studying AND {who.NOT_WORKING}"),
        "r_young_active": total(f"{who.YOUNG_ADULT} AND {_LABOUR_FORCE}"),
        "r_young_unemployed": total(
            f"{who.YOUNG_ADULT} AND {_WEIGHTED_WORKING_AGE} AND {who.UNEMPLOYED}"
        ),
        "r_children": total(who.CHILD),
        "r_working_children": total(who.WORKING_CHILD),
        "r_manufacturing": total(f"{_EMPLOYED} AND {who.MANUFACTURING}"),
    },
    measures={
        "tpg": _share("r_active", "r_working_age"),
        "tpb": _share("r_active", "r_everyone"),
        "td": _share("r_unemployed", "r_active"),
        "empleo_total": _share("r_employed", "r_active"),
        "formal": _share("r_formal", "r_employed"),
        "informal": _share("r_informal", "r_employed"),
        "adecuado": _share("r_adequate", "r_active"),
        "subempleo": _share("r_underemployed", "r_active"),
        "no_remunerado": _share("r_unpaid", "r_active"),
        "otro_no_pleno": _share("r_other_non_full", "r_active"),
        "brecha_adecuado_hm": relative_gap(
            "try_divide(r_men_adequate, r_men_active)",
            "try_divide(r_women_adequate, r_women_active)",
        ),
        "brecha_salarial_hm": relative_gap(
            "try_divide(r_men_income, r_men_earning)",
            "try_divide(r_women_income, r_women_earning)",
        ),
        "nini": _share("r_idle_youths", "r_youths"),
        "desempleo_juvenil": _share("r_young_unemployed", "r_young_active"),
        "trabajo_infantil": _share("r_working_children", "r_children"),
        "manufactura_empleo": _share("r_manufacturing", "r_employed"),
    },
)

REPORT = IndicatorSet(
    UNROUNDED_REPORT.sums,
    {name: round_two_decimals(sql) for name, sql in UNROUNDED_REPORT.measures.items()},
)
