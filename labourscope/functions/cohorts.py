"""Cohort definitions, as SQL predicates over the questionnaire's person columns."""

# `condact`: 1 adequate job, 2-3 underemployed, 4 other non-full job, 5 unpaid, 6 unclassified job,
# 7-8 unemployed, 9 inactive.
ACTIVE = "condact BETWEEN 1 AND 8"
EMPLOYED = "condact BETWEEN 1 AND 6"
ADEQUATE = "condact = 1"
UNDEREMPLOYED = "condact IN (2, 3)"
OTHER_NON_FULL = "condact = 4"
UNPAID = "condact = 5"
PAID = "condact IN (1, 2, 3, 4, 6)"
UNEMPLOYED = "condact IN (7, 8)"
INACTIVE = "condact = 9"
NOT_WORKING = "condact IN (7, 8, 9)"

# `p02` is sex, `p03` age in years and `p24` hours worked.
MAN = "p02 = 1"
WOMAN = "p02 = 2"
WORKING_AGE = "p03 >= 15"
CHILD = "p03 BETWEEN 5 AND 14"
YOUTH = "p03 BETWEEN 15 AND 24"
YOUNG_ADULT = "p03 BETWEEN 18 AND 29"
WORKING_CHILD = f"{CHILD} AND ({EMPLOYED} OR p24 > 0)"

# `secemp` is the sector (1 formal, 2 informal, 3 other, 4 unknown) and `rama1` the industry.
FORMAL = "secemp = 1"
INFORMAL = "secemp = 2"
UNKNOWN_SECTOR = 4
MANUFACTURING = "rama1 = 3"

# Sector derived from workplace size (`p47a`), tax registration (`p49`) and job category (`p42`).
DERIVED_SECTOR = f"""
    CASE WHEN p47a = 2 OR (p47a = 1 AND p49 = 1) THEN 1
         WHEN p47a = 1 THEN 2
         WHEN p42 = 10 THEN 3
         ELSE {UNKNOWN_SECTOR} END"""

# `ingrl` is labour income, with -1 for a loss and this sentinel for "declined to answer".
UNREPORTED_INCOME = 999999
REPORTED_INCOME = f"ingrl > 0 AND ingrl < {UNREPORTED_INCOME}"

# Default poverty and extreme poverty thresholds, in monthly per capita income.
POVERTY_LINE = 91.43
EXTREME_POVERTY_LINE = 51.53


def poor(poverty_line: float | str = POVERTY_LINE) -> str:
    """Build a predicate for positive per capita income below `poverty_line` (value or column)."""
    return f"ingpc > 0 AND ingpc < {poverty_line}"
