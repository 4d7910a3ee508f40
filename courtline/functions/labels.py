"""Business labels, bands and measures used by the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position codes and their labels.  Matching is exact: 'pg' or ' PG' map to NULL.
POSITION_LABELS = {
    "PG": "Point Guard",
    "SG": "Shooting Guard",
    "SF": "Small Forward",
    "PF": "Power Forward",
    "C": "Center",
}

# Game result labels.
HOME_WIN, AWAY_WIN, DRAW = "Home Win", "Away Win", "Draw"

# Age bands: under 25, 25 to 40 inclusive, everything else (NULL included).
AGE_YOUNG, AGE_MIDDLE, AGE_SENIOR = "Young", "Middle", "Seniors"
AGE_MIDDLE_RANGE = (25, 40)

# Salary bands in USD: 5,000,000 or more, 2,000,000 to 4,999,999, everything else.
SALARY_HIGH, SALARY_MID, SALARY_LOW = "High", "Mid", "Low"
SALARY_HIGH_FROM = 5_000_000
SALARY_MID_RANGE = (2_000_000, 4_999_999)

# Player status labels by the is_active flag: 0 retired, 1 or more active.
STATUS_RETIRED, STATUS_ACTIVE = "Retired", "Active"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def game_result(home, away) -> Column:
    """Home Win / Away Win by the scores; Draw when tied or a score is missing."""
    h, a = _col(home), _col(away)
    return F.when(h > a, HOME_WIN).when(h < a, AWAY_WIN).otherwise(DRAW)


def player_position(code) -> Column:
    """Label for an exact position code, NULL for anything else."""
    c = _col(code)
    expr = None
    for key, label in POSITION_LABELS.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr


def player_status(flag) -> Column:
    c = _col(flag)
    return F.when(c == 0, STATUS_RETIRED).when(c >= 1, STATUS_ACTIVE)


def age_years(birth_date, as_of) -> Column:
    """Calendar year of as_of minus birth year (birthdays ignored)."""
    as_of_col = F.lit(as_of).cast("date") if isinstance(as_of, str) else _col(as_of)
    return (F.year(as_of_col) - F.year(_col(birth_date))).cast("int")


def age_group(age) -> Column:
    c = _col(age)
    lo, hi = AGE_MIDDLE_RANGE
    return F.when(c < lo, AGE_YOUNG).when(c.between(lo, hi), AGE_MIDDLE).otherwise(AGE_SENIOR)


def salary_band(salary) -> Column:
    c = _col(salary)
    lo, hi = SALARY_MID_RANGE
    return (F.when(c >= SALARY_HIGH_FROM, SALARY_HIGH)
            .when(c.between(lo, hi), SALARY_MID)
            .otherwise(SALARY_LOW))


def bmi(weight_kg, height_cm) -> Column:
    """kg / (cm / 100)^2, unrounded; NULL for a missing value or zero height."""
    w, h = _col(weight_kg), _col(height_cm)
    return F.when(h != 0, w.cast("double") / F.pow(h.cast("double") / F.lit(100.0), F.lit(2.0)))


def share(part, whole) -> Column:
    """part / whole as double, NULL when whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
