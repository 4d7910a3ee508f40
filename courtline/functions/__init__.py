"""Column expressions: strict parsers, labels, bands and measures."""

from courtline.functions.labels import (
    age_group, age_years, bmi, game_result, player_position, player_status,
    salary_band, share,
)
from courtline.functions.parsing import (
    decimal_number, fails_date, fails_decimal, fails_int, is_missing,
    strict_date, strict_timestamp, trimmed_int, utc_date,
)

__all__ = [
    "age_group", "age_years", "bmi", "game_result", "player_position", "player_status",
    "salary_band", "share",
    "decimal_number", "fails_date", "fails_decimal", "fails_int", "is_missing",
    "strict_date", "strict_timestamp", "trimmed_int", "utc_date",
]
