"""Column expressions used across the library."""

from equitylens.functions.columns import (
    band_points,
    clipped_growth,
    clipped_growth_sql,
    growth_points,
    growth_points_sql,
    letter_grade,
    momentum_grade,
    normalize_ticker,
    path_part,
    rating_grade,
    safe_div,
)

__all__ = [
    "band_points",
    "clipped_growth",
    "clipped_growth_sql",
    "growth_points",
    "growth_points_sql",
    "letter_grade",
    "momentum_grade",
    "normalize_ticker",
    "path_part",
    "rating_grade",
    "safe_div",
]
