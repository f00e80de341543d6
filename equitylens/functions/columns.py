"""Column expressions: safe arithmetic, path parts, points and letter grades.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Divisions go through ``try_divide``: a zero divisor yields
NULL whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Growth-rate thresholds (fractions) and the points they earn, best first.
GROWTH_THRESHOLDS = ((0.30, 4), (0.15, 3), (0.075, 2))

# Letter grade boundaries of the growth and value scores: strictly above.
SCORE_GRADES = ((3.5, "A"), (2.5, "B"), (1.5, "C"))

# Momentum grade bands: [9, 10] A, [8, 9) B, [7, 8) C, below 7 D.
MOMENTUM_GRADES = ((9.0, "A"), (8.0, "B"), (7.0, "C"))

# Composite rating bands: at or above.
RATING_GRADES = ((8.0, "A"), (6.5, "B"), (5.0, "C"), (0.0, "D"))


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def normalize_ticker(ticker: Column | str) -> Column:
    """Ticker trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(_c(ticker), r"^\s+|\s+$", ""))


def path_part(path: Column | str, n: int) -> Column:
    """The n-th (1-based) ``/``-separated part of a path; '' when absent."""
    return F.split_part(_c(path), F.lit("/"), F.lit(n))


def _sql_number(x: float) -> str:
    return f"{x!r}D"


def clipped_growth_sql(current: str, prior: str) -> str:
    """SQL for growth as scored: 0 on a decline, from 0 too, else
    ``|current / prior - 1|``; NULL when either value is NULL, or on no decline
    from 0."""
    return (f"CASE WHEN {current} < {prior} THEN 0.0D "
            f"ELSE abs(try_divide({current}, {prior}) - 1.0D) END")


def growth_points_sql(g: str) -> str:
    """SQL for growth points: 4/3/2 at growth >= 0.30/0.15/0.075, 1 above 0,
    else 0; NULL stays NULL."""
    steps = " ".join(f"WHEN {g} >= {_sql_number(t)} THEN {p}" for t, p in GROWTH_THRESHOLDS)
    return f"CASE WHEN {g} IS NULL THEN NULL {steps} WHEN {g} > 0 THEN 1 ELSE 0 END"


def clipped_growth(current: str, prior: str) -> Column:
    """Growth for scoring of two columns (see ``clipped_growth_sql``)."""
    return F.expr(clipped_growth_sql(current, prior))


def growth_points(g: str) -> Column:
    """Growth points of a SQL expression (see ``growth_points_sql``)."""
    return F.expr(growth_points_sql(g))


def band_points(x: str, mean: str, sd: str) -> Column:
    """Where ``x`` sits in a distribution: 4 at or below mean - 2 sd, 3 at or
    below mean - sd, 2 at or below the mean, 1 at or below mean + sd, else 0.
    A NULL value or deviation scores 0, a constant series 4: its computed mean can
    be off by a rounding error.  Arguments are SQL expressions."""
    return F.expr(
        f"CASE WHEN {x} IS NULL OR {sd} IS NULL THEN 0 WHEN {sd} = 0 THEN 4 "
        f"WHEN {x} <= {mean} - 2 * {sd} THEN 4 WHEN {x} <= {mean} - {sd} THEN 3 "
        f"WHEN {x} <= {mean} THEN 2 WHEN {x} <= {mean} + {sd} THEN 1 ELSE 0 END")


def letter_grade(score: str) -> Column:
    """A above 3.5, B above 2.5, C above 1.5, else D; NULL stays NULL."""
    steps = " ".join(f"WHEN {score} > {_sql_number(b)} THEN '{g}'" for b, g in SCORE_GRADES)
    return F.expr(f"CASE WHEN {score} IS NULL THEN NULL {steps} ELSE 'D' END")


def momentum_grade(score: str) -> Column:
    """A for [9, 10], B for [8, 9), C for [7, 8), D below 7; 'N/A' when NULL or above 10."""
    steps = " ".join(f"WHEN {score} >= {_sql_number(b)} THEN '{g}'" for b, g in MOMENTUM_GRADES)
    return F.expr(f"CASE WHEN {score} IS NULL OR {score} > 10 THEN 'N/A' {steps} ELSE 'D' END")


def rating_grade(score: str) -> Column:
    """A at 8 or more, B from 6.5, C from 5, D from 0; 'N/A' when NULL."""
    steps = " ".join(f"WHEN {score} >= {_sql_number(b)} THEN '{g}'" for b, g in RATING_GRADES)
    return F.expr(f"CASE WHEN {score} IS NULL THEN 'N/A' {steps} END")
