"""Display formatting and labelling, as the dashboard shows figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score bands for a coefficient of determination: at least 0.7 is good, at
# least 0.4 is middling, anything else (or a missing score) is bad.
GOOD_SCORE = 0.7
MID_SCORE = 0.4
# A p-value at or below this is shown as a bound rather than as a number.
TINY_P = 0.000001


def score_band(score: Column) -> Column:
    return (F.when(score >= GOOD_SCORE, F.lit("good"))
            .when(score >= MID_SCORE, F.lit("mid"))
            .otherwise(F.lit("bad")))


def short_label(entity: Column, group: Column, group_chars: int = 8) -> Column:
    """Entity name, a newline, then the first characters of its group in brackets."""
    return F.concat(entity, F.lit("\n("), F.substring(F.coalesce(group, F.lit("")), 1, group_chars),
                    F.lit(")"))


def short_name(entity: Column, chars: int = 14) -> Column:
    return F.substring(entity, 1, chars)


def thousands(x: Column) -> Column:
    """1234567 -> '1234.6K' style: the value in thousands to one decimal."""
    return F.format_string("%.1fK", F.bround(x / 1000.0, 1))


def millions(x: Column) -> Column:
    return F.format_string("%.2fM", F.bround(x / 1000000.0, 2))


def compact(x: Column) -> Column:
    """Millions from one million up, thousands from one thousand up, else digits.

    What would round to 1000.0K is shown in millions.
    """
    ax = F.abs(x)
    return (F.when(F.bround(ax / 1000.0, 1) >= 1000, millions(x))
            .when(ax >= 1000, thousands(x))
            .otherwise(F.format_string("%d", x.cast("long"))))


def signed_percent(pct: Column, decimals: int = 1) -> Column:
    """'+5.0%' or '-1.2%'; rounded half to even first so the text is stable."""
    return F.format_string(f"%+.{decimals}f%%", F.bround(pct, decimals))


def grouped_digits(x: Column) -> Column:
    """Digit grouping with commas, no decimals."""
    return F.format_number(x.cast("double"), 0)


def p_value_text(p: Column, decimals: int = 6) -> Column:
    return (F.when(p.isNull(), F.lit("n/a"))
            .when(p <= TINY_P, F.lit("< 0.000001"))
            .otherwise(F.format_string(f"%.{decimals}f", F.bround(p, decimals))))
