"""Name normalisation for matching names typed by different offices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode white space inside a name, and white space at its ends.
INNER_SPACE_PATTERN = r"(?U)\s+"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def normalise_name(name: Column) -> Column:
    """Trim, collapse inner white space to one space and fold case.

    Case folding is upper- then lower-casing, which also folds letters whose
    capital is two letters (German sharp s, small or capital).  Accents are kept.
    """
    collapsed = F.regexp_replace(F.regexp_replace(name, EDGE_SPACE_PATTERN, ""),
                                 INNER_SPACE_PATTERN, " ")
    # The empty string keeps the optimizer from merging the two steps into a plain lower().
    return F.lower(F.concat(F.upper(F.replace(collapsed, F.lit("ẞ"), F.lit("ß"))), F.lit("")))


def blank_to_null(name: Column) -> Column:
    """An empty name is a missing name."""
    return F.when(name != "", name)
