"""The number rule for count cells typed by people.

A cell is a number when, after trimming white space, it is an optional sign,
digits with an optional decimal point (or a point followed by digits), and an
optional exponent.  Its value is that number rounded half to even.  Anything
else -- null, empty, thousands separators, NaN, inf, type suffixes such as
``1d``, spreadsheet errors -- counts as 0 in the cleaned table.  Spark's own
cast is more lenient (it reads ``1d`` as 1 and keeps NaN), so the pattern
guards it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole cell that is a plain decimal number, white space around it allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# White space at either end of a cell.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def is_number(cell: Column) -> Column:
    """True when the cell satisfies the number rule; false for null."""
    return F.coalesce(cell.rlike(NUMBER_PATTERN), F.lit(False))


def is_blank(cell: Column) -> Column:
    """True for a null cell or one that is empty after trimming."""
    return cell.isNull() | (F.regexp_replace(cell, EDGE_SPACE_PATTERN, "") == "")


def number_value(cell: Column) -> Column:
    """The rounded value of a cell that satisfies the rule, else null.

    A number too large for a 64-bit count is also null.
    """
    trimmed = F.regexp_replace(cell, EDGE_SPACE_PATTERN, "")
    rounded = F.bround(trimmed.try_cast("double"), 0)
    return F.when(is_number(cell), rounded.try_cast("long"))


def parse_count(cell: Column) -> Column:
    """The cleaned count: the rounded number, or 0 for anything else."""
    return F.coalesce(number_value(cell), F.lit(0).cast("long"))


def cell_kind(cell: Column) -> Column:
    """'blank', 'parsed' or 'junk' -- the three kinds every cell falls into."""
    return (F.when(is_blank(cell), F.lit("blank"))
            .when(is_number(cell), F.lit("parsed"))
            .otherwise(F.lit("junk")))
