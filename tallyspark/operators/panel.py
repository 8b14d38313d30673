"""Cleaning and reshaping of the wide grid and of long panels.

The wide grid keeps one row per district row and a cell per year.  Many
questions are answered on it directly: a row's all-year total is a sum of its
cells, with no shuffle, and year-by-year statistics are single-pass
aggregations over its columns.  The long panel ``(entity_id, state, district,
year, value)`` is produced only where rows per year are wanted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.names import blank_to_null
from tallyspark.functions.numbers import parse_count
from tallyspark.sources.grid import GRID_YEAR_PATTERN, year_columns


@dataclass(frozen=True)
class Grid:
    """A wide table: ``frame`` with the year cells listed in ``years``.

    ``years`` holds (column, year) pairs in year order.  In a cleaned grid the
    year columns are bigint counts; in a raw grid they are text.
    """

    frame: DataFrame
    years: tuple[tuple[str, int], ...]

    @property
    def year_list(self) -> list[int]:
        return [y for _, y in self.years]

    @property
    def latest(self) -> tuple[str, int]:
        return self.years[-1]


def raw_grid(frame: DataFrame, pattern: str = GRID_YEAR_PATTERN) -> Grid:
    years = tuple(year_columns(frame.columns, pattern))
    if not years:
        raise ValueError(f"no year column among {frame.columns}")
    return Grid(frame, years)


def clean_grid(raw: Grid, keep: tuple[str, ...] = ()) -> Grid:
    """Apply the number rule to every year cell; an empty state becomes null.

    Other columns are dropped unless named in ``keep``.
    """
    cols = [blank_to_null(F.col("state")).alias("state"), F.col("district")]
    cols += [F.col(k) for k in keep]
    cols += [parse_count(F.col(c)).alias(c) for c, _ in raw.years]
    return Grid(raw.frame.select(*cols), raw.years)


def with_entity_id(frame: DataFrame, name: str = "entity_id") -> DataFrame:
    """A bigint key unique per row, so that identical rows stay apart."""
    return frame.withColumn(name, F.monotonically_increasing_id())


def stack_years(grid: Grid, keys: list[str], value: str = "value") -> DataFrame:
    """One row per input row and year column: keys, year, value."""
    pairs = ", ".join(f"{year}, `{col}`" for col, year in grid.years)
    expr = F.expr(f"stack({len(grid.years)}, {pairs}) as (year, {value})")
    return grid.frame.select(*keys, expr)


def grid_panel(grid: Grid, with_id: bool = True) -> DataFrame:
    """The long panel of a cleaned grid: (entity_id, state, district, year, value)."""
    frame = with_entity_id(grid.frame) if with_id else grid.frame
    keys = (["entity_id"] if with_id else []) + ["state", "district"]
    return stack_years(Grid(frame, grid.years), keys)


def row_total(grid: Grid) -> Column:
    """Sum of a cleaned row's year cells."""
    return reduce(add, [F.col(c) for c, _ in grid.years])


def row_totals(grid: Grid) -> DataFrame:
    """All-year total of every grid row: (state, district, total). No shuffle."""
    return grid.frame.select("state", "district", row_total(grid).alias("total"))


def wide_year_sums(grid: Grid, frame: DataFrame | None = None) -> DataFrame:
    """Sum of every year column in one pass, returned as (year, total) rows."""
    frame = grid.frame if frame is None else frame
    sums = frame.agg(*[F.sum(c).alias(c) for c, _ in grid.years])
    return stack_years(Grid(sums, grid.years), [], "total").select(
        "year", F.coalesce("total", F.lit(0)).cast("long").alias("total"))
