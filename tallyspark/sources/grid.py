"""The published wide table: one row per district, one text column per year.

Cells are read as text on purpose: the published sheet mixes formatted numbers,
junk and blanks, and the number rule in ``functions.numbers`` decides what a
cell means.  Year columns are recognised by name, in any order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Column names of year cells in the published grid: "y" and four digits.
GRID_YEAR_PATTERN = r"^y(\d{4})$"
# Column names of year cells in a plain spreadsheet export: digits only.
CSV_YEAR_PATTERN = r"^(\d+)$"


def year_columns(columns: list[str], pattern: str = GRID_YEAR_PATTERN) -> list[tuple[str, int]]:
    """(column, year) pairs for the columns whose name is a year, by year."""
    found = []
    for name in columns:
        m = re.match(pattern, name)
        if m:
            found.append((name, int(m.group(1))))
    return sorted(found, key=lambda pair: (pair[1], pair[0]))


def _all_string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_grid(spark: SparkSession, path: str, pattern: str = GRID_YEAR_PATTERN) -> DataFrame:
    """Read the grid from Parquet with an explicit all-text schema.

    Only the file footer is consulted for the column names; every column is
    then read as a string.  Fails when no column name is a year.
    """
    columns = spark.read.parquet(path).columns
    if not year_columns(columns, pattern):
        raise ValueError(f"no year column in {path}: {columns}")
    return spark.read.schema(_all_string_schema(columns)).parquet(path)


def read_grid_csv(spark: SparkSession, path: str, pattern: str = CSV_YEAR_PATTERN) -> DataFrame:
    """Read a spreadsheet export (CSV with a header row), every column as text."""
    header = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .csv(path).columns)
    if not year_columns(header, pattern):
        raise ValueError(f"no year column in {path}: {header}")
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .schema(_all_string_schema(header)).csv(path))


def write_grid_csv(grid: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; nulls are empty fields, names keep their spaces."""
    (grid.write.option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def convert_grid_csv(spark: SparkSession, csv_path: str, path: str) -> None:
    """Write a spreadsheet export as the Parquet grid that every grid job reads."""
    frame = read_grid_csv(spark, csv_path)
    years = {name: f"y{year:04d}" for name, year in year_columns(frame.columns, CSV_YEAR_PATTERN)}
    frame.select(*(F.col(f"`{c}`").alias(years.get(c, c.lower())) for c in frame.columns)).write.parquet(path)
