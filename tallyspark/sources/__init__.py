"""Readers for the inputs: the wide accident grid, the report feed, the registry."""

from tallyspark.sources.grid import read_grid, read_grid_csv, year_columns
from tallyspark.sources.feed import (read_registry, read_reports, read_state_regions,
                                     stream_reports, table_path)

__all__ = ["read_grid", "read_grid_csv", "year_columns", "read_registry", "read_reports",
           "read_state_regions", "stream_reports", "table_path"]
