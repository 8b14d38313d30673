"""Jobs that read the report feed as a stream and return the maintained tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans.feed import FEED_CTE, REGISTRY, REPORTS
from tallyspark.sources.feed import table_path
from tallyspark.streaming import reports as stream


def report_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stream.run_current_counts(spark, table_path(data_dir, REPORTS), table_path(data_dir, REGISTRY))
    return stream.read_current_counts(spark, out)


def stream_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stream.run_current_counts(spark, table_path(data_dir, REPORTS), table_path(data_dir, REGISTRY))
    return stream.read_year_totals(spark, out)


def stream_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stream.run_arrivals(spark, table_path(data_dir, REPORTS))
    return stream.read_arrivals(spark, out)


# ------------------------------------------------------------ reference SQL
# The streaming jobs must end where the batch jobs do.

REPORT_STREAM_COUNTS_SQL = FEED_CTE + """
SELECT district_id, year, value, revision, reported_at, report_id, reports FROM current_counts
"""
STREAM_YEAR_TOTALS_SQL = FEED_CTE + """
SELECT year, CAST(SUM(value) AS BIGINT) AS total, count(*) AS districts FROM current_counts GROUP BY year
"""
STREAM_ARRIVALS_BY_MONTH_SQL = """
SELECT date_trunc('month', reported_at)::TIMESTAMP AS month, source, count(*) AS rows,
       count(DISTINCT report_id) AS reports
FROM accident_reports GROUP BY 1, 2
"""
