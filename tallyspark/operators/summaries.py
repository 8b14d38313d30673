"""Totals, counts and moments.

All are hash aggregations with map-side partial aggregation; a hot group
(one state holding a large share of rows) is pre-aggregated in every task
before the shuffle, so it costs no more than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_totals(rows: DataFrame, group: str = "state", value: str = "total",
                 out: str = "total", by: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` per group; rows without a group are left out."""
    return (rows.where(F.col(group).isNotNull())
            .groupBy(*by, group).agg(F.sum(value).cast("long").alias(out)))


def period_totals(panel: DataFrame, by: Sequence[str] = (), period: str = "year",
                  value: str = "value", out: str = "total") -> DataFrame:
    """Sum over all entities per period (and per ``by`` key)."""
    return panel.groupBy(*by, period).agg(F.sum(value).cast("long").alias(out))


def coverage_counts(frame: DataFrame, group: str = "state", entity: str = "district") -> DataFrame:
    """Exact numbers of distinct non-null group names and entity names."""
    return frame.agg(F.count_distinct(group).alias("states"),
                     F.count_distinct(entity).alias("districts"))


def peak_period(series: DataFrame, by: Sequence[str] = (), period: str = "year",
                value: str = "total") -> DataFrame:
    """Period with the largest value; the earliest wins a tie."""
    return series.groupBy(*by).agg(
        F.max_by(F.col(period), F.struct(F.col(value), -F.col(period))).alias("peak_year"),
        F.max(value).alias("peak"))


def series_moments(series: DataFrame, by: Sequence[str] = (), value: str = "total") -> DataFrame:
    """n, mean, sample standard deviation (n - 1) and standard error."""
    x = F.col(value).cast("double")
    return (series.groupBy(*by)
            .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"))
            .withColumn("se", F.col("sd") / F.sqrt(F.col("n").cast("double"))))


def period_change(series: DataFrame, by: Sequence[str] = (), period: str = "year",
                  value: str = "total") -> DataFrame:
    """Percentage change against the previous row of the series.

    The first row of each series is dropped.  A zero previous value gives a
    null change.  ``rise`` is true for a change of 0 or more.
    """
    w = Window.partitionBy(*by).orderBy(period)
    prev = F.lag(value).over(w)
    cur = F.col(value).cast("double")
    return (series.withColumn("_prev", prev.cast("double"))
            .where(F.col("_prev").isNotNull())
            .withColumn("pct", F.try_multiply(F.try_divide(cur - F.col("_prev"), F.col("_prev")),
                                              F.lit(100.0)))
            .withColumn("rise", F.col("pct") >= 0)
            .drop("_prev"))


def region_totals(group_totals_df: DataFrame, mapping: DataFrame, group: str = "state",
                  region: str = "region", value: str = "total", by: Sequence[str] = ()) -> DataFrame:
    """Sum groups into regions through a (group, region) mapping.

    Every region of the mapping appears; a mapped group without data adds 0,
    a group missing from the mapping belongs to no region.
    """
    joined = mapping.select(group, region).join(group_totals_df, group, "left")
    return joined.groupBy(*by, region).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(value))
