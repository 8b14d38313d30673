"""Quantiles, Tukey fences, outliers, box-plot figures and correlations.

Exact quantiles count the rows per distinct value first, so a hot group's rows
are folded in their own tasks, and then look up the places they need in those
counts, dealt out by range (``operators.ordered``).  No task holds all distinct
values of a group.  The approximate variant (``percentile_approx``) takes one
pass and bounds the rank error instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ordered import exact_quantiles
from tallyspark.operators.panel import Grid

# Tukey's fence multiplier.
TUKEY_K = 1.5


def value_counts(frame: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct value (of every ``by`` key), in column ``rows``."""
    return frame.groupBy(*by, value).agg(F.count(F.lit(1)).alias("rows"))


def quantile_fences(frame: DataFrame, value: str = "total", by: Sequence[str] = (),
                    k: float = TUKEY_K, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """q1, q3, iqr and both Tukey fences of ``value`` (per ``by`` key)."""
    if exact:
        found = exact_quantiles(value_counts(frame, value, by), value, (0.25, 0.75), by)
    else:
        found = frame.groupBy(*by).agg(F.percentile_approx(value, F.array(F.lit(0.25), F.lit(0.75)), accuracy)
                                       .cast("array<double>").alias("quantiles"))
    return (found.select(*by, F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
            .withColumn("iqr", F.col("q3") - F.col("q1"))
            .withColumn("lower", F.col("q1") - k * F.col("iqr"))
            .withColumn("upper", F.col("q3") + k * F.col("iqr")))


def flag_upper_outliers(totals: DataFrame, fences: DataFrame, value: str = "total") -> DataFrame:
    """Mark rows above the upper fence and count them.

    The fence and the count are scalar subqueries: each is computed once and
    handed to every task as a constant, so no row is shuffled.
    """
    upper = fences.select("upper").scalar()
    flagged = totals.withColumn("outlier", F.coalesce(F.col(value) > upper, F.lit(False)))
    count = totals.where(F.col(value) > upper).agg(F.count(F.lit(1))).scalar()
    return flagged.withColumn("outliers", count)


def box_stats(totals: DataFrame, group: str = "state", value: str = "total",
              k: float = TUKEY_K) -> DataFrame:
    """Quartiles, whiskers and fliers of ``value`` within every group.

    A whisker is the most extreme value within k IQR of the box, never inside
    the box.  A value lies beyond its whisker exactly when it lies beyond the
    group's fence, so whiskers and fliers (ascending) come from one grouped
    pass over the counts per distinct value joined to the per-group quartiles.
    """
    counts = value_counts(totals, value, [group])
    q = F.col("quantiles")
    stats = (exact_quantiles(counts, value, (0.25, 0.5, 0.75), [group])
             .select(group, "n", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))
             .withColumn("_lo", F.col("q1") - k * (F.col("q3") - F.col("q1")))
             .withColumn("_hi", F.col("q3") + k * (F.col("q3") - F.col("q1"))))
    x = F.col(value)
    beyond = (x < F.col("_lo")) | (x > F.col("_hi"))
    copies = F.array_repeat(x.cast("long"), F.col("rows").cast("int"))
    return (counts.join(stats, group)
            .groupBy(group, "n", "q1", "median", "q3")
            .agg(F.min(F.when(x >= F.col("_lo"), x)).alias("_lw"),
                 F.max(F.when(x <= F.col("_hi"), x)).alias("_uw"),
                 F.sort_array(F.flatten(F.collect_list(F.when(beyond, copies)))).alias("fliers"))
            .select(group, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                    F.least(F.col("_lw").cast("double"), F.col("q1")).alias("lower_whisker"),
                    F.greatest(F.col("_uw").cast("double"), F.col("q3")).alias("upper_whisker"),
                    "fliers"))


def year_correlations(grid: Grid) -> DataFrame:
    """Pearson r between every ordered pair of year columns, rows as observations.

    Each wide row is emitted once per year, with that year's value beside all
    year columns, and one grouped aggregation takes the covariances of a year
    with every other, pre-aggregated in every task.  The standard deviations
    are the roots of a year's covariance with itself.  Each pair with
    year_a <= year_b yields itself and its mirror image.  A year whose values
    are all equal has a null r.
    """
    cells = [F.struct(F.lit(y).alias("year_a"), F.col(c).cast("double").alias("va")) for c, y in grid.years]
    rows = grid.frame.select(*(F.col(c).cast("double").alias(c) for c, _ in grid.years), F.inline(F.array(*cells)))
    shared = rows.groupBy("year_a").agg(*(F.covar_samp("va", c).alias(c) for c, _ in grid.years))
    pairs = F.array(*(F.struct(F.lit(y).alias("year_b"), F.col(c).alias("cv")) for c, y in grid.years))
    stats = shared.select("year_a", F.inline(pairs)).where("year_a <= year_b")
    own = F.max(F.when(F.col("year_a") == F.col("year_b"), F.sqrt("cv")))
    stats = stats.withColumns({"sa": own.over(Window.partitionBy("year_a")), "sb": own.over(Window.partitionBy("year_b"))})
    defined = (F.col("sa") > 0) & (F.col("sb") > 0)
    r = F.when(F.col("year_a") == F.col("year_b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                       F.try_divide(F.col("cv"), F.col("sa") * F.col("sb")))))
    upper = stats.select("year_a", "year_b", F.when(defined, r).alias("r"))
    both = F.array(F.struct(F.col("year_a"), F.col("year_b"), F.col("r")),
                   F.struct(F.col("year_b").alias("year_a"), F.col("year_a").alias("year_b"), F.col("r")))
    mirrored = F.when(F.col("year_a") == F.col("year_b"), F.slice(both, 1, 1)).otherwise(both)
    return upper.select(F.inline(mirrored))


def period_fences(panel: DataFrame, period: str = "year", value: str = "value",
                  k: float = TUKEY_K, fences: DataFrame | None = None) -> DataFrame:
    """Tukey fences and the number of values above the upper fence, per period.

    ``fences`` may be given precomputed (``quantile_fences`` per period).
    """
    if fences is None:
        fences = quantile_fences(panel, value, [period], k)
    counted = (value_counts(panel, value, [period]).join(fences.select(period, "upper"), period)
               .groupBy(period).agg(F.sum(F.when(F.col(value) > F.col("upper"), F.col("rows"))).alias("outliers")))
    return (fences.join(counted, period, "left")
            .select(period, "q1", "q3", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")))
