"""Hypothesis tests, one result row per series.

The tests are written as grouped aggregations plus the tail expressions of
``functions.distributions``; the statistic of every series of a table is
computed in one Spark job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.distributions import (chi_square_upper_p, normal_quantile,
                                                normal_two_sided_p, normal_upper_p,
                                                t_two_sided_p)
from tallyspark.operators.summaries import series_moments

ALPHA = 0.05
MU0 = 500000.0
Z_CRITICAL = 1.96

# Royston (1995), Algorithm AS R94: polynomial coefficients (in u = n^-1/2) of
# the two largest Shapiro-Wilk weights, and of the mean and log standard
# deviation of the normalised statistic for n = 4..11 (in n) and n >= 12 (in ln n).
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)
SW_G = (-2.273, 0.459)


def _poly(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + c
    return out


def _moment_tests(series: DataFrame, by: Sequence[str], value: str, mu0: float) -> DataFrame:
    m = series_moments(series, by, value)
    ok = (F.col("n") >= 2) & (F.col("sd") > 0)
    stat = F.when(ok, (F.col("mean") - mu0) / (F.col("sd") / F.sqrt(F.col("n").cast("double"))))
    return m.withColumn("statistic", stat).drop("se")


def t_test(series: DataFrame, by: Sequence[str] = (), value: str = "total", mu0: float = MU0,
           alpha: float = ALPHA) -> DataFrame:
    """Two-sided one-sample t-test of the mean against mu0."""
    t = _moment_tests(series, by, value, mu0)
    p = t_two_sided_p(F.col("statistic"), F.col("n") - 1)
    return (t.withColumn("p", F.when(F.col("statistic").isNotNull(), p))
            .withColumn("reject", F.col("p") < alpha)
            .select(*by, "n", "mean", "sd", "statistic", "p", "reject"))


def z_test(series: DataFrame, by: Sequence[str] = (), value: str = "total", mu0: float = MU0,
           critical: float = Z_CRITICAL) -> DataFrame:
    """The t statistic judged against the normal: reject when |z| > critical."""
    z = _moment_tests(series, by, value, mu0)
    return (z.withColumn("p", F.when(F.col("statistic").isNotNull(),
                                     normal_two_sided_p(F.col("statistic"))))
            .withColumn("reject", F.abs(F.col("statistic")) > critical)
            .select(*by, "n", "mean", "sd", "statistic", "p", "reject"))


def shapiro_weights(sizes: DataFrame) -> DataFrame:
    """Shapiro-Wilk coefficients a(n, i) for every series length n in ``sizes``.

    The table depends on n only, not on the data, so it is built once per
    distinct length: Sum(n) rows.  Normal scores come from a vectorised
    quantile function applied to this small table only.
    """
    idx = (sizes.where(F.col("n") >= 3).select("n").distinct()
           .select("n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")))
    n = F.col("n").cast("double")
    m = idx.withColumn("m", normal_quantile((F.col("i") - 0.375) / (n + 0.25)))
    per_n = Window.partitionBy("n")
    m = (m.withColumn("msq", F.sum(F.col("m") * F.col("m")).over(per_n))
         .withColumn("mn", F.max(F.when(F.col("i") == F.col("n"), F.col("m"))).over(per_n))
         .withColumn("mn1", F.max(F.when(F.col("i") == F.col("n") - 1, F.col("m"))).over(per_n)))
    u = 1.0 / F.sqrt(n)
    an = F.col("mn") / F.sqrt("msq") + _poly(SW_C1, u)
    an1 = F.col("mn1") / F.sqrt("msq") + _poly(SW_C2, u)
    m = m.withColumn("an", an).withColumn("an1", an1)
    big = F.col("n") > 5
    eps = F.when(big, F.try_divide(F.col("msq") - 2 * F.col("mn") ** 2 - 2 * F.col("mn1") ** 2,
                                   1 - 2 * F.col("an") ** 2 - 2 * F.col("an1") ** 2)
                 ).otherwise(F.try_divide(F.col("msq") - 2 * F.col("mn") ** 2, 1 - 2 * F.col("an") ** 2))
    i, nn = F.col("i"), F.col("n")
    a = (F.when(nn == 3, F.when(i == 1, -math.sqrt(0.5)).when(i == 3, math.sqrt(0.5)).otherwise(0.0))
         .when(i == nn, F.col("an"))
         .when(i == 1, -F.col("an"))
         .when(big & (i == nn - 1), F.col("an1"))
         .when(big & (i == 2), -F.col("an1"))
         .otherwise(F.col("m") / F.sqrt(eps)))
    return m.select("n", "i", a.alias("a"))


def shapiro_wilk(series: DataFrame, by: Sequence[str] = (), value: str = "total",
                 alpha: float = ALPHA) -> DataFrame:
    """Shapiro-Wilk W and p by Royston's approximation (exact formula for n = 3).

    Values are ranked within each series, joined to the weight table on
    (n, rank) and summed.  w, p and reject are null for n < 3 or a constant
    series.
    """
    x = F.col(value).cast("double")
    w_all = Window.partitionBy(*by)
    ranked = (series.select(*by, x.alias("_x"))
              .withColumn("i", F.row_number().over(Window.partitionBy(*by).orderBy("_x")))
              .withColumn("n", F.count(F.lit(1)).over(w_all)))
    weights = shapiro_weights(ranked.select("n"))
    stats = (ranked.join(weights, ["n", "i"], "left")
             .groupBy(*by).agg(F.first("n").alias("n"), F.sum(F.col("a") * F.col("_x")).alias("_ax"),
                               (F.var_pop("_x") * F.count(F.lit(1))).alias("_ss")))
    ok = (F.col("n") >= 3) & (F.col("_ss") > 0)
    w = F.least(F.lit(1.0), F.col("_ax") * F.col("_ax") / F.col("_ss"))
    stats = stats.withColumn("w", F.when(ok, w))
    n = F.col("n").cast("double")
    w1 = F.log(F.greatest(1.0 - F.col("w"), F.lit(1e-300)))
    gamma = _poly(SW_G, n)
    small_y = -F.log(F.greatest(gamma - w1, F.lit(1e-300)))
    small = normal_upper_p((small_y - _poly(SW_C3, n)) / F.exp(_poly(SW_C4, n)))
    ln_n = F.log(n)
    large = normal_upper_p((w1 - _poly(SW_C5, ln_n)) / F.exp(_poly(SW_C6, ln_n)))
    exact3 = F.greatest(F.lit(0.0), (6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - math.asin(math.sqrt(0.75))))
    p = (F.when(F.col("w").isNull(), F.lit(None).cast("double"))
         .when(F.col("w") >= 1.0, F.lit(1.0))
         .when(F.col("n") == 3, exact3)
         .when(F.col("n") <= 11, F.when(w1 >= gamma, F.lit(0.0)).otherwise(small))
         .otherwise(large))
    # least() skips nulls, so keep an undefined p null explicitly.
    return (stats.withColumn("p", F.when(p.isNotNull(), F.least(F.lit(1.0), p)))
            .withColumn("reject", F.col("p") < alpha)
            .select(*by, F.col("n").cast("long").alias("n"), "w", "p", "reject"))


def chi_square_equal_shares(totals: DataFrame, by: Sequence[str] = (), category: str = "region",
                            value: str = "total", alpha: float = ALPHA) -> DataFrame:
    """Goodness of fit of category totals to equal shares.

    observed is a map category -> total; expected is the mean total.  Null
    statistic, p and reject when expected is 0 or there are fewer than 2
    categories.
    """
    agg = totals.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(category), F.col(value).cast("long"))))
        .alias("observed"),
        F.count(F.lit(1)).alias("_k"),
        F.sum(F.col(value).cast("double")).alias("_sum"))
    e = F.col("_sum") / F.col("_k")
    agg = agg.withColumn("expected", e)
    ok = (F.col("expected") != 0) & (F.col("_k") >= 2)
    stat = F.aggregate(F.map_values("observed"), F.lit(0.0),
                       lambda acc, o: acc + (o - F.col("expected")) * (o - F.col("expected"))
                       / F.col("expected"))
    agg = agg.withColumn("statistic", F.when(ok, stat))
    agg = agg.withColumn("p", F.when(ok, chi_square_upper_p(F.col("statistic"), F.col("_k") - 1)))
    return agg.withColumn("reject", F.col("p") < alpha).select(
        *by, "observed", "expected", "statistic", "p", "reject")


def mean_tests(series: DataFrame, by: Sequence[str] = (), value: str = "total", mu0: float = MU0,
               critical: float = Z_CRITICAL, alpha: float = ALPHA) -> DataFrame:
    """t-test and z-test of every series from one set of moments.

    Columns: by..., n, mean, sd, t, t_p, t_reject, z_p, z_reject.
    """
    m = _moment_tests(series, by, value, mu0)
    defined = F.col("statistic").isNotNull()
    return (m.withColumn("t", F.col("statistic"))
            .withColumn("t_p", F.when(defined, t_two_sided_p(F.col("t"), F.col("n") - 1)))
            .withColumn("t_reject", F.col("t_p") < alpha)
            .withColumn("z_p", F.when(defined, normal_two_sided_p(F.col("t"))))
            .withColumn("z_reject", F.abs(F.col("t")) > critical)
            .select(*by, "n", "mean", "sd", "t", "t_p", "t_reject", "z_p", "z_reject"))
