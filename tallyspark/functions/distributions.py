"""Tail probabilities of the normal, Student t and chi-square distributions.

Spark SQL has no error function or log-gamma, so the tails are written as
column expressions over short fixed sums (``aggregate`` over a ``sequence``).
They stay inside the JVM and run once per tested series, not per data row.

Sources: Abramowitz and Stegun, Handbook of Mathematical Functions, 26.2.11
(series for the normal integral), 26.2.14 (continued fraction for its tail),
26.7.3-26.7.4 (Student t) and 26.4.4-26.4.5 (chi-square); Wichura (1988),
Algorithm AS 241, for the normal quantile function.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SERIES_TERMS = 120
_FRACTION_TERMS = 300
_SWITCH = 3.0
_TAIL_TERMS = 60


def normal_pdf(z: Column) -> Column:
    return F.exp(-z * z / 2.0) / math.sqrt(2.0 * math.pi)


def _upper_tail_nonneg(z: Column) -> Column:
    """Q(z) = 1 - Phi(z) for z >= 0, accurate in relative terms far out."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.struct(z.alias("term"), z.alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] * z * z / (2 * k + 1)).alias("term"),
            (acc["total"] + acc["term"] * z * z / (2 * k + 1)).alias("total")),
    )["total"]
    near = F.lit(0.5) - normal_pdf(z) * series
    fraction = F.aggregate(
        F.sequence(F.lit(_FRACTION_TERMS), F.lit(1), F.lit(-1)),
        z.cast("double"),
        lambda acc, k: z + k / acc,
    )
    far = normal_pdf(z) / fraction
    return F.when(z < _SWITCH, near).otherwise(far)


def normal_cdf(z: Column) -> Column:
    """Phi(z), the standard normal distribution function."""
    az = F.abs(z)
    q = _upper_tail_nonneg(az)
    return F.when(z.isNull(), F.lit(None).cast("double")).when(z >= 0, 1.0 - q).otherwise(q)


def normal_two_sided_p(z: Column) -> Column:
    """2 (1 - Phi(|z|)); null for a null z."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), 2.0 * _upper_tail_nonneg(F.abs(z))))


def normal_upper_p(z: Column) -> Column:
    """1 - Phi(z)."""
    az = F.abs(z)
    q = _upper_tail_nonneg(az)
    return F.when(z >= 0, q).otherwise(1.0 - q)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom.

    With theta = atan(|t| / sqrt(df)) the distribution function is a finite
    sum of powers of cos(theta); it takes df / 2 terms.  Where t^2 > df, one
    minus that sum would lose the tail's digits, so the tail is summed itself:
    an incomplete beta function as a series of positive terms in
    x = df / (df + t^2) < 1/2.
    """
    nu = df.cast("int")
    theta = F.atan(F.abs(t) / F.sqrt(nu.cast("double")))
    c = F.cos(theta)
    s = F.sin(theta)
    j0 = nu % 2
    last = F.floor((nu - 2 - j0) / 2).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        F.struct(F.lit(1.0).alias("coef"), F.pow(c, j0).alias("cpow"), F.lit(0.0).alias("total")),
        lambda acc, k: F.struct(
            (acc["coef"] * (j0 + 2 * k + 1) / (j0 + 2 * k + 2)).alias("coef"),
            (acc["cpow"] * c * c).alias("cpow"),
            (acc["total"] + acc["coef"] * acc["cpow"]).alias("total")),
    )["total"]
    sum_terms = F.when(last >= 0, total).otherwise(F.lit(0.0))
    p = (F.when(j0 == 0, 1.0 - sum_terms * s)
         .otherwise(1.0 - (2.0 / math.pi) * (theta + sum_terms * s)))
    half = nu / 2.0
    x = nu / (nu + t * t)
    # Gamma((nu + 1) / 2) / (Gamma(nu / 2) sqrt(pi)), from its value at 1 or 2 in steps of two.
    first = F.when(j0 == 0, F.lit(0.5)).otherwise(F.lit(1.0 / math.pi))
    gammas = F.when(nu <= 2, first).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.floor((nu - 1) / 2).cast("int"), F.lit(1))), first,
        lambda acc, k: acc * (2 * k + 1 - j0) / (2 * k - j0)))
    series = F.aggregate(
        F.sequence(F.lit(0), F.lit(_TAIL_TERMS)),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, k: F.struct((acc["term"] * x * (half + 0.5 + k) / (half + 1.0 + k)).alias("term"),
                                (acc["total"] + acc["term"]).alias("total")))["total"]
    p = F.when(t * t > nu, F.pow(x, half) * F.sqrt(1.0 - x) * gammas / half * series).otherwise(p)
    return F.when(t.isNull() | (nu < 1), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))


def chi_square_upper_p(x: Column, df: Column) -> Column:
    """Upper tail probability of chi-square with ``df`` degrees of freedom at x.

    Q(x; k) is a finite sum of k / 2 terms, seeded for odd k by the normal
    tail; the terms are carried in logarithms so that a huge statistic gives 0
    rather than an overflow.
    """
    k = df.cast("int")
    half = x / 2.0
    j0 = k % 2
    count = ((k - j0) / 2).cast("int")
    log_first = F.when(j0 == 0, -half).otherwise(
        0.5 * F.log(F.greatest(half, F.lit(1e-300))) - half - math.log(math.sqrt(math.pi) / 2.0))
    total = F.aggregate(
        F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
        F.struct(log_first.alias("logterm"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct(
            (acc["logterm"] + F.log(F.greatest(half, F.lit(1e-300)))
             - F.log((j0 + 2 * i) / 2.0 + 1.0)).alias("logterm"),
            (acc["total"] + F.exp(acc["logterm"])).alias("total")),
    )["total"]
    terms = F.when(count >= 1, total).otherwise(F.lit(0.0))
    base = F.when(j0 == 0, F.lit(0.0)).otherwise(2.0 * _upper_tail_nonneg(F.sqrt(x)))
    p = F.when(x <= 0, F.lit(1.0)).otherwise(base + terms)
    return F.when(x.isNull() | (k < 1), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))


# Wichura (1988), Algorithm AS 241 (PPND16): coefficients of the rational
# approximations of the normal quantile, constant term first.  Central region
# |p - 0.5| <= 0.425, in r = 0.180625 - (p - 0.5)^2:
AS241_A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
           13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
           33430.575583588128105, 2509.0809287301226727)
AS241_B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
           21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
           5226.495278852545925)
# Intermediate tail, in r = sqrt(-ln(min(p, 1 - p))) - 1.6 while that root is <= 5:
AS241_C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
           3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
           0.0227238449892691845833, 7.7454501427834140764e-4)
AS241_D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
           0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
           1.05075007164441684324e-9)
# Far tail, in r = sqrt(-ln(min(p, 1 - p))) - 5:
AS241_E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
           0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
           2.71155556874348757815e-5, 2.01033439929228813265e-7)
AS241_F = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
           7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
           2.04426310338993978564e-15)


def _horner(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + c
    return out


def normal_quantile(p: Column) -> Column:
    """Phi^-1(p) for 0 < p < 1 (null elsewhere), to about 1e-16 relative error."""
    q = p - 0.5
    central_r = 0.180625 - q * q
    central = q * _horner(AS241_A, central_r) / _horner(AS241_B, central_r)
    root = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    tail = F.when(root <= 5.0, _horner(AS241_C, root - 1.6) / _horner(AS241_D, root - 1.6)) \
        .otherwise(_horner(AS241_E, root - 5.0) / _horner(AS241_F, root - 5.0))
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    inside = (p > 0.0) & (p < 1.0)
    return F.when(inside & (F.abs(q) <= 0.425), central).when(inside, signed_tail)
