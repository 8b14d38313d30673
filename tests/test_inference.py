"""Hypothesis tests against known answers, numerical integration and edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.display import compact, p_value_text
from tallyspark.functions.distributions import t_two_sided_p
from tallyspark.operators import inference

YEARS = list(range(2003, 2016))
VALUES = [1000 * v for v in (400, 420, 415, 450, 470, 465, 490, 510, 505, 500, 495, 510, 520)]


def series(spark, values, key=None):
    if key is None:
        return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "year int, total double")
    return spark.createDataFrame([(key, i, float(v)) for i, v in enumerate(values)],
                                 "s string, year int, total double")


def t_two_sided_by_integration(t, df):
    """2 * upper tail of Student's t, integrated in theta = atan(x / sqrt(df)).

    With x = sqrt(df) tan(theta) the tail becomes a finite, smooth integral of
    cos(theta)^(df - 1) from atan(|t| / sqrt(df)) to pi / 2.
    """
    theta = np.linspace(math.atan(abs(t) / math.sqrt(df)), math.pi / 2, 2_000_001)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    integrand = np.cos(theta) ** (df - 1)
    return 2 * math.exp(log_c) * math.sqrt(df) * np.trapezoid(integrand, theta)


def test_t_and_z_tests_known_answers(spark):
    s = series(spark, VALUES)
    t = inference.t_test(s).collect()[0]
    z = inference.z_test(s).collect()[0]
    assert t["n"] == 13 and t["mean"] == pytest.approx(473076.923, rel=1e-6)
    assert t["sd"] == pytest.approx(40390.72, rel=1e-6)
    assert round(t["statistic"], 4) == -2.4033 and round(t["p"], 4) == 0.0333 and t["reject"]
    assert round(z["statistic"], 4) == -2.4033 and round(z["p"], 4) == 0.0162 and z["reject"]
    t2 = inference.t_test(s, mu0=496000.0).collect()[0]
    z2 = inference.z_test(s, mu0=496000.0).collect()[0]
    assert round(t2["statistic"], 4) == -2.0463 and round(t2["p"], 4) == 0.0633 and not t2["reject"]
    assert round(z2["p"], 4) == 0.0407 and z2["reject"]


@pytest.mark.parametrize("df,t", [(1, 0.7), (2, 3.1), (5, -1.2), (12, 2.4), (29, 0.05), (40, 4.5)])
def test_t_tail_matches_integration(spark, df, t):
    frame = spark.createDataFrame([(t, df)], "t double, df int")
    p = frame.select(t_two_sided_p(F.col("t"), F.col("df")).alias("p")).collect()[0]["p"]
    assert p == pytest.approx(t_two_sided_by_integration(t, df), abs=1e-9)


def test_shapiro_wilk_known_answers(spark):
    r = inference.shapiro_wilk(series(spark, VALUES)).collect()[0]
    assert (r["n"], round(r["w"], 4), round(r["p"], 4), r["reject"]) == (13, 0.8924, 0.1053, False)
    classic = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    r = inference.shapiro_wilk(series(spark, classic)).collect()[0]
    assert (round(r["w"], 4), round(r["p"], 4), r["reject"]) == (0.7888, 0.0067, True)


def test_shapiro_wilk_per_series_equals_single_runs(spark):
    other = [3, 9, 4, 4, 8, 1, 7, 7, 2, 6, 5, 9, 8, 2, 2]
    both = series(spark, VALUES, "a").unionByName(series(spark, other, "b"))
    grouped = {r["s"]: r for r in inference.shapiro_wilk(both, ["s"]).collect()}
    for key, values in (("a", VALUES), ("b", other)):
        alone = inference.shapiro_wilk(series(spark, values)).collect()[0]
        assert grouped[key]["w"] == pytest.approx(alone["w"], rel=1e-12)
        assert grouped[key]["p"] == pytest.approx(alone["p"], rel=1e-12)


def test_chi_square_known_answer(spark):
    rows = [(f"r{i}", v) for i, v in enumerate([2883, 3019, 3091, 3047, 2960])]
    r = inference.chi_square_equal_shares(spark.createDataFrame(rows, "region string, total long")).collect()[0]
    assert r["expected"] == pytest.approx(3000.0)
    assert r["statistic"] == pytest.approx(8.7133, abs=1e-4)
    assert r["p"] == pytest.approx(0.068678, abs=1e-6)
    assert r["observed"] == dict(rows) and not r["reject"]


def test_undefined_tests_are_null(spark):
    const = series(spark, [7.0] * 13)
    for frame in (inference.t_test(const), inference.z_test(const)):
        r = frame.collect()[0]
        assert r["statistic"] is None and r["p"] is None and r["reject"] is None
    sw = inference.shapiro_wilk(const).collect()[0]
    assert sw["w"] is None and sw["p"] is None and sw["reject"] is None
    zero = spark.createDataFrame([("a", 0), ("b", 0)], "region string, total long")
    r = inference.chi_square_equal_shares(zero).collect()[0]
    assert r["statistic"] is None and r["p"] is None
    one = spark.createDataFrame([(5.0,)], "total double")
    assert inference.t_test(one).collect()[0]["p"] is None


def test_mean_tests_equal_separate_tests(spark):
    other = [float(v) for v in range(480000, 493000, 1000)]
    both = series(spark, VALUES, "a").unionByName(series(spark, other, "b"))
    grouped = {r["s"]: r for r in inference.mean_tests(both, ["s"]).collect()}
    for key, values in (("a", VALUES), ("b", other)):
        t = inference.t_test(series(spark, values)).collect()[0]
        z = inference.z_test(series(spark, values)).collect()[0]
        g = grouped[key]
        assert (g["t"], g["t_p"], g["t_reject"]) == (t["statistic"], t["p"], t["reject"])
        assert (g["z_p"], g["z_reject"]) == (z["p"], z["reject"])


def test_normal_quantile_matches_standard_library(spark):
    from statistics import NormalDist

    from tallyspark.functions.distributions import normal_quantile
    ps = [1e-300, 1e-20, 1e-5, 0.001, 0.02425, 0.075, 0.25, 0.5, 0.6, 0.925, 0.999999, 1 - 1e-12]
    frame = spark.createDataFrame([(p,) for p in ps] + [(0.0,), (1.0,), (None,)], "p double")
    for r in frame.select("p", normal_quantile(F.col("p")).alias("z")).collect():
        if r["p"] is None or r["p"] in (0.0, 1.0):
            assert r["z"] is None
        else:
            assert r["z"] == pytest.approx(NormalDist().inv_cdf(r["p"]), rel=1e-14, abs=1e-15)


def test_far_t_tail_keeps_its_digits(spark):
    p = spark.range(1).select(t_two_sided_p(F.lit(-1000.0), F.lit(12)).alias("p")).first()["p"]
    assert p == pytest.approx(6.73551e-31, rel=1e-5)
    # One degree of freedom is the Cauchy distribution, two has a closed form.
    one, two = spark.range(1).select(t_two_sided_p(F.lit(1e6), F.lit(1)), t_two_sided_p(F.lit(1e6), F.lit(2))).first()
    assert one == pytest.approx(2 / np.pi * 1e-6, rel=1e-9)
    assert two == pytest.approx(1e-12, rel=1e-6)


def test_display_strings_round_before_choosing_a_unit(spark):
    frame = spark.createDataFrame([(999_960, 0.00004), (999_940, 0.0000004), (999, 0.5)], "n long, p double")
    got = [tuple(r) for r in frame.select(compact(F.col("n")), p_value_text(F.col("p"))).collect()]
    assert got == [("1.00M", "0.000040"), ("999.9K", "< 0.000001"), ("999", "0.500000")]
