"""Trend models, scores and forecasts against known answers and brute force.

The 13-point series below (thousands of accidents, 2003-2015) has hand-checked
answers; the cubic and the forest are also checked against plain NumPy /
Python versions of the same definitions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import evaluation, trend

YEARS = list(range(2003, 2016))
VALUES = [1000 * v for v in (400, 420, 415, 450, 470, 465, 490, 510, 505, 500, 495, 510, 520)]


def series_frame(spark, values=VALUES, years=YEARS, key=None):
    rows = [(y, int(v)) if key is None else (key, y, int(v)) for y, v in zip(years, values)]
    cols = ["year", "total"] if key is None else ["s", "year", "total"]
    return spark.createDataFrame(rows, cols)


def predictions(spark, values=VALUES, years=YEARS):
    return trend.model_predictions(trend.holdout_split(series_frame(spark, values, years)))


def by_model(frame, column):
    out = {}
    for r in frame.collect():
        out.setdefault(r["model"], {})[r["year"]] = r[column]
    return out


def forest_brute_force(xs, ys, queries, trees=200, seed=42):
    """Each tree predicts the value of the nearest in-bag point, the lower one on a tie."""
    n = len(xs)
    out = {q: 0.0 for q in queries}
    for t in range(trees):
        drawn = sorted({int(hashlib.md5(f"{seed}:{t}:{d}".encode()).hexdigest()[:8], 16) % n
                        for d in range(n)})
        for q in queries:
            best = min(drawn, key=lambda i: (abs(q - xs[i]), xs[i]))
            out[q] += ys[best]
    return {q: v / trees for q, v in out.items()}


def test_linear_and_cubic_scores_and_forecasts(spark):
    preds = predictions(spark)
    scores = {r["model"]: r for r in
              evaluation.rounded_scores(evaluation.model_scores(preds)).collect()}
    lin, cub = scores["linear"], scores["polynomial"]
    assert (lin["r2_train"], lin["r2_test"], lin["r2"]) == (0.914, -11.4987, 0.7345)
    assert (lin["rmse"], lin["mae"]) == (36322.33, 36303.03)
    assert (cub["r2_train"], cub["r2_test"], cub["r2"]) == (0.9611, -35.5109, 0.3808)
    assert (cub["rmse"], cub["mae"]) == (62080.01, 50429.29)
    fc = by_model(trend.forecasts(preds), "forecast")
    assert [fc["linear"][y] for y in (2016, 2019, 2020, 2024, 2025)] == [569909, 607818, 620454, 671000,
                                                                          683636]
    assert [fc["polynomial"][y] for y in (2016, 2019, 2020, 2025)] == [370757, 104696, 0, 0]


def test_cubic_matches_numpy_least_squares(spark):
    preds = by_model(predictions(spark), "prediction")["polynomial"]
    x = np.array(YEARS[:10], dtype=float)
    coef = np.polyfit(x - x.mean(), np.array(VALUES[:10], dtype=float), 3)
    for year in range(2003, 2026):
        assert preds[year] == pytest.approx(np.polyval(coef, year - x.mean()), rel=1e-9, abs=1e-6)


def test_forest_matches_brute_force_and_laws(spark):
    preds = by_model(predictions(spark), "prediction")["random_forest"]
    expected = forest_brute_force(YEARS[:10], VALUES[:10], range(2003, 2026))
    for year, value in expected.items():
        assert preds[year] == pytest.approx(value, rel=1e-12)
    assert preds[2003] == pytest.approx(408600)
    assert preds[2008] == pytest.approx(468475)
    assert {round(preds[y], 6) for y in range(2012, 2026)} == {501700.0}
    assert min(VALUES[:10]) <= min(preds.values()) <= max(preds.values()) <= max(VALUES[:10])


def test_grouped_fit_equals_separate_fits(spark):
    other = [v * 0.5 + 7000 * (i % 3) for i, v in enumerate(VALUES)]
    both = series_frame(spark, VALUES, key="a").unionByName(series_frame(spark, other, key="b"))
    grouped = trend.model_predictions(trend.holdout_split(both, ["s"]), ["s"])
    for key, values in (("a", VALUES), ("b", other)):
        alone = {(r["model"], r["year"]): r["prediction"] for r in predictions(spark, values).collect()}
        mine = {(r["model"], r["year"]): r["prediction"]
                for r in grouped.where(F.col("s") == key).collect()}
        assert mine.keys() == alone.keys()
        for k, v in alone.items():
            assert mine[k] == pytest.approx(v, rel=1e-9, abs=1e-6)


def test_shifting_periods_keeps_fitted_values(spark):
    base = by_model(predictions(spark), "prediction")
    shifted = by_model(predictions(spark, VALUES, [y + 100 for y in YEARS]), "prediction")
    for model in ("linear", "polynomial", "random_forest"):
        for year, value in base[model].items():
            assert shifted[model][year + 100] == pytest.approx(value, rel=1e-7, abs=1e-3)


def test_short_series_gives_null_cubic_not_zero(spark):
    preds = predictions(spark, VALUES[:6], YEARS[:6])
    cubic = by_model(preds, "prediction")["polynomial"]
    assert all(v is None for v in cubic.values())
    fc = by_model(trend.forecasts(preds), "forecast")["polynomial"]
    assert all(v is None for v in fc.values())


def test_exact_line_in_the_millions_is_forecast_exactly(spark):
    values = [70_000_000 + 123_457 * i for i in range(13)]
    got = by_model(trend.forecasts(predictions(spark, values)), "forecast")
    want = {2016 + i: 70_000_000 + 123_457 * (13 + i) for i in range(10)}
    assert got["polynomial"] == want


@pytest.mark.parametrize("level", [7, 5000, 123457])
def test_constant_series_scores(spark, level):
    preds = predictions(spark, [level] * 13)
    scores = {r["model"]: r for r in evaluation.model_scores(preds).collect()}
    for model in scores.values():
        assert (model["r2_train"], model["r2_test"], model["r2"]) == (1.0, 1.0, 1.0)
    assert scores["linear"]["rmse"] == pytest.approx(0.0, abs=1e-6)


def test_best_model_tie_goes_to_model_order(spark):
    rows = [("random_forest", 0.5), ("polynomial", 0.5), ("linear", 0.4)]
    frame = spark.createDataFrame(rows, "model string, r2_test double")
    best = evaluation.best_model(frame).collect()
    assert [(r["model"], r["r2_test"]) for r in best] == [("polynomial", 0.5)]
    nulls = spark.createDataFrame([("linear", None), ("polynomial", -3.0)], "model string, r2_test double")
    assert evaluation.best_model(nulls).collect()[0]["model"] == "polynomial"


def breaks_brute_force(series, train_end, k=trend.BREAK_K, min_train=trend.BREAK_MIN_TRAIN):
    """The trend-break rule in NumPy: polyfit line, residual standard error with n - 2."""
    out = {}
    for key, points in series.items():
        train = [(x, y) for x, y in points if x <= train_end]
        if len(train) < min_train:
            continue
        xs, ys = np.array(train, dtype=float).T
        slope, intercept = np.polyfit(xs, ys, 1)
        s = np.sqrt(np.sum((ys - (intercept + slope * xs)) ** 2) / (len(train) - 2))
        for x, y in points:
            r = y - (intercept + slope * x)
            if x > train_end and abs(r) > k * s and abs(r) > 0.5:
                out[(key, x)] = r
    return out


def test_trend_breaks_match_brute_force(spark):
    rng = np.random.default_rng(7)
    series = {
        "steady": [(y, 100 + 5 * (y - 2003) + int(rng.integers(-3, 4))) for y in YEARS],
        "jump": [(y, 100 + 5 * (y - 2003) + int(rng.integers(-3, 4)) + (200 if y == 2014 else 0))
                 for y in YEARS],
        "exact": [(y, 10 * (y - 2003) + (1 if y == 2015 else 0)) for y in YEARS],
        "flat": [(y, 7) for y in YEARS],
        "short": [(y, 50 * (y - 2010)) for y in YEARS if y >= 2011],
    }
    rows = [(k, x, y) for k, pts in series.items() for x, y in pts]
    got = trend.trend_breaks(spark.createDataFrame(rows, ["s", "year", "value"]), ["s"], 2012).collect()
    want = breaks_brute_force(series, 2012)
    assert {(r["s"], r["year"]) for r in got} == set(want)
    for r in got:
        assert r["residual"] == pytest.approx(want[(r["s"], r["year"])], rel=1e-9, abs=1e-6)
    # The jump is caught, the exact line's one-accident departure too; the flat and
    # the two-point series are never judged broken.
    assert ("jump", 2014) in want and ("exact", 2015) in want
    assert not any(k in ("flat", "short") for k, _ in want)


def test_line_fit_in_place_equals_grouped_fit(spark):
    """The window form of the line gives the grouped fit's predictions, series by series."""
    a = [v * 0.5 + 7000 * (i % 3) for i, v in enumerate(VALUES)]
    rows = [("a", y, int(v)) for y, v in zip(YEARS, a)] + [("b", y, int(v)) for y, v in zip(YEARS, VALUES)]
    rows += [("c", 2014, 5), ("c", 2015, 9)]  # two points, both held out: no fit
    split = trend.holdout_split(spark.createDataFrame(rows, ["s", "year", "total"]), ["s"])
    got = {(r["s"], r["year"]): r["prediction"] for r in trend.linear_fit_in_place(split, ["s"]).collect()}
    fits = {r["s"]: r for r in trend.fit_linear(split.where(F.col("split") == "train"), ["s"]).collect()}
    for (s, year), pred in got.items():
        if s == "c":
            assert pred is None
        else:
            assert pred == pytest.approx(fits[s]["intercept"] + fits[s]["slope"] * year, rel=1e-12)
