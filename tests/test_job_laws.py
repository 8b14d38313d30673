"""Jobs whose results are not fixed to the digit, checked by their laws.

Approximate quantiles and distinct counts are held to their error bounds;
per-state models and tests are recomputed with NumPy from the state series
that DuckDB derives from the same tables; report documents must parse and
agree with the jobs they summarise.
"""

from __future__ import annotations

import bisect
import json
import math
import os

import numpy as np
import pytest

from oracle import duck
from tallyspark.plans import feed, grid, national, report
from tallyspark.session import PARTITION_BYTES, shuffle_partitions_for
from tallyspark.sources.documents import read_documents, write_documents


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def forecast_count(x: float) -> int:
    return math.trunc(round(max(x, 0.0), 6))


def test_approx_fences_within_rank_error(spark, mid_dir):
    got = feed.approx_iqr_fences(spark, mid_dir).collect()[0]
    totals = sorted(r["total"] for r in feed.district_totals(spark, mid_dir).collect())
    n = len(totals)
    for q, frac in ((got["q1"], 0.25), (got["q3"], 0.75)):
        lo, hi = bisect.bisect_left(totals, q), bisect.bisect_right(totals, q)
        assert hi > lo, "an approximate quartile must be one of the totals"
        assert lo - 0.001 * n <= frac * n <= hi + 0.001 * n
    assert got["iqr"] == got["q3"] - got["q1"]
    assert got["lower"] == got["q1"] - 1.5 * got["iqr"]
    assert got["upper"] == got["q3"] + 1.5 * got["iqr"]


def test_approx_district_count_within_error(spark, mid_dir):
    got = {r["state"]: r["districts"] for r in feed.approx_district_count(spark, mid_dir).collect()}
    exact = duck("""SELECT state, count(DISTINCT district_id) AS n FROM accident_reports
                    WHERE state IS NOT NULL AND district_id IS NOT NULL GROUP BY state""", mid_dir)
    want = dict(zip(exact["state"], exact["n"]))
    assert got.keys() == want.keys()
    for state, n in want.items():
        assert abs(got[state] - n) <= (2 if n < 40 else 0.05 * n), state


def test_national_models_follow_their_definitions(spark, small_dir):
    years = duck(grid.YEAR_TOTALS_SQL + " ORDER BY year", small_dir)
    x, y = years["year"].to_numpy(float), years["total"].to_numpy(float)
    train_x, train_y = x[:-3], y[:-3]
    line = np.polyfit(train_x, train_y, 1)
    cubic = np.polyfit(train_x - train_x.mean(), train_y, 3)
    fc = {r["year"]: r for r in national.national_forecast(spark, small_dir).collect()}
    assert sorted(fc) == list(range(2016, 2026))
    for yr, row in fc.items():
        assert abs(row["linear"] - forecast_count(np.polyval(line, yr))) <= 1
        assert abs(row["polynomial"] - forecast_count(np.polyval(cubic, yr - train_x.mean()))) <= 1
    assert len({row["random_forest"] for row in fc.values()}) == 1
    forest = {r["year"]: r["prediction"] for r in national.forest_fit(spark, small_dir).collect()}
    assert sorted(forest) == list(range(2003, 2026))
    assert all(train_y.min() <= v <= train_y.max() for v in forest.values())
    assert len({round(forest[yr], 6) for yr in range(2012, 2026)}) == 1
    again = {r["year"]: r["prediction"] for r in national.forest_fit(spark, small_dir).collect()}
    assert again == forest


def test_model_table_best_model_and_bands(spark, small_dir):
    table = {r["model"]: r for r in national.model_comparison(spark, small_dir).collect()}
    assert set(table) == {"linear", "polynomial", "random_forest"}
    r2 = {r["model"]: r for r in national.r2_scores(spark, small_dir).collect()}
    errors = {r["model"]: r for r in national.holdout_errors(spark, small_dir).collect()}
    for m in ("linear", "polynomial"):
        assert table[m]["r2_test"] == round(r2[m]["r2_test"], 4)
        assert table[m]["rmse"] == round(errors[m]["rmse"], 2)
    rf = table["random_forest"]
    assert rf["r2_train"] <= 1 and rf["rmse"] >= rf["mae"]
    best = national.best_model(spark, small_dir).collect()
    assert len(best) == 1
    assert all((t["r2_test"] or -math.inf) <= best[0]["r2_test"] for t in table.values())
    bands = national.score_bands(spark, small_dir).collect()
    assert len(bands) == 6
    for b in bands:
        v = b["value"]
        assert b["band"] == ("good" if v is not None and v >= 0.7 else
                             "mid" if v is not None and v >= 0.4 else "bad")


def test_hypothesis_report_rounds_the_tests(spark, small_dir):
    rows = {r["test"]: r for r in national.hypothesis_report(spark, small_dir).collect()}
    assert set(rows) == {"shapiro_wilk", "t_test", "z_test", "chi_square"}
    t = national.t_test(spark, small_dir).collect()[0]
    assert rows["t_test"]["statistic"] == round(t["statistic"], 4)
    assert rows["t_test"]["p_value"] == round(t["p"], 4) and rows["t_test"]["reject"] == t["reject"]
    chi = national.chi_square_regions(spark, small_dir).collect()[0]
    want = 0.0 if chi["p"] <= 0.000001 else round(chi["p"], 6)
    assert rows["chi_square"]["p_value"] == want
    assert all(r["conclusion"] for r in rows.values())


@pytest.fixture(scope="module")
def state_series(small_dir):
    frame = duck(feed.STATE_SERIES_SQL + " ORDER BY state, year", small_dir)
    return {s: g["total"].to_numpy(float) for s, g in frame.groupby("state")}


def test_state_forecasts_and_scores_by_numpy(spark, small_dir, state_series):
    years = np.arange(2003, 2016, dtype=float)
    tx = years[:10]
    fc = {(r["state"], r["year"]): r for r in feed.state_forecasts(spark, small_dir).collect()}
    scores = {(r["state"], r["model"]): r for r in feed.state_model_scores(spark, small_dir).collect()}
    for state, y in state_series.items():
        fits = {"linear": lambda x, c=np.polyfit(tx, y[:10], 1): np.polyval(c, x),
                "polynomial": lambda x, c=np.polyfit(tx - tx.mean(), y[:10], 3): np.polyval(c, x - tx.mean())}
        for model, f in fits.items():
            for yr in range(2016, 2026):
                assert abs(fc[(state, yr)][model] - forecast_count(f(yr))) <= 1, (state, model, yr)
            pred = f(years)
            test = slice(10, 13)
            err = y[test] - pred[test]
            s = scores[(state, model)]
            assert s["rmse"] == pytest.approx(math.sqrt(np.mean(err ** 2)), rel=1e-6, abs=1e-6)
            assert s["mae"] == pytest.approx(np.mean(np.abs(err)), rel=1e-6, abs=1e-6)
            sst = np.sum((y[:10] - y[:10].mean()) ** 2)
            sse = np.sum((y[:10] - pred[:10]) ** 2)
            want = (1.0 if sse < 1e-6 else 0.0) if sst == 0 else 1 - sse / sst
            assert s["r2_train"] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_state_forest_and_best_model_laws(spark, small_dir, state_series):
    forest = {}
    for r in feed.state_forest_forecasts(spark, small_dir).collect():
        forest.setdefault(r["state"], set()).add(r["random_forest"])
    assert forest.keys() == state_series.keys()
    for state, values in forest.items():
        train = state_series[state][:10]
        assert len(values) == 1
        (v,) = values
        assert math.trunc(train.min()) <= v <= math.trunc(train.max())
    scores = {(r["state"], r["model"]): r for r in feed.state_model_scores(spark, small_dir).collect()}
    for r in feed.state_best_model(spark, small_dir).collect():
        if r["model"] != "random_forest":
            assert r["r2_test"] == round(scores[(r["state"], r["model"])]["r2_test"], 4)


def test_state_tests_by_numpy(spark, small_dir, state_series):
    got = {r["state"]: r for r in feed.state_t_tests(spark, small_dir).collect()}
    normal = {r["state"]: r for r in feed.state_normality(spark, small_dir).collect()}
    assert got.keys() == state_series.keys() == normal.keys()
    for state, y in state_series.items():
        g = got[state]
        if y.std() == 0:
            assert g["t"] is None and normal[state]["w"] is None
            continue
        t = (y.mean() - 500000) / (y.std(ddof=1) / math.sqrt(len(y)))
        assert g["t"] == pytest.approx(t, rel=1e-9)
        assert g["z_p"] == pytest.approx(math.erfc(abs(t) / math.sqrt(2)), rel=1e-6, abs=1e-12)
        assert g["z_reject"] == (abs(t) > 1.96)
        assert 0 < normal[state]["w"] <= 1 and 0 <= normal[state]["p"] <= 1


def test_region_chi_square_by_year(spark, small_dir):
    rollup = duck(feed.REGION_YEAR_ROLLUP_SQL, small_dir)
    regions = rollup[rollup["level"] == "region"]
    got = {r["year"]: r for r in feed.region_chi_square_by_year(spark, small_dir).collect()}
    for year, g in regions.groupby("year"):
        obs = g["total"].to_numpy(float)
        e = obs.mean()
        assert got[year]["expected"] == pytest.approx(e)
        if e > 0:
            assert got[year]["statistic"] == pytest.approx(np.sum((obs - e) ** 2 / e), rel=1e-9)


def test_dashboard_report_document(spark, small_dir):
    doc = json.loads(report.dashboard_report(spark, small_dir).collect()[0]["report"])
    for key in ("kpis", "metrics", "future_table", "top_states", "state_ranking", "series", "stat_tests",
                "top_districts", "share", "year_correlation", "fences", "top_outliers", "box_stats",
                "insights"):
        assert key in doc, key
    kpi = grid.kpi_summary(spark, small_dir).collect()[0]
    assert doc["kpis"]["total"] == kpi["total"] and doc["kpis"]["peak_year"] == kpi["peak_year"]
    assert len(doc["future_table"]) == 10 and len(doc["metrics"]) == 3 and len(doc["insights"]) == 6


def test_state_reports_one_per_state(spark, small_dir, state_series):
    rows = report.state_reports(spark, small_dir).collect()
    assert {r["state"] for r in rows} == set(state_series)
    for r in rows:
        doc = json.loads(r["report"])
        assert doc["kpis"]["total"] == pytest.approx(state_series[r["state"]].sum())
        assert len(doc["series"]) == 13


def test_display_tables(spark, small_dir):
    measures = report.formatted_measures(spark, small_dir).collect()
    assert all(m["text"] for m in measures)
    p_rows = [m for m in measures if m["measure"] == "p_value"]
    assert len(p_rows) == 4
    findings = report.insights(spark, small_dir).collect()
    assert [f["position"] for f in findings] == [1, 2, 3, 4, 5, 6]
    assert all(f["finding"] for f in findings)


def test_report_documents_round_trip(spark, small_dir, scratch_dir):
    per_state = report.state_reports(spark, small_dir).checkpoint()
    write_documents(per_state, f"{scratch_dir}/states", key=["state"])
    back = read_documents(spark, f"{scratch_dir}/states")
    assert sorted(back.columns) == ["report", "state"]
    assert sorted(map(tuple, back.select("state", "report").collect())) == \
        sorted(map(tuple, per_state.select("state", "report").collect()))

    whole = report.dashboard_report(spark, small_dir).checkpoint()
    write_documents(whole, f"{scratch_dir}/dashboard")
    again = read_documents(spark, f"{scratch_dir}/dashboard").collect()
    assert [r["report"] for r in again] == [r["report"] for r in whole.collect()]


def test_shuffle_partitions_follow_the_shuffled_bytes():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(PARTITION_BYTES * 1000) == 1000
    assert shuffle_partitions_for(PARTITION_BYTES * 1000 + 1) == 1001
    assert shuffle_partitions_for(20 * 2**40) == 163840


def test_region_forecasts_by_numpy(spark, small_dir):
    frame = duck(feed.REGION_YEAR_ROLLUP_SQL, small_dir)
    frame = frame[frame["level"] == "region"].sort_values(["name", "year"])
    years = np.arange(2003, 2016, dtype=float)
    tx = years[:10]
    fc = {(r["region"], r["year"]): r for r in feed.region_forecasts(spark, small_dir).collect()}
    regions = sorted(frame["name"].unique())
    assert sorted({k[0] for k in fc}) == regions and len(fc) == 10 * len(regions)
    for region, g in frame.groupby("name"):
        y = g["total"].to_numpy(float)
        line = np.polyfit(tx, y[:10], 1)
        cubic = np.polyfit(tx - tx.mean(), y[:10], 3)
        for yr in range(2016, 2026):
            assert abs(fc[(region, yr)]["linear"] - forecast_count(np.polyval(line, yr))) <= 1
            assert abs(fc[(region, yr)]["polynomial"] - forecast_count(np.polyval(cubic, yr - tx.mean()))) <= 1


def test_dashboard_states_what_each_test_rests_on(spark, small_dir):
    tests = {t["test"]: t for t in json.loads(report.dashboard_report(spark, small_dir).first()["report"])["stat_tests"]}
    moments = grid.series_moments(spark, small_dir).first()
    assert (tests["t_test"]["n"], round(tests["t_test"]["mean"], 6)) == (moments["n"], round(moments["mean"], 6))
    assert tests["chi_square"]["observed"] and tests["chi_square"]["expected"] > 0
    told = {r["test"]: r["conclusion"] for r in national.hypothesis_report(spark, small_dir).collect()}
    assert {name: t["conclusion"] for name, t in tests.items()} == told
