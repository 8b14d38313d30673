"""Cleaning, totals, rankings, shares, quantiles, outliers and correlations.

Inputs are built here: a small dirty spreadsheet export, a 72-entity panel
whose values follow a formula (with one huge and one zero entity), and edge
cases for ties, zeros and constant columns.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.numbers import parse_count
from tallyspark.operators import distribution, inference, panel, summaries
from tallyspark.operators.panel import Grid
from tallyspark.sources.grid import CSV_YEAR_PATTERN, read_grid_csv

DIRTY_CSV = """State,District,2003,2004,2005,Note
A,North,10,2.5,3.5,x
A,South,,NA,7,y
B,North,"1,234",-,1e3,z
B,East,1d,-2.5,NaN,
,Orphan,5,5,5,w
"""

YEARS = list(range(2003, 2016))
REGIONS = [("G00", "North"), ("G01", "North"), ("G02", "North"), ("G03", "South"), ("G04", "South"),
           ("G05", "South"), ("G06", "East"), ("G07", "East"), ("G08", "East"), ("G09", "West"),
           ("G10", "West"), ("G99", "West")]


def formula_value(g: int, e: int, t: int) -> int:
    v = 100 + 10 * g + 7 * e + 3 * t + (31 * g + 17 * e + t * t * (e + 1)) % 23
    if (g, e) == (11, 5):
        return v * 10
    if (g, e) == (0, 0):
        return 0
    return v


@pytest.fixture(scope="module")
def formula_grid(spark):
    """Wide cleaned grid: 12 groups x 6 entities, a bigint column per year (shuffled order)."""
    cols = [f"y{y}" for y in YEARS]
    order = cols[7:] + cols[:7]
    rows = []
    for g in range(12):
        for e in range(6):
            vals = {f"y{2003 + t}": formula_value(g, e, t) for t in range(13)}
            rows.append((f"G{g:02d}", f"E{e}", *[vals[c] for c in order]))
    schema = "state string, district string, " + ", ".join(f"{c} long" for c in order)
    frame = spark.createDataFrame(rows, schema)
    return Grid(frame, tuple(panel.raw_grid(frame).years))


def test_dirty_csv_cleans_like_the_spreadsheet(spark, scratch_dir):
    path = os.path.join(scratch_dir, "grid.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    raw = panel.raw_grid(read_grid_csv(spark, path), CSV_YEAR_PATTERN)
    assert [y for _, y in raw.years] == [2003, 2004, 2005]
    clean = panel.clean_grid(raw)
    got = sorted(tuple(r[c] for c, _ in clean.years) for r in clean.frame.collect())
    assert got == sorted([(10, 2, 4), (0, 0, 7), (0, 0, 1000), (0, -2, 0), (5, 5, 5)])
    assert {r["year"]: r["total"] for r in panel.wide_year_sums(clean).collect()} == {
        2003: 15, 2004: 5, 2005: 1016}
    groups = summaries.group_totals(panel.row_totals(clean)).collect()
    assert {r["state"]: r["total"] for r in groups} == {"A": 23, "B": 998}
    cov = summaries.coverage_counts(raw.frame).collect()[0]
    assert (cov["states"], cov["districts"]) == (2, 4)


def test_missing_year_columns_fail(spark, scratch_dir):
    path = os.path.join(scratch_dir, "no_years.csv")
    with open(path, "w") as fh:
        fh.write("State,District,Note\nA,B,c\n")
    with pytest.raises(ValueError):
        read_grid_csv(spark, path)


@pytest.mark.parametrize("cell,value", [
    ("10", 10), (" 57 ", 57), ("+57", 57), ("0.280e3", 280), ("56.5", 56), ("57.5", 58), ("2.5", 2),
    ("3.5", 4), (".5", 0), ("1e3", 1000), ("-2.5", -2), ("-3", -3), ("1,234", 0), ("NA", 0), ("-", 0),
    ("n/a", 0), ("NaN", 0), ("inf", 0), ("1d", 0), ("2f", 0), ("0x1p3", 0), ("?", 0), ("nil", 0),
    ("#REF!", 0), ("—", 0), ("", 0), (None, 0), ("1e30", 0),
])
def test_number_rule(spark, cell, value):
    frame = spark.createDataFrame([(cell,)], "c string")
    assert frame.select(parse_count(F.col("c")).alias("v")).collect()[0]["v"] == value


def test_formula_panel_fences_outliers_and_boxes(spark, formula_grid):
    rows = panel.row_totals(formula_grid)
    f = distribution.quantile_fences(rows).collect()[0]
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (2233.5, 2997.25, 1087.875, 4142.875)
    flagged = distribution.flag_upper_outliers(rows, distribution.quantile_fences(rows))
    out = flagged.where("outlier").collect()
    assert [(r["state"], r["district"]) for r in out] == [("G11", "E5")]
    assert out[0]["outliers"] == 1
    box = {r["state"]: r for r in distribution.box_stats(rows).collect()}["G11"]
    assert (box["q1"], box["median"], box["q3"]) == (3229.25, 3310.5, 3426.25)
    assert (box["lower_whisker"], box["upper_whisker"], box["fliers"]) == (3102.0, 3454.0, [35650])


def test_formula_panel_correlation(spark, formula_grid):
    r = {(x["year_a"], x["year_b"]): x["r"] for x in distribution.year_correlations(formula_grid).collect()}
    assert len(r) == 169
    assert r[(2003, 2015)] == pytest.approx(0.999352, abs=1e-6)
    for (a, b), v in r.items():
        assert v == pytest.approx(r[(b, a)], rel=1e-12)
    wide = np.array([[row[f"y{y}"] for y in YEARS] for row in formula_grid.frame.collect()], dtype=float)
    expected = np.corrcoef(wide, rowvar=False)
    for i, a in enumerate(YEARS):
        for j, b in enumerate(YEARS):
            assert r[(a, b)] == pytest.approx(expected[i, j], rel=1e-9)


def test_formula_panel_regions_and_chi_square(spark, formula_grid):
    mapping = spark.createDataFrame(REGIONS, "state string, region string")
    states = summaries.group_totals(panel.row_totals(formula_grid))
    regions = summaries.region_totals(states, mapping)
    assert {r["region"]: r["total"] for r in regions.collect()} == {
        "North": 35088, "South": 43583, "East": 50630, "West": 37699}
    chi = inference.chi_square_equal_shares(regions).collect()[0]
    assert chi["expected"] == 41750.0
    assert round(chi["statistic"], 4) == 3425.3206
    assert chi["p"] <= 0.000001 and chi["reject"]


def test_quartiles_interpolate(spark):
    frame = spark.createDataFrame([(v,) for v in (1, 2, 4, 10)], "total long")
    f = distribution.quantile_fences(frame).collect()[0]
    assert (f["q1"], f["q3"]) == (1.75, 5.5)


def test_change_after_zero_is_null(spark):
    series = spark.createDataFrame([(2003, 0), (2004, 5), (2005, 4)], "year int, total long")
    rows = {r["year"]: r for r in summaries.period_change(series).collect()}
    assert set(rows) == {2004, 2005}
    assert rows[2004]["pct"] is None and rows[2004]["rise"] is None
    assert rows[2005]["pct"] == pytest.approx(-20.0) and rows[2005]["rise"] is False


def test_constant_year_has_null_correlations(spark):
    frame = spark.createDataFrame([("s", "a", 1, 5), ("s", "b", 2, 5), ("s", "c", 4, 5)],
                                  "state string, district string, y2003 long, y2004 long")
    r = {(x["year_a"], x["year_b"]): x["r"] for x in
         distribution.year_correlations(Grid(frame, (("y2003", 2003), ("y2004", 2004)))).collect()}
    assert r[(2003, 2003)] == 1.0
    assert r[(2003, 2004)] is None and r[(2004, 2004)] is None


def test_identical_rows_stay_two_entities(spark):
    frame = spark.createDataFrame([("s", "d", "1"), ("s", "d", "1")], "state string, district string, y2003 string")
    clean = panel.clean_grid(panel.raw_grid(frame))
    long = panel.grid_panel(clean)
    assert long.select("entity_id").distinct().count() == 2
    assert panel.row_totals(clean).count() == 2


def test_csv_cells_may_hold_line_breaks(spark, scratch_dir):
    path = f"{scratch_dir}/breaks.csv"
    with open(path, "w") as file:
        file.write('state,district,2003\n"A\nB",D1,5\nC,D2,6\n')
    rows = read_grid_csv(spark, path).collect()
    assert sorted((r.state, r["2003"]) for r in rows) == [("A\nB", "5"), ("C", "6")]
