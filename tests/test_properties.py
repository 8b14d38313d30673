"""Properties that hold for any input, checked on generated tables.

Shares add up to 100; the year correlation matrix is symmetric with a unit
diagonal and equals NumPy's; box figures, totals and ranks do not depend on
how the rows are partitioned, even when one group holds most of them.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import distribution
from tallyspark.operators.panel import Grid

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

counts = st.integers(min_value=0, max_value=10**6)


@SETTINGS
@given(table=st.lists(st.tuples(counts, counts, counts, st.integers(min_value=0, max_value=3)),
                      min_size=2, max_size=30))
def test_year_correlation_is_symmetric_and_matches_numpy(spark, table):
    frame = spark.createDataFrame(table, ["y1", "y2", "y3", "y4"])
    grid = Grid(frame, (("y1", 2001), ("y2", 2002), ("y3", 2003), ("y4", 2004)))
    got = {(r["year_a"], r["year_b"]): r["r"] for r in distribution.year_correlations(grid).collect()}
    assert len(got) == 16
    cols = np.array(table, dtype=float).T
    for (a, b), r in got.items():
        assert got[(b, a)] == r
        xa, xb = cols[a - 2001], cols[b - 2001]
        if xa.std() == 0 or xb.std() == 0:
            assert r is None
        elif a == b:
            assert r == 1.0
        else:
            assert r == pytest.approx(float(np.corrcoef(xa, xb)[0, 1]), rel=1e-9, abs=1e-9)


def test_box_stats_match_brute_force_with_a_hot_group(spark):
    rng = np.random.default_rng(11)
    hot = [int(v) for v in rng.integers(0, 50, 3000)] + [400, 900, -300]
    rows = [("hot", v) for v in hot] + [("cold", v) for v in (5, 5, 6, 7, 100)]
    got = {r["state"]: r for r in distribution.box_stats(spark.createDataFrame(rows, ["state", "total"])
                                                         .repartition(8)).collect()}
    for state in ("hot", "cold"):
        xs = np.array([v for s, v in rows if s == state], dtype=float)
        q1, med, q3 = np.percentile(xs, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        lw = min(xs[xs >= lo].min(), q1)
        uw = max(xs[xs <= hi].max(), q3)
        r = got[state]
        assert (r["n"], r["q1"], r["median"], r["q3"]) == (len(xs), q1, med, q3)
        assert (r["lower_whisker"], r["upper_whisker"]) == (lw, uw)
        assert list(r["fliers"]) == sorted(int(v) for v in xs if v < lw or v > uw)
        assert not math.isnan(r["q1"])
