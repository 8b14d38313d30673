"""Whitening, hard negatives and nearest neighbours against brute force on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import hard_negatives, nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, block string, n long, rank int"


def _frame(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, l, "x", 1, 2) for i, v, l in rows], SCHEMA).repartition(5)


def _vectors(n, size=12, seed=0):
    random = np.random.default_rng(seed)
    return random.normal(size=(n, size)).astype(np.float32) * np.linspace(0.2, 1, size, dtype=np.float32)


def _odd_rows():
    """Null, empty, short and non-finite vectors, nulls in the other columns, ties and a hot vector."""
    whole = _vectors(400)
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(whole)]
    rows += [(400 + i, whole[0].tolist(), 0) for i in range(200)]
    bad = [None, [], [1.0, 2.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    return rows, [(700 + i, v, 1) for i, v in enumerate(bad)]


def _covariance_parts(vectors):
    grid = np.floor(1024 * np.asarray(vectors, np.float64)).astype(np.int64) + 100_000
    centred = len(grid) * grid - grid.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov((centred / len(grid)).T, bias=True))
    return centred, values[::-1], parts[:, ::-1]


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rows, bad = _odd_rows()
    got = whitening.whitened_vectors(_frame(spark, rows + bad + [(None, rows[5][1], None)])).collect()
    used = [v for _, v, _ in rows] + [rows[5][1]]
    centred, values, parts = _covariance_parts(used)
    assert len(got) == 8 * len(used) and {r["n"] for r in got} == {len(used)}
    want = centred / len(used) @ parts[:, :8] / np.sqrt(values[:8])
    own = {(r["vec_id"], r["component"]): r for r in got}
    for c in range(8):
        mine = np.array([own[i, c + 1]["whitened"] for i, _, _ in rows])
        sign = np.sign(mine @ want[:-1, c])
        assert mine * sign == pytest.approx(want[:-1, c], abs=1e-9)
        assert own[0, c + 1]["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
    assert [own[i, 1]["deviation"] for i, _, _ in rows] == (centred[:-1] ** 2).sum(axis=1).tolist()
    assert got[0]["identity_error"] < 1e-9


def test_whitening_of_dependent_constant_and_missing_vectors(spark):
    base = _vectors(300, 3)
    dependent = np.concatenate([base, base[:, :1] * 2, np.ones((300, 2), np.float32)], axis=1)
    rows = whitening.whitened_vectors(_frame(spark, [(i, v.tolist(), 0) for i, v in enumerate(dependent)])).collect()
    live = {r["component"] for r in rows if r["whitened"] is not None}
    assert {1, 2, 3} <= live and rows[0]["identity_error"] < 1e-4
    same = whitening.whitened_vectors(_frame(spark, [(i, [1.0, 2.0], 0) for i in range(4)])).collect()
    assert len(same) == 8 and {(r["deviation"], r["whitened"], r["identity_error"]) for r in same} == {(0, None, None)}
    assert whitening.whitened_vectors(_frame(spark, [])).count() == 0
    assert whitening.whitened_vectors(_frame(spark, [(1, None, 0)])).count() == 0


def _mined(rows, anchors):
    """Every anchor against every row, by definition."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    grid = np.floor(256 * np.array([r[1] for r in rows], np.float64))
    out = []
    for a in np.flatnonzero(anchors(ids)):
        scores = (grid @ grid[a]).astype(np.int64)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 4 * scores[p] <= 5 * scores[i] <= 5 * scores[p]][:5]
            out += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near, 1)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("block_rows, scale", [(16384, 1), (90, 1), (90, 40)])
def test_hard_negatives_equal_brute_force(spark, block_rows, scale):
    """In one block and in several; great components need double precision."""
    rows, bad = _odd_rows()
    rows = [(i, [x * scale for x in v], l) for i, v, l in rows]
    odd = bad + [(None, rows[0][1], 1), (800, rows[0][1], None)]
    got = hard_negatives.hard_negatives(_frame(spark, rows + odd), F.col("vec_id") % 20 == 0, block_rows=block_rows)
    want = _mined(rows, lambda ids: ids % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300


def test_hard_negatives_of_repeated_and_missing_rows(spark):
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(_vectors(60))]
    once = hard_negatives.hard_negatives(_frame(spark, rows), F.col("vec_id") == 0).collect()
    again = hard_negatives.hard_negatives(_frame(spark, rows + rows[:1] * 3), F.col("vec_id") == 0).collect()
    assert once and sorted(once) == sorted(again)
    assert hard_negatives.hard_negatives(_frame(spark, []), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("block_rows", [16384, 70])
def test_nearest_neighbours_find_what_brute_force_finds(spark, block_rows):
    rows, bad = _odd_rows()
    more = [(1000 + i, v.tolist(), 0) for i, v in enumerate(_vectors(2500, seed=4))]
    odd = bad + [(None, rows[0][1], 1), (900, [0.0] * 12, 1)]
    got = {}
    found = nearest.nearest_neighbours(_frame(spark, rows + more + odd), F.col("vec_id") % 10 == 0, block_rows=block_rows)
    for r in found.collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    ids, vectors = np.array([r[0] for r in rows + more]), np.array([r[1] for r in rows + more], np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    asked = np.flatnonzero(ids % 10 == 0)
    assert set(got) == set(ids[asked].tolist())
    for a in asked:
        cosines = (vectors * vectors[a]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -cosines.round(12))) if i != a][:5]
        mine = got[int(ids[a])]
        assert sorted(mine) == [1, 2, 3, 4, 5]
        hits += len({int(ids[i]) for i in order} & {v for v, _ in mine.values()})
        place = {int(v): i for i, v in enumerate(ids)}
        assert all(s == pytest.approx(cosines[place[v]], abs=1e-12) for v, s in mine.values())
    assert hits / len(asked) / 5 >= 0.9
    # The hot vector's copies all tie, so the smallest ids win.
    assert [v for _, (v, _) in sorted(got[410].items())] == [0, 400, 401, 402, 403]


def test_nearest_neighbours_of_few_rows(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [0.0, 2e-30], 0)]
    got = nearest.nearest_neighbours(_frame(spark, rows + rows[:1]), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 1), (2, 2)] and got[0]["score"] == pytest.approx(0.5 ** 0.5)
    assert nearest.nearest_neighbours(_frame(spark, []), F.col("vec_id") == 0).count() == 0
