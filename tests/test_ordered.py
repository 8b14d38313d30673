"""Order statistics and running sums by range, against NumPy, with a hot group and ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.names import normalise_name
from tallyspark.operators import trend
from tallyspark.operators.distribution import value_counts
from tallyspark.operators.ordered import earlier_sums, exact_quantiles


@pytest.fixture()
def many_ranges(spark):
    """Ranges stay apart and nothing is broadcast, as with tables larger than these."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _values(spark):
    """Half of all rows in one group, many equal values, groups of one and two rows, a null group."""
    rows = np.random.default_rng(3)
    data = [("hot", int(v)) for v in rows.integers(-50, 5000, 4000)]
    data += [("ties", int(v)) for v in rows.integers(0, 3, 3000)] + [("one", 7), ("two", 1), ("two", 8), ("two", None)]
    data += [(None, int(v)) for v in rows.integers(0, 10 ** 12, 900)]
    return data, spark.createDataFrame(data, "g string, v long")


def test_quantiles_equal_numpy_in_every_group(spark, many_ranges):
    data, frame = _values(spark)
    wanted = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = {r["g"]: r for r in exact_quantiles(value_counts(frame, "v", ["g"]), "v", wanted, ["g"]).collect()}
    assert set(got) == {"hot", "ties", "one", "two", None}
    for group, row in got.items():
        own = [v for g, v in data if g == group and v is not None]
        assert row["n"] == len(own)
        assert row["quantiles"] == pytest.approx(np.quantile(own, wanted), rel=1e-12)
    whole = exact_quantiles(value_counts(frame, "v"), "v", wanted).collect()[0]["quantiles"]
    assert whole == pytest.approx(np.quantile([v for _, v in data if v is not None], wanted), rel=1e-12)


def test_quantiles_of_an_empty_table_are_null(spark):
    empty = spark.createDataFrame([], "g string, v long")
    assert exact_quantiles(value_counts(empty, "v"), "v", (0.5,)).collect()[0]["n"] is None
    assert exact_quantiles(value_counts(empty, "v", ["g"]), "v", (0.5,), ["g"]).count() == 0


def test_no_task_sorts_a_whole_group(spark, many_ranges):
    frame = spark.range(20000).select((F.col("id") * 7919 % 20011).alias("v"), F.lit(1).alias("rows"))
    before = earlier_sums(frame, {"n": F.col("rows"), "s": F.col("v")}, [F.col("v").desc()])
    rows = before.withColumn("task", F.spark_partition_id()).collect()
    ordered = sorted(rows, key=lambda r: -r["v"])
    assert [r["n"] for r in ordered] == list(range(20000))
    assert [r["s"] for r in ordered] == [0, *np.cumsum([r["v"] for r in ordered])[:-1].tolist()]
    tasks = np.bincount([r["task"] for r in rows])
    assert tasks.max() < 10000


def test_forest_covers_each_period_with_its_nearest_drawn_point(spark):
    """Every tree looked up point by point, on a series with gaps."""
    years = [1900, 1901, 1905, 1906, 1912, 1920, 1921, 1922]
    series = [(y, y * 37 % 101, "train" if y < 1921 else "test") for y in years]
    frame = spark.createDataFrame(series, "year int, total long, split string")
    got = {r["year"]: r["prediction"] for r in trend.forest_predictions(frame, horizon=3, trees=20).collect()}
    points = [(y, v) for y, v, s in series if s == "train"]
    draws = frame.sparkSession.range(20).select("id", *[
        trend._drawn_index(trend.FOREST_SEED, F.col("id"), F.lit(d), F.lit(len(points))).alias(str(d)) for d in range(len(points))])
    trees = [sorted({points[i] for i in row[1:]}) for row in draws.collect()]
    assert sorted(got) == list(range(1900, 1926))
    for year, prediction in got.items():
        near = [min(tree, key=lambda p: (abs(p[0] - year), p[0]))[1] for tree in trees]
        assert prediction == pytest.approx(np.mean(near), rel=1e-12)


def test_names_fold_sharp_s(spark, scratch_dir):
    spark.createDataFrame([("Große  Straße ",), ("GROSSE STRASSE",), ("GROẞE STRAẞE",)], "n string").write.parquet(f"{scratch_dir}/n")
    folded = spark.read.parquet(f"{scratch_dir}/n").select(normalise_name(F.col("n")).alias("n"))
    assert {r["n"] for r in folded.collect()} == {"grosse strasse"}
