"""Trend models fitted per series: a line, a cubic and a random forest.

A series is a DataFrame ``(by..., period, value)`` with one row per period.
Every model is fitted for all series of a table at once by a grouped
aggregation; nothing is collected to the driver.

* Line: ``regr_slope`` / ``regr_intercept`` on the raw period.
* Cubic: the exact least-squares cubic.  Raw years make the normal equations
  hopelessly ill-conditioned, so the period is first centred and scaled,
  u = (period - mean) / half-range, the sums of u^k and u^k y are aggregated
  per series and the 4 x 4 system is solved by a Cholesky factorisation
  written as column expressions.  Mathematically this is the same least-
  squares polynomial.  Values are fitted as differences from their mean, which
  keeps rounding noise below the sixth decimal for totals in the millions.
* Forest: trees grown to pure leaves on one feature.  Such a tree predicts
  the value of the nearest in-bag period (the earlier one on a tie, as a
  midpoint split sends it left), so the forest needs no tree learner: each
  tree's bootstrap is drawn by hashing (seed, tree, draw), and one ordered
  pass over its in-bag points gives the periods that each of them covers.  A
  series' points are bounded by its number of periods, so they are carried
  as one small array per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL_ORDER = ("linear", "polynomial", "random_forest")
TEST_SIZE = 3
HORIZON = 10
FOREST_TREES = 200
FOREST_SEED = 42


def _series_keys(frame: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give a one-series table a constant key so every step can join on keys."""
    if by:
        return frame, list(by)
    return frame.withColumn("_series", F.lit(0)), ["_series"]


def _drop_series_key(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    return frame if by else frame.drop("_series")


def holdout_split(series: DataFrame, by: Sequence[str] = (), period: str = "year",
                  test_size: int = TEST_SIZE) -> DataFrame:
    """Tag the last ``test_size`` periods of each series 'test', the rest 'train'."""
    w = Window.partitionBy(*by).orderBy(F.col(period).desc())
    return series.withColumn(
        "split", F.when(F.row_number().over(w) <= test_size, F.lit("test")).otherwise(F.lit("train")))


def fit_linear(train: DataFrame, by: Sequence[str] = (), period: str = "year",
               value: str = "total") -> DataFrame:
    """Least-squares line per series: n, slope, intercept (null with < 2 periods)."""
    x = F.col(period).cast("double")
    y = F.col(value).cast("double")
    ok = F.var_pop(x) > 0
    return train.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope(y, x)).alias("slope"),
        F.when(ok, F.regr_intercept(y, x)).alias("intercept"))


def linear_at(x: Column) -> Column:
    return F.col("intercept") + F.col("slope") * x.cast("double")


def cubic_terms(series: DataFrame, period: str = "year") -> DataFrame:
    """Powers of the period a cubic needs: x0 = 1, x1, x2, x3 as doubles."""
    x = F.col(period).cast("double")
    return series.select("*", F.lit(1.0).alias("x0"), x.alias("x1"), (x * x).alias("x2"),
                         (x * x * x).alias("x3"))


def fit_cubic(train: DataFrame, by: Sequence[str] = (), period: str = "year",
              value: str = "total", degree: int = 3) -> DataFrame:
    """Least-squares cubic per series, as coefficients of u = (x - center) / scale.

    Returns (by..., n, center, scale, b0..b3).  The coefficients are null when
    the series has fewer than four distinct periods.
    """
    if degree != 3:
        raise ValueError("only the cubic is provided")
    w = Window.partitionBy(*by)
    x = F.col(period).cast("double")
    lo, hi = F.min(x).over(w), F.max(x).over(w)
    scaled = (train
              .withColumn("_center", (lo + hi) / 2.0)
              .withColumn("_scale", F.when(hi > lo, (hi - lo) / 2.0).otherwise(F.lit(1.0)))
              .withColumn("_u", (x - F.col("_center")) / F.col("_scale"))
              .withColumn("_mean", F.avg(F.col(value).cast("double")).over(w))
              .withColumn("_y", F.col(value).cast("double") - F.col("_mean")))
    u, yv = F.col("_u"), F.col("_y")
    sums = [F.sum(F.pow(u, k)).alias(f"s{k}") for k in range(7)]
    sums += [F.sum(F.pow(u, k) * yv).alias(f"t{k}") for k in range(4)]
    acc = scaled.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.first("_center").alias("center"),
                                  F.first("_scale").alias("scale"), F.first("_mean").alias("mean"), *sums)

    def a(i: int, j: int) -> Column:
        return F.col(f"s{i + j}")

    # Cholesky factor L of the 4 x 4 normal matrix A[i][j] = s(i + j).
    steps: list[tuple[str, Column]] = []
    for j in range(4):
        diag = a(j, j)
        for k in range(j):
            diag = diag - F.col(f"l{j}{k}") * F.col(f"l{j}{k}")
        steps.append((f"l{j}{j}", F.sqrt(diag)))
        for i in range(j + 1, 4):
            off = a(i, j)
            for k in range(j):
                off = off - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            steps.append((f"l{i}{j}", F.try_divide(off, F.col(f"l{j}{j}"))))
    for name, expr in steps:
        acc = acc.withColumn(name, expr)
    # Forward substitution L z = t, then back substitution L' b = z.
    for i in range(4):
        z = F.col(f"t{i}")
        for k in range(i):
            z = z - F.col(f"l{i}{k}") * F.col(f"z{k}")
        acc = acc.withColumn(f"z{i}", F.try_divide(z, F.col(f"l{i}{i}")))
    for i in reversed(range(4)):
        b = F.col(f"z{i}")
        for k in range(i + 1, 4):
            b = b - F.col(f"l{k}{i}") * F.col(f"b{k}")
        acc = acc.withColumn(f"b{i}", F.try_divide(b, F.col(f"l{i}{i}")))
    acc = acc.withColumn("b0", F.col("b0") + F.col("mean"))
    enough = F.col("n") >= 4
    return acc.select(*by, "n", "center", "scale",
                      *[F.when(enough, F.col(f"b{i}")).alias(f"b{i}") for i in range(4)])


def cubic_at(x: Column) -> Column:
    u = (x.cast("double") - F.col("center")) / F.col("scale")
    return F.col("b0") + u * (F.col("b1") + u * (F.col("b2") + u * F.col("b3")))


def _drawn_index(seed: int, tree: Column, draw: Column, n: Column) -> Column:
    """Bootstrap draw: first 8 hex digits of md5('seed:tree:draw') modulo n."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), tree.cast("string"), draw.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), n.cast("long")).cast("int")


def forest_predictions(split_series: DataFrame, by: Sequence[str] = (), period: str = "year",
                       value: str = "total", horizon: int = HORIZON, trees: int = FOREST_TREES,
                       seed: int = FOREST_SEED) -> DataFrame:
    """Random-forest predictions from the first observed period to last + horizon.

    Fitted on the 'train' rows of ``split_series``.  Returns
    (by..., period, prediction).
    """
    frame, keys = _series_keys(split_series, by)
    x = F.col(period)
    per_series = frame.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("split") == "train", F.struct(
            x.cast("double").alias("x"), F.col(value).cast("double").alias("y"))))).alias("pts"),
        F.min(x).alias("_first"), F.max(x).alias("_last"))
    n = F.size("pts")
    trees_df = (per_series.where(n > 0)
                .select(*keys, "pts", "_first", "_last",
                        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")))
    draws = F.transform(F.sequence(F.lit(0), n - 1),
                        lambda d: _drawn_index(seed, F.col("tree"), d, n))
    inbag = F.transform(F.array_sort(F.array_distinct(draws)), lambda i: F.col("pts")[i])
    # A period belongs to the nearest in-bag point, the earlier one on a tie: each point
    # covers the periods from just after the midpoint on its left to the one on its right.
    middles = F.zip_with(F.slice("_inbag", 1, F.size("_inbag") - 1), F.slice("_inbag", 2, F.size("_inbag")),
                         lambda a, b: F.floor((a["x"] + b["x"]) / 2))
    bounds = F.concat(F.array(F.col("_first").cast("long") - 1), middles, F.array(F.col("_last").cast("long") + horizon))
    covered = F.arrays_zip(F.slice("_bounds", 1, F.size("_inbag")).alias("after"),
                           F.slice("_bounds", 2, F.size("_inbag")).alias("until"), F.col("_inbag.y").alias("y"))
    per_tree = (trees_df.withColumn("_inbag", inbag).withColumn("_bounds", bounds)
                .select(*keys, F.inline(covered)).where("after < until")
                .select(*keys, F.explode(F.sequence(F.col("after") + 1, F.col("until"))).alias("_q"), "y"))
    result = (per_tree.groupBy(*keys, F.col("_q").cast(split_series.schema[period].dataType).alias(period))
              .agg(F.avg("y").alias("prediction")))
    return _drop_series_key(result, by)


def model_predictions(split_series: DataFrame, by: Sequence[str] = (), period: str = "year",
                      value: str = "total", horizon: int = HORIZON,
                      models: Sequence[str] = MODEL_ORDER, trees: int = FOREST_TREES,
                      seed: int = FOREST_SEED) -> DataFrame:
    """Every model's prediction for every observed and future period.

    Returns (by..., model, period, actual, prediction, split); ``actual`` and
    ``split`` are null for future periods.  Models are fitted on 'train' rows
    only and never refitted.
    """
    frame, keys = _series_keys(split_series, by)
    train = frame.where(F.col("split") == "train")
    span = frame.groupBy(*keys).agg(F.min(period).alias("_first"), F.max(period).alias("_last"))
    grid = span.select(*keys, F.explode(F.sequence(F.col("_first"), F.col("_last") + horizon))
                       .alias(period))
    parts = []
    if "linear" in models:
        lin = fit_linear(train, keys, period, value)
        parts.append(grid.join(lin, keys, "left").select(
            *keys, F.lit("linear").alias("model"), period,
            linear_at(F.col(period)).alias("prediction")))
    if "polynomial" in models:
        cub = fit_cubic(train, keys, period, value)
        parts.append(grid.join(cub, keys, "left").select(
            *keys, F.lit("polynomial").alias("model"), period,
            cubic_at(F.col(period)).alias("prediction")))
    if "random_forest" in models:
        rf = forest_predictions(frame, keys, period, value, horizon, trees, seed)
        parts.append(grid.join(rf, keys + [period], "left").select(
            *keys, F.lit("random_forest").alias("model"), period, "prediction"))
    preds = parts[0]
    for part in parts[1:]:
        preds = preds.unionByName(part)
    actuals = frame.select(*keys, period, F.col(value).alias("actual"), "split")
    out = preds.join(actuals, keys + [period], "left").select(
        *keys, "model", period, "actual", "prediction", "split")
    return _drop_series_key(out, by)


def forecast_value(prediction: Column) -> Column:
    """A forecast count: 0 if negative, rounded to 6 decimals, then truncated."""
    clamped = F.when(prediction < 0, F.lit(0.0)).otherwise(prediction)
    return F.bround(clamped, 6).try_cast("long")


def forecasts(predictions: DataFrame, by: Sequence[str] = (), period: str = "year") -> DataFrame:
    """Future rows of ``model_predictions`` as whole-number forecasts."""
    return (predictions.where(F.col("split").isNull())
            .select(*by, "model", period, forecast_value(F.col("prediction")).alias("forecast")))


def forecast_table(predictions: DataFrame, by: Sequence[str] = (), period: str = "year",
                   models: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """Forecasts side by side: a row per future period, a column per model."""
    return (forecasts(predictions, by, period)
            .groupBy(*by, period).pivot("model", list(models)).agg(F.first("forecast")))


BREAK_K = 3.0
BREAK_MIN_TRAIN = 3


def trend_breaks(series: DataFrame, by: Sequence[str], train_end: int, period: str = "year",
                 value: str = "value", k: float = BREAK_K, min_train: int = BREAK_MIN_TRAIN) -> DataFrame:
    """Later periods of each series that leave the series' own straight-line trend.

    The line is fitted per series on its periods up to ``train_end``.  Its
    scatter is the residual standard error s = sqrt(SSE / (n - 2)).  A period after ``train_end`` breaks the trend
    when its residual exceeds k * s in size and exceeds one half (the values
    are whole counts, so a smaller departure is rounding noise, and a series
    that lies exactly on its line is judged by whole departures alone).  Series with fewer
    than ``min_train`` training periods are skipped.

    Fit, scatter and residuals come from window aggregates over one partition
    per series, so the table is shuffled once by the series key and no series
    is gathered into a list.  Rows: the input columns, then predicted,
    residual and threshold.
    """
    w = Window.partitionBy(*by)
    x = F.col(period).cast("double")
    y = F.col(value).cast("double")
    train = F.col(period) <= train_end
    tx, ty = F.when(train, x), F.when(train, y)
    fitted = (series
              .withColumn("_n", F.count(tx).over(w))
              .withColumn("_slope", F.regr_slope(ty, tx).over(w))
              .withColumn("_intercept", F.regr_intercept(ty, tx).over(w))
              .withColumn("predicted", F.col("_intercept") + F.col("_slope") * x)
              .withColumn("residual", y - F.col("predicted")))
    sse = F.sum(F.when(train, F.col("residual") * F.col("residual"))).over(w)
    scored = fitted.withColumn(
        "threshold", F.lit(k) * F.sqrt(F.try_divide(sse, (F.col("_n") - F.lit(2)).cast("double"))))
    size = F.abs(F.col("residual"))
    return (scored.where((F.col(period) > train_end) & (F.col("_n") >= min_train)
                         & (size > F.col("threshold")) & (size > 0.5))
            .drop("_n", "_slope", "_intercept"))


def linear_fit_in_place(split_series: DataFrame, by: Sequence[str], period: str = "year",
                        value: str = "total") -> DataFrame:
    """Each observed row with the prediction of its series' line, fitted on the 'train' rows.

    The same least-squares line as ``fit_linear`` (null with fewer than two
    training periods), computed as window aggregates over one partition per
    series: for tables with very many short series (every district) the
    split, the fit and the predictions share a single shuffle by the series
    key, and a later aggregation by that key needs none.
    """
    w = Window.partitionBy(*by)
    x = F.col(period).cast("double")
    train = F.col("split") == "train"
    tx, ty = F.when(train, x), F.when(train, F.col(value).cast("double"))
    ok = F.var_pop(tx).over(w) > 0
    prediction = F.regr_intercept(ty, tx).over(w) + F.regr_slope(ty, tx).over(w) * x
    return split_series.withColumn("prediction", F.when(ok, prediction))
