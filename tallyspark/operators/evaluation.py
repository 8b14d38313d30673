"""Scores of fitted trend models: R^2, holdout errors, the display table, the best model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.trend import MODEL_ORDER


def _r2(rows: Column, err2: Column, actual: Column, pred: Column) -> list[Column]:
    n = F.count_if(rows)
    missing = F.count_if(rows & pred.isNull())
    sse = F.sum(F.when(rows, err2))
    sst = F.var_pop(F.when(rows, actual)) * n
    r2 = (F.when((n < 2) | (missing > 0), F.lit(None).cast("double"))
          .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1.0 - F.try_divide(sse, sst)))
    return [r2]


def model_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """R^2 on train, test and all rows, and RMSE / MAE on test rows, per model.

    R^2 = 1 - SSE/SST about each set's own mean; it may be negative.  With a
    constant target it is 1 for a perfect fit and otherwise 0.  Null for
    fewer than 2 rows or a missing prediction.  Errors are null without test
    rows.  Not rounded.
    """
    observed = predictions.where(F.col("split").isNotNull())
    actual = F.col("actual").cast("double")
    pred = F.col("prediction")
    err = actual - pred
    err2 = err * err
    train = F.col("split") == "train"
    test = F.col("split") == "test"
    every = F.lit(True)
    n_test = F.count_if(test)
    missing_test = F.count_if(test & pred.isNull())
    bad = (n_test == 0) | (missing_test > 0)
    return observed.groupBy(*by, "model").agg(
        _r2(train, err2, actual, pred)[0].alias("r2_train"),
        _r2(test, err2, actual, pred)[0].alias("r2_test"),
        _r2(every, err2, actual, pred)[0].alias("r2"),
        F.when(bad, F.lit(None).cast("double")).otherwise(F.sqrt(F.avg(F.when(test, err2)))).alias("rmse"),
        F.when(bad, F.lit(None).cast("double")).otherwise(F.avg(F.when(test, F.abs(err)))).alias("mae"))


def rounded_scores(scores: DataFrame, r2_decimals: int = 4, error_decimals: int = 2) -> DataFrame:
    """Scores rounded half to even for display."""
    out = scores
    for c in ("r2_train", "r2_test", "r2"):
        out = out.withColumn(c, F.bround(c, r2_decimals))
    for c in ("rmse", "mae"):
        out = out.withColumn(c, F.bround(c, error_decimals))
    return out


def model_rank(model: Column, order: Sequence[str] = MODEL_ORDER) -> Column:
    """Position of a model in the tie-break order."""
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(model == name, F.lit(i)).otherwise(expr)
    return expr


def best_model(rounded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The model with the largest rounded test R^2; null ranks last, ties by model order."""
    w = Window.partitionBy(*by).orderBy(F.col("r2_test").desc_nulls_last(),
                                        model_rank(F.col("model")))
    return (rounded.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*by, "model", "r2_test"))
