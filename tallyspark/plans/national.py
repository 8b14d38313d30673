"""Jobs over the national yearly series: split, trend models, scores, forecasts, tests.

The series is the grid's total per year column (rows without a state
included).  Models are fitted on all years but the last three and never
refitted before forecasting the ten years after the last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.display import score_band
from tallyspark.operators import evaluation, inference, summaries, trend
from tallyspark.plans import grid as grid_jobs
from tallyspark.session import materialize

LINE_AND_CUBIC = ("linear", "polynomial")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national yearly series, computed once per job (a row per year)."""
    return materialize(grid_jobs.year_totals(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.holdout_split(_series(spark, data_dir)).select("year", "total", "split")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train = trend.holdout_split(_series(spark, data_dir)).where(F.col("split") == "train")
    return trend.fit_linear(train).select("n", "slope", "intercept")


def cubic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.cubic_terms(_series(spark, data_dir)).select("year", "total", "x0", "x1", "x2", "x3")


def predictions(spark: SparkSession, data_dir: str, models=trend.MODEL_ORDER) -> DataFrame:
    return trend.model_predictions(trend.holdout_split(_series(spark, data_dir)), models=models)


def cubic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir, ("polynomial",)).select("year", "prediction")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir, ("random_forest",)).select("year", "prediction")


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return (predictions(spark, data_dir, LINE_AND_CUBIC).where(F.col("split").isNotNull())
            .select("model", "year", "actual", F.col("prediction").alias("predicted"), "split"))


def r2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = evaluation.model_scores(predictions(spark, data_dir, LINE_AND_CUBIC))
    return scores.select("model", "r2_train", "r2_test", "r2")


def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = evaluation.model_scores(predictions(spark, data_dir, LINE_AND_CUBIC))
    return scores.select("model", "rmse", "mae")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = evaluation.model_scores(predictions(spark, data_dir))
    return evaluation.rounded_scores(scores).select("model", "r2_train", "r2_test", "r2", "rmse", "mae")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_model(model_comparison(spark, data_dir))


def national_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten forecast years, a column per model, from the train-only fits."""
    table = trend.forecast_table(predictions(spark, data_dir))
    return table.select("year", *[F.col(m).cast("long").alias(m) for m in trend.MODEL_ORDER])


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every R^2 of the line and the cubic, rounded, with its display band."""
    scores = r2_scores(spark, data_dir)
    melted = scores.select("model", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.bround(F.col(m), 4).alias("value"))
        for m in ("r2_train", "r2_test", "r2")])))
    return melted.withColumn("band", score_band(F.col("value")))


# ------------------------------------------------------------------ tests

def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.shapiro_wilk(_series(spark, data_dir))


def t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.t_test(_series(spark, data_dir))


def z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.z_test(_series(spark, data_dir))


def chi_square_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.chi_square_equal_shares(grid_jobs.region_totals(spark, data_dir))


def test_results(series: DataFrame, regions: DataFrame) -> DataFrame:
    """The four tests of a yearly series and its region totals, one row each.

    Columns: test, hypothesis, statistic (4 decimals), p (unrounded), p_value
    (rounded for display), reject, conclusion, and what a test rests on: n, mean
    and sd of the series, or the regions' observed and expected totals.
    """
    sw = inference.shapiro_wilk(series).withColumnRenamed("w", "statistic")
    results = {"shapiro_wilk": sw, "t_test": inference.t_test(series), "z_test": inference.z_test(series),
               "chi_square": inference.chi_square_equal_shares(regions)}
    details = ("n", "mean", "sd", "observed", "expected")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        frame.select(F.lit(name).alias("test"), "statistic", "p", "reject", *(c for c in details if c in frame.columns))
        for name, frame in results.items()])
    p_value = (F.when(F.col("test") == "chi_square",
                      F.when(F.col("p") <= 0.000001, F.lit(0.0)).otherwise(F.bround("p", 6)))
               .otherwise(F.bround("p", 4)))
    rounded = rows.withColumns({"statistic": F.bround("statistic", 4), "p_value": p_value})
    claim = (F.when(F.col("test") == "shapiro_wilk", F.lit("the yearly totals are normally distributed"))
             .when(F.col("test") == "chi_square", F.lit("accidents are spread equally over the regions"))
             .otherwise(F.lit("the mean yearly total equals the reference value")))
    verdict = (F.when(F.col("reject").isNull(), F.lit("undefined for this data"))
               .when(F.col("reject"), F.lit("rejected")).otherwise(F.lit("not rejected")))
    conclusion = F.format_string("Statistic %s, p-value %s: the hypothesis that %s is %s.",
                                 F.coalesce(F.col("statistic").cast("string"), F.lit("n/a")),
                                 F.coalesce(F.col("p_value").cast("string"), F.lit("n/a")),
                                 claim, verdict)
    return rounded.select("test", claim.alias("hypothesis"), "statistic", "p", "p_value", "reject",
                          conclusion.alias("conclusion"), *details)


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tests in one table, rounded for display, each with a conclusion."""
    rows = test_results(_series(spark, data_dir), grid_jobs.region_totals(spark, data_dir))
    return rows.select("test", "statistic", "p_value", "reject", "conclusion")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return (see plans.grid).

HOLDOUT_SPLIT_SQL = grid_jobs.GRID_PANEL_CTE + """
SELECT year, total,
       CASE WHEN row_number() OVER (ORDER BY year DESC) <= 3 THEN 'test' ELSE 'train' END AS split
FROM year_sums
"""
LINEAR_FIT_SQL = grid_jobs.GRID_PANEL_CTE + """
, train AS (SELECT year, total FROM year_sums
            WHERE year NOT IN (SELECT year FROM year_sums ORDER BY year DESC LIMIT 3))
SELECT count(*) AS n,
       CASE WHEN var_pop(year) > 0 THEN regr_slope(total, year) END AS slope,
       CASE WHEN var_pop(year) > 0 THEN regr_intercept(total, year) END AS intercept
FROM train
"""
CUBIC_TERMS_SQL = grid_jobs.GRID_PANEL_CTE + """
SELECT year, total, 1.0::DOUBLE AS x0, year::DOUBLE AS x1, year::DOUBLE * year AS x2,
       year::DOUBLE * year * year AS x3
FROM year_sums
"""
