"""Report documents and display tables: the dashboard run, per-state reports,
formatted measures and plain-language findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.display import (compact, grouped_digits, p_value_text, score_band,
                                          short_label, signed_percent)
from tallyspark.operators import (distribution, evaluation, inference, panel, ranking, report,
                                  summaries, trend)
from tallyspark.operators.panel import Grid
from tallyspark.plans import feed as feed_jobs
from tallyspark.plans import grid as grid_jobs
from tallyspark.plans import national
from tallyspark.session import fresh_location, materialize


class GridViews:
    """The shared intermediate tables of one dashboard run.

    The cleaned grid is written once below the checkpoint folder and every
    section reads it back; small derived tables are checkpointed so the many
    sections of a report reuse them instead of recomputing their lineage.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out: str | None = None):
        out = out or fresh_location(spark, "dashboard")
        clean = grid_jobs.clean_grid(spark, data_dir)
        clean.frame.write.mode("errorifexists").parquet(f"{out}/clean_grid")
        self.grid = Grid(spark.read.parquet(f"{out}/clean_grid"), clean.years)
        self.regions = grid_jobs.regions(spark, data_dir)
        self.coverage = summaries.coverage_counts(grid_jobs.raw_grid(spark, data_dir).frame).checkpoint()
        self.years = panel.wide_year_sums(self.grid).checkpoint()
        self.rows = panel.row_totals(self.grid)
        self.states = summaries.group_totals(self.rows).checkpoint()
        col, _ = self.grid.latest
        self.snapshot = summaries.group_totals(self.grid.frame, "state", col, "value").checkpoint()
        split = trend.holdout_split(self.years)
        self.predictions = trend.model_predictions(split).checkpoint()


def _kpis(v: GridViews) -> DataFrame:
    n_years = len(v.grid.years)
    return v.years.agg(
        F.sum("total").cast("long").alias("total"),
        F.max_by(F.col("year"), F.struct(F.col("total"), -F.col("year"))).alias("peak_year"),
        F.max("total").alias("peak_value"),
    ).select("total", "peak_year", "peak_value", v.coverage.select("states").scalar().alias("states"),
             v.coverage.select("districts").scalar().alias("districts"),
             F.expr(f"total div {n_years}").alias("avg_annual"))


def _metrics(v: GridViews) -> DataFrame:
    return evaluation.rounded_scores(evaluation.model_scores(v.predictions))


def _tests(v: GridViews) -> DataFrame:
    """The four tests with what they rest on; the observed totals as a list, which can be sorted."""
    observed = F.transform(F.map_entries("observed"), lambda e: F.struct(e["key"].alias("region"), e["value"].alias("total")))
    tests = national.test_results(v.years, summaries.region_totals(v.states, v.regions))
    return tests.drop("p").withColumn("observed", observed)


def _insights(v: GridViews) -> DataFrame:
    metrics = _metrics(v)
    best = evaluation.best_model(metrics)
    kpi = _kpis(v)
    leader = ranking.rank_with_leader_share(v.snapshot).where(F.col("rank") == 1)
    lin = metrics.where(F.col("model") == "linear").select("r2_test")
    cub = metrics.where(F.col("model") == "polynomial").select("r2_test")
    latest = v.grid.latest[1]
    lin_t, cub_t = lin.scalar(), cub.scalar()
    findings = [
        ("best_model", F.format_string("The %s model forecasts best, with a test R² of %s.",
                                       best.select("model").scalar(),
                                       best.select(F.col("r2_test").cast("string")).scalar())),
        ("peak_year", F.format_string("Accidents peaked in %d at %s.", kpi.select("peak_year").scalar(),
                                      kpi.select(grouped_digits(F.col("peak_value"))).scalar())),
        ("leading_state", F.format_string("%s led in %d with %s accidents.",
                                          leader.select("state").scalar(), F.lit(latest),
                                          leader.select(grouped_digits(F.col("value"))).scalar())),
        ("line_vs_cubic", F.when(lin_t.isNull() | cub_t.isNull(),
                                 F.lit("The line and the cubic cannot both be scored."))
         .when(lin_t >= cub_t, F.format_string(
             "The straight line holds up at least as well as the cubic on the test years (%s against %s).",
             lin_t.cast("string"), cub_t.cast("string")))
         .otherwise(F.format_string(
             "The cubic beats the straight line on the test years (%s against %s).",
             cub_t.cast("string"), lin_t.cast("string")))),
        ("coverage", F.format_string("The table covers %d states and %d district names.",
                                     kpi.select("states").scalar(), kpi.select("districts").scalar())),
        ("average_and_total", F.format_string("On average %s accidents a year, %s in all.",
                                              kpi.select(grouped_digits(F.col("avg_annual"))).scalar(),
                                              kpi.select(grouped_digits(F.col("total"))).scalar())),
    ]
    spark = v.grid.frame.sparkSession
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(t).alias("topic"), text.alias("finding"))
            for i, (t, text) in enumerate(findings)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six plain-language findings of the dashboard: (position, topic, finding)."""
    return _insights(GridViews(spark, data_dir))


def formatted_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings for totals, changes, grouped digits and p-values.

    Columns: measure, key, value, text.  Yearly totals are shown in thousands
    or millions, changes as signed percentages, state totals with digit
    grouping, p-values to 6 decimals with tiny ones as a bound.
    """
    years = materialize(grid_jobs.year_totals(spark, data_dir))
    totals = years.select(F.lit("year_total").alias("measure"), F.col("year").cast("string").alias("key"),
                          F.col("total").cast("double").alias("value"), compact(F.col("total")).alias("text"))
    change = summaries.period_change(years).select(
        F.lit("year_change").alias("measure"), F.col("year").cast("string").alias("key"),
        F.col("pct").alias("value"),
        F.coalesce(signed_percent(F.col("pct")), F.lit("n/a")).alias("text"))
    states = grid_jobs.state_totals(spark, data_dir).select(
        F.lit("state_total").alias("measure"), F.col("state").alias("key"),
        F.col("total").cast("double").alias("value"), grouped_digits(F.col("total")).alias("text"))
    grand = years.agg(F.sum("total").alias("t")).select(
        F.lit("grand_total").alias("measure"), F.lit("all").alias("key"),
        F.col("t").cast("double").alias("value"), compact(F.col("t")).alias("text"))
    tests = national.test_results(years, grid_jobs.region_totals(spark, data_dir))
    pvals = tests.select(F.lit("p_value").alias("measure"), F.col("test").alias("key"),
                         F.col("p_value").alias("value"), p_value_text(F.col("p")).alias("text"))
    return totals.unionByName(change).unionByName(states).unionByName(grand).unionByName(pvals)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dashboard as one JSON document (a single-row ``report`` column)."""
    v = GridViews(spark, data_dir)
    metrics = _metrics(v)
    table = trend.forecast_table(v.predictions)
    future = table.select("year", *[F.col(m).cast("long").alias(m) for m in trend.MODEL_ORDER])
    top = ranking.top_k(v.states, grid_jobs.TOP_STATES, [F.col("total").desc(), F.col("state").asc()])
    top = top.select("rank", "state", "total", F.expr(f"total div {len(v.grid.years)}").alias("avg"))
    ranking_all = ranking.rank_with_leader_share(v.snapshot).select(
        "rank", "state", F.col("value").alias("accidents"), "pct")
    change = summaries.period_change(v.years).select("year", "total", "pct", "rise")
    fitted = v.predictions.where(F.col("split").isNotNull()).select(
        "model", "year", "actual", F.col("prediction").alias("predicted"), "split")
    top_rows = v.grid.frame.join(F.broadcast(grid_jobs._top_states(v.grid, grid_jobs.TOP_STATE_ROWS)),
                                 "state", "left_semi")
    trends = summaries.period_totals(panel.stack_years(Grid(top_rows, v.grid.years), ["state"]), ["state"])
    districts = ranking.top_k(v.rows, grid_jobs.TOP_DISTRICTS, grid_jobs._district_order()).select(
        "rank", "district", "state", "total",
        short_label(F.col("district"), F.col("state")).alias("label"))
    share = ranking.share_with_others(v.snapshot, grid_jobs.SHARE_STATES).select("rank", "label", "value", "pct")
    corr = distribution.year_correlations(v.grid)
    fences = distribution.quantile_fences(v.rows)
    flagged = distribution.flag_upper_outliers(v.rows, fences).where(F.col("outlier"))
    outliers = ranking.top_k(flagged, grid_jobs.TOP_OUTLIERS, grid_jobs._district_order()).select(
        "rank", "district", "state", "total")
    box_rows = v.rows.join(F.broadcast(grid_jobs._top_states(v.grid, grid_jobs.BOX_STATES)),
                           "state", "left_semi")
    boxes = distribution.box_stats(box_rows)
    bands = metrics.select("model", *[score_band(F.col(c)).alias(f"{c}_band") for c in ("r2_train", "r2_test", "r2")])
    sections = {
        "kpis": report.as_row(_kpis(v)),
        "metrics": report.as_list(metrics, ["model"]),
        "score_bands": report.as_list(bands, ["model"]),
        "best_model": report.as_row(evaluation.best_model(metrics)),
        "future_table": report.as_list(future, ["year"]),
        "top_states": report.as_list(top, ["rank"]),
        "state_ranking": report.as_list(ranking_all, ["rank"]),
        "series": report.as_list(v.years, ["year"]),
        "year_change": report.as_list(change, ["year"]),
        "fitted": report.as_list(fitted, ["model", "year"]),
        "stat_tests": report.as_list(_tests(v), ["test"]),
        "top_state_trends": report.as_list(trends, ["state", "year"]),
        "top_districts": report.as_list(districts, ["rank"]),
        "share": report.as_list(share, ["rank"]),
        "year_correlation": report.as_list(corr, ["year_a", "year_b"]),
        "fences": report.as_row(fences),
        "outlier_count": flagged.agg(F.count(F.lit(1))).scalar(),
        "top_outliers": report.as_list(outliers, ["rank"]),
        "box_stats": report.as_list(boxes, ["state"]),
        "insights": report.as_list(_insights(v), ["position"]),
    }
    return report.document(spark, sections)


def state_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report document per registry state from the feed: (state, report).

    Each state's own districts are its whole table: totals, peak, series,
    change, model scores and forecasts of all three models, the best model,
    the t, z and Shapiro-Wilk tests, its fifteen largest districts and its
    outliers by its own fences.  All sections are per-state tables joined on
    the state key.
    """
    dense = feed_jobs.panel_frame(spark, data_dir).checkpoint()
    series = summaries.period_totals(dense, ["state"]).checkpoint()
    by = ["state"]
    preds = trend.model_predictions(trend.holdout_split(series, by), by).checkpoint()
    scores = evaluation.rounded_scores(evaluation.model_scores(preds, by))
    best = evaluation.best_model(scores, by)
    fc = trend.forecast_table(preds, by)
    moments = inference.mean_tests(series, by)
    normal = inference.shapiro_wilk(series, by)
    change = summaries.period_change(series, by)
    totals = dense.groupBy("state", "district_id", "district").agg(F.sum("value").alias("total"))
    top = ranking.top_k_per_group(totals, by, 15, [F.col("total").desc(), F.col("district_id").asc()])
    fences = distribution.quantile_fences(totals, "total", by)
    outliers = (totals.join(fences.select("state", "upper"), "state")
                .groupBy("state").agg(F.count_if(F.col("total") > F.col("upper")).alias("outliers")))
    kpis = series.groupBy("state").agg(
        F.sum("total").alias("total"),
        F.max_by(F.col("year"), F.struct(F.col("total"), -F.col("year"))).alias("peak_year"),
        F.max("total").alias("peak_value"), F.count(F.lit(1)).alias("years"))
    districts = dense.groupBy("state").agg(F.count_distinct("district_id").alias("districts"))
    parts = [
        report.per_key_struct(kpis.join(districts, "state"), by, "kpis"),
        report.per_key_list(series, by, ["year"], "series"),
        report.per_key_list(change.select("state", "year", "total", "pct", "rise"), by, ["year"], "year_change"),
        report.per_key_list(scores, by, ["model"], "metrics"),
        report.per_key_struct(best, by, "best_model"),
        report.per_key_list(fc.select("state", "year", *[F.col(m).cast("long").alias(m)
                                                         for m in trend.MODEL_ORDER]),
                            by, ["year"], "future_table"),
        report.per_key_struct(moments, by, "mean_tests"),
        report.per_key_struct(normal, by, "normality"),
        report.per_key_list(top.select("state", "rank", "district_id", "district", "total"), by, ["rank"],
                            "top_districts"),
        report.per_key_struct(fences.join(outliers, "state", "left"), by, "outliers"),
    ]
    doc = parts[0]
    for part in parts[1:]:
        doc = doc.join(part, "state", "left")
    sections = [c for c in doc.columns if c != "state"]
    return doc.select("state", F.to_json(F.struct(*[F.col(c) for c in sections])).alias("report"))
