"""Jobs over the report feed (``accident_reports``) and the district registry.

The registry is the authority on which district a report means; names typed
in the feed are ignored.  Per (district_id, year) the current figure is the
highest revision, then the latest arrival, then the highest report_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.numbers import is_number
from tallyspark.operators import distribution, evaluation, feed, inference, panel, ranking, summaries, trend
from tallyspark.operators.matching import match_to_registry
from tallyspark.plans import grid as grid_jobs
from tallyspark.session import fresh_location, materialize
from tallyspark.sources.feed import read_registry, read_reports, read_state_regions, table_path

REPORTS = "accident_reports"
REGISTRY = "district_registry"
REGIONS = "state_regions"
# Registry states missing from the region map are pooled under this name.
UNMAPPED = "Unmapped"
# The target table of the merge job holds the reports that arrived before this instant.
MERGE_CUTOFF = dt.datetime(2012, 1, 1)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reports(spark, table_path(data_dir, REPORTS))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry(spark, table_path(data_dir, REGISTRY))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.valid_reports(reports(spark, data_dir), registry(spark, data_dir))


def per_known_key(spark: SparkSession, data_dir: str, aggregate) -> DataFrame:
    """``aggregate`` (keyed by district and year) of the valid reports, aggregated before the registry check."""
    return feed.keep_known(aggregate(feed.in_span(reports(spark, data_dir))), registry(spark, data_dir))


def per_known_key_with_state(spark: SparkSession, data_dir: str, aggregate) -> DataFrame:
    """As ``per_known_key``, with each district's registry state: one inner join does both."""
    states = registry(spark, data_dir).select("district_id", "state")
    return aggregate(feed.in_span(reports(spark, data_dir))).join(states, "district_id")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_known_key(spark, data_dir, feed.current_counts)


def current_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current figures of the in-span reports, districts not checked against the registry.

    For joins driven by the registry (left joins from its districts), which
    drop unknown districts themselves: the check would cost a join for nothing.
    """
    return feed.current_counts(feed.in_span(reports(spark, data_dir)))


# ------------------------------------------------------- feed maintenance

def report_current_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current count per district and year, written as a table; invalid rows quarantined.

    Redelivered copies collapse in the grouping; the table is written
    partitioned by year and sorted by district within each file, with the
    quarantine next to it.  Rows are rebalanced by year before the write, so
    files follow the size of the data and a large year spans several tasks.
    """
    out = out or fresh_location(spark, "current_counts")
    rep, reg = reports(spark, data_dir), registry(spark, data_dir)
    counts = feed.keep_known(feed.current_counts(feed.in_span(rep)), reg)
    (counts.hint("rebalance", "year").sortWithinPartitions("year", "district_id")
     .write.mode("errorifexists").partitionBy("year").parquet(f"{out}/current"))
    feed.quarantine(rep, reg).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/current").select(
        "district_id", F.col("year").cast("int"), "value", "revision", "reported_at", "report_id",
        "reports")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine(reports(spark, data_dir), registry(spark, data_dir)).select(
        "report_id", "district_id", "year", "reason")


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.delivery_audit(reports(spark, data_dir)).select("source", "rows", "reports", "redelivered")


def report_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feed.in_span(reports(spark, data_dir))
    return feed.first_report_timeliness(rows, registry(spark, data_dir)).select(
        "source", "year", "first_reports", "provisional", "late")


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_known_key(spark, data_dir, feed.restatements)


def revision_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MERGE_CUTOFF,
                   out: str | None = None) -> DataFrame:
    """Build a current-count table from the early feed, then merge the rest into it.

    The merged table is written as a new version next to the target; the
    invalid rows of the whole feed go to a quarantine table.
    """
    out = out or fresh_location(spark, "revision_merge")
    rep, reg = reports(spark, data_dir), registry(spark, data_dir)
    early = rep.where(F.col("reported_at") < F.lit(cutoff))
    batch = rep.where(F.col("reported_at") >= F.lit(cutoff))
    target = feed.keep_known(feed.current_counts(feed.in_span(early)), reg).drop("reports")
    target.write.mode("errorifexists").parquet(f"{out}/v0")
    merged = feed.keep_known(feed.merge_current(spark.read.parquet(f"{out}/v0"), feed.in_span(batch)), reg)
    merged.write.mode("errorifexists").parquet(f"{out}/v1")
    feed.quarantine(rep, reg).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/v1").select(
        "district_id", "year", "value", "revision", "reported_at", "report_id")


# ----------------------------------------------------------- the panel

def panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense district-by-year panel (computed, not written)."""
    return feed.registry_panel(registry(spark, data_dir), current_unchecked(spark, data_dir))


def report_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The dense panel written as a table partitioned by year."""
    out = out or fresh_location(spark, "report_panel")
    (panel_frame(spark, data_dir).hint("rebalance", "year")
     .write.mode("errorifexists").partitionBy("year").parquet(out))
    return spark.read.parquet(out).select("district_id", "state", "district",
                                          F.col("year").cast("int"), "value")


def state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry state's 13 yearly sums, zeros included: (state, year, total).

    Current figures take their district's state and are summed; a zero per state
    and year stands in where nothing was reported.  Computed once per job: the
    models, scores and tests read it several times.
    """
    reg = registry(spark, data_dir)
    figures = (current_unchecked(spark, data_dir).join(reg.select("district_id", "state"), "district_id")
               .select("state", "year", "value"))
    years = F.explode(F.sequence(F.lit(feed.FIRST_YEAR), F.lit(feed.LAST_YEAR)))
    zeros = reg.select("state").distinct().select("state", years.alias("year"), F.lit(0).cast("long").alias("value"))
    return materialize(summaries.period_totals(figures.unionByName(zeros), ["state"]))


def district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-year total of every registry district, 0 for districts without reports."""
    sums = current_unchecked(spark, data_dir).groupBy("district_id").agg(F.sum("value").alias("total"))
    return (registry(spark, data_dir).select("district_id", "state", "district")
            .join(sums, "district_id", "left")
            .withColumn("total", F.coalesce(F.col("total"), F.lit(0)).cast("long")))


# ------------------------------------------------------- per-series models

def _state_predictions(spark: SparkSession, data_dir: str, models=trend.MODEL_ORDER) -> DataFrame:
    split = trend.holdout_split(state_series(spark, data_dir), ["state"])
    return trend.model_predictions(split, ["state"], models=models)


def state_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    models = ("linear", "polynomial")
    table = trend.forecast_table(_state_predictions(spark, data_dir, models), ["state"], models=models)
    return table.select("state", "year", F.col("linear").cast("long"), F.col("polynomial").cast("long"))


def state_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _state_predictions(spark, data_dir, ("linear", "polynomial"))
    return evaluation.model_scores(preds, ["state"]).select(
        "state", "model", "r2_train", "r2_test", "r2", "rmse", "mae")


def state_forest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _state_predictions(spark, data_dir, ("random_forest",))
    return (trend.forecasts(preds, ["state"])
            .select("state", "year", F.col("forecast").alias("random_forest")))


def state_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = evaluation.rounded_scores(evaluation.model_scores(_state_predictions(spark, data_dir),
                                                               ["state"]))
    return evaluation.best_model(scores, ["state"]).select("state", "model", "r2_test")


def district_forecasts(spark: SparkSession, data_dir: str, horizon: int = trend.HORIZON,
                       test_size: int = trend.TEST_SIZE) -> DataFrame:
    """A least-squares line per registry district, forecast for ten years.

    One grouped aggregation fits every district; the forecast years are
    generated from each district's fit row.
    """
    last = feed.LAST_YEAR
    train = panel_frame(spark, data_dir).where(F.col("year") <= last - test_size)
    fits = trend.fit_linear(train, ["district_id"], "year", "value")
    years = F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("year")
    return (fits.select("district_id", "slope", "intercept", years)
            .select("district_id", "year",
                    trend.forecast_value(trend.linear_at(F.col("year"))).alias("linear")))


def district_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = summaries.period_change(panel_frame(spark, data_dir), ["district_id"], "year", "value")
    return changes.select("district_id", "year", "value", "pct", "rise")


def feed_district_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = district_totals(spark, data_dir)
    upper = materialize(distribution.quantile_fences(totals)).select("upper").scalar()
    return (totals.where(F.col("total") > upper)
            .select("district_id", "state", "district", "total", upper.alias("upper")))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.quantile_fences(district_totals(spark, data_dir), exact=False).select(
        "q1", "q3", "iqr", "lower", "upper")


def approx_district_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting districts per state as typed."""
    rows = reports(spark, data_dir).where(F.col("state").isNotNull() & F.col("district_id").isNotNull())
    return rows.groupBy("state").agg(F.approx_count_distinct("district_id", rsd).cast("long")
                                     .alias("districts"))


def region_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals for the nation, every mapped region and every registry state."""
    by_state = state_series(spark, data_dir)
    mapping = read_state_regions(spark, table_path(data_dir, REGIONS))
    nation = by_state.groupBy("year").agg(F.sum("total").cast("long").alias("total")).select(
        F.lit("nation").alias("level"), F.lit("all").alias("name"), "year", "total")
    region_names = mapping.select("region").distinct()
    region_years = region_names.select(
        "region", F.explode(F.sequence(F.lit(feed.FIRST_YEAR), F.lit(feed.LAST_YEAR))).alias("year"))
    mapped = (mapping.join(by_state, "state").groupBy("region", "year")
              .agg(F.sum("total").alias("total")))
    region = (region_years.join(mapped, ["region", "year"], "left")
              .select(F.lit("region").alias("level"), F.col("region").alias("name"), "year",
                      F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))
    state = by_state.select(F.lit("state").alias("level"), F.col("state").alias("name"), "year", "total")
    return nation.unionByName(region).unionByName(state)


def region_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of the national total in every year, from the feed's dense panel.

    Registry states missing from the region map are pooled as 'Unmapped', so
    the shares of a year add up to 100.  Every region of the map appears in
    every year, with 0 when its states have no figures.  The map has a row per
    state; Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles both sides otherwise.  The state series is
    computed once.
    """
    series = state_series(spark, data_dir)
    mapping = read_state_regions(spark, table_path(data_dir, REGIONS))
    mapped = series.join(mapping, "state", "left").select(
        "year", F.coalesce(F.col("region"), F.lit(UNMAPPED)).alias("region"), "total")
    sums = mapped.groupBy("year", "region").agg(F.sum("total").alias("total"))
    names = mapping.select("region").unionByName(mapped.select("region")).distinct()
    cells = names.select("region", F.explode(F.sequence(F.lit(feed.FIRST_YEAR),
                                                        F.lit(feed.LAST_YEAR))).alias("year"))
    filled = (cells.join(sums, ["region", "year"], "left")
              .select("year", "region", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))
    national = F.sum("total").over(Window.partitionBy("year"))
    pct = F.try_multiply(F.try_divide(F.col("total").cast("double"), national.cast("double")),
                         F.lit(100.0))
    return filled.withColumn("pct", pct)


def restatement_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long restatements take, per channel of the restating report.

    For every restated district-year, the days from its first figure to its
    current one; per channel: how many, exact quartiles and median of the
    days (interpolated), and the longest.
    """
    lags = per_known_key(spark, data_dir, feed.restatement_lags)
    qs = F.percentile(F.col("days"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (lags.groupBy("source")
            .agg(F.count(F.lit(1)).alias("restated"), qs.alias("_q"), F.max("days").alias("max_days"))
            .select("source", "restated", F.col("_q")[0].alias("q1_days"),
                    F.col("_q")[1].alias("median_days"), F.col("_q")[2].alias("q3_days"), "max_days"))


def region_chi_square_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = region_year_rollup(spark, data_dir).where(F.col("level") == "region")
    tests = inference.chi_square_equal_shares(regions, ["year"], "name", "total")
    return tests.select("year", "expected", "statistic", "p", "reject")


def state_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.mean_tests(state_series(spark, data_dir), ["state"])


def state_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.shapiro_wilk(state_series(spark, data_dir), ["state"])


# -------------------------------------------------- grid against the feed

def grid_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = grid_jobs.raw_grid(spark, data_dir).frame.select("state", "district")
    return match_to_registry(rows, registry(spark, data_dir)).select(
        "state", "district", "district_id", "status")


def grid_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells of matched rows that the feed's current figure does not confirm."""
    raw = grid_jobs.raw_grid(spark, data_dir)
    matched = (match_to_registry(raw.frame, registry(spark, data_dir))
               .where(F.col("status") == "matched"))
    cleaned = panel.clean_grid(panel.Grid(matched, raw.years), keep=("district_id",))
    cells = panel.stack_years(cleaned, ["district_id"], "grid_value")
    # Matched grid rows carry registry ids only, so unknown districts never join.
    figures = current_unchecked(spark, data_dir).select("district_id", "year",
                                                        F.col("value").alias("feed_value"))
    joined = cells.join(figures, ["district_id", "year"], "left")
    return (joined.where(F.col("feed_value").isNull() | (F.col("feed_value") != F.col("grid_value")))
            .select("district_id", "year", "grid_value", "feed_value"))


def state_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry states ranked by how much their yearly total grew from the first year to the last.

    Columns: rank, state, first_total, last_total, change (absolute) and
    pct_change (relative to the first year, null when that total is 0).
    Ties go to the state name.
    """
    grown = ranking.rank_growth(state_series(spark, data_dir), feed.FIRST_YEAR, feed.LAST_YEAR,
                                "state", "year", "total")
    return grown.select("rank", "state", "first_total", "last_total", "change", "pct_change")


def existing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry district over the years it existed, 0 where the feed has no figure.

    (district_id, state, district, year, value).
    """
    figures = current_unchecked(spark, data_dir).select(*feed.KEYS, "value")
    return (feed.existing_years(registry(spark, data_dir)).join(figures, feed.KEYS, "left")
            .withColumn("value", F.coalesce(F.col("value"), F.lit(0).cast("long"))))


def district_trend_breaks(spark: SparkSession, data_dir: str, k: float = trend.BREAK_K,
                          test_size: int = trend.TEST_SIZE) -> DataFrame:
    """District-years of the last years that leave the district's own earlier straight-line trend.

    Every registry district's series runs over the years it existed, 0 where
    the feed has no figure.  A line is fitted on the years before the last
    ``test_size``; a later year breaks the trend when it lies more than k
    residual standard errors (and more than half an accident) off the line.
    Districts with fewer than three earlier years are not judged.
    """
    series = existing_series(spark, data_dir)
    breaks = trend.trend_breaks(series, ["district_id"], feed.LAST_YEAR - test_size, k=k)
    return breaks.select("district_id", "state", "district", "year", "value", "predicted", "residual",
                         "threshold")


def feed_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, how many existing districts have a figure in the grid, the feed, both or neither.

    A grid figure is a numeric cell of a grid row matched to exactly one
    registry district; a feed figure is a valid report whose count is numeric.
    Blank and junk cells or counts are no figure.  Years before a district
    was formed are not counted.
    """
    reg = registry(spark, data_dir)
    raw = grid_jobs.raw_grid(spark, data_dir)
    matched = match_to_registry(raw.frame, reg).where(F.col("status") == "matched")
    cells = panel.stack_years(panel.Grid(matched, raw.years), ["district_id"], "cell")
    grid_keys = cells.where(is_number(F.col("cell")))
    # The left join from the registry's district-years drops unknown districts.
    feed_keys = feed.in_span(reports(spark, data_dir)).where(is_number(F.col("count_text")))
    return feed.source_coverage(feed.existing_years(reg), grid_keys, feed_keys).select(
        "state", "year", "districts", "grid_only", "feed_only", "both", "neither")


def state_restatement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry state and year: how many reported district-years were restated, and by how much.

    Columns: state, year, reported (district-years with a valid report),
    restated (those with two or more distinct revisions), restated_pct (null
    when nothing was reported), mean_change and mean_abs_change of the
    restated figures (current minus first; null when none was restated).
    """
    history = per_known_key_with_state(spark, data_dir, feed.figure_history)
    restated = F.col("revisions") >= 2
    return (history.groupBy("state", "year")
            .agg(F.count(F.lit(1)).alias("reported"), F.count_if(restated).alias("restated"),
                 F.avg(F.when(restated, F.col("change"))).alias("mean_change"),
                 F.avg(F.when(restated, F.abs(F.col("change")))).alias("mean_abs_change"))
            .select("state", "year", "reported", "restated",
                    F.try_multiply(F.try_divide(F.col("restated").cast("double"),
                                                F.col("reported").cast("double")),
                                   F.lit(100.0)).alias("restated_pct"),
                    "mean_change", "mean_abs_change"))


def source_revision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel of the first figure: how often that figure stood, and how far restatements moved it.

    Columns: source, first_figures (district-years whose first figure came
    through the channel), unrestated (one revision only), unrestated_pct,
    mean_abs_change (mean of |current - first| over the restated ones, null
    when none was).
    """
    history = per_known_key(spark, data_dir, feed.figure_history)
    restated = F.col("revisions") >= 2
    return (history.groupBy(F.col("first_source").alias("source"))
            .agg(F.count(F.lit(1)).alias("first_figures"), F.count_if(~restated).alias("unrestated"),
                 F.avg(F.when(restated, F.abs(F.col("change")))).alias("mean_abs_change"))
            .select("source", "first_figures", "unrestated",
                    F.try_multiply(F.try_divide(F.col("unrestated").cast("double"),
                                                F.col("first_figures").cast("double")),
                                   F.lit(100.0)).alias("unrestated_pct"),
                    "mean_abs_change"))


def state_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry state and year, how many current figures each channel delivered, and its share.

    Columns: state, year, source, figures, pct (of the state-year's current
    figures).  The share's window sees the few channel rows of one
    state-year, after the aggregation.
    """
    history = per_known_key_with_state(spark, data_dir, feed.figure_history)
    counts = (history.groupBy("state", "year", F.col("current_source").alias("source"))
              .agg(F.count(F.lit(1)).alias("figures")))
    whole = F.sum("figures").over(Window.partitionBy("state", "year"))
    return counts.withColumn("pct", F.try_multiply(
        F.try_divide(F.col("figures").cast("double"), whole.cast("double")), F.lit(100.0)))


def district_line_scores(spark: SparkSession, data_dir: str, test_size: int = trend.TEST_SIZE) -> DataFrame:
    """Fit and holdout scores of a straight line for every registry district's own series.

    Each district's series runs over the years it existed, 0 where the feed
    has no figure; its last ``test_size`` years are the test set.  Columns:
    district_id, state, district, r2_train, r2_test, r2, rmse, mae (as in
    ``state_model_scores``, unrounded; null where a set is too small).
    Split, fit, predictions and scores share one shuffle by district.
    """
    series = existing_series(spark, data_dir)
    keys = ["district_id", "state", "district"]
    split = trend.holdout_split(series, ["district_id"], "year", test_size)
    fitted = trend.linear_fit_in_place(split, ["district_id"], "year", "value")
    preds = fitted.select(*keys, F.lit("linear").alias("model"), "year",
                          F.col("value").alias("actual"), "prediction", "split")
    return evaluation.model_scores(preds, keys).select(*keys, "r2_train", "r2_test", "r2", "rmse", "mae")


def district_peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry district's peak year and value over the years it existed (the earlier year on a tie).

    Columns: district_id, state, district, peak_year, peak_value.  One
    grouped aggregation by district.
    """
    peaks = summaries.peak_period(existing_series(spark, data_dir), ["district_id", "state", "district"],
                                  "year", "value")
    return peaks.select("district_id", "state", "district", "peak_year", F.col("peak").alias("peak_value"))


def peak_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many registry districts have their peak in each year: year, districts."""
    return (district_peak_years(spark, data_dir).groupBy(F.col("peak_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("districts")))


def region_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and cubic forecasts of every mapped region's yearly feed series, ten years ahead.

    The same split and models as the national and per-state forecasts: fitted
    on all years but the last three, never refitted.  Columns: region, year,
    linear, polynomial.
    """
    series = (region_year_rollup(spark, data_dir).where(F.col("level") == "region")
              .select(F.col("name").alias("region"), "year", "total"))
    models = ("linear", "polynomial")
    preds = trend.model_predictions(trend.holdout_split(series, ["region"]), ["region"], models=models)
    table = trend.forecast_table(preds, ["region"], models=models)
    return table.select("region", "year", F.col("linear").cast("long"), F.col("polynomial").cast("long"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return (see plans.grid).

FEED_CTE = r"""
WITH valid AS (
  SELECT * FROM accident_reports
  WHERE year BETWEEN 2003 AND 2015 AND district_id IN (SELECT district_id FROM district_registry)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY district_id, year
                               ORDER BY revision DESC, reported_at DESC, report_id DESC) AS rn
  FROM valid
),
distinct_reports AS (
  SELECT district_id, year, count(DISTINCT report_id) AS reports FROM valid GROUP BY district_id, year
),
current_counts AS (
  SELECT r.district_id, r.year,
         CASE WHEN regexp_full_match(r.count_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN COALESCE(TRY_CAST(round_even(TRY_CAST(regexp_replace(r.count_text, '^\s+|\s+$', '', 'g')
                                                           AS DOUBLE), 0) AS BIGINT), 0)
              ELSE 0 END AS value,
         r.revision, r.reported_at, r.report_id, d.reports
  FROM ranked r JOIN distinct_reports d USING (district_id, year) WHERE r.rn = 1
),
report_panel AS (
  SELECT g.district_id, g.state, g.district, y.year, COALESCE(c.value, 0) AS value
  FROM district_registry g CROSS JOIN (SELECT range AS year FROM range(2003, 2016)) y
  LEFT JOIN current_counts c ON c.district_id = g.district_id AND c.year = y.year
),
district_sums AS (
  SELECT district_id, state, district, CAST(SUM(value) AS BIGINT) AS total
  FROM report_panel GROUP BY district_id, state, district
),
state_years AS (
  SELECT state, CAST(year AS INTEGER) AS year, CAST(SUM(value) AS BIGINT) AS total
  FROM report_panel GROUP BY state, year
)
"""

REPORT_CURRENT_COUNTS_SQL = FEED_CTE + """
SELECT district_id, year, value, revision, reported_at, report_id, reports FROM current_counts
"""
REVISION_MERGE_SQL = FEED_CTE + """
SELECT district_id, year, value, revision, reported_at, report_id FROM current_counts
"""
FEED_QUARANTINE_SQL = """
SELECT DISTINCT report_id, district_id, year,
       CASE WHEN district_id IS NULL THEN 'null_district'
            WHEN district_id NOT IN (SELECT district_id FROM district_registry) THEN 'unknown_district'
            ELSE 'bad_year' END AS reason
FROM accident_reports
WHERE district_id IS NULL OR district_id NOT IN (SELECT district_id FROM district_registry)
   OR year NOT BETWEEN 2003 AND 2015
"""
DUPLICATE_REPORT_AUDIT_SQL = """
SELECT source, count(*) AS rows, count(DISTINCT report_id) AS reports,
       count(*) - count(DISTINCT report_id) AS redelivered
FROM accident_reports GROUP BY source
"""
REPORT_LATENESS_SQL = FEED_CTE + """
, firsts AS (SELECT DISTINCT report_id, source, year, reported_at FROM valid WHERE revision = 1)
SELECT source, year, count(*) AS first_reports,
       count(*) FILTER (WHERE reported_at < make_timestamp(year + 1, 1, 1, 0, 0, 0)) AS provisional,
       count(*) FILTER (WHERE reported_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0)) AS late
FROM firsts GROUP BY source, year
"""
LATE_RESTATEMENTS_SQL = FEED_CTE + r"""
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY district_id, year
                               ORDER BY revision ASC, reported_at ASC, report_id ASC) AS fn
  FROM valid
),
revs AS (SELECT district_id, year, count(DISTINCT revision) AS revisions FROM valid GROUP BY district_id, year)
SELECT c.district_id, c.year,
       CASE WHEN regexp_full_match(f.count_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN COALESCE(TRY_CAST(round_even(TRY_CAST(regexp_replace(f.count_text, '^\s+|\s+$', '', 'g')
                                                         AS DOUBLE), 0) AS BIGINT), 0)
            ELSE 0 END AS first_value,
       c.value AS current_value,
       c.value - (CASE WHEN regexp_full_match(f.count_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN COALESCE(TRY_CAST(round_even(TRY_CAST(regexp_replace(f.count_text, '^\s+|\s+$', '', 'g')
                                                         AS DOUBLE), 0) AS BIGINT), 0)
            ELSE 0 END) AS change,
       r.revisions,
       CAST(floor(epoch_us(c.reported_at - f.reported_at) / 86400000000.0) AS BIGINT) AS days
FROM current_counts c
JOIN firsts f ON f.district_id = c.district_id AND f.year = c.year AND f.fn = 1
JOIN revs r ON r.district_id = c.district_id AND r.year = c.year
WHERE r.revisions >= 2
"""
REPORT_PANEL_SQL = FEED_CTE + """
SELECT district_id, state, district, CAST(year AS INTEGER) AS year, value FROM report_panel
"""
DISTRICT_YEAR_CHANGE_SQL = FEED_CTE + """
SELECT district_id, CAST(year AS INTEGER) AS year, value,
       CASE WHEN prev = 0 THEN NULL ELSE (value - prev) / CAST(prev AS DOUBLE) * 100 END AS pct,
       CASE WHEN prev = 0 THEN NULL ELSE (value - prev) / CAST(prev AS DOUBLE) * 100 >= 0 END AS rise
FROM (SELECT district_id, year, value, lag(value) OVER (PARTITION BY district_id ORDER BY year) AS prev
      FROM report_panel)
WHERE prev IS NOT NULL
"""
DISTRICT_FORECASTS_SQL = FEED_CTE + """
, fits AS (SELECT district_id, regr_slope(value, year) AS slope, regr_intercept(value, year) AS intercept
           FROM report_panel WHERE year <= 2012 GROUP BY district_id)
SELECT district_id, CAST(y.year AS INTEGER) AS year,
       CAST(trunc(round(CASE WHEN intercept + slope * y.year < 0 THEN 0
                             ELSE intercept + slope * y.year END, 6)) AS BIGINT) AS linear
FROM fits CROSS JOIN (SELECT range AS year FROM range(2016, 2026)) y
"""
FEED_DISTRICT_OUTLIERS_SQL = FEED_CTE + """
, f AS (SELECT quantile_cont(total, 0.75) + 1.5 * (quantile_cont(total, 0.75) - quantile_cont(total, 0.25))
               AS upper FROM district_sums)
SELECT district_id, state, district, total, (SELECT upper FROM f) AS upper
FROM district_sums WHERE total > (SELECT upper FROM f)
"""
REGION_YEAR_ROLLUP_SQL = FEED_CTE + """
SELECT 'nation' AS level, 'all' AS name, year, CAST(SUM(total) AS BIGINT) AS total FROM state_years GROUP BY year
UNION ALL
SELECT 'region' AS level, r.region AS name, y.year,
       CAST(COALESCE(SUM(s.total), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT region FROM state_regions) rg
CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2003, 2016)) y
JOIN state_regions r ON r.region = rg.region
LEFT JOIN state_years s ON s.state = r.state AND s.year = y.year
GROUP BY r.region, y.year
UNION ALL
SELECT 'state' AS level, state AS name, year, total FROM state_years
"""
GRID_REGISTRY_MATCH_SQL = r"""
WITH names AS (
  SELECT district_id, state, unnest(list_distinct(list_concat([district], COALESCE(aliases, [])))) AS name
  FROM district_registry
),
keys AS (
  SELECT DISTINCT district_id,
         lower(regexp_replace(trim(regexp_replace(state, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS sk,
         lower(regexp_replace(trim(regexp_replace(name, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS nk
  FROM names
),
grid AS (
  SELECT row_number() OVER () AS rid, state, district,
         lower(regexp_replace(trim(regexp_replace(state, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS sk,
         lower(regexp_replace(trim(regexp_replace(district, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS nk
  FROM accident_grid
),
hits AS (
  SELECT g.rid, count(DISTINCT k.district_id) AS n, min(k.district_id) AS id
  FROM grid g JOIN keys k ON g.sk = k.sk AND g.nk = k.nk GROUP BY g.rid
)
SELECT g.state, g.district,
       CASE WHEN g.sk IS NULL OR g.sk = '' THEN NULL WHEN h.n = 1 THEN h.id END AS district_id,
       CASE WHEN g.sk IS NULL OR g.sk = '' THEN 'no_state' WHEN h.n = 1 THEN 'matched'
            WHEN h.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM grid g LEFT JOIN hits h ON h.rid = g.rid
"""
STATE_SERIES_SQL = FEED_CTE + "SELECT state, year, total FROM state_years"
# Grid rows matched to exactly one registry district, and their year cells.
GRID_MATCH_CTE = r"""
grid_rows AS (SELECT row_number() OVER () AS rid, * FROM accident_grid),
registry_names AS (
  SELECT district_id, state, unnest(list_distinct(list_concat([district], COALESCE(aliases, [])))) AS name
  FROM district_registry
),
registry_keys AS (
  SELECT DISTINCT district_id,
         lower(regexp_replace(trim(regexp_replace(state, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS sk,
         lower(regexp_replace(trim(regexp_replace(name, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS nk
  FROM registry_names
),
grid_keys AS (
  SELECT rid,
         lower(regexp_replace(trim(regexp_replace(state, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS sk,
         lower(regexp_replace(trim(regexp_replace(district, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS nk
  FROM grid_rows
),
hits AS (
  SELECT g.rid, count(DISTINCT k.district_id) AS n, min(k.district_id) AS id
  FROM grid_keys g JOIN registry_keys k ON g.sk = k.sk AND g.nk = k.nk
  WHERE g.sk IS NOT NULL AND g.sk <> '' GROUP BY g.rid
),
matched AS (SELECT h.id AS matched_id, g.* FROM grid_rows g JOIN hits h ON h.rid = g.rid WHERE h.n = 1),
matched_cells AS (
  SELECT rid, matched_id AS district_id, CAST(substr(col, 2) AS INTEGER) AS year, cell
  FROM matched UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^y[0-9]{4}$')))
)
"""
GRID_FEED_RECONCILIATION_SQL = FEED_CTE + ",\n" + GRID_MATCH_CTE + r""",
grid_values AS (
  SELECT rid, district_id, year,
         CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN COALESCE(TRY_CAST(round_even(TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g')
                                                           AS DOUBLE), 0) AS BIGINT), 0)
              ELSE 0 END AS grid_value
  FROM matched_cells
)
SELECT v.district_id, v.year, v.grid_value, c.value AS feed_value
FROM grid_values v LEFT JOIN current_counts c ON c.district_id = v.district_id AND c.year = v.year
WHERE c.value IS NULL OR c.value <> v.grid_value
"""
REGION_SHARE_BY_YEAR_SQL = FEED_CTE + """,
mapped AS (
  SELECT s.year, COALESCE(r.region, 'Unmapped') AS region, s.total
  FROM state_years s LEFT JOIN state_regions r ON r.state = s.state
),
names AS (SELECT region FROM state_regions UNION SELECT region FROM mapped),
cells AS (SELECT n.region, CAST(y.range AS INTEGER) AS year FROM names n, range(2003, 2016) y),
sums AS (
  SELECT c.year, c.region, CAST(COALESCE(SUM(m.total), 0) AS BIGINT) AS total
  FROM cells c LEFT JOIN mapped m ON m.region = c.region AND m.year = c.year
  GROUP BY c.year, c.region
)
SELECT year, region, total,
       CASE WHEN SUM(total) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE total / CAST(SUM(total) OVER (PARTITION BY year) AS DOUBLE) * 100 END AS pct
FROM sums
"""
RESTATEMENT_LAG_BY_SOURCE_SQL = FEED_CTE + """,
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY district_id, year
                               ORDER BY revision ASC, reported_at ASC, report_id ASC) AS fn
  FROM valid
),
revs AS (SELECT district_id, year, count(DISTINCT revision) AS revisions FROM valid GROUP BY district_id, year),
lags AS (
  SELECT c.source, CAST(floor(epoch_us(c.reported_at - f.reported_at) / 86400000000.0) AS BIGINT) AS days
  FROM ranked c
  JOIN firsts f ON f.district_id = c.district_id AND f.year = c.year AND f.fn = 1
  JOIN revs r ON r.district_id = c.district_id AND r.year = c.year
  WHERE c.rn = 1 AND r.revisions >= 2
)
SELECT source, count(*) AS restated, quantile_cont(days, 0.25) AS q1_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q3_days, max(days) AS max_days
FROM lags GROUP BY source
"""
EXISTING_YEARS_CTE = """
existing AS (
  SELECT g.district_id, g.state, g.district, CAST(y.range AS INTEGER) AS year
  FROM district_registry g, range(2003, 2016) y
  WHERE y.range >= COALESCE(g.created_year, 2003)
)
"""
STATE_GROWTH_RANKING_SQL = FEED_CTE + """,
ends AS (
  SELECT state, CAST(COALESCE(SUM(total) FILTER (WHERE year = 2003), 0) AS BIGINT) AS first_total,
         CAST(COALESCE(SUM(total) FILTER (WHERE year = 2015), 0) AS BIGINT) AS last_total
  FROM state_years GROUP BY state
)
SELECT row_number() OVER (ORDER BY last_total - first_total DESC, state) AS rank, state,
       first_total, last_total, last_total - first_total AS change,
       CASE WHEN first_total = 0 THEN NULL
            ELSE (last_total - first_total) / CAST(first_total AS DOUBLE) * 100 END AS pct_change
FROM ends
"""
DISTRICT_TREND_BREAKS_SQL = FEED_CTE + "," + EXISTING_YEARS_CTE + """,
dense AS (
  SELECT e.*, COALESCE(c.value, 0) AS value FROM existing e
  LEFT JOIN current_counts c ON c.district_id = e.district_id AND c.year = e.year
),
fits AS (
  SELECT district_id, count(*) FILTER (WHERE year <= 2012) AS n,
         regr_slope(value, year) FILTER (WHERE year <= 2012) AS slope,
         regr_intercept(value, year) FILTER (WHERE year <= 2012) AS intercept
  FROM dense GROUP BY district_id
),
resid AS (
  SELECT d.*, f.n, f.intercept + f.slope * d.year AS predicted,
         d.value - (f.intercept + f.slope * d.year) AS residual
  FROM dense d JOIN fits f USING (district_id)
),
scatter AS (
  SELECT district_id, SUM(residual * residual) FILTER (WHERE year <= 2012) AS sse
  FROM resid GROUP BY district_id
)
SELECT r.district_id, r.state, r.district, r.year, r.value, r.predicted, r.residual,
       3.0 * sqrt(s.sse / (r.n - 2)) AS threshold
FROM resid r JOIN scatter s USING (district_id)
WHERE r.year > 2012 AND r.n >= 3 AND abs(r.residual) > 3.0 * sqrt(s.sse / (r.n - 2))
  AND abs(r.residual) > 0.5
"""
FEED_GRID_COVERAGE_SQL = FEED_CTE + ",\n" + GRID_MATCH_CTE + "," + EXISTING_YEARS_CTE + r""",
number_cells AS (
  SELECT DISTINCT district_id, year FROM matched_cells
  WHERE regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
),
feed_figures AS (
  SELECT DISTINCT district_id, year FROM valid
  WHERE regexp_full_match(count_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
),
flags AS (
  SELECT e.state, e.year, g.district_id IS NOT NULL AS g, f.district_id IS NOT NULL AS f
  FROM existing e
  LEFT JOIN number_cells g ON g.district_id = e.district_id AND g.year = e.year
  LEFT JOIN feed_figures f ON f.district_id = e.district_id AND f.year = e.year
)
SELECT state, year, count(*) AS districts,
       count(*) FILTER (WHERE g AND NOT f) AS grid_only, count(*) FILTER (WHERE f AND NOT g) AS feed_only,
       count(*) FILTER (WHERE g AND f) AS both, count(*) FILTER (WHERE NOT g AND NOT f) AS neither
FROM flags GROUP BY state, year
"""
HISTORY_CTE = r"""
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY district_id, year
                               ORDER BY revision ASC, reported_at ASC, report_id ASC) AS fn
  FROM valid
),
history AS (
  SELECT c.district_id, c.year, c.value AS current_value,
         CASE WHEN regexp_full_match(f.count_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN COALESCE(TRY_CAST(round_even(TRY_CAST(regexp_replace(f.count_text, '^\s+|\s+$', '', 'g')
                                                           AS DOUBLE), 0) AS BIGINT), 0)
              ELSE 0 END AS first_value,
         f.source AS first_source, r.revisions
  FROM current_counts c
  JOIN firsts f ON f.district_id = c.district_id AND f.year = c.year AND f.fn = 1
  JOIN (SELECT district_id, year, count(DISTINCT revision) AS revisions FROM valid GROUP BY district_id, year) r
    ON r.district_id = c.district_id AND r.year = c.year
)
"""
STATE_RESTATEMENT_SHARE_SQL = FEED_CTE + "," + HISTORY_CTE + """
SELECT g.state, h.year, count(*) AS reported, count(*) FILTER (WHERE h.revisions >= 2) AS restated,
       count(*) FILTER (WHERE h.revisions >= 2) / CAST(count(*) AS DOUBLE) * 100 AS restated_pct,
       avg(h.current_value - h.first_value) FILTER (WHERE h.revisions >= 2) AS mean_change,
       avg(abs(h.current_value - h.first_value)) FILTER (WHERE h.revisions >= 2) AS mean_abs_change
FROM history h JOIN district_registry g ON g.district_id = h.district_id
GROUP BY g.state, h.year
"""
SOURCE_REVISION_ACCURACY_SQL = FEED_CTE + "," + HISTORY_CTE + """
SELECT first_source AS source, count(*) AS first_figures,
       count(*) FILTER (WHERE revisions = 1) AS unrestated,
       count(*) FILTER (WHERE revisions = 1) / CAST(count(*) AS DOUBLE) * 100 AS unrestated_pct,
       avg(abs(current_value - first_value)) FILTER (WHERE revisions >= 2) AS mean_abs_change
FROM history GROUP BY first_source
"""
STATE_SOURCE_MIX_SQL = FEED_CTE + """,
counted AS (
  SELECT g.state, r.year, r.source, count(*) AS figures
  FROM ranked r JOIN district_registry g ON g.district_id = r.district_id
  WHERE r.rn = 1 GROUP BY g.state, r.year, r.source
)
SELECT state, year, source, figures,
       figures / CAST(SUM(figures) OVER (PARTITION BY state, year) AS DOUBLE) * 100 AS pct
FROM counted
"""
DISTRICT_LINE_SCORES_SQL = FEED_CTE + "," + EXISTING_YEARS_CTE + """,
dense AS (
  SELECT e.*, COALESCE(c.value, 0) AS value,
         CASE WHEN row_number() OVER (PARTITION BY e.district_id ORDER BY e.year DESC) <= 3
              THEN 'test' ELSE 'train' END AS split
  FROM existing e LEFT JOIN current_counts c ON c.district_id = e.district_id AND c.year = e.year
),
fits AS (
  SELECT district_id,
         CASE WHEN var_pop(year) FILTER (WHERE split = 'train') > 0
              THEN regr_slope(value, year) FILTER (WHERE split = 'train') END AS slope,
         regr_intercept(value, year) FILTER (WHERE split = 'train') AS intercept
  FROM dense GROUP BY district_id
),
errs AS (
  SELECT d.district_id, d.state, d.district, d.split, CAST(d.value AS DOUBLE) AS actual,
         f.intercept + f.slope * d.year AS pred
  FROM dense d JOIN fits f USING (district_id)
),
sets AS (
  SELECT district_id, state, district, s.name AS set_name,
         count(*) FILTER (WHERE s.name = 'all' OR split = s.name) AS n,
         count(*) FILTER (WHERE (s.name = 'all' OR split = s.name) AND pred IS NULL) AS missing,
         sum((actual - pred) * (actual - pred)) FILTER (WHERE s.name = 'all' OR split = s.name) AS sse,
         var_pop(actual) FILTER (WHERE s.name = 'all' OR split = s.name)
           * count(*) FILTER (WHERE s.name = 'all' OR split = s.name) AS sst,
         sqrt(avg((actual - pred) * (actual - pred)) FILTER (WHERE split = 'test')) AS rmse,
         avg(abs(actual - pred)) FILTER (WHERE split = 'test') AS mae
  FROM errs, (VALUES ('train'), ('test'), ('all')) s(name)
  GROUP BY district_id, state, district, s.name
),
r2 AS (
  SELECT *, CASE WHEN n < 2 OR missing > 0 THEN NULL
                 WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
                 ELSE 1.0 - sse / sst END AS r2
  FROM sets
)
SELECT district_id, state, district,
       max(r2) FILTER (WHERE set_name = 'train') AS r2_train,
       max(r2) FILTER (WHERE set_name = 'test') AS r2_test,
       max(r2) FILTER (WHERE set_name = 'all') AS r2,
       max(CASE WHEN set_name = 'test' AND n > 0 AND missing = 0 THEN rmse END) AS rmse,
       max(CASE WHEN set_name = 'test' AND n > 0 AND missing = 0 THEN mae END) AS mae
FROM r2 GROUP BY district_id, state, district
"""
DISTRICT_PEAK_YEARS_SQL = FEED_CTE + "," + EXISTING_YEARS_CTE + """,
dense AS (
  SELECT e.*, COALESCE(c.value, 0) AS value FROM existing e
  LEFT JOIN current_counts c ON c.district_id = e.district_id AND c.year = e.year
),
ranked_years AS (
  SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY value DESC, year ASC) AS pk FROM dense
)
SELECT district_id, state, district, year AS peak_year, value AS peak_value FROM ranked_years WHERE pk = 1
"""
PEAK_YEAR_COUNTS_SQL = "SELECT peak_year AS year, count(*) AS districts FROM (" + DISTRICT_PEAK_YEARS_SQL + ") GROUP BY peak_year"
