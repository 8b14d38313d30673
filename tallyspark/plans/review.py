"""Jobs that look back at figures and across sources: where accidents concentrate, what
earlier editions showed, how far forecasts can be trusted, and which set-aside rows can
still be told to belong to a district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.names import normalise_name
from tallyspark.functions.numbers import parse_count
from tallyspark.operators import feed, panel, trend
from tallyspark.operators.matching import match_to_registry, misspelt_matches
from tallyspark.operators.ordered import earlier_sums
from tallyspark.plans import feed as feed_jobs
from tallyspark.plans import grid as grid_jobs
from tallyspark.session import fresh_location, materialize

FIRST_EDITION, LAST_EDITION = 2004, 2020
# Last training years of the repeated forecasts.
BACKTEST_YEARS = (2008, 2014)


def priority_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest districts that together hold half of all accidents, with running totals.

    Districts are counted per distinct total first, and the running sums over those
    totals are taken range by range, so no task sorts them all.
    """
    totals = materialize(feed_jobs.district_totals(spark, data_dir))
    national = totals.agg(F.sum("total")).scalar()
    counts = totals.where("total > 0").groupBy("total").agg(F.count(F.lit(1)).alias("n"))
    steps = (earlier_sums(counts, {"_rank": F.col("n"), "_sum": F.col("n") * F.col("total")}, [F.col("total").desc()])
             .where(2 * F.col("_sum") < national).drop("n"))
    place = F.row_number().over(Window.partitionBy("total").orderBy("district_id"))
    ranked = totals.join(steps, "total").withColumn("_place", place).select(
        (F.col("_rank") + F.col("_place")).cast("long").alias("rank"), "district_id", "state", "district", "total",
        (F.col("_sum") + F.col("_place") * F.col("total")).cast("long").alias("cumulative"))
    return (ranked.where(2 * (F.col("cumulative") - F.col("total")) < national)
            .withColumn("pct", F.col("cumulative") / national * 100))


def published_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's yearly totals as they stood at every new year.

    An edition knows the reports that arrived before its 1 January.  Per district-year
    only the changes from one edition to the next are kept; their sums per state are run
    up over the editions, so no district is repeated for editions that changed nothing.
    """
    edition = F.greatest(F.year("reported_at") + 1, F.lit(FIRST_EDITION)).alias("edition")
    best = (feed.in_span(feed_jobs.reports(spark, data_dir)).select("*", edition)
            .where(F.col("edition") <= LAST_EDITION).groupBy(*feed.KEYS, "edition")
            .agg(F.max(feed.rank_struct(F.col("count_text"))).alias("_best")))
    order = Window.partitionBy(*feed.KEYS).orderBy("edition")
    known = best.withColumn("_best", F.max("_best").over(order)).withColumn("value", parse_count(F.col("_best.count_text")))
    before = F.lag("value").over(order)
    changes = known.select(*feed.KEYS, "edition", (F.col("value") - F.coalesce(before, F.lit(0))).alias("change"),
                           before.isNull().cast("long").alias("new"))
    states = feed_jobs.registry(spark, data_dir).select("district_id", "state")
    sums = (changes.join(states, "district_id").groupBy("state", "year", "edition")
            .agg(F.sum("change").alias("change"), F.sum("new").alias("new")))
    run = Window.partitionBy("state", "year").orderBy("edition")
    until = F.coalesce(F.lead("edition").over(run) - 1, F.lit(LAST_EDITION))
    return (sums.select("state", "year", "edition", until.alias("until"), F.sum("change").over(run).alias("total"),
                        F.sum("new").over(run).alias("districts"))
            .select(F.explode(F.sequence("edition", "until")).alias("edition"), "state", "year", "total", "districts"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error of each trend model by how far ahead it predicts, per state.

    Every state's series is fitted anew up to each last training year; the copies are
    separate series to the models, so no later figure reaches an earlier fit.
    """
    last = F.explode(F.sequence(*map(F.lit, BACKTEST_YEARS))).alias("last")
    split = feed_jobs.state_series(spark, data_dir).select("*", last).withColumn(
        "split", F.when(F.col("year") <= F.col("last"), "train").otherwise("test"))
    found = trend.model_predictions(split, ["state", "last"], horizon=0).where("split = 'test'")
    error = F.abs(F.col("actual") - F.col("prediction"))
    return (found.groupBy("state", (F.col("year") - F.col("last")).alias("horizon"))
            .agg(*(F.avg(F.when(F.col("model") == m, error)).alias(f"{m}_mae") for m in trend.MODEL_ORDER)))


def quarantine_recovery(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reports without a known district id that their typed names place, and what they change.

    All such reports are written by match status: the recovered ones with the district
    found, those that match no or several districts as what stays in quarantine.
    """
    out = out or fresh_location(spark, "quarantine_recovery")
    registry = feed_jobs.registry(spark, data_dir)
    columns = ["state", "district", "year", "revision", "reported_at", "count_text"]
    lost = (feed.rejected_reports(feed_jobs.reports(spark, data_dir), registry)
            .where(F.col("reason").isin("null_district", "unknown_district")
                   & F.col("year").between(feed.FIRST_YEAR, feed.LAST_YEAR))
            .groupBy("report_id").agg(F.min(F.struct(*columns)).alias("_r")).select("report_id", "_r.*"))
    placed = match_to_registry(lost, registry)
    placed.write.mode("errorifexists").partitionBy("status").parquet(f"{out}/reports")
    found = spark.read.schema(placed.schema).parquet(f"{out}/reports").where("status = 'matched'")
    counts = found.groupBy(*feed.KEYS).agg(F.count(F.lit(1)).alias("recovered"))
    old = feed_jobs.current_unchecked(spark, data_dir).join(counts, feed.KEYS, "left_semi").drop("reports")
    new = feed.merge_current(old, found)
    return (counts.join(old.select(*feed.KEYS, F.col("value").alias("old_value")), feed.KEYS, "left")
            .join(new.select(*feed.KEYS, F.col("value").alias("new_value")), feed.KEYS)
            .select(*feed.KEYS, "recovered", "old_value", "new_value"))


def _peak(values: Column) -> Column:
    """The year of the largest (value, -year) pair, null unless its value is positive."""
    return F.when(values["value"] > 0, -values["back"])


def state_peak_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median peak year of each state's districts in the grid and in the feed, and the shift.

    A district counts when both sources show a peak.  Of repeated grid rows, the largest
    figure per year stands.
    """
    registry = feed_jobs.registry(spark, data_dir)
    raw = grid_jobs.raw_grid(spark, data_dir)
    matched = match_to_registry(raw.frame, registry).where("status = 'matched'")
    grid = panel.clean_grid(panel.Grid(matched, raw.years), keep=("district_id",))
    largest = grid.frame.groupBy("district_id").agg(*(F.max(c).alias(c) for c, _ in grid.years))
    cells = F.array(*(F.struct(F.col(c).alias("value"), F.lit(-y).alias("back")) for c, y in grid.years))
    in_grid = largest.select("district_id", _peak(F.array_max(cells)).alias("grid_peak")).where("grid_peak is not null")
    figures = feed_jobs.current_unchecked(spark, data_dir)
    top = F.max(F.struct("value", (-F.col("year")).alias("back")))
    in_feed = (figures.groupBy("district_id").agg(top.alias("_top"))
               .select("district_id", _peak(F.col("_top")).alias("feed_peak")).where("feed_peak is not null"))
    both = registry.select("district_id", "state").join(in_grid.join(in_feed, "district_id"), "district_id", "left")
    return (both.groupBy("state").agg(F.count("grid_peak").alias("districts"), F.median("grid_peak").alias("grid_median"),
                                      F.median("feed_peak").alias("feed_median"))
            .withColumn("shift", F.col("feed_median") - F.col("grid_median")))


def misspelt_district_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows without a registry match, and the one district whose name is a letter off."""
    registry = feed_jobs.registry(spark, data_dir)
    rows = grid_jobs.raw_grid(spark, data_dir).frame.select("state", "district")
    # Computed once: the candidates are sought from these rows and joined back to them.
    unmatched = materialize(match_to_registry(rows, registry).where("status = 'unmatched'").select(
        "state", "district", normalise_name(F.col("state")).alias("state_key"),
        normalise_name(F.col("district")).alias("name_key")))
    found = misspelt_matches(unmatched.select("state_key", "name_key").distinct(), registry)
    names = registry.select("district_id", F.col("district").alias("registry_district"))
    return (unmatched.join(found.join(names, "district_id", "left"), ["state_key", "name_key"], "left")
            .select("state", "district", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                    "district_id", "registry_district"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return (see plans.grid).

def _whole_number(cell: str) -> str:
    return rf"""CASE WHEN regexp_full_match({cell}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
      THEN COALESCE(TRY_CAST(round_even(TRY_CAST(regexp_replace({cell}, '^\s+|\s+$', '', 'g') AS DOUBLE), 0)
                             AS BIGINT), 0) ELSE 0 END"""


PRIORITY_DISTRICTS_SQL = feed_jobs.FEED_CTE + """
, ordered AS (
  SELECT row_number() OVER w AS rank, *, SUM(total) OVER w AS cumulative, SUM(total) OVER () AS national
  FROM district_sums WINDOW w AS (ORDER BY total DESC, district_id ROWS UNBOUNDED PRECEDING)
)
SELECT rank, district_id, state, district, total, CAST(cumulative AS BIGINT) AS cumulative,
       cumulative / CAST(national AS DOUBLE) * 100 AS pct
FROM ordered
WHERE national > 0 AND rank <= (SELECT min(rank) FROM ordered WHERE 2 * cumulative >= national)
"""
PUBLISHED_TOTAL_HISTORY_SQL = feed_jobs.FEED_CTE + f"""
, known AS (
  SELECT e.edition, v.*, row_number() OVER (PARTITION BY e.edition, v.district_id, v.year
           ORDER BY v.revision DESC, v.reported_at DESC, v.report_id DESC) AS place
  FROM valid v JOIN (SELECT CAST(range AS INTEGER) AS edition FROM range(2004, 2021)) e
    ON v.reported_at < make_timestamp(e.edition, 1, 1, 0, 0, 0)
)
SELECT k.edition, g.state, k.year, CAST(SUM({_whole_number("k.count_text")}) AS BIGINT) AS total,
       count(*) AS districts
FROM known k JOIN district_registry g USING (district_id) WHERE k.place = 1
GROUP BY k.edition, g.state, k.year
"""
QUARANTINE_RECOVERY_SQL = feed_jobs.FEED_CTE + ",\n" + feed_jobs.GRID_MATCH_CTE + rf""",
lost AS (
  SELECT DISTINCT report_id, year, revision, reported_at, count_text,
         lower(regexp_replace(trim(regexp_replace(state, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS sk,
         lower(regexp_replace(trim(regexp_replace(district, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g')) AS nk
  FROM accident_reports WHERE year BETWEEN 2003 AND 2015
    AND (district_id IS NULL OR district_id NOT IN (SELECT district_id FROM district_registry))
),
placed AS (
  SELECT l.report_id, any_value(l.year) AS year, any_value(l.revision) AS revision,
         any_value(l.reported_at) AS reported_at, any_value(l.count_text) AS count_text, min(k.district_id) AS district_id
  FROM lost l JOIN registry_keys k ON l.sk = k.sk AND l.nk = k.nk WHERE l.sk <> ''
  GROUP BY l.report_id HAVING count(DISTINCT k.district_id) = 1
),
pooled AS (
  SELECT district_id, year, revision, reported_at, report_id, {_whole_number("count_text")} AS value FROM placed
  UNION ALL SELECT district_id, year, revision, reported_at, report_id, value FROM current_counts
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY district_id, year
                               ORDER BY revision DESC, reported_at DESC, report_id DESC) AS place FROM pooled
)
SELECT p.district_id, p.year, p.recovered, c.value AS old_value, b.value AS new_value
FROM (SELECT district_id, year, count(*) AS recovered FROM placed GROUP BY district_id, year) p
JOIN best b ON b.district_id = p.district_id AND b.year = p.year AND b.place = 1
LEFT JOIN current_counts c ON c.district_id = p.district_id AND c.year = p.year
"""
STATE_PEAK_SHIFT_SQL = feed_jobs.FEED_CTE + ",\n" + feed_jobs.GRID_MATCH_CTE + f""",
grid_values AS (
  SELECT district_id, year, max({_whole_number("cell")}) AS value FROM matched_cells GROUP BY district_id, year
),
grid_peaks AS (SELECT district_id, year FROM grid_values WHERE value > 0
               QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY value DESC, year) = 1),
feed_peaks AS (SELECT district_id, year FROM report_panel WHERE value > 0
               QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY value DESC, year) = 1),
peaks AS (SELECT g.district_id, g.year AS in_grid, f.year AS in_feed
          FROM grid_peaks g JOIN feed_peaks f ON f.district_id = g.district_id)
SELECT r.state, count(p.district_id) AS districts, quantile_cont(p.in_grid, 0.5) AS grid_median,
       quantile_cont(p.in_feed, 0.5) AS feed_median,
       quantile_cont(p.in_feed, 0.5) - quantile_cont(p.in_grid, 0.5) AS shift
FROM district_registry r LEFT JOIN peaks p ON p.district_id = r.district_id GROUP BY r.state
"""
