"""Jobs over the published wide grid (``accident_grid``) and the region map.

The grid is cleaned once per job by the number rule; a null or empty state
is a missing state.  A grid row is one district row: identical rows stay two
rows.  States are names exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.display import short_label, short_name
from tallyspark.functions.numbers import cell_kind, is_blank, is_number, number_value, parse_count
from tallyspark.operators import distribution, panel, ranking, summaries
from tallyspark.operators.panel import Grid
from tallyspark.session import fresh_location, materialize
from tallyspark.sources.feed import read_state_regions, table_path
from tallyspark.sources.grid import read_grid

GRID = "accident_grid"
REGIONS = "state_regions"
TOP_STATES = 10
TOP_DISTRICTS = 15
TOP_STATE_ROWS = 5
BOX_STATES = 8
SHARE_STATES = 8
LEADERBOARD = 15
RANK_IN_STATE = 15
TOP_OUTLIERS = 5
SLICE_STATE = "Tarvessa"


def raw_grid(spark: SparkSession, data_dir: str) -> Grid:
    return panel.raw_grid(read_grid(spark, table_path(data_dir, GRID)))


def clean_grid(spark: SparkSession, data_dir: str) -> Grid:
    return panel.clean_grid(raw_grid(spark, data_dir))


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_state_regions(spark, table_path(data_dir, REGIONS))


# ---------------------------------------------------------------- the panel

def quarantined_cells(raw: Grid) -> DataFrame:
    """Cells with text that is not a number: state, district, year, raw text."""
    cells = panel.stack_years(raw, ["state", "district"], "raw")
    return cells.where(~is_blank(F.col("raw")) & ~is_number(F.col("raw")))


def grid_panel_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the grid into the long panel and write it, partitioned by year.

    Cells that hold text which is not a number go to a quarantine table next
    to it.  Returns the written panel: (entity_id, state, district, year, value).
    """
    out = out or fresh_location(spark, "grid_panel")
    raw = raw_grid(spark, data_dir)
    long = panel.grid_panel(panel.clean_grid(raw))
    long.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(f"{out}/panel")
    quarantined_cells(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return (spark.read.parquet(f"{out}/panel")
            .select("entity_id", "state", "district", F.col("year").cast("int"), "value"))


def grid_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_cells(raw_grid(spark, data_dir))


def cell_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year column: cells, parsed, blank, junk and negative counts, in one pass."""
    raw = raw_grid(spark, data_dir)
    aggs = []
    for col, year in raw.years:
        c = F.col(col)
        kind = cell_kind(c)
        aggs += [F.count(F.lit(1)).alias(f"cells_{year}"),
                 F.count_if(kind == "parsed").alias(f"parsed_{year}"),
                 F.count_if(kind == "blank").alias(f"blank_{year}"),
                 F.count_if(kind == "junk").alias(f"junk_{year}"),
                 F.count_if(number_value(c) < 0).alias(f"negative_{year}")]
    counts = raw.frame.agg(*aggs)
    rows = [F.struct(F.lit(y).alias("year"),
                     *[F.col(f"{k}_{y}").cast("long").alias(k)
                       for k in ("cells", "parsed", "blank", "junk", "negative")])
            for _, y in raw.years]
    return counts.select(F.inline(F.array(*rows)))


# ------------------------------------------------------------ totals & counts

def year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.wide_year_sums(clean_grid(spark, data_dir))


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.group_totals(panel.row_totals(clean_grid(spark, data_dir)))


def state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = clean_grid(spark, data_dir)
    return _snapshot(grid)


def _snapshot(grid: Grid) -> DataFrame:
    col, _ = grid.latest
    return summaries.group_totals(grid.frame, "state", col, "value")


def district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.row_totals(clean_grid(spark, data_dir))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.coverage_counts(raw_grid(spark, data_dir).frame)


def peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.peak_period(year_totals(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total, peak year and value, state and district counts, yearly average.

    One aggregation over the raw grid yields every year's sum of cleaned
    values and both distinct counts (names as stored), so the grid is
    scanned once.
    """
    raw = raw_grid(spark, data_dir)
    n_years = len(raw.years)
    one = raw.frame.agg(*[F.sum(parse_count(F.col(c))).alias(c) for c, _ in raw.years],
                        F.count_distinct("state").alias("states"),
                        F.count_distinct("district").alias("districts"))
    years = one.select("states", "districts", F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("total"))
        for c, y in raw.years])))
    return years.groupBy("states", "districts").agg(
        F.sum("total").cast("long").alias("total"),
        F.max_by(F.col("year"), F.struct(F.col("total"), -F.col("year"))).alias("peak_year"),
        F.max("total").alias("peak_value"),
    ).select("total", "peak_year", "peak_value", "states", "districts",
             F.expr(f"total div {n_years}").alias("avg_annual"))


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.series_moments(year_totals(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.region_totals(state_totals(spark, data_dir), regions(spark, data_dir))


def state_slice(spark: SparkSession, data_dir: str, state: str = SLICE_STATE) -> DataFrame:
    """Panel rows of one state, matched exactly.

    The raw grid is filtered before cleaning, so the equality reaches the
    Parquet scan as a pushed filter (a named state is never the empty one).
    """
    if not state:
        raise ValueError("a state name is required")
    raw = raw_grid(spark, data_dir)
    only = panel.clean_grid(Grid(raw.frame.where(F.col("state") == state), raw.years))
    return panel.stack_years(only, ["state", "district"])


def year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.period_change(year_totals(spark, data_dir)).select("year", "total", "pct", "rise")


def state_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per state, a column per year (named by the year), sums of cleaned values."""
    grid = clean_grid(spark, data_dir)
    return (grid.frame.where(F.col("state").isNotNull()).groupBy("state")
            .agg(*[F.sum(c).cast("long").alias(str(y)) for c, y in grid.years]))


# ------------------------------------------------------ outliers & quantiles

def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.quantile_fences(district_totals(spark, data_dir))


def district_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid row with its all-year total, whether it is above the upper
    fence, and the number of such rows.  The fences are computed once."""
    totals = district_totals(spark, data_dir)
    fences = materialize(distribution.quantile_fences(totals))
    return distribution.flag_upper_outliers(totals, fences).select(
        "state", "district", "total", "outlier", "outliers")


def top_outliers(spark: SparkSession, data_dir: str, k: int = TOP_OUTLIERS) -> DataFrame:
    flagged = district_outliers(spark, data_dir).where(F.col("outlier"))
    return ranking.top_k(flagged, k, _district_order()).select("rank", "district", "state", "total")


def _district_order():
    return [F.col("total").desc(), F.col("district").asc(), F.col("state").asc_nulls_last()]


def _top_states(grid: Grid, k: int) -> DataFrame:
    totals = summaries.group_totals(panel.row_totals(grid))
    return totals.orderBy(F.col("total").desc(), F.col("state").asc()).limit(k).select("state")


def state_box_stats(spark: SparkSession, data_dir: str, k: int = BOX_STATES) -> DataFrame:
    """Box-plot figures of row totals for the k largest states.

    The k names are computed once and broadcast (k rows) to the two passes
    over the rows: quartiles, then whiskers and fliers.
    """
    grid = clean_grid(spark, data_dir)
    top = materialize(_top_states(grid, k))
    rows = panel.row_totals(grid).join(F.broadcast(top), "state", "left_semi")
    return distribution.box_stats(rows)


def year_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.year_correlations(clean_grid(spark, data_dir))


def yearly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: quartiles, upper fence and the number of rows above it (fences computed once)."""
    long = panel.grid_panel(clean_grid(spark, data_dir), with_id=False)
    fences = materialize(distribution.quantile_fences(long, "value", ["year"]))
    return distribution.period_fences(long, fences=fences)


# --------------------------------------------------------------- rankings

def top_states(spark: SparkSession, data_dir: str, k: int = TOP_STATES) -> DataFrame:
    grid = clean_grid(spark, data_dir)
    totals = summaries.group_totals(panel.row_totals(grid))
    top = ranking.top_k(totals, k, [F.col("total").desc(), F.col("state").asc()])
    return top.select(F.col("rank").cast("int"), "state", "total",
                      F.expr(f"total div {len(grid.years)}").alias("avg"))


def top_districts(spark: SparkSession, data_dir: str, k: int = TOP_DISTRICTS) -> DataFrame:
    top = ranking.top_k(district_totals(spark, data_dir), k, _district_order())
    return top.select(F.col("rank").cast("int"), "district", "state", "total")


def top_state_rows(spark: SparkSession, data_dir: str, k: int = TOP_STATE_ROWS) -> DataFrame:
    """Panel rows of the k largest states (a k-row list, broadcast to the scan)."""
    grid = clean_grid(spark, data_dir)
    kept = Grid(grid.frame.join(F.broadcast(_top_states(grid, k)), "state", "left_semi"), grid.years)
    return panel.stack_years(kept, ["state", "district"])


def top_state_trends(spark: SparkSession, data_dir: str, k: int = TOP_STATE_ROWS) -> DataFrame:
    return summaries.period_totals(top_state_rows(spark, data_dir, k), ["state"]).select(
        "state", "year", "total")


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = state_snapshot(spark, data_dir)
    return (ranking.rank_with_leader_share(snap)
            .select(F.col("rank").cast("int"), "state", F.col("value").alias("accidents"), "pct"))


def leaderboard(spark: SparkSession, data_dir: str, k: int = LEADERBOARD) -> DataFrame:
    return state_ranking(spark, data_dir).where(F.col("rank") <= k)


def state_share_with_others(spark: SparkSession, data_dir: str, k: int = SHARE_STATES) -> DataFrame:
    """Shares of the latest year: the snapshot (a row per state) is computed once."""
    snapshot = materialize(state_snapshot(spark, data_dir))
    return ranking.share_with_others(snapshot, k).select("label", "value", "pct")


def district_rank_in_state(spark: SparkSession, data_dir: str, k: int = RANK_IN_STATE) -> DataFrame:
    rows = district_totals(spark, data_dir).where(F.col("state").isNotNull())
    top = ranking.top_k_per_group(rows, ["state"], k, [F.col("total").desc(), F.col("district").asc()])
    return top.select("state", F.col("rank").cast("int"), "district", "total")


def state_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    long = panel.grid_panel(clean_grid(spark, data_dir), with_id=False)
    per_year = (long.where(F.col("state").isNotNull())
                .groupBy("year", "state").agg(F.sum("value").cast("long").alias("value")))
    ranked = ranking.rank_with_leader_share(per_year, by=["year"])
    return ranked.select("year", F.col("rank").cast("int"), "state", "value", "pct")


def short_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    top = top_districts(spark, data_dir)
    return top.select("rank", short_label(F.col("district"), F.col("state")).alias("label"),
                      short_name(F.col("district")).alias("short_name"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their own names.  The tests compare each job
# with its statement.

# The grid as long cells (grid row id, state as stored, district, year, text)
# and as the cleaned panel (number rule; empty state -> null).
GRID_PANEL_CTE = r"""
WITH grid_rows AS (SELECT row_number() OVER () AS entity_id, * FROM accident_grid),
grid_cells AS (
  SELECT entity_id, state AS raw_state, district, CAST(substr(col, 2) AS INTEGER) AS year, cell
  FROM grid_rows UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^y[0-9]{4}$')))
),
panel AS (
  SELECT entity_id, NULLIF(raw_state, '') AS state, district, year,
         CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN COALESCE(TRY_CAST(round_even(TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g')
                                                           AS DOUBLE), 0) AS BIGINT), 0)
              ELSE 0 END AS value
  FROM grid_cells
),
row_totals AS (
  SELECT entity_id, state, district, CAST(SUM(value) AS BIGINT) AS total
  FROM panel GROUP BY entity_id, state, district
),
state_sums AS (
  SELECT state, CAST(SUM(value) AS BIGINT) AS total FROM panel WHERE state IS NOT NULL GROUP BY state
),
snapshot AS (
  SELECT state, CAST(SUM(value) AS BIGINT) AS value FROM panel
  WHERE state IS NOT NULL AND year = (SELECT max(year) FROM panel) GROUP BY state
),
year_sums AS (SELECT year, CAST(SUM(value) AS BIGINT) AS total FROM panel GROUP BY year),
fences AS (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM (SELECT quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM row_totals)
)
"""

GRID_PANEL_SQL = GRID_PANEL_CTE + "SELECT entity_id, state, district, year, value FROM panel"
YEAR_TOTALS_SQL = GRID_PANEL_CTE + "SELECT year, total FROM year_sums"
STATE_TOTALS_SQL = GRID_PANEL_CTE + "SELECT state, total FROM state_sums"
STATE_SNAPSHOT_SQL = GRID_PANEL_CTE + "SELECT state, value FROM snapshot"
DISTRICT_TOTALS_SQL = GRID_PANEL_CTE + "SELECT state, district, total FROM row_totals"
COVERAGE_COUNTS_SQL = """
SELECT count(DISTINCT state) AS states, count(DISTINCT district) AS districts FROM accident_grid
"""
PEAK_YEAR_SQL = GRID_PANEL_CTE + """
SELECT year AS peak_year, total AS peak FROM year_sums ORDER BY total DESC, year ASC LIMIT 1
"""
KPI_SUMMARY_SQL = GRID_PANEL_CTE + """
SELECT (SELECT CAST(SUM(total) AS BIGINT) FROM year_sums) AS total,
       p.year AS peak_year, p.total AS peak_value,
       (SELECT count(DISTINCT state) FROM accident_grid) AS states,
       (SELECT count(DISTINCT district) FROM accident_grid) AS districts,
       CAST(trunc((SELECT SUM(total) FROM year_sums) / (SELECT count(*) FROM year_sums)) AS BIGINT)
         AS avg_annual
FROM (SELECT year, total FROM year_sums ORDER BY total DESC, year ASC LIMIT 1) p
"""
SERIES_MOMENTS_SQL = GRID_PANEL_CTE + """
SELECT count(*) AS n, avg(total) AS mean, stddev_samp(total) AS sd,
       stddev_samp(total) / sqrt(count(*)) AS se
FROM year_sums
"""
REGION_TOTALS_SQL = GRID_PANEL_CTE + """
SELECT r.region, CAST(COALESCE(SUM(s.total), 0) AS BIGINT) AS total
FROM state_regions r LEFT JOIN state_sums s ON r.state = s.state GROUP BY r.region
"""
STATE_SLICE_SQL = GRID_PANEL_CTE + """
SELECT state, district, year, value FROM panel WHERE state = 'Tarvessa'
"""
YEAR_CHANGE_SQL = GRID_PANEL_CTE + """
SELECT year, total,
       CASE WHEN prev = 0 THEN NULL ELSE (total - prev) / CAST(prev AS DOUBLE) * 100 END AS pct,
       CASE WHEN prev = 0 THEN NULL ELSE (total - prev) / CAST(prev AS DOUBLE) * 100 >= 0 END AS rise
FROM (SELECT year, total, lag(total) OVER (ORDER BY year) AS prev FROM year_sums)
WHERE prev IS NOT NULL
"""
STATE_YEAR_PIVOT_SQL = GRID_PANEL_CTE + "SELECT state, " + ", ".join(
    f'CAST(COALESCE(SUM(value) FILTER (WHERE year = {y}), 0) AS BIGINT) AS "{y}"'
    for y in range(2003, 2016)) + " FROM panel WHERE state IS NOT NULL GROUP BY state"
IQR_FENCES_SQL = GRID_PANEL_CTE + "SELECT q1, q3, iqr, lower, upper FROM fences"
DISTRICT_OUTLIERS_SQL = GRID_PANEL_CTE + """
SELECT state, district, total, total > (SELECT upper FROM fences) AS outlier,
       (SELECT count(*) FROM row_totals WHERE total > (SELECT upper FROM fences)) AS outliers
FROM row_totals
"""
TOP_OUTLIERS_SQL = GRID_PANEL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, district ASC, state ASC NULLS LAST) AS INTEGER) AS rank,
       district, state, total
FROM row_totals WHERE total > (SELECT upper FROM fences)
ORDER BY total DESC, district ASC, state ASC NULLS LAST LIMIT 5
"""
TOP_STATES_SQL = GRID_PANEL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, state ASC) AS INTEGER) AS rank, state, total,
       CAST(trunc(total / (SELECT count(DISTINCT year) FROM panel)) AS BIGINT) AS avg
FROM state_sums ORDER BY total DESC, state ASC LIMIT 10
"""
TOP_DISTRICTS_SQL = GRID_PANEL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, district ASC, state ASC NULLS LAST) AS INTEGER) AS rank,
       district, state, total
FROM row_totals ORDER BY total DESC, district ASC, state ASC NULLS LAST LIMIT 15
"""
TOP_STATE_ROWS_SQL = GRID_PANEL_CTE + """
SELECT state, district, year, value FROM panel
WHERE state IN (SELECT state FROM state_sums ORDER BY total DESC, state ASC LIMIT 5)
"""
TOP_STATE_TRENDS_SQL = GRID_PANEL_CTE + """
SELECT state, year, CAST(SUM(value) AS BIGINT) AS total FROM panel
WHERE state IN (SELECT state FROM state_sums ORDER BY total DESC, state ASC LIMIT 5)
GROUP BY state, year
"""
STATE_RANKING_SQL = GRID_PANEL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, state ASC) AS INTEGER) AS rank, state,
       value AS accidents,
       CASE WHEN max(value) OVER () = 0 THEN NULL
            ELSE round_even(value / CAST(max(value) OVER () AS DOUBLE) * 100, 1) END AS pct
FROM snapshot
"""
LEADERBOARD_SQL = f"SELECT * FROM ({STATE_RANKING_SQL}) WHERE rank <= 15"
STATE_SHARE_WITH_OTHERS_SQL = GRID_PANEL_CTE + """
, ranked AS (SELECT state, value, row_number() OVER (ORDER BY value DESC, state ASC) AS rk FROM snapshot),
rows AS (
  SELECT state AS label, value FROM ranked WHERE rk <= 8
  UNION ALL
  SELECT 'Others' AS label, CAST(COALESCE(SUM(value), 0) AS BIGINT) AS value FROM ranked WHERE rk > 8
)
SELECT label, value,
       CASE WHEN (SELECT SUM(value) FROM snapshot) = 0 THEN NULL
            ELSE value / CAST((SELECT SUM(value) FROM snapshot) AS DOUBLE) * 100 END AS pct
FROM rows
"""
DISTRICT_RANK_IN_STATE_SQL = GRID_PANEL_CTE + """
SELECT state, rank, district, total FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY total DESC, district ASC) AS INTEGER)
           AS rank, district, total
  FROM row_totals WHERE state IS NOT NULL)
WHERE rank <= 15
"""
STATE_YEAR_RANKING_SQL = GRID_PANEL_CTE + """
, per_year AS (SELECT year, state, CAST(SUM(value) AS BIGINT) AS value FROM panel
               WHERE state IS NOT NULL GROUP BY year, state)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY value DESC, state ASC) AS INTEGER) AS rank,
       state, value,
       CASE WHEN max(value) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE round_even(value / CAST(max(value) OVER (PARTITION BY year) AS DOUBLE) * 100, 1) END AS pct
FROM per_year
"""
SHORT_LABELS_SQL = f"""
SELECT rank, district || chr(10) || '(' || substr(COALESCE(state, ''), 1, 8) || ')' AS label,
       substr(district, 1, 14) AS short_name
FROM ({TOP_DISTRICTS_SQL})
"""
GRID_CELL_QUARANTINE_SQL = GRID_PANEL_CTE + r"""
SELECT raw_state AS state, district, year, cell AS raw FROM grid_cells
WHERE cell IS NOT NULL AND regexp_replace(cell, '^\s+|\s+$', '', 'g') <> ''
  AND NOT regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
"""
CELL_CLEAN_AUDIT_SQL = GRID_PANEL_CTE + r"""
, kinds AS (
  SELECT year, cell,
         CASE WHEN cell IS NULL OR regexp_replace(cell, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
              WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN 'parsed'
              ELSE 'junk' END AS kind
  FROM grid_cells
)
SELECT year, count(*) AS cells, count(*) FILTER (WHERE kind = 'parsed') AS parsed,
       count(*) FILTER (WHERE kind = 'blank') AS blank, count(*) FILTER (WHERE kind = 'junk') AS junk,
       count(*) FILTER (WHERE kind = 'parsed'
                        AND TRY_CAST(round_even(TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g')
                                                         AS DOUBLE), 0) AS BIGINT) < 0) AS negative
FROM kinds GROUP BY year
"""
YEAR_CORRELATION_SQL = GRID_PANEL_CTE + """
SELECT a.year AS year_a, b.year AS year_b,
       CASE WHEN stddev_samp(a.value) = 0 OR stddev_samp(b.value) = 0 THEN NULL
            WHEN a.year = b.year THEN 1.0
            ELSE corr(a.value, b.value) END AS r
FROM panel a JOIN panel b ON a.entity_id = b.entity_id
GROUP BY a.year, b.year
"""
YEARLY_OUTLIERS_SQL = GRID_PANEL_CTE + """
, f AS (SELECT year, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM panel GROUP BY year)
SELECT f.year, f.q1, f.q3, f.q3 + 1.5 * (f.q3 - f.q1) AS upper,
       count(*) FILTER (WHERE p.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS outliers
FROM f JOIN panel p ON p.year = f.year GROUP BY f.year, f.q1, f.q3
"""
STATE_BOX_STATS_SQL = GRID_PANEL_CTE + """
, top AS (SELECT state FROM state_sums ORDER BY total DESC, state ASC LIMIT 8),
rows AS (SELECT state, total FROM row_totals WHERE state IN (SELECT state FROM top)),
q AS (SELECT state, count(*) AS n, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
             quantile_cont(total, 0.75) AS q3 FROM rows GROUP BY state),
w AS (SELECT q.state, q.n, q.q1, q.median, q.q3,
             least(CAST(min(r.total) FILTER (WHERE r.total >= q.q1 - 1.5 * (q.q3 - q.q1)) AS DOUBLE), q.q1)
               AS lower_whisker,
             greatest(CAST(max(r.total) FILTER (WHERE r.total <= q.q3 + 1.5 * (q.q3 - q.q1)) AS DOUBLE), q.q3)
               AS upper_whisker
      FROM q JOIN rows r ON r.state = q.state GROUP BY q.state, q.n, q.q1, q.median, q.q3)
SELECT w.state, w.n, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       COALESCE(list_sort(list(r.total) FILTER (WHERE r.total < w.lower_whisker OR r.total > w.upper_whisker)),
                []) AS fliers
FROM w JOIN rows r ON r.state = w.state
GROUP BY w.state, w.n, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker
"""
