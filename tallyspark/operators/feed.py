"""The report feed: validation, de-duplication, current figures and merges.

A report row is valid when its district is in the registry and its year lies
in the published span.  Rows sharing a report_id are copies of one report
(redeliveries).  For every (district_id, year) the *current* report is the
valid one with the highest revision, then the latest arrival, then the
highest report_id; ranking is a struct comparison, so copies never matter
and the choice is the same whatever order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import parse_count
from tallyspark.session import fresh_location

FIRST_YEAR = 2003
LAST_YEAR = 2015
KEYS = ["district_id", "year"]


def rank_struct(value: Column | None = None) -> Column:
    """Ordering of reports for one district-year: revision, arrival, report_id."""
    fields = [F.col("revision"), F.col("reported_at"), F.col("report_id")]
    if value is not None:
        fields.append(value.alias("count_text"))
    return F.struct(*fields)


def valid_reports(reports: DataFrame, registry: DataFrame, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    """Rows about a registered district and a year in the span (copies kept)."""
    ids = registry.select("district_id")
    return (reports.where(F.col("year").between(first_year, last_year))
            .join(ids, "district_id", "left_semi"))


def in_span(reports: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Rows with a district and a year in the span; the district is not yet checked.

    For aggregations keyed by district: aggregate these rows first, then keep
    the registered districts with ``keep_known``.  The result equals
    aggregating ``valid_reports``, because validity depends only on the key,
    but every row is combined map-side before any shuffle, and the registry
    check meets one row per key.  A district holding a large share of the
    feed then never sends its raw rows through a join to a single task.
    """
    return reports.where(F.col("district_id").isNotNull() & F.col("year").between(first_year, last_year))


def keep_known(frame: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows whose district_id is in the registry."""
    return frame.join(registry.select("district_id"), "district_id", "left_semi")


def rejected_reports(reports: DataFrame, registry: DataFrame, first_year: int = FIRST_YEAR,
                     last_year: int = LAST_YEAR) -> DataFrame:
    """Rows of invalid reports, copies included, with the reason.

    The distinct districts of the feed are checked against the registry first.
    The few unknown ones are written and read back, so Spark sees their true
    size and sends them to the feed's tasks.
    """
    spark = reports.sparkSession
    path = fresh_location(spark, "unknown_districts")
    (reports.select("district_id").where("district_id is not null").distinct()
     .join(registry.select("district_id"), "district_id", "left_anti").write.parquet(path))
    unknown = spark.read.schema("district_id long").parquet(path).withColumn("_unknown", F.lit(True))
    reason = (F.when(F.col("district_id").isNull(), F.lit("null_district"))
              .when(F.col("_unknown"), F.lit("unknown_district"))
              .when(~F.col("year").between(first_year, last_year), F.lit("bad_year")))
    return (reports.join(unknown, "district_id", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).drop("_unknown"))


def quarantine(reports: DataFrame, registry: DataFrame, first_year: int = FIRST_YEAR,
               last_year: int = LAST_YEAR) -> DataFrame:
    """Invalid reports, one row per report_id, with the reason; only they are shuffled."""
    return (rejected_reports(reports, registry, first_year, last_year).groupBy("report_id")
            .agg(F.min(F.struct("district_id", "year", "reason")).alias("_r")).select("report_id", "_r.*"))


def current_counts(valid: DataFrame) -> DataFrame:
    """Current figure per (district_id, year) and the number of distinct reports.

    One grouped aggregation: the winning report is the maximum of a struct
    (revision, reported_at, report_id, count_text); copies of a report are
    identical, so they cannot change it.
    """
    agg = valid.groupBy(*KEYS).agg(F.max(rank_struct(F.col("count_text"))).alias("_cur"),
                                   F.count_distinct("report_id").alias("reports"))
    return agg.select(*KEYS, parse_count(F.col("_cur.count_text")).alias("value"),
                      F.col("_cur.revision").alias("revision"),
                      F.col("_cur.reported_at").alias("reported_at"),
                      F.col("_cur.report_id").alias("report_id"), "reports")


def merge_current(target: DataFrame, incoming_valid: DataFrame) -> DataFrame:
    """Upsert a batch of valid reports into a current-count table.

    Per (district_id, year) the higher-ranked of the target row and the best
    incoming report wins; new keys are inserted, nothing is deleted.  The
    result depends only on the set of reports seen, so replaying a batch or
    merging its pieces in any order gives the same table.
    """
    best_in = incoming_valid.groupBy(*KEYS).agg(F.max(rank_struct(F.col("count_text"))).alias("_r"))
    best_in = best_in.select(*KEYS, F.struct(
        F.col("_r.revision").alias("revision"), F.col("_r.reported_at").alias("reported_at"),
        F.col("_r.report_id").alias("report_id"),
        parse_count(F.col("_r.count_text")).alias("value")).alias("_r"))
    current = target.select(*KEYS, F.struct("revision", "reported_at", "report_id", "value").alias("_r"))
    merged = current.unionByName(best_in).groupBy(*KEYS).agg(F.max("_r").alias("_r"))
    return merged.select(*KEYS, F.col("_r.value").alias("value"), F.col("_r.revision").alias("revision"),
                         F.col("_r.reported_at").alias("reported_at"),
                         F.col("_r.report_id").alias("report_id"))


def figure_history(valid: DataFrame) -> DataFrame:
    """First and current figure of every reported district-year, and its number of revisions.

    The first report is the lowest by (revision, reported_at, report_id), the
    current one the highest; ``first_source`` and ``current_source`` are
    their channels.  One grouped aggregation, combined map-side; copies of a
    report cannot change it.  Revisions are counted as a set, so the reports
    are shuffled once: a set is as long as its figure was restated often,
    however many reports arrive.
    """
    ranked = F.struct(F.col("revision"), F.col("reported_at"), F.col("report_id"), F.col("count_text"),
                      F.col("source"))
    agg = valid.groupBy(*KEYS).agg(F.min(ranked).alias("_first"), F.max(ranked).alias("_cur"),
                                   F.size(F.collect_set("revision")).cast("long").alias("revisions"))
    micros = F.expr("timestampdiff(MICROSECOND, _first.reported_at, _cur.reported_at)")
    first_v = parse_count(F.col("_first.count_text"))
    cur_v = parse_count(F.col("_cur.count_text"))
    return agg.select(*KEYS, first_v.alias("first_value"), cur_v.alias("current_value"),
                      (cur_v - first_v).alias("change"), "revisions",
                      F.floor(micros / 86400000000.0).cast("long").alias("days"),
                      F.col("_first.source").alias("first_source"),
                      F.col("_cur.source").alias("current_source"))


def restatements(valid: DataFrame) -> DataFrame:
    """District-years with at least two distinct revisions: first vs current figure."""
    return (figure_history(valid).where(F.col("revisions") >= 2)
            .select(*KEYS, "first_value", "current_value", "change", "revisions", "days"))


def restatement_lags(valid: DataFrame) -> DataFrame:
    """Restated district-years: the channel of the current figure and the days since the first.

    A district-year is restated when it has at least two distinct revisions.
    ``days`` is the whole number of days from the first figure's arrival to
    the current figure's, negative when the restatement carries an earlier
    time.  One grouped aggregation; copies of a report cannot change it.
    """
    ranked = F.struct(F.col("revision"), F.col("reported_at"), F.col("report_id"), F.col("source"))
    agg = valid.groupBy(*KEYS).agg(F.min(ranked).alias("_first"), F.max(ranked).alias("_cur"),
                                   F.count_distinct("revision").alias("revisions"))
    micros = F.expr("timestampdiff(MICROSECOND, _first.reported_at, _cur.reported_at)")
    return (agg.where(F.col("revisions") >= 2)
            .select(*KEYS, F.col("_cur.source").alias("source"),
                    F.floor(micros / 86400000000.0).cast("long").alias("days")))


def first_report_timeliness(valid: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Per source and year: first figures, how many provisional and how many late.

    Provisional: arrived before 1 January of the following year.  Late:
    arrived on or after 1 January two years after the year.  Each report
    counts once: copies are folded by a grouping on report_id, pre-aggregated
    in every task.  With ``registry``, ``valid`` may be ``in_span`` rows: the
    registry check then runs on the folded reports.
    """
    firsts = (valid.where(F.col("revision") == 1)
              .groupBy("source", "year", "report_id", "district_id")
              .agg(F.min("reported_at").alias("reported_at")))
    if registry is not None:
        firsts = keep_known(firsts, registry)
    year = F.col("year")
    next_jan = F.make_timestamp_ntz(year + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late_jan = F.make_timestamp_ntz(year + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return firsts.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("first_reports"),
        F.count_if(F.col("reported_at") < next_jan).alias("provisional"),
        F.count_if(F.col("reported_at") >= late_jan).alias("late"))


def delivery_audit(reports: DataFrame) -> DataFrame:
    """Rows, distinct reports and redeliveries per channel."""
    per_report = reports.groupBy("source", "report_id").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_report.groupBy("source")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("reports"))
            .withColumn("redelivered", F.col("rows") - F.col("reports")))


def registry_panel(registry: DataFrame, counts: DataFrame, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """Dense district-by-year panel: every registry district, every year, 0 if unreported."""
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    dense = registry.select("district_id", "state", "district", years)
    return (dense.join(counts.select(*KEYS, "value"), KEYS, "left")
            .select("district_id", "state", "district", "year",
                    F.coalesce(F.col("value"), F.lit(0).cast("long")).alias("value")))


def existing_years(registry: DataFrame, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """(district_id, state, district, year) for every year a registry district existed.

    A district exists from its created_year (from the first year when null or
    earlier) to the last year; one formed after the span has no rows.
    """
    start = F.greatest(F.coalesce(F.col("created_year"), F.lit(first_year)), F.lit(first_year))
    years = F.when(start <= last_year, F.sequence(start, F.lit(last_year))).otherwise(
        F.array().cast("array<int>"))
    return registry.select("district_id", "state", "district", F.explode(years).alias("year"))


def source_coverage(district_years: DataFrame, grid_keys: DataFrame, feed_keys: DataFrame) -> DataFrame:
    """Per state and year: districts, and how many have a grid figure only, a feed figure only, both or neither.

    ``grid_keys`` and ``feed_keys`` hold the (district_id, year) pairs each
    source has a figure for, repeats allowed; they are made distinct (map-side
    first) and left-joined on the district-year key, then the flags are
    summed per state and year with partial aggregation, so a state holding a
    large share of the districts is combined in every task before the shuffle.
    """
    grid = grid_keys.select(*KEYS).distinct().withColumn("_grid", F.lit(True))
    feed = feed_keys.select(*KEYS).distinct().withColumn("_feed", F.lit(True))
    flags = (district_years.join(grid, KEYS, "left").join(feed, KEYS, "left")
             .select("state", "year", F.coalesce(F.col("_grid"), F.lit(False)).alias("g"),
                     F.coalesce(F.col("_feed"), F.lit(False)).alias("f")))
    g, f = F.col("g"), F.col("f")
    return flags.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("districts"),
        F.count_if(g & ~f).alias("grid_only"),
        F.count_if(~g & f).alias("feed_only"),
        F.count_if(g & f).alias("both"),
        F.count_if(~g & ~f).alias("neither"))
