"""Jobs stay right when one key holds a third of the rows.

The tables below are derived from the smallest scale factor with Spark and
are skewed on purpose for this test: a third of the grid rows are typed as
one state, a third of the registry's districts are moved into that state,
and one report is redelivered so often that its copies make up a third of
the feed.  The jobs most exposed to such keys (per-state quantiles, ranks
and windows, per-report de-duplication, current figures) are compared with
their DuckDB statements on these tables.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import same_rows
from tallyspark.plans import feed, grid

HOT_STATE = "Tarvessa"


@pytest.fixture(scope="module")
def hot_dir(spark, small_dir) -> str:
    out = tempfile.mkdtemp(prefix="tallyspark-hot-", dir="/tmp")

    def table(name):
        return spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))

    def save(frame, name):
        frame.write.parquet(os.path.join(out, f"{name}.parquet"))

    def one_in_three(*cols):
        return F.pmod(F.xxhash64(*cols), F.lit(3)) == 0

    g = table("accident_grid")
    save(g.withColumn("state", F.when(one_in_three("state", "district"), F.lit(HOT_STATE))
                      .otherwise(F.col("state"))).select(*g.columns), "accident_grid")
    r = table("district_registry")
    save(r.withColumn("state", F.when(one_in_three("district_id"), F.lit(HOT_STATE))
                      .otherwise(F.col("state"))).select(*r.columns), "district_registry")
    reports = table("accident_reports")
    copies = reports.count() // 2
    first = reports.where(F.col("report_id") == reports.agg(F.min("report_id")).scalar())
    flood = first.limit(1).select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy"))
    save(reports.unionByName(flood.drop("_copy")), "accident_reports")
    save(table("state_regions"), "state_regions")
    return out


CASES = [
    ("state_totals", grid.state_totals, grid.STATE_TOTALS_SQL),
    ("state_box_stats", grid.state_box_stats, grid.STATE_BOX_STATS_SQL),
    ("district_rank_in_state", grid.district_rank_in_state, grid.DISTRICT_RANK_IN_STATE_SQL),
    ("state_year_ranking", grid.state_year_ranking, grid.STATE_YEAR_RANKING_SQL),
    ("state_share_with_others", grid.state_share_with_others, grid.STATE_SHARE_WITH_OTHERS_SQL),
    ("top_state_trends", grid.top_state_trends, grid.TOP_STATE_TRENDS_SQL),
    ("coverage_counts", grid.coverage_counts, grid.COVERAGE_COUNTS_SQL),
    ("report_current_counts", feed.report_current_counts, feed.REPORT_CURRENT_COUNTS_SQL),
    ("duplicate_report_audit", feed.duplicate_report_audit, feed.DUPLICATE_REPORT_AUDIT_SQL),
    ("report_lateness", feed.report_lateness, feed.REPORT_LATENESS_SQL),
    ("late_restatements", feed.late_restatements, feed.LATE_RESTATEMENTS_SQL),
    ("feed_quarantine", feed.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    ("region_year_rollup", feed.region_year_rollup, feed.REGION_YEAR_ROLLUP_SQL),
    ("feed_district_outliers", feed.feed_district_outliers, feed.FEED_DISTRICT_OUTLIERS_SQL),
    ("state_restatement_share", feed.state_restatement_share, feed.STATE_RESTATEMENT_SHARE_SQL),
    ("state_source_mix", feed.state_source_mix, feed.STATE_SOURCE_MIX_SQL),
    ("feed_grid_coverage", feed.feed_grid_coverage, feed.FEED_GRID_COVERAGE_SQL),
    ("grid_registry_match", feed.grid_registry_match, feed.GRID_REGISTRY_MATCH_SQL),
]


def test_hot_tables_are_skewed(spark, hot_dir):
    g = spark.read.parquet(os.path.join(hot_dir, "accident_grid.parquet"))
    share = g.where(F.col("state") == HOT_STATE).count() / g.count()
    assert share > 0.3
    rep = spark.read.parquet(os.path.join(hot_dir, "accident_reports.parquet"))
    top = rep.groupBy("report_id").count().agg(F.max("count")).first()[0]
    assert top / rep.count() > 0.3


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_with_hot_keys(spark, hot_dir, name, job, sql):
    ok, msg = same_rows(job(spark, hot_dir), sql, hot_dir)
    assert ok, f"{name}: {msg}"
