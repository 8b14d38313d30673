"""The report feed: current figures, quarantine, merges and the streaming jobs.

Hand-built rows cover copies, restatements that arrive with an earlier time
than the figure they replace, unknown and missing districts, impossible
years and junk counts.  The merge and streaming laws run on the smallest
tables and on the odd tables.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import same_rows
from tallyspark.operators import feed
from tallyspark.plans import feed as feed_jobs
from tallyspark.plans.stream import STREAM_YEAR_TOTALS_SQL
from tallyspark.sources.feed import REGISTRY_SCHEMA, REPORT_SCHEMA
from tallyspark.streaming import reports as streaming

T = dt.datetime


def report_rows(spark):
    rows = [
        # report_id, district_id, state, district, year, revision, count_text, reported_at, source, remarks
        (1, 10, "A", "d10", 2005, 1, "12", T(2005, 6, 1), "state_portal", None),
        (1, 10, "A", "d10", 2005, 1, "12", T(2005, 6, 1), "state_portal", None),   # redelivered copy
        (2, 10, "A", "d10", 2005, 2, "1,300", T(2006, 2, 1), "police_return", None),  # junk -> 0
        (3, 10, "A", "d10", 2005, 3, " 15 ", T(2004, 1, 1), "court_registry", None),  # early time, top revision
        (4, 11, "A", "d11", 2005, 1, "7.5", T(2006, 1, 5), "state_portal", None),
        (5, 11, "A", "d11", 2006, 1, "9", T(2007, 3, 1), "ministry_upload", None),
        (6, 11, "A", "d11", 2006, 2, "8", T(2008, 3, 1), "ministry_upload", None),
        (7, 99, "A", "ghost", 2005, 1, "4", T(2006, 1, 1), "state_portal", None),  # unknown district
        (8, None, "A", "d10", 2005, 1, "4", T(2006, 1, 1), "state_portal", None),  # missing district
        (9, 10, "A", "d10", 1903, 1, "4", T(2006, 1, 1), "backfill_batch", None),  # impossible year
        (9, 10, "A", "d10", 1903, 1, "4", T(2006, 1, 1), "backfill_batch", None),  # and its copy
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def registry_rows(spark):
    rows = [(10, "A", "d10", None, [], T(2002, 1, 1)), (11, "A", "d11", 2004, None, T(2004, 1, 1))]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def test_current_counts_by_rank_not_arrival(spark):
    counts = feed.current_counts(feed.valid_reports(report_rows(spark), registry_rows(spark)))
    got = {(r["district_id"], r["year"]): (r["value"], r["revision"], r["report_id"], r["reports"])
           for r in counts.collect()}
    assert got == {(10, 2005): (15, 3, 3, 3), (11, 2005): (8, 1, 4, 1), (11, 2006): (8, 2, 6, 2)}


def test_quarantine_reasons_once_per_report(spark):
    q = feed.quarantine(report_rows(spark), registry_rows(spark))
    got = {r["report_id"]: r["reason"] for r in q.collect()}
    assert got == {7: "unknown_district", 8: "null_district", 9: "bad_year"}
    assert q.count() == 3


def test_restatements_and_lateness(spark):
    valid = feed.valid_reports(report_rows(spark), registry_rows(spark))
    rest = {(r["district_id"], r["year"]): r for r in feed.restatements(valid).collect()}
    assert set(rest) == {(10, 2005), (11, 2006)}
    assert (rest[(10, 2005)]["first_value"], rest[(10, 2005)]["current_value"]) == (12, 15)
    assert rest[(11, 2006)]["change"] == -1 and rest[(11, 2006)]["days"] == 366
    late = {(r["source"], r["year"]): r for r in feed.first_report_timeliness(valid).collect()}
    assert (late[("state_portal", 2005)]["first_reports"], late[("state_portal", 2005)]["provisional"]) == (2, 1)
    assert late[("ministry_upload", 2006)]["late"] == 0


def test_merge_replay_and_piece_order(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        rep = feed_jobs.reports(spark, data_dir)
        reg = feed_jobs.registry(spark, data_dir)
        cut = F.lit(dt.datetime(2012, 1, 1))
        target = feed.current_counts(feed.valid_reports(rep.where(F.col("reported_at") < cut), reg)).drop("reports")
        batch = feed.valid_reports(rep.where(F.col("reported_at") >= cut), reg)
        whole = feed.current_counts(feed.valid_reports(rep, reg)).drop("reports")
        once = feed.merge_current(target, batch)
        twice = feed.merge_current(once, batch)
        pieces = [batch.where(F.pmod(F.col("report_id"), F.lit(3)) == i) for i in range(3)]
        forward, backward = target, target
        for piece in pieces:
            forward = feed.merge_current(forward, piece)
        for piece in reversed(pieces):
            backward = feed.merge_current(backward, piece)
        cols = ["district_id", "year", "value", "revision", "reported_at", "report_id"]
        expected = sorted(tuple(r) for r in whole.select(*cols).collect())
        for frame in (once, twice, forward, backward):
            assert sorted(tuple(r) for r in frame.select(*cols).collect()) == expected


def _write_feed_in_files(data_dir: str, folder: str, pieces: int) -> list[str]:
    """The feed in stored row order, cut into consecutive files."""
    table = pq.read_table(os.path.join(data_dir, "accident_reports.parquet"))
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"reports-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_survives_restart_and_matches_batch(spark, small_dir, odd_dir, scratch_dir, monkeypatch, which):
    monkeypatch.setattr(streaming, "MERGE_EVERY", 2)
    data_dir = small_dir if which == "small" else odd_dir
    staged = os.path.join(scratch_dir, "staged")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _write_feed_in_files(data_dir, staged, 5)
    out = os.path.join(scratch_dir, "out")
    registry = os.path.join(data_dir, "district_registry.parquet")
    # First run sees three files, one per micro-batch, then stops.
    for path in files[:3]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    streaming.run_current_counts(spark, inbox, registry, out, max_files_per_trigger=1)
    # The rest arrive while the job is down; a restart resumes from the checkpoint.
    for path in files[3:]:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
    streaming.run_current_counts(spark, inbox, registry, out, max_files_per_trigger=1)
    # A third run finds nothing new and changes nothing.
    streaming.run_current_counts(spark, inbox, registry, out, max_files_per_trigger=1)
    ok, msg = same_rows(streaming.read_current_counts(spark, out),
                        feed_jobs.REPORT_CURRENT_COUNTS_SQL, data_dir)
    assert ok, msg
    ok, msg = same_rows(streaming.read_year_totals(spark, out), STREAM_YEAR_TOTALS_SQL, data_dir)
    assert ok, msg
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    expected = feed.quarantine(feed_jobs.reports(spark, data_dir), feed_jobs.registry(spark, data_dir))
    assert quarantined.count() == expected.count()


def test_year_totals_follow_batch_order_and_replays(spark, scratch_dir, monkeypatch):
    """Restatements replace, redeliveries and replayed batches change nothing, merges keep every key."""
    monkeypatch.setattr(streaming, "MERGE_EVERY", 2)
    first = (1, 10, "A", "d10", 2005, 1, "10", T(2006, 1, 1), "state_portal", None)
    restated = (2, 10, "A", "d10", 2005, 2, "15", T(2005, 1, 1), "state_portal", None)
    other = (3, 11, "A", "d11", 2005, 1, "4", T(2006, 1, 1), "state_portal", None)
    ghost = (4, 99, "A", "ghost", 2005, 1, "9", T(2006, 1, 1), "state_portal", None)
    sink = streaming._ChangeSink(scratch_dir, registry_rows(spark))
    seen, totals = [], []
    for batch, rows in enumerate([[first], [restated, ghost], [first], [other, first], [first], [restated]]):
        seen += rows
        touched = [r for r in seen if r[1] in {new[1] for new in rows}]
        changes = streaming.current_count_updates(spark.createDataFrame(touched, REPORT_SCHEMA))
        for _ in range(2):  # every batch runs twice, as after a failure before its commit
            sink(changes, batch)
        totals.append([tuple(r) for r in streaming.read_year_totals(spark, scratch_dir).collect()])
    assert totals == [[(2005, 10, 1)], [(2005, 15, 1)], [(2005, 15, 1)]] + 3 * [[(2005, 19, 2)]]
    counts = streaming.read_current_counts(spark, scratch_dir)
    assert {(r["district_id"], r["value"], r["reports"]) for r in counts.collect()} == {(10, 15, 2), (11, 4, 1)}
    assert not any(f"batch={b}/" in path for path in counts.inputFiles() for b in range(4))


def test_source_coverage_counts_existing_years_only(spark):
    registry = spark.createDataFrame(
        [(10, "A", "d10", None, [], T(2002, 1, 1)), (11, "A", "d11", 2004, None, T(2004, 1, 1)),
         (12, "B", "d12", 2001, None, T(2001, 1, 1)), (13, "B", "d13", 2020, None, T(2019, 1, 1))],
        REGISTRY_SCHEMA)
    years = feed.existing_years(registry)
    per = {r["district_id"]: r["n"] for r in years.groupBy("district_id").agg(F.count("*").alias("n")).collect()}
    assert per == {10: 13, 11: 12, 12: 13}
    # Repeated keys on either side count once; a key outside a district's years is ignored.
    grid_keys = spark.createDataFrame([(10, 2005), (10, 2005), (11, 2003), (12, 2005)], ["district_id", "year"])
    feed_keys = spark.createDataFrame([(10, 2005), (11, 2005), (11, 2005)], ["district_id", "year"])
    got = {(r["state"], r["year"]): r.asDict() for r in
           feed.source_coverage(years, grid_keys, feed_keys).collect()}
    a, b = got[("A", 2005)], got[("B", 2005)]
    assert (a["districts"], a["both"], a["grid_only"], a["feed_only"], a["neither"]) == (2, 1, 0, 1, 0)
    assert (b["districts"], b["both"], b["grid_only"], b["feed_only"], b["neither"]) == (1, 0, 1, 0, 0)
    assert got[("A", 2003)]["districts"] == 1 and got[("A", 2003)]["neither"] == 1
    assert all(r["districts"] == r["both"] + r["grid_only"] + r["feed_only"] + r["neither"]
               for r in got.values())


def test_figure_history_first_and_current(spark):
    valid = feed.valid_reports(report_rows(spark), registry_rows(spark))
    got = {(r["district_id"], r["year"]): r for r in feed.figure_history(valid).collect()}
    assert set(got) == {(10, 2005), (11, 2005), (11, 2006)}
    a = got[(10, 2005)]
    # The top revision is current even though it carries the earliest arrival time.
    assert (a["first_value"], a["current_value"], a["change"], a["revisions"]) == (12, 15, 3, 3)
    assert (a["first_source"], a["current_source"]) == ("state_portal", "court_registry")
    assert a["days"] < 0
    assert (got[(11, 2005)]["revisions"], got[(11, 2005)]["change"]) == (1, 0)
    assert got[(11, 2006)]["change"] == -1


def test_figure_history_shuffles_reports_once(spark):
    rows = [(i, 10, "A", "d10", 2005, revision, count, T(2006, 1, 1), "state_portal", None)
            for i, (revision, count) in enumerate([(7, "1"), (2, None), (7, "3"), (2, "x"), (40, "5")])]
    history = feed.figure_history(spark.createDataFrame(rows * 3, REPORT_SCHEMA).repartition(4))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [(r["first_value"], r["current_value"], r["revisions"]) for r in history.collect()] == [(0, 5, 3)]
    assert feed.figure_history(spark.createDataFrame([], REPORT_SCHEMA)).count() == 0


def test_aggregating_before_the_registry_check_changes_nothing(spark, odd_dir):
    rep, reg = feed_jobs.reports(spark, odd_dir), feed_jobs.registry(spark, odd_dir)
    valid, span = feed.valid_reports(rep, reg), feed.in_span(rep)

    def rows(frame):
        return sorted(map(tuple, frame.collect()), key=repr)

    for aggregate in (feed.current_counts, feed.figure_history, feed.restatement_lags):
        assert rows(aggregate(valid)) == rows(feed.keep_known(aggregate(span), reg)), aggregate.__name__
    assert rows(feed.first_report_timeliness(valid)) == rows(feed.first_report_timeliness(span, reg))
