"""Current counts, national year totals and monthly arrivals from the streaming feed.

Design:

* Rows with a district and a year in the span are keyed by (district_id, year).
  Redelivered copies are dropped first, by one small state row per report, spread
  over all tasks.  One streaming aggregation then keeps, per key, the best report
  seen (highest revision, then latest arrival, then highest report_id) and how many
  there were, so its state stays the same size however often a figure is restated.
* Sinks are written with ``foreachBatch`` into folders named by the batch
  id, overwriting on replay, so a micro-batch re-run after a failure never
  double counts.  Offsets and operator state live in the checkpoint folder;
  a restarted query resumes where it stopped.
* The current-count table is a change log (one folder per batch, the latest
  batch's row per key wins) on top of a base table.  Every ``MERGE_EVERY``
  batches the log is merged into a new base, so a reader opens one base and
  fewer than ``MERGE_EVERY`` + 1 log folders, however old the stream is.
* Year totals are the previous batch's totals, plus the new values of the keys
  a batch touched, minus what the current-count table held for them before
  the batch.  Only batch ids order the batches; clocks play no part.  The
  totals table is written whole after each batch; it has one row per year.
* Invalid rows stream to a quarantine table (append, exactly once through the
  file sink's log), one row per report_id.
* Nothing waits for a watermark: restatements years late still replace their
  figure, and arrivals are counted in their calendar month whatever order
  they come in.  State is kept per key without expiry, so on a cluster the
  RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
  keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numbers import parse_count
from tallyspark.operators.feed import FIRST_YEAR, LAST_YEAR, KEYS
from tallyspark.session import fresh_location
from tallyspark.sources.feed import read_registry, stream_reports

# Batches between two merges of the change log into a new base table.
MERGE_EVERY = 20


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "10 seconds"}


def span_stream_rows(stream: DataFrame, first_year: int = FIRST_YEAR,
                     last_year: int = LAST_YEAR) -> DataFrame:
    """Rows with a district and a year in the span, with the parsed value.

    The registry check runs later, in the sink, on the keys a batch touched:
    raw rows are never joined, so a district holding a large share of a
    batch is combined by the aggregation before it meets the registry.
    """
    return (stream.where(F.col("district_id").isNotNull() & F.col("year").between(first_year, last_year))
            .withColumn("value", parse_count(F.col("count_text"))))


def current_count_updates(stream: DataFrame, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """Streaming aggregation: the current figure of every (district_id, year) a micro-batch touched.

    Columns: district_id, year, value, revision, reported_at, report_id and
    reports (distinct reports seen).  Keys of districts missing from the
    registry are kept here and dropped by the sink.
    """
    best = F.max(F.struct("revision", "reported_at", "report_id", "value"))
    return (span_stream_rows(stream, first_year, last_year).dropDuplicates([*KEYS, "report_id"]).groupBy(*KEYS)
            .agg(best.alias("_cur"), F.count("*").alias("reports"))
            .select(*KEYS, "_cur.value", "_cur.revision", "_cur.reported_at", "_cur.report_id", "reports"))


def invalid_rows(stream: DataFrame, registry: DataFrame, first_year: int = FIRST_YEAR,
                 last_year: int = LAST_YEAR) -> DataFrame:
    """Rows set aside, one per report_id, with the first reason that applies.

    Rows without a district join on a key of their own report, so they spread
    over all tasks.
    """
    ids = registry.select(F.struct(F.col("district_id").alias("id"), F.lit(0).cast("long").alias("report")).alias("_key"),
                          F.lit(True).alias("_known"))
    key = F.when(F.col("district_id").isNull(),
                 F.struct(F.lit(0).cast("long").alias("id"), (F.abs("report_id") + 1).alias("report"))).otherwise(
        F.struct(F.col("district_id").alias("id"), F.lit(0).cast("long").alias("report")))
    joined = stream.withColumn("_key", key).join(ids, "_key", "left")
    reason = (F.when(F.col("district_id").isNull(), F.lit("null_district"))
              .when(F.col("_known").isNull(), F.lit("unknown_district"))
              .when(~F.col("year").between(first_year, last_year), F.lit("bad_year")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .dropDuplicates(["report_id"])
            .select("report_id", "district_id", "year", "reason"))


def _latest_rows(rows: DataFrame) -> DataFrame:
    """The row of the latest batch of every key."""
    figures = ["value", "revision", "reported_at", "report_id", "reports", "batch"]
    return (rows.groupBy(*KEYS).agg(F.max_by(F.struct(*figures), "batch").alias("_c"))
            .select(*KEYS, *[F.col(f"_c.{c}").alias(c) for c in figures]))


def _stored_rows(spark: SparkSession, out: str, batches: int) -> DataFrame | None:
    """Base and log rows of the first ``batches`` batches; null for none.

    The base written before batch b holds batches 0 to b - 1.
    """
    if not batches:
        return None
    base = (batches - 1) // MERGE_EVERY * MERGE_EVERY
    paths = [f"{out}/base/before={base}"] if base else []
    return spark.read.parquet(*paths, *[f"{out}/changes/batch={b}" for b in range(base, batches)])


def _last_batch(totals: DataFrame) -> int:
    """The latest batch with a snapshot, from the names of the snapshot files."""
    return max(int(path.rsplit("batch=", 1)[1].split("/", 1)[0]) for path in totals.inputFiles())


class _ChangeSink:
    """foreachBatch sink: the changed rows of a batch, then the complete year totals.

    Every executed batch id reaches the sink in order, and a batch is committed
    after its snapshot is written, so the tables of all earlier batches exist.
    A replayed batch reads the same predecessors and rewrites the same files.
    """

    def __init__(self, out: str, registry: DataFrame):
        self.out = out
        self.registry_ids = registry.select("district_id")

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark, out = changes.sparkSession, self.out
        (changes.join(self.registry_ids, "district_id", "left_semi").withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}"))
        own = spark.read.parquet(f"{out}/changes/batch={batch_id}")
        parts = own.select("year", F.col("value").alias("total"), F.lit(1).cast("long").alias("districts"))
        stored = _stored_rows(spark, out, batch_id)
        if stored is not None:
            if batch_id % MERGE_EVERY == 0:
                _latest_rows(stored).write.mode("overwrite").parquet(f"{out}/base/before={batch_id}")
                stored = spark.read.parquet(f"{out}/base/before={batch_id}")
            before = _latest_rows(stored.join(own.select(*KEYS), KEYS, "left_semi"))
            parts = (parts.unionByName(before.select("year", (-F.col("value")).alias("total"),
                                                     F.lit(-1).cast("long").alias("districts")))
                     .unionByName(spark.read.parquet(f"{out}/year_totals/batch={batch_id - 1}")))
        totals = parts.groupBy("year").agg(F.sum("total").cast("long").alias("total"),
                                           F.sum("districts").cast("long").alias("districts"))
        totals.repartition(1).write.mode("overwrite").parquet(f"{out}/year_totals/batch={batch_id}")


def start_current_counts(spark: SparkSession, reports_path: str, registry_path: str, out: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the two streaming queries (current counts, quarantine) writing below ``out``.

    Returns the started queries.  Rerun with the same ``out`` to resume.
    """
    stream = stream_reports(spark, reports_path, max_files_per_trigger)
    registry = read_registry(spark, registry_path)
    trigger = _trigger(available_now)
    counts = (current_count_updates(stream).writeStream.outputMode("update")
              .foreachBatch(_ChangeSink(out, registry))
              .option("checkpointLocation", f"{out}/_checkpoints/current")
              .trigger(**trigger).start())
    quarantine = (invalid_rows(stream, registry).writeStream.format("parquet")
                  .option("path", f"{out}/quarantine")
                  .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
                  .outputMode("append").trigger(**trigger).start())
    return [counts, quarantine]


def read_current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current-count table: the latest change of every key."""
    last = _last_batch(spark.read.parquet(f"{out}/year_totals"))
    return _latest_rows(_stored_rows(spark, out, last + 1)).select(
        *KEYS, "value", "revision", F.col("reported_at").cast("timestamp_ntz").alias("reported_at"),
        "report_id", "reports")


def read_year_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest complete year-totals table."""
    last = _last_batch(spark.read.parquet(f"{out}/year_totals"))
    return spark.read.parquet(f"{out}/year_totals/batch={last}").select(
        F.col("year").cast("int"), "total", "districts")


def run_current_counts(spark: SparkSession, reports_path: str, registry_path: str,
                       out: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Process everything available now, wait for it, and return the output folder."""
    out = out or fresh_location(spark, "report_stream")
    for query in start_current_counts(spark, reports_path, registry_path, out, max_files_per_trigger):
        query.awaitTermination()
    return out


# ------------------------------------------------------------ arrivals

class _SnapshotSink:
    """foreachBatch sink that rewrites a small complete result under the batch id."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, frame: DataFrame, batch_id: int) -> None:
        frame.repartition(1).write.mode("overwrite").parquet(f"{self.out}/batch={batch_id}")


def start_arrivals(spark: SparkSession, reports_path: str, out: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Rows and distinct reports per month of arrival and channel, two complete-mode queries."""
    stream = stream_reports(spark, reports_path, max_files_per_trigger)
    month = F.date_trunc("month", F.col("reported_at")).alias("month")
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    rows = stream.groupBy(month, "source").agg(F.count(F.lit(1)).alias("rows"))
    reports = (stream.dropDuplicates(["report_id"])
               .groupBy(month, "source").agg(F.count(F.lit(1)).alias("reports")))
    started = []
    for name, frame in (("rows", rows), ("reports", reports)):
        started.append(frame.writeStream.outputMode("complete")
                       .foreachBatch(_SnapshotSink(f"{out}/{name}"))
                       .option("checkpointLocation", f"{out}/_checkpoints/{name}")
                       .trigger(**trigger).start())
    return started


def read_arrivals(spark: SparkSession, out: str) -> DataFrame:
    def latest(name: str) -> DataFrame:
        last = _last_batch(spark.read.parquet(f"{out}/{name}"))
        return spark.read.parquet(f"{out}/{name}/batch={last}")

    joined = latest("rows").join(latest("reports"), ["month", "source"], "full")
    return joined.select(F.col("month").cast("timestamp_ntz").alias("month"), "source",
                         F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                         F.coalesce("reports", F.lit(0)).cast("long").alias("reports"))


def run_arrivals(spark: SparkSession, reports_path: str, out: str | None = None,
                 max_files_per_trigger: int | None = None) -> str:
    out = out or fresh_location(spark, "report_arrivals")
    for query in start_arrivals(spark, reports_path, out, max_files_per_trigger):
        query.awaitTermination()
    return out
