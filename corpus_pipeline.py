"""From raw documents to packed training sequences, one written table per stage.

Stages take (spark, docs, data_dir) and return the documents they keep, with the
columns of ``documents``; the last returns the packing.  Verdicts apply to rows: texts
that share a doc_id or have none are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, language, packing, quality, simhash, suffix_dedup
from tallyspark.session import fresh_location
from tallyspark.sources.feed import table_path


def _written(frame: DataFrame, name: str) -> DataFrame:
    """A table that later steps read back; Spark then knows its size and broadcasts it only if it is small."""
    frame.write.parquet(path := fresh_location(frame.sparkSession, name))
    return frame.sparkSession.read.parquet(path)


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """The documents with ``_id`` in place of doc_id, which is kept as ``_doc_id``.

    It is the doc_id where only one row has it, else a number above all of those, made from
    the doc_id and the text, so that only equal rows share one.
    """
    shared = _written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + (1 << 62)
    marked = docs.join(shared.withColumn("_shared", F.lit(True)), "doc_id", "left")
    alone = F.col("doc_id").isNotNull() & F.col("_shared").isNull()
    return marked.withColumn("_own", F.when(alone, F.col("doc_id")).otherwise(own)).drop("_shared").withColumnsRenamed(
        {"doc_id": "_doc_id", "_own": "doc_id"})


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.drop("doc_id").withColumnRenamed("_doc_id", "doc_id").select(*columns)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(_written(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages."""
    own = _with_own_ids(docs)
    found = language.identify_languages(own, language.fit_languages(own))
    return _restored(_without(own, found.where("lang_pred = 'und' or ambiguous")), docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; a label of a doc_id that several rows share teaches nothing."""
    own = _with_own_ids(docs)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return _restored(_without(own, quality.quality_verdicts(own, labels).where("not kept")), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest doc_id."""
    own = _with_own_ids(docs)
    kept = _without(own, simhash.near_duplicates(own).where("component_id != doc_id"))
    # Equal rows still share an id here; all ids below 2^62 belong to one row.
    equal = F.col("doc_id") >= 1 << 62
    return _restored(kept.where(~equal).unionByName(kept.where(equal).dropDuplicates(["doc_id"])), docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document or line holds."""
    cut = _restored(suffix_dedup.without_repeats(_with_own_ids(docs)), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, bpe.load_vocabulary())


STAGES = [("language", known_language), ("quality", good_quality), ("near_duplicates", one_of_each),
          ("repeated_passages", first_passages), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := fresh_location(spark, f"stage-{name}"))
        docs = spark.read.parquet(path)
    return docs
