"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (bpe, hard_negatives, imatch, language, nearest, packing, quality, simhash, suffix_dedup, token_counts,
                            token_files, url_templates, whitening)
from tallyspark.sources.feed import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of its decoded text."""
    return bpe.token_digests(read_documents(spark, data_dir), bpe.load_vocabulary())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), bpe.load_vocabulary())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back."""
    return token_files.token_file_round_trip(read_documents(spark, data_dir), bpe.load_vocabulary())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy longest-match token counts of every document."""
    tokens = bpe.load_vocabulary().tokens.to_pylist()
    return token_counts.token_counts(read_documents(spark, data_dir), tokens)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four labelled ones."""
    documents = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_languages(documents.where(~held_out))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.quality_verdicts(read_documents(spark, data_dir), labels)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return url_templates.judge_urls(spark.read.parquet(table_path(data_dir, "pages")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far they survive replacing half of a text."""
    return imatch.edited_likeness(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes seen earlier."""
    return suffix_dedup.repeat_digests(read_documents(spark, data_dir))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight components of greatest variance."""
    return whitening.whitened_vectors(read_embeddings(spark, data_dir))


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; each seventh label is moved on, so labels err as they do in practice."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_embeddings(spark, data_dir).withColumn("label", moved), F.col("vec_id") % 100 == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest.nearest_neighbours(read_embeddings(spark, data_dir), F.col("vec_id") % 50 == 0)
