"""The report feed, the district registry and the state-to-region mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

REPORT_SCHEMA = StructType([
    StructField("report_id", LongType(), False),
    StructField("district_id", LongType(), True),
    StructField("state", StringType(), True),
    StructField("district", StringType(), True),
    StructField("year", IntegerType(), False),
    StructField("revision", IntegerType(), False),
    StructField("count_text", StringType(), True),
    StructField("reported_at", TimestampNTZType(), False),
    StructField("source", StringType(), False),
    StructField("remarks", StringType(), True),
])

REGISTRY_SCHEMA = StructType([
    StructField("district_id", LongType(), False),
    StructField("state", StringType(), False),
    StructField("district", StringType(), False),
    StructField("created_year", IntegerType(), True),
    StructField("aliases", ArrayType(StringType()), True),
    StructField("registered_at", TimestampNTZType(), False),
])

REGION_SCHEMA = StructType([
    StructField("state", StringType(), False),
    StructField("region", StringType(), False),
])


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives in a data folder (one Parquet file or folder each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def read_state_regions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGION_SCHEMA).parquet(path)


def stream_reports(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int = 2 ** 40) -> DataFrame:
    """The report feed as an unbounded stream, files taken in arrival order.

    A micro-batch takes ``max_files_per_trigger`` files, or without that about
    ``max_bytes_per_trigger``, so a first run over an old feed is cut into batches.
    ``path`` is a folder that receives Parquet files, or one Parquet file (then
    its folder is watched for files of that name only).
    """
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()
