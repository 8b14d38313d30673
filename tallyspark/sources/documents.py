"""Report documents on storage: one JSON document per line of text.

The report jobs return their documents as JSON text in a ``report`` column
(``dashboard_report``: one row; ``state_reports``: a row per state).  Writing
them as text keeps each document byte for byte; with key columns, the files
are split into one folder per key value (``state=<name>/``), so a reader of
one state's report opens only that folder.  Every task writes its own files;
nothing is gathered on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_documents(frame: DataFrame, path: str, key: Sequence[str] = (), column: str = "report",
                    mode: str = "errorifexists") -> None:
    """Write the ``column`` documents below ``path``, a folder per value of ``key``."""
    writer = frame.select(*key, column).write.mode(mode)
    if key:
        writer = writer.partitionBy(*key)
    writer.text(path)


def read_documents(spark: SparkSession, path: str, column: str = "report") -> DataFrame:
    """The documents below ``path``: the key columns found in folder names, then ``column``."""
    frame = spark.read.text(path)
    keys = [c for c in frame.columns if c != "value"]
    return frame.select(*keys, F.col("value").alias(column))
