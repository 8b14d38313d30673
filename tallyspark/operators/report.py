"""Assembling small result tables into nested report documents.

Every section is a small table (bounded by the number of years, models,
states or a top-k), folded into one value with ``collect_list`` and placed in
the document by a scalar subquery, so no section is joined to another and
nothing passes through the Python driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_list(frame: DataFrame, order: Sequence[str]) -> Column:
    """A table as one array of row structs, sorted by ``order`` (a scalar subquery)."""
    cols = frame.columns
    keyed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in cols]).alias("_row"))
    folded = frame.agg(F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["_row"]))
    return folded.scalar()


def as_row(frame: DataFrame) -> Column:
    """A one-row table as a struct (a scalar subquery)."""
    return frame.select(F.struct(*[F.col(c) for c in frame.columns])).scalar()


def document(spark: SparkSession, sections: Mapping[str, Column]) -> DataFrame:
    """One row: ``report``, the JSON text of all sections."""
    body = F.struct(*[col.alias(name) for name, col in sections.items()])
    return spark.range(1).select(F.to_json(body).alias("report"))


def per_key_list(frame: DataFrame, key: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Fold a keyed table to one array of row structs per key."""
    cols = [c for c in frame.columns if c not in key]
    keyed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in cols]).alias("_row"))
    return frame.groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["_row"]).alias(name))


def per_key_struct(frame: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    cols = [c for c in frame.columns if c not in key]
    return frame.select(*key, F.struct(*[F.col(c) for c in cols]).alias(name))
