"""Running sums and exact order statistics over tables too large for one task.

The rows are dealt out by range, so every task holds one stretch of the order.  The sums
of whole ranges are few (one row per range and group); running them up gives what lies
before each range, and only the rows within a range are ever sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize


def _dealt_by_range(frame: DataFrame, order: Sequence[Column], by: Sequence[str]) -> DataFrame:
    """The rows with ``_range``, the number of their stretch of the order within all groups.

    Written once, because two later steps must see the same ranges.
    """
    return materialize(frame.repartitionByRange(*[F.col(c) for c in by], *order)
                       .withColumn("_range", F.spark_partition_id()))


def _range_sums(ranged: DataFrame, sums: dict[str, Column], by: Sequence[str]) -> DataFrame:
    """Per group and range: ``<name>_before`` (earlier ranges), ``<name>_here`` and ``<name>_all`` of every sum."""
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"{n}_here") for n, c in sums.items()])
    return held.select("*", *[F.coalesce(F.sum(f"{n}_here").over(earlier), F.lit(0)).alias(f"{n}_before") for n in sums],
                       *[F.sum(f"{n}_here").over(group).alias(f"{n}_all") for n in sums])


def _with_range_sums(ranged: DataFrame, sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join on group and range; a null group is a group like any other."""
    keys = [*by, "_range"]
    renamed = sums.withColumnsRenamed({c: f"_key_{c}" for c in keys})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys])
    return ranged.join(renamed, same).drop(*[f"_key_{c}" for c in keys])


def earlier_sums(frame: DataFrame, sums: dict[str, Column], order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """``frame`` with the sums over all rows that come before each row in ``order`` (0 for the first).

    ``order`` must not tie within a group.
    """
    ranged = _dealt_by_range(frame, order, by)
    within = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    run = _with_range_sums(ranged, _range_sums(ranged, sums, by), by)
    return run.select(*frame.columns, *[(F.col(f"{n}_before") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(n)
                                        for n, c in sums.items()])


def exact_quantiles(counts: DataFrame, value: str, quantiles: Sequence[float], by: Sequence[str] = (),
                    rows: str = "rows") -> DataFrame:
    """``n`` and the quantiles (array ``quantiles``) of a table that counts rows per distinct value.

    A quantile interpolates linearly between the two values around its place.  Only the
    ranges that hold such a place are sorted; of every other range the count is enough.
    Null values do not count, and a group without any other value has no row.  Without
    ``by`` there is always one row.
    """
    ranged = _dealt_by_range(counts.where(F.col(value).isNotNull()).select(*by, value, rows), [F.col(value)], by)
    sums = _range_sums(ranged, {"n": F.col(rows)}, by)
    places = [F.lit(q) * (F.col("n_all") - 1) for q in quantiles]
    ends = [end for place in places for end in (F.floor(place), F.ceil(place))]
    holds = reduce(Column.__or__, [(end >= F.col("n_before")) & (end < F.col("n_before") + F.col("n_here")) for end in ends])
    run = F.sum(rows).over(Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    near = _with_range_sums(ranged, sums.where(holds), by).withColumn("_until", F.col("n_before") + run)

    def at(place: Column) -> Column:
        """The value that covers a place, of the group's rows in ascending order."""
        return F.max(F.when((place >= F.col("_until") - F.col(rows)) & (place < F.col("_until")), F.col(value))).cast("double")

    found = near.groupBy(*by).agg(F.max("n_all").alias("n_all"), *[at(end).alias(f"_at{i}") for i, end in enumerate(ends)])
    between = []
    for i, place in enumerate(places):
        low, high = F.col(f"_at{2 * i}"), F.col(f"_at{2 * i + 1}")
        between.append(F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high))
    return found.select(*by, F.col("n_all").alias("n"), F.array(*between).alias("quantiles"))
