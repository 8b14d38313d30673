"""Hard negatives by a vertical scan of columnar blocks (branch and bound on dimensions).

Rows lie in blocks with one column per dimension, ordered by label.  An anchor reads the
columns in falling magnitude of its own components.  After each few columns, the least and
greatest values of the columns still unread bound what every row can yet gain, and rows
whose bounds leave the wanted range drop out, until the scores of those left are exact.
Two such scans run over all blocks: the first finds each anchor's positives, the second
the rows whose scores lie in the window below each positive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.vectors import finite_vectors, in_blocks, vector_size
from tallyspark.session import fresh_location

# Rows that one task holds at a time, and dimensions read between two looks at the bounds.
BLOCK_ROWS = 16384
STRIDE = 8


class _Block:
    """Rows of one block by dimension, ordered by label, as whole numbers."""

    def __init__(self, batch: pa.RecordBatch, column: str, size: int, steps: int):
        batch, matrix = finite_vectors(batch, column, size)
        labels = batch.column("label").to_numpy()
        order = np.argsort(labels, kind="stable")
        grid = np.floor(steps * matrix[order])
        self.labels, self.ids = labels[order], batch.column("vec_id").to_numpy()[order]
        self.reach, self.size, self.ranges = np.abs(grid).max(initial=0), size, {}
        self.columns = np.ascontiguousarray(grid.T, self.exact(self.reach))

    def exact(self, greatest: float) -> type:
        """The type that sums products without rounding: single precision up to 2^24, else double up to 2^53."""
        return np.float32 if greatest * self.reach * self.size < 2 ** 24 else np.float64

    def same(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]).tolist())

    def extremes(self, rows: slice) -> np.ndarray:
        """Least and greatest value of every column within a range of places."""
        key = rows.start, rows.stop
        if key not in self.ranges:
            self.ranges[key] = np.stack([self.columns[:, rows].min(axis=1), self.columns[:, rows].max(axis=1)], axis=1)
        return self.ranges[key]

    def scan(self, anchor: np.ndarray, own: int, rows: slice, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the rows in a range of places that ``keep`` never dropped, the best first.

        ``keep(least, greatest)`` looks at the bounds of every row's final score.  Rows named
        ``own`` are left out.
        """
        ids = self.ids[rows]
        if not len(ids):
            return ids, ids
        exact, columns = self.exact(np.abs(anchor).max()), self.columns[:, rows]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(anchor[:, None] * self.extremes(rows), axis=1)[order]
        rest = np.concatenate([np.cumsum(ends[::-1], axis=0)[::-1], np.zeros((1, 2))])
        live, score = None, np.where(ids == own, -np.inf, 0.0)
        for low in range(0, self.size, STRIDE):
            read = order[low:low + STRIDE]
            part = columns[read] if live is None else columns[np.ix_(read, live)]
            score += anchor[read].astype(exact) @ part.astype(exact, copy=False)
            least, greatest = rest[min(low + STRIDE, self.size)]
            stays = keep(score + least, score + greatest)
            if not stays.all():
                live = np.flatnonzero(stays) if live is None else live[stays]
                score = score[stays]
        ids = ids if live is None else ids[live]
        best = np.lexsort((ids, -score))
        best = best[score[best] > -np.inf]
        return ids[best], score[best].astype(np.int64)


def _first(frame: DataFrame, by: list[str], score: str, row_id: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(row_id)))
    return frame.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, column: str = "embedding", positives: int = 5, negatives: int = 5,
                   lowest: tuple[int, int] = (4, 5), steps: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels just below the positive.

    ``vectors`` needs vec_id, label and the vector column; ``anchors`` says which rows are
    anchors.  Components are put on a grid of 1/``steps``, and a score is the inner product
    of two grid vectors.  An anchor's positives are its best rows of the same label.  A
    negative scores at most as much as the positive and at least ``lowest`` (a fraction) of
    it.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows with a null vec_id or label, or whose vector is null, of another length than most
    or holds a null or non-finite number take no part.  Rows with the anchor's own vec_id
    are never its positives or negatives; other repeated rows count as often as they occur,
    and repeated anchors are answered once.
    """
    part, whole = lowest
    size, n = vector_size(vectors, column)
    schema = ("anchor_id long, _anchor long, positive_rank long, positive_id long, positive_score long, negative_id long, "
              "negative_score long")
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(column) == size))
              .select("vec_id", F.col("label").cast("long").alias("label"), column, anchors.alias("_is_anchor")))
    blocks = max(1, -(-n // block_rows))
    rows = usable.drop("_is_anchor").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = (usable.where("_is_anchor").drop("_is_anchor").withColumn("_anchor", F.xxhash64("vec_id", "label", column))
             .dropDuplicates(["vec_id", "_anchor"]))

    def prepare(batch):
        return _Block(batch, column, size, steps)

    def find_positives(block, batch):
        batch, matrix = finite_vectors(batch, column, size)
        out = []
        for anchor, own, key, label in zip(np.floor(steps * matrix), *(batch.column(c).to_pylist() for c in ("vec_id", "_anchor", "label"))):

            def keep(least, greatest):
                """Rows that can still be among the best."""
                return greatest >= np.partition(least, -positives)[-positives] if len(least) > positives else np.ones(len(least), bool)

            ids, scores = block.scan(anchor, own, block.same(label), keep)
            out += [(own, key, 0, i, score, None, None) for i, score in zip(ids[:positives].tolist(), scores[:positives].tolist())]
        yield _table(out, schema)

    def find_negatives(block, batch):
        batch, matrix = finite_vectors(batch, column, size)
        fields = (batch.column(c).to_pylist() for c in ("vec_id", "_anchor", "label", "_positives"))
        out = []
        for anchor, own, key, label, found in zip(np.floor(steps * matrix), *fields):
            wanted = [(p["place"], p["id"], p["score"]) for p in found if p["score"] >= 0]
            if not wanted:
                continue
            low, high = min(p[2] for p in wanted) * part / whole, max(p[2] for p in wanted)
            same = block.same(label)
            for others in (slice(0, same.start), slice(same.stop, len(block.ids))):
                ids, scores = block.scan(anchor, own, others, lambda least, greatest: (greatest >= low) & (least <= high))
                for place, positive, score in wanted:
                    at = int(np.searchsorted(-scores, -score))
                    near = zip(ids[at:at + negatives].tolist(), scores[at:at + negatives].tolist())
                    out += [(own, key, place, positive, score, i, s) for i, s in near if whole * s >= part * score]
        yield _table(out, schema)

    spark, who = vectors.sparkSession, ["anchor_id", "_anchor"]
    found = in_blocks(rows, asked.select("*", every), prepare, find_positives, schema)
    best = _first(found, who, "positive_score", "positive_id", positives)
    listed = best.groupBy(*who).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"),
                                                            F.col("rank").alias("place"))).alias("_positives"))
    listed.write.parquet(path := fresh_location(spark, "positives"))
    again = asked.join(spark.read.parquet(path).withColumnRenamed("anchor_id", "vec_id"), ["vec_id", "_anchor"])
    near = in_blocks(rows, again.select("*", every), prepare, find_negatives, schema)
    return _first(near, [*who, "positive_rank"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
