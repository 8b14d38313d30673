"""Approximate nearest neighbours by an adaptive scan of rotated dimensions.

Rows are dealt to lists by their nearest centre.  A question visits the lists with the
nearest centres.  There, unit vectors lie rotated at random in one column per dimension,
so that the first columns already tell much about a distance: after each few columns a
hypothesis test abandons the rows whose partial distance makes it unlikely that they are
among the nearest.  What is left is measured exactly, on the original vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.vectors import finite_vectors, in_blocks, vector_size

SAMPLE_ROWS = 16384
BLOCK_ROWS = 16384
STRIDE = 16
# Width of the test, in deviations of a partial distance: the greater, the fewer neighbours are missed.
WIDTH = 2.1
# Distances in single precision agree within this.
CLOSE = 1e-5


class Lists(NamedTuple):
    """Centres of the lists, rows that each is thought to hold, blocks it is split into, and how many lists a question visits."""

    centres: np.ndarray
    held: np.ndarray
    parts: np.ndarray
    probes: int

    def visited(self, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Question numbers and their lists: the nearest ones, and more where these hold fewer than ``least`` rows."""
        order = np.argsort(-(rows @ self.centres.T), axis=1)
        needed = (np.cumsum(self.held[order], axis=1) < least).sum(axis=1) + 1
        asks, place = np.nonzero(np.arange(len(self.centres)) < np.maximum(needed, self.probes)[:, None])
        return asks, order[asks, place]


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows divided by their length; the greatest component comes to 1 first, so no length over- or underflows."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def directions(batch: pa.RecordBatch, column: str, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows with a finite vector that is not zero, and their unit vectors."""
    batch, matrix = finite_vectors(batch, column, size)
    some = matrix.any(axis=1)
    return batch.filter(pa.array(some)), unit(matrix[some])


def fit_lists(vectors: DataFrame, column: str, size: int, n: int, k: int, recall: float = 0.98,
              sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS, rounds: int = 8) -> Lists:
    """Centres from a sample of about ``sample_rows`` rows, drawn by a hash of their vec_id.

    The number of lists to visit is what finds ``recall`` of the sample's own nearest neighbours.
    """
    share = min(1.0, sample_rows / max(n, 1))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30))).select("vec_id", column)
    parts = [directions(b, column, size)[1] for b in drawn.toArrow().to_batches()]
    sample = np.concatenate([*parts, np.zeros((0, size))])
    count = max(1, int(np.sqrt(len(sample))))
    random = np.random.default_rng(0)
    centres = sample[random.permutation(len(sample))[:count]] if len(sample) else np.ones((1, size))
    for _ in range(rounds if len(sample) else 0):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        filled = sums.any(axis=1)
        centres[filled] = unit(sums[filled])
    near = sample @ centres.T
    own = near.argmax(axis=1) if len(sample) else np.zeros(0, np.int64)
    held = np.bincount(own, minlength=len(centres)) / max(len(sample), 1) * n
    asked = random.permutation(len(sample))[:512]
    likeness = sample[asked] @ sample.T
    likeness[np.arange(len(asked)), asked] = -2
    best = np.argsort(-likeness, axis=1)[:, :k]
    place = np.argsort(np.argsort(-near[asked], axis=1), axis=1)
    visits = np.take_along_axis(place, own[best], axis=1) if len(sample) > k else np.zeros(1)
    return Lists(centres, held, np.maximum(1, np.ceil(held / block_rows)).astype(np.int64), int(np.quantile(visits, recall, method="higher")) + 1)


class _Columns:
    """The rows of one block: original unit vectors, and rotated ones with a column per dimension."""

    def __init__(self, batch: pa.RecordBatch, column: str, size: int, rotation: np.ndarray):
        batch, self.rows = directions(batch, column, size)
        self.ids = batch.column("vec_id").to_numpy()
        self.columns = np.ascontiguousarray((self.rows @ rotation).T, np.float32)
        # Squared lengths up to each stride, so that a partial distance needs one product.
        squares = np.add.reduceat(self.columns ** 2, np.arange(0, size, STRIDE), axis=0)
        self.lengths = np.cumsum(squares, axis=0)

    def nearest(self, question: np.ndarray, rotated: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest rows that the tests leave, nearest first."""
        size, live = len(rotated), np.flatnonzero(self.ids != own)
        if len(live) > k:
            # The first rows, measured whole, give the distance to beat.
            first = 2 - 2 * rotated @ self.columns[:, live[:8 * k]]
            limit = np.partition(first, k - 1)[k - 1] + CLOSE if len(first) > k else np.inf
            product = np.zeros(len(live), np.float32)
            for turn, low in enumerate(range(0, size, STRIDE)):
                high = min(low + STRIDE, size)
                product += rotated[low:high] @ self.columns[low:high, live]
                partial = self.lengths[turn, live] + rotated[:high] @ rotated[:high] - 2 * product
                allowed = limit + CLOSE if high == size else limit * high / size * (1 + WIDTH / np.sqrt(high)) ** 2
                if high == size and len(live) > k:
                    allowed = min(allowed, np.partition(partial, k - 1)[k - 1] + 2 * CLOSE)
                stays = partial <= allowed
                live, product = live[stays], product[stays]
        cosines = (self.rows[live] * question).sum(axis=1)
        order = np.lexsort((self.ids[live], -cosines))[:k]
        return self.ids[live[order]], cosines[order]


def nearest_neighbours(vectors: DataFrame, questions: Column, column: str = "embedding", k: int = 5,
                       recall: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of greatest cosine that are found for every row that ``questions`` selects.

    ``recall`` is the share of neighbours that the visited lists are to hold.  Returns
    query_id, rank, vec_id and score (the cosine of the original vectors); ties go to the
    smaller vec_id.  Small tables are searched whole, so all candidates come back where
    there are fewer than k.

    Rows without a vec_id, and vectors that are null, zero, of another length than most or
    hold a null or non-finite number, take no part.  Rows with the question's own vec_id are
    never its neighbours.  Other repeated rows count as often as they occur; a repeated
    question is answered once.
    """
    spark, schema = vectors.sparkSession, "query_id long, _query long, vec_id long, score double"
    size, n = vector_size(vectors, column)
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size(column) == size)).select("vec_id", column, questions.alias("_is_question"))
    lists = spark.sparkContext.broadcast(fit_lists(usable, column, size, n, k, recall, block_rows=block_rows))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0] if size else np.zeros((0, 0))
    first_block = np.append(0, np.cumsum(lists.value.parts))

    def deal(batches):
        """Every row to a block of its list."""
        for batch in batches:
            batch, rows = directions(batch, column, size)
            own = (rows @ lists.value.centres.T).argmax(axis=1)
            spread = batch.column("spread").to_numpy() % lists.value.parts[own]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column(column), pa.array(first_block[own] + spread)],
                                             ["vec_id", column, "block"])

    def visit(batches):
        """Every question to all blocks of the lists it visits."""
        for batch in batches:
            batch, rows = directions(batch, column, size)
            asks, near = lists.value.visited(rows, 20 * k)
            counts = lists.value.parts[near]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            batch = batch.take(pa.array(np.repeat(asks, counts)))
            yield batch.append_column("block", pa.array(np.repeat(first_block[near], counts) + within))

    def answer(block, batch):
        batch, asked = directions(batch, column, size)
        rotated = (asked @ rotation).astype(np.float32)
        out = [(own, key, *block.nearest(q, r, own, k)) for own, key, q, r in
               zip(batch.column("vec_id").to_pylist(), batch.column("_query").to_pylist(), asked, rotated)]
        each = [len(ids) for _, _, ids, _ in out]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([o[0] for o in out], np.int64), each)), pa.array(np.repeat(np.array([o[1] for o in out], np.int64), each)),
             pa.array(np.concatenate([np.zeros(0, np.int64), *[o[2] for o in out]])), pa.array(np.concatenate([np.zeros(0), *[o[3] for o in out]]))],
            ["query_id", "_query", "vec_id", "score"])

    kind = vectors.schema[column].dataType.simpleString()
    rows = usable.select("vec_id", column, F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)).alias("spread")).mapInArrow(
        deal, f"vec_id long, {column} {kind}, block long")
    asked = (usable.where("_is_question").select("vec_id", column, F.xxhash64("vec_id", column).alias("_query"))
             .dropDuplicates(["vec_id", "_query"]).mapInArrow(visit, f"vec_id long, {column} {kind}, _query long, block long"))
    found = in_blocks(rows, asked, lambda batch: _Columns(batch, column, size, rotation), answer, schema)
    place = F.row_number().over(Window.partitionBy("query_id", "_query").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
