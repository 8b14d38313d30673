"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Packing goes in rounds over all pieces and gaps at once.  A round range-sorts both by
size, largest first, and sweeps each range in its own task: a piece takes the smallest
free gap that holds it, as a closing bracket meets the last open one.  Pieces left
over in a range are matched by rank with the gaps left over in the ranges before it.
Then the gaps shrink, and the next round begins.

Large pieces go first and smaller ones join in later, to fill what is left.  Only
counts per size and per range reach the Spark driver; ties are split between ranges,
so a length that a third of the documents share is never gathered in one task.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.bpe import Vocabulary, encode_batches
from tallyspark.session import fresh_location

# Bytes of text encoded at a time.
TEXT_BYTES = 2 * 1024 * 1024
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, row long"
# Pieces below capacity / n wait until those above it are placed, for each n in turn.
SHARES = (2, 3, 4, 6, 8, 11, 16, 32, 64)
# A range holds at most so many rows; small tables are cut finer, down to the second figure.
RANGE_ROWS, LEAST_RANGE_ROWS = 1_000_000, 10_000


def token_pieces(documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and an end id as pieces of at most ``capacity``.

    A longer document is cut into full pieces; what is left over comes first.
    ``row`` numbers the pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches):
        row = TaskContext.get().partitionId() << 40
        for rows, ids, offsets in encode_batches(batches, shared.value, limit=TEXT_BYTES):
            # Python workers live on from task to task, so memory that Arrow keeps spare adds up.
            pa.default_memory_pool().release_unused()
            out = []
            for doc, a, b in zip(rows.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[a:b], end_id).astype("<u4")
                bounds = [0, *range(len(own) % capacity or min(capacity, len(own)), len(own) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    out.append((doc, piece, start, end - start, zlib.crc32(own[start:end]), row))
                    row += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "row"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def nested_pairs(gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Match every piece with the last free gap before it.

    ``gap`` tells gaps from pieces, sorted by falling size.  Returns the places of the
    matched gaps, of their pieces, of pieces without a gap and of gaps without a piece.
    """
    height = np.cumsum(np.where(gap, 1, -1))
    low = np.minimum.accumulate(np.minimum(height, 0))
    waiting = low < np.concatenate([[0], low[:-1]])
    level = height - low + ~gap
    rest = np.flatnonzero(~waiting)
    rest = rest[np.argsort(level[rest], kind="stable")]
    # On one level, gaps and the pieces that fill them take turns.
    filled = np.flatnonzero((level[rest[:-1]] == level[rest[1:]]) & gap[rest[:-1]])
    free = gap.copy()
    free[rest[filled]] = False
    return rest[filled], rest[filled + 1], np.flatnonzero(waiting), np.flatnonzero(free)


def sweep(batches):
    """Match the sorted gaps and pieces of one range.

    Returned rows with a sequence and a row are matches.  Free gaps (row -1) and waiting
    pieces (sequence -1) are numbered by ``nth`` in sorted order.
    """
    part, waited, free = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)

    def found(sequence, row, length, nth):
        columns = [np.broadcast_to(np.asarray(c, np.int64), len(nth)) for c in (sequence, row, length, part, nth)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["sequence", "row", "length", "part", "nth"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key, size = batch.column("key").to_numpy(), batch.column("size").to_numpy()
        gaps, pieces, waiting, left = nested_pairs(batch.column("room").to_numpy() > 0)
        earlier = min(len(waiting), len(free))
        taken, free = free[len(free) - earlier:][::-1], np.concatenate([free[:len(free) - earlier], key[left]])
        pieces, waiting = np.concatenate([pieces, waiting[:earlier]]), waiting[earlier:]
        yield found(np.concatenate([key[gaps], taken]), key[pieces], size[pieces], np.zeros(len(pieces)))
        yield found(-1, key[waiting], size[waiting], waited + np.arange(len(waiting)))
        waited += len(waiting)
    for at in range(0, len(free), 10_000):
        yield found(free[at:at + 10_000], -1, 0, at + np.arange(len(free[at:at + 10_000])))


def rank_stretches(counts: list[tuple[int, int, int]]) -> list[tuple[int, bool, int, int, int, int]]:
    """Pair numbers for waiting pieces and the free gaps of earlier ranges, the nearest first.

    ``counts`` has (range, free gaps, waiting pieces).  Returns (range, whether of gaps,
    first nth, end, step, base): each nth of the stretch has the pair number base + step * nth.
    """
    out, free, pairs = [], [], 0
    for part, gaps, pieces in sorted(counts):
        first = 0
        while first < pieces and free:
            other, top = free.pop()
            n = min(pieces - first, top)
            out += [(part, False, first, first + n, 1, pairs - first), (other, True, top - n, top, -1, pairs + top - 1)]
            first, pairs = first + n, pairs + n
            if top > n:
                free.append((other, top - n))
        if gaps:
            free.append((part, gaps))
    return out


@dataclass
class Tally:
    """How many pieces or gaps there are of each size."""
    sizes: dict[int, int]

    def above(self, size: int) -> tuple[int, int]:
        """Count and sum of those larger than ``size``."""
        more = [(s, n) for s, n in self.sizes.items() if s > size]
        return sum(n for _, n in more), sum(s * n for s, n in more)


def tally(frame: DataFrame, column: str) -> Tally:
    return Tally({r[0]: r[1] for r in frame.groupBy(column).agg(F.count("*")).collect()})


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """A sequence for every piece (columns row and length): row, length and sequence."""
    spark = pieces.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(path := fresh_location(spark, name))
        return spark.read.parquet(path)

    all_sizes = tally(pieces, "length").sizes
    placed = pieces.select("row", "length", F.lit(0).cast("long").alias("sequence")).limit(0)
    gaps = pieces.select(F.col("row").alias("sequence"), F.col("length").alias("gap")).limit(0)
    waiting, floor, opened, largest_gap = pieces.select("row", "length").limit(0), capacity + 1, 0, 0
    shares, sizes = [max(1, capacity // n) for n in SHARES] + [1], {}
    expected = -(-sum(s * n for s, n in all_sizes.items()) // capacity)
    while sizes or any(s < floor for s in all_sizes):
        # The next smaller pieces join in once no more than they could be waiting.
        largest = max([*sizes, *(s for s in all_sizes if s < floor)])
        lower = min(floor, next(s for s in shares if s <= largest))
        waiting = waiting.unionByName(pieces.where((F.col("length") >= lower) & (F.col("length") < floor)).select("row", "length"))
        for size in [s for s in all_sizes if lower <= s < floor]:
            sizes[size] = all_sizes[size]
        floor, smallest = lower, min(sizes)
        # Open sequences for what fits no gap: as few as could hold it.
        count, tokens = Tally(sizes).above(largest_gap)
        if count and largest > largest_gap:
            new = max(-(-tokens // capacity), -(-count // (capacity // min(s for s in sizes if s > largest_gap))), expected - opened)
            fresh = spark.range(opened, opened + new).select(F.col("id").alias("sequence"), F.lit(capacity).cast("long").alias("gap"))
            gaps, opened = gaps.unionByName(fresh), opened + new
        # A gap with room for several of the largest pieces takes as many at once.
        times = F.greatest(F.lit(1), F.floor(F.col("gap") / largest)).cast("int")
        slots = gaps.where(F.col("gap") >= smallest).select(
            F.col("sequence").alias("key"), F.when(times > 1, F.lit(largest)).otherwise(F.col("gap")).cast("long").alias("size"),
            F.col("gap").alias("room"), F.explode(F.sequence(F.lit(1), times)).alias("slot"))
        both = slots.unionByName(waiting.select(F.col("row").alias("key"), F.col("length").alias("size"),
                                                F.lit(0).cast("long").alias("room"), F.lit(0).alias("slot")))
        # Of equal sizes gaps come first, and of these the fullest sequence last, so that it is taken first.
        order = [F.desc("size"), F.desc("room"), F.asc("key"), F.asc("slot")]
        rows = sum(sizes.values()) + opened
        ranges = max(-(-rows // RANGE_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // LEAST_RANGE_ROWS)))
        swept = kept(both.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(
            sweep, "sequence long, row long, length long, part long, nth long"), "swept")
        matched = swept.where("sequence >= 0 and row >= 0").select("row", "length", "sequence")
        rest = swept.where("sequence < 0 or row < 0").withColumn("free", F.col("row") < 0)
        counts = rest.groupBy("part").agg(F.count_if("free").alias("gaps"), F.count_if(~F.col("free")).alias("pieces")).collect()
        if stretches := rank_stretches([tuple(r) for r in counts]):
            # As an Arrow table it needs no Python workers on the executors, unlike a list of rows.
            table = spark.createDataFrame(pa.table([pa.array(c) for c in zip(*stretches)],
                                                   ["in_part", "of_gaps", "first", "end", "step", "base"]))
            inside = ((F.col("part") == F.col("in_part")) & (F.col("free") == F.col("of_gaps"))
                      & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end")))
            # At most four rows a range, so always small.
            rest = rest.join(F.broadcast(table), inside, "left").withColumn("pair", F.col("base") + F.col("step") * F.col("nth"))
            across = rest.where("not free and pair is not null").select("pair", "row", "length").join(
                rest.where("free and pair is not null").select("pair", "sequence"), "pair")
            matched = matched.unionByName(kept(across.drop("pair"), "across"))
            rest = rest.where("pair is null")
        waiting = rest.where("not free").select("row", "length")
        placed = placed.unionByName(matched)
        used = matched.groupBy("sequence").agg(F.sum("length").alias("used"))
        gaps = kept(gaps.join(used, "sequence", "left").select(
            "sequence", (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap")).where("gap > 0"), "gaps")
        sizes = tally(waiting, "length").sizes
        largest_gap = gaps.agg(F.max("gap")).first()[0] or 0
    return placed


def pack_documents(documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    ``documents`` needs doc_id and text; null text counts as empty, which still has its
    end id.  Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Repeated rows are packed as often as they occur, an empty
    table gives no rows, and extra columns are ignored.
    """
    spark = documents.sparkSession
    token_pieces(documents, vocabulary, capacity, end_id).write.parquet(path := fresh_location(spark, "pieces"))
    pieces = spark.read.parquet(path)
    # A sequence holds at most ``capacity`` pieces.
    earlier = Window.partitionBy("sequence").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    places = best_fit(pieces, capacity).select(
        "row", F.col("sequence").alias("sequence_id"), F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return pieces.join(places, "row").drop("row")
