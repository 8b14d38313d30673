"""Near duplicates by 64-bit SimHash: pigeonhole blocks, Hamming checks, components.

Fingerprints are cut into six blocks.  Two that differ in at most three bits agree on
three whole blocks at least, so they meet under one of twenty block triples.  Equal
fingerprints are folded first, so a group of copies enters the join as one row, and
each bucket passes on a spanning set of links, never all its pairs.  A large bucket is
first split over tasks by further bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.arrays import SMALL_CHUNK_BYTES, offsets_of, text_chunks, word_bounds
from tallyspark.session import fresh_location

PRIMES = [np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                 9650029242287828579, 2870177450012600261)]
BLOCKS = (0x7FF, 0x7FF << 11, 0x7FF << 22, 0x7FF << 33, 0x3FF << 44, 0x3FF << 54)
# A bucket with more codes is split before its codes are compared.
BUCKET_CODES = 2000


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxh64_rows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many byte ranges; those of 32 bytes and more go through the xxhash library."""
    p1, p2, p3, p4, p5 = PRIMES
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = np.full(len(starts), np.uint64(seed) + p5) + lengths.astype(np.uint64)
    at = starts.copy()
    for step in range(3):
        more = np.flatnonzero((lengths >= 8 * (step + 1)) & (lengths < 32))
        lane = _turn(eights[at[more]] * p2, 31) * p1
        out[more] = _turn(out[more] ^ lane, 27) * p1 + p4
        at[more] += 8
    more = np.flatnonzero((ends - at >= 4) & (lengths < 32))
    out[more] = _turn(out[more] ^ (eights[at[more]] & np.uint64(0xFFFFFFFF)) * p1, 23) * p2 + p3
    at[more] += 4
    for _ in range(3):
        more = np.flatnonzero((ends > at) & (lengths < 32))
        out[more] = _turn(out[more] ^ padded[at[more]].astype(np.uint64) * p5, 11) * p1
        at[more] += 1
    out = (out ^ out >> np.uint64(33)) * p2
    out = (out ^ out >> np.uint64(29)) * p3
    out ^= out >> np.uint64(32)
    long = np.flatnonzero(lengths >= 32)
    view = memoryview(np.ascontiguousarray(data))
    out[long] = [xxhash.xxh64_intdigest(view[a:b], seed) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    return out


def fingerprint_chunk(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The SimHash of each text of a chunk; zero for a text without words."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)
    starts, ends, words = word_bounds(data, offsets)
    lengths = ends - starts + 1                       # words joined by single spaces
    bounds = offsets_of(lengths)
    joined = np.full(bounds[-1], 32, np.uint8)
    place = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
    last = np.zeros(bounds[-1], bool)
    last[bounds[1:] - 1] = True
    joined[~last] = data[place[~last]]
    own = np.diff(words)
    count = np.where(own > 0, np.maximum(own - shingle + 1, 1), 0)
    rows = offsets_of(count)
    first = np.repeat(words[:-1] - rows[:-1], count) + np.arange(rows[-1])
    final = np.minimum(first + shingle, np.repeat(words[1:], count)) - 1
    hashes = xxh64_rows(joined, bounds[first], bounds[final + 1] - 1, 42)
    # Eight bit counters share a word; a run of at most 255 hashes cannot overflow them.
    runs = -(-count // 255)
    run_rows = offsets_of(runs)
    run_starts = np.repeat(rows[:-1] - 255 * run_rows[:-1], runs) + 255 * np.arange(run_rows[-1])
    fingerprints = np.zeros(len(own), np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        for bit in range(8):
            packed = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), run_starts)
            each = np.add.reduceat(packed.view(np.uint8).reshape(-1, 8).astype(np.int64), run_rows[some])
            over = 2 * each > count[some][:, None]
            for byte in range(8):
                fingerprints[some] |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return fingerprints


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the fingerprint of its text as a signed long."""

    def compute(batches):
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
                found = fingerprint_chunk(data, offsets, shingle)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))],
                                                 ["doc_id", "code"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, code long")


def spanning_links(groups: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close codes of each group, at most one a code, that keep its components."""
    root = np.arange(len(codes))
    live, apart = root[:-1], 1
    while len(live := live[live + apart < len(codes)]) and len(live := live[groups[live + apart] == groups[live]]):
        near = live[np.bitwise_count(codes[live] ^ codes[live + apart]) <= distance]
        a, b = root[near], root[near + apart]
        while (open_ := a != b).any():
            np.minimum.at(root, np.maximum(a, b)[open_], np.minimum(a, b)[open_])
            while not np.array_equal(up := root[root], root):
                root = up
            a, b = root[near], root[near + apart]
        apart += 1
    own = np.flatnonzero(root != np.arange(len(codes)))
    return codes[own], codes[root[own]]


def bucket_links(buckets: DataFrame, distance: int, largest: float) -> DataFrame:
    """Links (a, b) within each bucket (columns key and code); a bucket of more codes than ``largest`` is handed back.

    Its codes return as rows with their key and no b.
    """

    def result(a, b=None, key=None):
        empty = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), empty if b is None else pa.array(b.view(np.int64)),
                                           empty if key is None else pa.array(key)], ["a", "b", "key"])

    def link(batches):
        keys, codes, large = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            codes = np.concatenate([codes, batch.column("code").to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            # The last bucket may go on in the next batch, unless it is known to be large.
            whole = int(np.searchsorted(keys, keys[-1]))
            if len(keys) - whole > largest or keys[-1] == large:
                whole = len(keys)
            yield from split(keys[:whole], codes[:whole], large)
            large = keys[-1] if whole == len(keys) else None
            keys, codes = keys[whole:], codes[whole:]
        yield from split(keys, codes, large)

    def split(keys, codes, large):
        if len(keys):
            _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
            back = (sizes[group] > largest) | (keys == large if large is not None else False)
            yield result(codes[back], key=keys[back])
            if not back.all():
                yield result(*spanning_links(keys[~back], codes[~back], distance))

    return buckets.repartition("key").sortWithinPartitions("key", "code").mapInArrow(link, "a long, b long, key long")


def close_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct codes within ``distance`` (3 at most) bits.

    Codes of a large bucket are dealt out again: of four sets of every fourth bit, two
    close codes agree on one set at least.
    """
    spark = codes.sparkSession

    def agreeing(masks: list[int], *within: Column) -> Column:
        signed = [m - (1 << 64) if m >> 63 else m for m in masks]
        return F.explode(F.array(*(F.xxhash64(F.lit(i), *within, F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(signed))))

    buckets = codes.select(agreeing([sum(t) for t in combinations(BLOCKS, 3)]).alias("key"), "code")
    bucket_links(buckets, distance, BUCKET_CODES).write.parquet(path := fresh_location(spark, "bucket-links"))
    found = spark.read.parquet(path)
    large = found.where("b is null").select("key", F.col("a").alias("code"))
    finer = large.select(agreeing([0x1111111111111111 << i for i in range(4)], F.col("key")).alias("key"), "code")
    return found.where("b is not null").select("a", "b").union(
        bucket_links(finer, distance, float("inf")).select("a", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component, by alternating star steps.

    Each step is written to the shared folder, so lineage stays short and lost
    executors cost one step at most.
    """
    spark = links.sparkSession

    def kept(frame: DataFrame) -> DataFrame:
        frame.write.parquet(path := fresh_location(spark, "links"))
        return spark.read.parquet(path)

    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = kept(small.union(least.select("a", "m")).where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("code"), F.col("b").alias("root"))
        state = now


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    ``documents`` needs doc_id and text.  Returns doc_id, fingerprint (16 hex digits)
    and component_id, the smallest doc_id reachable over links.  Null and empty texts
    have fingerprint zero, which links like any other.  Repeated rows repeat.
    """
    spark = documents.sparkSession
    fingerprints(documents, shingle).write.parquet(path := fresh_location(spark, "fingerprints"))
    found = spark.read.parquet(path)
    distinct = found.groupBy("code").agg(F.min("doc_id").alias("first"))
    roots = components(close_links(distinct.select("code"), distance))
    classes = distinct.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "root").select("code", "component_id")
    return found.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
