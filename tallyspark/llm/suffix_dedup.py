"""Removal of repeated passages: every byte under a string of ``length`` bytes seen earlier.

Earlier means in a document with a smaller doc_id, or further left in the same one.
Rows that share a doc_id are told apart by a number and come in its order.

Each string of that length is owned by an anchor, the smallest hash among its 40-byte
parts, so equal strings have equal anchors, and the starts of a text fall into short
stretches of one anchor.  Stretches whose anchor occurs twice go through two steps:

* Equal stretches meet by a digest.  The first one stays, and the others are repeats as a
  whole.  Most repeats are found here, and only digests travel.
* Where the first ones of an anchor differ, as at the edges of a passage, their bytes meet.
  A suffix array orders all their suffixes up to ``length`` bytes, ties by position.  The
  previous and next smaller positions in that order hold a suffix's longest previous
  factor; it reaches ``length`` exactly if the neighbour before is a tie.

An anchor with very many different stretches is never gathered: there each string of
``length`` bytes meets its equals by its own digest.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.arrays import SMALL_CHUNK_BYTES, binary_rows, offsets_of, row_numbers, text_chunks
from tallyspark.session import fresh_location

PART = 40
BASE = 0x9E3779B97F4A7C15
# Keys that matter are marked in a bitmap of 8 to 16 bits a key, of 64 MB at most.  A false
# mark costs a comparison and never changes the result.
MOST_MARK_BITS = 29
# Different stretches of one anchor that one task compares.
GROUP_STRETCHES = 20_000
# Texts that are copied and cut at a time.
CUT_ROWS = 1000
# A text that repeats itself at once, every so many bytes, is matched without anchors.
PERIODS = (1, 2, 3, 4)


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at each position where one fits."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64)
    powers = np.full(n, np.uint64(BASE))
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])
    back = np.full(n - length + 1, np.uint64(pow(BASE, -1, 1 << 64)))
    back[0] = 1
    out = (total[length:] - total[:-length]) * np.cumprod(back, dtype=np.uint64)
    out = (out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def own_repeats(data: np.ndarray, texts: np.ndarray, length: int) -> np.ndarray:
    """Starts of strings that also start a few bytes earlier in the same text, as in a run of spaces."""
    found = np.zeros(max(len(data) - length + 1, 0), bool)
    for period in PERIODS:
        # Every 16th byte tells most texts apart from a run of this period.
        alike = data[period::16] == data[:-period:16]
        if len(alike) < 5 or not (alike[:-4] & alike[1:-3] & alike[2:-2] & alike[3:-1] & alike[4:]).any():
            continue
        breaks = np.flatnonzero((data[period:] != data[:-period]) | (texts[period:] != texts[:-period]))
        bounds = np.concatenate([[-1], breaks, [len(data) - period]])
        for i in np.flatnonzero(np.diff(bounds) > length):
            found[bounds[i] + 1 + period:bounds[i + 1] + period - length + 1] = True
    return found


def spans_of(flags: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of set flags within one text."""
    if not len(flags):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.flatnonzero(texts[1:len(flags)] != texts[:len(flags) - 1]) + 1
    before, after = np.concatenate([[False], flags[:-1]]), np.concatenate([flags[1:], [False]])
    before[edge], after[edge - 1] = False, False
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after)


def anchored_runs(data: np.ndarray, texts: np.ndarray, length: int, skip: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: first start, number of starts, anchor name; none in ``skip``."""
    parts, width = names(data, PART), length - PART + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    ranked = (parts & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(parts), dtype=np.uint64)
    padded = np.concatenate([ranked, np.full(-len(ranked) % width, np.uint64(2 ** 64 - 1))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    owner = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = (texts[:starts] == texts[length - 1:]) & ~skip
    new = valid.copy()
    new[1:] &= (owner[1:] != owner[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    counts = np.add.reduceat(valid, first, dtype=np.int64) if len(first) else none
    return first, counts, parts[owner[first]].view(np.int64)


def chunk_runs(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Per chunk of a batch: rows, bytes, offsets, text of every byte, its anchored runs and its own repeats."""
    for rows, data, offsets in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
        texts = row_numbers(offsets)
        skip = own_repeats(data, texts, length)
        yield rows, data, offsets, texts, anchored_runs(data, texts, length, skip), skip


def slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Places of 64-bit keys in a bitmap of 2^bits bits."""
    mixed = keys.view(np.uint64) * np.uint64(BASE)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def marks_of(rows: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """A bitmap of the keys that ``keys`` makes of the rows, one of each, sized by their number.

    Keys are made where they are marked: two Python steps in one task would need two
    workers for each core, and these live on.
    """
    bits = int(np.clip(int(rows.count()).bit_length() + 3, 10, MOST_MARK_BITS))

    def words(batches):
        for batch in batches:
            place = slots(keys(batch), bits)
            yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array(np.int64(1) << (place & 63))], ["at", "bit"])

    found = rows.mapInArrow(words, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(1 << (bits - 6), np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = slots(keys, len(marks).bit_length() + 5)
    return (marks[place >> 6] >> (place & 63) & 1).astype(bool)


def place_keys(docs: np.ndarray, copies: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit key for each place in the corpus."""
    with np.errstate(over="ignore"):
        return (docs * np.int64(6364136223846793005) + copies) * np.int64(3935559000370003845) + starts


def repeated_anchors(documents: DataFrame, length: int) -> DataFrame:
    """The anchors (column ``key``) that occur at least twice in the corpus."""

    def anchors(batches):
        for batch in batches:
            for *_, (_, _, own), _ in chunk_runs(batch, length):
                found, n = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.minimum(n, 2).astype(np.int32))], ["key", "n"])

    return (documents.mapInArrow(anchors, "key long, n int").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"))


def numbered(documents: DataFrame) -> DataFrame:
    """The documents with ``_copy``, which tells rows of one doc_id apart; 0 where the doc_id is the only one.

    Only rows that share their doc_id are written, so that every later read sees the same numbers.
    """
    spark = documents.sparkSession
    (documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
     .write.parquet(path := fresh_location(spark, "shared-ids")))
    shared = spark.read.parquet(path)
    single = documents.withColumn("_copy", F.lit(0).cast("long"))
    if shared.isEmpty():
        return single
    (documents.join(shared, "doc_id", "left_semi").withColumn("_copy", F.monotonically_increasing_id())
     .write.parquet(path := fresh_location(spark, "shared-id-rows")))
    return single.join(shared, "doc_id", "left_anti").unionByName(spark.read.parquet(path))


FOUND = "doc_id long, _copy long, start long, end long, anchor long"


def later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches in order of key, digest and position: repeats, and first ones whose key has others.

    The first ones come with their key as ``anchor`` and are left to be compared; in repeats
    it is null.  Only the last first one is held from batch to batch, whatever a key's size.
    """
    names_ = ["key", "digest", "doc_id", "_copy", "start", "end", "known"]
    held = None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in names_]
        told = np.zeros(len(rows[0]) + (held is not None), bool)
        if held is not None:
            rows, told[0] = [np.concatenate([a, b]) for a, b in zip(held[0], rows)], held[1]
        key, digest, docs, copies, start, end, known = rows
        if not len(key):
            continue
        same_key = np.concatenate([[False], key[1:] == key[:-1]])
        first = ~(same_key & np.concatenate([[False], digest[1:] == digest[:-1]])) & ~known
        at = np.flatnonzero(first)
        alike = key[at][1:] == key[at][:-1]
        several = np.concatenate([[False], alike]) | np.concatenate([alike, [False]]) if len(at) else np.zeros(0, bool)
        repeats = np.flatnonzero(~first)
        fresh = at[several & ~told[at]]
        out = np.concatenate([repeats, fresh])
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[out]) for c in (docs, copies, start, end)), pa.array(key[out], mask=np.arange(len(out)) < len(repeats))],
            ["doc_id", "_copy", "start", "end", "anchor"])
        if len(at):
            held = [c[at[-1]:at[-1] + 1] for c in rows], bool(told[at[-1]] or several[-1])


def suffix_repeats(content: pa.Array, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first and last offsets of the runs of suffixes whose longest previous factor reaches ``length``.

    ``content`` holds stretches in text order, each with ``counts`` suffixes to judge.
    """
    bounds = np.frombuffer(content.buffers()[1], np.int64)[content.offset:content.offset + len(content) + 1]
    data = np.frombuffer(content.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    # Ranks of the first 8, 16, 32 ... bytes at every place, each from two ranks of half the depth.
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    depth, ranks = 8, np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)].copy().view(">u8")
    ranks = np.unique(ranks.ravel().astype(np.uint64), return_inverse=True)[1]
    while depth < length:
        step = min(depth, length - depth)
        later = np.concatenate([ranks[step:], np.zeros(step, np.int64)])
        ranks = np.unique(ranks << 32 | later, return_inverse=True)[1]
        depth += step
    places = offsets_of(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(places[-1]) - places[row]
    own = ranks[bounds[row] - bounds[0] + offset]
    suffixes = np.argsort(own, kind="stable")
    reaches = np.zeros(len(own), bool)
    reaches[suffixes[1:]] = own[suffixes[1:]] == own[suffixes[:-1]]
    first, last = spans_of(reaches, row)
    return row[first], offset[first], offset[last]


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, _copy, start and end of stretches (in UTF-8 bytes) that occur earlier; they may overlap.

    ``documents`` needs doc_id and _copy, which together tell rows apart, and text.  Rows
    without a doc_id have no place in the order and are left out.
    """
    documents = documents.select("doc_id", "_copy", "text").where("doc_id is not null and text is not null")
    spark = documents.sparkSession
    repeated_anchors(documents, length).write.parquet(path := fresh_location(spark, "anchors"))
    shared = spark.sparkContext.broadcast(marks_of(spark.read.parquet(path), lambda batch: batch.column("key").to_numpy()))

    def digests(batches):
        """The marked stretches by digest; of equal ones in a chunk only the first, the others are known repeats."""
        for batch in batches:
            for rows, data, offsets, texts, (first, counts, anchors), skip in chunk_runs(batch, length):
                again = marked(shared.value, anchors)
                first, counts, anchors = first[again], counts[again], anchors[again]
                ends, view = first + counts + length - 1, memoryview(data)
                digest = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), ends.tolist())], np.uint64).view(np.int64)
                docs, copies = (rows.column(c).to_numpy() for c in ("doc_id", "_copy"))
                text = texts[first]
                order = np.lexsort((first, copies[text], docs[text], digest, anchors))
                twice = order[1:][(digest[order[1:]] == digest[order[:-1]]) & (anchors[order[1:]] == anchors[order[:-1]])]
                inside = np.zeros(len(skip) + 1, np.int64)
                np.add.at(inside, first[twice], 1)
                np.add.at(inside, first[twice] + counts[twice], -1)
                low, high = spans_of(skip | (np.cumsum(inside[:-1]) > 0), texts)
                one = np.ones(len(first), bool)
                one[twice] = False
                low, high, flag = (np.concatenate(x) for x in ((first[one], low), (ends[one], high + length),
                                                               (np.zeros(one.sum(), bool), np.ones(len(low), bool))))
                text = texts[low]
                spread = place_keys(docs[text], copies[text], low)
                key, mark = spread.copy(), spread
                key[:one.sum()], mark[:one.sum()] = anchors[one], digest[one]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (key, mark, docs[text], copies[text], low - offsets[text], high - offsets[text], flag)],
                    ["key", "digest", "doc_id", "_copy", "start", "end", "known"])

    def met(rows: DataFrame) -> DataFrame:
        (rows.repartition("key").sortWithinPartitions("key", "digest", "doc_id", "_copy", "start").mapInArrow(later_copies, FOUND)
         .write.parquet(path := fresh_location(spark, "stretches")))
        return spark.read.parquet(path)

    keyed = "key long, digest long, doc_id long, _copy long, start long, end long, known boolean"
    found = met(documents.mapInArrow(digests, keyed))
    spans = [found.where("anchor is null")]
    differing = found.where("anchor is not null")

    compared = spark.sparkContext.broadcast(marks_of(
        differing.select("doc_id", "_copy", "start"),
        lambda batch: place_keys(*(batch.column(c).to_numpy() for c in ("doc_id", "_copy", "start")))))
    # At most one anchor for every GROUP_STRETCHES stretches.
    frequent = np.sort(differing.groupBy("anchor").count().where(F.col("count") > GROUP_STRETCHES).select("anchor")
                       .toArrow()["anchor"].to_numpy())

    def first_ones(batch, of_frequent):
        """The stretches to compare, of frequent anchors or of the others, with their bytes."""
        for rows, data, offsets, texts, (first, counts, anchors), _ in chunk_runs(batch, length):
            docs, copies = (rows.column(c).to_numpy()[texts[first]] for c in ("doc_id", "_copy"))
            within = first - offsets[texts[first]]
            wanted = marked(shared.value, anchors) & marked(compared.value, place_keys(docs, copies, within))
            wanted &= np.isin(anchors, frequent) == of_frequent
            yield data, *(c[wanted] for c in (first, counts, anchors, docs, copies, within))

    def stretches(batches):
        for batch in batches:
            for data, first, counts, anchors, docs, copies, within in first_ones(batch, False):
                sizes = counts + length - 1
                bounds = offsets_of(sizes)
                content = binary_rows(data[np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds)
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (anchors, docs, copies, within, counts)), content.cast(pa.binary())],
                                                 ["anchor", "doc_id", "_copy", "start", "n", "bytes"])

    def strings(batches):
        for batch in batches:
            for data, first, counts, _, docs, copies, within in first_ones(batch, True):
                row = np.repeat(np.arange(len(first)), counts)
                step, view = np.arange(len(row)) - np.repeat(offsets_of(counts)[:-1], counts), memoryview(data)
                both = b"".join([xxhash.xxh3_128_digest(view[a:a + length]) for a in (first[row] + step).tolist()])
                halves, start = np.frombuffer(both, np.int64).reshape(-1, 2), within[row] + step
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (halves[:, 0], halves[:, 1], docs[row], copies[row], start, start + length, np.zeros(len(row), bool))],
                    ["key", "digest", "doc_id", "_copy", "start", "end", "known"])

    def compare(batches):
        """Whole anchors at a time."""
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None or not held.num_rows:
                continue
            anchors = held.column("anchor").to_numpy()
            whole = len(anchors) if batch is None else int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                ready, held = held.slice(0, whole).combine_chunks(), held.slice(whole)
                docs, copies, start, counts = (ready.column(c).to_numpy() for c in ("doc_id", "_copy", "start", "n"))
                content = pa.concat_arrays([c.cast(pa.large_binary()) for c in ready.column("bytes").chunks])
                row, low, high = suffix_repeats(content, counts, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (docs[row], copies[row], start[row] + low, start[row] + high + length)],
                    ["doc_id", "_copy", "start", "end"])

    together = (documents.mapInArrow(stretches, "anchor long, doc_id long, _copy long, start long, n long, bytes binary")
                .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "_copy", "start"))
    spans.append(together.mapInArrow(compare, "doc_id long, _copy long, start long, end long"))
    if len(frequent):
        spans.append(met(documents.mapInArrow(strings, keyed)).where("anchor is null"))
    return reduce(DataFrame.unionByName, [found.select("doc_id", "_copy", "start", "end") for found in spans])


def cut_spans(documents: DataFrame, length: int, result: Callable, schema: str) -> DataFrame:
    """Apply ``result(row columns, removed bytes, spans, kept bytes)`` to every document."""
    documents = numbered(documents)
    listed = written_spans(documents, length).groupBy("doc_id", "_copy").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))

    def cut(batches):
        for batch in (whole.slice(low, CUT_ROWS) for whole in batches for low in range(0, len(whole), CUT_ROWS)):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                data = (text or "").encode()
                kept, at, removed, runs, last = [], 0, 0, 0, -1
                for span in found or ():
                    start, end = span["start"], span["end"]
                    runs += start > last
                    if end > at:
                        kept.append(data[at:max(at, start)])
                        removed += end - max(at, start)
                        at = end
                    last = max(last, end)
                kept.append(data[at:])
                rows.append((len(data), removed, runs, b"".join(kept)))
            yield result(batch, rows)
        # Python workers live on from task to task, so memory that Arrow keeps spare adds up.
        pa.default_memory_pool().release_unused()

    return documents.join(listed, ["doc_id", "_copy"], "left").mapInArrow(cut, schema)


def repeat_digests(documents: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document."""

    def digest(batch, rows):
        sizes, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return cut_spans(documents.select("doc_id", "text"), length, digest,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def written_spans(documents: DataFrame, length: int) -> DataFrame:
    spark = documents.sparkSession
    repeated_spans(documents, length).write.parquet(path := fresh_location(spark, "spans"))
    return spark.read.parquet(path)


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """The documents with repeated passages cut from their texts; other columns stay.

    A character that a cut goes through is dropped.  Documents left without any text go.
    """
    columns, schema = documents.columns, documents.schema

    def replace(batch, rows):
        texts = [None if t is None else r[3].decode("utf-8", "ignore") for t, r in zip(batch.column("text").to_pylist(), rows)]
        table = pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], columns)
        gone = pa.array([r[1] > 0 and not r[3].strip() for r in rows], pa.bool_())
        return table.filter(pc.invert(gone))

    return cut_spans(documents, length, replace, schema).select(*columns)
