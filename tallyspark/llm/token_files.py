"""Token-id files: interleaved range asymmetric numeral coding in independent blocks.

Documents are dealt out in ascending doc_id order.  A segment holds whole documents
and one frequency table of all its ids, which its blocks share.  Each block codes up
to ``BLOCK`` ids in ``LANES`` interleaved states and keeps its entry states, its
length and a CRC-32, so blocks decode independently and in parallel.  Segments are
rows of a Parquet table, written by Spark's own commit protocol.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.arrays import offsets_of
from tallyspark.llm.bpe import Vocabulary, encode_batches
from tallyspark.session import fresh_location

SCALE_BITS = 20
LANES = 1024
BLOCK = 256 * LANES
# Stands for a missing doc_id in the files.
NO_ID = -2 ** 63
SEGMENT = 16 * BLOCK
FLOOR = np.uint64(1 << 31)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur, and frequencies of at least 1 that add up to 2**SCALE_BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    shares = np.maximum(1, counts * (total - len(symbols)) // counts.sum())
    shares[np.argmax(shares)] += total - shares.sum()
    return symbols.astype("<u4"), shares.astype("<u4")


def encode_block(codes: np.ndarray, shares: np.ndarray, starts: np.ndarray) -> bytes:
    """Code one block of table rows; the states are the entry point of the decoder."""
    steps = -(-len(codes) // LANES)
    grid = np.zeros(steps * LANES, np.int64)
    grid[:len(codes)] = codes
    grid = grid.reshape(steps, LANES)
    state = np.full(LANES, FLOOR)
    words = []
    for row in grid[::-1]:
        share = shares[row]
        over = state >= share << np.uint64(63 - SCALE_BITS)
        words.append(state[over][::-1].astype("<u4"))
        state = np.where(over, state >> np.uint64(32), state)
        whole, rest = np.divmod(state, share)
        state = (whole << np.uint64(SCALE_BITS)) + rest + starts[row]
    stream = np.concatenate(words)[::-1]
    body = state.astype("<u8").tobytes() + stream.astype("<u4").tobytes()
    return struct.pack("<III", len(codes), len(body), zlib.crc32(body)) + body


def decode_block(body: bytes, n: int, slots: np.ndarray, shares: np.ndarray, starts: np.ndarray) -> np.ndarray:
    state = np.frombuffer(body, "<u8", LANES)
    stream = np.frombuffer(body, "<u4", offset=8 * LANES).astype(np.uint64)
    steps, at = -(-n // LANES), 0
    out = np.zeros((steps, LANES), np.int64)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        out[step] = row = slots[slot]
        state = shares[row] * (state >> np.uint64(SCALE_BITS)) + slot - starts[row]
        low = np.flatnonzero(state < FLOOR)
        state[low] = state[low] << np.uint64(32) | stream[at:at + len(low)]
        at += len(low)
    return out.reshape(-1)[:n]


def encode_segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A segment: document table, frequency table and coded blocks."""
    symbols, shares = frequency_table(ids)
    wide = shares.astype(np.uint64)
    starts = np.cumsum(wide) - wide
    codes = np.searchsorted(symbols, ids)
    head = struct.pack("<4sII", b"RANS", len(doc_ids), len(symbols))
    blocks = [encode_block(codes[i:i + BLOCK], wide, starts) for i in range(0, len(codes), BLOCK)]
    return b"".join([head, doc_ids.astype("<i8").tobytes(), lengths.astype("<u8").tobytes(),
                     symbols.tobytes(), shares.tobytes(), *blocks])


def decode_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document ids, lengths and token ids of a segment; raises if a block is damaged."""
    magic, docs, n = struct.unpack_from("<4sII", data)
    if magic != b"RANS":
        raise ValueError("not a token segment")
    at = 12
    doc_ids, lengths = np.frombuffer(data, "<i8", docs, at), np.frombuffer(data, "<u8", docs, at + 8 * docs)
    at += 16 * docs
    symbols, shares = np.frombuffer(data, "<u4", n, at), np.frombuffer(data, "<u4", n, at + 4 * n)
    at += 8 * n
    wide = shares.astype(np.uint64)
    starts, slots = np.cumsum(wide) - wide, np.repeat(np.arange(n), shares)
    found = []
    while at < len(data):
        count, size, check = struct.unpack_from("<III", data, at)
        body = data[at + 12:at + 12 + size]
        if zlib.crc32(body) != check:
            raise ValueError("damaged token block")
        found.append(decode_block(body, count, slots, wide, starts))
        at += 12 + size
    return doc_ids, lengths.astype(np.int64), symbols[np.concatenate(found)]


def write_token_files(documents: DataFrame, vocabulary: Vocabulary, path: str, end_id: int = 2) -> None:
    """Write the ids of every text and an end id to ``path`` in ascending doc_id order.

    Null text is empty and has only its end id.  Repeated rows are written as often as
    they occur.  Rows without a doc_id come first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches):
        part, number, before = TaskContext.get().partitionId(), 0, 0
        docs, lengths, ids = [], [], []

        def segment():
            nonlocal number, before
            row = [part], [number], [before], [sum(map(len, ids))], [encode_segment(*map(np.concatenate, (docs, lengths, ids)))]
            number, before = number + 1, before + row[3][0]
            for held in (docs, lengths, ids):
                held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["part", "segment", "before", "n_tokens", "payload"])

        for rows, own, offsets in encode_batches(batches, shared.value):
            docs.append(pc.fill_null(rows.column("doc_id"), NO_ID).to_numpy())
            lengths.append(np.diff(offsets) + 1)
            ids.append(np.insert(own, offsets[1:], end_id))
            if sum(map(len, ids)) >= SEGMENT:
                yield segment()
        if docs:
            yield segment()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "part int, segment int, before long, n_tokens long, payload binary").write.parquet(path))


def read_token_files(documents_path: str, spark) -> DataFrame:
    """Decode written files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    files = spark.read.parquet(documents_path)

    def read(batches):
        for batch in batches:
            for part, before, payload in zip(*(batch.column(c) for c in ("part", "before", "payload"))):
                docs, lengths, ids = decode_segment(payload.as_py())
                offsets = offsets_of(lengths)
                raw = ids.astype("<u4")
                checks = [zlib.crc32(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), part.as_py(), np.int32)), pa.array(docs, mask=docs == NO_ID),
                     pa.array(offsets[:-1] + before.as_py()), pa.array(lengths), pa.array(checks, pa.int64())],
                    ["part", "doc_id", "within", "n_tokens", "ids_crc32"])

    # One row per written partition: where its ids begin in the whole corpus.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")))
    decoded = files.select("part", "before", "payload").mapInArrow(
        read, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return decoded.join(F.broadcast(begins), "part").select(
        "doc_id", (F.col("begin") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_file_round_trip(documents: DataFrame, vocabulary: Vocabulary, end_id: int = 2) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    spark = documents.sparkSession
    path = fresh_location(spark, "tokens")
    write_token_files(documents, vocabulary, path, end_id)
    return read_token_files(path, spark)
