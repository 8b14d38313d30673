"""Byte-level BPE encoding and decoding with a contiguous rank array per word.

A text is cut into words by the tokenizer's split rule.  Every distinct word of a
chunk is encoded once: an array holds the parts of the word, another the merge
rank of each adjacent pair.  The smallest rank is found by a scan, its boundary
deleted and the two neighbouring ranks looked up again, until no pair can merge.
Words of equal length share one matrix, so a step runs over thousands of words.
Words longer than ``SHORT_WORD`` bytes use a heap of ranks instead, because
repeated scans are quadratic in the length.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallyspark.llm.arrays import CHUNK_BYTES, binary_rows, offsets_of, take_rows, text_chunks

SHORT_WORD = 32
NO_RANK = np.iinfo(np.int32).max
OTHER, LETTER, NUMBER, SPACE = range(4)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters
    from U+0100 on, in byte order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.cache
def character_classes() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for every code point."""
    points = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    every = "".join(map(chr, points))
    kinds, points = np.zeros(0x110000, np.uint8), np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[points[found.start():found.end()]] = kind
    return kinds


@dataclass(frozen=True)
class Vocabulary:
    """Merges and tokens of a byte-level BPE tokenizer, as arrays of a few megabytes."""

    pairs: np.ndarray       # sorted left_id * 2**32 + right_id of every merge
    ranks: np.ndarray       # their merge ranks
    merged: np.ndarray      # by rank: the id of the merged token
    byte_ids: np.ndarray    # the id of each single byte
    token_data: np.ndarray  # bytes of all tokens by id, back to back
    token_offsets: np.ndarray
    added: dict[bytes, int]  # tokens that are found in a text before it is split

    @functools.cached_property
    def byte_ranks(self) -> np.ndarray:
        left, right = np.meshgrid(self.byte_ids, self.byte_ids, indexing="ij")
        return self.rank(left, right)

    @functools.cached_property
    def tokens(self) -> pa.Array:
        return binary_rows(self.token_data, self.token_offsets)

    @functools.cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    @functools.cached_property
    def known(self) -> KnownWords:
        return KnownWords(self)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of token ids; NO_RANK where they do not merge."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK).astype(np.int32)


class KnownWords:
    """Words that this process has encoded before, with their token ids.

    Bounded: when more than ``limit`` words have gathered, only those of the current
    chunk are kept, so results never depend on it.
    """

    def __init__(self, vocabulary: Vocabulary, limit: int = 1_000_000):
        self.vocabulary, self.limit = vocabulary, limit
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, distinct: pa.Array) -> np.ndarray:
        """Row of each word in ``ids`` and ``offsets``; new words are encoded and added."""
        at = pc.index_in(distinct, value_set=self.words)
        if at.null_count and len(self.words) + at.null_count > self.limit:
            self.clear()
            at = pc.index_in(distinct, value_set=self.words)
        at = at.fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            words = distinct.take(pa.array(new))
            ids, offsets = encode_words(words, self.vocabulary)
            at[new] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, words])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + offsets[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return at


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json``; by default byte_bpe_50k.json of TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, alphabet = content["model"], byte_alphabet()
    vocab = model["vocab"]
    added = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
    tokens = [b""] * (max([*vocab.values(), *added.values()]) + 1)
    for name, i in vocab.items():
        if name.encode() not in added:
            tokens[i] = bytes(alphabet[c] for c in name)
    for name, i in added.items():
        tokens[i] = name
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    ids = {b: vocab[c] for c, b in alphabet.items()}
    return Vocabulary(
        pairs=pairs[order], ranks=order.astype(np.int32),
        merged=np.array([vocab[a + b] for a, b in merges], np.int32),
        byte_ids=np.array([ids[b] for b in range(256)], np.int32),
        token_data=np.frombuffer(b"".join(tokens), np.uint8),
        token_offsets=offsets_of(np.array([len(t) for t in tokens])), added=added)


def character_kinds(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of UTF-8 text belongs to."""
    n = len(data)
    kind = character_classes()[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data[:], np.zeros(3, np.uint8)]).astype(np.int32)
        first, low = padded[lead], [padded[lead + i] & 0x3F for i in (1, 2, 3)]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = np.select([size == 2, size == 3],
                          [(first & 0x1F) << 6 | low[0], (first & 0x0F) << 12 | low[0] << 6 | low[1]],
                          (first & 0x07) << 18 | low[0] << 12 | low[1] << 6 | low[2])
        own = character_classes()[np.minimum(point, 0x10FFFF)]
        for i in range(4):
            more = size > i
            kind[np.minimum(lead[more] + i, n - 1)] = own[more]
    return kind


def split_words(data: np.ndarray, offsets: np.ndarray, added: dict[bytes, int]) -> np.ndarray:
    """Offsets that cut a chunk into the words of the byte-level split rule.

    Words are runs of letters, of numbers or of other characters, each with one
    space before it if there is one; English contractions such as 's and 're
    when an apostrophe starts a word; and what remains of white space.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    fixed: list[tuple[int, int]] = []
    if added:
        whole = data.tobytes()
        for token in added:
            at = whole.find(token)
            while at >= 0:
                if not cut[at + 1:at + len(token)].any():
                    fixed.append((at, at + len(token)))
                    at += len(token) - 1
                at = whole.find(token, at + 1)
        cut[[x for pair in fixed for x in pair]] = True
    edge = cut.copy()

    kind = character_kinds(data)
    cut[1:n] |= kind[1:] != kind[:-1]
    # The last white-space character before a word stands alone, or joins the word if it is a space.
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:n]) + 1
    last = after - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    cut[last] = True
    cut[after] = data[after - 1] != 32

    quote = np.flatnonzero((data[:-1] == 39) & cut[:n - 1] & ~edge[1:n])
    if len(quote):
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        long &= ~edge[np.minimum(quote + 2, n)]
        cut[quote[short | long] + 1] = False
        cut[quote[short] + 2] = True
        cut[quote[long] + 3] = True
    for start, end in fixed:
        cut[start + 1:end] = False
    cut[n] = True
    return np.flatnonzero(cut) if n else np.zeros(1, np.int64)


def merge_long(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Encode one long word: pairs wait in a heap by rank and position."""
    parts = vocabulary.byte_ids[np.frombuffer(word, np.uint8)]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    ranks = vocabulary.rank(parts[:-1], parts[1:])
    parts = parts.tolist()
    waiting = [(int(r), i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != NO_RANK]
    heapq.heapify(waiting)
    while waiting:
        rank, i, left, right = heapq.heappop(waiting)
        j = after[i]
        if parts[i] != left or j >= len(parts) or parts[j] != right:
            continue
        parts[i], parts[j] = int(vocabulary.merged[rank]), -1
        after[i] = k = after[j]
        if k < len(parts):
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < len(parts) and (r := vocabulary.rank_of.get(parts[a] << 32 | parts[b])) is not None:
                heapq.heappush(waiting, (r, a, parts[a], parts[b]))
    return [p for p in parts if p >= 0]


def merge_equal_length(parts: np.ndarray, ranks: np.ndarray, vocabulary: Vocabulary,
                       ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge a matrix of words of one length; yields (row numbers, their token ids)."""
    rows = np.arange(len(parts))
    while len(rows):
        width = parts.shape[1]
        if width == 1:
            yield rows, parts
            return
        at = ranks.argmin(1)
        here = np.arange(len(rows))
        best = ranks[here, at]
        done = best == NO_RANK
        if done.any():
            yield rows[done], parts[done]
            more = ~done
            rows, parts, ranks, at, best = rows[more], parts[more], ranks[more], at[more], best[more]
            here = here[:len(rows)]
        if not len(rows):
            return
        columns = np.arange(width - 1)
        parts[here, at] = vocabulary.merged[best]
        parts = np.take_along_axis(parts, columns + (columns > at[:, None]), 1)
        if width > 2:
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = vocabulary.rank(parts[left, at[left] - 1], parts[left, at[left]])
            right = np.flatnonzero(at < width - 2)
            ranks[right, at[right]] = vocabulary.rank(parts[right, at[right]], parts[right, at[right] + 1])


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct words, back to back, and the offsets of each word's ids."""
    _, bounds, data = words.buffers()
    bounds = np.frombuffer(bounds, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lengths = np.diff(bounds)
    counts = np.zeros(len(words), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        if length == 0:
            continue
        if length > SHORT_WORD:
            for row in rows:
                ids = merge_long(data[bounds[row]:bounds[row + 1]].tobytes(), vocabulary)
                found.append((np.array([row]), np.array([ids], np.int32)))
            continue
        letters = data[bounds[rows][:, None] + np.arange(length)]
        ranks = vocabulary.byte_ranks[letters[:, :-1], letters[:, 1:]]
        found += [(rows[i], ids) for i, ids in
                  merge_equal_length(vocabulary.byte_ids[letters], ranks, vocabulary)]
    for token, token_id in vocabulary.added.items():
        if (at := pc.index(words, pa.scalar(token, pa.large_binary())).as_py()) >= 0:
            found.append((np.array([at]), np.array([[token_id]], np.int32)))
    for rows, ids in found:
        counts[rows] = ids.shape[1]
    offsets = offsets_of(counts)
    flat = np.zeros(offsets[-1], np.int32)
    for rows, ids in found:
        if ids.shape[1]:
            own = counts[rows] == ids.shape[1]
            flat[offsets[rows[own]][:, None] + np.arange(ids.shape[1])] = ids[own]
    return flat, offsets


def encode_chunk(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts of a chunk, back to back, and the offsets of each text's ids."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    cuts = split_words(data, offsets, vocabulary.added)
    coded = binary_rows(data, cuts).dictionary_encode()
    known = vocabulary.known
    rows = known.find(coded.dictionary)[coded.indices.to_numpy()]
    ids, bounds = take_rows(known.ids, known.offsets, rows)
    return ids, bounds[np.searchsorted(cuts, offsets)]


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, column: str = "text",
                   limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Every slice of the batches with the token ids of its texts and their offsets."""
    for batch in batches:
        for rows, data, offsets in text_chunks(batch, column, limit):
            yield rows, *encode_chunk(data, offsets, vocabulary)


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The bytes that a run of token ids stands for; unknown ids stand for nothing."""
    known = ids[(ids >= 0) & (ids < len(vocabulary.tokens))]
    data = vocabulary.tokens.take(pa.array(known)).buffers()[2]
    return data.to_pybytes()[:int(np.diff(vocabulary.token_offsets)[known].sum())] if data is not None else b""


def token_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every whole text and decode it again; digests of both, per document.

    ``documents`` needs doc_id and text.  Returns doc_id, n_tokens, ids_sha256 (of the
    decimal ids joined by commas) and decoded_sha256 (of the decoded text as UTF-8).
    A null or empty text has no tokens and the digests of the empty string.
    Repeated rows give repeated results, and extra columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches):
        vocab = shared.value
        names = [b"%d," % i for i in range(len(vocab.tokens))]
        decimal = binary_rows(np.frombuffer(b"".join(names), np.uint8), offsets_of(np.array([*map(len, names)])))
        widths = np.diff(vocab.token_offsets)
        digits = np.array([*map(len, names)])
        for rows, ids, offsets in encode_batches(batches, vocab):
            taken = pa.array(ids)
            listed = (decimal.take(taken).buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            decoded = (vocab.tokens.take(taken).buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            at, to = offsets_of(digits[ids])[offsets].tolist(), offsets_of(widths[ids])[offsets].tolist()
            texts = (decoded[a:b].decode("utf-8", "replace").encode() for a, b in zip(to[:-1], to[1:]))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(offsets)),
                pa.array([hashlib.sha256(listed[a:max(a, b - 1)]).hexdigest() for a, b in zip(at[:-1], at[1:])]),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
