"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1.  One binary classifier per code bit is
fitted on hashed letter n-grams; a text's language is the codeword with the smallest
loss, each bit weighted by how well it did on the learning rows.  Texts whose two
best codewords are nearly as good are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.arrays import SMALL_CHUNK_BYTES, count_in_rows, row_numbers, text_chunks
from tallyspark.llm.bpe import LETTER, character_kinds

FEATURES = 2048
ROWS = 256


def gram_features(data: np.ndarray, offsets: np.ndarray):
    """(first row, matrix) slices: unit vectors of hashed n-gram counts of 1 to 4 bytes."""
    text = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint32)
    for low in range(0, len(offsets) - 1, ROWS):
        bounds = offsets[low:low + ROWS + 1]
        own, rows = text[bounds[0]:bounds[-1]], row_numbers(bounds)
        counts = np.zeros((len(bounds) - 1) * FEATURES)
        gram = np.zeros(len(own), np.uint32)
        for size in range(1, 5):
            gram = gram[:len(own) - size + 1] << np.uint32(8) | own[size - 1:] if len(own) >= size else gram[:0]
            whole = rows[:len(gram)] == rows[size - 1:] if len(gram) else np.zeros(0, bool)
            slot = ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(21)
            counts += np.bincount((rows[:len(gram)] * FEATURES + slot)[whole], minlength=len(counts))
        matrix = np.sqrt(counts.reshape(-1, FEATURES))
        yield low, matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray     # language x bit, +1 or -1
    weights: np.ndarray   # feature x bit
    bias: np.ndarray
    trust: np.ndarray     # by bit, sums to 1

    def losses(self, features: np.ndarray) -> np.ndarray:
        margins = np.clip(features @ self.weights + self.bias, -1, 1)
        return ((1 - margins[:, None, :] * self.codes) / 2) @ self.trust


def codewords(n: int) -> np.ndarray:
    """Every way to split up to seven languages in two; random splits for more."""
    if n <= 7:
        splits = range(1, max(2, 2 ** (n - 1)))
        return np.array([[1 if i == 0 or not split >> (i - 1) & 1 else -1 for split in splits] for i in range(n)])
    return np.random.default_rng(1).choice([-1, 1], (n, 16 + 8 * n.bit_length()))


def fit_languages(documents: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Fit on at most ``per_language`` labelled rows of each language, drawn by a hash of doc_id.

    ``documents`` needs doc_id, text and lang; rows without text or language are left out.
    """
    labelled = documents.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    # Each task first drops all but about four times the wanted rows, so a frequent language stays small.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    least = labelled.groupBy("lang").agg((4 * per_language / F.count("*") * (1 << 40)).alias("least"))
    draw = Window.partitionBy("lang").orderBy(place, "doc_id")
    drawn = (labelled.select("doc_id", "lang").join(least, "lang").where(place < F.col("least"))
             .withColumn("n", F.row_number().over(draw))
             .where(F.col("n") <= per_language).select("doc_id").distinct())

    def features(batches):
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
                for low, matrix in gram_features(data, offsets):
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("lang").slice(low, len(matrix)),
                         pa.array([r.tobytes() for r in matrix.astype("<f4")])], ["lang", "features"])

    rows = (labelled.join(F.broadcast(drawn), "doc_id", "left_semi").select("text", "lang")
            .mapInArrow(features, "lang string, features binary").toArrow())
    if not rows.num_rows:
        return None
    rows = rows.sort_by([("lang", "ascending"), ("features", "ascending")]).combine_chunks()
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    own = np.array([place[name] for name in names])
    # Features stay in single precision; of what is wide, one double-precision copy is held at a time.
    x = np.frombuffer(rows["features"].chunk(0).buffers()[2], "<f4", len(own) * FEATURES).reshape(-1, FEATURES)
    pa.default_memory_pool().release_unused()
    codes = codewords(len(languages))
    y = codes[own].astype(float)
    share = np.sqrt(len(x) / len(languages) / np.bincount(own))[own][:, None]
    a = x * share ** 2
    center, mean = a.sum(0) / (share ** 2).sum(), (y * share ** 2).sum(0) / (share ** 2).sum()
    np.subtract(x, center, out=a)
    a *= share
    products, targets = a.T @ a, a.T @ ((y - mean) * share)
    del a
    products[np.diag_indices(FEATURES)] += 1.0
    weights = np.linalg.solve(products, targets)
    del products
    bias = mean - center @ weights
    right = (np.sign(x.astype(float) @ weights + bias) == y).mean(0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, codes, weights, bias, trust / trust.sum())


def identify_languages(documents: DataFrame, model: LanguageModel | None, gap: float = 0.02) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is every text
    when there was nothing to learn from.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        model = shared.value
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
                letters = count_in_rows(character_kinds(data) == LETTER, offsets) > 0
                for low, matrix in gram_features(data, offsets):
                    known = letters[low:low + len(matrix)] & (model is not None)
                    losses = model.losses(matrix) if model else np.ones((len(matrix), 1))
                    order = np.sort(losses, axis=1)
                    best = losses.argmin(1)
                    score = np.exp(-12 * order[:, 0]) / np.exp(-12 * order).sum(1)
                    near = order[:, 1] - order[:, 0] < gap if order.shape[1] > 1 else np.zeros(len(order), bool)
                    names = [model.languages[i] if k else "und" for i, k in zip(best, known)]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").slice(low, len(matrix)), pa.array(names),
                         pa.array(np.where(known, score, 0.0)), pa.array(known & near)],
                        ["doc_id", "lang_pred", "score", "ambiguous"])

    return documents.select("doc_id", "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, ambiguous boolean")
