"""Vector columns as NumPy matrices, and searches that stream questions past blocks of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_size(frame: DataFrame, column: str) -> tuple[int, int]:
    """The most frequent length of a vector (the greater on a tie) and how many have it; 0, 0 without any."""
    sizes = frame.groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n")).where("size > 0")
    top = sizes.orderBy(F.col("n").desc(), F.col("size").desc()).first()
    return (top["size"], top["n"]) if top else (0, 0)


def finite_vectors(batch: pa.RecordBatch, column: str, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows whose vector has ``size`` finite numbers, and these vectors as a matrix of doubles."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column(column)), size), False)
    batch = batch.filter(fits)
    numbers = pc.list_flatten(batch.column(column)).to_numpy(zero_copy_only=False)
    matrix = numbers.astype(np.float64).reshape(-1, size)
    finite = np.isfinite(matrix).all(axis=1)
    return (batch, matrix) if finite.all() else (batch.filter(pa.array(finite)), matrix[finite])


def in_blocks(rows: DataFrame, questions: DataFrame, prepare: Callable, answer: Callable, schema: str) -> DataFrame:
    """Every question against all rows of its block.

    Both tables need ``block`` and ``vec_id``.  A block's rows reach their task first and are
    held as ``prepare(batch)`` returns them; the questions, however many, then stream past:
    ``answer(prepared, batch)`` yields record batches.  A task holds one block at a time.
    """
    both = (rows.withColumn("_asks", F.lit(False))
            .unionByName(questions.withColumn("_asks", F.lit(True)), allowMissingColumns=True))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, prepared = None, [], None
        for batch in batches:
            blocks, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "_asks"))
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, len(blocks)]):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                if blocks[low] != block:
                    block, held, prepared = blocks[low], [], None
                if not asks[low]:
                    held.append(part)
                elif held or prepared is not None:
                    if prepared is None:
                        prepared, held = prepare(pa.Table.from_batches(held).combine_chunks().to_batches()[0]), []
                    yield from answer(prepared, part)

    return both.repartition("block").sortWithinPartitions("block", "_asks").mapInArrow(meet, schema)
