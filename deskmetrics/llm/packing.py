"""Length-bucketed packing: every training sequence is a power-of-two piece of one document.

A document of n tokens is cut into pieces whose lengths are the powers of two in n's
binary form, the longest first; lengths over the limit become several pieces of the
limit. Pieces of equal length form a bucket, so a batch drawn from one bucket needs
no padding and no sequence holds two documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.llm.texts import slices
from deskmetrics.llm.tokens import default_tokenizer, token_ids
from deskmetrics.storage import new_run_folder, write_table


def piece_lengths(n_tokens: int, longest: int = 2048) -> list[int]:
    """The lengths a document of ``n_tokens`` is cut into, longest first."""
    rest = n_tokens % longest
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return [longest] * (n_tokens // longest) + powers


def pack_documents(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = 2048,
    end_id: int = 1,
    tokenizer: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Cut every document into power-of-two sequences and number them bucket by bucket.

    Returns one row per piece: the id column, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0, as a piece is a whole
    sequence); ``with_ids`` adds the ids themselves as ``token_ids``. Sequence ids are
    gapless from 0 and run through the buckets from the shortest to the longest.

    A null or empty text is one piece holding only ``end_id``. Rows that repeat an id are
    packed separately, null ids are kept, other columns are ignored, and an empty table
    gives no rows. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer or default_tokenizer()
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("task", T.IntegerType()), T.StructField("in_task", T.LongType()),
        *([T.StructField("token_ids", T.BinaryType())] if with_ids else []),
    ])

    def cut(batches):
        encode, task = token_ids(path), TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in slices(batches, "text", 1 << 20):
            rows, pieces = [], []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    piece = ids[start : start + length].tobytes()
                    seen[length] = seen.get(length, -1) + 1
                    rows.append((row, start, length, zlib.crc32(piece), len(ids), task, seen[length]))
                    pieces.append(piece)
                    start += length
            row, *numbers = np.array(rows, dtype=np.int64).reshape(-1, 7).T
            columns = [batch["id"].take(pa.array(row)), *map(pa.array, numbers)]
            columns[5] = columns[5].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(columns + [pa.array(pieces, pa.binary())] * with_ids, schema.names)

    pieces = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)
    stored = write_table(pieces, new_run_folder(docs.sparkSession, "packed-pieces"))

    # One row per task and length: how many sequences lie before the task's first one of that length.
    counts = stored.groupBy("length", "task").agg((F.max("in_task") + 1).alias("n"))
    within = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n"))
    buckets = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shorter = F.lit(0)
    for length in sorted(buckets):
        shorter = shorter + F.when(F.col("length") > length, buckets[length]).otherwise(0)
    placed = stored.join(within.drop("n"), ["length", "task"])
    return placed.select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens",
        (shorter + F.col("before") + F.col("in_task")).cast("long").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        *(["token_ids"] if with_ids else []),
    )
