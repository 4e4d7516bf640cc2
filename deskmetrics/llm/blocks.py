"""Rounds of questions between blocks of texts: which hashes occur elsewhere?

Texts are stored once in compressed blocks of some megabytes. In each round a task reads
a block and asks about the hashes of its windows; the questions meet by hash range, and
the answers, a few bits each, return to the block. Only hashes travel, sorted and packed,
once per block however often they occur in it, so a passage that fills a third of the
corpus costs one entry per block. The stored blocks are bucketed by their number: later
rounds read them in place, without moving texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.texts import slices, utf8
from deskmetrics.storage import new_run_folder

BLOCK_BYTES = 8 << 20


def store_blocks(docs: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Store the texts (null: empty) in blocks of about ``block_bytes``; returns the blocks and their number."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def gather(batches) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            data, offsets = utf8(pa.chunked_array([batch["text"] for batch in held]))
            ids = pa.concat_arrays([batch["id"] for batch in held])
            packed = zstandard.ZstdCompressor(level=3).compress(data.tobytes())
            columns = [pa.array([number]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(offsets).tolist()], pa.list_(pa.int64())), pa.array([packed])]
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "sizes", "packed"])

        for batch in slices(batches, "text", block_bytes):
            held.append(batch)
            size += batch["text"].nbytes
            if size >= block_bytes:
                yield block()
                number, held, size = number + 1, [], 0
        if held:
            yield block()

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    blocks = source.mapInArrow(gather, "block long, ids array<long>, sizes array<long>, packed binary")
    name = f"text_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.bucketBy(buckets, "block").format("parquet")
    writer.option("path", new_run_folder(spark, "text-blocks")).saveAsTable(name)
    stored = spark.table(name)
    return stored, max(1, stored.select("block").count())


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block's texts end to end, and each text's offset in them."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["packed"].as_py()), np.uint8)
    return data, np.concatenate(([0], np.cumsum(np.array(row["sizes"].values, dtype=np.int64))))


def pack_sorted(keys: np.ndarray, width: int = 8) -> bytes:
    """Ascending 64-bit keys as compressed differences; only the upper ``width`` bytes are kept."""
    steps = np.diff(keys >> np.uint64(64 - 8 * width), prepend=np.uint64(0))
    return zstandard.ZstdCompressor(level=1).compress(steps.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes())


def unpack_sorted(packed: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(width, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :width] = planes.T
    return np.cumsum(steps.reshape(-1).view("<u8"), dtype=np.uint64)


def range_slices(keys: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """Each of ``ranges`` equal hash ranges that the ascending ``keys`` reach, with its first and last place.

    Ranges without a key are left out, so a block never sends more rows than it has keys.
    """
    if not len(keys):
        return []
    own = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    return list(zip(own[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]))


def with_answers(blocks: DataFrame, answers: DataFrame | None, work: Callable, schema: str) -> DataFrame:
    """Run ``work(block row, answers by round)`` on every block with the answers it has got.

    ``answers`` has ``block``, ``round``, ``range`` and ``bits``; the work gets, per round, the
    bits of all ranges in order.
    """

    def run(block: pa.Table, answer: pa.Table) -> pa.Table:
        replies: dict[int, list[bytes]] = {}
        if answer.num_rows:
            answer = answer.take(pc.sort_indices(answer, [("round", "ascending"), ("range", "ascending")]))
            for number, bits in zip(answer["round"].to_pylist(), answer["bits"].to_pylist()):
                replies.setdefault(number, []).append(bits)
        parts = [work({name: block[name][i] for name in block.column_names}, replies) for i in range(block.num_rows)]
        return pa.concat_tables(parts) if parts else None

    if answers is None:
        def alone(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    yield from work({name: batch[name][i] for name in batch.schema.names}, {}).to_batches()

        return blocks.mapInArrow(alone, schema)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
