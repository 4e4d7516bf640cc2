"""Training-order token shards: every sequence at a slot that a keyed permutation gives it.

Documents are encoded and laid end to end into sequences of one length. A Feistel cipher
over the smallest number of bits that can number all sequences, applied again while
its result is out of range, maps each sequence's number to its slot, so the order is random,
needs no sort keys in memory and can be computed again from the key alone. Range
partitions of slots become shards, plain files of fixed stride: each sequence takes two bytes
per id and one line break after them, so slot s starts at byte (s mod sequences per shard) x
(2 x sequence length + 1) of its file, and a reader can seek there and resume. Spark's text
writer makes the files, on any file system and safely when tasks are repeated; the line breaks
are its record ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.llm.texts import slices
from deskmetrics.llm.tokens import default_tokenizer, token_ids
from deskmetrics.storage import new_run_folder, write_table


def slot(number: F.Column, total: int, key: int, rounds: int = 4, steps: int = 64) -> F.Column:
    """The slot of sequence ``number`` among ``total``: a keyed permutation of 0 to ``total`` - 1."""
    bits = max(total - 1, 1).bit_length()
    # The halves differ by one bit if their sum is odd, and swap their widths every round.
    widths = (bits // 2, bits - bits // 2)
    masks = F.array(*[F.lit((1 << widths[i % 2]) - 1) for i in range(rounds)])
    right_at_end = widths[(rounds + 1) % 2]

    def encipher(value: F.Column) -> F.Column:
        pair = F.struct(F.shiftright(value, widths[1]).alias("left"), value.bitwiseAND(F.lit((1 << widths[1]) - 1)).alias("right"))

        def turn(state: F.Column, i: F.Column) -> F.Column:
            mixed = F.xxhash64(state["right"], i, F.lit(key)).bitwiseAND(F.get(masks, i))
            return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(mixed).alias("right"))

        done = F.aggregate(F.array(*[F.lit(i) for i in range(rounds)]), pair, turn)
        return F.shiftleft(done["left"], right_at_end).bitwiseOR(done["right"])

    # At least half of the numbers are in range, so 64 steps of the walk always suffice in practice; the check says so.
    walked = F.aggregate(F.array(*[F.lit(i) for i in range(steps)]), encipher(number), lambda at, _: F.when(at >= total, encipher(at)).otherwise(at))
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("no slot found: use another key")).cast("long"))


def encode_sequences(docs: DataFrame, id_column: str, text_column: str, length: int, end_id: int, path: str) -> DataFrame:
    """Token sequences of ``length`` ids, numbered within their task; the last of a task is padded with ``end_id``."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def work(batches):
        encode, task = token_ids(path), TaskContext.get().partitionId()
        rest, owners, number = np.zeros(0, "<u2"), [], 0

        def rows(ids: np.ndarray, held: list[tuple[pa.Scalar, int]], count: int) -> tuple[pa.RecordBatch, list]:
            ends = np.cumsum([n for _, n in held])
            starts = ends - [n for _, n in held]
            documents, used = [], []
            for i in range(count):
                a, b = np.searchsorted(ends, i * length, side="right"), np.searchsorted(starts, (i + 1) * length, side="left")
                documents.append([held[k][0] for k in range(a, b)])
                used.append(min((i + 1) * length, int(ends[-1])) - i * length)
            after = [(owner, int(end - max(start, count * length))) for (owner, _), start, end in zip(held, starts, ends) if end > count * length]
            ids = [ids[i * length : (i + 1) * length].tobytes() for i in range(count)]
            columns = [pa.array([task] * count, pa.int32()), pa.array(range(number, number + count), pa.int64()), pa.array(documents), pa.array(used, pa.int32()), pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["task", "in_task", "documents", "n_tokens", "ids"]), after

        for batch in slices(batches, "text", 1 << 20):
            parts = [rest]
            for owner, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), end_id)
                if ids.max() > 65535:
                    raise ValueError(f"token id {ids.max()} doesn't fit 16 bits: use a vocabulary of at most 65,536 ids")
                parts.append(ids.astype("<u2"))
                owners.append((owner, len(parts[-1])))
            rest = np.concatenate(parts)
            if count := len(rest) // length:
                out, owners = rows(rest, owners, count)
                yield out
                rest, number = rest[count * length :], number + count
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end_id)).astype("<u2"), owners, 1)[0]

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(work, f"task int, in_task long, documents array<{id_type}>, n_tokens int, ids binary")


def write_shards(
    docs: DataFrame,
    folder: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 2048,
    end_id: int = 50256,
    key: int = 20240901,
    per_shard: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as fixed-stride sequences in training order; returns the stored index.

    ``folder/shards`` gets one file per shard, in ``shard=<number>``: its sequences in slot order,
    each ``length`` little-endian unsigned 16-bit integers and a line break. ``folder/index`` gets one row per slot:
    ``shard``, ``slot``, ``byte_offset`` in the shard's file, ``documents`` (ids in order) and
    ``n_tokens`` before padding. Slots run from 0 without gaps. ``end_id`` follows every document and pads the last
    sequence of each task. A null or empty text is just ``end_id``; repeated rows and null ids
    are kept, other columns are ignored, and an empty table gives no slots.
    """
    spark = docs.sparkSession
    encoded = encode_sequences(docs, id_column, text_column, length, end_id, tokenizer or default_tokenizer())
    sequences = new_run_folder(spark, "sequences")
    encoded.write.option("compression", "zstd").parquet(sequences)
    stored = spark.read.parquet(sequences)
    tasks = stored.groupBy("task").agg(F.count("*").alias("n"))
    total = tasks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))  # a row per task
    # Two numbers per encoding task: some megabytes for a million tasks, so the sequences needn't move to meet them.
    placed = stored.join(F.broadcast(before), "task").withColumn("slot", slot(F.col("before") + F.col("in_task"), total, key))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("long"))

    # Slots have no gaps, so equal ranges of shards are known without sampling the rows.
    count = max(1, -(-total // per_shard))
    ranges = min(count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    part = F.expr(f"cast(shard * {ranges} div {count} as int)")
    in_order = placed.select("shard", "slot", "ids").repartitionById(ranges, part).sortWithinPartitions("shard", "slot")
    # As text the bytes are written as they are.
    in_order.select("shard", F.col("ids").cast("string")).write.partitionBy("shard").text(f"{folder}/shards")
    offset = (F.col("slot") % per_shard * (2 * length + 1)).alias("byte_offset")
    return write_table(placed.select("shard", "slot", offset, "documents", "n_tokens"), f"{folder}/index")


def read_shards(spark: SparkSession, folder: str, length: int = 2048) -> DataFrame:
    """``(shard, byte_offset, ids)`` of every sequence in the shard files under ``folder``; a task holds one file at a time."""
    schema = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY, shard LONG"
    files = spark.read.format("binaryFile").schema(schema).load(f"{folder}/shards").where("length > 0").select("shard", "content")
    stride = 2 * length + 1

    def cut(batches):
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                rows = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)
                ids = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * length), len(rows), [None, pa.py_buffer(rows[:, :-1].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(rows), pa.int64()), pa.array(np.arange(len(rows)) * stride), ids.cast(pa.binary())], ["shard", "byte_offset", "ids"]
                )

    return files.mapInArrow(cut, "shard LONG, byte_offset LONG, ids BINARY")
