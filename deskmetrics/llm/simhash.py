"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Each fingerprint is embedded as the number of ones in each of its segments. Two
fingerprints differ in at least as many bits as their embeddings do in Manhattan
distance, so near ones lie in the same or in neighbouring cells of the grid of
embeddings. Cells that only one fingerprint touches hold no link. In the others the
links are verified exactly: fingerprints that differ from one common code by at most
one bit each are within two bits, and a code that two fingerprints share links them.
So a group of any size costs one row per member and code, never a row per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.llm.components import smallest_reachable
from deskmetrics.llm.texts import slices
from deskmetrics.storage import new_run_folder, write_table

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles (A-Z lower-cased; no words: 0)."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """One row per document: ``id`` and its SimHash as a signed 64-bit ``code``."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("code", T.LongType())])

    def scan(batches):
        for batch in slices(batches, "text", 1 << 22):
            codes = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes.view(np.int64))], schema.names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(scan, schema)


def near_links(codes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``code``) within two bits, copies merged.

    Links name each distinct code by its smallest ``id``. The embedding counts the ones of
    each four-bit segment; its 16 counts are themselves the 16 hexadecimal digits of a cell.
    """
    distinct = codes.where("id IS NOT NULL").groupBy("code").agg(F.min("id").alias("id"))
    even = F.col("code").bitwiseAND(F.lit(0x5555555555555555))
    odd = F.shiftrightunsigned("code", 1).bitwiseAND(F.lit(0x5555555555555555))
    pairs = F.shiftleft(even.bitwiseAND(odd), 1).bitwiseOR(even.bitwiseXOR(odd))  # ones of each two bits
    low = F.lit(0x3333333333333333)
    embedded = distinct.select("code", "id", pairs.alias("pairs")).select(
        "code", "id", (F.col("pairs").bitwiseAND(low) + F.shiftrightunsigned("pairs", 2).bitwiseAND(low)).alias("home")
    )

    # The own cell (by 0) and those that one bit turned on (1) or off (-1) in a segment leads to.
    steps = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(by).alias("by")) for i in range(16) for by in (-1, 1)])
    steps = F.concat(F.array(F.struct(F.lit(0).alias("segment"), F.lit(0).alias("by"))), steps)
    touched = embedded.select("code", "id", "home", F.inline(steps)).select(
        "code", "id", "segment", "by", F.expr("home + by * shiftleft(1L, 4 * segment)").alias("cell")
    )
    shared = touched.groupBy("cell").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    candidates = touched.join(shared.select("cell"), "cell", "left_semi")

    # The codes of that cell which differ from the fingerprint in at most that one bit.
    bits = candidates.select("id", "code", "by", F.explode(F.expr("sequence(4 * segment, 4 * segment + 3)")).alias("bit"))
    around = bits.where(
        "CASE by WHEN 0 THEN bit = 0 WHEN 1 THEN getbit(code, bit) = 0 ELSE getbit(code, bit) = 1 END"
    ).select("id", F.expr("CASE by WHEN 0 THEN code ELSE code ^ shiftleft(1L, bit) END").alias("centre"))
    nearest = around.groupBy("centre").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b <> most")
    return around.join(nearest, "centre").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3
) -> DataFrame:
    """Fingerprint every document and group those linked by chains of at most two differing bits.

    Returns one row per document: the id column, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id that the document reaches over links, itself
    included. Null and empty texts have fingerprint zero and link like any others. Rows
    that repeat an id are kept as often as they come. Rows with a null id get their
    fingerprint and, as no id can stand for them, the component of equal fingerprints
    (null if there is none). Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    codes = write_table(fingerprints(docs, id_column, text_column, shingle), new_run_folder(spark, "fingerprints"))
    components = smallest_reachable(near_links(codes))
    distinct = codes.groupBy("code").agg(F.min("id").alias("node"))
    grouped = distinct.join(components, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id")
    )
    return codes.join(grouped, "code").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
