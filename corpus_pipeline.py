"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.decontamination import find_leaks
from deskmetrics.llm.packing import pack_documents
from deskmetrics.llm.personal_data import mask_personal_data
from deskmetrics.llm.quality import judge_quality
from deskmetrics.llm.simhash import near_duplicates
from deskmetrics.storage import new_run_folder, write_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of id and text, by which verdicts find their rows.

    So rows without an id and different texts under one id are judged one by one.
    """
    return docs.withColumn("row_key", F.struct(F.col("doc_id"), F.xxhash64("text").alias("text")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep; null and empty texts go, repeated rows stay repeated."""
    keyed = _keyed(docs)
    kept = judge_quality(keyed, id_column="row_key").where("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    Documents without an id count as the first of all, so one of them stays if a group has any.
    Of repeated rows one stays. Different texts under one id are one document and stay together.
    """
    text = F.xxhash64("text")
    keyed = docs.withColumns({"row_id": F.coalesce(F.col("doc_id").cast("long"), -1 - F.shiftrightunsigned(text, 1)), "row_text": text})
    firsts = near_duplicates(keyed, id_column="row_id", shingle=3).where("row_id = component_id").select("row_id")
    return keyed.join(firsts, "row_id", "left_semi").dropDuplicates(["row_id", "row_text"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item; null and empty texts hold none."""
    keyed = _keyed(docs)
    leaks = find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="row_key")
    return keyed.join(leaks.select("row_key"), "row_key", "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as training sequences, token ids included."""
    return pack_documents(docs, longest=2048, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result stored before the next stage reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
