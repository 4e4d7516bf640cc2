"""The corpus operators applied to the stored tables: each job takes a session and their folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm import archive
from deskmetrics.llm.decontamination import find_leaks
from deskmetrics.llm.lexical_search import rank_documents
from deskmetrics.llm.neighbour_vote import score_by_neighbours
from deskmetrics.llm.packing import pack_documents
from deskmetrics.llm.personal_data import KINDS, find_personal_data
from deskmetrics.llm.quality import judge_quality
from deskmetrics.llm.repeated_windows import remove_repeated
from deskmetrics.llm.shards import read_shards, write_shards
from deskmetrics.llm.simhash import near_duplicates
from deskmetrics.llm.suffix_index import remove_earlier
from deskmetrics.llm.url_rules import judge_urls
from deskmetrics.storage import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a content-addressed archive and list its records as read back."""
    target = new_run_folder(spark, "page-archive")
    archive.write_archive(_table(spark, folder, "pages"), target)
    records = archive.read_records(spark, target, with_payload=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its 35-word windows that occur elsewhere."""
    kept = remove_repeated(_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the fixed patterns' kinds, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def earlier_copies(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    kept = remove_earlier(_table(spark, folder, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, reworded ones included."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into power-of-two training sequences of at most 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), longest=2048)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards in training order and list their slots: where each is and what it holds."""
    target = new_run_folder(spark, "token-shards")
    slots = write_shards(_table(spark, folder, "documents"), target)
    written = read_shards(spark, target).select("shard", "byte_offset", F.crc32("ids").alias("ids_crc32"))
    return slots.join(written, ["shard", "byte_offset"], "left").select("slot", "shard", "byte_offset", "documents", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    return judge_quality(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by listed rules and by rules mined from pages labelled as poor."""
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("blocked"))
    return judge_urls(_table(spark, folder, "pages"), labels)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), best=20)


def predicted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by the labels of similar documents; a fifth of the labels is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = score_by_neighbours(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
