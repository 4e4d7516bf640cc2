"""Content-addressed web archive: each payload is stored once, under its SHA-256 digest.

An archive is a folder with two tables. ``records`` keeps every record's exact WARC
header and the digest of its payload; ``payloads`` keeps each distinct payload once.
Joining them on the digest gives the original records back, headers included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.storage import new_run_folder, write_table

#: Equal payloads of at least this many bytes are kept as one response and its revisits.
SHORTEST_REVISITED = 100

#: The profile of revisits whose payload equals that of an earlier record (WARC 1.1, section 6.7.2).
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(record_type: str, date: str, *more: F.Column) -> F.Column:
    lines = [
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Type: {record_type}"),
        F.concat(F.lit("WARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("record:"), F.col("id").cast("string")), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        # A line break inside a URL would end the header line.
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("about:blank"))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        *more,
        F.concat(F.lit("Content-Length: "), F.when(F.lit(record_type == "revisit"), 0).otherwise(F.col("payload_bytes"))),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    body_column: str = "html",
    captured: dt.datetime | None = None,
) -> None:
    """Write one WARC record per page to the archive ``folder``, which must not exist yet.

    ``captured`` is the UTC time that all records carry as their date; without it, the time of this run.

    Of pages with equal payloads of at least ``SHORTEST_REVISITED`` bytes the one with the
    smallest id is the response and the others revisit it. Shorter payloads are always
    responses. A null body is an empty payload, a null URL becomes the target ``about:blank``,
    other columns are ignored, and an empty table gives an empty archive. Rows that
    repeat an id count as one page when responses are chosen, but keep a record each. Rows
    with a null id are never revisited; they revisit a page with an id if there is one.
    """
    payload = F.encode(F.coalesce(F.col(body_column), F.lit("")), "UTF-8")
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    digests = source.select("id", "url", F.sha2("payload", 256).alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"))

    # Only payloads that several rows share need a first one. They are stored before the join, so that adaptive
    # execution can split a payload that very many pages have: it only does so if both sides come from a plain scan.
    shared = digests.where(F.col("payload_bytes") >= SHORTEST_REVISITED).groupBy("payload_digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    firsts = write_table(shared.where("n > 1").drop("n"), new_run_folder(pages.sparkSession, "shared-payloads"))
    revisits = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    date = (captured or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    refers = F.concat(F.lit("WARC-Refers-To: <urn:record:"), F.col("first_id").cast("string"), F.lit(">"))
    digests.join(firsts, "payload_digest", "left").select(
        "id", "payload_digest", "payload_bytes",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first_id")).alias("refers_to"),
        F.when(revisits, _header("revisit", date, F.lit(f"WARC-Profile: {SAME_PAYLOAD}"), refers)).otherwise(_header("response", date)).alias("header"),
    ).write.parquet(f"{folder}/records")

    # One copy of each payload: equal ones meet on their digest, with one row per task and digest at most.
    bodies = source.select(F.sha2("payload", 256).alias("payload_digest"), "payload")
    bodies.dropDuplicates(["payload_digest"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads with their length; a payload that doesn't match its digest fails the read."""
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("payload_digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_digest")))
    return stored.select(
        F.when(intact, F.col("payload_digest")).otherwise(damaged.cast("string")).alias("payload_digest"),
        "payload", F.length("payload").cast("long").alias("stored_bytes"),
    )


def read_records(spark: SparkSession, folder: str, *, with_payload: bool = True) -> DataFrame:
    """Every record of the archive: id, payload_bytes, payload_digest, record_type, refers_to, header.

    Length and digest are those of the stored payload, checked on reading. ``with_payload``
    adds the payload itself; revisits get that of the response they refer to.
    """
    payloads = read_payloads(spark, folder)
    payloads = payloads if with_payload else payloads.drop("payload")
    records = spark.read.parquet(f"{folder}/records").drop("payload_bytes")
    return records.join(payloads, "payload_digest").select(
        "id", F.col("stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "header",
        *(["payload"] if with_payload else []),
    )


def whole_records(spark: SparkSession, folder: str) -> DataFrame:
    """``id`` and ``record``, the bytes of each WARC record: header, block (none for revisits) and closing line breaks.

    The records written one after another are a WARC file.
    """
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return read_records(spark, folder).select("id", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))
