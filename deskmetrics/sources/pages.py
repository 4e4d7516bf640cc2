"""Landed pages of the paged ticket export.

A run of the export fetches pages 0, 1, 2, ... of a date window, each a JSON
array of ticket records, until a page comes back empty. One stored row holds
one page: ``(batch_id, page, fetched_at, range_start, range_end, body)``, with
a null body when the call failed.

The paged fetch stops at the first empty or failed page, so a failed page
silently cuts the run short; :func:`page_cutoff` reproduces that and
:func:`load_audit` reports it. All of this runs on executors; only
:func:`field_names` brings the (small) list of field names to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def element_count(body: Column) -> Column:
    """Elements of a page's JSON array; null when the body is anything else, as an array with text after it."""
    # Inside another array a valid body is exactly one element.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(alone, F.json_array_length(body))


def elements(body: Column) -> Column:
    """The page's elements as structs of their JSON text ``record`` and ``is_object``; null for other bodies."""

    def element(text: Column, value: Column) -> Column:
        kind = F.schema_of_variant(value)
        # Plain parsing drops the quotes of strings but keeps the key order of objects.
        record = F.when(kind == "STRING", F.to_json(value)).otherwise(F.coalesce(text, F.lit("null")))
        return F.struct(record.alias("record"), F.coalesce(kind.startswith("OBJECT"), F.lit(False)).alias("is_object"))

    both = F.zip_with(F.from_json(body, "array<string>"), F.from_json(body, "array<variant>"), element)
    return F.when(element_count(body).isNotNull(), both)


def _positioned(pages: DataFrame) -> DataFrame:
    listed = pages.select("batch_id", "page", F.posexplode(elements(F.col("body"))).alias("pos", "element"))
    return listed.select("batch_id", "page", F.col("pos").cast("int").alias("pos"), "element.record", "element.is_object")


def page_records(pages: DataFrame) -> DataFrame:
    """``(batch_id, page, pos, record)``: one row per array element, repeats kept, no cutoff.

    ``record`` is the element's JSON text: objects compact with key order kept, strings in
    their quotes, a JSON null as ``null``. Null or non-array bodies give no rows.
    """
    return _positioned(pages).drop("is_object")


def page_status(pages: DataFrame) -> DataFrame:
    """Each page once, without its body: ``n_elements`` (null when failed) and a ``failed`` / ``empty`` flag."""
    counted = pages.select("batch_id", "page", element_count(F.col("body")).alias("n_elements"))
    return counted.dropDuplicates(["batch_id", "page"]).withColumns(
        {"failed": F.col("n_elements").isNull(), "empty": F.coalesce(F.col("n_elements") == 0, F.lit(False))}
    )


def stop_pages(status: DataFrame) -> DataFrame:
    """``(batch_id, stop_page, stop_reason)``: the first failed, empty or missing page of each batch.

    A page number is missing when a later page exists but it does not; the
    first such gap is found with an anti-join of ``page + 1`` (and page 0)
    against the pages present, so no batch is gathered into one task.
    """
    present = status.select("batch_id", "page")
    last = present.groupBy("batch_id").agg(F.max("page").alias("last_page"))
    candidates = present.select("batch_id", (F.col("page") + 1).alias("page")).unionByName(
        present.select("batch_id", F.lit(0).alias("page"))
    ).distinct()
    gaps = (
        candidates.join(present, ["batch_id", "page"], "left_anti")
        .join(last, "batch_id")
        .where(F.col("page") < F.col("last_page"))
        .groupBy("batch_id")
        .agg(F.min("page").alias("missing_page"))
    )
    bad = status.where(F.col("failed") | F.col("empty")).groupBy("batch_id").agg(
        F.min(F.struct("page", F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("empty")).alias("why"))).alias(
            "b"
        )
    )
    both = last.select("batch_id").join(bad, "batch_id", "left").join(gaps, "batch_id", "left")
    bad_page = F.col("b.page")
    stop = F.least(bad_page, F.col("missing_page"))
    reason = (
        F.when(stop.isNull(), F.lit(None).cast("string"))
        .when(F.col("missing_page").isNotNull() & ((bad_page.isNull()) | (F.col("missing_page") < bad_page)), F.lit("missing"))
        .otherwise(F.col("b.why"))
    )
    return both.select("batch_id", stop.alias("stop_page"), reason.alias("stop_reason"))


def page_cutoff(pages: DataFrame) -> DataFrame:
    """The pages each run kept: those below its first failed, empty or missing page (all when none),
    unchanged, plus ``stop_page``.
    """
    stops = stop_pages(page_status(pages))
    kept = pages.join(stops, "batch_id", "left").where(F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
    return kept.select(*pages.columns, "stop_page")


def kept_records(pages: DataFrame) -> DataFrame:
    """``(batch_id, page, pos, record)`` of the JSON-object elements of kept pages."""
    return _positioned(page_cutoff(pages)).where("is_object").drop("is_object")


def record_fields(records: DataFrame) -> DataFrame:
    """``(field, rank)``: distinct top-level field names ranked by first sighting
    (smallest batch, page, position, then key position).

    The ranking window runs over the distinct field names only.
    """
    keys = records.select(
        "batch_id", "page", "pos", F.posexplode(F.json_object_keys(F.col("record"))).alias("key_pos", "field")
    )
    first = keys.groupBy("field").agg(F.min(F.struct("batch_id", "page", "pos", "key_pos")).alias("first_seen"))
    return first.select("field", F.row_number().over(Window.orderBy("first_seen")).cast("int").alias("rank"))


def field_names(records: DataFrame) -> list[str]:
    """The distinct field names in first-sighting order (a short list, brought to the driver)."""
    return [r["field"] for r in record_fields(records).orderBy("rank").collect()]


def column_names(fields: list[str], taken: list[str]) -> list[str]:
    """A column name for each field: its own, or with ``_2``, ``_3``, ... added when one that differs
    at most in case is ``taken`` or came earlier."""
    used, names = {name.lower() for name in taken}, []
    for field in fields:
        name, number = field, 1
        while name.lower() in used:
            number += 1
            name = f"{field}_{number}"
        used.add(name.lower())
        names.append(name)
    return names


def expand_records(records: DataFrame, fields: list[str]) -> DataFrame:
    """One string column per field, holding its JSON value as text; null where a record lacks it.

    Strings come unquoted, numbers and booleans as their JSON text, JSON null
    as null. Fields whose names clash are renamed by :func:`column_names`. No
    records give an empty table with the three key columns.
    """
    keys = ["batch_id", "page", "pos"]
    parsed = records.select(*keys, F.from_json(F.col("record"), "map<string,string>").alias("_m"))
    named = zip(fields, column_names(fields, keys))
    return parsed.select(*keys, *[F.col("_m").getItem(field).alias(name) for field, name in named])


def load_audit(pages: DataFrame) -> DataFrame:
    """Per run: pages and records loaded, when, and whether a failed or missing page cut it short."""
    status = page_status(pages)
    stops = stop_pages(status)
    executed = pages.groupBy("batch_id").agg(F.max("fetched_at").alias("executed_at"))
    objects = F.size(F.filter(elements(F.col("body")), lambda element: element["is_object"]))
    counted = pages.select("batch_id", "page", objects.alias("n_objects")).dropDuplicates(["batch_id", "page"])
    kept = status.join(counted, ["batch_id", "page"]).join(stops, "batch_id", "left").where(
        F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))
    )
    loaded = kept.groupBy("batch_id").agg(
        F.count(F.when(F.col("n_elements") > 0, F.lit(1))).alias("pages_fetched"),
        F.sum("n_objects").cast("bigint").alias("rows_fetched"),
    )
    return (
        executed.join(stops, "batch_id", "left")
        .join(loaded, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("pages_fetched", F.lit(0)).cast("bigint").alias("pages_fetched"),
            F.coalesce("rows_fetched", F.lit(0)).cast("bigint").alias("rows_fetched"),
            "executed_at",
            F.coalesce(F.col("stop_reason").isin("failed", "missing"), F.lit(False)).alias("truncated"),
        )
    )
