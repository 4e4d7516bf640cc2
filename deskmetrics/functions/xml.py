"""Target identifiers from the XML payload of journal entries.

A payload looks like::

    <parameters>
      <JournalEntryParameterBase><FragmentIds><fragmentId>GUID</fragmentId>...

The first and second ``fragmentId`` in document order are the entry's targets
(a role, a user, or an old and a new role, depending on the action). Fragments
may sit in one ``FragmentIds`` element or in separate parameter elements, and
parameters without fragments may come between them.

Parsing is one permissive ``from_xml`` per payload: malformed, truncated,
empty or plain-text payloads give nulls and the row stays. A fragment whose
text is not a GUID gives null for that position only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.columns import GUID_PATTERN

PAYLOAD_SCHEMA = (
    "JournalEntryParameterBase ARRAY<STRUCT<FragmentIds: ARRAY<STRUCT<fragmentId: ARRAY<STRING>>>>>, "
    "_corrupt_record STRING"
)
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Comments, processing instructions and a document type hold no data and may stand around the root.
_ASIDES = r"(?s)<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>"
# The root must be <parameters>.
_ROOT_PATTERN = r"^\s*<parameters[\s/>]"
# Anything after its end, such as text or a second element, makes the payload malformed.
_TRAILING_PATTERN = r"</parameters\s*>\s*\S|^\s*<parameters(?:\s[^>]*)?/>\s*\S"


def _without_asides(payload: Column) -> Column:
    return F.regexp_replace(payload, _ASIDES, "")


def _parsed(payload: Column) -> Column:
    return F.from_xml(payload, PAYLOAD_SCHEMA, _XML_OPTIONS)


def _fragments(parsed: Column) -> Column:
    """All fragmentId texts of the document in order; entries without fragments are skipped."""
    params = F.filter(parsed["JournalEntryParameterBase"], lambda p: p.isNotNull() & p["FragmentIds"].isNotNull())
    per_param = F.transform(
        params,
        lambda p: F.flatten(
            F.transform(
                F.filter(p["FragmentIds"], lambda f: f.isNotNull() & f["fragmentId"].isNotNull()),
                lambda f: f["fragmentId"],
            )
        ),
    )
    return F.flatten(per_param)


def _has_one_root(document: Column) -> Column:
    return document.rlike(_ROOT_PATTERN) & ~document.rlike(_TRAILING_PATTERN)


def _well_formed(document: Column, parsed: Column) -> Column:
    return _has_one_root(document) & parsed.isNotNull() & parsed["_corrupt_record"].isNull()


def _as_guid(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(GUID_PATTERN), F.lower(trimmed))


def with_targets(df: DataFrame, payload: str = "solution_params", first: str = "fragment_1", second: str = "fragment_2") -> DataFrame:
    """``df`` plus the first and second target GUIDs of its payload column, parsing each payload once.

    Only payloads that mention ``fragmentId`` and open with a ``<parameters``
    root go to the XML parser; every other payload has no targets whatever
    its shape, so long e-mail bodies skip the parser. The parse result is
    held in its own projection: Catalyst does not copy a costly expression
    that is used more than once into later expressions, and filters on the
    targets cannot be pushed below the generator that emits them.
    """
    p = F.col(payload)
    named = df.withColumn("_document", F.when(F.instr(p, "fragmentId") > 0, _without_asides(p)))
    document = F.col("_document")
    parsed = named.withColumn("_xml", F.when(_has_one_root(document), _parsed(document))).drop("_document")
    listed = parsed.withColumn(
        "_frags", F.when(F.col("_xml").isNotNull() & F.col("_xml")["_corrupt_record"].isNull(), _fragments(F.col("_xml")))
    ).drop("_xml")
    first_text = F.try_element_at(F.col("_frags"), F.lit(1))
    second_text = F.try_element_at(F.col("_frags"), F.lit(2))
    targets = F.struct(_as_guid(first_text).alias(first), _as_guid(second_text).alias(second))
    # The targets leave through a one-row generator: filters on them stay above it
    # instead of being pushed down with a copy of the parser.
    keep = [F.col(c) for c in listed.columns if c != "_frags"]
    return listed.select(*keep, F.inline(F.array(targets)))


def payload_problem(payload: Column, needs_first: Column, needs_second: Column) -> Column:
    """Why a payload yields no usable target: the first applicable of
    ``null_payload``, ``malformed``, ``missing_target`` and ``not_guid``; null when usable.
    """
    document = _without_asides(payload)
    parsed = _parsed(document)
    frags = _fragments(parsed)
    f1 = F.try_element_at(frags, F.lit(1))
    f2 = F.try_element_at(frags, F.lit(2))
    missing = (needs_first & f1.isNull()) | (needs_second & f2.isNull())
    bad = (needs_first & ~F.coalesce(F.trim(f1).rlike(GUID_PATTERN), F.lit(False))) | (
        needs_second & ~F.coalesce(F.trim(f2).rlike(GUID_PATTERN), F.lit(False))
    )
    return (
        F.when(payload.isNull() | (payload == ""), F.lit("null_payload"))
        .when(~_well_formed(document, parsed), F.lit("malformed"))
        .when(missing, F.lit("missing_target"))
        .when(bad, F.lit("not_guid"))
    )
