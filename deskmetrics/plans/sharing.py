"""A copy of the journal that can be given away: users become keyed tokens, free text stays behind."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics import config as codes
from deskmetrics.functions.xml import with_targets

_BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_tokens(values: DataFrame, secret: bytes, **tokens: str) -> DataFrame:
    """``values`` plus, per keyword, the HMAC-SHA-256 of the named text column in lower-case hexadecimal digits.

    Two nested hashes with built-in functions. The padded keys reach the executors as a scalar
    subquery, so that plans and event logs don't show them. Null stays null.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    keys = values.sparkSession.createDataFrame(pads, "inner_key BINARY, outer_key BINARY")
    inner, outer = keys.select("inner_key").scalar(), keys.select("outer_key").scalar()

    def token(text: str) -> Column:
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(F.col(text), "UTF-8")), 256))), 256)

    return values.withColumns({name: token(text) for name, text in tokens.items()})


def pseudonymised_journal(journal: DataFrame, secret: bytes) -> DataFrame:
    """One row per journal entry with its role, and tokens for the acting user and the user forwarded to.

    A user has the same token in both columns and in every run with the same ``secret``; without
    the secret no token can be computed from a user id. Payloads, and with them subjects and
    bodies of e-mails, are left out. Ids are compared without regard to case.
    """
    targeted = (*codes.ROLE_EVENT_ACTIONS, codes.FORWARD_TO_USER)
    slim = journal.select(
        "id", "object_id", "created_at", "action", "creator", F.when(F.col("action").isin(*targeted), F.col("solution_params")).alias("solution_params")
    )
    action = F.col("action")
    role = F.when(action.isin(*codes.ROLE_FROM_SECOND_FRAGMENT), F.col("fragment_2")).when(action.isin(*codes.ROLE_FROM_FIRST_FRAGMENT), F.col("fragment_1"))
    user = F.when(action == codes.FORWARD_TO_USER, F.col("fragment_1")).when(action == codes.FORWARD_TO_ROLE_AND_USER, F.col("fragment_2"))
    named = with_targets(slim).select("id", "object_id", "created_at", "action", role.alias("role_id"), "creator", user.alias("_user"))
    entries = named.groupBy("id").agg(F.min(F.struct(*named.columns[1:])).alias("_e")).select("id", "_e.*")
    return keyed_tokens(entries, secret, agent="creator", target_user="_user").drop("creator", "_user")
