"""Allow or block URLs by listed host rules and by rules mined from labelled pages.

FP-growth finds combinations of URL tokens (parts of the host, segments of the path)
that come with blocked pages. Combinations with enough support and confidence become
rules. An inverted index from each rule's rarest token finds the rules that a URL may
satisfy, so a URL is compared with few rules however many there are.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (verdict, host and path): a rule holds for its host and all subdomains below its path.
LISTED_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

_BLOCKED = "label=block"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    there = F.coalesce(F.instr(F.col(url), "://"), F.lit(0))
    rest = F.when(there > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def listed_rule(rules=LISTED_RULES) -> tuple[F.Column, F.Column]:
    """The longest listed rule that fits ``host`` and ``path``, and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda item: len(item[1])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def url_tokens() -> F.Column:
    """Distinct tokens of ``host`` and ``path``: every domain suffix of the host and every path segment."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    segments = F.transform(F.filter(F.split("path", "/"), lambda part: part != ""), lambda part: F.concat(F.lit("path="), part))
    return F.array_distinct(F.concat(suffixes, segments))


def mine_rules(labelled: DataFrame, *, min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that come with blocked pages.

    ``labelled`` has ``tokens`` and a boolean ``blocked``. Returns ``antecedent`` (array of
    tokens), ``confidence`` and ``support``. Support bounds the number of rules: at most
    1 / ``min_support`` tokens of a kind can reach it, whatever the number of pages.
    """
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(_BLOCKED))).otherwise(F.col("tokens"))
    baskets = labelled.where("blocked IS NOT NULL").select(items.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED)))
    return rules.select("antecedent", "confidence", "support")


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    rules=LISTED_RULES,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Judge every page's URL: the longest listed rule decides, else the mined rules do.

    ``labels`` holds the id column and a boolean ``blocked`` for some pages; null labels
    don't count. Returns the id column, ``host``, ``path``, ``rule`` (the listed rule or
    null), ``verdict`` (``allow`` or ``block``) and ``confidence`` of the mined rule that
    blocks, if one does. A URL that no rule fits is allowed. Null URLs have an empty host
    and path. Repeated rows are kept, other columns are ignored, and empty tables are fine.
    """
    parts = with_url_parts(pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")))
    rule, verdict = listed_rule(rules)
    parts = parts.select("id", "host", "path", rule.alias("rule"), verdict.alias("listed"), url_tokens().alias("tokens"))

    known = labels.select(F.col(id_column).alias("id"), "blocked").where("blocked IS NOT NULL").dropDuplicates(["id"])
    mined = mine_rules(parts.join(known, "id"), min_support=min_support, min_confidence=min_confidence)

    # The index: each rule under the token of it that the fewest rules use, verified in full on the URL.
    uses = mined.select(F.explode("antecedent").alias("token")).groupBy("token").count()
    entries = mined.withColumn("token", F.explode("antecedent")).join(uses, "token")
    index = entries.groupBy("antecedent", "confidence").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    open_urls = parts.where("listed IS NULL").select("host", "path", "tokens").dropDuplicates(["host", "path"])
    hits = open_urls.withColumn("token", F.explode("tokens")).join(index, "token")
    hits = hits.where(F.size(F.array_except("antecedent", "tokens")) == 0)
    blocked = hits.groupBy("host", "path").agg(F.max("confidence").alias("confidence"))

    return parts.join(blocked, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("listed", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("confidence")).alias("confidence"),
    )
