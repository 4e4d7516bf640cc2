"""Find and mask personal data: fixed patterns, and a span classifier trained by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. Beyond them,
tokens that hold a digit, and tokens that a word such as "password" and a colon or an equals
sign introduce, are candidates for credentials and other private numbers. Labelers vote on each: one by the token's shape, one by a gazetteer of words that introduce such
data, one by the surrounding characters, one by how random it looks. Expectation-maximisation
estimates from all votes how reliable each labeler is; its verdicts train a logistic model
on the token's features, which decides about every candidate.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.texts import slices
from deskmetrics.storage import new_run_folder, write_table

KINDS = ("email", "ip", "card", "phone", "secret", "number")

#: Words that introduce credentials and private numbers, in the languages of the corpora.
GAZETTEER = (
    "account", "card", "contraseña", "iban", "id", "key", "konto", "login", "passport", "password",
    "passwort", "phone", "pin", "secret", "tel", "telefon", "teléfono", "token", "user",
)

SPAN = "struct<kind: string, start: int, end: int>"
_CANDIDATE = "struct<kind: string, start: int, end: int, votes: string, features: string>"

_DIGIT = re.compile(r"[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ENDS_TOKEN = frozenset(" \t\n\r\x0b\x0c\"'=:;,()<>|[]{}")
_TOKEN_REST = re.compile(r"[^\s\"'=:;,()<>|\[\]{}]*")
_KEY_SHAPE = re.compile(r"[A-Z]{4}[0-9A-Z]{16}|(?=[0-9]*[a-f])[0-9a-f]{16,}|[0-9]{3}[-.][0-9]{3,4}[-.]?[0-9]{0,4}")
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT_OR_SIGN = re.compile(r"[0-9=:]")
_BEFORE_VALUE = re.compile(r"[\s\"'=:<>]*")


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns' matches in order of their start, then of ``KINDS``."""
    found = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_DIGIT.findall(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _describe(text: str, start: int, end: int) -> tuple[str, str]:
    """The labelers' votes (+ private, - harmless, 0 abstain) and the token's features."""
    token, before = text[start:end], text[max(0, start - 24) : start]
    digits, letters = len(_DIGIT.findall(token)), sum(c.isalpha() for c in token)
    introduced = before.rstrip()[-1:] in ("=", ":") or before[-1:] in ("=", ":", '"', "'")
    words = [word.lower() for word in _WORD.findall(before)[-2:]]
    distinct = len(set(token))
    votes = (
        "+" if _KEY_SHAPE.fullmatch(token) else "-" if len(token) < 6 or digits > 12 and not letters else "0",  # long numbers that fail as cards
        "+" if any(word in GAZETTEER for word in words) else "0",
        "+" if introduced else "-" if digits < 5 else "0",
        "+" if distinct >= 9 and digits >= 3 and letters else "-" if distinct <= 4 else "0",
    )
    features = (min(len(token) // 4, 5), 4 * digits // max(1, len(token)), int(letters > 0), int(introduced), min(distinct // 3, 4))
    return "".join(votes), ",".join(map(str, features))


def _introduced(text: str, sign: int) -> int | None:
    """Where the value starts that a gazetteer word and the ``=`` or ``:`` at ``sign`` introduce."""
    before = text[max(0, sign - 24) : sign].rstrip(" \t\"'")
    words = _WORD.findall(before)
    if words and before.endswith(words[-1]) and words[-1].lower() in GAZETTEER:
        return _BEFORE_VALUE.match(text, sign).end()
    return None


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str, str]]:
    """Tokens with a digit or an introduction that no fixed pattern covers, with votes and features."""
    found, free, spans = [], 0, sorted((start, end) for _, start, end in taken)
    hit, next_span = _DIGIT_OR_SIGN.search(text), 0
    while hit:
        start = hit.start()
        if hit[0] in "=:":
            value = _introduced(text, start)
            end = start if value is None else _TOKEN_REST.match(text, value).end()
            if value is None or end == value or _DIGIT.search(text, value, end):  # tokens with a digit are found by it
                hit = _DIGIT_OR_SIGN.search(text, start + 1)
                continue
            start = value
        else:
            while start > free and text[start - 1] not in _ENDS_TOKEN:
                start -= 1
            end = _TOKEN_REST.match(text, hit.start()).end()
        while next_span < len(spans) and spans[next_span][1] <= start:
            next_span += 1
        if next_span == len(spans) or spans[next_span][0] >= end:
            kind = "secret" if hit[0] in "=:" or any(c.isalpha() for c in text[start:end]) else "number"
            found.append((kind, start, end, *_describe(text, start, end)))
        else:
            end = max(end, spans[next_span][1])
        free = end
        hit = _DIGIT_OR_SIGN.search(text, end)
    return found


class SpanModel:
    """Decides about candidates by their features."""

    def __init__(self, weights: np.ndarray | None):
        self.weights = weights

    @staticmethod
    def _inputs(features: str) -> np.ndarray:
        length, digits, letters, introduced, distinct = map(int, features.split(","))
        inputs = np.zeros(21)
        inputs[[0, 1 + length, 7 + digits, 12 + letters, 14 + introduced, 16 + distinct]] = 1
        return inputs

    def accepts(self, features: str) -> bool:
        return self.weights is not None and float(self._inputs(features) @ self.weights) > 0

    @classmethod
    def train(cls, patterns: list[tuple[str, str, int]], rounds: int = 50) -> SpanModel:
        """Train on (votes, features, count); their number is bounded by the kinds of votes and features."""
        if not patterns:
            return cls(None)
        counts = np.array([n for _, _, n in patterns], dtype=float)
        votes = np.array([["-0+".index(v) for v in pattern] for pattern, _, _ in patterns])
        # Outcome shares (harmless, abstain, private) of every labeler for harmless and for private tokens.
        start = np.array([[0.4, 0.55, 0.05], [0.05, 0.35, 0.6]])
        share, prior = np.repeat(start[:, None, :], votes.shape[1], axis=1), 0.5
        for _ in range(rounds):
            logs = np.log(share[:, np.arange(votes.shape[1]), votes]).sum(axis=2) + np.log([[1 - prior], [prior]])
            private = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
            prior = (counts @ private + 5) / (counts.sum() + 10)
            for kind, weight in enumerate((counts * (1 - private), counts * private)):
                for labeler in range(votes.shape[1]):
                    mass = np.bincount(votes[:, labeler], weight, 3) + 20 * start[kind]
                    share[kind, labeler] = mass / mass.sum()
        inputs = np.array([cls._inputs(features) for _, features, _ in patterns])
        weights = np.zeros(inputs.shape[1])
        for _ in range(30):  # Newton's method with a ridge
            guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (counts * (private - guess)) - weights
            bend = (inputs * (counts * guess * (1 - guess))[:, None]).T @ inputs + np.eye(len(weights))
            weights += np.linalg.solve(bend, slope)
        return cls(weights)


def scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document ``id``, ``base`` spans and ``candidates`` with their votes and features."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def work(batches):
        kinds = [_arrow_type(SPAN), _arrow_type(_CANDIDATE)]
        for batch in slices(batches, "text", 1 << 22):
            rows = [(base := base_spans(text), candidates(text, base)) for text in (t.as_py() or "" for t in batch["text"])]
            columns = [[[dict(zip(("kind", "start", "end", "votes", "features"), span)) for span in row[i]] for row in rows] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, columns, kinds)], ["id", "base", "candidates"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(work, f"id {id_type}, base array<{SPAN}>, candidates array<{_CANDIDATE}>")


def _arrow_type(struct: str) -> pa.DataType:
    """The Arrow type of an array of the spans above."""
    fields = [part.split(": ") for part in struct[len("struct<") : -1].split(", ")]
    return pa.list_(pa.struct([(name, pa.int32() if kind == "int" else pa.string()) for name, kind in fields]))


def train_model(scanned: DataFrame) -> SpanModel:
    """Train the span classifier on the vote and feature patterns of all candidates."""
    found = scanned.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count()
    return SpanModel.train(sorted((row["votes"], row["features"], row["count"]) for row in found.collect()))


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the ``base`` spans of the fixed patterns and all ``spans``, those of the classifier included.

    Spans give kind, start and end in characters, ordered by start and kind. A null or empty
    text has none. Repeated rows and null ids are kept, other columns are ignored, and an
    empty table gives no rows.
    """
    scanned = write_table(scan(docs, id_column, text_column), new_run_folder(docs.sparkSession, "personal-data"))
    model = train_model(scanned)
    patterns = [row["features"] for row in scanned.select(F.explode("candidates.features").alias("features")).distinct().collect()]
    accepted = [features for features in patterns if model.accepts(features)]
    added = F.filter("candidates", lambda c: c["features"].isin(accepted)) if accepted else F.slice("candidates", 1, 0)
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        F.concat("base", F.transform(added, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.select(F.col("id").alias(id_column), "base", spans.alias("spans"))


def mask(text: str, model: SpanModel) -> str:
    """The text with every span replaced by its kind in square brackets; overlapping spans become one."""
    base = base_spans(text)
    spans = sorted([(a, b, kind) for kind, a, b in base] + [(a, b, kind) for kind, a, b, _, features in candidates(text, base) if model.accepts(features)])
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with personal data in their texts masked; all rows and columns stay, nulls too."""
    model, schema = train_model(scan(docs, id_column, text_column)), docs.schema

    def work(batches):
        for batch in slices(batches, text_column, 1 << 22):
            texts = [None if text is None else mask(text, model) for text in batch[text_column].to_pylist()]
            at = batch.schema.get_field_index(text_column)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(work, schema)
