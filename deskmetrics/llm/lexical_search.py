"""Ranked search of whole texts by their terms, pruned by hashed max-sketches.

What a term adds to a document's score is its impact. Each document's impacts fold into a
short row of cells, chosen by the terms' hashes, and a cell keeps the largest impact that
falls into it. A query adds up the cells of its terms: never less than the true score. So
documents are scored exactly in falling order of that bound, and a search stops as soon as
the next bound is below the lowest score that still ranks.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.texts import slices, utf8, word_hashes

# Terms are runs of letters, digits and characters outside ASCII; other bytes count as gaps.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _first, _last, _to in (("0", "9", "0"), ("a", "z", "a"), ("A", "Z", "a")):
    _FOLD[ord(_first) : ord(_last) + 1] = np.arange(ord(_last) - ord(_first) + 1) + ord(_to)

_DOCUMENTS, _ALL_TERMS = -1, -2


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' terms, A to Z in lower case, and each text's first term among them."""
    data, offsets = utf8(column)
    return word_hashes(_FOLD[data], offsets)


class Queries:
    """Query texts as positions in their common, ascending vocabulary of term hashes."""

    def __init__(self, texts: list[str]):
        hashes, self.first = text_terms(pa.array(texts, pa.string()))
        self.vocabulary, self.terms = np.unique(hashes, return_inverse=True)

    def found(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' distinct vocabulary terms: text, term and number of occurrences, ascending."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        hit = np.flatnonzero(self.vocabulary[at] == hashes)
        text = np.searchsorted(first, hit, side="right") - 1
        pairs, times = np.unique(text * len(self.vocabulary) + at[hit], return_counts=True)
        return pairs // len(self.vocabulary), pairs % len(self.vocabulary), times


def corpus_counts(docs: DataFrame, text_column: str, queries: Queries) -> dict[int, int]:
    """In how many texts each vocabulary term occurs; the number of texts with terms and of all terms."""

    def work(batches):
        seen, texts, terms = np.zeros(len(queries.vocabulary), np.int64), 0, 0
        for batch in slices(batches, "text", 1 << 20):
            hashes, first = text_terms(batch["text"])
            seen += np.bincount(queries.found(hashes, first)[1], minlength=len(seen))
            texts, terms = texts + int((np.diff(first) > 0).sum()), terms + len(hashes)
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(there, [_DOCUMENTS, _ALL_TERMS])), pa.array(np.append(seen[there], [texts, terms]))], ["term", "n"]
        )

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(work, "term long, n long")
    return {row["term"]: row["total"] for row in counted.groupBy("term").agg(F.sum("n").alias("total")).collect()}


def _key(entry: tuple) -> tuple:
    """Highest score first, then ascending ids, those without an id last."""
    score, name = entry
    return -score, name is None, 0 if name is None else name


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    best: int = 20,
    cells: int = 1024,
    items_at_once: int = 5_000,
) -> DataFrame:
    """The ``best`` documents for each item, by the summed impacts of the item's terms.

    A term held by ``df`` of the ``N`` documents with terms weighs
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. Occurring ``tf`` times in a document of
    relative length ``m`` (100 is average, a quarter of it counts) its impact is
    ``w * (10**9 * tf div (1000 * tf + 12 * m))``. Terms that an item repeats count each time.

    Returns ``item_id``, ``rank`` from 1, the id column and ``score``, above 0 only; equal
    scores rank by ascending id, missing ids last. A null or empty text has no terms. Repeated
    documents rank one by one. Equal items count once; items that share an id but not the text
    are ranked separately. Other columns are ignored; no items or no documents give no rows.

    ``cells`` is the width of a sketch and changes speed only. Items are searched
    ``items_at_once`` at a time, which bounds what a task holds, not how many there may be.
    Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"query long, id {docs.schema[id_column].dataType.simpleString()}, score long"
    ranked, names = spark.createDataFrame([], schema), []
    rounds = -(-asked.count() // items_at_once)
    for number in range(rounds):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(rounds)) == number).collect()
        queries = Queries([row["text"] for row in rows])
        if len(queries.vocabulary):
            counts = corpus_counts(docs, text_column, queries)
            ranked = ranked.union(source.mapInArrow(_search(queries, counts, len(names), best, cells), schema))
        names += [(len(names) + i, row["item"]) for i, row in enumerate(rows)]

    # Each task sends its own best; they meet in two steps, so that no item's rows all go to one task.
    order = [F.desc("score"), F.asc_nulls_last("id")]
    some, every = Window.partitionBy("query", "part").orderBy(*order), Window.partitionBy("query").orderBy(*order)
    parts = ranked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(32))).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    final = parts.withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= best)
    named = spark.createDataFrame(names, f"query long, item {items.schema[item_column].dataType.simpleString()}")
    return final.join(named, "query").select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _search(queries: Queries, counts: dict[int, int], number: int, best: int, cells: int):
    """The work of a task: its ``best`` documents for each query."""
    n_texts, n_terms = counts.get(_DOCUMENTS, 0), counts.get(_ALL_TERMS, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(queries.vocabulary))], np.int64)
    cell = (queries.vocabulary % np.uint64(cells)).astype(np.int64)
    asked = [queries.terms[a:b] for a, b in zip(queries.first[:-1], queries.first[1:])]

    def work(batches):
        ranked, kind = [[] for _ in asked], None
        for batch in slices(batches, "text", 1 << 20):
            hashes, first = text_terms(batch["text"])
            text, term, times = queries.found(hashes, first)
            if not len(text):
                continue
            lengths = np.array([75 + 25 * n * n_texts // n_terms for n in np.diff(first).tolist()], np.int64)
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * lengths[text]))
            pairs, ids, kind = text * len(weight) + term, batch["id"], batch["id"].type
            sketch = np.zeros((cells, batch.num_rows), np.int64)
            np.maximum.at(sketch, (cell[term], text), impact)
            for own, found in zip(asked, ranked):
                bound = sketch[cell[own]].sum(axis=0)
                lowest = found[-1][0] if len(found) == best else 1
                order = np.flatnonzero(bound >= lowest)
                order = order[np.argsort(-bound[order], kind="stable")]
                for start in range(0, len(order), best):
                    some = order[start : start + best]
                    some = some[bound[some] >= (found[-1][0] if len(found) == best else 1)]
                    if not len(some):
                        break
                    wanted = some[:, None] * len(weight) + own
                    at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                    scores = np.where(pairs[at] == wanted, impact[at], 0).sum(axis=1)
                    scored = [(score, ids[i].as_py()) for i, score in zip(some.tolist(), scores.tolist()) if score > 0]
                    found[:] = heapq.nsmallest(best, found + scored, key=_key)
        rows = [(number + i, name, score) for i, found in enumerate(ranked) for score, name in found]
        if rows:
            query, name, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(name, kind), pa.array(score)], ["query", "id", "score"])

    return work
