"""Score texts by the labels of their nearest neighbours in a latent semantic space.

A text's terms are its words and the shapes of its words: letters in capitals, symbols in
words, a word said twice in a row. Weighted by how rare they are in the corpus, they make a
sparse vector, and the leading directions of all texts' vectors make the latent space. Some
thousand labelled texts are sent to every task as latent vectors. Every text is compared with
all of them, and its nearest neighbours vote with the weight of their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.texts import byte_values, mix, slices, span_hashes, utf8, word_spans

#: Hashed words and word shapes that vectors tell apart.
WORDS, SHAPES = 1 << 12, 128
TERMS = WORDS + SHAPES

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# What a word is made of, one bit each: small letters, capitals, digits, symbols, "!", punctuation.
_MADE_OF = np.zeros(256, np.uint8)
for _bit, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!", b".,;:?-_()'\"/")):
    _MADE_OF[list(_characters)] = 1 << _bit
_MADE_OF[128:] = 1
_TWICE = 64


def text_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the share that each term has in it; and its number of words.

    Shapes count double: there are few of them, and they tell more of quality than words.
    """
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets)
    sizes = np.diff(first)
    vectors = np.zeros((len(sizes), TERMS), np.float32)
    if len(starts):
        words = span_hashes(byte_values(_LOWER[data]), starts, ends)
        text = np.repeat(np.arange(len(sizes)), sizes)
        shapes = np.bitwise_or.reduceat(_MADE_OF[data], starts).astype(np.int64)
        shapes[1:] += _TWICE * ((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
        share = (1 / np.maximum(sizes, 1)).astype(np.float32)[text]
        np.add.at(vectors, (text, (words % np.uint64(WORDS)).astype(np.int64)), share)
        np.add.at(vectors, (text, WORDS + shapes), 2 * share)
    return vectors, sizes


def _vector_slices(batches):
    """Slices of at most some hundred texts with their vectors, so that these stay small."""
    for batch in slices(batches, "text", 1 << 20):
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            yield part, *text_vectors(part["text"])


def term_weights(docs: DataFrame, text_column: str) -> np.ndarray:
    """The weight of each term, higher the fewer of all texts hold it."""

    def work(batches):
        seen, texts = np.zeros(TERMS, np.int64), 0
        for _, vectors, sizes in _vector_slices(batches):
            seen, texts = seen + (vectors > 0).sum(axis=0), texts + len(sizes)
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1)), pa.array(np.append(seen[there], texts))], ["term", "n"])

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row["term"]: row["n"] for row in counted.collect()}
    total = counts.pop(-1, 0)
    return np.array([np.log((1 + total) / (1 + counts.get(i, 0))) + 0.1 for i in range(TERMS)], np.float32)


def _weighted(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = vectors * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def latent_directions(docs: DataFrame, text_column: str, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading directions of all texts' weighted vectors, times the weights: terms x dimensions.

    Every text is added to or subtracted from one of 2 x ``dimensions`` sums, drawn by its
    content. Tasks' sums are added up in two steps; the driver decomposes the total, whose
    size does not depend on the corpus.
    """
    rows = 2 * dimensions

    def emit(sums: dict[int, np.ndarray], part: int) -> pa.RecordBatch:
        used = [row for row, values in sums.items() if values.any()]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([part] * len(used), pa.int64()), pa.array([sums[row].tobytes() for row in used], pa.binary())], ["row", "part", "sums"])

    def project(batches):
        sums, part = np.zeros((rows, TERMS), np.float32), 0
        for batch, vectors, _ in _vector_slices(batches):
            drawn = mix(batch["seed"].to_numpy().view(np.uint64))
            signed = _weighted(vectors, weights) * np.where(drawn >> np.uint64(63), 1, -1)[:, None]
            np.add.at(sums, (drawn % np.uint64(rows)).astype(np.int64), signed.astype(np.float32))
            part = part or int(drawn[0] >> np.uint64(1))
        yield emit(dict(enumerate(sums)), part)

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch["row"].to_pylist(), batch["sums"]):
                sums[row] = sums.get(row, 0) + np.frombuffer(values.as_buffer(), np.float32)
        yield emit(sums, 0)

    schema = "row long, part long, sums binary"
    source = docs.select(F.xxhash64(text_column).alias("seed"), F.col(text_column).alias("text"))
    added = source.mapInArrow(project, schema).repartition(F.col("part")).mapInArrow(add, schema).repartition(F.col("row")).mapInArrow(add, schema)
    matrix = np.zeros((rows, TERMS))
    for row in added.collect():
        matrix[row["row"]] += np.frombuffer(row["sums"], np.float32)
    _, strength, directions = np.linalg.svd(matrix, full_matrices=False)
    directions = directions[:dimensions] * (strength[:dimensions, None] > 1e-6 * max(strength[0], 1e-6))
    return (directions * weights).T.astype(np.float32)


def _latent(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    latent = vectors @ directions
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def score_by_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    dimensions: int = 32,
    neighbours: int = 15,
    most_labelled: int = 5_000,
) -> DataFrame:
    """Score every text from 0 to 1: the higher, the likelier its label is 1.

    ``labels`` holds the id column and ``label_column``, 0 or 1, for the texts to learn from;
    give it no row that the scores are later tested on. Of these texts at most
    ``most_labelled`` are used, drawn by a hash of their ids; the terms' weights and the latent
    space come from all texts. Only a text's own content decides its score.

    Returns the id column and ``score``. Null and empty texts, and texts with nothing in common
    with the labelled ones, get the labels' mean, and 0.5 where there are no labels. Rows with a
    null label or id teach nothing, and of several labels for one id the highest counts. Repeated
    rows and rows without an id are scored like others. Other columns are ignored; an empty
    table gives no rows.
    """
    weights = term_weights(docs, text_column)
    directions = latent_directions(docs, text_column, weights, dimensions)

    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def embed(batches):
        for batch, vectors, sizes in _vector_slices(batches):
            latent = _latent(vectors, directions)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([row.tobytes() for row in latent], pa.binary())], ["label", "latent"])

    # Ids may repeat in the texts, so the bound holds for what comes back, too.
    learnt = source.join(known, "id").select("label", "text").mapInArrow(embed, "label double, latent binary").limit(2 * most_labelled).collect()
    label = np.array([row["label"] for row in learnt], np.float32)
    latent = np.array([np.frombuffer(row["latent"], np.float32) for row in learnt], np.float32).reshape(-1, dimensions)
    usual, nearest = float(label.mean()) if len(label) else 0.5, min(neighbours, len(label))

    def vote(batches):
        for batch, vectors, sizes in _vector_slices(batches):
            scores = np.full(len(sizes), usual)
            if nearest:
                cosines = _latent(vectors, directions) @ latent.T
                near = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
                weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 8
                total = weight.sum(axis=1)
                scores = np.where(total > 1e-6, (weight * label[near]).sum(axis=1) / np.maximum(total, 1e-6), usual)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.clip(scores, 0, 1))], [id_column, "score"])

    return source.mapInArrow(vote, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, score double")
