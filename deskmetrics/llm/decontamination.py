"""Find benchmark items in a corpus, reworded ones included, by latent semantic search.

Passages become TF-IDF vectors over hashed words. A randomised singular value
decomposition, whose products are computed by Spark tasks, gives a latent space in which
every window of every document is compared with every item by cosine. Pairs above a
threshold, and places that repeat an item's opening, are then checked word by word: the longest common subsequence must hold most of
the item, and most of its ending, which is where its answer stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.texts import mix, slices, span_hashes, utf8, word_hashes

#: Number of hashed words that vectors tell apart.
FEATURES = 1 << 14

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and each text's first word among them."""
    data, offsets = utf8(column)
    return word_hashes(_LOWER[data], offsets)


def _passages(first: np.ndarray, count: int, size: int) -> np.ndarray:
    """Where passages of ``size`` words start, counted from the beginning of each text."""
    return np.flatnonzero((np.arange(count) - np.repeat(first[:-1], np.diff(first))) % size == 0)


def passage_counts(docs: DataFrame, text_column: str, passage: int) -> DataFrame:
    """Per task, in how many ``passages`` each hashed ``word`` occurs; word -1 counts all passages."""

    def work(batches):
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in slices(batches, "text", 1 << 20):
            words, first = _words(batch["text"])
            if not len(words):
                continue
            at = _passages(first, len(words), passage)
            number = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(words))))
            pairs = np.sort(number * FEATURES + (words % FEATURES).astype(np.int64))
            pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
            seen += np.bincount(pairs % FEATURES, minlength=FEATURES)
            total += len(at)
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1).astype(np.int32)), pa.array(np.append(seen[there], total))], ["word", "passages"])

    return docs.select(F.col(text_column).alias("text")).mapInArrow(work, "word int, passages long")


def latent_vectors(docs: DataFrame, id_column: str, text_column: str, passage: int, weights: np.ndarray, dimensions: int, parts: int = 16) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix of all passages, times the word weights.

    The matrix is multiplied by random signs from the left: every passage is added to or
    subtracted from one of 2 x ``dimensions`` rows, drawn by its document's id and its place.
    Tasks add up their passages, ``parts`` further tasks add up those sums row by row, and the
    driver decomposes the total, whose size is fixed.
    """
    width = 2 * dimensions

    def project(batches):
        sums = np.zeros(width * FEATURES, np.float32)
        for batch in slices(batches, "text", 1 << 20):
            words, first = _words(batch["text"])
            if not len(words):
                continue
            at = _passages(first, len(words), passage)
            text, sizes = np.searchsorted(first, at, side="right") - 1, np.diff(np.append(at, len(words)))
            seeds = batch["seed"].to_numpy().view(np.uint64)[text]
            drawn = mix(seeds + mix((at - first[text]).astype(np.uint64)))
            word = (words % FEATURES).astype(np.int64)
            value = weights[word]
            sign = np.where(drawn >> np.uint64(63), 1, -1) / np.sqrt(np.add.reduceat(value**2, at))
            row = (drawn % np.uint64(width)).astype(np.int64) * FEATURES
            np.add.at(sums, np.repeat(row, sizes) + word, value * np.repeat(sign.astype(np.float32), sizes))
        yield from rows(dict(enumerate(sums.reshape(width, FEATURES))))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch["row"].to_pylist(), batch["sums"]):
                sums[row] = sums.get(row, 0) + np.frombuffer(values.as_buffer(), np.float32)
        yield from rows(sums)

    def rows(sums: dict[int, np.ndarray]):
        used = [row for row, values in sums.items() if values.any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([sums[row].tobytes() for row in used], pa.binary())], ["row", "sums"])

    source = docs.select(F.xxhash64(id_column).alias("seed"), F.col(text_column).alias("text"))
    added = source.mapInArrow(project, "row int, sums binary").repartition(parts, "row").mapInArrow(add, "row int, sums binary")
    matrix = np.zeros((width, FEATURES))
    for row in added.collect():
        matrix[row["row"]] = np.frombuffer(row["sums"], np.float32)
    squares, left = np.linalg.eigh(matrix @ matrix.T)
    squares, left = squares[-dimensions:], left[:, -dimensions:]
    there = squares > 1e-9 * max(squares[-1], 1e-9)
    right = matrix.T @ (left * np.where(there, 1 / np.sqrt(np.where(there, squares, 1)), 0))
    return (right * weights[:, None]).astype(np.float32)


class Items:
    """Benchmark items as latent vectors and as word masks for common subsequences."""

    def __init__(self, rows: list[tuple], vectors: np.ndarray, ending: int):
        words, first = _words(pa.array([text for _, text in rows], pa.string()))
        self.ids = [item for item, _ in rows]
        self.words = [words[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        self.latent = np.array([vectors[[w % FEATURES for w in own]].sum(axis=0) for own in self.words], np.float32)
        self.latent /= np.maximum(np.linalg.norm(self.latent, axis=1, keepdims=True), 1e-9)
        self.holds = np.zeros((len(rows), FEATURES), bool)
        for holds, own in zip(self.holds, self.words):
            holds[[w % FEATURES for w in own]] = True
        self.sizes = np.array([len(own) for own in self.words])
        self.masks = [self._mask(own) for own in self.words]
        self.endings = [self._mask(own[-ending:]) for own in self.words]
        # Up to eight words of each item by their number and hash, without the first and last word, which may touch other text.
        self.openings: dict[int, dict[int, list[int]]] = {}
        for j, own in enumerate(self.words):
            inner = np.array((own[1:-1] or own)[:8], np.uint64)
            key = int(span_hashes(inner, np.array([0]), np.array([len(inner)]))[0])
            self.openings.setdefault(len(inner), {}).setdefault(key, []).append(j)

    @staticmethod
    def _mask(words: list[int]) -> tuple[int, dict[int, int]]:
        places: dict[int, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        return len(words), places

    def copies(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Where an item's opening stands word by word, and the item."""
        found = []
        for size, openings in self.openings.items():
            start = np.arange(max(0, len(words) - size + 1))
            hashes = span_hashes(words, start, start + size)
            marked = np.zeros(1 << 16, bool)
            marked[[key & 0xFFFF for key in openings]] = True
            at = np.flatnonzero(marked[hashes & np.uint64(0xFFFF)])
            found += [(place, j) for place, key in zip(at.tolist(), hashes[at].tolist()) for j in openings.get(key, ())]
        return found

    @staticmethod
    def common(mask: tuple[int, dict[int, int]], passage: list[int]) -> float:
        """The share of the mask's words in its longest common subsequence with the passage."""
        size, places = mask
        full = rest = (1 << size) - 1
        for word in passage:
            if word in places:
                hit = rest & places[word]
                rest = ((rest + hit) | (rest - hit)) & full
        return (size - rest.bit_count()) / size


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    passage: int = 32,
    stride: int = 8,
    dimensions: int = 128,
    least_cosine: float = 0.3,
    least_common: float = 0.7,
    ending: int = 6,
    least_ending: float = 0.5,
    items_at_once: int = 2_000,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, reworded or not.

    Returns the id column, ``item_id``, ``cosine`` of the best window, ``common`` (share of
    the item's words in the longest common subsequence) and ``ending`` (the same for its last
    ``ending`` words). Word counts, the latent space and the search cover all passages of all
    documents. Places that repeat an item's opening word by word are checked whatever their
    cosine, so exact copies are always found. Items are searched ``items_at_once`` at a time, so
    their number is not bounded. Null and empty texts and items match nothing; repeated rows and
    null ids give a pair each; other columns are ignored.
    """
    if passage % stride:
        raise ValueError("passage must be a multiple of stride")
    counts = passage_counts(docs, text_column, passage).groupBy("word").agg(F.sum("passages").alias("n"))
    counted = {row["word"]: row["n"] for row in counts.collect()}
    total = counted.pop(-1, 0)
    weights = np.full(FEATURES, np.log(1 + total), np.float32)
    for word, n in counted.items():
        weights[word] = np.log((1 + total) / (1 + n))
    weights = weights**2 + 1e-3  # squared, so that common words don't make unrelated passages alike
    # One more row, of zeros, for places that hold no word.
    vectors = np.pad(latent_vectors(docs, id_column, text_column, passage, weights, dimensions), ((0, 1), (0, 0)))

    texts = benchmark.select(F.col(item_column).alias("item"), F.col("text")).where("text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    rounds = max(1, -(-texts.count() // items_at_once))
    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, `{item_column}` {benchmark.schema[item_column].dataType.simpleString()}, cosine double, common double, ending double"
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item_type = pa.int64() if benchmark.schema[item_column].dataType.simpleString() == "bigint" else None
    found = None
    for number in range(rounds):
        rows = [tuple(row) for row in texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(rounds)) == number).collect()]
        items = Items(rows, vectors, ending) if rows else None

        def search(batches, items=items):
            for batch in slices(batches, "text", 1 << 19):
                words, first = _words(batch["text"])
                if items is None or not len(words):
                    continue
                features = (words % FEATURES).astype(np.int64)
                at = _passages(first, len(words), stride)
                text = np.searchsorted(first, at, side="right") - 1
                # A stride that its text cuts short is filled up with the word of no weight.
                place = at[:, None] + np.arange(stride)
                strides = np.append(features, np.full(stride, FEATURES))[place]
                strides[place >= np.append(at[1:], len(words))[:, None]] = FEATURES
                sums = vectors[strides[:, 0]]
                for step in range(1, stride):
                    sums += vectors[strides[:, step]]
                # A window is the sum of the next passage / stride strides of its text.
                window = sums.copy()
                for ahead in range(1, passage // stride):
                    same = text[ahead:] == text[:-ahead]
                    window[:-ahead][same] += sums[ahead:][same]
                window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)
                cosines = window @ items.latent.T
                features = np.append(features, np.zeros(passage, np.int64))
                near, item = np.nonzero(cosines >= least_cosine)
                # A window that lacks most of the item's words can't hold them in order either.
                shared = np.zeros(len(near), np.int32)
                for step in range(passage):
                    shared += items.holds[item, features[at[near] + step]]
                enough = 2 * shared >= np.minimum(items.sizes[item], passage)
                pairs = set(zip(near[enough].tolist(), item[enough].tolist()))
                pairs.update((int(np.searchsorted(at, place, side="right")) - 1, j) for place, j in items.copies(words))
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for i, j in sorted(pairs):
                    own, size = int(text[i]), len(items.words[j])
                    around = words[max(first[own], at[i] - size) : min(first[own + 1], at[i] + passage + size)].tolist()
                    common = items.common(items.masks[j], around)
                    if common >= least_common and (end := items.common(items.endings[j], around)) >= least_ending:
                        best[own, int(j)] = max(best.get((own, int(j)), (0.0, 0.0, 0.0)), (float(cosines[i, j]), common, end))
                if best:
                    numbers = list(zip(*best.values()))
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array([own for own, _ in best])), pa.array([items.ids[j] for _, j in best], item_type), *map(pa.array, numbers)],
                        [id_column, item_column, "cosine", "common", "ending"],
                    )

        pairs = source.mapInArrow(search, schema)
        found = pairs if found is None else found.union(pairs)
    return found
