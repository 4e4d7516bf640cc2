"""Remove byte strings that an earlier document already holds, with sparse suffix arrays.

Not every suffix is indexed: within each stretch of the wanted length one is chosen by
its own first bytes, so equal strings choose the same one. The chosen suffixes of a batch,
sorted by hashes of what they begin with, are its suffix array; equal beginnings lie side
by side. Each hash range keeps a family of such arrays: a new batch joins as the smallest
level, and levels of equal size merge into the next larger one, so each entry is merged a
logarithmic number of times. Batches are merge-scanned against the levels for matches.

All strings around a chosen suffix form a segment. A segment that a smaller document holds
in full is settled at once. Where segments share a suffix but differ further out, their
single strings are indexed in a second round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from deskmetrics.llm.blocks import pack_sorted, range_slices, store_blocks, unpack, unpack_sorted, with_answers
from deskmetrics.llm.texts import byte_values, mix, span_hashes

_ASKED = "range int, round int, block long, keys binary, more binary, documents binary"
_ANSWERED = "range int, round int, block long, bits binary"
_LAST = np.iinfo(np.int64).max


def _pack(values: np.ndarray, width: int = 8) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes())


def _unpack(packed: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.reshape(-1).view("<u8")


class Levels:
    """Sorted arrays of keys, each with the smallest value seen, in levels of growing size."""

    def __init__(self, fan_out: int = 4):
        self.fan_out = fan_out
        self.levels: list[list[tuple[np.ndarray, np.ndarray]]] = []

    @staticmethod
    def _merged(arrays: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (np.concatenate(column) for column in zip(*arrays))
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.minimum.reduceat(values, first) if len(first) else values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch; as soon as ``fan_out`` arrays share a level they merge into one of the next."""
        arrays, depth = self._merged([(keys, values)]), 0
        while True:
            if depth == len(self.levels):
                self.levels.append([])
            self.levels[depth].append(arrays)
            if len(self.levels[depth]) < self.fan_out:
                return
            arrays, self.levels[depth] = self._merged(self.levels[depth]), []
            depth += 1

    def smallest(self, keys: np.ndarray) -> np.ndarray:
        """The smallest value of each key over all levels; every key must have been added."""
        best = None
        for level_keys, values in (array for level in self.levels for array in level):
            if not len(level_keys):
                continue
            at = np.minimum(np.searchsorted(level_keys, keys), len(level_keys) - 1)
            found = np.where(level_keys[at] == keys, values[at], np.iinfo(values.dtype).max)
            best = found if best is None else np.minimum(best, found)
        return keys[:0].astype(np.int64) if best is None else best


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    least, reach = values, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - reach :]) if reach < width else least


def _segments(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Starts and ends of the runs of strings that choose the same suffix, with suffix and segment hashes."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(data) < length:
        return nothing
    values = byte_values(data)
    at = np.arange(len(data) - gram + 1)
    grams = span_hashes(values, at, at + gram)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    chosen = _sliding_least((grams & ~low) | at.astype(np.uint64), length - gram + 1) & low  # the leftmost of equal ones
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + length <= ends)
    if not len(inside):
        return nothing
    chosen = chosen[inside].astype(np.int64)
    new = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    starts, stops = inside[new], inside[np.append(new[1:] - 1, len(inside) - 1)] + length
    # Chosen hashes are the smallest around; mixed again, they spread evenly over the hash ranges.
    return starts, stops, mix(grams[chosen[new]]), span_hashes(values, starts, stops)


def _parts(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 18):
    """The block in parts of some texts each: index of the first text, start in the block, bytes, offsets."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield start, int(offsets[start]), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def _smallest_by_key(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ascending keys, each key's position among them, and its smallest document."""
    distinct, which = np.unique(keys, return_inverse=True)
    smallest = np.full(len(distinct), _LAST)
    np.minimum.at(smallest, which, documents)
    return distinct, which, smallest


def _bits(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.unpackbits(np.frombuffer(part[4:], np.uint8), count=int.from_bytes(part[:4], "little")) for part in parts]).astype(bool)


class _Block:
    """What a block knows of its texts after the answers so far."""

    def __init__(self, row: dict, replies: dict, length: int, gram: int):
        self.data, self.offsets = unpack(row)
        self.ids = np.array([_LAST if i is None else i for i in row["ids"].as_py()], dtype=np.int64)
        columns = []
        for _, begin, data, offsets in _parts(self.data, self.offsets):
            starts, stops, suffix, segment = _segments(data, offsets, length, gram)
            columns.append((starts + begin, stops + begin, suffix, segment))
        self.starts, self.stops, suffix, segment = (np.concatenate(column) for column in zip(*columns))
        self.owner = self.ids[np.searchsorted(self.offsets, self.starts, side="right") - 1]
        # One entry per distinct segment, in the order of its suffix.
        order = np.lexsort((segment, suffix))
        new = np.append(True, (np.diff(suffix[order]) != 0) | (np.diff(segment[order]) != 0))[: len(order)]
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.suffix, self.segment = suffix[order][new], segment[order][new]
        self.first = np.full(len(self.suffix), _LAST)
        np.minimum.at(self.first, self.entry, self.owner)
        self.removed = np.zeros(len(self.data) + 1, np.int32)
        if 0 in replies:
            answer = _bits(replies[0]).reshape(-1, 2)
            known = answer[self.entry, 0] | (self.first[self.entry] < self.owner)
            self._cover(self.starts[known], self.stops[known])
            self._strings(answer[self.entry, 1] & ~known, length)
            if 1 in replies:
                found = _bits(replies[1])[self.which] | (self.string_first[self.which] < self.string_owner)
                self._cover(self.string_at[found], self.string_at[found] + length)

    def _cover(self, starts: np.ndarray, stops: np.ndarray) -> None:
        np.add.at(self.removed, starts, 1)
        np.subtract.at(self.removed, stops, 1)

    def _strings(self, open_segments: np.ndarray, length: int) -> None:
        """The single strings of segments that aren't settled."""
        starts, counts = self.starts[open_segments], (self.stops - self.starts)[open_segments] - length + 1
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        keys = []
        edges = np.searchsorted(at, [begin for _, begin, _, _ in _parts(self.data, self.offsets)] + [len(self.data)])
        for (_, begin, data, _), a, b in zip(_parts(self.data, self.offsets), edges[:-1], edges[1:]):
            keys.append(span_hashes(byte_values(data), at[a:b] - begin, at[a:b] - begin + length) if b > a else np.zeros(0, np.uint64))
        self.string_at, self.string_owner = at, np.repeat(self.owner[open_segments], counts)
        self.strings, self.which, self.string_first = _smallest_by_key(np.concatenate(keys), self.string_owner)


def _asked(rows: list[tuple]) -> pa.Table:
    names, kinds = zip(*[("range", pa.int32()), ("round", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("more", pa.binary()), ("documents", pa.binary())])
    return pa.table([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 6, kinds)], names=list(names))


def remove_earlier(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = 50, gram: int = 20) -> DataFrame:
    """Remove each byte inside a ``length``-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8; matches never cross documents, and strings are judged on the
    input texts. Returns the id column (as long), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes, which may split a character. A
    null text is empty. Documents that share an id don't count as earlier than each other;
    those without an id come after all others. Other columns are ignored and an empty table
    gives no rows. Strings are compared by 64-bit hashes. ``gram`` is the number of bytes by
    which suffixes are chosen: fewer make a smaller index, more make it more selective.
    """
    # What a task holds of a block grows to dozens of times its size, so blocks are small; hash ranges hold two blocks' share.
    blocks, n_blocks = store_blocks(docs, id_column, text_column, block_bytes=4 << 20)
    ranges = -(-n_blocks // 2)

    def ask_segments(row: dict, replies: dict) -> pa.Table:
        block, number = _Block(row, replies, length, gram), row["block"].as_py()
        return _asked([
            (i, 0, number, pack_sorted(block.suffix[a:b]), _pack(block.segment[a:b], 6), _pack(block.first[a:b]))
            for i, a, b in range_slices(block.suffix, ranges)
        ])

    def ask_strings(row: dict, replies: dict) -> pa.Table:
        if 0 not in replies:
            return _asked([])
        block, number = _Block(row, replies, length, gram), row["block"].as_py()
        return _asked([
            (i, 1, number, pack_sorted(block.strings[a:b]), b"", _pack(block.string_first[a:b]))
            for i, a, b in range_slices(block.strings, ranges)
        ])

    def scan(asked: pa.Table) -> pa.Table:
        """Build the range's levels from all batches, then look each batch up in them."""
        whole = asked["round"][0].as_py() == 0
        batches, earliest, least, most = [], Levels(), Levels(), Levels()
        for keys, more, documents in zip(*(asked[name].to_pylist() for name in ("keys", "more", "documents"))):
            suffix, segment = unpack_sorted(keys), _unpack(more, 6) if whole else None
            code = mix(suffix + segment * np.uint64(0x9E3779B97F4A7C15)) if whole else suffix
            documents = _unpack(documents).view(np.int64)
            batches.append((suffix, code, documents))
            earliest.add(code, documents)
            if whole:  # a suffix has several segments if the smallest and the largest code differ
                least.add(suffix, code)
                most.add(suffix, ~code)
        suffix, code, documents = (np.concatenate(column) for column in zip(*batches))
        answer = earliest.smallest(code) < documents
        if whole:
            answer = np.column_stack([answer, least.smallest(suffix) != ~most.smallest(suffix)])
        ends = np.cumsum([len(own) for own, _, _ in batches])[:-1]
        bits = [part.size.to_bytes(4, "little") + np.packbits(part.ravel()).tobytes() for part in np.split(answer, ends)]
        return pa.table([asked["range"], asked["round"], asked["block"], pa.array(bits, pa.binary())], names=["range", "round", "block", "bits"])

    def finish(row: dict, replies: dict) -> pa.Table:
        block = _Block(row, replies, length, gram)
        gone = np.cumsum(block.removed[:-1]) > 0
        before = np.concatenate(([0], np.cumsum(gone)))
        opening = gone.copy()
        opening[1:] &= ~gone[:-1]
        starts = block.offsets[:-1][np.diff(block.offsets) > 0]
        opening[starts] = gone[starts]
        spans = np.concatenate(([0], np.cumsum(opening)))
        a, b = block.offsets[:-1], block.offsets[1:]
        kept = [block.data[i:j][~gone[i:j]].tobytes() for i, j in zip(a, b)]
        return pa.table(
            [row["ids"].values, pa.array(b - a), pa.array(before[b] - before[a]), pa.array(spans[b] - spans[a]), pa.array(kept, pa.binary())],
            names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"],
        )

    settled = with_answers(blocks, None, ask_segments, _ASKED).groupBy("range").applyInArrow(scan, _ANSWERED)
    strings = with_answers(blocks, settled, ask_strings, _ASKED).groupBy("range").applyInArrow(scan, _ANSWERED)
    schema = f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_answers(blocks, settled.union(strings), finish, schema)
