"""Remove word windows that occur more than once, found by doubling their length.

First all windows of about half the wanted length are counted. Only where two of them
that are repeated adjoin or overlap can a window of the full length be repeated, so only
those are counted next; shorter first levels add more steps of the same kind.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskmetrics.llm.blocks import pack_sorted, range_slices, store_blocks, unpack, unpack_sorted, with_answers
from deskmetrics.llm.texts import span_hashes, word_hashes

_ASKED = "range int, round int, block long, keys binary, twice binary"
_ANSWERED = "range int, round int, block long, bits binary"


def level_lengths(window: int, first: int = 18) -> list[int]:
    """Window lengths from at most ``first`` words up to ``window``, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > first:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _key_width(level: int, lengths: list[int]) -> int:
    """Bytes kept of a key: early levels only sort out, so a rare clash there does no harm."""
    return 8 if level == len(lengths) - 1 else 6


def _block_words(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block and each text's first word, computed some texts at a time."""
    hashes, firsts, start, before = [], [], 0, 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        part, first = word_hashes(data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        hashes.append(part)
        firsts.append(first[:-1] + before)
        start, before = stop, before + len(part)
    return np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate([*firsts, [before]]).astype(np.int64)


def _windows(words: np.ndarray, first: np.ndarray, lengths: list[int], replies: dict[int, list[bytes]]):
    """Start positions of the windows still in question after the answers so far, and their keys."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))  # words left in the text
    alive = None
    for level, length in enumerate(lengths):
        possible = room >= length
        if alive is not None:
            step = length - lengths[level - 1]
            later = np.zeros(len(words), bool)
            later[: len(words) - step] = alive[step:]
            possible &= alive & later
        at = np.flatnonzero(possible)
        keys = span_hashes(words, at, at + length)
        if level not in replies:
            return at, keys
        distinct, which = np.unique(keys, return_inverse=True)
        bits = np.concatenate([np.unpackbits(np.frombuffer(part[4:], np.uint8), count=int.from_bytes(part[:4], "little")) for part in replies[level]])
        alive = np.zeros(len(words), bool)
        alive[at[bits[which].astype(bool)]] = True
    return np.flatnonzero(alive), None


def remove_repeated(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 35, first_level: int = 18) -> DataFrame:
    """Drop every word inside a window of ``window`` words that also starts anywhere else.

    All occurrences are dropped, the first included, in the same document or in others;
    windows are judged on the input texts. Returns the id column (as long), ``n_words``,
    ``n_removed`` and ``kept_text``, the words that stay joined by single spaces. A null or
    empty text has no words. Repeated rows are documents of their own, null ids are kept,
    other columns are ignored, and an empty table gives no rows. Windows are compared by
    64-bit hashes.
    """
    blocks, ranges = store_blocks(docs, id_column, text_column)
    lengths = level_lengths(window, first_level)

    def ask(level: int):
        def work(row: dict, replies: dict) -> pa.Table:
            words, first = _block_words(*unpack(row))
            _, keys = _windows(words, first, lengths, replies)
            keys, counts = np.unique(keys, return_counts=True)
            width = _key_width(level, lengths)
            rows = [
                (i, level, row["block"].as_py(), pack_sorted(keys[a:b], width), np.packbits(counts[a:b] > 1).tobytes())
                for i, a, b in range_slices(keys, ranges)
            ]
            names = ["range", "round", "block", "keys", "twice"]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            return pa.table([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=names)

        return work

    def answer(level: int):
        width = _key_width(level, lengths)

        def meet(asked: pa.Table) -> pa.Table:
            keys = [unpack_sorted(part, width) for part in asked["keys"].to_pylist()]
            repeated = np.concatenate([np.unpackbits(np.frombuffer(part, np.uint8), count=len(own)) for part, own in zip(asked["twice"].to_pylist(), keys)]).astype(bool)
            together = np.concatenate(keys)
            order = np.argsort(together, kind="stable")
            same = np.diff(together[order]) == 0
            repeated[order[1:][same]] = True
            repeated[order[:-1][same]] = True
            ends = np.cumsum([len(own) for own in keys])
            bits = [len(own).to_bytes(4, "little") + np.packbits(repeated[end - len(own) : end]).tobytes() for own, end in zip(keys, ends)]
            return pa.table([asked["range"], asked["round"], asked["block"], pa.array(bits, pa.binary())], names=["range", "round", "block", "bits"])

        return meet

    answers = None
    for level in range(len(lengths)):
        asked = with_answers(blocks, answers, ask(level), _ASKED)
        got = asked.groupBy("range").applyInArrow(answer(level), _ANSWERED)
        answers = got if answers is None else answers.union(got)

    def finish(row: dict, replies: dict) -> pa.Table:
        data, offsets = unpack(row)
        words, first = _block_words(data, offsets)
        at = _windows(words, first, lengths, replies)[0] if replies else np.zeros(0, np.int64)
        depth = np.zeros(len(words) + window + 1, np.int32)
        depth[at] += 1
        np.subtract.at(depth, at + window, 1)
        kept = np.cumsum(depth)[: len(words)] == 0
        texts = []
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            own = data[offsets[i] : offsets[i + 1]].tobytes().split()
            texts.append(b" ".join(own if kept[a:b].all() else compress(own, kept[a:b].tolist())))
        removed = np.concatenate(([0], np.cumsum(~kept)))
        return pa.table(
            [row["ids"].values, pa.array(np.diff(first)), pa.array(removed[first[1:]] - removed[first[:-1]]), pa.array(texts, pa.binary()).cast(pa.string())],
            names=[id_column, "n_words", "n_removed", "kept_text"],
        )

    return with_answers(blocks, answers, finish, f"`{id_column}` long, n_words long, n_removed long, kept_text string")
