"""Removal of passages that repeat across a corpus, by recompression.

Recompression shortens a word sequence in rounds. A round replaces runs of
equal symbols by one symbol each, then pairs whose first symbol falls into the
left and whose second into the right half of the alphabet. New symbols and
halves are hashes, so every task names equal runs and pairs alike without a
shared table. How the inside of a passage is replaced depends on the passage
alone; only symbols at its ends can merge with neighbours outside. A window of
words is therefore named by the end symbols set aside in each round and the
high-level symbols left in its middle: windows have equal names exactly where
their words are equal.

The Spark side: documents are packed into blocks in id order; each block sends
its distinct window names, dealt over ranges of names; where a name meets
itself, the earliest block keeps it; each block then drops the words of all
windows that start earlier elsewhere. Every block sends a name once, however
often a passage repeats, so no passage makes a task larger than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.texts import BLOCK_BYTES, WordCodes, checkpointed, rows_in_blocks, utf8

WINDOW = 20
ROUNDS = 2

#: Ranges of names: so many at least, and more if a range would get more names than this.
MIN_RANGES, RANGE_NAMES = 256, 500_000
_NO_ID = np.iinfo(np.int64).min
_PACKS = "block long, low long, high long, n_windows long, ids binary, known binary, sizes binary, texts binary"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    return x ^ (x >> np.uint64(29))


def _with(name: np.ndarray, symbol: np.ndarray, where: np.ndarray) -> np.ndarray:
    """Names after one more symbol is set aside, where it is."""
    return np.where(where, _mixed(name * _A + symbol), name)


def window_names(words: np.ndarray, at: np.ndarray, width: int = WINDOW, rounds: int = ROUNDS) -> np.ndarray:
    """Name of the ``width`` words from each position of ``at`` on; words: their codes."""
    symbols, left, right = words, at, at + width  # symbols wholly inside a window: from left, before right
    before, after = np.zeros(len(at), np.uint64), np.ones(len(at), np.uint64)
    for turn in range(rounds):
        # Runs. The first and last of a window may go on outside; what lies inside is set aside.
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        length = np.diff(np.r_[starts, len(symbols)])
        run = np.repeat(np.arange(len(starts)), length)
        some = right > left
        first, last = run[np.minimum(left, len(run) - 1)], run[np.maximum(right, 1) - 1]
        inside = np.minimum(starts[first] + length[first], right) - left
        before = _with(before, symbols[starts[first]] + inside.astype(np.uint64), some)
        inside = right - starts[last]
        after = _with(after, symbols[starts[last]] + inside.astype(np.uint64), some & (last > first))
        left, right = np.where(some, first + 1, 0), np.where(some, np.maximum(last, first + 1), 0)
        symbols = symbols[starts]
        symbols = np.where(length > 1, _mixed(symbols * _A + length.astype(np.uint64)), symbols)
        # Pairs. A second half at the start or a first half at the end may merge with its neighbour outside.
        second = (_mixed(symbols + np.uint64(2 * turn + 1)) >> np.uint64(63)).astype(bool)
        edge = (right > left) & second[np.minimum(left, len(second) - 1)]
        before = _with(before, symbols[np.minimum(left, len(symbols) - 1)], edge)
        left = left + edge
        edge = (right > left) & ~second[np.maximum(right, 1) - 1]
        after = _with(after, symbols[np.maximum(right, 1) - 1], edge)
        right = right - edge
        merged = np.r_[False, second[1:] & ~second[:-1]]
        begins = np.flatnonzero(~merged)
        place = np.r_[np.cumsum(~merged) - 1, len(begins)]
        pair = np.r_[merged[1:], False][begins]
        symbols = np.where(pair, _mixed(symbols[begins] * _B + symbols[np.minimum(begins + 1, len(symbols) - 1)] * _A), symbols[begins])
        left, right = place[left], place[right]
    # The middle: a polynomial over its symbols.
    powers = np.r_[np.uint64(1), np.full(min(width, len(symbols)), _A)].cumprod(dtype=np.uint64)
    middle = np.zeros(len(at), np.uint64)
    for k in range(int((right - left).max(initial=0))):
        some = left + k < right
        middle = np.where(some, middle + symbols[np.minimum(left + k, len(symbols) - 1)] * powers[k], middle)
    return _mixed(_mixed(before * _A + middle) + after * _B + (right - left).astype(np.uint64))


def _starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a window fits into its document."""
    ends = np.cumsum(lengths)
    room = np.maximum(lengths - width + 1, 0)
    return np.arange(room.sum()) + np.repeat(ends - lengths - np.r_[0, np.cumsum(room)[:-1]], room)


def _pack(docs: DataFrame, width: int) -> DataFrame:
    """Blocks of documents, in id order inside a block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, zip_ = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=1)
        for n, rows in enumerate(rows_in_blocks(batches, 1, BLOCK_BYTES)):
            found = sorted(((_NO_ID if i is None else i, i is not None, t) for i, t in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())))
            ids, known, texts = zip(*found)
            windows = sum(max(0, len(t.split()) - width + 1) for t in texts)
            yield pa.RecordBatch.from_pylist([{
                "block": task << 24 | n, "low": ids[0], "high": ids[-1], "n_windows": windows, "ids": np.array(ids, np.int64).tobytes(),
                "known": np.array(known).tobytes(), "sizes": np.array([len(t) for t in texts], np.int64).tobytes(), "texts": zip_.compress(b"".join(texts))}],
                pa.schema([(c, pa.int64()) for c in ("block", "low", "high", "n_windows")] + [(c, pa.binary()) for c in ("ids", "known", "sizes", "texts")]))

    return docs.mapInArrow(run, _PACKS)


def _unpack(sizes: bytes, texts: bytes) -> list[list[bytes]]:
    text, ends = zstandard.ZstdDecompressor().decompress(texts), np.cumsum(np.frombuffer(sizes, np.int64))
    return [text[a:b].split() for a, b in zip(np.r_[0, ends[:-1]], ends)]


def _named(words: list[list[bytes]], codes: WordCodes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of every window of the documents."""
    at = _starts(np.array([len(x) for x in words], np.int64), width)
    return at, window_names(np.concatenate([codes.array(x) for x in words]), at, width) if len(at) else np.zeros(0, np.uint64)


def _cuts(names: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of names begins in a sorted array."""
    return np.searchsorted(names >> np.uint64(65 - ranges.bit_length()), np.arange(ranges + 1))


def drop_repeated_passages(docs: DataFrame, width: int = WINDOW, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words that an earlier passage already has.

    A word goes if a window of ``width`` consecutive words covers it whose
    words also start earlier: in a document with a smaller id, or in the same
    one. Windows are judged on the input. Returns for each row: id, n_words,
    n_removed, and text, the words left joined by one space. Words are runs of
    anything but ASCII white space, compared unchanged. Null, empty and short
    texts lose nothing. Rows with equal ids count as documents in text order,
    rows without an id as earlier than all others. Names have 64 bits: two
    different windows of a billion share one with a chance of about 3 %.
    """
    chosen = docs.select(F.col(id).cast("long").alias("id"), utf8(text).alias("utf8"))
    packs = _pack(chosen, width).transform(checkpointed)
    before = Window.orderBy("low", "block")
    if packs.select("low", "high", "block").where("high > low or low is not null").withColumn("last", F.lag("high").over(before)).where("last > low").limit(1).count():
        # The table is not stored in id order.
        packs = _pack(chosen.repartitionByRange("id").sortWithinPartitions("id", "utf8"), width).transform(checkpointed)
    windows = packs.agg(F.sum("n_windows")).first()[0] or 0
    ranges = max(MIN_RANGES, 1 << (windows // RANGE_NAMES).bit_length())

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            for row in batch.to_pylist():
                names = np.unique(_named(_unpack(row["sizes"], row["texts"]), codes, width)[1])
                cuts = _cuts(names, ranges)
                full = np.flatnonzero(np.diff(cuts))
                # Steps between sorted names, stored by byte, so that their zeros compress.
                parts = [np.diff(names[a:b], prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(cuts[full], cuts[full + 1])]
                yield pa.RecordBatch.from_arrays([pa.array(full), pa.array([row["low"]] * len(full), pa.int64()), pa.array([row["block"]] * len(full), pa.int64()), pa.array(parts, pa.binary())], ["range", "low", "block", "names"])

    def first_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        """A bit for each name of each block: whether no earlier block has it."""
        rows = rows.sort_values(["low", "block"])
        names = [np.cumsum(np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(">u8").ravel(), dtype=np.uint64) for x in rows["names"]]
        first = np.zeros(sum(map(len, names)), bool)
        first[np.unique(np.concatenate(names), return_index=True)[1]] = True
        ends = np.cumsum([len(x) for x in names])
        return pd.DataFrame({"block": rows["block"], "range": rows["range"], "first": [np.packbits(first[b - len(x):b]).tobytes() for x, b in zip(names, ends)]})

    def left_over(packed: pd.DataFrame, firsts: pd.DataFrame) -> pd.DataFrame:
        row = packed.iloc[0]
        words = _unpack(row["sizes"], row["texts"])
        at, names = _named(words, WordCodes(), width)
        own, index, inverse = np.unique(names, return_index=True, return_inverse=True)
        cuts, first = _cuts(own, ranges), np.zeros(len(own), bool)
        for k, bits in zip(firsts["range"], firsts["first"]):
            n = cuts[k + 1] - cuts[k]
            first[cuts[k]:cuts[k + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
        again = at[~first[inverse] | (index[inverse] != np.arange(len(names)))]
        lengths = np.array([len(x) for x in words], np.int64)
        n = int(lengths.sum())
        kept = np.cumsum(np.bincount(again, minlength=n + 1) - np.bincount(again + width, minlength=n + 1))[:n] == 0
        ends = np.cumsum(lengths)
        parts = [kept[b - k:b] for k, b in zip(lengths, ends)]
        return pd.DataFrame({
            id: pd.array(np.frombuffer(row["ids"], np.int64), "Int64").copy() if all(row["known"]) else pd.array([i if k else None for i, k in zip(np.frombuffer(row["ids"], np.int64).tolist(), row["known"])], "Int64"),
            "n_words": lengths, "n_removed": [int(len(p) - p.sum()) for p in parts],
            "text": [b" ".join(x if p.all() else compress(x, p)).decode("utf-8", "replace") for x, p in zip(words, parts)]})

    firsts = (packs.select("block", "low", "sizes", "texts").mapInArrow(send, "range long, low long, block long, names binary")
              .groupBy("range").applyInPandas(first_blocks, "block long, range long, first binary"))
    return packs.groupBy("block").cogroup(firsts.groupBy("block")).applyInPandas(left_over, f"`{id}` long, n_words long, n_removed long, text string")
