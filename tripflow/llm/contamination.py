"""Benchmark passages inside training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words; positions it leaves out may
differ. Hashes of the benchmark's words under each mask are held by every
task in sorted arrays, and hashes of the documents' words are looked up in
them. Where one hits, the passage is compared word by word along its whole
alignment, so exact passages and passages with substituted words are found,
and chance hits are dropped.

The benchmark is taken in blocks of bounded size, with one pass over the
documents for each block, so a task never holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.texts import keep_rows, utf8

#: 1: the word must be equal; 0: it may differ. Together they leave a seed in passages
#: with a fifth of their words substituted, neighbouring ones included.
MASKS = ("11101011", "11011101", "10111011", "1100001111", "1111011", "1110100011")
BLOCK_WORDS = 1_000_000
# Lower-cases ASCII letters and turns ASCII punctuation into spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class OverlapRules:
    """An overlap counts if it spans ``words`` words, or a whole shorter item,
    and at least ``share`` of them are equal. Items of fewer than ``shortest``
    words are met by chance inside other text, so they count only, word for
    word, as a line of their own."""

    words: int = 13
    share: float = 0.8
    shortest: int = len(MASKS[0])


def _fold(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _seeds(codes: np.ndarray, mask: str) -> np.ndarray:
    """Hash at each position where the mask fits; 0 where a needed word is unknown."""
    n = len(codes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i, c in enumerate(mask):
        if c == "1":
            part = codes[i:i + n]
            known &= part > 0
            out = (out ^ part) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return np.where(known, out | np.uint64(1), np.uint64(0))


class BenchmarkBlock:
    """Items of a benchmark, ready for look-ups. items: (id, folded words)."""

    def __init__(self, items: list[tuple[int, list[bytes]]], rules: OverlapRules):
        self.lines: dict[tuple[bytes, ...], list[int]] = {}
        for i, ws in items:
            if 0 < len(ws) < rules.shortest:
                self.lines.setdefault(tuple(ws), []).append(i)
        items = [(i, ws) for i, ws in items if len(ws) >= rules.shortest]
        self.rules, self.ids = rules, [i for i, _ in items]
        self.words = {w: k for k, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws), 1)}
        self.items = [np.array([self.words[w] for w in ws], np.uint64) for _, ws in items]
        self.tables = []
        for mask in MASKS if items else ():
            seeds = [_seeds(x, mask) for x in self.items]
            key = np.concatenate(seeds)
            item = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])
            at = np.concatenate([np.arange(len(x)) for x in seeds])
            by = np.argsort(key, kind="stable")
            near = np.zeros(1 << 20, bool)
            near[key >> np.uint64(44)] = True
            self.tables.append((mask, near, key[by], item[by], at[by]))

    def overlaps(self, texts: list[bytes]) -> list[set[tuple[int, int, int, int]]]:
        """For each text: (item id, first word, words, equal words) of every overlap."""
        found = [self._short_items(t) if self.lines else set() for t in texts]
        if not self.items:
            return found
        get, words = self.words.get, [_fold(t) for t in texts]
        gap = [0] * max(map(len, MASKS))  # unknown words, so that no seed spans two texts
        codes = np.array([c for ws in words for c in [*[get(w, 0) for w in ws], *gap]], np.uint64)
        starts = np.r_[0, np.cumsum([len(ws) + len(gap) for ws in words])]
        aligned = set()
        for mask, near, key, item, at in self.tables:
            seeds = _seeds(codes, mask)
            here = np.flatnonzero(near[seeds >> np.uint64(44)] & (seeds > 0))
            low, high = np.searchsorted(key, seeds[here], "left"), np.searchsorted(key, seeds[here], "right")
            for p, a, b in zip(here[high > low], low[high > low], high[high > low]):
                doc = int(np.searchsorted(starts, p, "right")) - 1
                aligned.update(zip(item[a:b].tolist(), (p - at[a:b]).tolist(), [doc] * int(b - a)))
        for item, shift, doc in sorted(aligned):
            for first, n, equal in self._verify(item, codes, shift, int(starts[doc]), int(starts[doc + 1]) - len(gap)):
                found[doc].add((self.ids[item], first - int(starts[doc]), n, equal))
        return found

    def _short_items(self, text: bytes) -> set[tuple[int, int, int, int]]:
        """Lines of a text that are a short item."""
        out, first = set(), 0
        for line in text.split(b"\n"):
            words = tuple(_fold(line))
            out.update((i, first, len(words), len(words)) for i in self.lines.get(words, ()))
            first += len(words)
        return out

    def _verify(self, item: int, codes: np.ndarray, shift: int, start: int, end: int) -> list[tuple[int, int, int]]:
        """First word, words and equal words of the overlaps along an alignment, longest first."""
        passage = self.items[item]
        first, last = max(shift, start), min(shift + len(passage), end)
        equal = passage[first - shift:last - shift] == codes[first:last]
        need, out, parts = min(self.rules.words, len(passage)), [], [(0, len(equal))]
        while parts:
            low, high = parts.pop()
            begin, stop = _longest_run(equal[low:high], self.rules.share)
            if stop - begin >= need:
                out.append((first + low + begin, stop - begin, int(equal[low + begin:low + stop].sum())))
                parts += [(low, low + begin), (low + stop, high)]
        # A whole item counts even if words at its ends are substituted.
        if not out and len(equal) == len(passage) and equal.mean() >= self.rules.share:
            out.append((first, len(equal), int(equal.sum())))
        return out


def _longest_run(equal: np.ndarray, share: float) -> tuple[int, int]:
    """Start and end of the longest run that has at least ``share`` equal words and an equal one at both ends."""
    if not equal.any():
        return 0, 0
    # A run has enough equal words if this sum is no lower after it than before it.
    sums = np.round(np.r_[0, np.cumsum(equal)] - share * np.arange(len(equal) + 1), 6)
    begins = np.flatnonzero(equal)
    highest = np.maximum.accumulate(sums[begins + 1][::-1])[::-1]  # at the ends from here on
    last = np.searchsorted(-highest, -sums[begins], "right") - 1
    best = int(np.argmax(begins[last] - begins))
    return int(begins[best]), int(begins[last[best]]) + 1


def benchmark_blocks(benchmark: DataFrame, rules: OverlapRules, id: str, text: str, block_words: int) -> Iterator[BenchmarkBlock]:
    held, size = [], 0
    for row in benchmark.select(F.col(id).cast("long"), utf8(text)).toLocalIterator():
        words = _fold(bytes(row[1]))
        if held and size + len(words) > block_words:
            yield BenchmarkBlock(held, rules)
            held, size = [], 0
        held.append((row[0], words))
        size += len(words)
    if held:
        yield BenchmarkBlock(held, rules)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules(), id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every benchmark passage found in a document: doc_id, item_id, first_word, n_words, n_equal.

    Words are compared without regard to ASCII case and punctuation, over
    whole texts. Null and empty texts overlap with nothing; repeated documents
    or items each give their own rows; documents without overlap give none.
    """
    chosen = docs.select(F.col(id).cast("long"), utf8(text).alias("_utf8"))
    fields = "doc_id long, item_id long, first_word long, n_words long, n_equal long"

    def search(block: BenchmarkBlock) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                ids = rows.column(0).to_pylist()
                out = [(i, *hit) for i, hits in zip(ids, block.overlaps(rows.column(1).to_pylist())) for hit in sorted(hits, key=str)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return run

    out = docs.sparkSession.createDataFrame([], fields)
    for block in benchmark_blocks(benchmark, rules, item_id, item_text, block_words):
        out = out.unionByName(chosen.mapInArrow(search(block), fields))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules(), text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    for block in benchmark_blocks(benchmark, rules, item_id, item_text, block_words):
        docs = keep_rows(docs, text, lambda block=block: lambda texts: [not hits for hits in block.overlaps(texts)])
    return docs
