"""Quality rules on repetition inside a document, from suffix arrays of its words.

A task sorts the word suffixes of a block of documents at once, by prefix
doubling. The longest common prefix of neighbours in that order gives, for
every word, the longest passage starting there that the document repeats. The
repeated passages' spans are united, and a document is rejected if they cover
too much of it or if one passage is too long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.texts import BLOCK_BYTES, SPACES, WordCodes, keep_rows, rows_in_blocks, utf8

_SYMBOLS = b"#*$%&|<>"
_NOT_IN_WORDS = SPACES + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a document that is kept.

    min_words: fewest words. max_repeated_windows: largest share of words in
    three-word windows that occur twice. passage: fewest words of a repeated
    passage that counts: about a sentence. max_covered: largest share of words
    in such passages. Short texts with one line said twice reach a quarter.
    max_passage: most words in one of them: a paragraph said twice is copied or
    generated text, however long the rest is.
    """

    min_words: int = 50
    max_repeated_windows: float = 0.5
    passage: int = 8
    max_covered: float = 0.3
    max_passage: int = 50


def _common_prefixes(key: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many keys from ``a`` and from ``b`` on are equal, for pairs of places; ``most`` is a bound.

    Stretches are compared by polynomial sums of 64 bits, so memory does not
    grow with the length of the repeats.
    """
    power = np.full(len(key), 0x9E3779B97F4A7C15, np.uint64)
    power[:1] = 1
    np.cumprod(power, out=power)
    sums = np.zeros(len(key) + 1, np.uint64)
    np.multiply(key, power, out=sums[1:])
    np.cumsum(sums[1:], out=sums[1:])
    found = np.zeros(len(a), np.int32)
    for k in range(0, len(a), 1 << 18):
        first, last = np.minimum(a[k:k + (1 << 18)], b[k:k + (1 << 18)]), np.maximum(a[k:k + (1 << 18)], b[k:k + (1 << 18)])
        shift, room, common = power[last - first], len(key) - last, found[k:k + (1 << 18)]
        for bit in reversed(range(most.bit_length())):
            longer = common + np.int32(1 << bit)
            at = np.minimum(longer, room)
            equal = (sums[first + at] - sums[first]) * shift == sums[last + at] - sums[last]
            np.copyto(common, longer, where=equal & (longer <= room))
    return found


def longest_repeats(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on are repeated elsewhere in its document.

    words: codes of all documents' words; lengths: words of each document.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int32)
    # A word of one document never equals a word of another, so no match crosses an end.
    key = words ^ np.repeat((np.arange(len(lengths), dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), lengths)
    order = np.argsort(key, kind="stable").astype(np.int32)
    rank = np.full(n + 1, -1, np.int32)

    def ranked(slots: np.ndarray, differs: np.ndarray) -> np.ndarray:
        """Slot of the first suffix that equals each one so far; differs: from the one before."""
        return slots[np.maximum.accumulate(np.where(differs, np.arange(len(slots), dtype=np.int32), np.int32(0)))]

    slots = np.arange(n, dtype=np.int32)
    rank[order] = ranked(slots, np.r_[True, key[order[1:]] != key[order[:-1]]])
    near = np.flatnonzero(rank[order[1:]] == rank[order[:-1]])
    step = 1
    while True:
        head = rank[order[slots]]
        same = np.r_[head[1:] == head[:-1], False]
        slots = slots[same | np.r_[False, same[:-1]]]  # suffixes that still share their rank
        if not len(slots):
            break
        own = order[slots]
        # Both ranks in one number: the rank so far, then that of what follows.
        both = rank[own].astype(np.int64) * (n + 1) + rank[np.minimum(own + step, n)] + 1
        by = np.argsort(both, kind="stable")
        own, both = own[by], both[by]
        del by
        order[slots] = own
        rank[own] = ranked(slots, np.r_[True, both[1:] != both[:-1]])
        step *= 2
    a, b = order[near], order[near + 1]
    common = _common_prefixes(key, a, b, 2 * step)
    longest = np.zeros(n, np.int32)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _covered(longest: np.ndarray, least: int, width: int | None, starts: np.ndarray) -> np.ndarray:
    """Words of each document in repeats of ``least`` words or more; width: take only so many of each."""
    at = np.flatnonzero(longest >= least)
    edges = np.bincount(at, minlength=len(longest) + 1) - np.bincount(at + (width or longest[at]), minlength=len(longest) + 1)
    inside = np.r_[0, np.cumsum(np.cumsum(edges)[:-1] > 0)]
    return np.diff(inside[starts])


def measure(texts: list[bytes], codes: WordCodes, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The measures and verdict of each text, see ``repetition_report``."""
    words = [x.split() for x in texts]
    lengths = np.array([len(x) for x in words], np.int64)
    starts = np.r_[0, np.cumsum(lengths)]
    longest = longest_repeats(np.concatenate([np.zeros(0, np.uint64), *map(codes.array, words)]), lengths)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    peak = np.zeros(len(texts), np.int64)
    full = lengths > 0
    peak[full] = np.maximum.reduceat(longest, starts[:-1][full]) if full.any() else 0
    out = {
        "n_words": lengths,
        "word_chars": np.array([len(t.translate(None, _NOT_IN_WORDS)) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, _SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": _covered(longest, 3, 3, starts),
        "n_passage_words": _covered(longest, rules.passage, None, starts),
        "longest_passage": peak,
    }
    out["base_failed"] = (lengths < rules.min_words) | (out["n_repeat_words"] > rules.max_repeated_windows * lengths)
    out["kept"] = ~out["base_failed"] & (out["n_passage_words"] <= rules.max_covered * lengths) & (peak <= rules.max_passage)
    return out


_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_passage_words long, longest_passage long, base_failed boolean, kept boolean"


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition measures and verdict for every whole text, one row for each row.

    Words are runs of anything but ASCII white space. Returned with the id:
    n_words; word_chars (code points in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier one); n_repeat_words
    (words in three-word windows found twice or more); n_passage_words and
    longest_passage (words in repeated passages, words of the longest repeat);
    base_failed (too short, or too many repeated windows); kept. Null and empty
    texts have no words and are not kept. Other columns are ignored.
    """
    chosen = docs.select(F.col(id), utf8(text).alias("_utf8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for rows in rows_in_blocks(batches, 1, BLOCK_BYTES):
            found = measure(rows.column(1).to_pylist(), codes, rules)
            yield from pa.Table.from_arrays([rows.column(0), *map(pa.array, found.values())], [id, *found]).to_batches()

    return chosen.mapInArrow(run, f"`{id}` {chosen.schema[0].dataType.simpleString()}, {_FIELDS}")


def keep_unrepetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""

    def judge():
        codes = WordCodes()
        return lambda texts: measure(texts, codes, rules)["kept"]

    return keep_rows(docs, text, judge)
