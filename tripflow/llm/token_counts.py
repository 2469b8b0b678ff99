"""Token counts per document without encoding every document.

Documents share most of their pre-tokens, so pieces are counted once per
distinct pre-token. Tasks turn blocks of documents into pre-token frequencies
(for each pre-token of the block, the documents that hold it and how often);
one shuffle by pre-token brings all frequencies of a pre-token together, where
its pieces are counted once and multiplied in; a last grouping by block adds
the parts of its documents. No list of token ids is ever built for a document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.pretokens import pre_tokens
from tripflow.llm.texts import rows_in_blocks, utf8

BLOCK_BYTES = 32 << 20
#: A document of the block and how often it holds the pre-token; larger counts take more entries.
_POSTING = np.dtype([("doc", "<u2"), ("times", "u1")])
_FREQUENCIES = "pretoken string, block long, postings binary, ids binary, sizes binary"
_PARTS = "block long, counts binary, ids binary, sizes binary"
#: A document of the block and tokens counted for it.
_PART = np.dtype([("doc", "<u2"), ("tokens", "<i8")])
_HELD = 4_000_000


class _Ordinals(dict):
    def __missing__(self, key):
        n = self[key] = len(self)
        return n


def _postings(tokens: np.ndarray, docs: np.ndarray, n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Postings sorted by token, and where each token's begin."""
    key, times = np.unique(tokens.astype(np.int64) << 16 | docs, return_counts=True)
    parts = (times + 254) // 255
    if len(parts) and parts.max() > 1:
        last = np.cumsum(parts) - 1
        key, rest = np.repeat(key, parts), times - (parts - 1) * 255
        times = np.full(len(key), 255)
        times[last] = rest
    out = np.empty(len(key), _POSTING)
    out["doc"], out["times"] = key & 0xFFFF, times
    return out, np.searchsorted(key >> 16, np.arange(n_tokens + 1))


def _frequencies(path: str | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, task = pre_tokens(path), TaskContext.get().partitionId()
        for n, rows in enumerate(rows_in_blocks(batches, 1, BLOCK_BYTES)):
            block, seen, tokens = task << 20 | n, _Ordinals(), []
            texts = rows.column(1).to_pylist()
            for text in texts:
                pieces = split(text.decode("utf-8", "replace"))
                tokens.append(np.fromiter(map(seen.__getitem__, pieces), np.int32, len(pieces)))
            docs = np.repeat(np.arange(len(texts)), [len(x) for x in tokens])
            postings, starts = _postings(np.concatenate(tokens), docs, len(seen))
            ids = rows.column(0).combine_chunks()
            known = np.packbits(np.asarray(ids.is_valid()))
            about = (np.asarray(ids.fill_null(0), np.int64).tobytes() + known.tobytes(), np.fromiter(map(len, texts), np.int64, len(texts)).tobytes())
            binary = pa.Array.from_buffers(pa.binary(), len(seen), [None, pa.py_buffer((starts * _POSTING.itemsize).astype(np.int32)), pa.py_buffer(postings.tobytes())])
            none = pa.nulls(len(seen), pa.binary())
            out = pa.Table.from_arrays([pa.array(list(seen), pa.string()), pa.array(np.full(len(seen), block)), binary, none, none], ["pretoken", "block", "postings", "ids", "sizes"])
            yield from out.to_batches(100_000)
            # One more row tells which documents the block holds, under a key of its own.
            yield pa.RecordBatch.from_arrays([pa.array([str(block)]), pa.array([block]), pa.array([None], pa.binary()), pa.array([about[0]]), pa.array([about[1]])], out.schema.names)

    return run


def _parts(path: str | None):
    names = ["block", "counts", "ids", "sizes"]

    def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)

    def by_block(key: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        """A row for each block, with its documents' tokens."""
        part = np.empty(len(key), _PART)
        part["doc"], part["tokens"] = key & 0xFFFF, tokens
        blocks, starts = np.unique(key >> 16, return_index=True)
        rows = [p.tobytes() for p in np.split(part, starts[1:])]
        none = pa.nulls(len(rows), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(rows, pa.binary()), none, none], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, last, pieces, keys, counts, held = pre_tokens(path), None, 0, [], [], 0
        for rows in batches:
            about = rows.filter(rows.column(3).is_valid())
            if about.num_rows:
                yield pa.RecordBatch.from_arrays([about.column(i) for i in (1, 2, 3, 4)], names)
            rows = rows.filter(rows.column(2).is_valid())
            if not rows.num_rows:
                continue
            # Rows come sorted by pre-token: count the pieces of each once.
            words = rows.column(0).to_pylist()
            new = [i for i, (a, b) in enumerate(zip([last, *words], words)) if a != b]
            counted = [pieces, *(len(split.piece_ids(words[i])) for i in new)]
            run_of = np.searchsorted(new, np.arange(len(words)), "right")
            last, pieces = words[-1], counted[-1]
            raw = rows.column(2)
            length = np.asarray(pc.binary_length(raw)) // _POSTING.itemsize
            found = np.frombuffer(b"".join(raw.to_pylist()), _POSTING)
            keys.append(np.repeat(np.asarray(rows.column(1)), length) << 16 | found["doc"])
            counts.append(found["times"] * np.repeat(np.array(counted, np.int64)[run_of], length))
            held += len(found)
            if held > _HELD:
                key, total = summed(keys, counts)
                keys, counts, held = [key], [total], len(key)
                if held > _HELD // 2:
                    yield by_block(key, total)
                    keys, counts, held = [], [], 0
        if held:
            yield by_block(*summed(keys, counts))

    return run


def _totals(parts: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block, with the sum of their parts."""
    about = parts[parts["ids"].notna()].iloc[0]
    size = np.frombuffer(about["sizes"], np.int64)
    n = len(size)
    known = np.unpackbits(np.frombuffer(about["ids"], np.uint8, offset=8 * n))[:n].astype(bool)
    tokens = np.zeros(n, np.int64)
    for counts in parts["counts"].dropna():
        part = np.frombuffer(counts, _PART)
        np.add.at(tokens, part["doc"], part["tokens"])
    ids = pd.arrays.IntegerArray(np.frombuffer(about["ids"], np.int64, n).copy(), ~known)
    return pd.DataFrame({"id": ids, "n_bytes": size, "n_tokens": tokens})


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024,
                 id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text: id, n_bytes, n_tokens, over_limit (more than ``limit``).

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    open. Special tokens inside a text count as the library counts them; none
    are added. Null and empty texts have 0 tokens. Rows are never merged:
    repeated rows, repeated ids and null ids each give their own row. Columns
    other than ``id`` (an integer) and ``text`` are ignored.
    """
    frequencies = docs.select(F.col(id).cast("long"), utf8(text)).mapInArrow(_frequencies(tokenizer), _FREQUENCIES)
    parts = frequencies.repartition("pretoken").sortWithinPartitions("pretoken").mapInArrow(_parts(tokenizer), _PARTS)
    return (parts.groupBy("block").applyInPandas(_totals, "id long, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
