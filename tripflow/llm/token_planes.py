"""Token ids stored as compressed planes.

A corpus is a folder of Parquet files. Each row is a chunk of whole documents,
in ascending id order:

* ``shard``, ``chunk``: the chunk's place; shards follow one another.
* ``doc_ids``, ``lengths``: its documents and the number of ids of each.
* ``planes``: the ids, as little-endian unsigned 32-bit integers, cut into
  blocks of ``BLOCK_IDS``; each block is transposed into planes (all first
  bytes, all second bytes, ... or all lowest bits, ...), and each plane is
  compressed with zstandard. Planes of high bytes or bits are nearly constant.
* ``n_ids``, ``n_docs``: the chunk index. It is read without the planes, and
  gives every chunk's place in the whole sequence of ids.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.pretokens import pre_tokens
from tripflow.llm.texts import rows_in_blocks, utf8

BLOCK_IDS = 65_536
CHUNK_BYTES = 8 << 20
#: Id appended to every document.
END = 0
_CHUNKS = "shard int, chunk int, n_docs long, n_ids long, by_bit boolean, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray, by_bit: bool = False, level: int = 3) -> list[bytes]:
    """Compressed planes of each block: 4 byte planes, or 32 bit planes."""
    pack, out = zstandard.ZstdCompressor(level=level), []
    for k in range(0, len(ids), BLOCK_IDS):
        rows = ids[k:k + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1) if by_bit else np.ascontiguousarray(rows.T)
        out += [pack.compress(p.tobytes()) for p in planes]
    return out


def from_planes(planes: list[bytes], n_ids: int, by_bit: bool = False) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack, step, blocks = zstandard.ZstdDecompressor(), 32 if by_bit else 4, [np.zeros(0, "<u4")]
    for k in range(0, len(planes), step):
        rows = np.array([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes[k:k + step]])
        if by_bit:
            n = min(BLOCK_IDS, n_ids - k // step * BLOCK_IDS)
            rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1, bitorder="little").T
        blocks.append(np.ascontiguousarray(rows.T).view("<u4").ravel())
    return np.concatenate(blocks)


class _Ids(dict):
    """Ids of a pre-token as bytes; keeps what it has encoded."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= 1_000_000:
            self.clear()
        ids = self[piece] = array("I", self.encode(piece)).tobytes()
        return ids


_known: dict[str | None, _Ids] = {}  # one for each tokenizer, for all tasks of a Python process


def write_token_planes(docs: DataFrame, path: str, tokenizer: str | None = None, id: str = "doc_id",
                       text: str = "text", by_bit: bool = False) -> None:
    """Encode every whole text and write the corpus to the new folder ``path``.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    open. Null and empty texts have only the end id. Rows are ordered by the
    integer id, nulls first, then by text, so repeated ids and rows are kept
    side by side. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, shard = pre_tokens(tokenizer), TaskContext.get().partitionId()
        ids = _known.setdefault(tokenizer, _Ids(split.piece_ids))
        end = np.array([END], "<u4").tobytes()
        for chunk, rows in enumerate(rows_in_blocks(batches, 1, CHUNK_BYTES)):
            made = [b"".join(map(ids.__getitem__, split(x.decode("utf-8", "replace")))) + end for x in rows.column(1).to_pylist()]
            all_ids = np.frombuffer(b"".join(made), "<u4")
            row = {"shard": shard, "chunk": chunk, "n_docs": len(made), "n_ids": len(all_ids), "by_bit": by_bit,
                   "doc_ids": rows.column(0).to_pylist(), "lengths": [len(x) // 4 for x in made], "planes": to_planes(all_ids, by_bit)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("chunk", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("by_bit", pa.bool_()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

    ordered = docs.select(F.col(id).cast("long").alias("id"), utf8(text).alias("utf8")).repartitionByRange("id").sortWithinPartitions("id", "utf8")
    ordered.mapInArrow(run, _CHUNKS).write.option("compression", "none").parquet(path)


def read_token_planes(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a stored corpus: doc_id, start (ids of all documents before
    it), n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers) and, if asked for, the ids."""
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    index = chunks.select("shard", "chunk", "n_ids")
    # Few rows even for a large corpus: one for each shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (index.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
              .join(shards, "shard").select("shard", "chunk", (F.col("shard_start") + F.col("inside")).alias("chunk_start")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"], row["by_bit"])
                ends = np.cumsum(row["lengths"])
                parts = [ids[a:b] for a, b in zip(np.r_[0, ends[:-1]], ends)]
                n = len(parts)
                out = [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                       pa.array(ends - row["lengths"], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())]
                names = ["shard", "chunk", "doc_id", "at", "n_tokens", "ids_crc32"]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int64))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    fields = "shard int, chunk int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return (chunks.mapInArrow(run, fields).join(starts, ["shard", "chunk"])
            .select("doc_id", (F.col("chunk_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))
