"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import shared_dir

#: ASCII white space, which is also what ``bytes.split()`` splits on.
SPACES = b" \t\n\r\x0b\x0c"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, cut from what made them."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def utf8(text: str) -> Column:
    """The text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")

#: Text that a task works on at a time, unless a single document is longer.
BLOCK_BYTES = 8 << 20


class WordCodes(dict):
    """64-bit code of a word, the same in every task; keeps what it has hashed."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code

    def array(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rows_in_blocks(batches: Iterable[pa.RecordBatch], text: int, max_bytes: int,
                   max_rows: int = 65_535) -> Iterator[pa.Table]:
    """Regroup record batches so that a block holds at most ``max_bytes`` of
    column ``text`` or a single longer row."""
    held: list[pa.RecordBatch] = []
    size = rows = 0
    for batch in batches:
        start = 0
        for i, n in enumerate(pc.binary_length(batch.column(text)).fill_null(0).to_pylist()):
            if rows and (size + n > max_bytes or rows >= max_rows):
                held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, start, size, rows = [], i, 0, 0
            size += n
            rows += 1
        held.append(batch.slice(start))
    if rows:
        yield pa.Table.from_batches(held)


def keep_rows(docs: DataFrame, text: str, judge) -> DataFrame:
    """Rows of ``docs``, columns unchanged, for which ``judge(texts)`` is true.

    ``judge`` is made once per task by calling ``judge()``; it then gets lists
    of UTF-8 texts and returns a list of booleans.
    """
    at = docs.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decide = judge()
        for rows in rows_in_blocks(batches, at, BLOCK_BYTES):
            texts = [x or b"" for x in rows.column(at).cast(pa.binary()).to_pylist()]
            yield from rows.filter(pa.array(decide(texts), pa.bool_())).to_batches()

    return docs.mapInArrow(run, docs.schema)
