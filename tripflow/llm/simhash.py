"""Near-duplicate groups by SimHash, searched in BK-trees.

Every document gets a 64-bit fingerprint of its word shingles. Two
fingerprints that differ in at most ``bits`` bits agree in at least two of
``bits + 2`` equal blocks, so fingerprints are sharded by each pair of blocks
and both ends of every link meet in a shard. A shard holds its fingerprints in
a BK-tree, where a child's key is its Hamming distance to the parent; a search
follows only the edges whose keys lie within the radius. Shards that are too
large, such as those of a large family of near copies, are dealt out again by
the remaining blocks, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.groups import smallest_reachable
from tripflow.llm.texts import checkpointed, utf8

SEED = 42
SHARD_LIMIT = 2_000
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the text: a bit is set if it is set in over half the shingles' XXH64."""
    words = text.lower().split()  # of bytes: only ASCII letters and white space count
    if not words:
        return 0
    runs = [b" ".join(r) for r in zip(*(words[i:] for i in range(shingle)))] if len(words) >= shingle else [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(runs), _SLICE):
        some = runs[k:k + _SLICE]
        hashes = np.fromiter([xxhash.xxh64_intdigest(r, SEED) for r in some], ">u8", len(some))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(runs)).tobytes(), "big")


def simhash(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Fingerprint of every whole text: id and fingerprint, as a signed 64-bit integer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            made = np.array([fingerprint(x, shingle) for x in rows.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(made.view(np.int64))], [id, "fingerprint"])

    return docs.select(F.col(id).cast("long"), utf8(text).alias("_utf8")).mapInArrow(run, f"`{id}` long, fingerprint long")


class BKTree:
    """Fingerprints by Hamming distance to their parents."""

    def __init__(self):
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int, radius: int) -> list[int]:
        """Insert and return the items held within the radius."""
        if self.root is None:
            self.root = (value, item, {})
            return []
        found, stack = [], [self.root]
        while stack:
            held, other, children = stack.pop()
            d = (held ^ value).bit_count()
            if d <= radius:
                found.append(other)
            if len(children) <= 2 * radius:
                stack += [c for k, c in children.items() if d - radius <= k <= d + radius]
            else:
                stack += [children[k] for k in range(d - radius, d + radius + 1) if k in children]
        node = self.root
        while True:
            d = (node[0] ^ value).bit_count()
            if d not in node[2]:
                node[2][d] = (value, item, {})
                return found
            node = node[2][d]


def _links(rows: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Each linked node of a shard with the smallest node of its group there."""
    tree, group = BKTree(), {}

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for value, node in rows:
        group.setdefault(node, node)
        for other in tree.add(value, node, radius):
            a, b = top(node), top(other)
            group[max(a, b)] = min(a, b)
    return [(x, top(x)) for x in group if top(x) != x]


def _block(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _shards(bits: int, blocks: list[tuple[int, int]], prefix: Column) -> Column:
    """A shard for each set of ``blocks`` (start, width) in which near fingerprints can agree."""
    return F.array(*(F.struct(F.xxhash64(prefix, F.lit(i), *(_block(F.col("fingerprint"), *b) for b in some)).alias("shard"), F.lit(i).alias("part"))
                     for i, some in enumerate(combinations(blocks, len(blocks) - bits))))


def _sharded(prints: DataFrame, shards: Column) -> DataFrame:
    return prints.select(F.explode(shards).alias("k"), "fingerprint", "node").select("k.shard", "k.part", "fingerprint", "node")


def _search(sharded: DataFrame, bits: int, limit: int | None) -> DataFrame:
    """Links found in each shard (a, b); rows of shards beyond the limit come back with part and fingerprint."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, over = None, [], False
        names = ["a", "b", "part", "fingerprint"]
        out: tuple[list, ...] = ([], [], [], [])

        def close():
            if not over and len(held) > 1:
                for a, b in _links([(v & 0xFFFFFFFFFFFFFFFF, n) for _, v, n in held], bits):
                    for column, x in zip(out, (a, b, None, None)):
                        column.append(x)

        def passed():
            for part, v, n in held:
                for column, x in zip(out, (n, None, part, v)):
                    column.append(x)

        for rows in batches:
            for key, part, value, node in zip(*(c.to_pylist() for c in rows.columns)):
                if key != shard:
                    close()
                    shard, held, over = key, [], False
                held.append((part, value, node))
                if over or limit and len(held) > limit:
                    over = True
                    passed()
                    held = []
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))], names)
                out = ([], [], [], [])
        close()
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))], names)

    return sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long, part int, fingerprint long")


def _even(start: int, width: int, n: int) -> list[tuple[int, int]]:
    cuts = [start + width * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def near_links(prints: DataFrame, bits: int = 2, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``bits`` bits.

    prints: distinct fingerprints with an integer node each. Within a shard,
    every node is linked to the smallest of its group rather than to all.
    """
    blocks = _even(0, 64, bits + 2)
    first = _search(_sharded(prints, _shards(bits, blocks, F.lit(0))), bits, shard_limit).transform(checkpointed)
    again = F.array().cast("array<struct<shard: bigint, part: int>>")
    for i, agree in enumerate(combinations(blocks, 2)):
        # In a large shard these blocks are equal, so links show in the halves of the others.
        rest = [half for b in blocks if b not in agree for half in _even(*b, 2)]
        again = F.when(F.col("part") == i, _shards(bits, rest, F.xxhash64(F.lit(i), *(_block(F.col("fingerprint"), *b) for b in agree)))).otherwise(again)
    large = first.where("b is null").select("fingerprint", "part", F.col("a").alias("node"))
    return first.where("b is not null").select("a", "b").unionByName(_search(_sharded(large, again), bits, None).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """Fingerprint and group of every whole text: id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    component_id is the smallest id reachable over links, the document's own
    included. Texts without words have fingerprint 0 and are linked like any
    other. Rows that share an id count as one document with several texts. A
    row without an id keeps its row and gets the group of its fingerprint.
    """
    prints = simhash(docs, id, text, shingle).transform(checkpointed)
    nodes = prints.groupBy("fingerprint").agg(F.min(id).alias("node"))
    groups = smallest_reachable(near_links(nodes.where("node is not null").transform(checkpointed), bits)
                                .unionByName(_shared_ids(prints, nodes, id)))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("smallest", "node").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select(id, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def _shared_ids(prints: DataFrame, nodes: DataFrame, id: str) -> DataFrame:
    """Links between the fingerprints of an id that has several."""
    several = prints.where(F.col(id).isNotNull()).groupBy(id).agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high").select(id)
    return prints.join(several, id).join(nodes, "fingerprint").select(F.col(id).alias("a"), F.col("node").alias("b"))


def keep_one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns.

    The document with the smallest id stays; of repeated rows with that id, one.
    Rows without an id cannot be told apart later and stay as they are.
    """
    first = near_duplicate_groups(docs, id, text, shingle, bits).where(F.col(id) == F.col("component_id")).select(F.col(id).alias("_first")).distinct()
    kept = docs.join(first, docs[id] == first["_first"], "left_semi").dropDuplicates([id])
    return kept.unionByName(docs.where(F.col(id).isNull()))
