"""Merkle manifest of a dataset: one hash for each source and one for the whole.

Rows are leaves, in order of their ids; every ``WIDTH`` consecutive nodes have
a parent that hashes theirs, up to one root for each source, and the roots of
the sources are the leaves of a last tree. The manifest keeps each tree as
blocks: aligned subtrees of up to ``WIDTH ** levels`` leaves, whose nodes lie in
van Emde Boas order (a subtree is cut at half its height, and the part above is
stored before the parts below, each in the same way), so a path from leaf to
root touches few stretches of a block however large it is. The roots of blocks
are the leaves of further blocks, until one is left.

A proof lists, from leaf to root, the hashes that stood beside the path. Anyone
who holds a row and its proof can compute the root without the other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.ranks import with_ranks
from tripflow.session import job_dir

WIDTH = 3
#: Levels of parents in a block: 3 ** 8 leaves and half as many nodes above them, 32 bytes each.
LEVELS = 8
DIGEST = 32
#: Stands for the rank of a tree's root, which has no siblings in the tree.
TOP = -1
PROOF = "array<struct<left:string,right:string>>"


def hashed(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, in lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its text, or a dash if null."""
    texts = [f.cast("string") for f in fields]
    return hashed(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: hashed(F.concat(step["left"], node, step["right"])))


def proof_hash(proof: Column) -> Column:
    """One hash over all hashes of a proof."""
    return hashed(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _size(levels: int) -> int:
    """Nodes of a whole tree with ``levels`` rows of nodes."""
    return (WIDTH**levels - 1) // (WIDTH - 1)


@lru_cache(maxsize=None)
def addresses(depth: int, levels: int) -> np.ndarray:
    """Places of the nodes ``depth`` steps below the root of a tree with ``levels`` rows, in van Emde Boas order."""
    if levels == 1:
        return np.zeros(1, np.int64)
    above = levels // 2
    if depth < above:
        return addresses(depth, above)
    below = levels - above
    starts = _size(above) + np.arange(WIDTH**above) * _size(below)
    return (starts[:, None] + addresses(depth - above, below)).ravel()


def subtree(leaves: list[str], height: int) -> bytes:
    """Nodes of the tree over up to ``WIDTH ** height`` leaves, in van Emde Boas order; absent ones are zero."""
    nodes = np.zeros((_size(height + 1), DIGEST), np.uint8)
    row = leaves
    for depth in range(height, -1, -1):
        nodes[addresses(depth, height + 1)[:len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, DIGEST)
        row = [hashlib.sha256("".join(row[i:i + WIDTH]).encode()).hexdigest() for i in range(0, len(row), WIDTH)]
    return nodes.tobytes()


def proofs(nodes: bytes, height: int, n_leaves: int, above: list[dict]) -> pa.ListArray:
    """The proof of each leaf of a stored subtree; ``above`` is that of its root."""
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    lefts, rights, paths, width = [], [], [], n_leaves
    for depth in range(height, 0, -1):
        row = [x.tobytes().hex() for x in stored[addresses(depth, height + 1)[:width]]]
        paths.append(len(lefts) + np.arange(n_leaves) // WIDTH**(height - depth))
        for i in range(width):
            first = i - i % WIDTH
            lefts.append("".join(row[first:i]))
            rights.append("".join(row[i + 1:first + WIDTH]))
        width = -(-width // WIDTH)
    for step in above:
        paths.append(np.full(n_leaves, len(lefts)))
        lefts.append(step["left"])
        rights.append(step["right"])
    steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
    chosen = np.stack(paths, axis=1).ravel() if paths else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n_leaves + 1) * len(paths), pa.int32()), steps.take(pa.array(chosen)))


def _blocks(leaves: DataFrame, path: str, levels: int) -> DataFrame:
    """Store the blocks over ``leaves`` (tree, rank, n, hash, row) and return them.

    A block has its tree, its place ``block`` among the tree's blocks, their
    number, the rows of its leaves and its nodes.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, n, i in zip(batch["hashes"], batch["n"].to_pylist(), range(batch.num_rows)):
                height = 0
                while WIDTH**height < min(n, WIDTH**levels):
                    height += 1
                nodes = subtree(hashes.as_py(), height)
                made = [pa.array([height], pa.int32()), pa.array([nodes], pa.binary()), pa.array([nodes[:DIGEST].hex()])]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(i, 1) for c in ("tree", "block", "blocks", "leaves")), *made],
                                                 ["tree", "block", "blocks", "leaves", "height", "nodes", "root"])

    per = WIDTH**levels
    own = F.sort_array(F.collect_list(F.struct("rank", "hash", "row")))  # per leaves at most
    grouped = leaves.groupBy("tree", F.floor(F.col("rank") / per).alias("block")).agg(F.first("n").alias("n"), own.alias("own"))
    packed = grouped.select("tree", "block", F.ceil(F.col("n") / per).alias("blocks"), "n", F.col("own.hash").alias("hashes"), F.col("own.row").alias("leaves"))
    kind = packed.schema["leaves"].dataType.simpleString()
    packed.mapInArrow(run, f"tree string, block long, blocks long, leaves {kind}, height int, nodes binary, root string").write.parquet(path)
    return leaves.sparkSession.read.parquet(path)


def _forest(leaves: DataFrame, path: str, levels: int) -> list[DataFrame]:
    """Blocks of all trees over ``leaves``, then blocks over the roots of these, and so on."""
    out = [_blocks(leaves, f"{path}/0", levels)]
    while out[-1].where("blocks > 1").head(1):
        roots = out[-1].where("blocks > 1").select("tree", F.col("block").alias("rank"), F.col("blocks").alias("n"), F.col("root").alias("hash"), F.lit(None).cast("int").alias("row"))
        out.append(_blocks(roots, f"{path}/{len(out)}", levels))
    return out


def _served(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of all leaves of ``blocks``: tree, rank, row, about, hash and proof.

    ``above`` has the proof of every block's root (tree, rank, proof) and a
    struct ``about``, handed down. The only block of a tree finds its own under
    the rank ``TOP``.
    """
    about, kind = above.schema["about"].dataType.simpleString(), blocks.schema["leaves"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, nodes, height = batch["leaves"].slice(i, 1).flatten(), batch["nodes"][i].as_py(), batch["height"][i].as_py()
                n = len(rows)
                every = pa.array(np.full(n, i))
                held = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)[addresses(height, height + 1)[:n]]
                first = batch["block"][i].as_py() * WIDTH**height
                out = pa.RecordBatch.from_arrays(
                    [batch["tree"].take(every), pa.array(first + np.arange(n)), rows, batch["about"].take(every),
                     pa.array([x.tobytes().hex() for x in held], pa.string()), proofs(nodes, height, n, batch["proof"][i].as_py())],
                    ["tree", "rank", "row", "about", "hash", "proof"])
                for k in range(0, n, 1024):
                    yield out.slice(k, 1024)

    a = above.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "proof", "about")
    at = F.when(F.col("blocks") == 1, F.lit(TOP)).otherwise(F.col("block"))
    joined = blocks.join(a, F.col("tree").eqNullSafe(F.col("_tree")) & (at == F.col("_rank"))).drop("_tree", "_rank")
    return joined.mapInArrow(run, f"tree string, rank long, row {kind}, about {about}, hash string, proof {PROOF}")


def _all_served(forest: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the leaves of whole trees; ``above`` has a row of rank ``TOP`` for each tree."""
    served = _served(forest[-1], above)
    for blocks in reversed(forest[:-1]):
        served = _served(blocks, above.unionByName(served.select("tree", "rank", "proof", "about")))
    return served


def merkle_proofs(rows: DataFrame, fields: list[str], id: str = "doc_id", source: str = "source",
                  carry: dict[str, Column] | None = None, path: str | None = None, levels: int = LEVELS) -> DataFrame:
    """Store the manifest of ``rows`` in the new folder ``path`` and return the proof of every row.

    A leaf hashes ``fields`` (see ``leaf_hash``). Each value of ``source``,
    null included, is a tree of its own, ordered by the integer ``id``, nulls
    first; rows with the same id follow the order of their hashes. The last
    tree has the sources in the order of their UTF-8 bytes, null first. A tree
    with one leaf is that leaf. No rows give no proofs.

    Returns ``id``, ``source``, leaf, subroot (of the source), root, proof, and
    the columns of ``carry``, computed from the same row.
    """
    spark, path = rows.sparkSession, path or job_dir(rows.sparkSession, "merkle-manifest")
    carry = carry or {}
    tree = F.col(source).cast("string")
    kept = F.struct(F.col(id).cast("long").alias("id"), *[c.alias(n) for n, c in carry.items()])
    rows.select(tree.alias("tree"), leaf_hash(*[F.col(f) for f in fields]).alias("hash"), kept.alias("row")).write.parquet(f"{path}/rows")
    hashes = spark.read.parquet(f"{path}/rows")
    hashes.repartitionByRange("tree", "row.id", "hash").sortWithinPartitions("tree", "row.id", "hash").write.parquet(f"{path}/leaves")
    forest = _forest(with_ranks(spark.read.parquet(f"{path}/leaves"), "tree"), f"{path}/blocks", levels)

    tops = [b.where("blocks = 1").select("tree", "root") for b in forest]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.unionByName(more)
    one = F.struct(F.col("tree").alias("source"), F.col("root").alias("subroot")).alias("row")
    subroots.repartitionByRange("tree").sortWithinPartitions("tree").select(F.lit("").alias("all"), F.col("root").alias("hash"), one).write.parquet(f"{path}/sources")
    last = _forest(with_ranks(spark.read.parquet(f"{path}/sources"), "all").withColumnRenamed("all", "tree"), f"{path}/source-blocks", levels)
    root = last[-1].select("root").head()
    start = spark.createDataFrame([("", TOP, [], (root and root[0],))], f"tree string, rank long, proof {PROOF}, about struct<root:string>")
    of_sources = _all_served(last, start).select(F.col("row.source").alias("tree"), F.lit(TOP).cast("long").alias("rank"), "proof",
                                                 F.struct("row.subroot", "about.root").alias("about"))
    return _all_served(forest, of_sources).select(
        F.col("row.id").alias(id), F.col("tree").alias(source), F.col("hash").alias("leaf"), "about.subroot", "about.root", "proof", *[f"row.{n}" for n in carry])
