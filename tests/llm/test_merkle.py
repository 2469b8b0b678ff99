"""Hashes and proofs equal those of trees built row by row."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents, random_documents
from tripflow.llm.merkle import _size, addresses, folded, leaf_hash, merkle_proofs, proof_hash

FIELDS = ["doc_id", "block", "lang", "id", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and the siblings of each leaf from its own level to the root's."""
    rows = [leaves]
    while len(rows[-1]) > 1:
        rows.append([h(*rows[-1][i:i + 3]) for i in range(0, len(rows[-1]), 3)])
    beside = []
    for leaf in range(len(leaves)):
        own = []
        for level, row in enumerate(rows[:-1]):
            i = leaf // 3**level
            own += [x for j, x in enumerate(row[i - i % 3:i - i % 3 + 3]) if j != i % 3]
        beside.append(own)
    return rows[-1][0], beside


def plain_proofs(docs):
    sources = {}
    for d in docs:
        texts = [None if d[f] is None else str(d[f]) for f in FIELDS]
        leaf = h(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])
        sources.setdefault(d["lang"], []).append((d["doc_id"] is not None, d["doc_id"] or 0, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order]) if order else (None, [])
    return sorted((str(i if known else None), str(s), leaf, trees[s][0], root, h(*own, *up))
                  for s, up in zip(order, above) for (known, i, leaf), own in zip(sorted(sources[s]), trees[s][1]))


@pytest.mark.parametrize("levels", range(1, 8))
def test_every_node_has_its_own_place(levels):
    places = np.concatenate([addresses(d, levels) for d in range(levels)])
    assert sorted(places) == list(range(_size(levels)))
    assert addresses(0, levels)[0] == 0


def in_sources(docs, n):
    """Documents dealt to sources of very different sizes, null among them."""
    name = F.when(F.col("doc_id") % 7 > 1, "web").when(F.col("doc_id") % 7 == 1, F.concat(F.lit("é"), (F.col("doc_id") % n).cast("string")))
    return docs.withColumn("lang", name)


@pytest.mark.parametrize("levels", [1, 2, 8])
@pytest.mark.parametrize("make", [odd_documents, random_documents, no_documents])
def test_proofs(spark, make, levels):
    docs = in_sources(make(spark), 5)
    got = merkle_proofs(docs, FIELDS, source="lang", levels=levels).withColumn("again", folded(F.col("leaf"), F.col("proof"))).withColumn("p", proof_hash(F.col("proof")))
    rows = got.collect()
    assert sorted((str(r.doc_id), str(r.lang), r.leaf, r.subroot, r.root, r.p) for r in rows) == plain_proofs(docs.collect())
    assert all(r.again == r.root for r in rows)


def test_a_changed_row_leads_to_another_root(spark):
    docs = random_documents(spark, n=60).withColumn("source", F.lit("one"))
    changed = leaf_hash(F.col("doc_id"), F.when(F.col("doc_id") % 5 == 0, F.lit("other")).otherwise(F.col("text")))
    got = merkle_proofs(docs, ["doc_id", "text"], carry={"now": changed}).select("doc_id", "root", folded(F.col("now"), F.col("proof")).alias("found"))
    assert {r.doc_id for r in got.collect() if r.found != r.root} == set(range(0, 60, 5))
