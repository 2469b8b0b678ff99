"""Token counts and stored ids equal the library's encoding of whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import no_documents, odd_documents, random_documents
from tripflow.llm.pretokens import pre_tokens
from tripflow.llm.token_counts import count_tokens
from tripflow.llm.token_planes import from_planes, read_token_planes, to_planes, write_token_planes


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_like_the_whole_text(library):
    r, split = random.Random(2), pre_tokens()
    for _ in range(2_000):
        text = "".join(r.choice("ab Z9 \n\t'sé“’—中ß\xa0\x1c\x85²º🎉.,!ll've  ") for _ in range(r.randint(0, 30))) + r.choice(["", "<|endoftext|>", " x"])
        assert [i for p in split(text) for i in split.piece_ids(p)] == ids(library, text)


@pytest.mark.parametrize("make", [odd_documents, random_documents, no_documents])
def test_counts(spark, library, make):
    docs = make(spark)
    want = sorted((str(d.doc_id), len((d.text or "").encode()), len(ids(library, d.text))) for d in docs.collect())
    got = count_tokens(docs, limit=20).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 20) for r in got)


@pytest.mark.parametrize("by_bit", [False, True])
@pytest.mark.parametrize("n", [0, 1, 7, 65_536, 70_001])
def test_planes_round_trip(n, by_bit):
    x = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint64).astype("<u4")
    assert np.array_equal(from_planes(to_planes(x, by_bit), n, by_bit), x)


@pytest.mark.parametrize("make", [odd_documents, random_documents, no_documents])
def test_stored_corpus(spark, library, tmp_dir, make):
    docs, path = make(spark), os.path.join(tmp_dir, "planes")
    write_token_planes(docs, path)
    want, start = [], 0
    for d in sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id or 0, (d.text or "").encode())):
        own = np.array(ids(library, d.text) + [0], "<u4")
        want.append((d.doc_id, start, len(own), zlib.crc32(own.tobytes()), own.tolist()))
        start += len(own)
    assert [tuple(r) for r in read_token_planes(spark, path, with_ids=True).orderBy("start").collect()] == want
