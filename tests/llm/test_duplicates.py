"""Repetition, near duplicates, repeated passages and benchmark leaks against brute force."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest
import xxhash

from tests.llm.rows import no_documents, odd_documents, random_documents
from tripflow.llm.contamination import BenchmarkBlock, OverlapRules, benchmark_overlaps, drop_contaminated
from tripflow.llm.repetition import keep_unrepetitive, longest_repeats, repetition_report
from tripflow.llm.simhash import keep_one_per_group, near_duplicate_groups, near_links
from tripflow.llm.groups import smallest_reachable
from tripflow.llm.substrings import drop_repeated_passages, window_names

MAKERS = [odd_documents, random_documents, no_documents]


def groups(nodes, linked):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            x, y = find(a), find(b)
            top[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_longest_repeats():
    r = random.Random(3)
    for _ in range(200):
        docs = [[r.randint(1, r.choice([1, 2, 5])) for _ in range(r.randint(0, 20))] for _ in range(4)]
        want = []
        for d in docs:
            for i in range(len(d)):
                want.append(max([0] + [next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), 0) for j in range(len(d)) if j != i]))
        assert longest_repeats(np.array(sum(docs, []), np.uint64), np.array([len(d) for d in docs])).tolist() == want


@pytest.mark.parametrize("make", MAKERS)
def test_repetition_measures(spark, make):
    docs = make(spark)
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in repetition_report(docs).collect())
    want = []
    for d in docs.collect():
        w = (d.text or "").encode().split()
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        twice = {x for x in runs if runs.count(x) > 1} if len(w) < 1_000 else set(runs) if len(w) > 2_000 else set()
        inside = {k for i, x in enumerate(runs) if x in twice for k in (i, i + 1, i + 2)}
        lines = [x for x in (d.text or "").encode().split(b"\n") if x.strip()]
        want.append((str(d.doc_id), len(w), sum(len(x.decode()) for x in w), len(lines) - len(set(lines)), len(inside), len(w) < 50 or 100 * len(inside) > 50 * len(w)))
    assert got == sorted(want)
    assert keep_unrepetitive(docs).columns == docs.columns


def test_what_only_the_method_rejects(spark):
    """A paragraph said twice in a long text, and many short passages said twice."""
    def words(prefix, n):
        return " ".join(f"{prefix}{i}" for i in range(n))

    texts = [words("a", 900), words("a", 900) + " " + words("a", 60), words("a", 400) + " " + words("a", 40),
             " ".join(words(f"p{i}x", 9) + " " + words(f"own{i}x", 24) + " " + words(f"p{i}x", 9) for i in range(9))]
    got = repetition_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in got] == [(False, True), (False, False), (False, True), (False, False)]
    assert [(r.n_passage_words, r.longest_passage) for r in got] == [(0, 0), (120, 60), (80, 40), (162, 9)]


def test_memory_for_one_word_said_over_and_over():
    tracemalloc.start()
    assert longest_repeats(np.full(500_000, 7, np.uint64), np.array([500_000]))[0] == 499_999
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 500_000


def simhash_of(text):
    w = (text or "").encode().lower().split()
    h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicate_groups(spark):
    docs = random_documents(spark)
    prints = {d.doc_id: simhash_of(d.text) for d in docs.collect()}
    want = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert {d.doc_id for d in keep_one_per_group(docs).collect()} == set(want.values())


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (5, 5), (7, 5)} <= got
    assert sorted(str(d.doc_id) for d in keep_one_per_group(docs).collect()) == ["1", "4", "5", "8", "None"]
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def test_large_shards_lose_no_link(spark):
    r = random.Random(4)
    base = r.getrandbits(63)
    prints = sorted({base ^ sum(1 << r.randrange(20) for _ in range(r.randint(0, 4))) for _ in range(80)})
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(prints)], "fingerprint long, node long")
    want = groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.node: r.smallest for r in smallest_reachable(near_links(nodes, 2, shard_limit=5)).collect()}
    assert {n: found.get(n, n) for n in want} == want


def test_window_names_are_equal_where_words_are():
    r = random.Random(5)
    for _ in range(60):
        n = r.choice([1, 2, 3, 50])
        w = [r.randint(1, n) for _ in range(r.randint(6, 200))]
        w += w[:40] + [7, 7] + w[3:30]
        codes = np.array([xxhash.xxh64_intdigest(str(x)) for x in w], np.uint64)
        at = np.arange(len(w) - 5)
        pairs = set(zip([tuple(w[i:i + 6]) for i in at], window_names(codes, at, 6, r.randint(1, 3)).tolist()))
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


@pytest.mark.parametrize("make", MAKERS)
def test_repeated_passages(spark, make):
    docs, seen, want = make(spark), set(), []
    for d in sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id or 0, (d.text or "").encode())):
        w = (d.text or "").encode().split()
        keep = [True] * len(w)
        for i in range(len(w) - 19):
            if (run := tuple(w[i:i + 20])) in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(run)
        want.append((str(d.doc_id), len(w), len(w) - sum(keep), b" ".join(x for x, k in zip(w, keep) if k).decode()))
    assert sorted((str(r.doc_id), *r[1:]) for r in drop_repeated_passages(docs).collect()) == sorted(want)


def test_benchmark_leaks(spark):
    item = [f"q{i}" for i in range(30)]
    near = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [(1, "x y " + " ".join(item) + " z"), (2, ("x y " + " ".join(near)).upper()), (3, " ".join(item[:10])), (4, " ".join(reversed(item))), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in benchmark_overlaps(docs, bench, block_words=31).collect()}
    assert found == {(1, 7, 2, 30, 30), (2, 7, 3, 29, 26)}
    assert {d.doc_id for d in drop_contaminated(docs, bench).collect()} == {3, 4, 5, 6}
    assert benchmark_overlaps(odd_documents(spark), bench).count() == benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_items_of_few_words_count_as_a_line_of_their_own():
    block = BenchmarkBlock([(1, [b"what", b"is", b"it"]), (2, [b"yes"]), (3, [])], OverlapRules())
    assert block.overlaps([b"one two\nWhat is it?\nyes, it is", b"what is it then", b"", b"\nYES.\n"]) == [{(1, 2, 3, 3)}, set(), set(), {(2, 0, 1, 1)}]


def test_shared_passages_are_found_like_by_brute_force():
    """Random texts over few words: a document is found exactly if it holds 13 words or more that begin and end alike
    in an item and are equal in four of five places, or a whole item with as many equal words."""
    r = random.Random(8)
    items = [(i, [b"w%d" % r.randrange(40) for _ in range(r.randint(8, 40))]) for i in range(12)]
    texts = []
    for _ in range(150):
        words = [b"w%d" % r.randrange(40) for _ in range(r.randint(0, 30))]
        _, item = r.choice(items)
        first = r.randrange(len(item))
        words += [w if r.random() < 0.9 else b"other" for w in item[first:first + r.randint(5, 25)]] + [b"end"] * r.randint(0, 3)
        texts.append(words)

    def leaks(words, item):
        need = min(13, len(item))
        for shift in range(1 - len(item), len(words)):
            equal = [item[k - shift] == words[k] for k in range(max(0, shift), min(len(words), shift + len(item)))]
            for a in range(len(equal)):
                for b in range(a + need, len(equal) + 1):
                    if 5 * sum(equal[a:b]) >= 4 * (b - a) and (equal[a] and equal[b - 1] or b - a == len(item)):
                        return True
        return False

    found = [{i for i, *_ in hits} for hits in BenchmarkBlock(items, OverlapRules()).overlaps([b" ".join(t) for t in texts])]
    want = [{i for i, item in items if leaks(t, item)} for t in texts]
    assert sum(map(len, want)) > 30 and found == want


@pytest.mark.parametrize("n", [10, 13, 15, 16, 18])
def test_short_items_with_any_substituted_words_are_found(n):
    item = [b"q%d" % i for i in range(n)]
    block = BenchmarkBlock([(7, item)], OverlapRules())
    changed = list(itertools.combinations(range(n), n // 5))
    texts = [b"x y " + b" ".join(b"other" if i in c else w for i, w in enumerate(item)) + b" z" for c in changed]
    assert [c for c, hits in zip(changed, block.overlaps(texts)) if len(hits) != 1] == []


def test_all_overlaps_along_an_alignment_are_found():
    item = [b"q%d" % i for i in range(60)]
    text = b" ".join(b"other" if 20 <= i < 40 else w for i, w in enumerate(item))
    assert BenchmarkBlock([(7, item)], OverlapRules()).overlaps([text]) == [{(7, 0, 20, 20), (7, 40, 20, 20)}]
