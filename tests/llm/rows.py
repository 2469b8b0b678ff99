"""Small document tables for the corpus tests. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, block string, id int, fingerprint int"


def odd_documents(spark):
    """Nulls, empty and blank texts, a long text, repeated rows, and columns named like internal ones."""
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "a short text."), (5, "a short text."), (None, "no id here"), (7, "A short text."), (8, "é<|endoftext|>中文 … ok")]
    return spark.createDataFrame([(i, t, None, "x", 3, 4) for i, t in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def random_documents(spark, n=120, seed=1, passages=6, partitions=5):
    """Texts over a small vocabulary that share passages; some are near or exact copies."""
    r = random.Random(seed)
    words = [a + b for a in ("ba", "ke", "lo", "mi", "ru") for b in ("n", "st", "", "tion", "X", ".")]
    shared = [[r.choice(words) for _ in range(r.randint(18, 60))] for _ in range(passages)]
    texts = []
    for _ in range(n):
        text = [r.choice(words) for _ in range(r.randint(0, 80))]
        if r.random() < 0.5:
            text += r.choice(shared) + [r.choice(words) for _ in range(r.randint(0, 9))]
        if texts and r.random() < 0.2:
            text = r.choice(texts).split()
            if text and r.random() < 0.5:
                text[r.randrange(len(text))] = "changed"
        texts.append(" ".join(text))
    rows = list(enumerate(texts))
    r.shuffle(rows)
    return spark.createDataFrame([(i, t, None, "x", 3, 4) for i, t in rows], SCHEMA).repartition(partitions)
