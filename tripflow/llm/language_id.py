"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word in both directions, gives every
byte position a distribution over languages, and a document's probabilities
pool those of all its positions. The state starts anew at white space, so a
word's positions are labelled alike wherever it stands, and a process labels
each distinct word once. Training is plain numpy: backpropagation through
time with Adam, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.texts import utf8

UNKNOWN = "und"
#: Longer words are read in pieces of this many bytes.
WORD_BYTES = 32
_LATIN_LETTER = re.compile(r"[A-Za-z]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _product(h: np.ndarray, u: np.ndarray) -> np.ndarray:
    """h @ u, in pieces too small for numpy to start threads, which cost more than they help beside other tasks."""
    out = np.empty((len(h), u.shape[1]), np.result_type(h, u))
    for k in range(0, len(h), 256):
        np.matmul(h[k:k + 256], u, out=out[k:k + 256])
    return out


def _scan(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte. x: bytes, a row per word; w: what each byte adds to
    the update gate, the reset gate and the candidate; u: what the state adds."""
    size = u.shape[0]
    h, states, steps = np.zeros((len(x), size), np.float32), [], []
    for t in range(x.shape[1]):
        a, b = w[x[:, t]], _product(h, u)
        gates = _sigmoid(a[:, :2 * size] + b[:, :2 * size])
        z, r = gates[:, :size], gates[:, size:]
        n = np.tanh(a[:, 2 * size:] + r * b[:, 2 * size:])
        steps.append((h, z, r, n, b[:, 2 * size:]))
        h = n + z * (h - n)
        states.append(h)
    return np.stack(states, 1), steps


def _scan_back(x: np.ndarray, u: np.ndarray, steps: list, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of w and u, given those of the states."""
    size = u.shape[0]
    dw, du, carry = np.zeros((256, 3 * size), d.dtype), np.zeros_like(u), np.zeros_like(d[:, 0])
    for t in range(x.shape[1] - 1, -1, -1):
        h, z, r, n, b = steps[t]
        g = d[:, t] + carry
        dn = g * (1 - z) * (1 - n * n)
        dz, dr = g * (h - n) * z * (1 - z), dn * b * r * (1 - r)
        np.add.at(dw, x[:, t], np.concatenate([dz, dr, dn], 1))
        back = np.concatenate([dz, dr, dn * r], 1)
        du += h.T @ back
        carry = g * z + back @ u.T
    return dw, du


@dataclass
class ByteTagger:
    """Weights of the network; ``languages`` names its outputs."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def new(cls, languages: list[str], size: int = 16, seed: int = 7) -> ByteTagger:
        rng = np.random.default_rng(seed)
        shapes = [(256, 3 * size), (size, 3 * size)] * 2 + [(2 * size, len(languages)), (len(languages),)]
        return cls(languages, [rng.normal(0, 0.3 if len(s) > 1 else 0, s).astype(np.float32) for s in shapes])

    def positions(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log probabilities, words x positions x languages, and what training needs."""
        wf, uf, wb, ub, v, c = self.weights
        forward, steps = _scan(x, wf, uf)
        backward, back_steps = _scan(x[:, ::-1], wb, ub)
        both = np.concatenate([forward, backward[:, ::-1]], 2)
        y = both @ v + c
        y -= y.max(2, keepdims=True)
        return y - np.log(np.exp(y).sum(2, keepdims=True)), (both, steps, back_steps)

    def gradients(self, x: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross entropy of all positions, and its gradients."""
        wf, uf, wb, ub, v, c = self.weights
        logp, (both, steps, back_steps) = self.positions(x)
        n, size, words = logp.shape[0] * logp.shape[1], uf.shape[0], np.arange(len(x))
        loss = -float(logp[words, :, label].mean())
        dy = np.exp(logp)
        dy[words, :, label] -= 1
        dy /= n
        d = dy @ v.T
        dwf, duf = _scan_back(x, uf, steps, d[..., :size])
        dwb, dub = _scan_back(x[:, ::-1], ub, back_steps, d[:, ::-1, size:])
        return loss, [dwf, duf, dwb, dub, both.reshape(n, -1).T @ dy.reshape(n, -1), dy.sum((0, 1))]

    def train(self, words: dict[int, tuple[np.ndarray, np.ndarray]], steps: int, batch: int = 512,
              rate: float = 0.01, seed: int = 7) -> None:
        """Adam over batches of words of one length. words: by length, their bytes and labels."""
        rng, lengths = np.random.default_rng(seed), sorted(words)
        share = np.array([n * len(words[n][1]) for n in lengths], float)
        m, s = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for t in range(1, steps + 1):
            x, label = words[lengths[rng.choice(len(lengths), p=share / share.sum())]]
            pick = rng.integers(0, len(x), min(batch, 4 * len(x)))
            _, grads = self.gradients(x[pick], label[pick])
            step = rate * min(1, 2 * (1 - t / (steps + 1)))
            for w, g, a, b in zip(self.weights, grads, m, s):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= step * (a / (1 - 0.9**t)) / (np.sqrt(b / (1 - 0.99**t)) + 1e-8)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """For each word: the sum of its positions' log probabilities by language, and their number."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        parts = [(i, w[k:k + WORD_BYTES]) for i, w in enumerate(words) for k in range(0, len(w), WORD_BYTES)]
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for part in parts:
            by_length.setdefault(len(part[1]), []).append(part)
        for n, group in by_length.items():
            for k in range(0, len(group), 4096):
                some = group[k:k + 4096]
                x = np.frombuffer(b"".join(w for _, w in some), np.uint8).reshape(-1, n)
                np.add.at(out, [i for i, _ in some], np.column_stack([self.positions(x)[0].sum(1), np.full(len(some), n)]))
        return out


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").split()


def _has_letter(text: str) -> bool:
    return bool(_LATIN_LETTER.search(text)) or any(map(str.isalpha, text))


def _first_by_language(rows: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows of each language by ``order``."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def train_language_tagger(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                          docs_per_language: int = 400, steps: int = 500, size: int = 16) -> ByteTagger | None:
    """Fit the network on at most ``docs_per_language`` documents of each language.

    The sample takes the documents whose ids hash lowest, with their whole
    texts; only their distinct words and how often they occur are brought
    together. Every language weighs the same. Rows with a null id, text or
    language are left out; None if no word is left.
    """
    known = (labelled.where(F.col(id).isNotNull() & F.col(text).isNotNull() & F.col(lang).isNotNull())
             .select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"), F.xxhash64(id).alias("draw")))
    # Draw by id alone, so that no texts are sent to be ranked. Hashes are even, so four
    # times the wanted number lie below a threshold, and only these are ranked. The
    # network has an output for each language, so there are few.
    ids = known.select("lang", "draw")
    share = ids.groupBy("lang").agg((4.0 * docs_per_language / F.approx_count_distinct("draw")).alias("share"))
    low = ids.join(F.broadcast(share), "lang").where(F.col("draw") / 2.0**64 + 0.5 < F.col("share")).select("lang", "draw")
    drawn = _first_by_language(low, docs_per_language, "draw").distinct()
    # Any number of rows can share a drawn id, so they are counted once more.
    sample = _first_by_language(known.join(F.broadcast(drawn), ["lang", "draw"], "left_semi").withColumn("by_text", F.xxhash64("text")), docs_per_language, "draw", "by_text")

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parts = [w[i:i + WORD_BYTES] for w in _words(t) for i in range(0, len(w), WORD_BYTES)]
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(parts), pa.string()), pa.array(parts, pa.binary())], ["lang", "part"])

    counted = sample.select("lang", "text").mapInArrow(split, "lang string, part binary").groupBy("lang", "part").count().orderBy("lang", "part").collect()
    languages = sorted({r.lang for r in counted})
    if not languages:
        return None
    words = {k: np.array([bytes(r.part) for r in counted if r.lang == k], object) for k in languages}
    often = {k: np.array([r["count"] for r in counted if r.lang == k]) for k in languages}
    rng, most = np.random.default_rng(7), min(60_000, max(n.sum() for n in often.values()))
    by_length: dict[int, list[tuple[bytes, int]]] = {}
    for label, k in enumerate(languages):
        for w in rng.choice(words[k], most, p=often[k] / often[k].sum()):
            by_length.setdefault(len(w), []).append((w, label))
    made = {n: (np.frombuffer(b"".join(w for w, _ in x), np.uint8).reshape(-1, n), np.array([k for _, k in x])) for n, x in by_length.items()}
    tagger = ByteTagger.new(languages, size)
    if len(languages) > 1:
        tagger.train(made, steps)
    return tagger


class _Scores(dict):
    """Row of each distinct word in a growing table of scores."""

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self)
        return n


#: Words and their scores under the network last used, for all tasks of a Python process.
_labelled: dict[int, tuple[_Scores, np.ndarray]] = {}


def identify_language(docs: DataFrame, tagger: ByteTagger | None, id: str = "doc_id", text: str = "text",
                      extra: dict[str, Column] | None = None) -> DataFrame:
    """Language of every whole text: id, the ``extra`` columns, lang_pred, score.

    The score is the pooled probability of the predicted language: the
    geometric mean over all byte positions, scaled to sum to one. Texts that
    are null or hold no letter, and all texts if nothing was learned, get
    ``und`` with score 0. A row comes back for every row, whatever its id.
    """
    chosen = docs.select(F.col(id), *(c.alias(k) for k, c in (extra or {}).items()), utf8(text).alias("_utf8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = hash((*tagger.languages, *(w.tobytes() for w in tagger.weights))) if tagger else 0
        seen, scores = _labelled.get(network) or (_Scores(), np.zeros((0, len(tagger.languages) + 1 if tagger else 1), np.float32))
        for rows in batches:
            texts = [x.decode("utf-8", "replace") for x in rows.column(rows.num_columns - 1).to_pylist()]
            known = np.array([bool(tagger and _has_letter(x)) for x in texts], bool)
            pred, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                if len(seen) > 1_000_000:
                    seen, scores = _Scores(), scores[:0]
                at = []
                for x, ok in zip(texts, known):
                    if ok:
                        words = _words(x)
                        at.append(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)))
                new = list(seen)[len(scores):]
                scores = np.concatenate([scores, tagger.word_scores(new)]) if new else scores
                _labelled.clear()
                _labelled[network] = seen, scores
                pooled = np.array([scores[x].sum(0, dtype=np.float64) for x in at])
                p = np.exp(pooled[:, :-1] / pooled[:, -1:])
                p /= p.sum(1, keepdims=True)
                pred[known], score[known] = np.array(tagger.languages, object)[p.argmax(1)], p.max(1)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(pred, pa.string()), pa.array(score)], [*rows.schema.names[:-1], "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, f"{fields}, lang_pred string, score double")
