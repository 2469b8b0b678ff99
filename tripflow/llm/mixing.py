"""Mixing documents to target weights when their domains are only partly known.

A classifier learned from a table of labelled documents gives every document a
probability for each domain. Nonnegative rates (how often a document is used)
are then fitted so that the expected tokens of each domain match a target:
least squares by projected gradient steps, each of which is one aggregation. A
document of a domain that is to keep or gain tokens is used at least once, and
documents of a domain that is not wanted are left out whatever its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.texts import checkpointed, utf8

_PARTS = re.compile(r"^[^\w]*(\w*)(.*)$", re.S)


def _features(text: str) -> set[str]:
    """What a text holds: its words, what follows them, and how varied they are."""
    words = text.split()
    distinct = set(words)
    out = {"varied %d" % (5 * len(distinct) // max(1, len(words)))}
    for w in distinct:
        word, rest = _PARTS.match(w).groups()
        out.add(word.lower())
        out.add("upper " if word.isupper() and len(word) > 1 else "")
        out.add(" " + rest[:3])
    return out


@dataclass
class DomainClassifier:
    """Softmax regression on the presence of features. weights: feature x domain; the last row is the bias."""

    domains: list[str]
    features: dict[str, int]
    weights: np.ndarray

    def posteriors(self, texts: list[str]) -> np.ndarray:
        y = np.empty((len(texts), len(self.domains)))
        for i, t in enumerate(texts):
            at = [k for k in map(self.features.get, _features(t)) if k is not None]
            y[i] = self.weights[at].sum(0) + self.weights[-1]
        y = np.exp(y - y.max(1, keepdims=True))
        return y / y.sum(1, keepdims=True)


def _telling_features(found: list[set[str]], label: np.ndarray, n_domains: int) -> dict[str, int]:
    """Features whose share in some domain differs from the overall share by more
    than chance would bring about in any of them; the others only invite overfitting."""
    counts: dict[str, np.ndarray] = {}
    for x, k in zip(found, label):
        for f in x:
            counts.setdefault(f, np.zeros(n_domains))[k] += 1
    names = sorted(f for f, c in counts.items() if c.sum() >= 5)
    if not names:
        return {}
    each, size = np.array([counts[f] for f in names]), np.bincount(label, minlength=n_domains)
    share = each.sum(1, keepdims=True) / len(label)
    z = np.abs(each - share * size) / np.sqrt(np.maximum(share * (1 - share) * size * (1 - size / len(label)), 1e-9) + 0.25)
    return {names[i]: n for n, i in enumerate(np.flatnonzero(z.max(1) > np.sqrt(2 * np.log(len(names) + 1))))}


def train_domain_classifier(docs: DataFrame, labels: DataFrame, domain: str, id: str = "doc_id", text: str = "text",
                            max_docs: int = 3_000, steps: int = 200) -> DomainClassifier | None:
    """Learn domains from the documents that ``labels`` covers.

    ``domain`` is a SQL expression over ``labels``. At most ``max_docs`` documents
    are used, those whose ids hash lowest, with their whole texts; only what a
    text holds is brought together. Rows without a text or domain are left out;
    None if none is left.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_features(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["domain", "features"])

    known = labels.select(F.col(id).alias("_id"), F.expr(domain).cast("string").alias("_domain")).where("_domain is not null")
    known = known.select("*", F.xxhash64("_id").alias("_draw")).orderBy("_draw", "_domain").limit(max_docs)
    # Any number of rows can share an id; each id gives its first row before any gives a second.
    one_by_one = Window.partitionBy("_id").orderBy(F.xxhash64("_text"), "_domain")
    rows = (docs.where(F.col(text).isNotNull()).select(F.col(id).alias("_id"), F.col(text).cast("string").alias("_text"))
            .join(F.broadcast(known), "_id").withColumn("_n", F.row_number().over(one_by_one)).where(F.col("_n") <= max_docs)
            .orderBy("_n", "_draw").limit(max_docs).orderBy("_draw", "_domain", "_n").select("_domain", "_text")
            .mapInArrow(read, "domain string, features array<string>").collect())
    if not rows:
        return None
    domains, found = sorted({r[0] for r in rows}), [set(r[1]) for r in rows]
    label = np.array([domains.index(r[0]) for r in rows])
    features = _telling_features(found, label, len(domains))
    at = [sorted(features[f] for f in x if f in features) for x in found]
    row, column = np.repeat(np.arange(len(at)), list(map(len, at))), np.array([i for x in at for i in x], np.int64)
    n, k = len(rows), len(domains)
    weights, truth = np.zeros((len(features) + 1, k)), np.eye(k)[label]
    grad_sum = np.full_like(weights, 1e-8)
    for _ in range(steps):
        y = np.column_stack([np.bincount(row, weights[column, j], n) for j in range(k)]) + weights[-1]
        p = np.exp(y - y.max(1, keepdims=True))
        d = (p / p.sum(1, keepdims=True) - truth) / n
        grad = np.vstack([np.column_stack([np.bincount(column, d[row, j], len(features)) for j in range(k)]), d.sum(0)])
        grad[:-1] += 1e-5 * weights[:-1]
        grad_sum += grad * grad
        weights -= 0.1 * grad / np.sqrt(grad_sum)
    return DomainClassifier(domains, features, weights)


def domain_posteriors(docs: DataFrame, model: DomainClassifier, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, n_tokens (words) and posteriors, in the order of ``model.domains``."""
    spark = docs.sparkSession
    chosen = docs.select(F.col(id), utf8(text).alias("_utf8"))
    shared = spark.sparkContext.broadcast(model)  # bounded by the labelled sample

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [x.decode("utf-8", "replace") for x in rows.column(1).to_pylist()]
            p = shared.value.posteriors(texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([len(t.split()) for t in texts], pa.int64()),
                                              pa.array(list(p), pa.list_(pa.float64()))], [id, "n_tokens", "posteriors"])

    return chosen.mapInArrow(run, f"`{id}` {chosen.schema[0].dataType.simpleString()}, n_tokens long, posteriors array<double>")


def fit_rates(posteriors: DataFrame, domains: list[str], shares: dict[str, float], total: float | None = None,
              tolerance: float = 1e-3) -> Column:
    """Rates, as an expression over ``posteriors``, whose expected domain tokens match the shares.

    total: tokens wanted; by default so many that the largest domain with a
    share keeps its own. Documents likeliest in a domain without a share get 0
    and count for no other domain; those likeliest in one that has too few
    tokens, or just enough, get 1 at least. Where the classifier is unsure of a
    domain, its target may be missed rather than such documents dropped for it.

    Each step moves the rates against the gaps of all domains, in proportion to
    a document's probabilities and scaled by the domain's own tokens, so a rare
    domain is fitted like a common one; then rates below their least are put
    back to it. The fit ends when all gaps are closed or stay as they are.
    """
    share = np.array([shares.get(d, 0.0) for d in domains])
    if not share.sum():
        raise ValueError(f"no target for any of the domains {domains}")
    wanted = np.flatnonzero(share)
    share, weight = share[wanted] / share.sum(), F.col("n_tokens").cast("double")
    each = [F.element_at("posteriors", int(i) + 1) for i in wanted]
    left_out = F.array_max(F.array(*each)) < F.array_max("posteriors")

    def tokens(rate: Column) -> np.ndarray:
        row = posteriors.select("n_tokens", "posteriors", rate.alias("rate")).agg(*(F.sum(weight * F.col("rate") * p) for p in each)).first()
        return np.array([x or 0.0 for x in row])

    own = now = tokens(F.when(left_out, 0.0).otherwise(1.0))
    largest = int(np.argmax(own))
    target = share * (total or own[largest] / share[largest])
    lasting = [p for p, has, wants in zip(each, own, target) if wants >= has * (1 - tolerance)]
    least = F.when(F.greatest(F.lit(0.0), F.lit(0.0), *lasting) == F.array_max("posteriors"), 1.0).otherwise(0.0)
    pull, scale = np.zeros(len(wanted)), np.maximum(own, 1e-9 * own.sum())

    def rates() -> Column:
        return F.when(left_out, 0.0).otherwise(F.greatest(least, 1 - sum(p * float(g) for p, g in zip(each, pull))))

    while own.sum() and (np.abs(now - target) > tolerance * scale).any():
        pull += (now - target) / scale
        before, now = now, tokens(rates())
        if (np.abs(now - before) <= 0.1 * tolerance * scale).all():
            break
    return rates()


def mixing_rates(docs: DataFrame, labels: DataFrame, domain: str, shares: dict[str, float], total: float | None = None,
                 id: str = "doc_id", text: str = "text") -> DataFrame:
    """How often to use every document: id, n_tokens, domain, probability, rate, copies.

    domain and probability are the likeliest domain's. ``copies`` makes a rate
    whole: its fraction is drawn by a hash of the id, but no copy is added for
    less than 0.05. Without labelled documents every rate is 1 and the domain null. Null and empty texts have no tokens and the posteriors of a
    text without features. Every row counts and comes back, repeated or not.
    """
    model = train_domain_classifier(docs, labels, domain, id, text)
    if model is None:
        return docs.select(id, F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long").alias("n_tokens"), F.lit(None).cast("string").alias("domain"),
                           F.lit(None).cast("double").alias("probability"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    posteriors = domain_posteriors(docs, model, id, text).transform(checkpointed)
    draw = F.pmod(F.xxhash64(F.lit("copies"), id), F.lit(1_000_000)) / 1_000_000
    best = F.array_max("posteriors")
    rate = F.col("rate")
    drawn = F.when((rate >= 1) & (rate - F.floor(rate) <= 0.05), F.floor(rate)).otherwise(F.floor(rate + draw))
    return (posteriors.withColumn("rate", fit_rates(posteriors, model.domains, shares, total))
            .select(id, "n_tokens", F.element_at(F.array(*map(F.lit, model.domains)), F.array_position("posteriors", best).cast("int")).alias("domain"),
                    best.alias("probability"), "rate", drawn.cast("int").alias("copies")))


def mix_to_shares(docs: DataFrame, labels: DataFrame, domain: str, shares: dict[str, float], total: float | None = None,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as its copies say, with all their columns.

    Repeated rows with one id share the most copies that any of them has; rows
    without an id stay once.
    """
    rates = mixing_rates(docs, labels, domain, shares, total, id, text).groupBy(F.col(id).alias("id")).agg(F.max("copies").alias("copies"))
    often = docs.select(F.struct("*").alias("row")).join(rates, F.col(f"row.{id}") == F.col("id"), "left")
    return often.select("row", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))).select("row.*")
