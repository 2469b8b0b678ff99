"""Secrets in texts: fixed patterns, and random-looking strings by character models.

Two Markov models give the chance of each character after the one before it,
one learned from random strings and one from ordinary identifiers. A long
token whose characters are on average clearly likelier under the first is
reported as random. Everything is built from column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ASSIGNED_CHARS = 12


@dataclass(frozen=True)
class StringModels:
    """Log likelihood ratio, random over ordinary, of each character after each other."""

    ratios: tuple[float, ...]

    def mean_ratio(self, token: Column) -> Column:
        """Mean ratio over the characters of a token made of ``ALPHABET``."""
        n = len(ALPHABET)
        table_ = F.split(F.lit(",".join(f"{x:.5f}" for x in self.ratios)), ",").cast("array<double>")
        places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        pairs = F.zip_with(F.slice(places, 1, F.length(token) - 1), F.slice(places, 2, F.length(token) - 1), lambda a, b: (a - 1) * n + b)
        return F.aggregate(pairs, F.lit(0.0), lambda total, k: total + F.element_at(table_, k)) / (F.length(token) - 1)


def train_string_models(samples: DataFrame) -> StringModels:
    """Learn both models from labelled samples (token: string, random: boolean).

    Characters outside the alphabet and rows with nulls are left out. Counts of
    character pairs, a few thousand at most, come back to the driver.
    """
    pairs = (samples.where("random is not null and length(token) > 1")
             .select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))).alias("pair"))
             .where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count().collect())
    seen = {(r["random"], r["pair"]): r["count"] for r in pairs}
    total = {(kind, a): sum(seen.get((kind, a + b), 0) for b in ALPHABET) for kind in (True, False) for a in ALPHABET}
    chance = lambda kind, a, b: (seen.get((kind, a + b), 0) + 0.5) / (total[kind, a] + 0.5 * len(ALPHABET))
    return StringModels(tuple(math.log(chance(True, a, b) / chance(False, a, b)) for a in ALPHABET for b in ALPHABET))


def sample_strings(docs: DataFrame, n_docs: int = 2_000, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Labelled samples from at most ``n_docs`` documents, those whose ids hash lowest.

    Random strings are digests of the texts in base 64 and in hexadecimal
    digits; ordinary identifiers are the texts' own words, without those that
    a fixed pattern reports.
    """
    # Draw by id alone, so that no texts are sent to be ranked.
    known = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull()).withColumn("_draw", F.xxhash64(id))
    some = known.join(F.broadcast(known.select("_draw").orderBy("_draw").limit(n_docs)), "_draw", "left_semi").select(text)
    digest = F.sha2(text, 512)
    random = some.select(F.explode(F.array(F.base64(F.unhex(digest)), digest)).alias("token"), F.lit(True).alias("random"))
    words = some.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("token"), F.lit(False).alias("random"))
    return random.unionByName(words.where(~F.col("token").rlike(f"{ACCESS}|{HEX}")))


def _matches(text: Column, kind: int, pattern: str, value: int = 0) -> Column:
    """An array of all matches: kind, number, characters since the last match, length, value."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"))
    made = F.transform(F.filter(found, lambda x: x["all"].isNotNull()), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["all"]).alias("length"), x["value"].alias("value")))
    return F.when(text.rlike(pattern), made).otherwise(F.array().cast("array<struct<kind: int, number: int, gap: int, length: int, value: string>>"))


def find_secrets(docs: DataFrame, models: StringModels, least_ratio: float = 1.0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every whole text, one row for each row.

    Returns id; n_assign, n_access, n_hex, n_random; and spans, an array of
    (start, kind, end) in code points, end exclusive, by start and then in the
    order of ``KINDS``. A random span has ``least_ratio`` nats a character or
    more in favour of the random model. It may also be part of a span of
    another kind. Null and empty texts have no spans. Repeated ids and rows
    keep a row each; columns other than id and text are ignored.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    matches = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), whole.alias("whole"))
               .select("row", "id", F.explode_outer(F.concat(
                   _matches(F.col("whole"), 0, ASSIGN, 2), _matches(F.col("whole"), 1, ACCESS),
                   _matches(F.col("whole"), 2, HEX), _matches(F.col("whole"), 3, CANDIDATE))).alias("m"))
               .select("row", "id", "m.*").repartition("row"))
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("number"))
    holds = F.when(F.col("kind") == 0, F.length("value") >= ASSIGNED_CHARS).when(F.col("kind") == 3, models.mean_ratio(F.col("value")) >= least_ratio).otherwise(F.col("kind").isNotNull())
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "kind", F.col("end"))
    placed = matches.withColumn("end", end).withColumn("holds", holds)
    count = lambda k: F.count_if(F.col("holds") & (F.col("kind") == k)).alias(f"n_{KINDS[k]}")
    return (placed.groupBy("row").agg(F.max("id").alias(id), *(count(k) for k in range(len(KINDS))), F.sort_array(F.collect_list(F.when(F.col("holds"), span))).alias("spans"))
            .drop("row"))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))
