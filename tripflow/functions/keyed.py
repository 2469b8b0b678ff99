"""Repeatable randomness: every draw is a hash of (seed, tag, row key).

``F.rand(seed)`` depends on how rows are split into partitions; hashing the
row key does not, so the same arguments give the same rows on any cluster.
Each entity and field uses its own tag, so draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(seed: int, tag: str, key: Column) -> Column:
    """A uniform double in [0, 1) keyed by (seed, tag, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def randint(seed: int, tag: str, key: Column, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.floor(uniform(seed, tag, key) * F.lit(hi - lo + 1))).cast("int")


def choice(seed: int, tag: str, key: Column, words: list[str]) -> Column:
    """A word drawn uniformly from ``words``."""
    idx = F.floor(uniform(seed, tag, key) * F.lit(len(words))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx)


def uuid4(seed: int, tag: str, key: Column, attempt: Column | None = None) -> Column:
    """Lower-case UUID v4 text from md5(seed:tag:key[:attempt]).

    The version digit is 4 and the variant digit one of 8, 9, a, b.
    """
    parts = [F.lit(str(seed)), F.lit(tag), key.cast("string")]
    if attempt is not None:
        parts.append(attempt.cast("string"))
    h = F.md5(F.concat_ws(":", *parts))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def pattern(seed: int, tag: str, key: Column, template: str) -> Column:
    """Fill a template: 'L' a capital letter, 'D' a digit, other characters kept."""
    letters, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    pieces = []
    for i, ch in enumerate(template):
        if ch in "LD":
            alphabet = letters if ch == "L" else digits
            idx = F.floor(uniform(seed, f"{tag}:{i}", key) * F.lit(len(alphabet))).cast("int") + 1
            pieces.append(F.substring(F.lit(alphabet), idx, 1))
        else:
            pieces.append(F.lit(ch))
    return F.concat(*pieces)
