"""Profiles without personal data, for work that needs real tables but no real people.

Invented values depend on the user's id and a secret number alone, so nothing
of the originals is in them, and a user looks the same in every version and
copy. A value is passed over if any version of the user has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.keyed import choice, pattern

#: Values tried for a column before one is made that is longer than all of the user's.
TRIED = 4
SYLLABLES = ["ba", "del", "fin", "ga", "jo", "ka", "lu", "mar", "ne", "or", "pel", "ri", "sa", "tu", "vin", "zo"]
DOMAINS = ["masked-a.example", "masked-b.example", "masked-c.example", "masked-d.example"]


def _name(seed: int, tag: str, key: Column) -> Column:
    return F.initcap(F.concat(*[choice(seed, f"{tag}:{i}", key, SYLLABLES) for i in range(3)]))


def _invented(seed: int, attempt: int, key: Column) -> dict[str, Column]:
    return {
        "first_name": _name(seed, f"mask first {attempt}", key),
        "last_name": _name(seed, f"mask last {attempt}", key),
        "user_name": F.concat(F.lower(_name(seed, f"mask login {attempt}", key)), pattern(seed, f"mask number {attempt}", key, "DDDD")),
        "phone_number": pattern(seed, f"mask phone {attempt}", key, "DDD-DDD-DDDD"),
        "driver_license_number": pattern(seed, f"mask license {attempt}", key, "LLL-DDDD"),
        "domain": F.lit(DOMAINS[attempt]),
    }


def mask_profiles(profiles: DataFrame, seed: int) -> DataFrame:
    """``profiles`` with names, login, phone, email and license invented; nulls and all other columns stay.

    ``seed`` is a secret: who knows it can tell which values were passed over,
    and thereby that the user has them. An email is First.Last@domain of the
    invented names.
    """
    user = F.col("user_id")
    tries = [_invented(seed, i, user) for i in range(TRIED)]
    columns = list(tries[0])

    def own(c: str) -> Column:
        return F.lower(F.trim(F.substring_index("email", "@", -1) if c == "domain" else F.col(c)))

    # One row a user and a bit for each value tried, however many versions there are.
    taken = [F.bit_or(sum(F.when(F.lower(t[c]) == own(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, t in enumerate(tries))).alias(f"_taken_{c}") for c in columns]
    longest = F.max(F.greatest(*[F.coalesce(F.length(own(c)), F.lit(0)) for c in columns])).alias("_longest")
    users = profiles.groupBy("user_id").agg(*taken, longest)

    def free(c: str) -> Column:
        longer = F.concat(F.repeat(F.lit("x"), F.col("_longest")), tries[0][c])
        return F.coalesce(*[F.when(F.col(f"_taken_{c}").bitwiseAND(F.lit(1 << i)) == 0, t[c]) for i, t in enumerate(tries)], longer)

    masks = users.select(user.alias("_user"), *[free(c).alias(f"_{c}") for c in columns])
    new = {c: F.col(f"_{c}") for c in columns if c != "domain"} | {"email": F.concat("_first_name", F.lit("."), "_last_name", F.lit("@"), "_domain")}
    joined = profiles.join(masks, user.eqNullSafe(F.col("_user")), "left")
    return joined.select(*[F.when(F.col(c).isNotNull(), new[c]).alias(c) if c in new else F.col(c) for c in profiles.columns])
