"""Masked profiles keep what is not personal and hold no value that the user ever had."""

import os
from collections import Counter, defaultdict

import pytest

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.operators import masking
from tripflow.plans.users import mask_user_profiles

MASKED = ["first_name", "last_name", "user_name", "phone_number", "email", "driver_license_number"]


def laws_hold(originals, rows):
    had, new = defaultdict(set), defaultdict(set)
    for r in originals:
        for c in MASKED:
            had[r["user_id"], c].add(r[c] and r[c].strip().lower())
    for r in rows:
        for c in MASKED:
            if r[c] is not None:
                assert r[c].strip().lower() not in had[r["user_id"], c]
                new[r["user_id"], c].add(r[c])
        if None not in (r["email"], r["first_name"], r["last_name"]):
            assert r["email"].startswith(f"{r['first_name']}.{r['last_name']}@")
    assert all(len(v) == 1 for v in new.values())

    def rest(r):
        return tuple((c, str(v) if c != "received_at" else v.timestamp()) if c not in MASKED else (c, v is None) for c, v in r.items())

    assert Counter(map(rest, originals)) == Counter(map(rest, rows))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_laws(spark, scale):
    root = os.path.join(data_dir(), scale)
    rows = [r.asDict() for r in mask_user_profiles(spark, root, seed=9).collect()]
    laws_hold(rules.read(root, "user_profiles"), rows)
    assert Counter(map(str, rows)) == Counter(str(r.asDict()) for r in mask_user_profiles(spark, root, seed=9).collect())


def test_values_that_the_user_has_are_passed_over(spark, monkeypatch):
    """With one syllable and one domain every value tried is the user's own."""
    monkeypatch.setattr(masking, "SYLLABLES", ["ba"])
    monkeypatch.setattr(masking, "DOMAINS", ["a.example"] * masking.TRIED)
    columns = ["user_id", *MASKED, "user_type"]
    rows = [("u", " BABABA ", "Bababa", "x", "1", "Bababa.Bababa@A.example", None, "driver"), ("u", None, "Other name", None, "2", None, "L", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    laws_hold([dict(zip(columns, r)) for r in rows], [r.asDict() for r in masking.mask_profiles(df, 1).collect()])
