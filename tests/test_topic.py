"""Topic decoding and validation against a record-by-record Python statement of the rules."""

import datetime as dt
import os

import pytest

from tests import topic_rules as rules
from tests.conftest import data_dir
from tripflow.plans import volume

SCALES = ["sf0.01", "odd"]


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    root = os.path.join(data_dir(), request.param)
    return root, rules.read(root, "ride_messages")


def test_hourly_trip_volume_matches_rules(spark, case):
    root, messages = case
    got = {r["window_start"]: (r["trips"], r["total_minutes"], r["total_distance_m"])
           for r in volume.hourly_trip_volume(spark, root).collect()}
    want = rules.hourly_volume(messages)
    assert set(got) == set(want)
    for h, (n, mins, dist) in want.items():
        assert got[h][:2] == (n, mins)
        assert abs(got[h][2] - dist) <= n  # per-trip rounding of last-ulp differences
