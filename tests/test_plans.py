"""Plans of the jobs: columns read from storage, and bodies that stay out of shuffles."""

import os
import re

import pytest

from tests.conftest import data_dir
from tripflow.plans import parties, users
from tripflow.plans.common import valid_topic_records
from tripflow.sources import tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, table, most", [
    (parties.customer_tier_metrics, "user_profiles", 7),
    (parties.top_customers_by_tier, "user_profiles", 4),
    (users.rating_rollup_by_type, "user_profiles", 4),
    (users.shared_email_accounts, "user_profiles", 3),
    (users.fleet_mix_cube, "vehicles", 5),
    (parties.vehicle_category_metrics, "vehicles", 3),
    (parties.trips_by_model_year, "vehicles", 3),
])
def test_scan_reads_only_needed_columns(spark, root, job, table, most):
    scans = [x for x in plan(job(spark, root)).splitlines() if "FileScan" in x and table in x]
    assert scans
    for scan in scans:
        assert len(re.search(r"FileScan parquet \[(.*?)\]", scan).group(1).split(",")) <= most


def test_filter_on_validity_does_not_parse_again(spark, root):
    filters = [x for x in plan(valid_topic_records(spark, root)).splitlines() if re.search(r"\bFilter\b", x)]
    assert filters and not any("RLIKE" in x or "_bodies" in x for x in filters)
