"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from shoppulse.plans import catalog
from shoppulse.reference_sql import load_all
from tests.reference_check import compare

REFERENCE = load_all()
# Jobs that run a stream or write tables take longer; they are checked on the smaller sets.
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    result = compare(getattr(catalog, name)(spark, tables), tables, REFERENCE[name])
    assert result["columns_match"], result
    assert result["ok"], {k: result[k] for k in ("expected", "got", "n_missing", "n_extra", "missing", "extra")}


@pytest.mark.parametrize(
    "name", ["first_launch_per_day", "new_devices_all_dates", "route_logs", "parse_orders", "daily_totals"]
)
def test_job_matches_reference_at_sf001(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.01")
    result = compare(getattr(catalog, name)(spark, tables), tables, REFERENCE[name])
    assert result["ok"], {k: result[k] for k in ("expected", "got", "n_missing", "n_extra")}


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    tables = os.path.join(data_root, "odd")
    before = sorted(map(tuple, catalog.dau_by_hour(spark, tables).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, catalog.dau_by_hour(spark, tables).collect()))
        hourly = sorted(map(tuple, catalog.hourly_gmv(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert hourly == sorted(map(tuple, catalog.hourly_gmv(spark, tables).collect()))
