"""Period substitution and historical snapshots against the SQL that states them, with requests built here."""

import pytest

from tests.frames import assert_same_rows
from tidemark.plans import offline

# Requests the test builds: ordinary months, edge months, an ignored month and year, a repeat.
REQUESTS = [(1990, 6), (2000, 1), (2000, 12), (1975, 2), (2021, 7), (1949, 1), (2030, 5), (1990, 6),
            (1995, 13), (0, 4), (1960, 0)]
REQUESTS_CTE = "requests AS (SELECT * FROM (VALUES " + ", ".join(
    f"({y}, {m})" for y, m in REQUESTS) + ") t(req_year, req_month))"


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "req_year int, req_month int")


def test_period_asof_matches_sql(spark, sf_dir, duck, requests):
    assert_same_rows(offline.period_asof(spark, sf_dir, requests), duck,
                     offline.period_asof_sql(REQUESTS_CTE), keys=["req_year", "req_month", "zone_key"])


def test_historical_snapshot_matches_sql(spark, sf_dir, duck, requests):
    assert_same_rows(offline.historical_snapshot(spark, sf_dir, requests), duck,
                     offline.historical_snapshot_sql(REQUESTS_CTE), keys=["req_year", "req_month", "zone_key"])


def test_months_do_not_wrap(spark):
    from tidemark.operators.history import period_asof
    hist = spark.createDataFrame([("z", 1999, 12, 10.0), ("z", 2000, 5, 11.0), ("z", 2000, 7, 12.0),
                                  ("z", 1999, 6, 13.0)], "zone_key string, year int, month int, temp_mean double")
    zones = spark.createDataFrame([("z",)], "zone_key string")
    req = spark.createDataFrame([(2000, 1), (2000, 6)], "req_year int, req_month int")
    got = {(r.req_year, r.req_month): (r.matched_year, r.matched_month)
           for r in period_asof(req, zones, hist).collect()}
    assert got == {(2000, 1): (None, None), (2000, 6): (2000, 7)}
