import os
import tempfile

import duckdb
import pytest

from tidemark.session import build_session

TABLES = ["bottle_samples", "cast_headers", "sensor_readings", "device_lines", "float_profiles",
          "alert_texts", "sea_zones", "zone_agencies", "baseline_files"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-test-")
    # Tests run in local mode, where no shared folder is configured: give the session one.
    s = build_session(master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": scratch + "/shared",
                             "spark.driver.memory": "4g",
                             "spark.sql.warehouse.dir": scratch + "/warehouse"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
