import os

import duckdb
import pytest

from vulnscope.session import build_session

PROJECT_TABLES = ("jamf_inventory", "intune_inventory", "app_mapping", "kev_feed", "feed_lines",
                  "cve_details", "kevs", "run_schedule", "ticket_receipts", "alert_outbox",
                  "device_register", "cve_detail_updates", "advisory_lines")


@pytest.fixture(scope="session")
def spark():
    session = build_session("vulnscope-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
