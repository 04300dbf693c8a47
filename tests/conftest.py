import collections
import datetime
import decimal
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["gateway_log", "access_log", "messages", "text_lines", "user_agent_hourly", "response_time_percentile"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("accessflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="accessflow-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session


def odd_folder(data_dir: str) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys, kept
    beside the scale folders; tests that need it skip when it is not there."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return folder


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def rows_of(df):
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    return collections.Counter(tuple(norm(v) for v in r) for r in con.sql(f"SELECT {quoted} FROM ({sql})").fetchall())
