"""Tables by name inside a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessflow import schemas

GATEWAY_LOG = "gateway_log"
ACCESS_LOG = "access_log"
MESSAGES = "messages"
TEXT_LINES = "text_lines"
USER_AGENT_HOURLY = "user_agent_hourly"
RESPONSE_TIME_PERCENTILE = "response_time_percentile"

SCHEMAS = {
    GATEWAY_LOG: schemas.LINES,
    ACCESS_LOG: schemas.ACCESS_LOG,
    MESSAGES: schemas.MESSAGES,
    TEXT_LINES: schemas.LINES,
    USER_AGENT_HOURLY: schemas.USER_AGENT_HOURLY,
    RESPONSE_TIME_PERCENTILE: schemas.RESPONSE_TIME_PERCENTILE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table with its declared schema (no inference)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())
