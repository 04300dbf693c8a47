"""Message topic streams with key and value decoded as text.

``kafka_stream`` is the production source.  ``table_stream`` replays a stored table of
records (same columns) through the file source, which is how the jobs run where no
broker is reachable; both give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.plans import storage
from accessflow.schemas import MESSAGES

COLUMNS = MESSAGES.fieldNames()


def topic_list(topics: str) -> list[str]:
    """Split a comma-separated list; repeated names count once, names match exactly."""
    seen: list[str] = []
    for name in topics.split(","):
        if name and name not in seen:
            seen.append(name)
    return seen


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Subscribe to the de-duplicated topics; needs the Kafka connector on the classpath."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topic_list(topics)))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def table_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "messages.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet record files matching ``file_glob`` in ``folder``, or every part
    file of the table if ``file_glob`` names one that is a folder itself."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, table = storage.filesystem(spark, f"{folder.rstrip('/')}/{file_glob}")
    if fs.exists(table) and fs.getFileStatus(table).isDirectory():
        return reader.parquet(table.toString()).select(*COLUMNS)
    return reader.option("pathGlobFilter", file_glob).parquet(folder).select(*COLUMNS)


def subscribe(records: DataFrame, topics: str) -> DataFrame:
    """Keep records of the listed topics (exact names, each once)."""
    return records.where(F.col("topic").isin(topic_list(topics)))
