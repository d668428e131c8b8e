"""Subscribing to the message topic.

Production reads Kafka (``format='kafka'``) and maps its columns to the message schema; a
captured copy of the topic (Parquet files) is read with the file source, one or more files per
micro-batch. Either way the stream has the columns of :data:`MESSAGE_SCHEMA`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
    StructField("created_at", TimestampType()),
])

RECEIPT_SCHEMA = StructType([*MESSAGE_SCHEMA.fields[:3], StructField("received_at", TimestampType())])

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str,
                   max_offsets_per_trigger: int | None = None, **options) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topics))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("created_at"))


def captured_messages(spark: SparkSession, folder: str, file_glob: str | None = None,
                      files_per_batch: int = 1, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Stream a captured copy of the topic: Parquet files in ``folder`` (optionally only those
    matching ``file_glob``), ``files_per_batch`` new files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
