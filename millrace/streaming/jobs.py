"""Streaming jobs over the message topic.

Landing: copies of a message (same topic, partition and offset) are dropped by a streaming
de-duplication whose state is keyed by the message key and partitioned across the cluster;
the file sink commits each micro-batch atomically and the checkpoint records progress, so a
stop and restart resumes where it stopped and a replayed batch replaces its own files.

Every landed message carries ``batch_ts``, the micro-batch's trigger time in microseconds (constant
within a batch, rising across batches), which records which messages each batch held. Per-batch word
counts, the per-batch top ten and running totals are computed from the landed table, so they
follow the batches exactly and are recomputed identically after any restart.

A topic that never ends is followed in short drains (:func:`follow_word_counts`): each lands what has
arrived, then counts and writes the batches that are new, until the caller stops it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from threading import Event

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import space_words
from millrace.functions.times import utc_date
from millrace.operators.text import classify_texts
from millrace.storage import add_snapshot, existing_table, latest_snapshot
from millrace.streaming.source import MESSAGE_KEY


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def distinct_messages(stream: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Drop copies of a message.

    Without ``dedup_horizon`` every key seen is remembered (exact for any delay between copies;
    state grows with the number of distinct messages and lives in the state store). With a
    horizon such as ``'2 hours'``, keys are forgotten once the ``created_at`` watermark passes
    them, which bounds the state when copies are known to arrive within that horizon.
    """
    if dedup_horizon:
        return stream.withWatermark("created_at", dedup_horizon).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    return stream.dropDuplicates(MESSAGE_KEY)


@dataclass
class Landed:
    messages: DataFrame | None      # the landed table (batch reader); None while the query runs
    path: str
    checkpoint: str
    query: StreamingQuery | None = None     # the running query, to watch or stop


def keep_state_on_disk(stream: DataFrame) -> None:
    """Keep stream state in RocksDB unless the session says otherwise: message keys outgrow executor memory."""
    settings = stream.sparkSession.conf
    if settings.get(STATE_STORE, IN_MEMORY) == IN_MEMORY:
        settings.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def drain(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append everything a stream has to the folder ``path`` and return the table there.

    A later call with the same ``checkpoint`` goes on after the last committed batch.
    """
    (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def land_messages(stream: DataFrame, path: str, checkpoint: str,
                  dedup_horizon: str | None = None, trigger_once_available: bool = True,
                  processing_time: str | None = None) -> Landed:
    """Write each distinct message once to ``path`` (partitioned by ``event_date``).

    With ``trigger_once_available`` the query drains everything available, then stops; a later
    call with the same ``checkpoint`` continues after the last committed batch. Without it the query
    goes on in the background and is returned as ``query``.
    """
    keep_state_on_disk(stream)
    out = (distinct_messages(stream, dedup_horizon)
           .withColumn("event_date", utc_date(F.col("created_at")))
           .withColumn("batch_ts", F.unix_micros(F.current_timestamp())))
    writer = (out.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("event_date")
              .outputMode("append"))
    if trigger_once_available:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if not trigger_once_available:
        return Landed(None, path, checkpoint, query)
    query.awaitTermination()
    return Landed(stream.sparkSession.read.schema(out.schema).parquet(path), path, checkpoint)


def copies_skipped(received: DataFrame, landed: DataFrame) -> int:
    """Copies that landing dropped: rows of the received topic less rows of the landed table."""
    return received.count() - landed.count()


MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "created_at",
                   "event_date"]


def message_table(landed: DataFrame) -> DataFrame:
    return landed.select(*MESSAGE_COLUMNS)


def words(landed: DataFrame) -> DataFrame:
    """``topic, kafka_partition, kafka_offset, pos, word``: single-space words of each message
    (case, punctuation, tabs and newlines kept; empty words kept; null values give none)."""
    return landed.select(*MESSAGE_KEY, F.posexplode(space_words(F.col("value"))).alias("pos", "word")) \
                 .select(*MESSAGE_KEY, F.col("pos").cast("int"), "word")


def batch_ids(landed: DataFrame) -> DataFrame:
    """``batch_ts, batch_id``: batches numbered from 0 in trigger order (one row per batch)."""
    order = Window.orderBy("batch_ts")
    return (landed.select("batch_ts").distinct()
            .select("batch_ts", (F.row_number().over(order) - 1).cast("bigint").alias("batch_id")))


def count_words(landed: DataFrame, batches: DataFrame) -> DataFrame:
    """``batch_id, word, count`` of the batches in ``batch_ts, batch_id``, which has one row for each batch."""
    counted = (landed.select("batch_ts", F.explode(space_words(F.col("value"))).alias("word"))
               .groupBy("batch_ts", "word").agg(F.count(F.lit(1)).alias("count")))
    return counted.join(F.broadcast(batches), "batch_ts").select("batch_id", "word", "count")


def batch_word_counts(landed: DataFrame) -> DataFrame:
    """``batch_id, word, count``: occurrences of each word among each batch's messages only."""
    return count_words(landed, batch_ids(landed))


def top_words_per_batch(counts: DataFrame, n: int = 10) -> DataFrame:
    """``batch_id, rank, word, count``: each batch's ``n`` most frequent words, ties by word."""
    order = Window.partitionBy("batch_id").orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n).select("batch_id", "rank", "word", "count"))


def write_per_batch(df: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by ``batch_id``, replacing only the batches present in ``df``.

    Re-running for a batch overwrites that batch's folder and leaves the others as they are.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_new_batches(landed: DataFrame, work: str, top: int = 10) -> list[int]:
    """Write word counts and top words of the batches that have none yet; returns their numbers.

    They go to ``word-counts`` and ``top-words`` below ``work``. The table ``batches`` there lists what is
    written. A batch enters it last, so one that was cut short is written again under the same number.
    """
    spark = landed.sparkSession
    written = existing_table(spark, f"{work}/batches")
    last, count = written.agg(F.max("batch_ts"), F.count(F.lit(1))).first() if written else (None, 0)
    new = landed.where(F.col("batch_ts") > (last or 0))
    times = sorted(row.batch_ts for row in new.select("batch_ts").distinct().collect())  # one row for each batch
    if not times:
        return []
    numbers = list(range(count, count + len(times)))
    batches = spark.createDataFrame(list(zip(times, numbers)), "batch_ts bigint, batch_id bigint").coalesce(1)
    counts = write_per_batch(count_words(new, batches), f"{work}/word-counts")
    write_per_batch(top_words_per_batch(counts.where(F.col("batch_id") >= count), top), f"{work}/top-words")
    batches.write.mode("append").parquet(f"{work}/batches")
    return numbers


def follow_word_counts(stream: DataFrame, work: str, stop: Event, pause: float = 1.0) -> Iterator[list[int]]:
    """Count a topic's words while it grows, until ``stop`` is set.

    Each round lands the messages that have arrived and writes the counts of their batches (see
    :func:`report_new_batches`), then yields the numbers of these batches and waits ``pause`` seconds. A later
    call with the same ``work`` goes on where this one stopped.
    """
    while True:
        landed = land_messages(stream, f"{work}/table", f"{work}/checkpoint").messages
        yield report_new_batches(landed, work)
        if stop.wait(pause):
            return


def running_word_totals(counts: DataFrame) -> DataFrame:
    """``word, count``: totals over every batch so far (the sum of the per-batch counts)."""
    return counts.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def add_to_totals(landed: DataFrame, table: str) -> DataFrame:
    """``word, count`` over every batch so far, kept in the folder ``table`` from run to run.

    A snapshot of the totals is numbered by the trigger time of the last batch in it, so only
    batches after that time are counted and added.
    """
    totals, counted_to = latest_snapshot(landed.sparkSession, table)
    trigger = F.col("batch_ts")
    new = landed.where(trigger > counted_to)
    last = new.agg(F.max(trigger)).first()[0]
    if last is None and totals is not None:
        return totals
    counts = (new.select(F.explode(space_words(F.col("value"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return add_snapshot(running_word_totals(totals.unionByName(counts) if totals else counts), table, last or 0)


def late_messages(messages: DataFrame, receipts: DataFrame, after_seconds: int = 60) -> DataFrame:
    """``hour, messages, late_messages``: messages by UTC hour of producer time, and how many of them
    arrived more than ``after_seconds`` later. A message without a receipt or arrival time is not late.

    Both tables hold each message once; nothing is left out for arriving late.
    """
    arrived = F.unix_micros("received_at") - F.unix_micros("created_at")
    hour = F.timestamp_micros(F.unix_micros("created_at") - F.pmod(F.unix_micros("created_at"), F.lit(3_600_000_000)))
    return (messages.select(*MESSAGE_KEY, "created_at").join(receipts.select(*MESSAGE_KEY, "received_at"), MESSAGE_KEY, "left")
            .groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(arrived > after_seconds * 1_000_000).alias("late_messages")))


def score_messages(stream: DataFrame, model: PipelineModel, path: str, checkpoint: str) -> DataFrame:
    """``topic, kafka_partition, kafka_offset, probability, prediction``: each distinct message once, labelled
    by a text classifier. A later call with the same ``checkpoint`` adds the messages that are new."""
    keep_state_on_disk(stream)
    return drain(classify_texts(distinct_messages(stream), model, "value", MESSAGE_KEY), path, checkpoint)
