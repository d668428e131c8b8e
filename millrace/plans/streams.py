"""Stream jobs over a captured copy of the message topic (``feed_messages``).

The captured topic is dealt into files of bounded size in offset order, a few of which are one batch of
the stream, and drained (``availableNow``). Results land in ``work``, a fresh folder below the
session's checkpoint folder unless the caller names one; with the same folder a later run goes on
where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.classify import saved_model
from millrace.plans.text import fit_sentence_classifier, labelled_sentences
from millrace.storage import new_work_folder, read_table
from millrace.streaming import jobs as J
from millrace.streaming.source import MESSAGE_SCHEMA, RECEIPT_SCHEMA, captured_messages


BATCHES = 4
#: About the most rows that one task writes to a file of the topic.
FILE_ROWS = 500_000


def deal(captured: DataFrame, topic: str, schema: StructType = MESSAGE_SCHEMA, file_rows: int = FILE_ROWS) -> DataFrame:
    """Add captured rows to the folder ``topic`` and subscribe to it.

    The rows make ``BATCHES`` batches. A batch is one file, or several if it has more than ``file_rows`` rows.
    """
    files = max(1, -(-captured.count() // (BATCHES * file_rows)))
    captured.repartitionByRange(BATCHES * files, "kafka_offset").write.mode("append").parquet(topic)
    return captured_messages(captured.sparkSession, topic, files_per_batch=files, schema=schema)


def topic_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The captured topic of ``folder`` as a stream, by way of the folder ``topic`` of ``work``."""
    return deal(read_table(spark, folder, "feed_messages"), f"{work}/topic")


def land(spark: SparkSession, folder: str, work: str | None = None) -> J.Landed:
    """Drain the topic of ``folder``; a folder that was drained into ``work`` before adds nothing twice."""
    work = work or new_work_folder(spark, "messages")
    return J.land_messages(topic_stream(spark, folder, work), f"{work}/table", f"{work}/checkpoint")


def _land_receipts(spark: SparkSession, folder: str, work: str) -> DataFrame:
    stream = deal(read_table(spark, folder, "feed_receipts"), f"{work}/receipt-log", RECEIPT_SCHEMA)
    return J.land_messages(stream.withColumn("created_at", F.col("received_at")), f"{work}/receipts", f"{work}/receipts-checkpoint").messages


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """``hour, messages, late_messages`` over the message topic and its receipt log."""
    work = new_work_folder(spark, "late-messages")
    return J.late_messages(land(spark, folder, work).messages, _land_receipts(spark, folder, work))


def ingest_feed_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every message once; the number of ``copies`` skipped so far is added to ``work`` at each run."""
    work = work or new_work_folder(spark, "messages")
    landed = land(spark, folder, work).messages
    skipped = J.copies_skipped(spark.read.parquet(f"{work}/topic"), landed)
    spark.createDataFrame([(skipped,)], "copies long").write.mode("append").parquet(f"{work}/copies")
    return J.message_table(landed)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    return land(spark, folder).messages.select("topic", "kafka_partition", "kafka_offset", "value")


def stream_words(spark: SparkSession, folder: str) -> DataFrame:
    return J.words(land(spark, folder).messages)


def _report(spark: SparkSession, folder: str, work: str | None, table: str, columns: str) -> DataFrame:
    """Land what is new in the topic, write the reports of its batches below ``work`` and read one of them."""
    work = work or new_work_folder(spark, "messages")
    J.report_new_batches(land(spark, folder, work).messages, work)
    return spark.read.schema(columns).parquet(f"{work}/{table}")


def stream_word_count_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """``batch_id, word, count``: each word's occurrences among the messages of one batch."""
    return _report(spark, folder, work, "word-counts", "batch_id bigint, word string, count bigint").select("batch_id", "word", "count")


def stream_batch_sink(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """``batch_id, rank, word, count``: the ten most frequent words of each batch."""
    return _report(spark, folder, work, "top-words", "batch_id bigint, rank int, word string, count bigint").select(
        "batch_id", "rank", "word", "count")


def stream_classify_messages_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every message with the label that the sentence classifier gives it.

    The classifier is trained on all labelled sentences at the first run and saved below ``work``; this
    run and later ones score with the model as read back.
    """
    work = work or new_work_folder(spark, "message-labels")
    model = saved_model(spark, f"{work}/models", lambda: fit_sentence_classifier(labelled_sentences(spark, folder)))
    return J.score_messages(topic_stream(spark, folder, work), model, f"{work}/labels", f"{work}/labels-checkpoint")


def stream_running_word_totals(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Occurrences of every word so far; with the same ``work`` a later run adds its new messages."""
    work = work or new_work_folder(spark, "messages")
    return J.add_to_totals(land(spark, folder, work).messages, f"{work}/totals")
