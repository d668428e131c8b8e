"""Streams: per-batch counts, exactly-once landing across restarts; ingest accounting; upserts."""

import datetime as dt
import os
import tempfile
import threading

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millrace.operators.prepare import upsert_latest
from millrace.plans import streams
from millrace.sources import ingest
from millrace.sources.lines import read_ratings_int
from millrace.storage import read_table
from millrace.streaming import jobs as J
from millrace.streaming.source import MESSAGE_SCHEMA, captured_messages

T0 = dt.datetime(2026, 3, 2, 23, 59, 59, tzinfo=dt.timezone.utc)


def _write_messages(folder, name, rows):
    # Made-up messages: (topic, partition, offset, key, value, created_at).
    df = pd.DataFrame(rows, columns=[f.name for f in MESSAGE_SCHEMA.fields])
    table = pa.Table.from_pandas(df, schema=pa.schema([
        ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
        ("msg_key", pa.string()), ("value", pa.string()), ("created_at", pa.timestamp("us", tz="UTC"))]),
        preserve_index=False)
    pq.write_table(table, os.path.join(folder, name))


def _counts(landed):
    rows = J.batch_word_counts(landed).collect()
    return {(r["batch_id"], r["word"]): r["count"] for r in rows}


def test_per_batch_counts_and_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "topic")
    os.makedirs(src)
    _write_messages(src, "f1.parquet", [("t", 0, 0, None, "a b a", T0), ("t", 0, 1, "k", "b", T0)])
    _write_messages(src, "f2.parquet", [("t", 0, 2, None, "a  c", T0), ("t", 0, 1, "k", "b", T0),
                                        ("t", 1, 0, None, None, T0 + dt.timedelta(seconds=2))])
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    landed = J.land_messages(captured_messages(spark, src, files_per_batch=1), out, ck)
    assert landed.messages.count() == 4
    assert J.copies_skipped(spark.read.parquet(src), landed.messages) == 1
    assert _counts(landed.messages) == {(0, "a"): 2, (0, "b"): 2, (1, "a"): 1, (1, ""): 1, (1, "c"): 1}
    dates = {r["event_date"] for r in landed.messages.collect()}
    assert dates == {dt.date(2026, 3, 2), dt.date(2026, 3, 3)}

    # Restart: nothing new gives nothing twice; a new file is one more batch.
    again = J.land_messages(captured_messages(spark, src, files_per_batch=1), out, ck)
    assert again.messages.count() == 4
    _write_messages(src, "f3.parquet", [("t", 0, 3, None, "b", T0), ("t", 0, 0, None, "a b a", T0)])
    third = J.land_messages(captured_messages(spark, src, files_per_batch=1), out, ck)
    assert third.messages.count() == 5
    counts = _counts(third.messages)
    assert counts[(2, "b")] == 1 and (2, "a") not in counts
    totals = {r["word"]: r["count"] for r in J.running_word_totals(J.batch_word_counts(third.messages)).collect()}
    assert totals == {"a": 3, "b": 3, "": 1, "c": 1}

    top = J.top_words_per_batch(J.batch_word_counts(third.messages), 1).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["word"]) for r in top] == [(0, "a"), (1, ""), (2, "b")]
    written = J.write_per_batch(J.batch_word_counts(third.messages), os.path.join(work, "counts")).count()
    rewritten = J.write_per_batch(J.batch_word_counts(third.messages).where("batch_id = 2"),
                                  os.path.join(work, "counts"))
    assert rewritten.count() == written


def test_word_counts_follow_a_growing_topic(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "topic")
    os.makedirs(src)
    _write_messages(src, "f1.parquet", [("t", 0, 0, None, "a b a", T0)])
    _write_messages(src, "f2.parquet", [("t", 0, 1, None, "b", T0), ("t", 0, 0, None, "a b a", T0)])

    def written(name):
        return {(r.batch_id, r.word): r["count"] for r in spark.read.parquet(f"{work}/{name}").collect()}

    def files():
        return {name for _, _, names in os.walk(f"{work}/word-counts") for name in names if name.startswith("part-")}

    stop = threading.Event()
    rounds = J.follow_word_counts(captured_messages(spark, src), work, stop, pause=0.01)
    assert next(rounds) == [0, 1]
    first, old = {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1}, files()
    assert written("word-counts") == written("top-words") == first
    assert next(rounds) == []
    _write_messages(src, "f3.parquet", [("t", 0, 2, None, "c b", T0), ("t", 0, 1, None, "b", T0)])
    assert next(rounds) == [2]
    assert written("word-counts") == first | {(2, "b"): 1, (2, "c"): 1}
    assert old < files()  # files of earlier batches are not written again
    stop.set()
    assert list(rounds) == []

    # a batch that was written but not listed is written again, under the same number
    late = spark.createDataFrame([(5, "x")], "batch_ts bigint, value string")
    again = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    J.write_per_batch(J.batch_word_counts(late), f"{again}/word-counts")
    assert J.report_new_batches(late, again) == [0] and J.report_new_batches(late, again) == []
    assert spark.read.parquet(f"{again}/word-counts").count() == 1


def test_running_query_can_be_stopped(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/topic")
    _write_messages(f"{work}/topic", "f1.parquet", [("t", 0, 0, None, "a", T0)])
    landed = J.land_messages(captured_messages(spark, f"{work}/topic"), f"{work}/out", f"{work}/ck", trigger_once_available=False)
    landed.query.processAllAvailable()
    landed.query.stop()
    assert not landed.query.isActive and spark.read.parquet(landed.path).count() == 1


def test_words_keep_positions_and_empty_words(spark):
    df = spark.createDataFrame([("t", 0, 1, " A  b ")], "topic string, kafka_partition int, kafka_offset bigint, value string")
    rows = J.words(df).orderBy("pos").collect()
    assert [(r["pos"], r["word"]) for r in rows] == [(0, ""), (1, "A"), (2, ""), (3, "b"), (4, "")]


def test_ingest_accounts_for_every_line(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for fn, table in [(ingest.ingest_point_lines, "point_lines"), (ingest.ingest_sonar_lines, "sonar_lines"),
                      (ingest.ingest_rating_lines, "rating_lines")]:
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
        res = fn(read_table(spark, odd, table), out)
        c = res.counts.first()
        assert c["read"] == read_table(spark, odd, table).count()
        assert c["read"] == c["written"] + c["quarantined"] and c["quarantined"] > 0
        assert res.table.count() == c["written"]
        assert res.quarantine.where(F.col("reason").isNull()).count() == 0


def test_upsert_is_order_free_and_idempotent(spark, sf001):
    ratings = read_ratings_int(read_table(spark, sf001, "rating_lines"))
    keys, order = ["user_id", "movie_id"], ["rated_at", "rating"]
    first = ratings.where(F.col("rated_at") % 2 == 0)
    second = ratings.where(F.col("rated_at") % 2 == 1)
    once = upsert_latest(None, ratings, keys, order, [])
    ab = upsert_latest(upsert_latest(None, first, keys, order, []), second, keys, order, [])
    ba = upsert_latest(upsert_latest(None, second, keys, order, []), first, keys, order, [])
    twice = upsert_latest(once, ratings, keys, order, [])
    as_set = lambda df: sorted(map(tuple, df.select("user_id", "movie_id", "rating", "rated_at").collect()))
    assert as_set(once) == as_set(ab) == as_set(ba) == as_set(twice)


def test_late_messages_per_hour(spark, sf0001):
    key = ["topic", "kafka_partition", "kafka_offset"]
    received = {tuple(row[k] for k in key): row.received_at for row in read_table(spark, sf0001, "feed_receipts").collect()}
    want = {}
    for row in read_table(spark, sf0001, "feed_messages").dropDuplicates(key).collect():
        arrived = received.get(tuple(row[k] for k in key))
        own = want.setdefault(row.created_at.replace(minute=0, second=0, microsecond=0), [0, 0])
        own[0] += 1
        own[1] += arrived is not None and (arrived - row.created_at).total_seconds() > 60
    found = {row.hour: [row.messages, row.late_messages] for row in streams.stream_late_messages(spark, sf0001).collect()}
    assert found == want


def test_long_topic_is_dealt_into_files_of_bounded_size(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{work}/captured")
    _write_messages(f"{work}/captured", "all.parquet", [("t", 0, i, "k", f"word {i}", T0) for i in range(400)])
    stream = streams.deal(spark.read.parquet(f"{work}/captured"), f"{work}/topic", file_rows=25)
    sizes = [row["count"] for row in spark.read.parquet(f"{work}/topic").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 50
    landed = J.land_messages(stream, f"{work}/table", f"{work}/checkpoint").messages
    assert landed.count() == 400 and J.batch_ids(landed).count() == streams.BATCHES
