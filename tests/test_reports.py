"""Reports that jobs write next to their main table, and tables that persist between runs."""

import math
import os

from pyspark.sql import functions as F

from millrace.plans import classify, features, patterns, recommend, sources, streams, text
from millrace.storage import new_work_folder, read_table


def run(spark, job, folder):
    """The job's rows and a reader of its reports."""
    work = new_work_folder(spark, "reports")
    rows = job(spark, folder, work).collect()
    return rows, lambda name: spark.read.parquet(f"{work}/{name}").collect()


def share_wrong(rows, label, prediction):
    return sum(row[label] != row[prediction] for row in rows) / len(rows)


def test_point_classifier_reports(spark, sf001):
    rows, report = run(spark, classify.logistic_regression_job, sf001)
    assert {row.term for row in report("coefficients")} == {"w0", "w1", "intercept"}
    assert report("best_threshold")[0].f1 == max(row.f1 for row in report("f1_by_threshold"))
    assert len(report("roc")) == len(report("f1_by_threshold")) + 2 and 0.5 < report("auc")[0].auc <= 1
    lines = read_table(spark, sf001, "point_lines").count()
    assert 0 < len(report("invalid_lines")) < lines - len(rows) and report("history")
    assert len(run(spark, classify.logreg_binary, sf001)[1]("coefficients")) == 3


def test_tree_reports(spark, sf001):
    for job, label, prediction, trees in [(classify.decision_tree_job, "species", "predicted_species", 1),
                                          (classify.random_forest_job, "label", "prediction", 10),
                                          (classify.boosted_trees_job, "label", "prediction", 10)]:
        rows, report = run(spark, job, sf001)
        assert math.isclose(report("test_error")[0].test_error, share_wrong(rows, label, prediction), abs_tol=1e-12)
        assert len(report("summary")) == trees
        assert trees == 1 or all(row.reason for row in report("invalid_lines"))


def test_rating_reports(spark, sf001):
    rows, report = run(spark, recommend.als_predict, sf001)
    error = math.sqrt(sum((row.rating - row.prediction) ** 2 for row in rows) / len(rows)) if rows else None
    assert report("heldout")[0].rows == len(rows) and (not rows or math.isclose(report("heldout")[0].rmse, error, rel_tol=1e-6))
    rows, report = run(spark, recommend.als_recommendation_job, sf001)
    assert {row.user_id for row in rows} == {row.id for row in report("factors") if row.side == "user"}
    assert report("invalid")[0].invalid > 0
    rows, report = run(spark, recommend.als_cross_validate, sf001)
    best = min((row for row in rows if row.mean_rmse is not None), key=lambda row: (row.mean_rmse, row.candidate))
    assert {len(row.factors) for row in report("factors")} == {best["rank"]}


def test_feature_text_and_basket_reports(spark, sf001):
    rows, report = run(spark, features.chisq_selector_job, sf001)
    slots = [row.slot for row in rows if row.selected]
    given = {row.imp_id: row.features for row in read_table(spark, sf001, "impressions").collect()}
    assert all(row.selected == [given[row.imp_id][slot] for slot in sorted(slots)] for row in report("selected"))
    rows, report = run(spark, text.tfidf_job, sf001)
    idf = {row.bucket: row.idf for row in report("idf")}
    assert len(idf) == 20 and all(math.isclose(row.tfidf, row.tf * idf[row.bucket]) for row in rows)
    rows, report = run(spark, text.word2vec_job, sf001)
    assert all(len(row.vector) == 3 for row in report("vocabulary"))
    rows, report = run(spark, text.text_classifier_job, sf001)
    assert report("auc")[0].positives == sum(row.label == 1 for row in rows)
    rows, report = run(spark, patterns.fpgrowth_job, sf001)
    consequents = {row.consequent for row in report("rules")}
    assert report("itemsets") and {item for row in rows for item in row.suggested} <= consequents


def test_ingest_counts_are_written(spark, sf001):
    for job in (sources.ingest_point_lines, sources.ingest_rating_lines, sources.ingest_sonar_lines):
        rows, report = run(spark, job, sf001)
        counts = report("counts")[0]
        assert counts.written == len(rows) and counts.read == counts.written + counts.quarantined


def test_second_upsert_updates_the_table_of_the_first(spark, tmp_path):
    def lines(name, *rows):
        folder = str(tmp_path / name)
        spark.createDataFrame([("dump", row) for row in rows], "source_file string, line string").write.parquet(
            os.path.join(folder, "rating_lines.parquet"))
        return folder

    table = new_work_folder(spark, "ratings")
    upsert = lambda folder: {tuple(row) for row in sources.upsert_latest_ratings(spark, folder, table).collect()}
    spark.createDataFrame([], "source_file string, line string").write.parquet(str(tmp_path / "none" / "rating_lines.parquet"))
    assert upsert(str(tmp_path / "none")) == set()
    assert upsert(lines("a", "1::7::3::100", "2::7::4::100")) == {(1, 7, 3.0, 100), (2, 7, 4.0, 100)}
    assert upsert(lines("b", "1::7::5::200", "2::7::1::50", "3::8::2::10")) == {
        (1, 7, 5.0, 200), (2, 7, 4.0, 100), (3, 8, 2.0, 10)}


def test_stream_jobs_go_on_where_they_stopped(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_messages")
    half = F.col("kafka_offset") % 2 == 0
    for name, part in (("a", feed.where(half)), ("b", feed.where(~half))):
        part.write.parquet(str(tmp_path / name / "feed_messages.parquet"))
    count = lambda df: {row.word: row["count"] for row in df.collect()}
    whole = count(streams.stream_running_word_totals(spark, sf001))
    work = new_work_folder(spark, "totals")
    first = count(streams.stream_running_word_totals(spark, str(tmp_path / "a"), work))
    assert sum(first.values()) < sum(whole.values())
    assert count(streams.stream_running_word_totals(spark, str(tmp_path / "b"), work)) == whole
    assert count(streams.stream_running_word_totals(spark, str(tmp_path / "b"), work)) == whole  # nothing new

    work = new_work_folder(spark, "counts")
    before = streams.stream_word_count_job(spark, str(tmp_path / "a"), work).collect()
    after = streams.stream_word_count_job(spark, str(tmp_path / "b"), work).collect()
    assert len({row.batch_id for row in before}) > 1 and set(before) < set(after)
    assert max(row["rank"] for row in spark.read.parquet(f"{work}/top-words").collect()) == 10

    work = new_work_folder(spark, "landed")
    rows = streams.ingest_feed_messages(spark, sf001, work).count()
    assert [row.copies for row in spark.read.parquet(f"{work}/copies").collect()] == [feed.count() - rows]
