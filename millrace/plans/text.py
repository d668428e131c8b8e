"""Text jobs over the labelled ``sentences`` table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.keys import keyed_split
from millrace.functions.text import nonword_tokens, whitespace_tokens, word_runs
from millrace.operators import text as T
from millrace.operators.keywords import top_terms
from millrace.operators.metrics import area_under_roc, roc_curve
from millrace.storage import materialize, new_work_folder, read_table, write_reports

SMALL_BUCKETS = 20
WIDE_BUCKETS = 262144


def sentences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct sentence id (rows sharing an id are copies)."""
    return read_table(spark, folder, "sentences").dropDuplicates(["sentence_id"])


def _docs(spark: SparkSession, folder: str, keep=("label",)) -> DataFrame:
    return sentences(spark, folder).select(
        "sentence_id", *keep, whitespace_tokens(F.col("sentence")).alias("words"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return _docs(spark, folder, keep=())


def regex_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return sentences(spark, folder).select("sentence_id", nonword_tokens(F.col("sentence")).alias("words"))


def regex_match_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return sentences(spark, folder).select("sentence_id", word_runs(F.col("sentence")).alias("words"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.token_counts(sentences(spark, folder), "sentence").select("sentence_id", "tokens", "regex_tokens")


def tokenizer_job(spark: SparkSession, folder: str) -> DataFrame:
    s = F.col("sentence")
    return sentences(spark, folder).select(
        "sentence_id", whitespace_tokens(s).alias("words"),
        F.size(whitespace_tokens(s)).cast("int").alias("tokens"),
        nonword_tokens(s).alias("regex_words"), F.size(nonword_tokens(s)).cast("int").alias("regex_tokens"))


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    return T.hashing_tf_rows(_docs(spark, folder, keep=()), "sentence_id", "words", SMALL_BUCKETS)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    hashed = T.hash_terms(_docs(spark, folder, keep=()), "words", SMALL_BUCKETS)
    return T.idf_table(spark, T.fit_idf(hashed))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    docs = _docs(spark, folder, keep=())
    return T.tf_idf_rows(docs, "sentence_id", "words", WIDE_BUCKETS).rows


def tfidf_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Labelled sentences to TF-IDF entries over 20 buckets: ``sentence_id, label, bucket, tf, tfidf``.

    The weight of each bucket goes to ``idf`` in ``work``.
    """
    result = T.tf_idf_rows(_docs(spark, folder), "sentence_id", "words", SMALL_BUCKETS, keep=["label"])
    write_reports(work or new_work_folder(spark, "tfidf"), idf=T.idf_table(spark, result.model))
    return result.rows.withColumnRenamed("weight", "tfidf")


def sentence_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """``sentence_id, rank, word, tf, weight``: the five words that characterise each sentence best."""
    return top_terms(_docs(spark, folder, keep=()), "sentence_id", "words", 5)


def _word_vectors(spark: SparkSession, folder: str) -> T.WordVectors:
    return T.word_vectors(_docs(spark, folder, keep=()), "sentence_id", "words",
                          vector_size=3, window=5, min_count=0, max_iter=1, seed=42)


def word2vec_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _word_vectors(spark, folder).vocabulary


def word2vec_embed(spark: SparkSession, folder: str) -> DataFrame:
    return _word_vectors(spark, folder).embedded


def word2vec_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each sentence's mean word vector; the ``vocabulary`` with its vectors goes to ``work``."""
    vectors = _word_vectors(spark, folder)
    write_reports(work or new_work_folder(spark, "word-vectors"), vocabulary=vectors.vocabulary)
    return vectors.embedded


def labelled_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentences(spark, folder).where(F.col("label").isNotNull())


def fit_sentence_classifier(train: DataFrame) -> PipelineModel:
    """The sentence classifier, fitted on rows ``sentence, label``."""
    docs = train.select(whitespace_tokens(F.col("sentence")).alias("words"), "label")
    return T.fit_text_classifier(docs, "words", "label", num_buckets=WIDE_BUCKETS, reg_param=0.01, max_iter=100)


def text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out sentences with their scores; the classifier sees training rows only."""
    train, test = keyed_split(labelled_sentences(spark, folder), F.col("sentence_id"), 0.7, "42")
    return T.classify_texts(test, fit_sentence_classifier(train), "sentence", ["sentence_id", "label"])


def text_classifier_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Scored held-out sentences; the area under their ROC curve goes to ``auc`` in ``work``."""
    scored = materialize(text_classifier(spark, folder), spark, "scores")
    write_reports(work or new_work_folder(spark, "text-classifier"), auc=area_under_roc(scored, "probability"))
    return scored


def text_classifier_roc(spark: SparkSession, folder: str) -> DataFrame:
    """``point, threshold, fpr, tpr``: exact ROC curve of the sentence classifier on its held-out rows."""
    scored = text_classifier(spark, folder).select(F.col("probability").alias("score"), "label")
    return roc_curve(materialize(scored, spark, "scores"))


def text_classifier_auc(spark: SparkSession, folder: str) -> DataFrame:
    """``positives, negatives, auc`` of the TF-IDF sentence classifier on its held-out rows."""
    scored = text_classifier(spark, folder)
    scored = materialize(scored.select(F.col("probability").alias("score"), "label"), spark, "scores")
    return area_under_roc(scored)
