"""From raw documents to token ids: quality rules, language, near-duplicates, mixture, encoding.

``STAGES`` names the stages in order. Each is a function ``(spark, docs, sf_dir)`` on what the one
before it kept; all but the last return the columns of ``documents``. ``run`` applies them to the
table ``documents`` of a folder and writes each result to the shared checkpoint folder, where the
next stage reads it, so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import byte_bpe, language, mixing, repetition, simhash
from millrace.storage import materialize, read_table

#: Least score of a prediction that counts as a known language. A text that shares nothing with the
#: learned languages scores about 0.5; of held-out texts in them, fewer than one in a hundred are below 0.6.
LANGUAGE_SCORE = 0.6


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or full of symbols."""
    return repetition.judge_repetition(docs).where("kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language in the labelled documents."""
    model = language.train_languages(docs)
    judged = language.identify_language(docs, model)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LANGUAGE_SCORE)
    return judged.where(known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of lowest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words=3, max_bits=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the mixture has its target weights; rows are in mixed order."""
    return mixing.mix_sources(docs).orderBy("mix_order", "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte position at which each ends."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_ranks()).drop("text")


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_by_source),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
