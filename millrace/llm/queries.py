"""The operators of this package applied to the tables ``documents``, ``pages`` and ``embeddings``.

Each function takes ``(spark, folder)`` and returns one row for each row of its table unless it says
otherwise. Files of tokenizers are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (byte_bpe, language, license_text, main_text, mixing, multi_index,
                          repetition, simhash, token_store)
from millrace.storage import new_work_folder, read_table


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes they decode to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_texts(documents, ranks).select("doc_id", "token_ids")
    return (byte_bpe.decode_ids(encoded, ranks)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    judged = repetition.judge_repetition(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    first = ["doc_id", *repetition.COUNTS, "base_failed", "kept"]
    return judged.select(*first, *(name for name in judged.columns if name not in first))


def store_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as binary shards, then look every document up in them."""
    documents = read_table(spark, folder, "documents")
    store = new_work_folder(spark, "tokens")
    token_store.write_token_store(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), store, end_id=2)
    return token_store.read_tokens(documents, store, payload=False)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the mixture: one row for each document and epoch that uses it."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_weight", "mix_epoch", "mix_order")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one in four is held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = language.held_out(F.col("doc_id"), 4, 2)
    model = language.train_languages(documents.where(~held_out))
    return (language.identify_language(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, nearest first."""
    vectors = read_table(spark, folder, "embeddings")
    return multi_index.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), count=20)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


#: License names looked for besides the templates, and their labels.
LICENSE_NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Places of license names in every document, and labels of all license wording in it.

    ``score`` is the share of the document's words that lie inside license wording.
    """
    templates = [(label, name) for name, label in LICENSE_NAMES.items()] + license_text.read_templates()
    found = license_text.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), templates)
    names = F.filter("license_matches", lambda match: match["template"] < len(LICENSE_NAMES))

    def labels(matches) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda match: match["start"])).alias("first_word"),
        F.array_max(F.transform(names, lambda match: match["start"])).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("license_matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_license_words") / F.col("n_words")).otherwise(0.0).alias("score"))
