"""Operators that bring rows together, against brute force."""

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import mixing, multi_index, simhash, token_store
from millrace.llm.components import connected_components
from millrace.llm.language import held_out
from millrace.storage import new_work_folder


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_all_close_fingerprints_are_linked_once(spark, monkeypatch):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(50)]
    while len(values) < 1200:
        near = rng.choice(values)
        for _ in range(rng.randint(1, 3)):
            near ^= 1 << rng.randrange(64)
        values.append(near)
    values = np.unique(np.array(values, np.uint64))
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "simhash long")
    for bits in (1, 2, 3):
        want = {(a, b) for i, a in enumerate(values.tolist()) for b in values[i + 1:][np.bitwise_count(values[i + 1:] ^ np.uint64(a)) <= bits].tolist()}
        found = [tuple(sorted(x % (1 << 64) for x in row)) for row in simhash.linked_fingerprints(df, bits).collect()]
        assert len(found) == len(want) and set(found) == want
    # entries of one large key take the other way and give the same pairs
    keys, out = np.zeros(len(values), np.int64), np.full(len(values), 5)
    plain = simhash.close_pairs(keys, out, values, 2)
    monkeypatch.setattr(simhash, "COMPARED", 100)
    looked_up = simhash.close_pairs(keys, out, values, 2)
    pairs = [sorted(tuple(sorted(pair)) for pair in zip(*(side.tolist() for side in found))) for found in (plain, looked_up)]
    assert pairs[0] == pairs[1]


def test_near_duplicate_groups(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (7, " \n"), (2, "other words here"), (None, text), (5, text)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((row.doc_id or 0), row.component_id) for row in found) == [(0, 3), (2, 2), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 7)]
    assert all(row.simhash == 0 for row in found if row.component_id == 7)
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_cycles(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (100, 100), (101, 100), (-5, 200)]
    random.Random(1).shuffle(edges)
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100, -5: -5, 200: -5}


def test_search_finds_the_nearest(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = multi_index.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20).collect()
    table = vectors.toPandas()
    matrix, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    found = 0
    for query in ids[ids % 20 == 0].tolist():
        own = sorted((row.rank, row.vec_id, row.score) for row in rows if row.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 21))
        scores = matrix @ matrix[ids == query][0]
        assert all(abs(scores[ids == key][0] - score) < 1e-12 for _, key, score in own)
        best = ids[np.lexsort((ids, -np.where(ids == query, -np.inf, scores)))[:20]]
        found += len(set(best.tolist()) & {key for _, key, _ in own})
    assert found >= 0.9 * len(rows)


def test_search_with_odd_vectors_and_ties(spark):
    good = [(i, [1.0, float(i % 2), 0.0, 0.5]) for i in range(12)]
    odd = [(20, None), (21, [0.0] * 4), (22, [1.0, None, 0.0, 0.0]), (23, [float("nan"), 1.0, 1.0, 1.0]), (24, [float("inf"), 1.0, 1.0, 1.0]), (25, [1.0])]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    rows = multi_index.nearest_neighbours(df, df, count=5, centroids=2, visited=1.0).collect()
    assert {row.query_id for row in rows} == set(range(12))
    assert [row.vec_id for row in sorted(rows, key=lambda row: row.rank) if row.query_id == 1] == [3, 5, 7, 9, 11]
    assert multi_index.nearest_neighbours(df.limit(0), df).count() == 0


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(i, rng.normal(size=6).tolist()) for i in range(24)], "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(df, df, count=20).groupBy("query_id").count().collect()
    assert len(found) == 24 and all(row["count"] == 20 for row in found)


def test_token_store_finds_every_text(spark, documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    extra = spark.createDataFrame([(-4, None), (-4, "again"), (None, "no key <|endoftext|>"), (10 ** 12, ""),
                                   (-9, "a  b \x1c e  \x85 f 's it's  'll\n \n w 12 ab12 !? \U0001f600 a\u0301 \u200b ")], "doc_id long, text string")
    df = documents.select("doc_id", "text").where("doc_id < 300").union(extra).repartition(3)
    folder = new_work_folder(spark, "store")
    token_store.write_token_store(df, path, folder, end_id=2)
    found = sorted(token_store.read_tokens(df.union(spark.createDataFrame([(-77, "unknown")], df.schema)), folder).collect(), key=lambda row: row.start)
    texts = {}
    for row in df.collect():
        texts.setdefault(row.doc_id, []).append([*library.encode(row.text or "", add_special_tokens=False).ids, 2])
    start = 0
    assert len(found) == df.count()
    for row in found:
        assert row.token_ids in texts[row.doc_id] and row.start == start and row.n_tokens == len(row.token_ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        start += row.n_tokens
    keys = [row.doc_id for row in found]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).integers(-1 << 62, 1 << 62, 20_000)
    numbers = token_store.PerfectHash.build(np.unique(keys))(np.unique(keys))
    assert sorted(numbers.tolist()) == list(range(len(np.unique(keys))))
    index = token_store.ShardIndex.build(np.arange(100), np.ones(100, int))
    assert len(index.find(np.arange(1000, 3000))[0]) == 0


def test_mixture_flattens_sources_and_keeps_every_document(spark):
    rows = [(i, "x" * 100, "large" if i % 10 else ("small" if i % 20 else None)) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, entropy_share=0.8, max_epochs=2.5).toPandas()
    assert mixed.doc_id.nunique() == 4000 and not mixed.duplicated(["doc_id", "mix_epoch"]).any()
    share = mixed.source.fillna("none").value_counts(normalize=True)
    weights = mixed.assign(source=mixed.source.fillna("none")).groupby("source").mix_weight.first()
    assert all(abs(share[name] - weights[name]) < 0.01 for name in share.index)
    assert share["large"] < 0.87 and (mixed.groupby("doc_id").size() <= 3).all()
    assert len(mixing.mix_sources(df.limit(0)).collect()) == 0


def test_lookups_read_only_what_they_need():
    class File:
        data, read = np.arange(1_000_000, dtype="<u2").tobytes(), 0

        def read_at(self, size, offset):
            self.read += size
            return self.data[offset:offset + size]

    starts, ends = np.array([900_000, 10, 500, 10]), np.array([900_007, 20, 500, 30])
    file = File()
    found = token_store.read_slices(file, starts, ends, "<u2")
    assert [own.tolist() for own in found] == [(np.arange(a, b) % 65536).tolist() for a, b in zip(starts, ends)]
    assert file.read < 2_000


def test_mixture_weighs_tokens_and_keeps_clashing_columns(spark):
    texts = {"Two words, 12345!": 6, "漢字かな": 4, "naïve": 1, "": 0, None: 0, "a_b = c[0];": 9}
    df = spark.createDataFrame([(i, text, "s", "own", 1) for i, text in enumerate(texts)],
                               "doc_id long, text string, source string, mix_plan string, mix_source int")
    assert [row[0] for row in df.select(mixing.token_count(F.col("text"))).collect()] == list(texts.values())
    mixed = mixing.mix_sources(df)
    assert mixed.columns == [*df.columns, "mix_weight", "mix_epoch", "mix_order"]
    assert {(row.mix_plan, row.mix_source) for row in mixed.collect()} == {("own", 1)}


def test_pipeline_writes_the_mixture_in_its_order(spark, documents):
    want = mixing.mix_sources(documents).orderBy("mix_order", "doc_id").select("doc_id").collect()
    assert corpus_pipeline.mix_by_source(spark, documents, "").select("doc_id").collect() == want


def test_mixture_meets_its_entropy_target(spark):
    sizes = spark.createDataFrame([(0.7,), (0.2,), (0.07,), (0.03,)], "share double")
    alpha = mixing.find_exponent(sizes, 0.9, 100.0)
    powers = np.array([0.7, 0.2, 0.07, 0.03]) ** alpha
    weights = powers / powers.sum()
    assert abs(-(weights * np.log(weights)).sum() / math.log(4) - 0.9) < 0.01
