"""Language identification with a string kernel.

Two texts are as similar as the character n-grams they share: for each length the kernel compares the
sets of n-grams present (cosine of the presence vectors) and adds the lengths up. A bounded number
of landmark texts stands in for all training texts (Nyström), one ridge regression per language
learns to answer 1 for its own texts and -1 for others, and texts are scored in blocks by a matrix
product. Texts are lower-cased; everything but letters separates words.

A text that is null or has no letter is ``und`` with score 0. A tie goes to the first language in
alphabetical order. Without any usable training text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.batches import text_chunks, texts_of
from millrace.llm.pretokenize import LETTER, character_classes

UNKNOWN = "und"
#: Width of the hashed presence vector for each n-gram length.
SLOTS = {1: 1 << 10, 2: 1 << 13, 3: 1 << 14}
#: Parts into which each label's texts are dealt before the sample is chosen.
PARTS = 64
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def presence(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length a texts-by-slots matrix of what occurs; and which texts have letters."""
    lower = [text.lower() for text in texts]
    sizes = np.fromiter(map(len, lower), np.int64, len(lower)) + 1
    codes = np.frombuffer(("\0".join(lower) + "\0").encode("utf-32-le"), "<u4")
    letter = character_classes()[codes] == LETTER
    codes = np.where(letter, codes, 32)
    row = np.repeat(np.arange(len(texts)), sizes)
    end = np.repeat(np.cumsum(sizes) - 1, sizes)
    found, place = [], np.arange(len(codes))
    for length, slots in SLOTS.items():
        count = len(codes) - length + 1
        mixed = np.zeros(count, np.uint32)
        some = np.zeros(count, bool)
        for i in range(length):
            mixed += codes[i:count + i].astype(np.uint32) * _FACTORS[i]
            some |= letter[i:count + i]
        inside = some & (place[:count] + length <= end[:count])
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        slot = (mixed >> np.uint32(32 - slots.bit_length() + 1))[inside]
        seen = np.zeros((len(texts), slots), bool)
        seen[row[:count][inside], slot] = True
        found.append(seen)
    return found, np.bincount(row, letter, len(texts)) > 0


def _scaled(seen: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.maximum(np.count_nonzero(seen, axis=1), 1))
    return seen.astype(np.float32) / norms[:, None].astype(np.float32)


@dataclass
class LanguageModel:
    """One weight for each n-gram slot and language, all landmarks already summed up."""

    languages: list[str]
    weights: list[np.ndarray]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text."""
        seen, letters = presence(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        answers = sum(_scaled(part) @ weight for part, weight in zip(seen, self.weights)).astype(float)
        best = np.argmax(answers, axis=1)
        scores = np.where(letters, np.clip((answers.max(axis=1) + 1) / 2, 0, 1), 0.0)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, letters)], scores


def fit_kernel(bits: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Kernel ridge regression of one-versus-rest answers on ``landmarks`` of the given texts.

    ``bits`` has the packed presence bits of each text. They are unpacked a block at a time.
    """
    languages = sorted(set(labels))
    cuts = np.cumsum(list(SLOTS.values()))[:-1]

    def scaled(rows: np.ndarray) -> list[np.ndarray]:
        return [_scaled(part) for part in np.split(np.unpackbits(rows, axis=1).astype(bool), cuts, axis=1)]

    chosen = np.random.default_rng(7).permutation(len(labels))[:landmarks]
    marks = scaled(bits[chosen])
    kernel = np.concatenate([sum(part @ mark.T for part, mark in zip(scaled(bits[at:at + 1000]), marks))
                             for at in range(0, len(bits), 1000)]).astype(float)
    answers = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    inner = kernel[chosen]
    system = kernel.T @ kernel + ridge * inner + 1e-6 * len(labels) * np.eye(len(chosen))
    alphas = np.linalg.solve(system, kernel.T @ answers).astype(np.float32)
    return LanguageModel(languages, [mark.T @ alphas for mark in marks])


def train_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                    per_language: int = 500, landmarks: int = 400, ridge: float = 1.0) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each label, chosen by a hash of their key.

    Tasks turn the chosen texts into presence bits, so the driver gets about 3 kB for each of them
    whatever their length.
    """
    place = F.xxhash64("key")
    chosen = (labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
              .select(F.col(key).alias("key"), F.col(label).alias("label"), F.pmod(place, F.lit(PARTS)).alias("part")))
    # the first of each part, then of each label, so that a common label is not ranked by one task
    for group in (["label", "part"], ["label"]):
        order = Window.partitionBy(*group).orderBy(place, "key")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = chosen.select(F.col("key").alias(key)).distinct()
    sample = labelled.select(key, text, label).join(F.broadcast(chosen), key, "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, text):
                seen, letters = presence(texts_of(part, text))
                bits = np.packbits(np.concatenate(seen, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), part.column(label), pa.array(letters), pa.array([x.tobytes() for x in bits], pa.binary())],
                    ["place", "label", "letters", "bits"])

    fields = labelled.select(F.col(key).alias("place"), F.col(label).alias("label")).schema.fields
    schema = T.StructType([*fields, T.StructField("letters", T.BooleanType()), T.StructField("bits", T.BinaryType())])
    rows = sorted((r for r in sample.mapInArrow(run, schema).collect() if r.label is not None and r.letters),
                  key=lambda r: (r.place, r.label, r.bits))
    if not rows:
        return LanguageModel([], [])
    return fit_kernel(np.array([np.frombuffer(r.bits, np.uint8) for r in rows]), [r.label for r in rows], landmarks, ridge)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", to: str = "lang_pred",
                      score: str = "lang_score") -> DataFrame:
    """``df`` with the predicted language and its score; columns of the same names are replaced."""
    kept = df.drop(to, score)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, text):
                languages, scores = shared.value.predict(texts_of(part, text))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(languages, pa.string()), pa.array(scores)],
                                                 [*part.schema.names, to, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(to, T.StringType()),
                                              T.StructField(score, T.DoubleType())]))


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept away from training: one of ``parts`` equal parts by a hash of its key."""
    return F.crc32(key.cast("string")) % parts == part
