"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram is the product of its
letters' vectors, each rotated by its place, and a text is the sum of its
trigrams. The sum over all texts of a language is the language's prototype, and
a text gets the language whose prototype has the highest cosine.

The sum is linear, so the dot product of a text with a prototype equals the sum
of its trigrams' dot products. Those are worked out once for all trigrams and
looked up, which gives the same cosines without a vector per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import blocks, map_batches

DIMENSIONS = 2048
UNKNOWN = "und"

_BITS = 6
_LETTERS = 1 << _BITS
_GRAMS = 1 << 3 * _BITS


@cache
def _letter_codes() -> np.ndarray:
    """Letter number of each code point: 0 for what is no letter, capitals as their small letters."""
    codes = np.zeros(0x110000, np.uint8)
    for point in (*range(0xD800), *range(0xE000, 0x40000)):
        char = chr(point)
        if char.isalpha():
            small = ord(char.lower()[0])
            codes[point] = small - 96 if 97 <= small <= 122 else 27 + (small * 0x9E3779B1 >> 7) % (_LETTERS - 27)
    return codes


@cache
def letter_vectors() -> np.ndarray:
    """Three sets of letter vectors, one for each place in a trigram: rotations of one random set."""
    base = np.random.Generator(np.random.PCG64(7)).choice(np.array([-1, 1], np.float32), (_LETTERS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in (2, 1, 0)])


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, trigram) pairs of a block, with counts. Words are padded by one gap on each side."""
    codes = _letter_codes()[np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)]
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    wide = codes.astype(np.int32 if len(texts) < 1 << 31 - 3 * _BITS else np.int64)
    grams = wide[:-2] << 2 * _BITS | wide[1:-1] << _BITS | wide[2:]
    some = wide[1:-1] > 0
    texts_of = np.repeat(np.arange(len(texts) + 1, dtype=wide.dtype), np.diff([*bounds, len(codes)]))[1:-1][some]
    keys, counts = np.unique(texts_of << 3 * _BITS | grams[some], return_counts=True)
    return keys >> 3 * _BITS, keys & _GRAMS - 1, counts


def _text_blocks(column: pa.Array) -> list[list[str]]:
    return [[block.text(i).decode("utf-8", "replace") for i in range(block.n_texts)] for block in blocks(column)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their prototypes (one row each, of unit length)."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Bundle the texts of each ``lang`` into its prototype. Rows without text or language are ignored."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        total = np.zeros((len(names), _GRAMS), np.int64)
        first = 0
        for texts in _text_blocks(batch.column("text")):
            owner, grams, counts = _grams(texts)
            np.add.at(total, (codes[first + owner], grams), counts)
            first += len(texts)
        lang, gram = np.nonzero(total)
        return pa.RecordBatch.from_arrays(
            [pa.array(names[lang], pa.string()), pa.array(gram), pa.array(total[lang, gram])], names=["lang", "gram", "n"]
        )

    def bundle(grams: pd.DataFrame) -> pd.DataFrame:
        # The grams of a language are at most _GRAMS rows, whatever the corpus.
        first, second, third = letter_vectors()
        vector = np.zeros(DIMENSIONS)
        weights = np.sqrt(grams.n.to_numpy(np.float64))
        for at in range(0, len(grams), 4096):
            gram, weight = grams.gram.to_numpy()[at : at + 4096], weights[at : at + 4096]
            bound = first[gram >> 2 * _BITS] * second[gram >> _BITS & _LETTERS - 1] * third[gram & _LETTERS - 1]
            vector += weight @ bound
        return pd.DataFrame({"lang": grams.lang.iloc[:1].to_numpy(), "vector": [vector / max(np.linalg.norm(vector), 1e-9)]})

    known = documents.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counted = map_batches(known, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counted.groupBy("lang").applyInPandas(bundle, "lang string, vector array<double>").orderBy("lang").collect()
    return LanguageModel(tuple(r.lang for r in rows), np.array([r.vector for r in rows], np.float32).reshape(len(rows), DIMENSIONS))


def _gram_products(prototypes: np.ndarray) -> np.ndarray:
    """Dot product of every trigram's vector with every prototype."""
    first, second, third = letter_vectors()
    out = np.empty((_LETTERS, _LETTERS, _LETTERS, len(prototypes)), np.float32)
    for k, prototype in enumerate(prototypes):
        for a in range(_LETTERS):
            out[a, :, :, k] = (second * (first[a] * prototype)) @ third.T
    return out.reshape(_GRAMS, len(prototypes))


def _predict(texts: pa.Array, model: LanguageModel, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the best language (or the number of languages, if there is none) and score of each text."""
    best, scores = [], []
    k = len(model.languages)
    for part in _text_blocks(texts):
        owner, grams, counts = _grams(part)
        n = len(part)
        if not k:
            best.append(np.zeros(n, np.int64))
            scores.append(np.zeros(n))
            continue
        dots = np.stack([np.bincount(owner, counts * products[grams, j], n) for j in range(k)], axis=1)
        # Trigram vectors are nearly orthogonal, so the length of a sum follows from its counts.
        length = np.sqrt(DIMENSIONS * np.bincount(owner, counts.astype(np.float64) ** 2, n))
        cosines = np.clip(dots / np.maximum(length, 1e-9)[:, None], 1e-6, 1)
        top = np.sort(cosines, axis=1)[:, ::-1]
        second = top[:, 1] if k > 1 else np.zeros(n)
        best.append(np.where(length > 0, dots.argmax(axis=1), k))
        scores.append(np.where(length > 0, top[:, 0] / (top[:, 0] + second), 0.0))
    return np.concatenate(best), np.concatenate(scores)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` lies between 0 and 1: the share of the best cosine in the sum of
    the two best. A text that is null, empty or has no letter gets ``und`` and 0,
    and so does every text if the model knows no language. Only the text is read.
    """
    names = np.array([*model.languages, UNKNOWN], object)
    products: list[np.ndarray] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not products:
            products.append(_gram_products(model.prototypes))
        best, scores = _predict(batch.column("text"), model, products[0])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"]
        )

    return map_batches(documents.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows whose text is in a language of the model, with all their columns; text without letters goes."""
    products: list[np.ndarray] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not products:
            products.append(_gram_products(model.prototypes))
        return batch.filter(pa.array(_predict(batch.column("text"), model, products[0])[0] < len(model.languages)))

    return map_batches(documents, work, documents.schema)
