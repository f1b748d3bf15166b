"""Language identification with one bit-sliced Bloom filter for all languages.

Every cell of the filter is a bit mask with one bit per language. The cells of a byte 4-gram, joined
with AND, name all languages that contain it at once. A language's hits in a text, less those that
its filter's fill lets expect by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.sampling import SHARES
from shelfline.llm.textscan import mix, text_slices

CELLS_BITS = 20  # the filter has 2**20 cells
PROBES = 2
PER_LANGUAGE = 3000  # documents a language is learnt from, about
LEAST_COUNT = 3  # a rarer n-gram says nothing about a language
LEAST_SHARE = 0.1  # and neither does one that another language uses ten times as often

FOLD = np.arange(256, dtype=np.uint8)  # letters in lower case; digits, signs and white space as one
FOLD[:128] = 32
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
ONLY_SPACE = 0x20202020


def grams(data: np.ndarray) -> np.ndarray:
    """The folded 4-gram that starts at each byte, as one number."""
    folded = np.concatenate([FOLD[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    n = len(data)
    return folded[:n] << 24 | folded[1 : n + 1] << 16 | folded[2 : n + 2] << 8 | folded[3 : n + 3]


def cells(gram: np.ndarray) -> list[np.ndarray]:
    spread = mix(gram.astype(np.uint64))
    return [(spread >> np.uint64(i * CELLS_BITS) & np.uint64((1 << CELLS_BITS) - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]  # the most frequent first, which also wins ties
    planes: list[np.ndarray]  # per 64 languages, the masks of all cells

    def by_chance(self) -> np.ndarray:
        """The share of absent n-grams that each language's filter still reports."""
        fill = [np.mean(self.planes[i // 64] >> self.planes[i // 64].dtype.type(i % 64) & 1) for i in range(len(self.languages))]
        return np.array(fill, float) ** PROBES

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of n-grams that the language contains."""
        gram = grams(data)
        counted = gram != ONLY_SPACE
        for back in (1, 2, 3):  # those that reach into the next text
            counted[(offsets[1:] - back)[offsets[1:] - back >= offsets[:-1]]] = False
        places = cells(gram)
        total = np.concatenate([[0], np.cumsum(counted)])
        total = (total[offsets[1:]] - total[offsets[:-1]]).clip(min=1)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            plane = self.planes[i // 64]
            if i % 64 == 0:
                found = np.where(counted, np.bitwise_and.reduce([plane[p] for p in places]), 0).astype(plane.dtype)
            hits = np.concatenate([[0], np.cumsum(found >> plane.dtype.type(i % 64) & 1, dtype=np.int64)])
            out[:, i] = (hits[offsets[1:]] - hits[offsets[:-1]]) / total
        chance = self.by_chance()
        return ((out - chance) / (1 - chance)).clip(min=0)


def learn_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageFilter:
    """The filter of all languages in ``lang``, from about ``per_language`` documents of each.

    Rows without a language or text teach nothing.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return LanguageFilter([], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(SHARES * min(1, per_language / sizes[lang])))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) < share[F.col("lang")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                number = np.array([languages.index(x) for x in part.column("lang").to_pylist()], np.uint64)
                keys = grams(data).astype(np.uint64) | np.repeat(number, np.diff(offsets)) << np.uint64(32)
                distinct, counts = np.unique(keys, return_counts=True)
                yield pa.record_batch([pa.array(distinct.astype(np.int64)), pa.array(counts)], names=["key", "n"])

    rows = chosen.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    found = rows.toPandas()  # at most the n-grams of the chosen documents
    key, n = found["key"].to_numpy(np.int64), found["n"].to_numpy(float)
    number, gram = key >> 32, (key & 0xFFFFFFFF).astype(np.uint32)
    rate = n / np.bincount(number, n, len(languages))[number]
    order = np.lexsort((rate, gram))
    last = np.searchsorted(gram[order], gram, "right") - 1
    belongs = (rate >= LEAST_SHARE * rate[order][last]) & (gram != ONLY_SPACE)
    planes = []
    for first in range(0, len(languages), 64):
        width = min(64, len(languages) - first)
        plane = np.zeros(1 << CELLS_BITS, np.uint8 if width <= 8 else np.uint64)
        own = belongs & (number >= first) & (number < first + width)
        for place in cells(gram[own]):
            np.bitwise_or.at(plane, place, plane.dtype.type(1) << (number[own] - first).astype(plane.dtype))
        planes.append(plane)
    return LanguageFilter(languages, planes)


def predict_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document; ``und`` and 0 where the text has no letter.

    ``score`` is the language's part of the hits of all languages. A text whose n-grams no language
    contains gets the most frequent language with score 0.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                ascii_letters = np.concatenate([[0], np.cumsum((FOLD[data] != 32) & (data < 128))])
                lettered = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, part.column("text")[i].as_py() or ""))
                if model.languages:
                    shares = model.shares(data, offsets)
                    best = shares.argmax(1)
                    score = shares[np.arange(len(best)), best] / shares.sum(1).clip(min=1e-12)
                    names = np.array(model.languages, object)[best]
                    names[~lettered] = "und"
                else:
                    names, score = np.full(part.num_rows, "und", object), np.zeros(part.num_rows)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                    names=["doc_id", "lang_pred", "score"],
                )

    return documents.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
