"""Phrases whose words stand together more often than apart, mined length by length (SETM).

The occurrence relation holds every document's words in order of piece and position: words are
separated by spaces and runs of adjacent words by line feeds. For each length, the relation is
merge-joined with itself at adjacent positions inside Arrow batches, Spark counts the groups, and a
semi-join with the frequent ones leaves the runs that the next length can extend, which are written
to the checkpoint folder. Only counts are shuffled, a row per task and distinct phrase, so a frequent
phrase or a large language costs no more than any other.

The semi-join uses a filter of fixed size. It may let an infrequent phrase pass, never the reverse,
and all phrases that pass are counted exactly, so results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.textscan import text_slices, words
from shelfline.session import job_dir

FILTER_BITS = 27  # 16 MB
PHRASE_SLICE = 1_000_000  # bytes of text handled at once: phrases take many times the room of their text

# Bytes as the relation holds them: lower-case ASCII, all breaks as line feeds, tabs as spaces.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[list(b".,;:!?\n\x0b\x0c\r")] = 10
_NORMAL[9] = 32


class _Slice:
    """The words of some documents in order, and which of them are adjacent in one run."""

    def __init__(self, part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        data = _NORMAL[data]
        starts, ends, self.document = words(data, offsets)
        size = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        inside = (data != 32) & (data != 10)
        self.words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(size), pa.py_buffer(data[inside]))
        run = np.cumsum(data == 10)[starts] if len(starts) else starts
        self.adjacent = (self.document[1:] == self.document[:-1]) & (run[1:] == run[:-1])
        self.languages = part.column("lang")

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Where phrases start, their group, and each group's first place and text; groups are per language."""
        count = max(len(self.words) - length + 1, 0)
        whole = np.ones(count, bool)
        for i in range(length - 1):
            whole &= self.adjacent[i : i + count]
        at = np.flatnonzero(whole)
        word, language = _numbered(self.words), _numbered(self.languages)
        group = language[self.document[at]].astype(np.int64)
        for i in range(length):
            group = _numbered(pa.array(group * len(self.words) + word[at + i]))
        first = np.zeros(group.max(initial=-1) + 1, np.int64)
        first[group[::-1]] = at[::-1]
        return at, group, first, pc.binary_join_element_wise(*[self.words.take(pa.array(first + i)) for i in range(length)], " ")


def _numbered(values: pa.Array) -> np.ndarray:
    """A number from 0 for each distinct value."""
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _places(phrases: pa.Array) -> list[np.ndarray]:
    """The two bits of the filter that belong to each phrase."""
    hashes = pd.util.hash_array(phrases.to_numpy(zero_copy_only=False), categorize=False)
    return [(hashes >> np.uint64(shift)).astype(np.int64) & ((1 << FILTER_BITS) - 1) for shift in (0, 32)]


def _relation(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def _count(relation: DataFrame, length: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of a length."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", PHRASE_SLICE):
                piece = _Slice(*part)
                _, group, first, phrases = piece.phrases(length)
                languages = piece.languages.take(pa.array(piece.document[first]))
                yield pa.record_batch([languages, phrases, pa.array(np.bincount(group, minlength=len(first)))], names=["lang", "phrase", "n"])

    rows = relation.mapInArrow(counted, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """The filter of all phrases of a table, as 64-bit words; its size is fixed."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.concatenate(_places(batch.column("phrase")))
            yield pa.record_batch([pa.array(place >> 6), pa.array(np.int64(1) << (place & 63))], names=["word", "bits"])

    found = frequent.select("phrase").mapInArrow(placed, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _semi_join(relation: DataFrame, length: int, frequent: DataFrame) -> DataFrame:
    """The runs of at least ``length`` + 1 words in which every phrase of ``length`` words is frequent."""
    shared = relation.sparkSession.sparkContext.broadcast(_frequent_bits(frequent))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", PHRASE_SLICE):
                piece = _Slice(*part)
                at, group, _, phrases = piece.phrases(length)
                passes = np.logical_and.reduce([shared.value[p >> 6] >> (p & 63) & 1 == 1 for p in _places(phrases)])
                frequent_at = np.zeros(len(piece.words), bool)
                frequent_at[at[passes[group]]] = True
                extends = np.concatenate([[False], frequent_at[:-1] & frequent_at[1:] & piece.adjacent, [False]])
                begin, last = np.flatnonzero(extends[1:] & ~extends[:-1]), np.flatnonzero(extends[:-1] & ~extends[1:])
                size = last - begin + length
                ends = np.concatenate([[0], np.cumsum(size)])
                member = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)
                runs = _joined(piece.words.take(pa.array(member)), ends, " ")
                texts = _joined(runs, np.searchsorted(piece.document[begin], np.arange(len(piece.languages) + 1)), "\n")
                yield pa.record_batch([piece.languages, texts], names=["lang", "text"]).filter(pc.not_equal(texts, ""))

    return relation.mapInArrow(kept, "lang string, text string")


def _joined(parts: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), parts), separator)


def _part(first: int, last: int) -> Column:
    """Words ``first`` to ``last`` (from 1) of ``phrase``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def mine_collocations(documents: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, at least ``least`` times, and ``l`` and ``r`` its two parts at the cut that
    scores lowest; ``n`` counts the language's words. The score is a * a / (l * r) in millionths, rounded
    down. A phrase goes if a longer one that holds it has at least ``share`` % of its count. Upper-case
    ASCII counts as lower case; phrases do not cross ``. , ; : ! ?`` or line breaks. Ties go by higher
    count, then by phrase. A null language counts as ``und``, a null text as an empty one, and repeated
    rows count each. Without documents there are no rows.
    """
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "collocations")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    relation = _relation(documents)
    single = written(_count(relation, 1), "words")
    totals = single.groupBy("lang").agg(F.sum("n").alias("total"))
    counts, scored = {1: single.where(F.col("n") >= least)}, []
    for length in range(2, longest + 1):
        relation = written(_semi_join(relation, length - 1, counts[length - 1]), f"runs{length}")
        counts[length] = written(_count(relation, length).where(F.col("n") >= least), f"phrases{length}")
        scored.append(_scored(counts, length))
    candidates = scored[0]
    for more in scored[1:]:
        candidates = candidates.unionByName(more)
    kept = candidates.join(_within_longer(counts, longest), ["lang", "phrase"], "left").where(
        F.col("in_longer").isNull() | (F.col("in_longer") * 100 < F.col("a") * share)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _scored(counts: dict[int, DataFrame], length: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of one length, each at its lowest-scoring cut."""
    phrases, cuts = counts[length].withColumnRenamed("n", "a"), []
    for cut in range(1, length):
        for name, words_in, text in (("l", cut, _part(1, cut)), ("r", length - cut, _part(cut + 1, length))):
            part = counts[words_in].select("lang", F.col("phrase").alias("part"), F.col("n").alias(f"{name}{cut}"))
            phrases = phrases.withColumn("part", text).join(part, ["lang", "part"]).drop("part")
        # 10**6 * a * a stays below 38 digits for any count below 10**16.
        score = F.expr(f"cast(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0)) as decimal(38,0)) div (cast(l{cut} as decimal(19,0)) * r{cut})")
        phrases = phrases.withColumn(f"score{cut}", score)
        cuts.append(F.struct(F.col(f"score{cut}").alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    lowest = F.array_min(F.array(*cuts))
    return phrases.withColumn("lowest", lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def _within_longer(counts: dict[int, DataFrame], longest: int) -> DataFrame:
    """``lang, phrase, in_longer``: the highest count of a longer phrase that holds a phrase."""
    parts = None
    for length in range(3, longest + 1):
        inner = F.array(*[_part(i, i + size - 1) for size in range(2, length) for i in range(1, length - size + 2)])
        held = counts[length].select("lang", F.explode(inner).alias("phrase"), "n")
        parts = held if parts is None else parts.unionByName(held)
    if parts is None:
        parts = counts[2].where("false")
    return parts.groupBy("lang", "phrase").agg(F.max("n").alias("in_longer"))
