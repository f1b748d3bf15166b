"""Toxic passages as maximum-scoring segments.

Each word scores its log-odds between toxic and clean documents under a Dirichlet prior; words
without a clear leaning share one slightly negative score. A linear scan finds every maximal
segment, which is a passage where toxic words stand dense. How high segments score in clean text of
the same length follows an extreme-value law; a document's probability rests on how far its
segments exceed that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.sampling import about
from shelfline.llm.textscan import FOLDED_CODE, range_hashes, text_slices

BUCKET_BITS = 20  # words are counted by hash
LABELLED = 40_000  # labelled documents to learn from, about
PRIOR = 500.0  # words of the prior, spread as in all documents
CLEAR = 4.0  # standard deviations at which a word's leaning counts
LEAST_LEANING = 1.0  # and the log-odds it must reach
PAIR_BYTES = 6  # two characters of a script without spaces

IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[128:] = True


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every run of letters, without regard to Latin case.

    Chinese, Japanese, Korean and Thai, mostly written without spaces, count by every two characters in a row.
    """
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data = data.copy()
    data[capital] += 0x20  # Latin capitals with accents
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_LETTER[data]
    joined = np.ones(len(data) + 1, bool)
    joined[offsets] = False  # a text ends its last word
    starts = np.flatnonzero(inside[1:] & ~(inside[:-1] & joined))
    ends = np.flatnonzero(inside[:-1] & ~(inside[1:] & joined))
    run_on = (data >= 0xE3) & (data <= 0xED)
    run_on[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xB9)
    char = np.flatnonzero(run_on)
    if len(char):
        end = ends[np.searchsorted(starts, char, "right") - 1]
        last = (end - char < PAIR_BYTES) & ~np.isin(char, starts)  # the last character ends a pair, it starts none
        spaced = ~run_on[starts]
        starts, ends = np.append(starts[spaced], char[~last]), np.append(ends[spaced], np.minimum(char + PAIR_BYTES, end)[~last])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    bucket = range_hashes(data, starts, ends, FOLDED_CODE) >> np.uint64(64 - BUCKET_BITS)
    return bucket.astype(np.int64), np.searchsorted(offsets, starts, "right") - 1


def maximal_segments(before: np.ndarray, after: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as first and last hit and score, in linear time.

    ``before`` and ``after`` are the running totals around each positive score.
    """
    found: list[tuple[float, float, int, int, int]] = []  # low, high, first, last, nearest lower one
    for i, (low, high) in enumerate(zip(before.tolist(), after.tolist())):
        first = i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, first, i, j))
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, high - low) for low, high, first, last, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    scores: np.ndarray  # per bucket; 0: no clear leaning
    rest: float  # the score of all other words
    decay: float  # of the extreme-value law for clean text
    scale: float
    weights: tuple[float, float]  # logistic: constant, evidence

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, list[tuple[int, int, float]]]]:
        """Text number, number of words and segments (in word positions) of texts with toxic words."""
        bucket, text = letter_words(data, offsets)
        firsts = np.searchsorted(text, np.arange(len(offsets)))
        hits = np.flatnonzero(self.scores[bucket] > 0)
        edges = np.searchsorted(hits, firsts)
        for i in np.flatnonzero(np.diff(edges)):
            own = hits[edges[i] : edges[i + 1]]
            position, score = own - firsts[i], self.scores[bucket[own]]
            after = np.cumsum(score) + self.rest * (position - np.arange(len(own)))
            found = maximal_segments(after - score, after)
            yield int(i), int(firsts[i + 1] - firsts[i]), [(int(position[a]), int(position[b]) + 1, s) for a, b, s in found]

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        """How far the segments exceed what clean text of this length reaches, in log units."""
        reach = np.log(max(self.scale * n_words, 1e-9))
        return float(sum(np.log1p(np.exp(min(self.decay * s - reach, 50.0))) for _, _, s in segments))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + self.weights[1] * evidence)))


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Constant and slope by Newton's method, with a weak pull to zero; the slope is not negative."""
    w, design = np.zeros(2), np.stack([np.ones_like(x), x], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ w))
        w = w - np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), design.T @ (p - y) + 1e-2 * w)
    return float(w[0]), float(max(w[1], 0.0))


def learn_toxicity(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> ToxicityModel:
    """Fit on about ``labelled`` labelled documents.

    A document with several labels counts as toxic if one says so; rows without id or label teach
    nothing, and without labels every text scores the same.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = about(labels, labelled, labels.count())
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # its size is bounded above

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                bucket, text = letter_words(data, offsets)
                toxic = np.array(part.column("toxic").to_pylist(), np.int64) > 0
                pairs, n = np.unique(text << BUCKET_BITS | bucket, return_counts=True)
                keys = (pairs & (1 << BUCKET_BITS) - 1) * 2 + toxic[pairs >> BUCKET_BITS]
                distinct, place, texts = np.unique(keys, return_inverse=True, return_counts=True)
                uses = np.bincount(place, n, len(distinct)).astype(np.int64)
                yield pa.record_batch([pa.array(distinct), pa.array(texts), pa.array(uses)], names=["key", "texts", "uses"])

    found = rows.mapInArrow(counted, "key long, texts long, uses long").groupBy("key").agg(
        F.sum("texts").alias("texts"), F.sum("uses").alias("uses")
    ).toPandas()  # two rows for each bucket at most
    texts, uses = np.zeros((2, 2 << BUCKET_BITS))
    texts[found["key"].to_numpy(np.int64)], uses[found["key"].to_numpy(np.int64)] = found["texts"], found["uses"]
    clean, toxic = texts[::2], texts[1::2]  # a word repeated in one text says no more than once
    if not clean.sum() or not toxic.sum():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), -1.0, 1.0, 1.0, (0.0, 0.0))
    prior = PRIOR * (clean + toxic) / texts.sum() + 0.01
    odds = lambda y: np.log(y + prior) - np.log(y.sum() + prior.sum() - y - prior)
    leaning = odds(toxic) - odds(clean)
    expected = (clean + toxic) * toxic.sum() / texts.sum()
    clear = (leaning > LEAST_LEANING) & (toxic - expected > CLEAR * np.sqrt(expected + 1))
    scores = np.where(clear, leaning, 0.0)
    share = lambda y: (y[clear].sum() + 0.5) / (y.sum() + 1)
    rest = min(np.log1p(-share(uses[1::2])) - np.log1p(-share(uses[::2])), -1e-3)
    # Segment scores in clean text fall off at the rate at which the expected exponential is one.
    mass = uses[::2][clear] / uses[::2].sum()
    low, high = 1e-6, 20.0
    for _ in range(80):
        decay = (low + high) / 2
        grown = (mass * np.exp(np.minimum(decay * scores[clear], 500))).sum() + (1 - mass.sum()) * np.exp(decay * rest)
        low, high = (decay, high) if grown < 1 else (low, decay)
    model = ToxicityModel(scores, float(rest), float(low), 1.0, (0.0, 1.0))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                best, total = np.zeros(part.num_rows), np.bincount(letter_words(data, offsets)[1], minlength=part.num_rows)
                parts: list[list[float]] = [[] for _ in range(part.num_rows)]
                for i, _, segments in model.segments(data, offsets):
                    parts[i] = [s for _, _, s in segments]
                    best[i] = max(parts[i])
                yield pa.record_batch(
                    [part.column("toxic"), pa.array(total.astype(np.int64)), pa.array(best), pa.array(parts, pa.list_(pa.float64()))],
                    names=["toxic", "words", "best", "parts"],
                )

    seen = rows.mapInArrow(scanned, "toxic int, words long, best double, parts array<double>").toPandas()
    labels_seen, n_words = seen["toxic"].to_numpy() > 0, seen["words"].to_numpy().clip(min=1)
    # Under that law, words * scale * exp(-decay * best) has mean one in clean documents.
    scale = 1 / max(np.mean((n_words * np.exp(-model.decay * seen["best"].to_numpy()))[~labels_seen]), 1e-9)
    model = ToxicityModel(scores, model.rest, model.decay, float(scale), (0.0, 1.0))
    evidence = np.array([model.evidence(n, [(0, 0, s) for s in p]) for n, p in zip(n_words, seen["parts"])])
    return ToxicityModel(scores, model.rest, model.decay, float(scale), logistic(evidence, labels_seen.astype(float)))


SCORED = "doc_id long, score double, passages array<struct<first:int,last:int,score:double>>"


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` of every document: the probability of a toxic label, and where.

    ``passages`` are the segments above what clean text reaches, as first word, last word (not
    included) and score. Null and empty texts have none and score as clean text does.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                evidence, passages = np.zeros(part.num_rows), [[] for _ in range(part.num_rows)]
                for i, n_words, segments in model.segments(data, offsets):
                    evidence[i] = model.evidence(n_words, segments)
                    least = np.log(max(model.scale * n_words, 1e-9)) / model.decay
                    passages[i] = [{"first": a, "last": b, "score": s} for a, b, s in segments if s > least]
                kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(model.probability(evidence)), pa.array(passages, kind)],
                    names=["doc_id", "score", "passages"],
                )

    return documents.select("doc_id", "text").mapInArrow(scored, SCORED)
