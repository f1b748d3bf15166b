"""Documents scored by masked pseudo-likelihood: every character predicted from both sides.

A small network sees the two characters before and after a place and gives a probability to each
character that may stand there. A text's score is the sum of the log-probabilities of its own. The
network learns from how often each five-character window occurs in the whole corpus; Spark counts
them, and every partition of the counts trains a copy whose weights are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.textscan import text_slices
from shelfline.session import job_dir

SYMBOLS, OUTSIDE = 64, 63  # character classes; the last stands beyond either end of a text
HIDDEN = 48
ROUNDS, PASSES, BATCH, RATE = 4, 3, 1024, 0.01
LEAST_STEPS = 120  # of a round; few windows are passed more often

CLASS = np.full(256, 28, np.uint32)  # other signs
CLASS[[32, 9, 10, 11, 12, 13]] = 0
CLASS[65:91] = CLASS[97:123] = np.arange(1, 27)
CLASS[48:58] = 27
CLASS[128:] = 29 + np.arange(128) % 34  # bytes of other letters


def windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The window around each byte as one number, the byte itself in the lowest six bits."""
    place = np.arange(len(data)) + 2 * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    padded = np.full(len(data) + 2 * len(offsets), OUTSIDE, np.uint32)
    padded[place] = CLASS[data]
    near = [padded[place + i] for i in (-2, -1, 1, 2, 0)]
    return near[0] << 24 | near[1] << 18 | near[2] << 12 | near[3] << 6 | near[4]


def start_weights() -> list[np.ndarray]:
    draw = np.random.default_rng(7)
    return [draw.normal(0, 0.1, (4 * SYMBOLS, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.1, (HIDDEN, SYMBOLS)), np.zeros(SYMBOLS)]


def forward(weights: list[np.ndarray], window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the first layer in use, hidden values, and log-probabilities of all symbols."""
    used = np.stack([(window >> np.uint32(s) & np.uint32(63)).astype(np.int64) + i * SYMBOLS for i, s in enumerate((24, 18, 12, 6))], 1)
    hidden = np.tanh(weights[0][used].sum(1) + weights[1])
    out = hidden @ weights[2] + weights[3]
    out -= out.max(1, keepdims=True)
    return used, hidden, out - np.log(np.exp(out).sum(1, keepdims=True))


def train(weights: list[np.ndarray], window: np.ndarray, count: np.ndarray, seed: int) -> list[np.ndarray]:
    """Adam steps over all windows, each weighing as much as it occurs.

    Frequent windows are split into parts of at most the mean count, so that no batch hangs on one of them.
    """
    weights = [w.copy() for w in weights]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, usual = np.random.default_rng(seed), count.mean()
    parts = np.ceil(count / usual).astype(np.int64)
    window, share = np.repeat(window, parts), np.repeat(count / parts / usual, parts)
    passes = max(PASSES, -(-LEAST_STEPS * BATCH // len(window)))
    order = np.concatenate([draw.permutation(len(window)) for _ in range(passes)])
    for step, begin in enumerate(range(0, len(order), BATCH), 1):
        chosen = order[begin : begin + BATCH]
        batch, weight = window[chosen], share[chosen] / share[chosen].sum()
        used, hidden, logs = forward(weights, batch)
        error = np.exp(logs)
        error[np.arange(len(batch)), (batch & 63).astype(np.int64)] -= 1
        error *= weight[:, None]
        back = (error @ weights[2].T) * (1 - hidden**2)
        first = np.zeros_like(weights[0])
        np.add.at(first, used.ravel(), np.repeat(back, 4, 0))
        for w, m, s, g in zip(weights, mean, square, (first, back.sum(0), hidden.T @ error, error.sum(0))):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return weights


def learn_windows(documents: DataFrame) -> list[np.ndarray]:
    """The network's weights, learnt from the windows of all documents (none: the starting weights)."""
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "windows")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                distinct, n = np.unique(windows(data, offsets), return_counts=True)
                yield pa.record_batch([pa.array(distinct.astype(np.int64)), pa.array(n)], names=["window", "n"])

    counts = documents.select("text").mapInArrow(counted, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{folder}/counts")
    counts, weights = spark.read.parquet(f"{folder}/counts"), start_weights()
    for turn in range(ROUNDS):

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(list(batches), pa.schema([("window", pa.int64()), ("n", pa.int64())]))
            if table.num_rows:
                n = table["n"].to_numpy()
                own = train(weights, table["window"].to_numpy().astype(np.uint32), n, turn)
                flat = np.concatenate([w.ravel() for w in own]) * n.sum()
                yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), n.sum()))], names=["i", "w", "n"])

        # Sums per weight, so the driver gets one copy however many partitions there are.
        found = counts.mapInArrow(trained, "i long, w double, n long").groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w")).toPandas()
        if found.empty:
            return weights
        flat, at, averaged = found.sort_values("i")["w"].to_numpy(), 0, []
        for w in weights:
            averaged.append(flat[at : at + w.size].reshape(w.shape))
            at += w.size
        weights = averaged
    return weights


def score_documents(documents: DataFrame, weights: list[np.ndarray]) -> DataFrame:
    """``doc_id, n_symbols, log_likelihood, per_symbol``; null and empty texts have 0, 0 and null.

    ``n_symbols`` counts UTF-8 bytes.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                distinct, place = np.unique(windows(data, offsets), return_inverse=True)
                own = np.zeros(len(distinct))
                for i in range(0, len(distinct), 50_000):
                    some = distinct[i : i + 50_000]
                    own[i : i + 50_000] = forward(weights, some)[2][np.arange(len(some)), (some & 63).astype(np.int64)]
                total = np.concatenate([[0], np.cumsum(own[place])])
                length, score = np.diff(offsets), total[offsets[1:]] - total[offsets[:-1]]
                mean = pa.array(score / np.maximum(length, 1), mask=length == 0)
                yield pa.record_batch([part.column("doc_id"), pa.array(length), pa.array(score), mean], names=["doc_id", "n_symbols", "log_likelihood", "per_symbol"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, n_symbols long, log_likelihood double, per_symbol double")
