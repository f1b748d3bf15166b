"""Exact BM25 top-k search: block-max pruning over an inverted index of each shard.

Every task indexes its documents in shards of bounded size. For each word and block of documents the
index keeps the highest weight. Summed over a query's words, these bound any score in the block, and
only blocks whose bound can beat the k-th score so far are opened. Words that many documents of a shard
hold would make every bound loose, so their part of all scores comes from one matrix product instead.
Word statistics are those of all documents, so the best of all shards are the best of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.textscan import FOLDED_CODE, range_hashes, text_slices, words
from shelfline.session import job_dir

K1, B = 1.2, 0.75
BLOCK = 32  # documents
FREQUENT = 1 / 32  # share of a shard's documents that hold a frequent word
CELLS = 1 << 20  # scores that are held at once
QUERY_WORDS = 1_000_000  # distinct words of all queries that are searched in one pass


def word_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word and count of every distinct word of each text, and the texts' lengths."""
    starts, ends, text = words(data, offsets)
    word = range_hashes(data, starts, ends, FOLDED_CODE).view(np.int64)
    order = np.lexsort((text, word))
    word, own = word[order], text[order]
    fresh = np.ones(len(word), bool)
    fresh[1:] = (word[1:] != word[:-1]) | (own[1:] != own[:-1])
    at = np.flatnonzero(fresh)
    return own[at], word[at], np.diff(np.append(at, len(word))), np.bincount(text, minlength=len(offsets) - 1)


class Shard:
    """Postings by word, then document, with the highest weight per word and block."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray, mean_length: float):
        doc, word, count, length = word_counts(data, offsets)
        term = np.searchsorted(vocabulary, word).clip(max=len(vocabulary) - 1)
        known = vocabulary[term] == word
        doc, term, count = doc[known], term[known], count[known]
        weight = count * (K1 + 1) / (count + K1 * (1 - B + B * length[doc] / mean_length))
        self.docs, self.blocks = len(offsets) - 1, -(-(len(offsets) - 1) // BLOCK)
        by_doc = np.argsort(doc, kind="stable")
        self.doc_term, self.doc_weight = term[by_doc], weight[by_doc]
        self.doc_first = np.searchsorted(doc[by_doc], np.arange(self.docs + 1))

        holders = np.bincount(term, minlength=len(vocabulary))
        frequent = np.flatnonzero(holders >= max(2, FREQUENT * self.docs))
        self.column = np.full(len(vocabulary), -1)  # of frequent words
        self.column[frequent] = np.arange(len(frequent))
        self.rounding = 1 - np.finfo(np.float32).eps * (len(frequent) + 16)  # the most that a short sum loses
        column = self.column[term]
        self.frequent = np.zeros((len(frequent), self.docs), np.float32)
        self.frequent[column[column >= 0], doc[column >= 0]] = weight[column >= 0]

        self.doc, term, self.weight = doc[column < 0], term[column < 0], weight[column < 0]
        key = term * self.blocks + self.doc // BLOCK
        self.begin = np.flatnonzero(np.diff(key, prepend=-1))
        self.end = np.append(self.begin[1:], len(key))
        self.highest = np.maximum.reduceat(self.weight, self.begin) if len(key) else np.zeros(0)
        self.block = self.doc[self.begin] // BLOCK
        self.first = np.searchsorted(term[self.begin], np.arange(len(vocabulary) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, begin: np.ndarray, k: int, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query with results, its number, the best documents that score ``least`` or more, and their scores.

        The words of query ``i`` are ``terms[begin[i]:begin[i + 1]]``, in order.
        """
        step = max(1, CELLS // self.docs)
        query_weight = np.zeros(len(self.column))
        for first in range(0, len(begin) - 1, step):
            own = begin[first : first + step + 1]
            score = self.possible_scores(terms[own[0] : own[-1]], weights[own[0] : own[-1]], own - own[0], k, least[first : first + step])
            query, doc = np.nonzero(score)
            at = np.flatnonzero(np.diff(query, prepend=-1))
            for q, docs in zip(query[at].tolist(), np.split(doc, at[1:])):
                words = slice(own[q], own[q + 1])
                query_weight[terms[words]] = weights[words]
                counts = self.doc_first[docs + 1] - self.doc_first[docs]
                posting = ranges(self.doc_first[docs], counts)
                products = query_weight[self.doc_term[posting]] * self.doc_weight[posting]
                query_weight[terms[words]] = 0
                yield first + q, docs, np.bincount(np.repeat(np.arange(len(docs)), counts), products, len(docs))

    def possible_scores(self, terms: np.ndarray, weights: np.ndarray, begin: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
        """Scores by query and document, up to rounding; 0 where a document can't be among the ``k`` best."""
        query, column = np.repeat(np.arange(len(begin) - 1), np.diff(begin)), self.column[terms]
        asked = np.zeros((len(begin) - 1, len(self.frequent)), np.float32)
        asked[query[column >= 0], column[column >= 0]] = weights[column >= 0]
        score = asked @ self.frequent
        least = self.raised(least, score, k)

        rare = column < 0
        query, terms, weights = query[rare], terms[rare], weights[rare]
        spans = self.first[terms + 1] - self.first[terms]
        entry, weight = ranges(self.first[terms], spans), np.repeat(weights, spans)
        query = np.repeat(query, spans)
        cell = query * self.blocks + self.block[entry]
        bound = np.maximum.reduceat(score, np.arange(0, self.docs, BLOCK), axis=1)
        bound = bound + np.bincount(cell, weight * self.highest[entry], bound.size).reshape(bound.shape)
        opened = bound >= least[:, None] * self.rounding

        chosen = np.flatnonzero(opened.ravel()[cell])
        counts = self.end[entry[chosen]] - self.begin[entry[chosen]]
        posting = ranges(self.begin[entry[chosen]], counts)
        cell = np.repeat(query[chosen], counts) * self.docs + self.doc[posting]
        score = score + np.bincount(cell, np.repeat(weight[chosen], counts) * self.weight[posting], score.size).reshape(score.shape)
        least = self.raised(least, score, k)
        return np.where(score >= least[:, None] * self.rounding, score, 0)

    def raised(self, least: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
        """``least``, or each query's k-th highest score so far where that is higher; more words only add to a score."""
        return np.maximum(least, np.partition(score, -k, axis=1)[:, -k] * self.rounding) if self.docs > k else least


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def search_similar(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best other documents for each text of ``queries``.

    Both tables have ``doc_id, text``; query ids are distinct. All words of a query count. Documents
    without a common word are no results, ties go to the smaller id, and rows without an id are
    neither queries nor results.
    """
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "search")
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                text, word, count, _ = word_counts(data, offsets)
                yield pa.record_batch([part.column("doc_id").take(pa.array(text)), pa.array(word), pa.array(count)], names=["query_id", "word", "times"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                _, word, _, length = word_counts(data, offsets)
                distinct, n = np.unique(word, return_counts=True)
                yield pa.record_batch([pa.array(np.append(distinct, 0)), pa.array(np.append(n, 0)), pa.array(np.append(np.zeros_like(n), length.sum()))], names=["word", "docs", "length"])

    asked = queries.where("doc_id is not null and text is not null").select("doc_id", "text")
    asked.mapInArrow(counted, "query_id long, word long, times long").write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")
    spread_words = documents.mapInArrow(spread, "word long, docs long, length long").groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("length").alias("length"))
    wanted = asked.select("word").distinct().unionByName(spark.range(1).select(F.lit(0).cast("long").alias("word"))).distinct()
    spread_words.join(wanted, "word", "left_semi").write.parquet(f"{folder}/words")
    found, total = spark.read.parquet(f"{folder}/words"), documents.count()
    mean_length = (found.agg(F.sum("length")).first()[0] or 0) / max(total, 1) or 1.0
    rarity = F.log(1 + (total - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    weighed = asked.join(found, "word").select("query_id", "word", (F.col("times") * rarity).alias("weight"))
    blocks = max(1, -(-asked.count() // QUERY_WORDS))
    weighed.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).write.partitionBy("part").parquet(f"{folder}/weighed")
    results = []
    for part in range(blocks):  # a block of queries has bounded size
        block = spark.read.parquet(f"{folder}/weighed").where(F.col("part") == part).select("query_id", "word", "weight")
        table = block.toArrow().sort_by([("query_id", "ascending"), ("word", "ascending")])  # arrays, never a row of objects
        vocabulary, term = np.unique(table["word"].to_numpy(), return_inverse=True)
        ids, begin = np.unique(table["query_id"].to_numpy(), return_index=True)
        results.append(documents.mapInArrow(searcher(vocabulary, term, table["weight"].to_numpy(), ids, np.append(begin, len(term)), mean_length, k), "query_id long, doc_id long, score double"))
    merged = results[0]
    for more in results[1:]:
        merged = merged.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def searcher(vocabulary, term, weight, ids, begin, mean_length: float, k: int):
    """The search of one block of queries over a task's documents."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                if not len(vocabulary):
                    continue
                shard, names = Shard(data, offsets, vocabulary, mean_length), part.column("doc_id").to_numpy()
                held = [best.get(q, []) for q in ids.tolist()]
                least = np.array([-h[k - 1][0] if len(h) >= k else 0.0 for h in held])
                for i, docs, scores in shard.search(term, weight, begin, k + 1, least):
                    q = int(ids[i])
                    new = [(-s, d) for s, d in zip(scores.tolist(), names[docs].tolist()) if d != q]
                    best[q] = sorted(held[i] + new)[:k]
        rows = [(q, d, -s) for q, held in best.items() for s, d in held]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64())], names=["query_id", "doc_id", "score"])

    return searched
