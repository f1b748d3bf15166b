"""Documents whose word shingles overlap, found with a token-group matrix.

A document's shingles are put in one global order, rare ones first. Two sets that are similar enough
share at least ``SHARED`` of their first shingles, however long they are (``first_shingles``). The
search then goes by groups:

1. Documents with equal sets become one. Each of the rest is compared with the smallest document that
   has one of its first shingles, and what proves similar forms groups.
2. The matrix holds which first shingles occur in which group. A document can only be similar to a
   member of another group if that group holds ``SHARED`` of the document's first shingles; only such
   groups are opened, and the members that hold them compared.

So thousands of copies of one text cost one comparison each, and a passage that many documents share
comes last in their order and leads to no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frequency import cell_levels
from shelfline.llm.textscan import FOLDED_CODE, mix, range_hashes, text_slices, words
from shelfline.operators.graph import connected_components
from shelfline.session import job_dir

SHARED = 2
CELL_BITS = 22
MOST_FREQUENT = 15  # the highest rank of a shingle
PASSING_BITS = 24  # of the bitmap that tells which texts are needed
CELLS = 256  # in which a set's shingles are counted


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles, text by text, and where each text's begin.

    A text with fewer words than ``size`` has one shingle of all its words; without words it has none.
    """
    starts, ends, text = words(data, offsets)
    word = range_hashes(data, starts, ends, FOLDED_CODE)
    first = np.searchsorted(text, np.arange(len(offsets)))
    count = np.diff(first)
    padded = np.concatenate([word, np.zeros(size, np.uint64)])
    joined = np.zeros(len(word), np.uint64)
    for i in range(size):  # words beyond a short text's end count as none
        within = np.arange(len(word)) + i < first[1:][text]
        joined = mix(joined + np.where(within, padded[i : i + len(word)], 0) + np.uint64(i + 1))
    kept = np.arange(len(word)) - first[:-1][text] <= np.maximum(count - size, 0)[text]
    return joined[kept], np.concatenate([[0], np.cumsum(np.minimum(count, np.maximum(count - size + 1, 1)))])


def ordered(shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Shingles as numbers whose order puts rare ones first."""
    rank = frequency[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64)
    return rank << np.uint64(59) | shingles >> np.uint64(5)


def first_shingles(n: int, percent: int) -> int:
    """How many first shingles two sets must share ``SHARED`` of to be similar."""
    return min(n, n - -(-percent * n // 100) + SHARED)


def shingle_frequency(documents: DataFrame, size: int) -> np.ndarray:
    """Per hash cell, a rank from 1 to ``MOST_FREQUENT`` that grows with how often its shingles occur in all documents.

    What is as frequent as most cells, or less, has rank 1. The ranks only set the order of shingles;
    what is found does not depend on them.
    """
    levels = cell_levels(documents, lambda data, offsets: shingle_hashes(data, offsets, size)[0], CELL_BITS)
    usual = max(1, int(np.median(levels)))
    return (levels.astype(np.int64) - usual + 1).clip(1, MOST_FREQUENT).astype(np.uint8)


def shingle_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, low, high, firsts, parity, cells``: size, a digest in two parts, first shingles, parity bits, cell counts."""
    frequency = shingle_frequency(documents, size)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                shingles, begins = shingle_hashes(data, offsets, size)
                places = ordered(shingles, frequency)
                sets = [np.unique(places[a:b]) for a, b in zip(begins[:-1], begins[1:])]
                low = np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)
                high = np.array([mix(s ^ np.uint64(0x5555)).sum() for s in sets], np.uint64).view(np.int64)
                firsts = [s[: first_shingles(len(s), percent)].view(np.int64) for s in sets]
                cells = [cell_counts(s) for s in sets]
                parity = np.packbits([c.reshape(-1, 64).sum(0) & 1 for c in cells], 1).view(np.int64).ravel() if cells else np.zeros(0, np.int64)
                yield pa.record_batch(
                    [
                        part.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(low), pa.array(high),
                        pa.array(firsts, pa.list_(pa.int64())), pa.array(parity),
                        pa.array([c.clip(max=255).astype(np.uint8).tobytes() for c in cells], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "low", "high", "firsts", "parity", "cells"],
                )

    return documents.mapInArrow(
        described, "doc_id long, n_shingles long, low long, high long, firsts array<long>, parity long, cells binary"
    )


def cell_counts(shingles: np.ndarray) -> np.ndarray:
    """How many of a set's shingles fall in each hash cell.

    Two sets differ in at least as many shingles as their counts do, summed over the cells, and so in at
    least as many as there are cells where only one count is odd. 64 parity bits, each for four
    cells, go with each shingle; the counts only with pairs.
    """
    return np.bincount((mix(shingles) & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)


def rows_of(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``doc_id`` is among ``ids`` (one column).

    A bitmap of fixed size, with one bit per hashed id, first lets nearly only those pass, so that
    other rows are not shuffled.
    """
    ids = ids.toDF("doc_id").distinct()
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(1 << PASSING_BITS))
    parts = ids.groupBy(F.bitmap_bucket_number(cell + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell + 1)).alias("bits"))
    bits = np.zeros((1 << PASSING_BITS) // 8 + 4096, np.uint8)
    for row in parts.toLocalIterator():
        bits[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)

    @F.pandas_udf("boolean")
    def may_pass(cells):
        places = cells.to_numpy(np.int64)
        return cells.__class__(bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0)

    return table.where(may_pass(cell)).join(ids, "doc_id", "left_semi")


def possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose cell counts are close enough for the similarity.

    An id that repeats with other texts has no counts of its own, and its pairs all stay.
    """
    one = F.when(F.min("cells") == F.max("cells"), F.min("cells"))
    counts = rows_of(sets.select("doc_id", "n_shingles", "cells"), pairs.select(F.explode(F.array("a", "b"))))
    counts = counts.groupBy("doc_id").agg(F.max("n_shingles").alias("n"), one.alias("cells"))
    both = pairs.join(counts.toDF("a", "n", "x"), "a").join(counts.toDF("b", "their_n", "y"), "b")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16) for c in ("x", "y"))
            differ = np.abs(x - y).sum(1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * differ <= (100 - percent) * batch.column("total").to_numpy()))

    none = F.lit(bytes(CELLS))
    rows = both.select("a", "b", (F.col("n") + F.col("their_n")).alias("total"), F.coalesce("x", "y", none).alias("x"), F.coalesce("y", "x", none).alias("y"))
    return rows.mapInArrow(close, "a long, b long")


def similar_pairs(pairs: DataFrame, documents: DataFrame, sets: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingle sets reach the similarity, by their whole texts."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    possible_pairs(spark.read.parquet(f"{folder}/pairs"), sets, percent).write.parquet(f"{folder}/possible")
    pairs = spark.read.parquet(f"{folder}/possible")
    texts = rows_of(documents, pairs.select(F.explode(F.array("a", "b")))).groupBy("doc_id").agg(F.min("text").alias("text"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    both = pairs.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "other"), "b")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                left = split_sets(data, offsets, size)
                right = [s for _, d, o in text_slices(part, "other") for s in split_sets(d, o, size)]
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
                union = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - shared
                yield part.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    both.select("a", "b", "text", "other").mapInArrow(compared, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def split_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    shingles, begins = shingle_hashes(data, offsets, size)
    return [np.unique(shingles[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def join_similar(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link where ``100 * shared shingles >= percent * all shingles`` of both;
    ``component_id`` is the smallest id that a document reaches by links. Words are what stands
    between ASCII white space, without regard to the case of A-Z. Null texts and texts without words
    have no shingles and link with nothing. Rows that repeat an id link by it; rows without an id are
    returned with themselves only. ``percent`` must be over 50.
    """
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "similar-documents")
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shingle_sets(documents, size, percent).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    equal = ["low", "high", "n_shingles"]
    known = sets.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one class from here on, named by their smallest document.
    classes = known.groupBy(*equal).agg(F.min(F.struct("doc_id", "firsts")).alias("c"))
    marks = classes.select(F.col("c.doc_id").alias("doc"), F.col("n_shingles").alias("n"), F.posexplode("c.firsts").alias("place", "shingle"))
    heads = marks.groupBy("shingle").agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("times")).where("times > 1")
    marks.join(heads, "shingle").select("shingle", "doc", "n", "place", "head").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")  # only shingles of two classes or more are left

    enough = lambda rows, *key: rows.groupBy(*key).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= SHARED).drop("held")
    # What stands before a set's first shared shingle is in no other set: at most the rest can be shared.
    most = marks.groupBy("doc").agg(F.first("n").alias("n"), (F.first("n") - F.min("place")).alias("most"))
    # An id that repeats with other texts has no parities, and its pairs are all compared.
    parity = known.groupBy(F.col("doc_id").alias("doc")).agg(F.when(F.min("parity") == F.max("parity"), F.min("parity")).alias("parity"))
    most.join(parity, "doc").write.parquet(f"{folder}/most")
    most = spark.read.parquet(f"{folder}/most")
    reach = F.least("most", "their_most")
    possible = 100 * reach >= percent * F.greatest("n", F.col("n") + F.col("their_n") - reach)
    differ = F.bit_count(F.col("parity").bitwiseXOR(F.col("their_parity")))
    possible_pair = possible & F.coalesce((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("their_n")), F.lit(True))

    near = enough(marks.where("doc != head"), "doc", "head").toDF("a", "b")
    near = near.join(most.toDF("a", "n", "most", "parity"), "a").join(most.toDF("b", "their_n", "their_most", "their_parity"), "b").where(possible_pair).select("a", "b")
    links = similar_pairs(near, documents, known, size, percent, f"{folder}/within")
    groups = connected_components(links, "a", "b")

    grouped = marks.drop("head", "n", "place").join(most, "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    matrix = grouped.withColumn("group", F.coalesce("component", "doc")).drop("component")
    several = matrix.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    matrix.join(several.select("shingle"), "shingle").write.parquet(f"{folder}/matrix")
    matrix = spark.read.parquet(f"{folder}/matrix")
    # Similar sets are also similar in size: they lie in one band of sizes, or in two side by side.
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) if percent < 100 else F.col("n")).cast("long")
    cells = matrix.groupBy("shingle", F.col("group").alias("opened"), band.alias("band")).agg(F.min("n").alias("their_n"), F.max("most").alias("their_most"))
    beside = matrix.withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    opened = enough(beside.join(cells, ["shingle", "band"]).where(F.col("group") > F.col("opened")).where(possible), "doc", "opened")
    other = matrix.toDF(*["b" if c == "doc" else "opened" if c == "group" else c if c == "shingle" else f"their_{c}" for c in matrix.columns])
    members = matrix.join(opened, "doc").join(other, ["shingle", "opened"]).where(possible_pair)
    across = enough(members, "doc", "b").toDF("a", "b").join(near, ["a", "b"], "left_anti")
    links = links.unionByName(similar_pairs(across, documents, known, size, percent, f"{folder}/across"))

    # A document reaches its class, the class its group.
    members = known.join(classes.select(*equal, F.col("c.doc_id").alias("class")), equal).select("doc_id", "class").distinct()
    found = members.join(connected_components(links, "a", "b").withColumnRenamed("node", "class"), "class", "left")
    found = found.groupBy("doc_id").agg(F.min(F.coalesce("component", "class")).alias("component_id"))
    return sets.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
