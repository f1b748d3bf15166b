"""Hard negatives for training embeddings: rows of other labels that score close to an anchor's positives.

All anchors are scored against all rows, in blocks. Vectors become whole numbers, and their inner products
are exact: the components are reduced modulo several small primes, each product of the reduced matrices is
small enough for float32 to hold exactly, and the signed score is put together again from its remainders.
As many primes are used as the largest possible score needs.

Blocks of anchors meet shares of the rows in one task each. Both have a bounded size whatever the
table's, and every task returns only its best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHORS_AT_ONCE = 8192  # in a task
ROWS_AT_ONCE = 20_000
_ANCHORS_PER_PRODUCT = 128  # keeps the scores of a product within tens of megabytes


def _quantized(vectors: pa.Array, scale: float, width: int) -> np.ndarray:
    """The vectors as whole numbers, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def primes_for(largest: int, width: int) -> list[int]:
    """Primes whose product exceeds all scores up to ``largest`` in size, each exact for ``width`` components."""
    prime, chosen, product = 2 * int((2**24 / max(width, 1)) ** 0.5) + 1, [], 1
    while product <= 2 * largest:
        prime -= 2
        if prime < 3:
            raise ValueError(f"vectors of {width} components are too long for scores up to {largest}")
        if all(prime % d for d in range(3, int(prime**0.5) + 1, 2)):
            chosen.append(prime)
            product *= prime
    return chosen


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainder nearest to 0."""
    x = x % prime
    return x - prime * (x > prime // 2)


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """``a @ b.T`` of whole numbers, exact within half the product of the primes."""
    score, digits = np.zeros((len(a), len(b)), np.int64), []
    weight = 1
    for prime in primes:
        rest = (_centred(a, prime).astype(np.float32) @ _centred(b, prime).astype(np.float32).T).astype(np.int64)
        place = 1
        for digit, p in zip(digits, primes):  # what the digits so far leave of this remainder
            rest -= digit * (place % prime)
            place *= p
        digit = _centred(_centred(rest, prime) * pow(weight, -1, prime), prime)
        score += digit * np.int64(_wrapped(weight))
        digits.append(digit)
        weight *= prime
    return score


def _wrapped(x: int) -> int:
    """A weight as 64 bits: sums may pass them on the way, but end within."""
    return (x + 2**63) % 2**64 - 2**63


def _first(score: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest allowed places, earlier ones first among equals."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        least = np.partition(score[at], len(at) - count)[len(at) - count]
        at = at[score[at] >= least]
    return at[np.argsort(-score[at], kind="stable")][:count]


def _one_per_id(table: pa.Table) -> pa.Table:
    """Rows in order of id; of several with one id, that with the smallest label and vector."""
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        label, vector = table.column("label").to_pylist(), table.column("embedding").to_pylist()
        order = sorted(order, key=lambda i: (ids[i], label[i], vector[i]))
    order = np.array(order, np.int64)
    return table.take(pa.array(order[np.concatenate([[True], np.diff(ids[order]) != 0])] if len(order) else order))


def _against_all(anchors: DataFrame, rows: DataFrame, sizes, scale: float, pick: Callable, schema: str) -> DataFrame:
    """``pick(anchor row, scores, rows)`` of every anchor and share of the rows, in parallel."""
    blocks = -(-sizes.anchors // ANCHORS_AT_ONCE)
    shares = max(-(-sizes.rows // ROWS_AT_ONCE), 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    primes, width, names = primes_for(int(sizes.norm * (1 + 1e-9)) + 1, sizes.width), sizes.width, [f.split()[0] for f in schema.split(", ")]

    def matched(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right, found = _one_per_id(left), _one_per_id(right), []
        ids, labels = right.column("vec_id").to_numpy(), right.column("label").to_numpy()
        a, b = (_quantized(t.column("embedding"), scale, width) for t in (left, right))
        for first in range(0, len(left) if len(right) else 0, _ANCHORS_PER_PRODUCT):
            scores = exact_products(a[first : first + _ANCHORS_PER_PRODUCT], b, primes)
            block = left.drop_columns(["embedding"]).slice(first, len(scores)).to_pylist()
            for anchor, score in zip(block, scores):
                found += pick(anchor, score, ids, labels)
        columns = [np.array(c, np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
        return pa.table(columns, names=names)

    keyed = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", keyed(blocks)).withColumn("share", every(shares))
    right = rows.toDF(*rows.columns).withColumn("share", keyed(shares)).withColumn("block", every(blocks))
    return left.groupBy("block", "share").cogroup(right.groupBy("block", "share")).applyInArrow(
        lambda a, b: matched(a.drop_columns(["block", "share"]), b.drop_columns(["block", "share"])), schema
    )


def mine_hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, label, embedding``, and ``anchors`` is a condition on them. Scores are inner
    products of the components times ``scale``, rounded down. An anchor's positives are the best
    ``positives`` other rows of its label. A positive's negatives are the best ``negatives`` rows of other
    labels that score from ``window[0]`` to ``window[1]`` percent of what it scores. Ties go to the smaller
    id. Rows with a null label or vector, or a component that is null or no finite number, take no part;
    neither does a null id. Of several rows with one id one counts, that with the smallest label and vector.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", F.col("label").cast("long"), "embedding").where("vec_id is not null and label is not null").where(usable)
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    sizes = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.expr(anchors)).alias("anchors"),
        F.coalesce(F.max(norm), F.lit(0.0)).alias("norm"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width"),
    ).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sizes.anchors:
        return vectors.sparkSession.createDataFrame([], schema)
    if sizes.norm >= 2**62:
        raise ValueError("vectors are too long: scores would pass 64 bits")

    def pick_positives(anchor, score, ids, labels):
        best = _first(score, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)
        return [(anchor["vec_id"], ids[i], score[i]) for i in best]

    def pick_negatives(anchor, score, ids, labels):
        found, other = [], labels != anchor["label"]
        for p in anchor["positives"]:
            low, high = -(-window[0] * p["positive_score"] // 100), window[1] * p["positive_score"] // 100
            best = _first(score, other & (score >= low) & (score <= high), negatives)
            found += [(anchor["vec_id"], p["positive_id"], ids[i], p["positive_score"], score[i]) for i in best]
        return found

    chosen = rows.where(anchors)
    near = _against_all(chosen, rows, sizes, scale, pick_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = _against_all(
        chosen.join(near, "vec_id"), rows, sizes, scale, pick_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select(*[f.split()[0] for f in schema.split(", ")])
