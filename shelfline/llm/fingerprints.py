"""Document fingerprints as invertible Bloom lookup sketches of a text's paragraphs.

Each paragraph's digest is added to three cells of a small table, as a count, a sum of digests and
a sum of check values. Subtracting two tables leaves the paragraphs that only one text has. Peeling
recovers them: a cell with a single digest gives it away, and taking it out of its other cells
uncovers more. Where that gets stuck, both texts are sketched again with twice the cells.

Paragraphs are also cut at places that only the bytes just before decide, so that what two versions
share gives equal digests in texts without line feeds, full stops or spaces too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.textscan import mix, range_hashes, text_slices

PER_HASH = 5  # cells for each of the three hash functions in a stored fingerprint
HASHES = 3
CELL = np.dtype([("count", "<u4"), ("digests", "<u8"), ("checks", "<u4")])
CHECK = np.uint64(0xA0761D6478BD642F)
CUT_BY = 8  # bytes that decide whether a paragraph is cut after them
CUT_AMONG = 32  # places of which the one with the least hash may be cut


def paragraph_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of every paragraph, cut after each sentence and at places chosen by hash.

    A paragraph that a text repeats gets another digest each time, so that none cancels out.
    """
    after = np.concatenate([data[1:], [10]])
    stop = (data == 10) | (((data == 46) | (data == 33) | (data == 63)) & ((after == 32) | (after == 10)))
    edge = np.zeros(len(data) + 1, bool)
    edge[1:] = stop
    edge[content_cuts(data, offsets)] = True
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    digest, text = range_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort((digest, text))
    digest, text = digest[order], text[order]
    fresh = np.ones(len(digest), bool)
    fresh[1:] = (digest[1:] != digest[:-1]) | (text[1:] != text[:-1])
    place = np.arange(len(digest))
    again = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return text, mix(digest + again.astype(np.uint64) * CHECK)


def content_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places whose hash is the least among those around, equal ones included, so that repetitive texts have some too."""
    begins = np.arange(max(0, len(data) - CUT_BY + 1))
    digest = range_hashes(data, begins, begins + CUT_BY)
    least, width = digest, 1
    while width < CUT_AMONG and len(least) > width:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < CUT_AMONG:
        return begins[:0]
    first = np.flatnonzero(digest[CUT_AMONG // 2 :][: len(least)] == least)
    text_end = offsets[np.searchsorted(offsets, first, "right")]
    return first[first + CUT_AMONG - 1 + CUT_BY <= text_end] + CUT_AMONG // 2 + CUT_BY  # other texts decide nothing


def cells_of(digest: np.ndarray, per_hash: int) -> list[np.ndarray]:
    spread = mix(digest ^ CHECK)
    if per_hash > 1 << 16:  # 20 bits a hash would leave cells unused
        return [(mix(spread + np.uint64(i + 1)) % np.uint64(per_hash)).astype(np.int64) + i * per_hash for i in range(HASHES)]
    return [(spread >> np.uint64(20 * i) & np.uint64(0xFFFFF)).astype(np.int64) % per_hash + i * per_hash for i in range(HASHES)]


class Tables:
    """The tables of ``n`` texts side by side; digests are added or, with -1, taken away."""

    def __init__(self, n: int, per_hash: int):
        self.n, self.per_hash, self.width = n, per_hash, per_hash * HASHES
        self.count = np.zeros(n * self.width, np.int64)
        self.digests = np.zeros(n * self.width, np.uint64)
        self.checks = np.zeros(n * self.width, np.uint64)

    def add(self, text: np.ndarray, digest: np.ndarray, sign: np.ndarray | int) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), digest.shape)
        signed, checks = digest * sign.astype(np.uint64), (mix(digest) & np.uint64(0xFFFFFFFF)) * sign.astype(np.uint64)
        for cell in cells_of(digest, self.per_hash):
            place = text * self.width + cell
            np.add.at(self.count, place, sign)
            np.add.at(self.digests, place, signed)
            np.add.at(self.checks, place, checks)

    def strings(self) -> list[str]:
        cells = np.zeros(len(self.count), CELL)
        cells["count"], cells["digests"], cells["checks"] = self.count, self.digests, self.checks & np.uint64(0xFFFFFFFF)
        raw, width = cells.tobytes(), self.width * CELL.itemsize
        return [raw[i : i + width].hex() for i in range(0, self.n * width, width)]

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text, how many digests were recovered, and whether nothing is left. Empties the tables."""
        found, active = np.zeros(self.n, np.int64), np.flatnonzero(self.count | self.digests.view(np.int64))
        while len(active):
            sign = self.count[active]
            single = np.abs(sign) == 1
            place, sign = active[single], sign[single]
            digest = self.digests[place] * sign.astype(np.uint64)
            true = (mix(digest) & np.uint64(0xFFFFFFFF)) * sign.astype(np.uint64) == self.checks[place]
            text, digest, sign = place[true] // self.width, digest[true], sign[true]
            if not len(text):
                break
            _, first = np.unique(mix(digest) + text.astype(np.uint64), return_index=True)  # seen in up to three cells
            text, digest, sign = text[first], digest[first], sign[first]
            found += np.bincount(text, minlength=self.n)
            self.add(text, digest, -sign)
            active = active[(self.count[active] != 0) | (self.digests[active] != 0)]
        left = ((self.count != 0) | (self.digests != 0)).reshape(self.n, self.width).any(1)
        return found, ~left


def differences(n: int, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per text number, how many paragraph digests only one of two versions has."""
    out, open_texts, per_hash = np.zeros(n, np.int64), np.arange(n), PER_HASH
    while len(open_texts):
        number = np.full(n, -1)
        number[open_texts] = np.arange(len(open_texts))
        tables = Tables(len(open_texts), per_hash)
        for (text, digest), sign in ((a, 1), (b, -1)):
            own = number[text] >= 0
            tables.add(number[text[own]], digest[own], sign)
        found, whole = tables.peel()
        out[open_texts[whole]] = found[whole]
        open_texts, per_hash = open_texts[~whole], per_hash * 2
    return out


def compare_fingerprints(versions: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``doc_id``, the fingerprint of ``text`` and of each other text, and how alike they are.

    ``doc_id`` may have any type; it is passed on.
    Columns: ``<text>_fingerprint``, and per other text ``<other>_fingerprint`` and ``<other>_near``,
    the shared part of all paragraphs of both (1 for two empty texts). Null texts count as empty.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, text):
                own = paragraph_digests(data, offsets)
                columns = {"doc_id": part.column("doc_id"), f"{text}_fingerprint": pa.array(stored(part.num_rows, own))}
                for name in others:
                    pieces = [(np.array(t), np.array(d)) for t, d in digests_in_slices(part, name)]
                    other = tuple(map(np.concatenate, zip(*pieces)))
                    apart = differences(part.num_rows, own, other)
                    total = np.bincount(own[0], minlength=part.num_rows) + np.bincount(other[0], minlength=part.num_rows)
                    columns[f"{name}_fingerprint"] = pa.array(stored(part.num_rows, other))
                    columns[f"{name}_near"] = pa.array(np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0))
                yield pa.record_batch(list(columns.values()), names=list(columns))

    kind = versions.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {text}_fingerprint string" + "".join(f", {o}_fingerprint string, {o}_near double" for o in others)
    return versions.select("doc_id", text, *others).mapInArrow(compared, schema)


def digests_in_slices(part: pa.RecordBatch, name: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The paragraph digests of a column whose texts may be much longer than the sliced one's."""
    first = 0
    for piece, data, offsets in text_slices(part, name):
        numbers, digest = paragraph_digests(data, offsets)
        yield numbers + first, digest
        first += piece.num_rows


def stored(n: int, digests: tuple[np.ndarray, np.ndarray]) -> list[str]:
    tables = Tables(n, PER_HASH)
    tables.add(*digests, 1)
    return tables.strings()


def with_next_text(documents: DataFrame, name: str = "next_text") -> DataFrame:
    """``doc_id, text`` and the text of the next document by ``doc_id``; after the last comes the first.

    Null texts count as empty, documents without id come first, and rows with one id follow each
    other by text. Ids are cut into ranges at ids that exist; the document that starts a range also
    goes to the range before it, so each range is put in order on its own and texts move once.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("key"))
    shares = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    cuts = rows.agg(F.min("key"), F.percentile_approx("key", shares, F.lit(100 * ranges))).first()
    starts = np.unique([cuts[0], *cuts[1]]) if cuts[0] is not None else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def places(key):
        """The id's own range, and the one before where it starts a range."""
        at = np.searchsorted(starts, key.to_numpy(np.int64), "right") - 1
        begins = starts[at] == key.to_numpy(np.int64)
        return key.__class__([[a, (a - 1) % len(starts)] if b else [a] for a, b in zip(at.tolist(), begins.tolist())])

    placed = rows.select("*", F.posexplode(places("key")).alias("borrowed", "range"))
    following = F.lead("text").over(Window.partitionBy("range").orderBy("borrowed", "key", "text"))
    return placed.select("doc_id", "text", following.alias(name), "borrowed").where("borrowed = 0").drop("borrowed")


def second_half_from(text: str | Column, other: str | Column) -> Column:
    """A text whose last half, rounded down, gives way to as many first characters of another."""
    text, other = (F.col(c) if isinstance(c, str) else c for c in (text, other))
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
