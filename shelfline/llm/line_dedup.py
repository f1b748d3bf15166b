"""Lines that repeat across documents, also with edits in proportion to their length.

Two lines link when at most one edit for every ``BYTES_PER_EDIT`` bytes of the shorter one turns one
into the other. An edit changes only the grams (runs of ``GRAM`` bytes) that cover its place, so of
more grams side by side than there are edits, one stays. Every line is looked up by its rarest
grams, just so many that this holds; lines within the edits then share one of them, near the same
place. Grams travel packed, and only those that stand near the same place in lines of like size become
rows. Pairs that meet are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shelfline.llm.frequency import cell_levels
from shelfline.llm.textscan import IS_SPACE, range_hashes, text_slices
from shelfline.operators.graph import connected_components
from shelfline.session import job_dir

LEAST_BYTES = 20  # unless told otherwise; shorter lines repeat by coincidence and only go along with a longer one
BYTES_PER_EDIT = 20
GRAM = 10  # at most half of BYTES_PER_EDIT, or a line could have too few grams side by side
PIECE = 1000  # bytes of a line in which grams side by side are counted at once
CELL_BITS = 20
STEPS = 4096  # parts of the grams of one frequency
USUAL = 4  # levels above the median up to which grams count as equally rare, as rare ones stand in clusters
FIRST_STEPS = STEPS // 5  # enough for most lines
PART_BYTES = 1 << 25  # of text whose grams are compared by one task at once
NEIGHBOURS = 64  # that a gram is compared with before it is kept unseen
COUNTS = 32  # cells in which a line's bytes are counted
WANTED_BITS = 24  # of the bitmap that tells which lines are compared
BLANK, SHORT, LONG = range(3)  # kinds of lines


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and number within the text of every line."""
    cut = data == 10
    after = np.flatnonzero(cut) + 1  # a line starts after each line feed, and with each text
    starts = np.sort(np.concatenate([offsets[:-1], after]), kind="stable")
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets[1:], after - 1, "right")])
    order = np.lexsort((np.concatenate([np.zeros(len(offsets) - 1), np.ones(len(after))]), np.concatenate([offsets[:-1], after]), text))
    starts, text = np.concatenate([offsets[:-1], after])[order], text[order]
    ends = np.concatenate([starts[1:] - 1, [0]])
    last = np.concatenate([text[1:] != text[:-1], [True]])[: len(text)]
    ends = np.where(last, offsets[1:][text], ends[: len(text)])
    return starts, ends, text, np.arange(len(text)) - np.searchsorted(text, text)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the gram that starts at each byte; the last few bytes start none."""
    starts = np.arange(max(0, len(data) - GRAM + 1))
    return range_hashes(data, starts, starts + GRAM)


def gram_frequency(documents: DataFrame) -> np.ndarray:
    """Per hash cell, a level that grows with how often its grams occur in all documents.

    It only sets the order of grams; what is found does not depend on it.
    """
    return cell_levels(documents, lambda data, _: gram_hashes(data), CELL_BITS)


def rare_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line number, place in the data and hash of the grams that lines are looked up by.

    The lines must be in order. Of each line these are all grams up to some rarity, which is chosen
    so that more of them stand side by side than the line may have edits.
    """
    gram = gram_hashes(data)
    above = np.maximum(frequency.astype(np.int32) - int(np.median(frequency)) - USUAL, 0) * STEPS
    level = above[(gram >> np.uint64(64 - CELL_BITS)).astype(np.int64)] + (gram >> np.uint64(32)).astype(np.int32) % STEPS
    found, rest = [], np.arange(len(starts))
    for most in (FIRST_STEPS, int(level.max(initial=0))):  # few lines need more than the first steps
        place = np.flatnonzero(level <= most)
        line = np.searchsorted(starts[rest], place, "right") - 1
        inside = (line >= 0) & (place + GRAM <= np.append(ends[rest], 0)[line])
        line, place = line[inside], place[inside]
        highest, enough = rarity(level[place], line, place, starts[rest], ends[rest], most)
        chosen = (level[place] <= highest[line]) & (enough[line] | (most > FIRST_STEPS))
        found.append((rest[line[chosen]], place[chosen]))
        rest = rest[~enough]
    line, place = map(np.concatenate, zip(*found))
    return line, place, gram[place]


def rarity(level: np.ndarray, line: np.ndarray, place: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line, the lowest level up to which enough of its grams stand side by side, and whether ``most`` is enough."""
    pieces = -(-(ends - starts) // PIECE)
    owner = np.repeat(np.arange(len(starts)), pieces)
    begin = starts[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.minimum(begin + PIECE, ends[owner])
    wanted = (ends - starts) // BYTES_PER_EDIT + 1

    def enough(highest: np.ndarray) -> np.ndarray:
        chosen = np.append(place[level <= highest[line]], np.iinfo(np.int64).max - GRAM)
        following = np.searchsorted(chosen, chosen + GRAM)
        beside, piece, at = np.zeros(len(starts), np.int64), np.arange(len(owner)), np.searchsorted(chosen, begin)
        while len(piece):
            inside = chosen[at] + GRAM <= end[piece]
            piece, at = piece[inside], at[inside]
            beside += np.bincount(owner[piece], minlength=len(starts))
            at = following[at]
        return beside >= wanted

    low, high = np.zeros(len(starts), np.int32), np.full(len(starts), most, np.int32)
    reached = enough(high)
    while (low < high).any():
        middle = (low + high) // 2
        fits = enough(middle)
        low, high = np.where(fits, low, np.minimum(middle + 1, high)), np.where(fits, middle, high)
    return high, reached


MARK = [("gram", np.uint32), ("digest", np.int64), ("place", np.int32), ("size", np.int32)]


def packed(columns: list[np.ndarray]) -> bytes:
    """Numbers of equal count, ordered by the first, as bytes: all first bytes, all second ones and so on."""
    order = np.argsort(columns[0], kind="stable")
    columns = [c[order].astype(kind) for c, (_, kind) in zip(columns, MARK)]
    columns[0] = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
    return pa.compress(planes, "zstd", asbytes=True)


def unpacked(marks: bytes, n: int) -> list[np.ndarray]:
    """What ``packed`` was given, in its order."""
    widths = [np.dtype(kind).itemsize for _, kind in MARK]
    planes = np.frombuffer(pa.decompress(marks, n * sum(widths), "zstd", asbytes=True), np.uint8).reshape(-1, n)
    parts = np.split(planes, np.cumsum(widths)[:-1])
    columns = [np.ascontiguousarray(p.T).view(kind).ravel() for p, (_, kind) in zip(parts, MARK)]
    return [np.cumsum(columns[0], dtype=np.uint32), *columns[1:]]


def meeting(gram: np.ndarray, digest: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which marks to keep: all that share their gram with another line that may be within the edits.

    Of equal marks one is kept. Where very many lines of like size share a gram, some without such a line stay too.
    """
    key = gram.astype(np.uint64) << np.uint64(32) | size.astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    twin = np.append(key[1:] == key[:-1], False)
    twin[1:] |= twin[:-1].copy()
    rows = order[twin]
    order[twin] = rows[np.lexsort((place[rows], digest[rows], key[twin]))]
    digest, place = digest[order], place[order]
    again = np.append(False, (key[1:] == key[:-1]) & (digest[1:] == digest[:-1]) & (place[1:] == place[:-1]))
    order, digest, place = order[~again], digest[~again], place[~again]
    gram, size = gram[order], size[order]
    kept = np.zeros(len(order), bool)
    for side in (1, -1):
        left = np.flatnonzero(~kept)
        for step in range(side, side * (NEIGHBOURS + 1), side):
            left = left[(left + step >= 0) & (left + step < len(order))]
            left = left[gram[left] == gram[left + step]]
            edits = np.minimum(size[left], size[left + step]) // BYTES_PER_EDIT
            like = np.abs(size[left] - size[left + step]) <= edits
            left, edits = left[like], edits[like]
            near = (digest[left] != digest[left + step]) & (np.abs(place[left] - place[left + step]) <= edits)
            kept[left[near]] = True
            left = left[~near]
        kept[left] = True
    return order[kept]


def neighbourhoods(gram: np.ndarray, digest: np.ndarray, place: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order of the marks, and in it each one's neighbourhood, the neighbourhood's smallest digest and whether that may be within the edits.

    Marks of one gram that may be within the edits are in one neighbourhood.
    """
    order = np.lexsort((size, gram))
    apart = np.diff(size[order], prepend=0) > np.append(0, size[order][:-1]) // BYTES_PER_EDIT
    alike = np.cumsum(apart | (np.diff(gram[order].astype(np.int64), prepend=-1) != 0))
    most = np.zeros(len(order) + 1, np.int64)
    np.maximum.at(most, alike, size[order] // BYTES_PER_EDIT)
    within = np.lexsort((place[order], alike))
    order, alike = order[within], alike[within]
    begins = (np.diff(alike, prepend=-1) != 0) | (np.diff(place[order], prepend=0) > most[alike])
    group = np.cumsum(begins) - 1
    first = np.lexsort((digest[order], group))[np.flatnonzero(begins)][group]
    edits = np.minimum(size[order], size[order][first]) // BYTES_PER_EDIT
    close = (np.abs(size[order] - size[order][first]) <= edits) & (np.abs(place[order] - place[order][first]) <= edits)
    return order, group, digest[order][first], close


def byte_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """How often the bytes of each line fall in each of ``COUNTS`` cells, one byte a cell.

    An edit changes two counts by one at most, so lines within the edits have like counts.
    """
    line = np.repeat(np.arange(len(starts)), ends - starts)
    place = np.arange(len(line)) + np.repeat(starts - np.cumsum(ends - starts) + ends - starts, ends - starts)
    counts = np.bincount(line * COUNTS + data[place] % COUNTS, minlength=len(starts) * COUNTS).clip(max=255).astype(np.uint8)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(COUNTS), len(starts), [None, pa.py_buffer(counts.tobytes())]).cast(pa.binary())


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether the edit distance of two strings is at most ``edits``.

    Only a band of ``edits`` rows to both sides of the diagonal can matter. It moves down one row with
    each column and is kept as two numbers, whose bits tell where the distance grows and where it falls
    from one row to the next. ``distance`` follows the band's lowest row, then the last row of the table.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    first = int(differ[0]) if len(differ) else n
    a, b = a[first:], b[first:]
    if not a or not b:
        return True
    codes = np.frombuffer(a, np.uint8)
    places = {c: int.from_bytes(np.packbits(codes == c, bitorder="little").tobytes(), "little") for c in set(a)}
    band, lowest = (1 << 2 * edits + 1) - 1, 1 << 2 * edits
    grows, falls, row = band & ~((1 << edits) - 1), 0, min(edits, len(a))
    distance = row
    for column, char in enumerate(b, 1):
        above = column - edits - 1  # rows that the band has left behind
        equal = places.get(char, 0)
        equal = (equal >> above if above > 0 else equal << -above) & band
        same = ((equal & grows) + grows ^ grows | equal | falls) & band  # as the cell before on the diagonal
        right, left = falls | band & ~(same | grows), grows & same  # where the distance grows and falls along a row
        if row < min(column + edits, len(a)):
            row += 1
            distance += not same & lowest
        else:
            at = row - column + edits
            distance += (right >> at & 1) - (left >> at & 1)
        if distance - (len(b) - column) > edits:
            return False
        same >>= 1
        grows, falls = left | band & ~(same | right), same & right
    return distance <= edits


def repeated_lines(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``doc_id, line``: every line (from 0) that repeats one of an earlier document or place.

    The first of all lines that link, by ``doc_id`` and place, is not listed. Lines of fewer than
    ``least_bytes`` (at least ``BYTES_PER_EDIT``) are only listed if they repeat exactly and stand beside a line that is listed; blank
    lines between do not count, and those after a listed line are listed too. Rows without an id are
    left out; rows that share an id count as one document.
    """
    if least_bytes < BYTES_PER_EDIT:
        raise ValueError(f"lines of fewer than {BYTES_PER_EDIT} bytes have no grams to be looked up by")
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "repeated-lines")
    documents = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    frequency = gram_frequency(documents)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                starts, ends, text, number = lines(data, offsets)
                signs = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
                kind = np.where(ends - starts >= least_bytes, LONG, np.where(signs[ends] > signs[starts], SHORT, BLANK))
                digest = range_hashes(data, starts, ends).view(np.int64)
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(text)), pa.array(number), pa.array(digest), pa.array(kind.astype(np.int32)), pa.array(ends - starts), byte_counts(data, starts, ends)],
                    names=["doc_id", "line", "digest", "kind", "size", "counts"],
                )

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                starts, ends, _, _ = lines(data, offsets)
                long = ends - starts >= least_bytes
                starts, ends = starts[long], ends[long]
                digest, once = np.unique(range_hashes(data, starts, ends), return_index=True)
                once.sort()
                starts, ends = starts[once], ends[once]
                digest = range_hashes(data, starts, ends).view(np.int64)
                line, place, gram = rare_grams(data, starts, ends, frequency)
                columns = [gram & np.uint64(0xFFFFFFFF), digest[line], place - starts[line], (ends - starts)[line]]
                part = ((gram >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
                rows = np.split(order, cuts[1:]) if len(cuts) else []
                yield pa.record_batch(
                    [pa.array(part[order][cuts]), pa.array(list(map(len, rows)), pa.int64()), pa.array([packed([c[r] for c in columns]) for r in rows], pa.binary())],
                    names=["part", "n", "marks"],
                )

    def met(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        marks = [unpacked(m, n) for m, n in zip(table.column("marks").to_pylist(), table.column("n").to_pylist())]
        marks = list(map(np.concatenate, zip(*marks)))
        kept = meeting(*marks)
        gram, digest, place, size = (c[kept] for c in marks)
        order, group, head, close = neighbourhoods(gram, digest, place, size)
        times = np.bincount(group, minlength=1)[group]
        digest, place, size, apart = digest[order], place[order], size[order], ~close | (head == digest[order])
        two = times == 2  # where only two meet, the pair is all that is needed, once
        pairs = np.flatnonzero(two & ~apart)
        pairs = pairs[np.lexsort((head[pairs], digest[pairs]))]
        pairs = pairs[np.append(True, (np.diff(digest[pairs]) != 0) | (np.diff(head[pairs]) != 0))[: len(pairs)]]
        rows = np.concatenate([np.flatnonzero(times > 2), pairs])
        masks = [two, None, two, two, apart, None]
        columns = [group + (part << 32), digest, place, size, head, times]
        return pa.table([pa.array(c[rows], mask=m if m is None else m[rows]) for c, m in zip(columns, masks)], names=["gram", "digest", "place", "size", "head", "times"])

    documents.mapInArrow(listed, "doc_id long, line long, digest long, kind int, size long, counts binary").write.parquet(f"{folder}/lines")
    listed_lines = spark.read.parquet(f"{folder}/lines")
    parts = 8 + (listed_lines.agg(F.sum("size")).first()[0] or 0) // PART_BYTES
    marks = documents.select("text").mapInArrow(marked, "part long, n long, marks binary")
    marks.groupBy("part").applyInArrow(met, "gram long, digest long, place int, size int, head long, times long").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")

    def close(other: str):
        """Whether two lines may be within the edits, by size and place of the gram."""
        edits = F.floor(F.least("size", f"{other}.size") / BYTES_PER_EDIT)
        apart = lambda c: F.abs(F.col(c) - F.col(f"{other}.{c}"))
        return (apart("size") <= edits) & (apart("place") <= edits)

    # Each line first meets one line per gram; what links is one group, within which no more pairs are needed.
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    near = marks.where("head is not null").select(*ordered("digest", "head")).distinct()
    links = linked_lines(near, listed_lines, documents, f"{folder}/within", least_bytes)
    groups = connected_components(links, "a", "b").toDF("digest", "component")
    marks = marks.where("times > 2").drop("head", "times").join(groups, "digest", "left").withColumn("group", F.coalesce("component", "digest")).drop("component")
    several = marks.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("gram")
    marks.join(several, "gram").write.parquet(f"{folder}/matrix")
    marks = spark.read.parquet(f"{folder}/matrix")
    other = marks.select("gram", F.struct("digest", "group", "place", "size").alias("other"))
    across = marks.join(other, "gram").where(F.col("group") > F.col("other.group")).where(close("other"))
    across = across.select(*ordered("digest", "other.digest")).distinct()
    links = links.unionByName(linked_lines(across, listed_lines, documents, f"{folder}/across", least_bytes))
    classes = connected_components(links, "a", "b").toDF("digest", "component")

    worded = listed_lines.where(F.col("kind") != BLANK)
    firsts = worded.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    firsts = firsts.join(classes, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"))
    places = firsts.join(kept, "component").select("digest", "kept")
    repeated = worded.join(places, "digest").where(F.struct("doc_id", "line") != F.col("kept")).drop("kept")
    removable = repeated.unionByName(listed_lines.where(F.col("kind") == BLANK)).groupBy("doc_id")
    removable = removable.agg(F.sort_array(F.collect_set(F.struct("line", "kind"))).alias("found"), F.max("kind").alias("most")).where(F.col("most") == LONG)
    return removable.select("doc_id", F.explode(whole_runs("found.line", "found.kind")).alias("line"))


@F.pandas_udf(ArrayType(LongType()))
def whole_runs(line: pd.Series, kind: pd.Series) -> pd.Series:
    """Of repeated and blank lines, those in a row with a long one; blank lines before the row stay."""
    return pd.Series([lines_in_runs(np.asarray(n), np.asarray(k)) for n, k in zip(line, kind)])


def lines_in_runs(line: np.ndarray, kind: np.ndarray) -> np.ndarray:
    last = np.append(line[1:] != line[:-1], True)  # rows that share an id may repeat a number
    line, kind = line[last], kind[last]
    run = np.cumsum(np.append(0, np.diff(line) != 1))
    first = np.searchsorted(run, run)
    worded = np.append(0, np.cumsum(kind != BLANK))
    leads = (worded[1:] == worded[first]) & (line[first] > 0)
    return line[(np.bincount(run, kind == LONG)[run] > 0) & ~leads]


def linked_lines(pairs: DataFrame, lines: DataFrame, documents: DataFrame, folder: str, least_bytes: int) -> DataFrame:
    """Those of the pairs ``a, b`` of line digests whose lines are within the edits."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    counts = lines.where(F.col("kind") == LONG).groupBy("digest").agg(F.min("size").alias("size"), F.min("counts").alias("counts"))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COUNTS).astype(np.int16) for c in ("x", "y"))
            edits = np.minimum(batch.column("n").to_numpy(), batch.column("m").to_numpy()) // BYTES_PER_EDIT
            yield batch.select(["a", "b"]).filter(pa.array(np.abs(x - y).sum(1) <= 2 * edits))

    both = pairs.join(counts.toDF("a", "n", "x"), "a").join(counts.toDF("b", "m", "y"), "b").select("a", "b", "n", "m", "x", "y")
    both.mapInArrow(alike, "a long, b long").write.parquet(f"{folder}/alike")  # few of those that met by chance are left
    pairs = spark.read.parquet(f"{folder}/alike")
    line_texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), least_bytes).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                edits = min(len(x), len(y)) // BYTES_PER_EDIT
                counts = [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in (x, y)]
                kept.append(np.abs(counts[0] - counts[1]).sum() <= 2 * edits and within_edits(x, y, edits))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")
    both.mapInArrow(verified, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def line_texts(documents: DataFrame, digests: DataFrame, least_bytes: int) -> DataFrame:
    """``digest, line`` (bytes) of the lines with these digests; a bitmap of fixed size picks them."""
    cell = F.col("digest").bitwiseAND((1 << WANTED_BITS) - 1) + 1
    parts = digests.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bits = np.zeros((1 << WANTED_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                starts, ends, _, _ = lines(data, offsets)
                long = ends - starts >= least_bytes
                starts, ends = starts[long], ends[long]
                digest = range_hashes(data, starts, ends)
                place = (digest & np.uint64((1 << WANTED_BITS) - 1)).astype(np.int64)
                wanted = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                found = {int(digest[i]): i for i in wanted}
                raw, chosen = data.tobytes(), np.array(list(found.values()), np.int64)
                yield pa.record_batch(
                    [pa.array(digest[chosen].view(np.int64)), pa.array([raw[starts[i] : ends[i]] for i in chosen], pa.binary())],
                    names=["digest", "line"],
                )

    found = documents.select("text").mapInArrow(picked, "digest long, line binary").join(digests, "digest", "left_semi")
    return found.groupBy("digest").agg(F.min("line").alias("line"))


def without_repeated_lines(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The documents without their repeated lines, and in ``removed_lines`` how many those were.

    Other columns and the number of rows stay; a null text stays null.
    """
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "removed-lines")
    removed = repeated_lines(documents, least_bytes).groupBy("doc_id").agg(F.collect_list(F.col("line").cast("int")).alias("removed_lines"))
    removed.write.parquet(folder)  # its size is known then, and texts are not shuffled to meet a small table
    removed = spark.read.parquet(folder)
    text = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(text) - 1), "removed_lines")
    cleaned = F.array_join(F.transform(left, lambda i: F.get(text, i)), "\n")
    joined = documents.drop("removed_lines").join(removed, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(cleaned)).select(
        *documents.drop("removed_lines").columns, F.coalesce(F.size("removed_lines"), F.lit(0)).alias("removed_lines")
    )
