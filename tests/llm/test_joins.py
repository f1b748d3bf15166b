"""Similar documents, repeated lines, search and fingerprints against brute-force versions."""

import pickle
import random
import re
import time
from collections import Counter

import numpy as np
from shelfline.llm import textscan
from shelfline.llm import fingerprints, line_dedup, search, shingle_join

random.seed(3)
WORDS = [f"w{i}" for i in range(60)]


def made_texts(n=150):
    """Made up for the test: a few texts with copies that have words changed, and odd rows."""
    base, texts = [[random.choice(WORDS) for _ in range(random.choice([4, 12, 40, 90]))] for _ in range(12)], [None, "", " \n\t ", "one", "One", "one two"]
    while len(texts) < n:
        words = list(random.choice(base))
        for _ in range(random.choice([0, 0, 1, 2, 4])):
            words[random.randrange(len(words))] = random.choice(WORDS)
        texts.append(" ".join(words))
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")


def split(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def components(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if root[i] != root[j] and linked(i, j):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_similar_documents_equal_all_pairs(spark):
    texts = made_texts()
    for size, percent in ((3, 90), (5, 80)):
        words = [split(t) for t in texts]
        sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in words]
        expected = components(len(texts), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]))
        rows = sorted(shingle_join.join_similar(frame(spark, texts), size, percent).collect())
        assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, expected))]
    assert shingle_join.join_similar(frame(spark, [])).count() == 0


def test_repeated_lines_equal_all_pairs(spark):
    base = [" ".join(random.choice(WORDS) for _ in range(14)) for _ in range(8)]
    texts = [None, "", "\n\n", "short\nshort"]
    for _ in range(60):
        lines = [list(random.choice(base)) for _ in range(3)]
        for line in lines:
            for _ in range(random.choice([0, 1, 2])):
                at = random.randrange(len(line))
                line[at : at + 1] = random.choice(["", "q", "qq"])
        texts.append("\n".join(map("".join, lines)))
    places = [(i, n, x) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if len(x) >= line_dedup.LEAST_BYTES]
    distinct = sorted({x for *_, x in places})
    root = dict(zip(distinct, components(len(distinct), lambda i, j: distance(distinct[i], distinct[j]) <= min(len(distinct[i]), len(distinct[j])) // 20)))
    seen, expected = set(), set()
    for i, n, x in places:
        expected |= {(i, n)} if root[x] in seen else set()
        seen.add(root[x])
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()} == expected
    cleaned = {r.doc_id: r for r in line_dedup.without_repeated_lines(frame(spark, texts)).collect()}
    assert len(cleaned) == len(texts) and cleaned[0].text is None and cleaned[3].text == "short\nshort"
    for i, row in cleaned.items():
        assert row.text == (None if texts[i] is None else "\n".join(x for n, x in enumerate(texts[i].split("\n")) if (i, n) not in expected))


def test_lines_repeat_with_edits_in_proportion_to_their_length(spark):
    line = " ".join(random.choice(WORDS) for _ in range(60))
    edited = lambda text, n: "".join("#" if i % (len(text) // n) == 5 and i // (len(text) // n) < n else c for i, c in enumerate(text))
    most = len(line) // 20
    texts = [line, edited(line, most), "-" * 30 + line[::-1], edited(line[:25], 1), line[:25]]
    assert [(r.doc_id, r.line) for r in sorted(line_dedup.repeated_lines(frame(spark, texts)).collect())] == [(1, 0), (4, 0)]
    assert line_dedup.repeated_lines(frame(spark, [line, edited(line, most + 1)])).count() == 0


def test_only_grams_that_may_link_lines_are_kept():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = rng.integers(1, 60)
        gram, digest = rng.integers(0, 6, n).astype(np.uint32), rng.integers(-9, 9, n)
        size = (np.abs(digest) * 13 + 30).astype(np.int32)
        marks = gram, digest, (rng.integers(0, 1000, n) % size).astype(np.int32), size

        def links(gram, digest, place, size):
            apart, edits = lambda c: np.abs(c[:, None] - c), np.minimum(size[:, None], size) // 20
            return (gram[:, None] == gram) & (digest[:, None] != digest) & (apart(size) <= edits) & (apart(place) <= edits)

        kept = [c[line_dedup.meeting(*marks)] for c in marks]
        assert set(zip(*kept)) == set(zip(*(c[links(*marks).any(1)] for c in marks)))
        order, group, head, _ = line_dedup.neighbourhoods(*kept)
        a, b = np.nonzero(links(*(c[order] for c in kept)))
        assert (group[a] == group[b]).all() and (head <= kept[1][order]).all()


def test_grams_travel_in_few_bytes():
    rng = np.random.default_rng(2)
    size = rng.integers(20, 2000, 5000)
    marks = [rng.integers(0, 2**32, 5000).astype(np.uint64), rng.integers(-(2**63), 2**63 - 1, 5000), rng.integers(0, size), size]
    packed = line_dedup.packed(marks)
    order = np.argsort(marks[0], kind="stable")
    assert len(packed) < 16 * 5000
    assert all((c[order] == u).all() for c, u in zip(marks, line_dedup.unpacked(packed, 5000)))


def test_banded_distance_equals_the_whole_table():
    random.seed(9)
    for _ in range(3000):
        a = "".join(random.choice("abc") for _ in range(random.randint(0, 14)))
        b = list(a)
        for _ in range(random.randint(0, 5)):
            at = random.randint(0, len(b))
            b[at : at + random.randint(0, 2)] = random.choice(["", "a", "bc"])
        b = "".join(b)
        for edits in (0, 1, 2, 3, 7, 20):
            assert line_dedup.within_edits(a.encode(), b.encode(), edits) == (distance(a, b) <= edits), (a, b, edits)


def test_long_lines_compare_fast():
    line = bytes(random.choices(b"abcdefgh ", k=120_000))
    other = line[5:60_000] + b"xyz" + line[60_001:]
    begin = time.perf_counter()
    assert line_dedup.within_edits(line, other, len(line) // 20)
    assert time.perf_counter() - begin < 3


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_band():
    for _ in range(3000):
        a, b = ("".join(random.choices("ab", k=random.randint(0, 8))) for _ in range(2))
        for edits in (1, 2, 3):
            assert line_dedup.within_edits(a.encode(), b.encode(), edits) == (distance(a, b) <= edits)


def test_search_equals_scoring_everything(spark):
    texts = made_texts(120)
    bags = [Counter(split(t)) for t in texts]
    present = [i for i, t in enumerate(texts) if t is not None]
    docs, n = Counter(w for b in bags for w in b), len(present)
    mean = sum(sum(b.values()) for b in bags) / n
    rows = search.search_similar(frame(spark, texts), frame(spark, texts).where("doc_id % 10 = 0"), k=5).collect()
    for q in range(0, len(texts), 10):
        weigh = lambda b, w: np.log(1 + (n - docs[w] + 0.5) / (docs[w] + 0.5)) * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * sum(b.values()) / mean))
        scores = [sum(k * weigh(b, w) for w, k in bags[q].items() if w in b) for i, b in enumerate(bags) if i != q]
        expected = [s for s in sorted(scores, reverse=True)[:5] if s > 0]
        assert np.allclose([r.score for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q], expected)


def test_a_shard_scores_frequent_words_without_postings():
    texts = [f"and the word{i % 40} tail{i // 2}" for i in range(300)] * 2  # every text twice, for ties
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    doc, word, count, _ = search.word_counts(data, offsets)
    vocabulary = np.unique(word)
    shard = search.Shard(data, offsets, vocabulary, 4.0)
    assert len(shard.doc) == 2 * len(texts)  # only those of the two rare words

    order = np.lexsort((word, doc))
    terms, weights = np.searchsorted(vocabulary, word[order]), 1 + np.arange(len(order)) % 7 / 7.0
    begin = np.searchsorted(doc[order], np.arange(len(texts) + 1))
    found = {q: (docs, scores) for q, docs, scores in shard.search(terms, weights, begin, 5, np.zeros(len(texts)))}
    for q in range(len(texts)):
        asked = dict(zip(terms[begin[q] : begin[q + 1]], weights[begin[q] : begin[q + 1]]))
        exact = np.array([sum(asked.get(t, 0.0) for t in terms[a:b]) for a, b in zip(begin[:-1], begin[1:])])  # equal lengths, so each word weighs 1
        docs, scores = found[q]
        assert np.allclose(scores, exact[docs]) and set(np.flatnonzero(exact >= np.sort(exact)[-5] - 1e-9)) <= set(docs)


def test_fingerprints_find_the_differing_paragraphs(spark):
    parts = [f"paragraph {i} {random.random()}" for i in range(400)]
    rows = [(1, "\n".join(parts), "\n".join(parts)), (2, "\n".join(parts), "\n".join(parts[:300])), (3, None, ""), (4, "a\na\na", "a\na\nb"), (5, "x", "\n".join(parts))]
    got = {r.doc_id: r for r in fingerprints.compare_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string"), "text", ["other"]).collect()}
    assert got[1].other_near == got[3].other_near == 1 and got[1].text_fingerprint == got[1].other_fingerprint == got[2].text_fingerprint
    assert got[2].other_near > 0.74 and got[5].other_near == 0 and 0 < got[4].other_near < 1


def test_fingerprints_share_what_texts_without_sentences_share(spark):
    spaced, joined = (sign.join(random.choice(WORDS) for _ in range(600)) for sign in (" ", ""))
    repetitive = "again and " * 90
    rows = [(i, t, t[: len(t) // 2] + t[: len(t) // 2][::-1]) for i, t in enumerate([spaced, joined])]
    rows += [(i + 2, t, "q" + t) for i, t in enumerate([spaced, joined])] + [(4, repetitive, repetitive[:450] + spaced[:450])]
    compared = fingerprints.compare_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string").coalesce(1), "text", ["other"])
    near = {r.doc_id: r.other_near for r in compared.collect()}
    assert all(0.2 < near[i] < 0.5 for i in (0, 1)) and all(0.8 < near[i] < 1 for i in (2, 3)) and near[4] > 0.2


def test_each_document_meets_the_next_one(spark):
    texts = made_texts(90)
    rows = {r.doc_id: r.next_text for r in fingerprints.with_next_text(frame(spark, texts).repartition(5)).collect()}
    assert rows == {i: texts[(i + 1) % len(texts)] or "" for i in range(len(texts))}


def test_code_sent_to_tasks_leaves_kept_hash_powers_behind():
    textscan.powers(10)
    assert len(pickle.dumps(textscan.powers)) < 1000
    up, down = textscan.powers(5)
    assert (up * down == 1).all() and up[2] == textscan.BASE * textscan.BASE


def test_fingerprints_use_all_cells_of_large_tables():
    digests = textscan.mix(np.arange(3_000_000, dtype=np.uint64))
    for i, cells in enumerate(fingerprints.cells_of(digests, 1 << 22)):
        cells = cells - (i << 22)
        assert 0 <= cells.min() and cells.max() < 1 << 22 and len(np.unique(cells)) > 2_000_000


def test_shingle_ranks_count_every_document(spark):
    texts = [f"only here {i}" for i in range(6000)] + ["seen again and again"] * 256
    ranks = shingle_join.shingle_frequency(frame(spark, texts).repartition(5), 3)
    shingle = lambda text: shingle_join.shingle_hashes(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), 3)[0]
    rank = lambda text: ranks[shingle(text) >> np.uint64(64 - shingle_join.CELL_BITS)][0]
    assert rank("seen again and") == 15 and rank("nowhere at all") == 1


def test_gram_levels_count_every_document(spark):
    texts = [f"only here {i}" for i in range(6000)] + ["seen again and again"] * 256
    levels = line_dedup.gram_frequency(frame(spark, texts).repartition(5))
    level = lambda text: levels[line_dedup.gram_hashes(np.frombuffer(text.encode(), np.uint8)) >> np.uint64(64 - line_dedup.CELL_BITS)]
    assert level("seen again").min() >= 17 and all(level(t).min() >= 1 for t in texts[:6000])
