"""Collocations, hard negatives and URL rules against brute-force versions in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm import collocations, negatives, url_rules

ODD_TEXTS = [None, "", " \t ", ".,;", "One", "A a\ta. a a", "x\ny\x0bz", "ß Ünï ß Ünï", "B\u00a0b b"]


def plain_collocations(rows, longest, least, share, top):
    count, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in count.items():
        candidates, kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= share * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(25)] + ["ünï", "W1"]
    made = lambda: "".join(random.choice(words) + random.choice([" ", " ", " ", " ", "\t", ". ", "\n", ",", "  "]) for _ in range(random.randint(0, 200)))
    fixed = "new york city "
    rows = [(random.choice(["en", "de", None]), made() + fixed * random.randint(0, 3)) for _ in range(60)] + [("en", t) for t in ODD_TEXTS] * 6
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    for longest, least, share, top in ((3, 5, 50, 2000), (4, 3, 80, 7), (2, 5, 50, 50)):
        got = sorted(tuple(r) for r in collocations.mine_collocations(documents, longest, least, share, top).collect())
        assert got == plain_collocations(rows, longest, least, share, top) and got
    assert collocations.mine_collocations(documents.where("false")).count() == 0


def test_remainders_give_exact_products():
    rng = np.random.default_rng(1)
    for width, size in ((1, 2**30), (64, 300), (64, 2**26), (700, 2**20)):
        a, b = (np.floor(rng.uniform(-size, size, (9, width))) for _ in range(2))
        largest = int(max((x**2).sum(1).max() for x in (a, b))) + 1
        exact = [[sum(int(x) * int(y) for x, y in zip(i, j)) for j in b] for i in a]
        assert negatives.exact_products(a, b, negatives.primes_for(largest, width)).tolist() == exact


def plain_negatives(rows, is_anchor, positives, count, window):
    usable = {}
    for i, label, vector in sorted((r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2]))):
        usable.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [(n, i) for n, i, same in scored if not same and -window[0] * p <= -100 * n <= -window[1] * p][:count]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark):
    rng = random.Random(7)
    vector = lambda: [rng.choice([-1.0, -0.5, 0.1, 0.3, 0.8]) for _ in range(6)]  # few values, so many ties
    rows = [(i, rng.randrange(3), vector()) for i in range(120)]
    rows += [(200, None, vector()), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [float("nan")]), (204, 2, [float("-inf"), 1.0]), (205, 1, []), (206, 2, [0.9])]
    rows += [rows[10], rows[20], (30, 2, vector())]  # repeated rows, and one id with two vectors
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, share string").repartition(4)
    rows = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    for positives, count, window in ((5, 10, (30, 90)), (2, 3, (10, 100))):
        got = negatives.mine_hard_negatives(table, "vec_id % 10 = 0", positives, count, window)
        assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, lambda i: i % 10 == 0, positives, count, window)
    assert negatives.mine_hard_negatives(table.where("false"), "vec_id % 10 = 0").count() == 0


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.example.net/en/x", "block"), ("b.org", "block")]
URLS = [
    None, "", "no scheme", "://", "http://", "http:///", "HTTP://WWW.Example.NET/en/1?q=/x", "http://example.net/en", "http://example.net/En/",
    "http://badexample.net/en/", "http://a.example.net/en/xyz#", "http://net/", "http://net?x", "http://x.net:80/", "http://org/fr/", "http://org.fr/",
    "http://b.org?fr", "http://c.b.org/fr/a", "http://..net/", "http://a://b/c", "http://example.com/de/\nx", "http://ÄB.net/ä",
]


def plain_verdict(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule, verdict in rules:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fits.append((len(rule), len(rule_host), rule, verdict))
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_url_rules_equal_trying_every_rule(spark):
    random.seed(2)
    label = lambda: random.choice(["a", "b", "www", "example", "net", "org", "com"])
    urls = URLS * 2 + ["https://" + ".".join(label() for _ in range(random.randint(1, 4))) + random.choice(["", "/", "/en/x", "/fr/", "/de/1"]) for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, range string, depth int")
    many = RULES + [(f"{a}.{b}/{p}", v) for a in ("a", "www") for b in ("net", "example.com") for p, v in (("", "allow"), ("en/", "block"))]
    for rules in (RULES, many):
        judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules))
        got = {r.page_id: tuple(r)[1:] for r in judged.collect()}
        assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    none = url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES).where("false"))
    assert none.where("rule is null and verdict = 'allow'").count() == len(urls)
    assert url_rules.judge_urls(pages.where("false"), url_rules.rule_table(spark, RULES)).count() == 0
    assert "Python" not in judged._jdf.queryExecution().toString() and judged.where(F.col("rule").isNotNull()).count() > 0
