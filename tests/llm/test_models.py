"""Language, toxicity, personal data and pseudo-likelihood: held-out accuracy and awkward rows."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import langid, pii, toxicity, window_lm
from shelfline.llm.sampling import held_out

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = [(1, None, None, "x"), (2, "", "en", "x"), (2, "", "en", "x"), (None, "42 !", None, "x"), (3, "漢", "en", "x"), (4, "a" * 200_000, None, "x")]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).cache()


def test_languages_on_held_out_documents(documents, spark):
    model = langid.learn_languages(documents.where(~held_out()))
    found = langid.predict_languages(documents.where(held_out()), model).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = langid.predict_languages(spark.createDataFrame(ODD, SCHEMA), model).collect()
    assert len(odd) == len(ODD) and sum(r.lang_pred == "und" for r in odd) == 4


def test_toxicity_on_held_out_documents(documents, spark, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    model = toxicity.learn_toxicity(documents, labels.where(~held_out()))
    found = toxicity.score_toxicity(documents, model).join(labels.where(held_out()), "doc_id")
    toxic, flagged = found.where("toxic = 1"), found.where("score >= 0.3")
    assert toxic.where("score >= 0.3").count() >= 0.85 * toxic.count()
    assert flagged.where("toxic = 1").count() >= 0.85 * flagged.count()
    assert toxicity.score_toxicity(spark.createDataFrame(ODD, SCHEMA), model).where("score between 0 and 1").count() == len(ODD)
    unlabelled = toxicity.learn_toxicity(documents, labels.limit(0))
    assert toxicity.score_toxicity(spark.createDataFrame(ODD, SCHEMA), unlabelled).where("score = 0.5").count() == len(ODD)


def test_maximal_segments():
    # Running totals around three hits: 2, then -1 between, then 3; far later 1.
    found = toxicity.maximal_segments(*map(np.array, ([0.0, 1.0, -5.0], [2.0, 4.0, -4.0])))
    assert found == [(0, 1, 4.0), (2, 2, 1.0)]


# Made-up personal data, valid and just not valid.
TEXTS = [
    "a@b.example, .x@y.z@q.example x@@y.example", "1.2.3.4.5 and 256.1.1.1 and 001.02.3.4", "4111 1111 1111 1111 or 4111111111111112",
    "+1 (555) 555-0100. +12 +49-30-1234567890123", "", "@" * 500 + "9" * 5000, "x" * 50_000 + "@",
]


def plain_rules(text):
    valid = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if len(text) < 40_000 else []
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and valid(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_strict_rules_equal_plain_patterns(documents):
    for text in TEXTS + [r.text for r in documents.select("text").limit(400).collect()]:
        assert pii.strict_spans(text) == plain_rules(text)


def test_redaction_keeps_rows_and_other_columns(documents, spark):
    model = pii.learn_personal_data(documents)
    rows = spark.createDataFrame([*ODD, (9, "mail a@b.example now", None, "x")], SCHEMA)
    redacted = pii.redact(rows, model)
    assert redacted.columns == rows.columns and redacted.drop("text").exceptAll(rows.drop("text")).count() == 0
    assert redacted.where("doc_id = 9").first().text == "mail <email> now"
    assert pii.find_personal_data(rows.limit(0), model).count() == 0


def test_shuffled_text_is_less_likely(documents, spark):
    weights = window_lm.learn_windows(documents)
    shuffled = F.array_join(F.shuffle(F.split("text", "")), "")
    score = lambda d: window_lm.score_documents(d, weights).agg(F.avg("per_symbol")).first()[0]
    assert score(documents) > score(documents.withColumn("text", shuffled)) + 0.5
    odd = window_lm.score_documents(spark.createDataFrame(ODD, SCHEMA), weights)
    assert odd.count() == len(ODD) and odd.where("per_symbol is null").count() == 3


def test_toxicity_reads_whole_words_of_every_script():
    def buckets(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return toxicity.letter_words(data, np.array([0, len(data)]))[0].tolist()

    assert len(set(buckets("приказ природа привет ПРИ"))) == 4
    assert buckets("École ABC") == buckets("école abc")
    two, four = buckets("今日"), buckets("今日はい")
    assert len(two) == 1 and len(four) == 3 and four[0] == two[0] and len(buckets("今 x日")) == 2
    assert len(buckets("ภาษาไทย")) == 6


def test_personal_data_in_layouts_that_no_strict_rule_knows(spark, sf01):
    """The added texts are made up for the test."""
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    made = [
        (10**6 + i, f"Call ({200 + i % 700}) 555-{1000 + i} or write to jane{i} (at) host{i} (dot) example today. Order {10**8 + 7 * i}, 2024-0{1 + i % 9}-15 10:30.")
        for i in range(600)
    ]
    model = pii.learn_personal_data(documents.unionByName(spark.createDataFrame(made, "doc_id long, text string")))
    for _, text in made:
        found = {(kind, text[start:end]) for kind, start, end, _ in model.spans(text)}
        assert found == {("phone", text[5:19]), ("email", text[text.index("jane") : text.index(" today")])}


def test_trees_learn_from_equal_examples_as_from_each():
    draw = np.random.default_rng(1)
    values, times = draw.integers(0, 9, 40).astype(float), draw.integers(1, 9, 40)
    shares = np.linspace(0, 1, 17)[1:-1]
    assert np.allclose(pii.quantiles(values, times, shares), np.quantile(np.repeat(values, times), shares))
    x, y = draw.integers(0, 4, (60, 3)).astype(float), draw.integers(0, 2, 60).astype(float)
    times = draw.integers(1, 9, 60)
    once = pii.BoostedTrees.fit(np.repeat(x, times, 0), np.repeat(y, times), np.ones(times.sum(), np.int64))
    assert np.allclose(pii.BoostedTrees.fit(x, y, times).probability(x), once.probability(x))


def test_every_window_is_learnt_from(monkeypatch):
    seen, forward = set(), window_lm.forward
    monkeypatch.setattr(window_lm, "forward", lambda weights, batch: seen.update(batch.tolist()) or forward(weights, batch))
    window = np.arange(20_000, dtype=np.uint32)
    window_lm.train(window_lm.start_weights(), window, np.where(window == 0, 10**7, 1), 0)
    assert len(seen) == len(window)
