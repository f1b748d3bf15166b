"""The operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    bpe,
    collocations,
    fingerprints,
    langid,
    line_dedup,
    packing,
    pii,
    search,
    shingle_join,
    toxicity,
    url_rules,
    window_lm,
)
from shelfline.llm.sampling import held_out
from shelfline.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece, with a checksum of its ids."""
    definition = bpe.read_tokenizer(os.path.join(bpe.tokenizer_folder(), "byte_bpe_50k.json"))
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), definition, capacity=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by the rank file and decoded again: token count and digests of both."""
    definition = bpe.tokenizer_from_ranks(os.path.join(bpe.tokenizer_folder(), "byte_bpe_50k.tiktoken"))
    return bpe.encode_documents(read_table(spark, tables_dir, "documents"), definition, decoded=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.crc32("char_starts").alias("char_starts_crc32"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those that name theirs."""
    documents = read_table(spark, tables_dir, "documents")
    model = langid.learn_languages(documents.where(~held_out()))
    return langid.predict_languages(documents, model).withColumn("held_out", held_out())


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is toxic, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages"
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict finds, and all spans."""
    documents = read_table(spark, tables_dir, "documents")
    found = pii.find_personal_data(documents, pii.learn_personal_data(documents))
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        F.sha2(pii.joined_spans(strict), 256).alias("base_sha256"),
        pii.joined_spans(F.col("spans")).alias("spans"),
    )


def fingerprinted_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of an edited version and of the next document are.

    The edited version has the second half replaced by the start of the next document.
    """
    documents = fingerprints.with_next_text(read_table(spark, tables_dir, "documents"))
    versions = documents.withColumn("edited", fingerprints.second_half_from("text", "next_text"))
    digests = versions.select(
        F.struct("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("sha")).alias("doc_id"),
        "text", "edited", "next_text",
    )
    return fingerprints.compare_fingerprints(digests, "text", ["edited", "next_text"]).select(
        "doc_id.doc_id",
        "doc_id.n_chars",
        F.col("doc_id.sha").alias("edited_sha256"),
        F.col("text_fingerprint").alias("fingerprint"),
        "edited_fingerprint",
        F.col("edited_near").alias("near_edited"),
        F.col("next_text_near").alias("near_next"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id it reaches by links of 90 % shared three-word shingles."""
    return shingle_join.join_similar(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, exactly or with a few edits."""
    cleaned = line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "removed_lines", "text")


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a network that learnt from all documents predicts each one from both sides."""
    documents = read_table(spark, tables_dir, "documents")
    return window_lm.score_documents(documents, window_lm.learn_windows(documents))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth document, the ten others that match its whole text best."""
    documents = read_table(spark, tables_dir, "documents")
    return search.search_similar(documents, documents.where("doc_id % 100 = 0"), k=10)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))


# Which parts of the web the corpus takes.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), url_rules.rule_table(spark, URL_RULES))
