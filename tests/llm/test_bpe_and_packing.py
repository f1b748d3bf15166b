"""Encoding against the tiktoken library, exact round trips, and what packed sequences must hold."""

import base64
import os

import numpy as np
import tiktoken

from shelfline.llm import bpe, packing

# Made up for the test: white space of all kinds, split characters, digits, contractions, long runs.
TEXTS = [
    None, "", " ", "   ", "a  b   c \n\n d", "tab\t\tx \t y", "it's we'll 'tis ' s", "naïve café — ½ ² 漢字 🙂🙂 é", "12 345 6,789.0\n",
    "x" * 5000, "word " * 3000, "  wide　space ", "a\x1cb \x1d c", "<|endoftext|> is text", "end\n ", "\n \n x",
]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def reference():
    with open(os.path.join(folder(), "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_ids_offsets_and_round_trip(spark, data_root):
    real = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).limit(100)
    texts = TEXTS + [r.text for r in real.collect()]
    definition = bpe.tokenizer_from_ranks(os.path.join(folder(), "byte_bpe_50k.tiktoken"))
    rows = bpe.decode_documents(bpe.encode_documents(frame(spark, texts), definition), definition).collect()
    expected = reference()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert np.frombuffer(row.char_starts, "<u4").tolist() == expected.decode_with_offsets(ids)[1]


def test_packing_loses_nothing_and_fills_sequences(spark):
    texts = TEXTS + ["lorem ipsum " * n for n in range(300)]
    definition = bpe.read_tokenizer(os.path.join(folder(), "byte_bpe_50k.json"))
    rows = packing.pack_documents(frame(spark, texts).repartition(2), definition, capacity=256).collect()
    expected, coder = reference(), {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(coder.setdefault(row.doc_id, [])) == row.start
        coder[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert coder == {i: expected.encode_ordinary(t or "") + [0] for i, t in enumerate(texts)}
    fill = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == fill.get(row.sequence_id, 0) and row.doc_tokens == len(coder[row.doc_id])
        fill[row.sequence_id] = row.offset + row.length
    assert max(fill.values()) <= 256 and sum(n < 256 for n in fill.values()) <= 2


def test_fullest_window_is_the_best_subset():
    assert packing.fullest({700: 2, 300: 5, 24: 1}, 1024) == {700: 1, 300: 1, 24: 1}
    assert packing.fullest({600: 9}, 1024) == {600: 1}
    assert packing.fullest({500: 3, 300: 3, 200: 1}, 1000) == {500: 2}


def test_no_documents(spark):
    definition = bpe.read_tokenizer(os.path.join(folder(), "byte_bpe_50k.json"))
    assert packing.pack_documents(frame(spark, []), definition).count() == 0
    assert bpe.encode_documents(frame(spark, []), definition).count() == 0
