"""Byte-level BPE: texts to token ids with character offsets, and back, over Arrow batches.

The tokenizers library merges words. It works on characters, so each byte of a word is first mapped
to one printable character, as such vocabularies are written. A text is cut at single spaces, where
no token can span; each distinct word is merged once per worker and looked up afterwards.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfline.llm.textscan import text_slices

#: Words, numbers, punctuation and white space are merged apart from each other.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 400_000  # distinct words a worker remembers before it starts anew
LONGEST_KEPT = 64  # longer words are merged each time

_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in _printable} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_printable}))}
CHAR_BYTES = {c: b for b, c in BYTE_CHARS.items()}


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer's JSON file; it travels to the workers with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_from_ranks(path: str) -> str:
    """A tokenizer definition that merges by the ranks of a rank file (base64 token, rank per line).

    Ranks allow every pair whose joined bytes are a token, so each way to cut a token into two
    tokens becomes a merge, in rank order.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    spelled = {token: "".join(BYTE_CHARS[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:i]], spelled[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    model = {"type": "BPE", "vocab": {spelled[t]: r for t, r in ranks.items()}, "merges": merges}
    return json.dumps({"version": "1.0", "added_tokens": [], "model": model}, ensure_ascii=False)


class _Words(dict):
    """Token ids, as bytes, of text pieces that the split pattern keeps whole."""

    def __init__(self, definition: str):
        super().__init__()
        self.model = Tokenizer.from_str(definition).model

    def __missing__(self, piece: str) -> bytes:
        spelled = "".join(map(BYTE_CHARS.__getitem__, piece.encode()))
        ids = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids


class _Chunks(dict):
    """Token ids, as bytes, of what stands between two single spaces, with the space before it."""

    def __init__(self, words: _Words):
        super().__init__()
        self.words = words

    def __missing__(self, chunk: str) -> bytes:
        led = " " + chunk
        ids = self.words[led] if chunk.isalpha() else b"".join(map(self.words.__getitem__, SPLIT.findall(led)))
        if len(chunk) <= LONGEST_KEPT:
            self[chunk] = ids
        return ids


SPLIT = regex.compile(SPLIT_PATTERN)
#: A space before more white space or the end may belong to a longer white-space token.
OPEN_SPACE = regex.compile(r" (?:\s|\Z)")


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit token ids, without special tokens."""

    def __init__(self, definition: str):
        self.words = _Words(definition)
        self.chunks = _Chunks(self.words)

    def encode(self, text: str) -> bytes:
        if OPEN_SPACE.search(text):
            return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))
        head, *rest = text.split(" ")
        return b"".join(map(self.words.__getitem__, SPLIT.findall(head))) + b"".join(map(self.chunks.__getitem__, rest))

    def forget(self) -> None:
        """Start anew when too many words are remembered."""
        if len(self.chunks) + len(self.words) > KEPT_WORDS:
            self.chunks.clear()
            self.words.clear()


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder of this definition; later tasks of the worker find its words again."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token id (empty for an id without a token)."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(map(CHAR_BYTES.__getitem__, token)) if all(c in CHAR_BYTES for c in token) else token.encode()
    return table


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("char_starts", pa.binary())])


def encode_batches(batches: Iterator[pa.RecordBatch], definition: str, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Batches with ``doc_id, text`` as batches of ``ENCODED``; ``lengths`` are the tokens' bytes."""
    coder = encoder(definition)
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text"):
            ids = [coder.encode(t) if t else b"" for t in part.column("text").to_pylist()]
            coder.forget()
            flat = np.frombuffer(b"".join(ids), "<u4")
            counts = np.array(list(map(len, ids)), np.int64) // 4
            byte_starts = np.cumsum(lengths[flat]) - lengths[flat]  # ids cover all bytes in order
            char_of = np.cumsum((data & 0xC0) != 0x80) - 1
            begins = np.concatenate([char_of, [0]])[offsets[:-1].clip(max=len(data))]
            starts = (char_of[byte_starts] - np.repeat(begins, counts)).astype("<u4").tobytes()
            ends = np.cumsum(counts) * 4
            starts = pa.array([starts[e - 4 * n : e] for e, n in zip(ends, counts)], pa.binary())
            yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary()), starts], schema=ENCODED)


def decode_batches(batches: Iterator[pa.RecordBatch], table: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The batches with a last column ``decoded``; ``table`` has the tokens' bytes."""
    for batch in batches:
        ids = (x.as_py() or b"" for x in batch.column("ids"))
        texts = [b"".join(map(table.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in ids]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def encode_documents(documents: DataFrame, definition: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids, char_starts`` of every document: its token ids and where each token starts.

    Both arrays are binaries of little-endian unsigned 32-bit numbers. ``char_starts`` counts
    characters from 0; a token that starts inside a character names that character. Null and empty
    texts have no tokens. With ``decoded``, the ids are decoded again in the same pass.
    """
    table = token_bytes(definition)
    lengths = np.array(list(map(len, table)), np.int64)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = encode_batches(batches, definition, lengths)
        return decode_batches(found, table) if decoded else found

    return documents.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, ids binary, char_starts binary" + ", decoded binary" * decoded
    )


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """The given columns and ``decoded``, the UTF-8 bytes that the token ids in ``ids`` stand for.

    Bytes are joined before they are read as characters, so characters split over several tokens
    come back whole; cast ``decoded`` to string for the text. Null ids decode to nothing.
    """
    table, kept = token_bytes(definition), encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(lambda batches: decode_batches(batches, table), f"{schema}, decoded binary")


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]
