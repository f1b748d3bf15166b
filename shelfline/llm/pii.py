"""Personal data in texts: candidate spans from broad patterns, chosen by boosted trees.

Four strict rules (e-mail address, IP address, payment card, international phone number) always
hold. Broad generators propose further, overlapping spans: digit groups of any layout and names
around an at sign. Boosted trees learn from the strict finds of all documents how personal data looks and
what stands around it. Each find also teaches them the layouts that the strict rules do not know, such
as ``(555) 123-4567`` or ``jane (at) host (dot) example``: it is rewritten to them in its place. A threshold
set on held-out examples decides which candidates are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.textscan import text_slices

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98  # that added spans must reach on held-out candidates
TREES, SHRINK, BINS = 40, 0.3, 16

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, so that long runs of digits are read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"\+?\(?[0-9](?:[ ().,/-]{0,2}[0-9]){6,}+")
AROUND_AT = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}+)+")

SEEDS = np.zeros(256, bool)  # every span holds a digit, an at sign, or a bracketed "at"
SEEDS[48:58] = SEEDS[[64, 40, 91]] = True


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, in one pass over the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """What the four rules find, by kind and then by place."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data, with the kind they would be."""
    for m in AROUND_AT.finditer(text):
        yield "email", *m.span()
    for m in DIGITS.finditer(text):
        value = m[0]
        digits = sum(map(str.isdigit, value))
        kind = "ip" if re.fullmatch(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", value) else "card" if digits >= 13 else "phone"
        yield kind, *m.span()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Layout of a span and what surrounds it."""
    value, before, after = text[start:end], text[max(0, start - 12) : start], text[end : end + 2]
    digits = re.sub("[^0-9]", "", value)
    groups = re.findall("[0-9]+", value)
    return [
        KINDS.index(kind), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        value.startswith("+"), "(" in value, value.count("."), value.count(" "), value.count("-"), value.count(","),
        len(digits) > 0 and luhn(digits), len(set(digits)), before[-1:].isalnum(), before[-1:] in tuple("=\"'#/_"),
        after[:1].isalnum(), after[:1] in tuple("\"'/_%"), len(re.findall("[^\\W\\d_]", before)), "@" in value,
    ]


# Layouts of telephone numbers and addresses that the strict rules leave to the trees.
OTHER_LAYOUT = re.compile(r"\(?[0-9]{3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}|[^@]*[(\[]at[)\]][^@]*")


def rewritten(kind: str, value: str) -> list[str]:
    """A strict find in the other layouts of its kind."""
    if kind == "email":
        name, host = value.split("@")
        return [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}"]
    digits = re.sub("[^0-9]", "", value)[-10:]
    if kind != "phone" or len(digits) < 10:
        return []
    area, office, line = digits[:3], digits[3:6], digits[6:]
    return [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}"]


def examples(text: str) -> Iterator[list[float]]:
    """Features of what a text teaches, each with 1.0 for personal data and 0.0 for anything else.

    Candidates that only have another layout teach nothing: they may well be personal data.
    """
    strict = strict_spans(text)
    for kind, start, end in candidates(text):
        if (kind, start, end) in strict:
            yield [*features(text, kind, start, end), 1.0]
        elif not OTHER_LAYOUT.fullmatch(text[start:end]):
            yield [*features(text, kind, start, end), 0.0]
    for kind, start, end in strict:
        before, after = text[max(0, start - 20) : start], text[end : end + 4]
        for value in rewritten(kind, text[start:end]):
            span = kind, len(before), len(before) + len(value)
            if span in candidates(changed := before + value + after):
                yield [*features(changed, *span), 1.0]


def quantiles(values: np.ndarray, times: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """``np.quantile`` of values that occur ``times`` times each."""
    order = np.argsort(values, kind="stable")
    until, place = np.cumsum(times[order]), shares * (times.sum() - 1)
    low, high = (values[order][np.searchsorted(until, side(place), "right")] for side in (np.floor, np.ceil))
    return low + (high - low) * (place - np.floor(place))


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of depth two over binned features, each fitted to what the ones before leave."""

    edges: list[np.ndarray]
    base: float
    trees: list[tuple]  # (feature, bin), left (feature, bin, low, high), right (the same)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, times: np.ndarray) -> BoostedTrees:
        """Trees for rows that occur ``times`` times each."""
        edges = [np.unique(quantiles(c, times, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)], 1)
        right = (y * times).sum()
        base = float(np.log((right + 0.5) / (times.sum() - right + 0.5)))
        score, trees = np.full(len(y), base), []
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            slope, curve = times * (y - p), times * p * (1 - p)
            feature, cut = cls.split(binned, slope, curve, np.ones(len(y), bool))[:2]
            low = binned[:, feature] <= cut
            sides = [cls.split(binned, slope, curve, side) for side in (low, ~low)]
            trees.append(((feature, cut), *sides))
            score = score + cls.grown(binned, trees[-1])
        return cls(edges, base, trees)

    @staticmethod
    def split(binned, slope, curve, rows) -> tuple[int, int, float, float]:
        """The best feature and bin to part these rows at, and the step on either side."""
        best = (-1.0, 0, 0, 0.0, 0.0)
        for f in range(binned.shape[1]):
            g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS + 1))
            h = np.cumsum(np.bincount(binned[rows, f], curve[rows], BINS + 1))
            gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1)
            cut = int(gain.argmax())
            if gain[cut] > best[0] + 1e-12:
                best = (gain[cut], f, cut, SHRINK * g[cut] / (h[cut] + 1), SHRINK * (g[-1] - g[cut]) / (h[-1] - h[cut] + 1))
        return best[1:]

    @staticmethod
    def grown(binned: np.ndarray, tree: tuple) -> np.ndarray:
        (feature, cut), left, right = tree
        steps = [np.where(binned[:, f] <= c, low, high) for f, c, low, high in (left, right)]
        return np.where(binned[:, feature] <= cut, *steps)

    def probability(self, x: np.ndarray) -> np.ndarray:
        binned = np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)], 1)
        return 1 / (1 + np.exp(-self.base - sum(self.grown(binned, t) for t in self.trees)))


@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees | None
    thresholds: dict[str, float]  # per kind; without one, nothing is added

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Strict finds, and chosen candidates that overlap none, as kind, start, end, strict."""
        strict = strict_spans(text)
        if self.trees is None or not (proposed := [c for c in candidates(text) if not overlaps(c, strict)]):
            return [(*s, True) for s in strict]
        likely = self.trees.probability(np.array([features(text, *c) for c in proposed], float))
        added = [c for c, p in zip(proposed, likely) if p >= self.thresholds.get(c[0], 2.0)]
        return sorted([(*s, True) for s in strict] + [(*s, False) for s in added], key=lambda s: (KINDS.index(s[0]), s[1]))


def overlaps(span: tuple[str, int, int], others: list[tuple[str, int, int]]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def learn_personal_data(documents: DataFrame) -> PersonalDataModel:
    """Fit trees on the candidates of all documents.

    ``examples`` tells what they teach. Spark counts equal examples, so the driver gets each layout
    once. Without examples of both sorts only the strict rules hold.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in seeded_texts(batch):
                found += examples(text) if text else []
            yield pa.record_batch([pa.array([list(map(float, f)) for f in found], pa.list_(pa.float64()))], names=["f"])

    found = documents.where("text is not null").select("text").mapInArrow(described, "f array<double>")
    found = found.groupBy("f").agg(F.count(F.lit(1)).alias("times")).toPandas()
    table, times = np.array(found["f"].tolist(), float), found["times"].to_numpy(np.int64)
    if not len(table) or len(np.unique(table[:, -1])) < 2:
        return PersonalDataModel(None, {})
    order = np.lexsort(table.T)
    table, times = table[order], times[order]
    x, y, until = table[:, :-1], table[:, -1], np.cumsum(times)
    held = (until + 3) // 4 - (until - times + 3) // 4  # every fourth example is held out
    learnt = times - held
    if len(np.unique(y[learnt > 0])) < 2:
        return PersonalDataModel(None, {})
    trees = BoostedTrees.fit(x[learnt > 0], y[learnt > 0], learnt[learnt > 0])
    x, y, held = x[held > 0], y[held > 0], held[held > 0]
    likely, thresholds = trees.probability(x), {}
    for i, kind in enumerate(KINDS):
        own = np.flatnonzero(x[:, 0] == i)
        own = own[np.argsort(-likely[own], kind="stable")]
        right = np.cumsum(y[own] * held[own]) / np.cumsum(held[own])
        good = np.flatnonzero(right >= PRECISION)
        if len(good):
            thresholds[kind] = max(0.5, float(likely[own][good[-1]]))
    return PersonalDataModel(trees, thresholds)


def seeded_texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The batch's texts, with None in place of those that can hold no span."""
    for part, data, offsets in text_slices(batch, "text"):
        seeds = np.concatenate([[0], np.cumsum(SEEDS[data])])
        for i, any_seed in enumerate(seeds[offsets[1:]] > seeds[offsets[:-1]]):
            yield part.column("text")[i].as_py() if any_seed else None


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``doc_id, spans`` of every document.

    ``spans`` has kind, start, end (characters, the end not included) and whether a strict rule
    found it, by kind and then by place. Null and empty texts have none.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "strict"), s)) for s in model.spans(t)] if t else [] for t in seeded_texts(batch)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, span)], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        found, "doc_id long, spans array<struct<kind:string,start:int,end:int,strict:boolean>>"
    )


def redact(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The documents with each found span replaced by its kind in angle brackets.

    Of spans that overlap, the text from the first start to the last end is replaced once. All
    other columns and rows stay as they are.
    """
    kept = documents.schema

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = [t if seen is None else covered(seen, model.spans(seen)) for t, seen in zip((x.as_py() for x in batch.column(place)), seeded_texts(batch))]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(redacted, kept)


def covered(text: str, spans: list[tuple]) -> str:
    parts, done = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
