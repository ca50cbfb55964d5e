"""Personal data in texts: spans found by rules, and more from a semi-Markov conditional random field."""

from __future__ import annotations

import heapq
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.storage import written
from eventwide.llm.words import IS_SPACE, Texts, beside, slices, string_array, texts_of, words_of

KINDS = ("email", "ip", "card", "phone", "secret")
#: Words that one span may have, at most.
MAX_WORDS = 4
#: Stretches of neighbouring words with digits, @ or possible secrets that the model is fitted on, at most: for each kind those that hold it, and those that hold
#: none. So a kind is learned however rare it is. Longer stretches are learned in pieces of PIECE words.
DRAWN = dict.fromkeys(KINDS, 400) | {"": 2000}
PIECE = 8
EPOCHS, RATE, PRIOR = 12, 0.3, 1e-4

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What marks a secret when the model learns: an access key's form, or a name and a value.
KEY_FORM = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}")
NAMED = re.compile(r"(?i)(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?[A-Za-z0-9+/_-]{12,}")
#: Where words without digits are looked at too: after a name and = or :, and in an access key's form.
VALUE_OF = re.compile(rb"(?i)(?:password|passwd|secret|token|api_?key)\s*\Z")
KEY_BYTES = re.compile(rb"A(?:KI|SI)A[0-9A-Z]{16}")

_ASCII = [chr(b) if b < 128 else "" for b in range(256)]
_DIGIT = np.array([c.isdigit() for c in _ASCII])
_NUMERIC = _DIGIT | np.isin(_ASCII, list(" ().+-"))
_MAIL = np.array([c.isalnum() for c in _ASCII]) | np.isin(_ASCII, list("._%+-@"))


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in text.split(".")))


def numeric_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """IP addresses, card and phone numbers; a match that fails its check is dropped and not tried again."""
    for m in IP.finditer(text):
        if _octets(m[0]):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()


def email_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Addresses in a run of characters that addresses may have. What stands before an @ is all local part."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = max(end, text.rfind("@", 0, at) + 1)
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", at + 1)


class Island(NamedTuple):
    """Neighbouring words that each have a digit or @ or may be a secret: their places in the text, and the two words before."""

    words: list[str]
    places: list[int]
    left: str


def _trimmed(island: Island, i: int, j: int) -> tuple[int, str]:
    """The text of the words from i to before j, single-spaced, without marks around it, and where it begins."""
    text = " ".join(island.words[i:j])
    inner = text.lstrip("\"'([{<,;:.")
    return island.places[i] + len(text) - len(inner), inner.rstrip("\"')]}>,;:.!?")


def features(span: str, left: str) -> list[str]:
    """What a whole span looks like."""
    runs = re.findall(r"[A-Za-z0-9]+", span)
    shape = re.sub(r"[A-Za-z0-9]+", lambda m: "9" if m[0].isdigit() else "a" if m[0].isalpha() else "m", span)
    digits = re.sub(r"\D", "", span)
    found = [f"shape {shape[:24]}", f"digits {min(len(digits), 20)}", f"longest {min(max(map(len, runs), default=0) // 4, 6)}", f"left {re.sub('[^a-z=:]', '', left.lower())[-10:]}", f"begins {span[:4] if span[:4].isupper() else ''}"]
    if 13 < len(digits) < 20:
        found.append(f"luhn {len(digits)} {luhn(digits)}")
    if shape == "9.9.9.9":
        found.append(f"octets {_octets(span)}")
    return found


class SpanModel:
    """A semi-Markov conditional random field over islands.

    Each word is outside, or belongs to one span of up to MAX_WORDS words with a kind. A segmentation's score
    is the sum of its spans' weights, of features of the whole span; dynamic programming over word
    boundaries sums over all segmentations to learn, and finds the best one to predict.
    """

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(KINDS)))
        self.bias = np.full(len(KINDS), -2.0)

    def __getstate__(self) -> dict:
        return {"weights": dict(self.weights), "bias": self.bias}

    def segments(self, island: Island) -> dict[tuple[int, int], list[str]]:
        n = len(island.words)
        return {(i, j): features(_trimmed(island, i, j)[1], island.left if i == 0 else island.words[i - 1]) for i in range(n) for j in range(i + 1, min(n, i + MAX_WORDS) + 1)}

    def scores(self, found: list[str]) -> np.ndarray:
        return self.bias + sum((self.weights[f] for f in found if f in self.weights), np.zeros(len(KINDS)))

    def best(self, island: Island) -> list[tuple[str, int, int]]:
        """The spans (kind, first word, end word) of the best segmentation."""
        n, scores = len(island.words), {s: self.scores(f) for s, f in self.segments(island).items()}
        best, back = [0.0] * (n + 1), [None] * (n + 1)
        for j in range(1, n + 1):
            best[j] = best[j - 1]
            for i in range(max(0, j - MAX_WORDS), j):
                k = int(np.argmax(scores[i, j]))
                if best[i] + scores[i, j][k] > best[j]:
                    best[j], back[j] = best[i] + scores[i, j][k], (KINDS[k], i, j)
        spans, j = [], n
        while j:
            if back[j]:
                spans.append(back[j])
            j = back[j][1] if back[j] else j - 1
        return spans[::-1]

    def fit(self, islands: list[Island], wanted: list[set[tuple[str, int, int]]]) -> None:
        """Adagrad on the log-likelihood of the wanted segmentations."""
        cases = [(len(x.words), self.segments(x), gold) for x, gold in zip(islands, wanted, strict=True)]
        past: dict[str, np.ndarray] = defaultdict(lambda: np.full(len(KINDS), 1e-2))
        order = np.random.default_rng(2).permutation(len(cases))
        for _ in range(EPOCHS):
            for n, segments, gold in (cases[i] for i in order):
                scores = {s: self.scores(f) for s, f in segments.items()}
                ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = behind[n] = 0
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(x for i in range(max(0, j - MAX_WORDS), j) for x in ahead[i] + scores[i, j])])
                for i in range(n - 1, -1, -1):
                    behind[i] = np.logaddexp.reduce([behind[i + 1], *(x for j in range(i + 1, min(n, i + MAX_WORDS) + 1) for x in behind[j] + scores[i, j])])
                for (i, j), found in segments.items():
                    gradient = np.array([(k, i, j) in gold for k in KINDS]) - np.exp(ahead[i] + scores[i, j] + behind[j] - ahead[n])
                    for f in found:
                        past[f] += gradient**2
                        self.weights[f] += RATE * (gradient / np.sqrt(past[f]) - PRIOR * self.weights[f])


def _bounds(where: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of `where` that enclose each place in `at`."""
    where = np.concatenate([[-1], where, [size]])
    after = np.searchsorted(where, at, "right")
    return where[after - 1] + 1, where[after]


def base_of(texts: Texts) -> Iterator[tuple[int, str, int, int]]:
    """(text, kind, start, end) of what the rules find, in bytes of all texts. Only runs around digits and @ are looked at."""
    raw, edges = texts.data.tobytes(), texts.offsets
    for allowed, seeds, rule in ((_NUMERIC, np.flatnonzero(_DIGIT[texts.data]), numeric_spans), (_MAIL, np.flatnonzero(texts.data == 64), email_spans)):
        if len(seeds):
            starts, ends = _bounds(np.flatnonzero(~allowed[texts.data]), seeds, len(raw))
            text = np.searchsorted(edges, seeds, "right") - 1
            runs = sorted({*zip(text.tolist(), np.maximum(starts, edges[text]).tolist(), np.minimum(ends, edges[text + 1]).tolist(), strict=True)})
            for i, a, b in runs:
                for kind, start, end in rule(raw[a:b].decode("ascii")):
                    yield i, kind, a + start, a + end


def _secret_places(texts: Texts, starts: np.ndarray) -> list[int]:
    """Bytes in words that may be secrets even without a digit."""
    raw, edges = texts.data.tobytes(), texts.offsets
    places = [m.start() for m in KEY_BYTES.finditer(raw)]
    marks = np.flatnonzero((texts.data == 61) | (texts.data == 58))
    text = np.searchsorted(edges, marks, "right") - 1
    after = np.append(starts, len(raw))[np.searchsorted(starts, marks, "right")]  # the next word
    for mark, begin, end, following in zip(marks.tolist(), edges[text].tolist(), edges[text + 1].tolist(), after.tolist(), strict=True):
        if VALUE_OF.search(raw[max(begin, mark - 12) : mark]):
            place = mark if mark + 1 < end and not IS_SPACE[raw[mark + 1]] else following
            if place < end:
                places.append(place)
    return places


def islands_of(texts: Texts) -> Iterator[tuple[int, Island]]:
    """The islands of each text; places are bytes of all texts."""
    starts, ends, first = words_of(texts)
    seen = np.concatenate([[0], np.cumsum(_DIGIT[texts.data] | (texts.data == 64))])
    secret = np.searchsorted(starts, np.array(_secret_places(texts, starts), np.int64), "right") - 1
    hot = np.union1d(np.flatnonzero(seen[ends] > seen[starts]), secret)
    text = np.searchsorted(first, hot, "right") - 1
    groups = np.split(np.arange(len(hot)), np.flatnonzero((np.diff(hot) > 1) | (np.diff(text) > 0)) + 1) if len(hot) else []
    word = lambda i: texts.data[starts[i] : ends[i]].tobytes().decode("latin-1")  # a character for each byte
    for group in groups:
        i, t = int(hot[group[0]]), int(text[group[0]])
        yield t, Island([word(j) for j in hot[group]], starts[hot[group]].tolist(), " ".join(word(j) for j in range(max(first[t], i - 2), i)))


def labels_of(island: Island) -> set[tuple[str, int, int]]:
    """The spans (kind, first word, end word) to learn: the rules' own, and secrets in a well-known form."""
    joined = " ".join(island.words)
    ruled = {(a, b): k for k, a, b in [*numeric_spans(joined), *(s for m in re.finditer(r"[A-Za-z0-9._%+@-]+", joined) for s in ((k, a + m.start(), b + m.start()) for k, a, b in email_spans(m[0])))]}
    gold = set()
    for i in range(len(island.words)):
        for j in range(i + 1, min(len(island.words), i + MAX_WORDS) + 1):
            start, span = _trimmed(island, i, j)
            before = " ".join([*island.left.split(" "), *island.words[:i]][-2:])
            kind = ruled.get((start, start + len(span)))
            if not kind and j == i + 1 and (KEY_FORM.fullmatch(span) or NAMED.search(span) or before.endswith(("=", ":")) and (m := NAMED.search(f"{before} {span}")) and m.end() == len(before) + 1 + len(span)):
                kind = "secret"
            if kind:
                gold.add((kind, i, j))
    return gold


def _alone(words: tuple[str, ...], left: str) -> Island:
    return Island(list(words), np.cumsum([0, *(len(w) + 1 for w in words[:-1])]).tolist(), left)


def _drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each kind, the distinct pieces of islands with the smallest checksums; the smallest of all tasks are among them."""
    kept: dict[str, set[tuple[int, tuple[str, ...], str]]] = {kind: set() for kind in DRAWN}
    for batch in (s for b in batches for s in slices(b)):
        found = set()
        for _, island in islands_of(texts_of(batch["text"])):
            for i in range(0, len(island.words), PIECE):
                found.add((tuple(island.words[i : i + PIECE]), " ".join([*island.left.split(" "), *island.words[max(0, i - 2) : i]][-2:])))
        for words, left in found:
            for kind in {k for k, _, _ in labels_of(_alone(words, left))} or {""}:
                kept[kind].add((zlib.crc32(" ".join([left, *words]).encode()), words, left))
        kept = {kind: set(heapq.nsmallest(DRAWN[kind], rows)) for kind, rows in kept.items()}
    rows = [(kind, *row) for kind, some in kept.items() for row in some]
    types = {"kind": pa.string(), "place": pa.int64(), "words": pa.list_(pa.string()), "left": pa.string()}
    yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types.values())], list(types))


def span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fit the model on distinct islands of the texts, as many of each kind as DRAWN says, chosen by checksum.

    What it should find there are the rules' own spans, and secrets in a well-known form. It goes on to find what looks
    alike as a whole but breaks a rule's letter.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    drawn = written(texts.mapInArrow(_drawn, "kind string, place long, words array<string>, left string"))
    chosen = {(tuple(r["words"]), r["left"]) for kind, most in DRAWN.items() for r in drawn.where(F.col("kind") == kind).distinct().orderBy("place", "words", "left").limit(most).collect()}
    islands = [_alone(*x) for x in sorted(chosen)]
    wanted = [labels_of(x) for x in islands]
    model = SpanModel()
    model.fit(islands, wanted)
    return model


def _found(column: pa.Array, model: SpanModel) -> tuple[Texts, list[list[tuple[int, int, int, bool]]]]:
    """For each text its spans (start, kind, end, by a rule) in bytes from the text's start, in order."""
    texts = texts_of(column)
    spans: list[list[tuple[int, int, int, bool]]] = [[] for _ in range(len(column))]
    for i, kind, a, b in base_of(texts):
        spans[i].append((a, KINDS.index(kind), b, True))
    for i, island in islands_of(texts):
        for kind, first, end in model.best(island):
            a, last = _trimmed(island, first, first + 1)[0], _trimmed(island, end - 1, end)
            b = last[0] + len(last[1])
            if a < b and not any(x < b and a < y for x, _, y, _ in spans[i]):
                spans[i].append((a, KINDS.index(kind), b, False))
    return texts, [sorted((int(a - start), k, int(b - start), rule) for a, k, b, rule in s) for s, start in zip(spans, texts.offsets.tolist(), strict=False)]


def private_spans(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Find personal data and secrets in every whole text, and mask them.

    Returns a row for each row: `row` (a struct of the other columns, as they are), `spans`, an array of (kind, start,
    end, by_rule) by start and then in the order of KINDS, counted in characters, and `masked_text`, with the
    kind in brackets in place of each span (of overlapping ones, the first). The model's spans never overlap a
    rule's. A null text has no spans and stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))
        for batch in (s for b in batches for s in slices(b)):
            texts, found = _found(batch["text"], shared.value)
            masked, listed = batch["text"].to_pylist(), []
            for i, spans in enumerate(found):
                listed.append([])
                if spans:
                    raw = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
                    place: Callable[[int], int] = lambda byte, raw=raw: len(raw[:byte].decode("utf-8", "ignore"))
                    listed[-1] = [{"kind": KINDS[k], "start": place(a), "end": place(b), "by_rule": rule} for a, k, b, rule in spans]
                    parts, at = [], 0
                    for a, k, b, _ in spans:
                        if a >= at:
                            parts += [raw[at:a], f"[{KINDS[k].upper()}]".encode()]
                        at = max(at, b)
                    masked[i] = b"".join([*parts, raw[at:]]).decode("utf-8", "replace")
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(listed, kind), string_array(masked)], ["row", "spans", "masked_text"])

    rows = docs.select(beside(docs, text)[0].alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(find, f"row {rows.schema['row'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,by_rule:boolean>>, masked_text string")
