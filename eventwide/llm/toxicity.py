"""A convolutional classifier for toxic texts, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.words import slices, span_hashes, texts_of, words_of

BUCKETS = 1 << 20
#: A word gets an embedding if this many sampled texts have it; others count as nothing.
MIN_TEXTS = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Labelled texts that the model is fitted on, at most.
SAMPLE = 10_000
STEPS, BATCH, RATE = 800, 64, 0.05
PADDING = BUCKETS  # the bucket after a text's last word, with an embedding of zeros


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words as hash buckets, with padding so that the widest filter fits at every word, and where texts begin."""
    texts = texts_of(column)
    starts, ends, first = words_of(texts)
    # Marks around a word don't matter to it, so the ends move in over ASCII that is no letter or digit.
    plain = np.ones(256, bool)
    plain[[b for b in range(128) if not chr(b).isalnum()]] = False
    letters = np.concatenate([[0], np.cumsum(plain[texts.data])])
    inner = np.flatnonzero(plain[texts.data])
    some = letters[ends] > letters[starts]
    a, b = starts.copy(), ends.copy()
    a[some], b[some] = inner[letters[starts[some]]], inner[letters[ends[some]] - 1] + 1
    buckets = (span_hashes(texts, a, b, fold_case=True) % np.uint64(BUCKETS)).astype(np.int32)
    pad = max(WIDTHS)
    first = first.astype(np.int64)
    out = np.full(len(buckets) + pad * (len(first) - 1), PADDING, np.int32)
    out[np.arange(len(buckets)) + pad * np.repeat(np.arange(len(first) - 1), np.diff(first))] = buckets
    return out, first + pad * np.arange(len(first))


class TextCNN:
    """Hashed word embeddings, filters of several widths, the maximum of each filter over the text, and a logistic output."""

    def __init__(self, seed: int = 10) -> None:
        rng = np.random.default_rng(seed)
        self.rows = np.zeros(BUCKETS + 1, np.int32)  # each bucket's row of the embeddings; row 0 stays zero
        self.words = np.zeros((1, DIMENSIONS), np.float32)
        self.filters = {w: rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(-2)

    def pooled(self, words: np.ndarray, bounds: np.ndarray, tables: dict | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter in each text (0 at least), and the responses by width."""
        responses = []
        for width in WIDTHS:
            parts = tables[width] if tables else None
            total = np.zeros((len(words), FILTERS), np.float32)
            for i in range(width):
                reach = len(words) - i
                total[:reach] += parts[i][words[i:]] if parts else self.words[words[i:]] @ self.filters[width][i]
            responses.append(total)
        return np.maximum(np.hstack([np.maximum.reduceat(r, bounds[:-1]) for r in responses]), 0), responses

    def tables(self) -> dict[int, list[np.ndarray]]:
        """What each word adds to each filter at each place, so that scoring only looks up and adds."""
        return {w: [self.words @ f for f in self.filters[w]] for w in WIDTHS}

    def scores(self, buckets: np.ndarray, bounds: np.ndarray, tables: dict | None = None) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(self.rows[buckets], bounds, tables)[0] @ self.out + self.bias).astype(float)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Adagrad on the log loss. A text passes a gradient only to the words at each filter's maximum."""
        rng, order = np.random.default_rng(1), np.arange(len(texts))
        found, counts = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
        common = found[(counts >= MIN_TEXTS) & (found != PADDING)]
        self.rows[common] = np.arange(1, len(common) + 1)
        self.words = rng.normal(0, 0.1, (len(common) + 1, DIMENSIONS)).astype(np.float32)
        self.words[0] = 0
        texts = [self.rows[t] for t in texts]
        past = {id(x): np.full_like(x, 1e-3) for x in (self.words, self.out, *self.filters.values())}

        def step(x: np.ndarray, gradient: np.ndarray) -> None:
            past[id(x)] += gradient**2
            x -= RATE * gradient / np.sqrt(past[id(x)])

        taken = 0
        while taken < STEPS:
            rng.shuffle(order)
            for at in range(0, len(order), BATCH):
                taken, chosen = taken + 1, order[at : at + BATCH]
                rows = np.concatenate([texts[i] for i in chosen])
                bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
                pooled, responses = self.pooled(rows, bounds)
                error = (1 / (1 + np.exp(-(pooled @ self.out + self.bias))) - labels[chosen]).astype(np.float32) / len(chosen)
                back = error[:, None] * self.out * (pooled > 0)
                words = np.zeros_like(self.words)
                for k, width in enumerate(WIDTHS):
                    part = slice(k * FILTERS, (k + 1) * FILTERS)
                    place, which = np.nonzero((responses[k] == np.repeat(pooled[:, part], np.diff(bounds), axis=0)) & (responses[k] > 0))
                    text = np.searchsorted(bounds, place, "right") - 1
                    _, once = np.unique(text * FILTERS + which, return_index=True)  # the first of equal maxima
                    place, which, text = place[once], which[once], text[once]
                    amount = back[text, k * FILTERS + which]
                    gradient = np.zeros_like(self.filters[width])
                    for i in range(width):
                        there = np.minimum(place + i, len(rows) - 1)
                        np.add.at(gradient[i].T, which, amount[:, None] * self.words[rows[there]])
                        np.add.at(words, rows[there], amount[:, None] * self.filters[width][i].T[which])
                    step(self.filters[width], gradient)
                words[0] = 0
                step(self.words, words)
                step(self.out, error @ pooled)
                self.bias -= np.float32(RATE * 5) * error.sum()


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        buckets, bounds = word_buckets(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["label"], batch["lang"], pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(buckets))], ["label", "lang", "words"])


def toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", label: str = "toxic") -> tuple[TextCNN, dict[str, float]]:
    """Fit on at most SAMPLE labelled texts, chosen by a hash of the key, and find each language's best threshold on them.

    The thresholds are the scores that give the highest F1 in a language. They never change a score. Rows without a
    key or label don't count. Without any labels, every score is that of an untrained model.
    """
    chosen = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("label")).where("k IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("k"), "k", "label").limit(SAMPLE)
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("text"), F.col(lang).alias("lang")).join(F.broadcast(chosen), "k").select("label", "lang", "text")
    sample = rows.mapInArrow(_bucket_rows, "label int, lang string, words array<int>").toArrow()
    model, wanted = TextCNN(), sample["label"].to_numpy().astype(np.float32)
    if not len(wanted):
        return model, {}
    flat = sample["words"].combine_chunks()
    bounds = flat.offsets.to_numpy()
    words = flat.values.to_numpy()
    texts = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    order = np.lexsort((np.diff(bounds), [int(t[:4].sum()) for t in texts]))  # the same order however the rows arrive
    model.fit([texts[i] for i in order], wanted[order])
    tables = model.tables()
    scores = np.concatenate([model.scores(np.concatenate(part := texts[i : i + 256]), np.concatenate([[0], np.cumsum([len(t) for t in part])]), tables) for i in range(0, len(texts), 256)])
    thresholds = {}
    for name in sorted({x for x in sample["lang"].to_pylist() if x is not None}):
        own = np.array([x == name for x in sample["lang"].to_pylist()])
        down = np.argsort(-scores[own])
        hits = np.cumsum(wanted[own][down])
        thresholds[name] = float(scores[own][down][np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + max(1, hits[-1])))])
    return model, thresholds


def score_toxicity(docs: DataFrame, model: TextCNN, thresholds: dict[str, float], key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Score every whole text from 0 to 1.

    Returns a row for each row: the key as it is, `score`, and `toxic`, whether the score reaches the threshold of the row's
    language (0.5 for one without). The language has no part in the score. A null text counts as empty.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.tables()
        for batch in (s for b in batches for s in slices(b)):
            buckets, bounds = word_buckets(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["key"], batch["lang"], pa.array(shared.value.scores(buckets, bounds, tables))], ["key", "lang", "score"])

    found = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).mapInArrow(score, f"key {kind}, lang string, score double")
    threshold = F.lit(0.5)
    for name, least in thresholds.items():
        threshold = F.when(F.col("lang") == name, least).otherwise(threshold)
    return found.select(F.col("key").alias(key), "score", (F.col("score") >= threshold).alias("toxic"))
