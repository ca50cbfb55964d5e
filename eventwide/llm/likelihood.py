"""Log-likelihood of whole texts under a gated recurrent language model and under word counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.llm.storage import written
from eventwide.llm.words import slices, span_hashes, texts_of, words_of

HIDDEN = 16
#: Words whose counts every task holds, so that only others are joined.
FREQUENT = 1 << 18
STREAMS, WINDOW, RATE, DAMPING = 256, 32, 0.1, 1e-6
#: The network sees each training text once, in one of so many parts, and its weights are averaged after each part.
PARTS = 3
#: Small corpora are run through again until the network has seen about so many tokens, but not more often than REPEATS times,
#: since it would learn them by heart.
LEAST_TOKENS, REPEATS = 1_000_000, 4
#: Tokens that a task trains on side by side, about, and weights in a row of those that tasks exchange.
TRAIN_TOKENS, BLOCK = 1_000_000, 1024
#: Tokens that are scored side by side, about.
GROUP_TOKENS = 3_000_000
END = np.uint64(1)  # stands for the hash of the token after a text's last word


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words, in lower case, and one END each; and where each text begins."""
    texts = texts_of(column)
    starts, ends, first = words_of(texts)
    bounds = first + np.arange(len(first))
    out = np.full(bounds[-1], END, np.uint64)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(first) - 1), np.diff(first))] = span_hashes(texts, starts, ends, fold_case=True)
    return out, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log-probability of the chosen output of each row; and e to the power of all outputs, and their sums."""
    logits = h @ weights
    logits += bias
    np.minimum(logits, 80, out=logits)  # far beyond what states within -1 and 1 give, and still no overflow
    picked = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    return picked - np.log(total), logits, total


class GatedModel:
    """A gated recurrent unit with a softmax over word classes and one over the words of a class.

    There are `classes` classes of as many words, by id; each id above those is a class of its own.
    `counts` are the training counts of all ids, from which the output biases start.
    """

    def __init__(self, counts: np.ndarray, classes: int) -> None:
        rng = np.random.default_rng(9)
        share = np.maximum(counts, 1e-12) / max(1, counts.sum())
        own, others = share[: classes**2].reshape(classes, classes), share[classes**2 :]
        self.inputs = rng.normal(0, 0.1, (len(counts), 3 * HIDDEN)).astype(np.float32)
        self.inputs[:, :HIDDEN] += 1  # remember by default
        self.state = rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        self.classes, self.class_bias = np.zeros((HIDDEN, classes + len(others)), np.float32), np.log(np.append(own.sum(axis=1), others)).astype(np.float32)
        self.members, self.member_bias = np.zeros((classes, HIDDEN, classes), np.float32), np.log(own / own.sum(axis=1, keepdims=True)).astype(np.float32)

    def step(self, h: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        a, u = self.inputs[ids], h @ self.state
        gates = _sigmoid(a[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        z, r, rest = gates[:, :HIDDEN], gates[:, HIDDEN:], u[:, 2 * HIDDEN :]
        n = np.tanh(a[:, 2 * HIDDEN :] + r * rest)
        return n + z * (h - n), (h, z, r, n, rest)

    def log_probabilities(self, h: np.ndarray, ids: np.ndarray, gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural logs of the probability of each id after its state h; with `gradients`, also those of the loss by h."""
        classes = len(self.members)
        rows, group = np.arange(len(ids)), np.where(ids < classes**2, ids // classes, ids - classes**2 + classes)
        out, share, total = _softmax(h, self.classes, self.class_bias, rows, group)
        back = None
        if gradients is not None:
            share /= total[:, None]
            share[rows, group] -= 1
            gradients["classes"], gradients["class_bias"], back = h.T @ share, share.sum(axis=0), share @ self.classes.T
            gradients["members"], gradients["member_bias"] = np.zeros_like(self.members), np.zeros_like(self.member_bias)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(classes + 1))
        for c in np.flatnonzero(np.diff(edges)).tolist():
            at = order[edges[c] : edges[c + 1]]
            rows, which, own = np.arange(len(at)), ids[at] % classes, h[at]
            found, share, total = _softmax(own, self.members[c], self.member_bias[c], rows, which)
            out[at] += found
            if gradients is not None:
                share /= total[:, None]
                share[rows, which] -= 1
                gradients["members"][c], gradients["member_bias"][c] = own.T @ share, share.sum(axis=0)
                back[at] += share @ self.members[c].T
        return out, back

    def fit(self, ids: np.ndarray, seen: dict[str, np.ndarray]) -> None:
        """Truncated backpropagation: the tokens run in parallel streams, window by window, and each window starts from the last one's state.

        `seen` sums the squared gradients of each weight.
        """
        streams = max(1, min(STREAMS, len(ids) // WINDOW))
        stream = np.resize(ids, (streams, -(-len(ids) // (streams * WINDOW)) * WINDOW))  # filled up from the start
        h = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, stream.shape[1], WINDOW):
            now, states, kept = stream[:, at : at + WINDOW].T, [], []
            for t in range(WINDOW):
                states.append(h)
                h, cell = self.step(h, now[t])
                kept.append(cell)
            gradients: dict[str, np.ndarray] = {}
            _, back = self.log_probabilities(np.concatenate(states), now.ravel(), gradients)
            back, down = back.reshape(WINDOW, streams, HIDDEN), np.zeros_like(h)
            gradients["state"], by_input = np.zeros_like(self.state), np.empty((WINDOW, streams, 3 * HIDDEN), np.float32)
            for t in range(WINDOW - 1, -1, -1):
                before, z, r, n, rest = kept[t]
                new = down * (1 - z) * (1 - n**2)
                gates = np.hstack([down * (before - n) * z * (1 - z), new * rest * r * (1 - r)])
                by_input[t] = np.hstack([gates, new])
                by_state = np.hstack([gates, new * r])
                gradients["state"] += before.T @ by_state
                down = down * z + by_state @ self.state.T + back[t]
            order = np.argsort(now.ravel(), kind="stable")
            words, first = np.unique(now.ravel()[order], return_index=True)
            gradients["inputs"] = np.add.reduceat(by_input.reshape(-1, 3 * HIDDEN)[order], first)
            for name, gradient in gradients.items():
                rows = words if name == "inputs" else slice(None)
                gradient = gradient / now.size
                seen[name][rows] += gradient**2
                getattr(self, name)[rows] -= RATE * gradient / np.sqrt(seen[name][rows] + DAMPING)

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in vars(self).values()])

    def with_weights(self, flat: np.ndarray) -> GatedModel:
        """A model of the same form with other weights."""
        other, at = copy(self), 0
        for name, x in vars(self).items():
            setattr(other, name, flat[at : at + x.size].reshape(x.shape).astype(np.float32))
            at += x.size
        return other

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log-probability of each whole text. All run side by side; windows pass their state on."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = bounds[:-1][order], sizes[order]
        out, h = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
        t = 0
        while len(sizes) and t < sizes[0]:
            states, seen, text = [], [], []
            for _ in range(WINDOW):
                active = int(np.searchsorted(-sizes, -t, "left"))  # those with more than t tokens
                if not active:
                    break
                now = ids[starts[:active] + t]
                states.append(h[:active])
                seen.append(now)
                text.append(np.arange(active))
                h = self.step(h[:active], now)[0]
                t += 1
            found, _ = self.log_probabilities(np.concatenate(states), np.concatenate(seen))
            out += np.bincount(np.concatenate(text), found, len(out))
        back = np.empty(len(order))
        back[order] = out
        return back


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of distinct words, summed over as many texts as fit in memory."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        words, inverse = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(inverse, np.concatenate([n for _, n in held])).astype(np.int64)

    def out() -> pa.RecordBatch:
        words, counts = merged()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in (s for b in batches for s in slices(b)):
        held.append(np.unique(tokens_of(batch["text"])[0], return_counts=True))
        if sum(len(w) for w, _ in held) > 1_500_000:
            held = [merged()]
            if len(held[0][0]) > 1_000_000:
                yield out()
                held = []
    if held:
        yield out()


class Lexicon:
    """The counts of the most frequent words, and what follows from the totals for all words.

    The network tells the first `classes` ** 2 words apart, about four times the square root of the number of distinct words.
    The other words share an id with those of similar rank: each such id has twice as many words as the one before, and
    the last has all words that aren't held.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, tokens: int, distinct: int) -> None:
        self.tokens, self.total = tokens, tokens + 0.5 * (distinct + 1)
        self.classes = max(2, math.ceil(2 * distinct**0.25))
        self.own = self.classes**2
        self.last = self.own + max(0, math.ceil(math.log2(FREQUENT / self.own)))
        rank = np.arange(len(words))
        ids = np.where(rank < self.own, rank, self.own + np.log2(np.maximum(rank, self.own) / self.own).astype(np.int64))
        order = np.argsort(words)
        self.words, self.counts, self.ids = words[order], counts[order], ids[order]
        #: Of the unigram model, what the words of each id above the network's own have together.
        shares = np.bincount(ids, counts + 0.5, self.last + 1) / self.total
        shares[self.last] = 1 - shares.sum()
        self.others = np.maximum(1e-12, shares[self.own :])

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word, 0 where it isn't held, and its id."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.full(len(words), self.last)
        coded = pa.array(words).dictionary_encode()  # each distinct word is sought once
        words, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        there = self.words[at] == words
        return np.where(there, self.counts[at], 0)[codes], np.where(there, self.ids[at], self.last)[codes]

    def id_counts(self) -> np.ndarray:
        counts = np.bincount(self.ids, self.counts, self.last + 1)
        counts[self.last] = max(1.0, self.tokens - counts.sum())
        return counts


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the rows of each block."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(batch["block"].to_pylist(), batch["sums"], strict=True):
            found[block] = found.get(block, 0) + np.frombuffer(values.as_buffer(), np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([x.tobytes() for x in found.values()], pa.binary())], ["block", "sums"])


def trained_model(texts: DataFrame, lexicon: Broadcast[Lexicon]) -> GatedModel:
    """Train on all texts, each task on its own, and average the weights after each part of the texts.

    A weight counts in the average by the squared gradients that it had in a task, so that words which few tasks have
    are learned from those.
    """
    spark, words = texts.sparkSession, lexicon.value
    model = GatedModel(words.id_counts(), words.classes)
    repeats = min(REPEATS, -(-LEAST_TOKENS // max(1, words.tokens)))
    for part in range(PARTS if words.tokens else 0):
        start = spark.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], start: Broadcast[GatedModel] = start) -> Iterator[pa.RecordBatch]:
            own = start.value.with_weights(start.value.flat())
            seen = {name: np.zeros_like(x) for name, x in vars(own).items()}
            held: list[np.ndarray] = []

            def fit() -> None:
                for _ in range(repeats):
                    own.fit(np.concatenate(held), seen)
                held.clear()

            trained = False
            for batch in (s for b in batches for s in slices(b)):
                held.append(lexicon.value.look_up(tokens_of(batch["text"])[0])[1].astype(np.int32))
                trained = True
                if sum(map(len, held)) > TRAIN_TOKENS:
                    fit()
            if held:
                fit()
            if trained:
                weight = np.concatenate([x.ravel() for x in seen.values()]).astype(np.float64) + 1e-12
                sums = np.stack([weight, weight * own.flat()])
                blocks = [sums[:, i : i + BLOCK].tobytes() for i in range(0, sums.shape[1], BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "sums"])

        kind = "block int, sums binary"
        chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(PARTS)) == part)
        found = chosen.mapInArrow(train, kind).repartition("block").mapInArrow(_sums, kind).toArrow().sort_by("block")
        if len(found):
            weight, values = np.concatenate([np.frombuffer(x, np.float64).reshape(2, -1) for x in found["sums"].to_pylist()], axis=1)
            model = model.with_weights(values / weight)
    return model


def text_likelihood(docs: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text, learning from the rows where `is_training` holds.

    A text's tokens are its words, with A-Z as a-z, and an end. Returns a row for each row: the key as it is, `is_training`,
    `n_tokens`, `n_known` (tokens that training texts have), `train_tokens` (all of those), `base_score`, the sum of log10((c + 0.5) /
    (N + 0.5 * (V + 1))) with a token's count c among N training tokens of V kinds, and `score`, the log10 probability under the
    recurrent model. That model learns from all training texts. It tells the most frequent tokens apart, more of them the more kinds there are, and
    the others by their rank's class, within which each has its part of the counts' distribution.
    Null and empty texts are an end alone. Without training texts all words are equally unknown.

    Counts cover all training texts. The FREQUENT commonest ones are broadcast, and the other words are joined.
    """
    kind = docs.schema[key].dataType.simpleString()
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(is_training, F.lit(False)).alias("is_training"))
    training = rows.where("is_training")
    counts = written(training.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    lexicon = Lexicon(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), totals["tokens"], totals["distinct"])
    shared = spark.sparkContext.broadcast(lexicon)

    trained = spark.sparkContext.broadcast(trained_model(training.select("text"), shared))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            found = [shared.value.look_up(words) for _, words, _ in held]
            ids = np.concatenate([i for _, i in found]).astype(np.int32)
            sizes = np.concatenate([np.diff(b) for _, _, b in held])
            logs = trained.value.score(ids, np.concatenate([[0], np.cumsum(sizes)])) / np.log(10)
            at = 0
            for (batch, words, bounds), (counts, ids) in zip(held, found, strict=True):
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                base = np.where(counts > 0, np.log10((counts + 0.5) / lexicon_total), 0)
                other = ids >= shared.value.own
                shares = np.log10(np.append(1.0, shared.value.others))[np.where(other, ids - shared.value.own + 1, 0)]
                rare = counts == 0
                summed = lambda x, text=text, n=len(bounds) - 1: np.bincount(text, x, n)
                listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(summed(rare))]).astype(np.int32)), pa.array(words[rare].view(np.int64)))
                outside = summed(np.where(other, base, 0) - shares)
                part = logs[at : at + len(bounds) - 1] + outside
                at += len(bounds) - 1
                yield pa.RecordBatch.from_arrays([batch["key"], batch["is_training"], pa.array(np.diff(bounds)), pa.array(summed(~rare).astype(np.int64)), pa.array(summed(base)), pa.array(part), listed], ["key", "is_training", "n_tokens", "n_known", "base", "part", "rare"])

        lexicon_total = shared.value.total
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
        for batch in (s for b in batches for s in slices(b)):
            held.append((batch.select(["key", "is_training"]), *tokens_of(batch["text"])))
            if sum(len(w) for _, w, _ in held) > GROUP_TOKENS:
                yield from scored(held)
                held = []
        if held:
            yield from scored(held)

    scored = written(rows.mapInArrow(score, f"key {kind}, is_training boolean, n_tokens long, n_known long, base double, part double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    count = F.coalesce("n", F.lit(0))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(F.sum(F.log10((count + 0.5) / lexicon.total)).alias("rare_base"), F.count("n").alias("rare_known"))
    more = F.coalesce("rare_base", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "is_training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(lexicon.tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("part") + more).alias("score")
    )
