"""Exact Jaccard join of texts on their word shingles, with signature trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.components import components
from eventwide.llm.storage import written
from eventwide.llm.words import mix, slices, span_hashes, texts_of, window_hashes, words_of

SHINGLE_WORDS = 4
PERCENT = 85
#: Two texts are compared if all of a band's minimum hashes agree, in any band. There are so many bands that a link is missed with
#: a probability of at most MISSED.
BAND_SIZE, MISSED = 5, 1e-9
#: Texts of one candidate group that a task compares with as many others.
BLOCK = 2000
FANOUT = 8
#: Node pairs whose bitmaps are compared at once.
PAIRS = 1 << 12


def bands_for(percent: int) -> int:
    """How many bands find links at this similarity; more similar texts are missed less often."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** BAND_SIZE)))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text laid end to end, and where each text's begin (and end)."""
    found = texts_of(texts)
    starts, ends, first = words_of(found)
    hashes = span_hashes(found, starts, ends, fold_case=True)
    at, shingles = window_hashes(hashes, first, words)
    bounds = np.searchsorted(at, first)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    for size in range(1, words):  # shorter texts are one shingle
        short = np.flatnonzero(np.diff(first) == size)
        if len(short):
            at, whole = window_hashes(hashes, first, size)
            for i, h in zip(short.tolist(), whole[np.searchsorted(at, first[short])], strict=True):
                sets[i] = np.array([h ^ np.uint64(size)])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], words: int, n_bands: int) -> Iterator[pa.RecordBatch]:
    factors, shifts = np.random.default_rng(8).integers(1 << 32, size=(2, BAND_SIZE * n_bands), dtype=np.uint32)
    factors |= np.uint32(1)
    for batch in (s for b in batches for s in slices(b)):
        values, bounds = shingle_sets(batch["text"], words)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        keys, bands = np.zeros(len(sizes), np.uint64), np.zeros((len(sizes), n_bands), np.uint64)
        if len(full):
            keys[full] = mix(np.add.reduceat(mix(values), bounds[full]) + sizes[full].astype(np.uint64))
            small = (values >> np.uint64(32)).astype(np.uint32)
            for i in range(BAND_SIZE * n_bands):
                least = np.minimum.reduceat((small ^ shifts[i]) * factors[i], bounds[full])
                bands[full, i // BAND_SIZE] = mix(bands[full, i // BAND_SIZE] + least + np.uint64(i + 1))
        listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * n_bands)]).astype(np.int32)), pa.array(bands[full].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["key"], batch["row_key"], pa.array(sizes), pa.array(keys.view(np.int64)), listed], ["key", "row_key", "n_shingles", "set_key", "bands"])


class SignatureTree:
    """Shingle sets in order of size; each node holds the OR of its sets' bitmaps and the range of their sizes.

    levels[0] are the sets, and each node of a higher level covers FANOUT nodes below. `slack` is the
    largest number of shingles that share a bit with others of their set.
    """

    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        bitmaps = np.zeros((len(sets), bits), bool)
        for row, values in zip(bitmaps, sets, strict=True):
            row[values & np.uint64(bits - 1)] = True
        sizes = np.array([len(s) for s in sets])
        bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
        self.levels = [(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            below, at = self.levels[-1], np.arange(0, len(self.levels[-1][0]), FANOUT)
            self.levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), below, strict=True)))


def _possible(x: tuple, y: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether any two sets under nodes a and b can reach the similarity, by their sizes and the most shingles they can share."""
    (bits_x, least_x, most_x, slack_x), (bits_y, least_y, most_y, slack_y) = x, y
    sized = (100 * most_x[a] >= percent * least_y[b]) & (100 * most_y[b] >= percent * least_x[a])
    shared = np.bitwise_count(bits_x[a] & bits_y[b]).sum(axis=1, dtype=np.int64) + np.minimum(slack_x[a], slack_y[b])
    return sized & ((100 + percent) * shared >= percent * (least_x[a] + least_y[b]))


def candidates(x: SignatureTree, y: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that may be similar enough, from descending both trees together; for one tree with itself, each pair once."""
    heights = len(x.levels) - 1, len(y.levels) - 1
    stack = [(*heights, np.array([0]), np.array([0]))]
    while stack:
        i, j, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(i, j, a[k : k + PAIRS], b[k : k + PAIRS]) for k in range(0, len(a), PAIRS)]
            continue
        keep = _possible(x.levels[i], y.levels[j], a, b, percent) & ((a <= b) if x is y else True)
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if i == j == 0:
            yield (a[a < b], b[a < b]) if x is y else (a, b)
            continue
        if i >= j or x is y:
            i, (a, b) = i - 1, _children(a, b, len(x.levels[i - 1][0]))
        if j > i:
            j, (b, a) = j - 1, _children(b, a, len(y.levels[j - 1][0]))
        stack.append((i, j, a, b))


def _children(a: np.ndarray, b: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once for every child of its first node."""
    nodes = (a[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    there = nodes < below
    return nodes[there], np.repeat(b, FANOUT)[there]


def links(keys: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by similarity: within one block, or between the blocks 0 and 1."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    bits = 1 << int(np.clip(2 * max(len(s) for s in sets), 256, 1 << 15) - 1).bit_length()
    parts = [order[side[order] == k] for k in np.unique(side)]
    trees = [SignatureTree([sets[i] for i in part], bits) for part in parts]
    group = np.arange(len(sets))
    for a, b in candidates(trees[0], trees[-1], percent):
        a, b = parts[0][a], parts[-1][b]
        while len(a := a[keep := group[a] != group[b]]):
            b = b[keep]
            for i, j in zip(a[:64].tolist(), b[:64].tolist(), strict=True):
                if group[i] != group[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        group[group == group[j]] = group[i]
                        yield int(keys[i]), int(keys[j])
            a, b = a[64:], b[64:]


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell: links between the texts of each cell, one cell at a time."""

    def found(cell: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(cell)
        keys, at = np.unique(rows["set_key"].to_numpy(), return_index=True)  # repeated rows count once
        sets = [s for b in cell for part in slices(b) for v, n in [shingle_sets(part["text"], words)] for s in np.split(v, n[1:-1])]
        pairs = list(links(keys, [sets[i] for i in at], rows["side"].to_numpy()[at], percent)) if len(keys) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)] if len(cells) else []
        for a, b in zip(edges, edges[1:], strict=False):
            if held and held[-1]["cell"][0].as_py() != cells[a]:
                yield found(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield found(held)


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least `percent` / 100 between their sets of word shingles.

    A-Z count as a-z. A text's set holds its distinct runs of `words` words; a shorter text is one shingle,
    and one without words (or null) has none and is linked with nothing. Returns a row for each row: the key,
    `n_shingles`, and `component_id`, the smallest key reachable by links, its own included (rows
    with a null key take part and have the group's smallest key, null if there is none).

    Texts with equal sets are one node. Nodes that share a minimum-hash band form candidate groups,
    which signature trees join exactly. Groups above BLOCK texts are cut into blocks, and each pair of blocks is a
    task of its own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row_key"))
    kind = docs.schema[key].dataType.simpleString()
    signed = written(rows.mapInArrow(lambda b: _signatures(b, words, bands_for(percent)), f"key {kind}, row_key long, n_shingles long, set_key long, bands array<long>"))
    bands = signed.select("set_key", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("z")).where("a != z").select("band", "a")
    groups = components(bands.join(heads, "band").select("a", F.col("set_key").alias("b")))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    nodes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("row_key")).join(groups, F.col("set_key") == F.col("node")).join(sizes, "component")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    cells = (
        rows.join(nodes, "row_key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), (F.col("block") > F.col("other")).cast("int").alias("side"), "set_key", "text")
    )
    linked = components(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda b: _compare(b, words, percent), "a long, b long"))
    named = signed.where("n_shingles > 0").select("key", "n_shingles", "set_key").join(linked, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    alone = signed.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    return named.join(least, "component").select("key", "n_shingles", "component_id").union(alone).withColumnRenamed("key", key)
