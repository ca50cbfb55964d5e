"""Removal of passages that occur more than once in a corpus: texts meet at shared seeds, and matches are extended both ways from there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.words import beside, mix, slices, span_hashes, texts_of, window_hashes, words_of

MIN_WORDS = 35
SEED_WORDS = 8
#: Bits of the set of shared seeds that every task holds (32 MB). A seed whose bit another one has set costs a comparison, no more.
SEED_BITS = 28
#: Windows of one seed that a task holds before it forgets all but one of each kind.
HELD_WINDOWS = 4_000_000

ROW = "seed long, key long, first int, last int, settled boolean, windows binary"


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each count, of that many 64-bit values."""
    offsets = np.concatenate([[0], np.cumsum(counts * 8)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def _twice(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which are a value's first occurrence."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    twice, first = np.zeros(len(values), bool), np.ones(len(values), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    first[order[1:][same]] = False
    return twice, first


def _seeds_of(hashes: np.ndarray, first: np.ndarray, at: np.ndarray, min_words: int) -> np.ndarray:
    """The seed of the window at each word of `at`: the smallest hash of SEED_WORDS words in it, so equal windows have equal seeds."""
    grams_at, found = window_hashes(hashes, first, SEED_WORDS)
    grams = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    grams[grams_at] = found
    return sliding_window_view(grams, min_words - SEED_WORDS + 1).min(axis=1)[at]


def _bit(seeds: np.ndarray) -> np.ndarray:
    return (mix(seeds) >> np.uint64(64 - SEED_BITS)).astype(np.int64)


def shared_seeds(texts: DataFrame, min_words: int) -> np.ndarray:
    """The seeds that texts in two or more slices have, as a set of 2 ** SEED_BITS bits."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            found = texts_of(batch["text"])
            starts, ends, first = words_of(found)
            at = np.flatnonzero(np.repeat(first[1:], np.diff(first)) - np.arange(len(starts)) >= min_words)
            if len(at):
                seeds = _seeds_of(span_hashes(found, starts, ends), first, at, min_words)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(seeds[np.append(True, seeds[1:] != seeds[:-1])]).view(np.int64))], ["seed"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            places = np.unique(_bit(batch["seed"].to_numpy().view(np.uint64)))
            for block in np.unique(places >> 16).tolist():
                blocks.setdefault(block, np.zeros(1 << 16, bool))[places[places >> 16 == block] & 0xFFFF] = True
        packed = [np.packbits(b).tobytes() for b in blocks.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array(packed, pa.binary())], ["block", "bits"])

    twice = texts.select("text").mapInArrow(seeds, "seed long").groupBy("seed").count().where("count > 1")
    out = np.zeros((1 << SEED_BITS - 16, 1 << 13), np.uint8)
    for block, found in twice.select("seed").mapInArrow(bits, "block int, bits binary").toLocalIterator():
        out[block] |= np.frombuffer(found, np.uint8)
    return out.ravel()


def _seed(batches: Iterator[pa.RecordBatch], min_words: int, shared: Broadcast[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with a shared seed, and the hashes of those windows, by which matches are extended.

    A window that occurs several times in the texts at hand is settled here, and only its first occurrence
    carries the hash on. So what many texts share reaches the next step once for each batch.
    """
    for batch in (s for b in batches for s in slices(b)):
        copied, unique = _twice(batch["key"].to_numpy())
        texts = texts_of(batch["text"].filter(pa.array(unique)))
        keys, copied = batch["key"].to_numpy()[unique], copied[unique]
        starts, ends, first = words_of(texts)
        hashes = span_hashes(texts, starts, ends)
        at, windows = window_hashes(hashes, first, min_words)
        if not len(at):
            continue
        seeds = _seeds_of(hashes, first, at, min_words)
        text = np.searchsorted(first, at, "right") - 1
        settled, sent = _twice(windows)
        settled |= copied[text]
        bit = _bit(seeds)
        sent &= (shared.value[bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)
        new = np.ones(len(at), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (np.diff(at) != 1) | (text[1:] != text[:-1]) | (settled[1:] != settled[:-1]) | (sent[1:] != sent[:-1])
        runs = np.flatnonzero(new)
        sizes, sends = np.diff(np.append(runs, len(at))), sent[runs]
        windows = windows[np.repeat(sends, sizes)]
        told = sends | settled[runs]  # the others can match nothing
        runs, sizes, sends = runs[told], sizes[told], sends[told]
        text = text[runs]
        starts_at = (at[runs] - first[text]).astype(np.int32)
        seeds = np.where(sends, seeds[runs], keys[text].view(np.uint64)).view(np.int64)  # rows without hashes go anywhere
        columns = [seeds, keys[text], starts_at, (starts_at + sizes - 1).astype(np.int32), settled[runs]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), _binary(windows, np.where(sends, sizes, 0))], ["seed", "key", "first", "last", "settled", "windows"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by seed: the longest runs of windows that occur elsewhere too.

    A task holds a batch and one seed's rows. Of a seed with more than HELD_WINDOWS windows it keeps one of each kind, so
    that its memory grows with what is different, not with the number of copies.
    """

    def spread(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        """The rows' columns, and for each window its hash, row and place."""
        rows = pa.Table.from_batches(parts).combine_chunks()
        keys, firsts, lasts, settled = (rows[c].to_numpy() for c in ("key", "first", "last", "settled"))
        sizes = pc.binary_length(rows["windows"]).to_numpy() // 8
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + firsts[row]
        return keys, firsts, lasts, settled, np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint64), row, place

    def one_of_each(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, _, _, settled, windows, row, place = spread(parts)
        kinds, at, n = np.unique(windows, return_index=True, return_counts=True)
        seeds = np.full(len(at), parts[-1]["seed"][-1].as_py(), np.int64)
        places = place[at].astype(np.int32)
        columns = [seeds, keys[row[at]], places, places, settled[row[at]] | (n > 1)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), _binary(kinds, np.ones(len(at), np.int64))], parts[0].schema.names)

    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, firsts, lasts, settled, windows, row, place = spread(parts)
        repeated, _ = _twice(windows)
        hit = np.flatnonzero(repeated & ~settled[row])
        edge = np.ones(len(hit) + 1, bool)
        edge[1:-1] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
        edges = np.flatnonzero(edge)
        a, b = hit[edges[:-1]], hit[edges[1:] - 1]
        columns = [(keys, keys[row[a]]), (firsts, place[a]), (lasts, place[b])]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([old[settled], new]).astype(old.dtype)) for old, new in columns], ["key", "first", "last"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            seeds = batch["seed"].to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))  # the last seed's rows may go on in the next batch
            if held and seeds[0] != held[0]["seed"][-1].as_py() or cut:
                yield found([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
            if len(held) > 1 and sum(h["windows"].nbytes for h in held) > 8 * HELD_WINDOWS:
                yield found(held)
                held = [one_of_each(held)]
    if held:
        yield found(held)


def repeated_passages(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The words that repeated windows of `min_words` words cover, as maximal passages.

    Texts are joined on the winnowed seeds that they share. From each shared seed a match extends both ways, window by window, as
    far as the windows' hashes are equal, and neighbouring ones form a passage. Returns `key` (xxhash64 of the text, so equal texts share a row) and `passages`, a sorted array of (first window, last
    window) by their first words. Texts without repeated passages have no row.
    """
    keyed = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_seeds(keyed, min_words))
    seeds = keyed.mapInArrow(lambda batches: _seed(batches, min_words, shared), ROW)
    runs = seeds.repartition("seed").sortWithinPartitions("seed").mapInArrow(_extend, "key long, first int, last int")
    return runs.distinct().groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("passages"))


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        texts = texts_of(batch["text"])
        starts, _, first = words_of(texts)
        passages = batch["passages"]
        text = np.repeat(np.arange(len(passages)), pc.fill_null(pc.list_value_length(passages), 0).to_numpy())
        spans = passages.flatten()
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, first[text] + spans.field("first").to_numpy(), 1)
        np.add.at(depth, first[text] + spans.field("last").to_numpy() + min_words, -1)
        removed = np.cumsum(depth)[:-1] > 0
        keep = np.ones(len(texts.data), bool)
        if len(starts):  # a word goes with the white space after it, up to the next word or the text's end
            goes_on = np.minimum(np.append(starts[1:], len(texts.data)), texts.offsets[1:][np.searchsorted(first, np.arange(len(starts)), "right") - 1])
            edges = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(edges, starts[removed], 1)
            np.add.at(edges, goes_on[removed], -1)
            keep = np.cumsum(edges)[:-1] == 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets].astype(np.int32)
        kept = pa.Array.from_buffers(pa.string(), len(passages), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(texts.data[keep].tobytes())])
        counts = np.concatenate([[0], np.cumsum(removed)])[first]
        yield pa.RecordBatch.from_arrays([batch["row"], kept, pa.array(np.diff(first)), pa.array(np.diff(counts))], ["row", "kept_text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that starts anywhere else too, in the same text or another.

    All occurrences go. Windows are judged on the input, not on what is left. Returns a row for each row: `row`
    (a struct of the other columns, as they are), `kept_text` (what is left, with its white space),
    `n_words` and `n_removed`. A null text counts as empty. Repeated rows are copies of each other, so texts of
    `min_words` words or more vanish from all of them. An empty table gives an empty table.
    """
    row, _ = beside(docs, text)
    joined = docs.select(row.alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("key")).join(repeated_passages(docs, text, min_words), "key", "left").select("row", "text", "passages")
    return joined.mapInArrow(lambda batches: _cut(batches, min_words), f"row {joined.schema['row'].dataType.simpleString()}, kept_text string, n_words long, n_removed long")
