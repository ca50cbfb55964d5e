"""Words, windows and their 64-bit hashes, computed with numpy over whole Arrow string columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
A hash is a polynomial over the bytes (or over the words of a window) modulo 2**64, so prefix sums give
the hash of any span at once. Equal spans have equal hashes everywhere; two different spans share one
with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes handled at once, which bounds the memory of the numpy steps (a longer text goes alone).
SLICE_BYTES = 2 << 20
WORD_PATTERN = r"[ \t-\r]+"  # what separates words, for Spark's split and regexp functions

_BYTE_VALUES = np.random.default_rng(20).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
#: Values that are hashed at once.
BLOCK = 1 << 16
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@cache
def _powers(base: int) -> np.ndarray:
    """base**0 ... base**(BLOCK - 1) modulo 2**64."""
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo 2**64, from two small tables."""
    low = _powers(base)[exponents % BLOCK]
    if not len(exponents) or exponents[-1] < BLOCK:  # they ascend
        return low
    return low * _powers(pow(base, BLOCK, 1 << 64))[exponents // BLOCK]


def _sums(size: int, values: Callable[[int, int], np.ndarray], bounds: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
    """For each ascending array of positions, the sum of value * base ** place before each position.

    The `size` values are read block by block, so the memory doesn't grow with them.
    """
    out, total = [np.zeros(len(b), np.uint64) for b in bounds], np.zeros(1, np.uint64)
    for a in range(0, size, BLOCK):
        z = min(size, a + BLOCK)
        sums = np.empty(z - a + 1, np.uint64)
        sums[0] = 0
        np.cumsum(values(a, z) * _powers(_BASE)[: z - a], out=sums[1:])
        sums *= _power(_BASE, np.array([a]))
        sums += total
        for found, at in zip(out, bounds, strict=True):
            i, j = np.searchsorted(at, [a, z + (z == size)])
            found[i:j] = sums[at[i:j] - a]
        total = sums[-1:]
    return iter(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class Texts(NamedTuple):
    """The bytes of some texts laid end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of some texts: byte spans, and the first word of each text (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into ones of at most SLICE_BYTES of text, or of one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def texts_of(column: pa.Array) -> Texts:
    """The bytes behind a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def words_of(texts: Texts, inside: np.ndarray | None = None) -> Words:
    """The words of each text; `inside` marks the bytes that belong to words, by default all but white space."""
    data, offsets = texts
    inside = ~IS_SPACE[data] if inside is None else inside
    edge = np.zeros(len(data) + 1, bool)  # no word goes on from one text to the next
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of each byte span, in order; fold_case reads A-Z as a-z."""
    values = _BYTE_VALUES[_FOLD] if fold_case else _BYTE_VALUES
    before, after = _sums(len(texts.data), lambda a, z: values[texts.data[a:z]], (starts, ends))
    return mix((after - before) * _power(_INVERSE, starts))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of `size` words within one text: the index of its first word, and the hash."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))  # words from here to the text's end
    at = np.flatnonzero(left >= size)
    before, after = _sums(len(hashes), lambda a, z: hashes[a:z], (at, at + size))
    return at, mix((after - before) * _power(_INVERSE, at))


def counts_of(at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of the sorted word indices `at` lie in each text."""
    return np.diff(np.searchsorted(at, first))


def beside(docs: DataFrame, text: str) -> tuple[Column, list[str]]:
    """All columns but the text as one struct, which no new column's name can clash with, and their names."""
    names = [c for c in docs.columns if c != text]
    return F.struct(*(F.col(f"`{c}`") for c in names)), names


def with_text(rows: DataFrame, like: DataFrame, text: str, new: str) -> DataFrame:
    """From rows with a struct `row` and a new text: the columns of `like`, with that text in place of its own."""
    return rows.select(*(F.col(new if c == text else f"row.`{c}`").alias(c) for c in like.columns))


def string_array(values: list[str]) -> pa.Array:
    return pa.array(values, pa.string())
