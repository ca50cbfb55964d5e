"""Training sequences of a fixed capacity, packed from the token ids of documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventwide.llm.tokens import PieceCache, after_letters, is_plain, plain_ids
from eventwide.llm.words import IS_SPACE, Texts, slices, texts_of

CAPACITY = 2048
#: What remains of a document below this length is not cut further.
SMALLEST_CUT = 64
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_WIDE_SPACE_LEADS = np.zeros(256, bool)  # first bytes of the characters that are white space beyond ASCII
_WIDE_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_NOT_TEXT = IS_SPACE.copy()
_NOT_TEXT[0x1C:0x20] = True


def piece_starts(texts: Texts) -> np.ndarray:
    """Where texts can be cut so that byte-level pre-tokenizers give the same tokens: at each text's start, and
    before a single space or newline between two characters that are not white space, and before a mark after a letter."""
    data, n = texts.data, len(texts.data)
    cut = np.zeros(n, bool)
    if n > 2:
        spaces = np.flatnonzero((data[1:-1] == 32) | (data[1:-1] == 10)) + 1
        before, after = data[spaces - 1], data[spaces + 1]
        wide = (before >= 0x80) & (_WIDE_SPACE_LEADS[data[np.maximum(spaces - 2, 0)]] | _WIDE_SPACE_LEADS[data[np.maximum(spaces - 3, 0)]])
        cut[spaces[~(_NOT_TEXT[before] | _NOT_TEXT[after] | _WIDE_SPACE_LEADS[after] | wide)]] = True
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    for shift in (0, -1):  # a space at a text's first or last byte isn't between two characters
        cut[(texts.offsets[1:-1] + shift)[(texts.offsets[1:-1] + shift < n) & (texts.offsets[1:-1] + shift >= 0)]] = False
    cut[after_letters(data)] = True
    cut[edges] = True
    return np.flatnonzero(cut)


@cache
def _encoder(path: str) -> PieceCache:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain = plain_ids(tokenizer)

    def encode(pieces: list[str]) -> Iterator[list[int]]:
        whole = iter(tokenizer.encode_batch_fast([p for p in pieces if not is_plain(p.removeprefix(" "))], add_special_tokens=False))
        return (plain(p) if is_plain(p.removeprefix(" ")) else next(whole).ids for p in pieces)

    return PieceCache(encode)


class HarmonicPacker:
    """Packs documents into sequences of at most `capacity` tokens.

    A document gives full sequences first. The rest is cut into halves, quarters ... of the capacity down
    to `SMALLEST_CUT`, and a last piece below that. A piece longer than capacity / (k + 1) and at most
    capacity / k is of class k, and exactly k pieces of a class fill a sequence. Halves, quarters and so on fill
    theirs completely; other sequences stay short by less than one piece. What the classes hold at the end is
    laid end to end and cut at the capacity, and the tail is cut into sequences whose lengths are powers
    of two.
    """

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.classes: dict[int, list[tuple]] = defaultdict(list)

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        start, total, cut = 0, len(ids), self.capacity
        while start < total:
            while cut > total - start and cut > SMALLEST_CUT:
                cut //= 2
            piece = (key, start, ids[start : start + cut] if cut <= total - start else ids[start:], total)
            start += len(piece[2])
            pieces = self.classes[k := self.capacity // len(piece[2])]
            pieces.append(piece)
            if len(pieces) == k:
                yield from self.sequence(self.classes.pop(k))

    def finish(self) -> Iterator[tuple]:
        pieces = [p for k in sorted(self.classes) for p in self.classes[k]]
        left = sum(len(p[2]) for p in pieces)
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            taken = []
            while room:
                key, start, ids, total = pieces.pop(0)
                if len(ids) > room:
                    pieces.insert(0, (key, start + room, ids[room:], total))
                taken.append((key, start, ids[:room], total))
                room -= len(taken[-1][2])
            yield from self.sequence(taken)
            left -= size


def pack_documents(docs: DataFrame, path: str, end_id: int, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Encode every whole text with the byte-level tokenizer file `path`, end it with `end_id`, and pack all ids.

    Each task packs the documents that it reads, without a shuffle. Returns a row for each piece of a
    document: the key (as it is, null and repeated keys too), `start` (ids of the document before the piece), `length`,
    `ids` (little-endian 32-bit), `doc_tokens`, `sequence_id` and `offset` in the sequence. Each id lies in
    exactly one piece. A null or empty text is its end id alone; an empty table gives an empty table.
    capacity: a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(path), HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        keys = pa.array([])

        def out(rows: list[tuple]) -> pa.RecordBatch:
            cols = list(zip(*rows, strict=True))
            types = [keys.type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types, strict=True)], ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in (s for b in batches for s in slices(b)):
            keys, found = batch["key"], texts_of(batch["text"])
            starts = piece_starts(found)
            ids, offsets = encoder.flat(encoder.slots_of(found, starts, np.append(starts[1:], len(found.data))))
            bounds = offsets[np.searchsorted(starts, found.offsets)]
            if rows := [row for k, a, b in zip(keys.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) for row in packer.add(k, np.append(ids[a:b], np.int32(end_id)))]:
                yield out(rows)
        if rows := list(packer.finish()):
            yield out(rows)

    return docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text").mapInArrow(pack, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)
