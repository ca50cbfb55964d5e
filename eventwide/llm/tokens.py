"""Token ids of whole texts, by the `tokenizers` library, with each distinct piece of text encoded once.

`encode_texts` splits texts at white space, which its tokenizers drop. What stays unsplit and is long
is encoded by tree concatenation (`TreeEncoder`).
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventwide.llm.words import Texts, slices, span_hashes, string_array, texts_of, words_of

#: Characters of unsplit text from which halves are encoded on their own.
LEAF_CHARS = 256
#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 600_000

_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level tokenizers write a printable byte as its own Latin-1 character, the others as U+0100 onwards.
BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}

_ASCII = np.array([chr(b) if b < 128 else "" for b in range(256)])
_LETTER = np.char.isalpha(_ASCII)
#: Marks that end a run of letters for every tokenizer here; those of contractions and special tokens are left out.
_MARK = np.isin(_ASCII, list('!"#$%&()*+,-./:;=?@[]^_`{}~'))


def after_letters(data: np.ndarray) -> np.ndarray:
    """Positions of marks that follow an ASCII letter: texts can be cut before them, with the same tokens."""
    return np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1


def is_plain(word: str) -> bool:
    """Whether a word is Latin-1 letters alone, which no tokenizer splits further or normalises beyond case."""
    return word.isalpha() and max(word) <= "\xff"


def plain_ids(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Token ids of an unsplit piece straight from the tokenizer's model."""
    tokenize = tokenizer.model.tokenize
    return lambda piece: [t.id for t in tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class PieceCache:
    """Token ids of distinct text pieces by their hashes, and the way from pieces back to flat id arrays."""

    def __init__(self, encode: Callable[[list[str]], Iterator[list[int]]]) -> None:
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.offsets = array("i"), array("q", [0])

    def slots_of(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False, exact: np.ndarray | None = None) -> np.ndarray:
        """The slot of each piece; pieces not seen before are encoded. `exact` lists those whose case counts even with fold_case."""
        if len(self.slots) > REMEMBERED:
            self.clear()
        found = span_hashes(texts, starts, ends, fold_case)
        if exact is not None and len(exact):
            found[exact] = span_hashes(texts, starts[exact], ends[exact])
        coded = pa.array(found).dictionary_encode()
        codes, hashes = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        slots = np.fromiter((self.slots.get(h, -1) for h in hashes), np.int64, len(hashes))
        if len(new := np.flatnonzero(slots < 0)):
            where = np.empty(len(hashes), np.int64)
            where[codes] = np.arange(len(codes))
            data = texts.data.tobytes()
            pieces = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)]
            for i, ids in zip(new.tolist(), self.encode(pieces), strict=True):
                slots[i] = self.slots[hashes[i]] = len(self.offsets) - 1
                self.ids.extend(ids)
                self.offsets.append(len(self.ids))
        return slots[codes]

    def flat(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and where each piece ends (with a leading 0)."""
        offsets = np.frombuffer(self.offsets, np.int64)
        sizes = (offsets[1:] - offsets[:-1])[slots] if len(slots) else np.zeros(0, np.int64)
        ends = np.zeros(len(slots) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        if not ends[-1]:
            return np.zeros(0, np.int32), ends
        return np.frombuffer(self.ids, np.int32)[np.repeat(offsets[slots] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class TreeEncoder:
    """Encodes text pieces as a tokenizer does; long unsplit ones as a tree of halves.

    The leaves of a tree are encoded in one parallel call. Two neighbours are then joined by encoding a
    window around the join anew: first the last token on the left and the first on the right, then
    twice as many, until the window begins with the left side's own token and ends with the right
    side's. In byte-pair encoding a token sequence is right exactly if each two neighbouring tokens are
    right by themselves, so that agreement makes the joined sequence equal to encoding all at once.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS) -> None:
        self.whole, self.leaf_chars = Tokenizer.from_file(path), leaf_chars
        self.whole.no_truncation()
        self.whole.no_padding()
        spec = json.loads(Path(path).read_text())
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        bare = {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "decoder": None, "added_tokens": []}
        self.closing = Tokenizer.from_str(json.dumps(spec | bare))  # for text up to a word's end
        self.open = Tokenizer.from_str(json.dumps(spec | bare | {"model": spec["model"] | {"end_of_word_suffix": None}}))

    def __call__(self, pieces: list[str]) -> Iterator[list[int]]:
        plain, whole = plain_ids(self.whole), {p: None for p in pieces if len(p) <= self.leaf_chars and not is_plain(p)}
        whole = dict(zip(whole, self.whole.encode_batch_fast(list(whole), add_special_tokens=False), strict=True))
        for piece in pieces:
            yield self.long(piece) if len(piece) > self.leaf_chars else whole[piece].ids if piece in whole else plain(piece.lower())

    def long(self, piece: str) -> list[int]:
        out: list[int] = []
        for part in self.split.split(piece) if self.split else [piece]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                normal = self.whole.normalizer.normalize_str(part) if self.whole.normalizer else part
                for unsplit, _ in self.whole.pre_tokenizer.pre_tokenize_str(normal):
                    out += [i for _, i in self.tree(unsplit)]
        return out

    def encoded(self, text: str, spans: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """(start, id) of the tokens of each span."""
        closes = [b == len(text) for _, b in spans]
        runs = {c: iter(t.encode_batch([text[a:b] for (a, b), x in zip(spans, closes, strict=True) if x == c], add_special_tokens=False)) for c, t in ((True, self.closing), (False, self.open))}
        out = []
        for (a, _), c in zip(spans, closes, strict=True):
            e = next(runs[c])
            out.append([(a + start, i) for (start, _), i in zip(e.offsets, e.ids, strict=True)])
        return out

    def tree(self, text: str) -> list[tuple[int, int]]:
        cuts = [0, len(text)]
        while max(np.diff(cuts)) > self.leaf_chars:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:], strict=False))})
        spans = list(zip(cuts, cuts[1:], strict=False))
        nodes = [(a, b, tokens) for (a, b), tokens in zip(spans, self.encoded(text, spans), strict=True)]
        while len(nodes) > 1:
            nodes = [(x[0], y[0][1], self.join(text, x, y[0])) if y else x for x, y in ((nodes[i], nodes[i + 1 : i + 2]) for i in range(0, len(nodes), 2))]
        return nodes[0][2]

    def join(self, text: str, x: tuple, y: tuple) -> list[tuple[int, int]]:
        left, right, size = x[2], y[2], 1
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            [window] = self.encoded(text, [(left[a][0], right[b][0] if b < len(right) else y[1])])
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            size *= 2


def may_hold(data: np.ndarray, starts: np.ndarray, names: list[str]) -> np.ndarray:
    """The pieces that hold the first two bytes of any of the names, in order."""
    found = [np.flatnonzero((data[:-1] == a) & (data[1:] == b)) for a, b in {tuple(n.encode()[:2]) for n in names if len(n) > 1}]
    return np.unique(np.searchsorted(starts, np.concatenate([np.zeros(0, np.int64), *found]), "right") - 1)


@cache
def _word_encoder(path: str, leaf_chars: int) -> tuple[PieceCache, list[str]]:
    tree = TreeEncoder(path, leaf_chars)
    names = tree.whole.get_vocab(with_added_tokens=True)
    tokens = [""] * (max(names.values()) + 1)
    for token, i in names.items():
        tokens[i] = token
    return PieceCache(tree), tokens


def encode_texts(texts: DataFrame, path: str, key: str = "doc_id", text: str = "text", leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    path: a lower-casing tokenizer that drops white space and has no decoder, so that decoded text is its
    tokens joined by spaces. Special tokens are not added; their names inside a text are recognised.
    Returns a row for each row: the key as it is (null or repeated keys too), `ids` array<int> and
    `decoded` string. A null or empty text has no ids. An empty table gives an empty table.
    """
    kind = texts.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache_, tokens = _word_encoder(path, leaf_chars)
        for batch in (s for b in batches for s in slices(b)):
            found = texts_of(batch["text"])
            starts, ends, _ = words_of(found)
            if len(marks := after_letters(found.data)):
                marks = marks[~np.isin(marks, starts)]  # one that begins a text is the start of a word already
                starts, ends = np.sort(np.append(starts, marks)), np.sort(np.append(ends, marks))
            special = may_hold(found.data, starts, list(cache_.encode.special))  # special tokens are told apart by case
            ids, offsets = cache_.flat(cache_.slots_of(found, starts, ends, fold_case=True, exact=special))
            bounds = offsets[np.searchsorted(starts, found.offsets)]
            listed = list(map(tokens.__getitem__, ids.tolist()))
            decoded = [" ".join(listed[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), string_array(decoded)], ["key", "ids", "decoded"])

    return texts.selectExpr(f"`{key}` AS key", f"`{text}` AS text").mapInArrow(encode, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
