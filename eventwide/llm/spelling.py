"""Grouping of spelling variants: words one edit apart, the rarer pointing to the more frequent."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.storage import written
from eventwide.llm.words import Texts, slices, texts_of, words_of

MIN_LETTERS, MIN_COUNT = 5, 3
#: One run in so many loses a letter, chosen by a checksum of the text's key and the run.
DAMAGED = 97
#: Words of one block that a task compares with as many others, and words whose products are taken at once.
BLOCK, STRIP = 2048, 512
#: Distinct words that a task sums up before it hands them on.
HELD = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True  # in UTF-8, U+00C0 to U+00FF are 0xC3 and one more byte
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)
#: The place of each Latin-1 letter in a vector of letter counts.
_PLACE = np.full(256, 90)
_PLACE[[*range(97, 123), *range(192, 256)]] = np.arange(90)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte span, carried on from the one given for it in `before`."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    starts, sizes, out = starts[order], sizes[order], ~before[order].astype(np.uint32)
    for k in range(min(64, int(sizes[0]) if len(sizes) else 0)):
        n = int(np.searchsorted(-sizes, -k, "left"))  # those longer than k bytes
        out[:n] = _CRC[(out[:n] ^ data[starts[:n] + k]) & 255] ^ (out[:n] >> 8)
    out = ~out
    for i in range(int(np.searchsorted(-sizes, -64, "left"))):
        out[i] = zlib.crc32(data[starts[i] + 64 : starts[i] + sizes[i]].tobytes(), int(out[i]))
    back = np.empty_like(out)
    back[order] = out
    return back


def _words(batch: pa.RecordBatch, damaged: int) -> pa.Array:
    """All words of some texts in lower case, some of them with a letter less."""
    texts = texts_of(batch["text"])
    data = _FOLD[texts.data]
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    starts, ends, first = words_of(Texts(data, texts.offsets), inside)
    letters = np.concatenate([[0], np.cumsum(data != 0xC3)])
    letters = letters[ends] - letters[starts]
    long = letters >= MIN_LETTERS
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))[long]
    starts, ends, letters = starts[long], ends[long], letters[long]
    keys = np.array([zlib.crc32(f"{'' if k is None else k}:".encode()) for k in batch["key"].to_pylist()], np.uint32)
    sums = checksums(data, starts, ends, keys[text])
    hit = sums % damaged == 0
    cut = []
    for a, b, n, h in zip(starts[hit].tolist(), ends[hit].tolist(), letters[hit].tolist(), sums[hit].tolist(), strict=True):
        if n > MIN_LETTERS:
            word = data[a:b].tobytes().decode()
            cut.append(word[: h % n] + word[h % n + 1 :])
    starts, ends = starts[~hit], ends[~hit]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    kept = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    whole = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(kept.tobytes())])
    return pa.concat_arrays([whole, pa.array(cut, pa.large_string())])


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", damaged: int = DAMAGED, most: int = HELD) -> DataFrame:
    """(word, n) of all words with at least MIN_LETTERS letters, summed in each task over `most` rows or so before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in (s for b in batches for s in slices(b)):
            found = _words(batch, damaged).value_counts()
            held.append(pa.table({"word": found.field("values").cast(pa.string()), "n": found.field("counts")}))
            if sum(map(len, held)) > most:
                held = [summed(held)]
                if len(held[0]) > most // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from summed(held).to_batches()

    def summed(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: list[str], cell: np.ndarray, short: np.ndarray, side: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of words one edit apart, from the products of their letter counts.

    One edit changes the counts by a squared distance of at most two, which |a|^2 + |b|^2 - 2ab gives for
    a whole block at once. Pairs are sought within a `cell`, whose words have the length `short` or one
    letter more. `side` tells its two halves apart where it compares two blocks (-1: one block with itself). In cells of
    words with the same ending, pairs that also begin alike are left out: their own cell has them.
    """
    coded = [w.encode("latin-1") for w in words]
    sizes = np.array([len(w) for w in coded])
    flat = np.frombuffer(b"".join(coded), np.uint8)
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * 90 + _PLACE[flat], minlength=len(words) * 90).reshape(-1, 90)
    counts = counts.astype(np.float32 if sizes.max() < 2000 else np.float64)  # whole numbers stay exact
    squares = (counts**2).sum(axis=1)
    grid = np.zeros((len(words), int(sizes.max()) + 1), np.uint8)
    grid[np.arange(grid.shape[1]) < sizes[:, None]] = flat
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(words), STRIP):
        rows = slice(at, at + STRIP)
        close = squares[rows, None] + squares[None] - 2 * (counts[rows] @ counts.T) <= 2
        close &= (cell[rows, None] == cell[None]) & (sizes[rows, None] == short[rows, None])  # the first is a short one
        a, b = np.nonzero(close)
        a += at
        keep = ((sizes[a] < sizes[b]) | (a < b)) & ((side[a] != side[b]) | (side[a] < 0))
        a, b = a[keep], b[keep]
        step = max(1, (1 << 24) // grid.shape[1])
        for k in range(0, len(a), step):
            i, j = a[k : k + step], b[k : k + step]
            x, y = grid[i], grid[j]
            differ = x != y
            same = differ.argmax(axis=1)  # how many letters both begin with
            moved = (x[:, :-1] != y[:, 1:]) & (np.arange(grid.shape[1] - 1) >= same[:, None])
            near = np.where(sizes[i] == sizes[j], differ.sum(axis=1) == 1, ~moved.any(axis=1))
            near &= ~suffix[i] | (same < short[i] // 2)
            out.append((i[near], j[near]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell: each near pair both ways. Small cells are compared together, large ones alone."""

    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        a, b = near_pairs(rows["word"].to_pylist(), *(rows[c].to_numpy() for c in ("cell", "short", "side", "suffix")))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.RecordBatch.from_arrays([*(rows[c].take(pa.array(i)).combine_chunks() for c, i in (("word", a), ("word", b), ("n", b)))], ["word", "other", "other_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)] if len(cells) else []
        for a, b in zip(edges, edges[1:], strict=False):
            if held and held[-1]["cell"][-1].as_py() != cells[a] and sum(map(len, held)) >= STRIP:
                yield found(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield found(held)


def _cells(words: DataFrame) -> DataFrame:
    """Where words can meet a near one: with words of their length or one more that share their first or last half.

    One edit leaves a half as it is. A half that more than BLOCK words share is cut into blocks, and each pair of
    blocks is a cell of its own.
    """
    size = F.length("word")

    def halves(short: F.Column) -> list[F.Column]:
        half = (short / 2).cast("int")
        ends = (F.lit(False), F.substring("word", F.lit(1), half)), (F.lit(True), F.right("word", short - half))
        return [F.struct(suffix.alias("suffix"), short.alias("short"), F.xxhash64(suffix, short, part).alias("half")) for suffix, part in ends]

    spread = written(words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("at")).select("word", "n", "at.*"))
    blocks = spread.groupBy("half").agg(F.count("*").alias("rows")).where("rows > 1").select("half", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    paired = spread.join(blocks, "half").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") > F.col("other")).cast("int"))
    return paired.select(F.xxhash64("half", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "short", side.alias("side"), "suffix", "word", "n")


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text", damaged: int = DAMAGED) -> DataFrame:
    """Find for each word the more frequent word that it is a variant of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z. One run in about `damaged` loses a letter first (its
    checksum with the text's key decides which), as a test of finding it again. Words of at least MIN_LETTERS letters and MIN_COUNT occurrences
    count. Two are near if one inserted, deleted or replaced letter separates them.

    Returns `word`, `n`, `n_near` (near words), `form` (the near word with the most occurrences, of equal ones the first by
    code points, if it has at least twice the word's; else null), `form_n`, and `root`, the end of the chain of forms (the word
    itself without one). Null and empty texts have no words, a null key counts as an empty one, and repeated rows count each time.
    """
    words = written(word_counts(docs, key, text, damaged).where(F.col("n") >= MIN_COUNT))
    pairs = _cells(words).repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare, "word string, other string, other_n long")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    clear = -F.col("best.less") >= 2 * F.col("n")
    found = written(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, F.col("best.other")).alias("form"), F.when(clear, -F.col("best.less")).alias("form_n")))
    # Counts double at each step of a chain, so a few rounds that double the steps reach the end of every one.
    ends = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps, longest = 1, (found.agg(F.max("n")).first()[0] or 1).bit_length()
    while steps < longest:
        ends = written(ends.join(ends.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
