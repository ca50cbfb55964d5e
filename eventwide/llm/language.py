"""Language identification with one Bloom filter whose slots hold a bit for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.words import Texts, mix, slices, string_array, texts_of

GRAM_BYTES = 4
#: A language's set holds the n-grams that make up at least this share of its text, so 1 / MIN_SHARE of them at most.
MIN_SHARE = 1e-4
SLOTS = 1 << 18
HASHES = 2

#: Bytes as they count: A-Z as a-z, all else in ASCII that is no letter as a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def grams_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of bytes in each text as integers, without those across texts or of spaces alone, and the text of each."""
    data = _LETTERS[texts.data].astype(np.uint32)
    size = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(size, np.uint32)
    for i in range(GRAM_BYTES):
        grams = (grams << np.uint32(8)) | data[i : i + size]
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    inside = (text[:size] == text[GRAM_BYTES - 1 :]) & (grams != 0x20202020) if size else np.zeros(0, bool)
    return grams[inside], text[:size][inside]


class LanguageFilter:
    """A Bloom filter for many sets at once: a slot's bit l is set if it belongs to an n-gram of language l."""

    def __init__(self, grams: dict[str, np.ndarray]) -> None:
        self.names = sorted(grams)
        self.slots = np.zeros((-(-max(1, len(self.names)) // 64), SLOTS), np.uint64)
        for i, name in enumerate(self.names):
            for at in self.places(grams[name].astype(np.uint32)):
                self.slots[i // 64, at] |= np.uint64(1 << i % 64)
        filled = [np.count_nonzero(self.slots[i // 64] & np.uint64(1 << i % 64)) / SLOTS for i in range(len(self.names))]
        self.false_rate = np.array(filled) ** HASHES

    @staticmethod
    def places(grams: np.ndarray) -> Iterator[np.ndarray]:
        hashed = mix(grams.astype(np.uint64) + np.uint64(1))
        for i in range(HASHES):
            yield (hashed >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)

    def shares(self, texts: Texts) -> np.ndarray:
        """For each text and language, the share of n-grams that the language has, less what false positives give."""
        grams, text = grams_of(texts)
        count = len(texts.offsets) - 1
        places, out = list(self.places(grams)), np.zeros((count, len(self.names)))
        for word, slots in enumerate(self.slots):
            found = slots[places[0]]
            for at in places[1:]:
                found &= slots[at]
            for i in range(64 * word, min(64 * word + 64, len(self.names))):
                out[:, i] = np.bincount(text[(found >> np.uint64(i % 64)) & np.uint64(1) == 1], minlength=count)
        total = np.maximum(1, np.bincount(text, minlength=count))[:, None]
        return np.clip((out / total - self.false_rate) / (1 - self.false_rate), 0, 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        coded = batch["lang"].dictionary_encode()
        texts = texts_of(batch["text"])
        grams, text = grams_of(texts)
        found, counts = np.unique((coded.indices.to_numpy().astype(np.uint64)[text] << np.uint64(32)) | grams, return_counts=True)
        lang = coded.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([lang, pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])


def language_filter(labelled: DataFrame, lang: str = "lang", text: str = "text") -> LanguageFilter:
    """Learn the frequent n-grams of each language from all labelled texts; rows without a language or text don't count."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").where(F.col("n") >= MIN_SHARE * F.col("total")).groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilter({r["lang"]: np.array(r["grams"]) for r in frequent})


def predict_language(docs: DataFrame, model: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every whole text.

    Returns a row for each row: the key as it is, `lang_pred` (`und` for a null text, one without letters, or
    a model without languages; ties go to the first name) and `score`, the language's part of all languages' shares.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            shares = shared.value.shares(texts_of(batch["text"]))
            if not shares.shape[1]:
                best, score = np.zeros(len(shares), int), np.zeros(len(shares))
            else:
                best = shares.argmax(axis=1)
                score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9)
            names = [*shared.value.names, "und"]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["has_letter"], string_array([names[i] for i in best.tolist()]), pa.array(score)], ["key", "has_letter", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), F.col(text).alias("text"))
    found = rows.mapInArrow(predict, f"key {kind}, has_letter boolean, lang_pred string, score double")
    known = F.col("has_letter") & (F.col("lang_pred") != "und")
    return found.select(F.col("key").alias(key), F.when(known, F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(known, F.col("score")).otherwise(0.0).alias("score"))
