"""Quality rules for texts: repetition and length rules, and likeness to trusted texts.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.llm.words import WORD_PATTERN, beside, with_text

SEPARATORS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: Word endings of this many characters stand for the words, so that words never seen before count too.
ENDING_CHARS = 3
BUCKETS = 10_000
#: Trusted documents that the target distribution is fitted on, at most; their ids are broadcast.
TRUSTED_LIMIT = 20_000
#: A hashed n-gram must be this often expected in trusted text before its absence there says much.
PRIOR_COUNT = 5.0
THRESHOLD = -0.25


def words_column(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_PATTERN), "")


def endings(words: Column) -> Column:
    """A hash of each word's last characters."""
    return F.transform(words, lambda w: F.hash(F.substring(w, -ENDING_CHARS, ENDING_CHARS)))


def bigram_buckets(ends: Column) -> Column:
    """A hash bucket for each two neighbouring word endings (the last word is paired with the text's end)."""
    return F.transform(ends, lambda e, i: F.pmod(F.hash(e, F.get(ends, i + 1)), F.lit(BUCKETS)))


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """For each hash bucket, the log of how much likelier its n-grams are in trusted documents than in all.

    All documents are counted. `trusted` holds the keys of trusted documents; at most TRUSTED_LIMIT of
    them, chosen by hash, fit the target distribution. Both are multinomials over BUCKETS buckets.
    """
    ids = trusted.select(F.col(key).alias("trusted_key")).where("trusted_key IS NOT NULL").distinct().orderBy(F.xxhash64("trusted_key"), "trusted_key").limit(TRUSTED_LIMIT)
    counts = (
        docs.select(F.col(key).alias("key"), endings(words_column(F.col(text))).alias("ends"))
        .join(F.broadcast(ids), F.col("key") == F.col("trusted_key"), "left")
        .select(F.col("trusted_key").isNotNull().cast("long").alias("is_trusted"), F.explode(bigram_buckets(F.col("ends"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.sum("is_trusted").alias("target"))
        .collect()
    )
    share = sum(r["target"] for r in counts) / max(1, sum(r["raw"] for r in counts))
    ratios = [0.0] * BUCKETS
    for r in counts:
        ratios[r["bucket"]] = math.log((r["target"] + PRIOR_COUNT) / (r["raw"] * share + PRIOR_COUNT))
    return ratios


def repeated_words(sorted_windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the array of (hash, position) sorted."""
    same = F.filter(sorted_windows, lambda x, i: (x["hash"] == F.get(sorted_windows, i + 1)["hash"]) | ((i > 0) & (x["hash"] == F.get(sorted_windows, F.greatest(i - 1, F.lit(0)))["hash"])))
    return F.array_sort(F.transform(same, lambda x: x["at"]))


def quality_columns(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every whole text.

    Returns a row for each row: `row` (a struct of the other columns, as they are), `text`, `n_words`, `word_chars` (characters in words), `n_symbols`,
    `n_dup_lines` (lines equal to an earlier one), `n_repeat_words` (words in 5-word windows that occur
    twice or more), `base_failed` (under 10 words, or over a fifth of them repeated), `log_ratio` (mean log-likelihood
    ratio of the text's hashed n-grams between trusted text and the whole corpus) and `kept`: not
    `base_failed`, and `log_ratio` at least THRESHOLD. A null text becomes an empty one and so fails. Without
    trusted documents every ratio is 0.
    """
    ratios = F.split(F.lit(",".join(f"{r:.6f}" for r in log_ratios(docs, trusted, key, text))), ",").cast("array<double>")
    value, words, lines = F.col("text"), F.col("words"), F.split("text", "\n")
    lines = F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(SEPARATORS))) > 0)
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, WINDOW))))
    placed = F.transform(F.col("windows"), lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    covered = F.aggregate(F.transform("repeats", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("repeats"), i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, n: a + n)
    buckets = F.col("buckets")
    return (
        docs.select(beside(docs, text)[0].alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumns({"words": words_column(value)})
        .select(
            "row",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(value) - F.length(F.regexp_replace(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            windows.alias("windows"),
            endings(words).alias("ends"),
        )
        .withColumn("buckets", bigram_buckets(F.col("ends")))
        .withColumn("sorted_windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(placed)))
        .withColumn("repeats", F.when(F.col("sorted_windows").isNotNull(), repeated_words(F.col("sorted_windows"))))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .withColumn("log_ratio", F.when(F.size(buckets) > 0, F.aggregate(buckets, F.lit(0.0), lambda a, b: a + F.get(ratios, b)) / F.size(buckets)).otherwise(F.lit(0.0)))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .select("row", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "log_ratio", (~F.col("base_failed") & (F.col("log_ratio") >= THRESHOLD)).alias("kept"))
    )


def good_texts(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that `quality_columns` keeps, with all their columns."""
    # A row number in the condition keeps the optimizer from copying what `kept` is made of into a filter below.
    judged = quality_columns(docs, trusted, key, text).withColumn("place", F.monotonically_increasing_id())
    return with_text(judged.where("kept AND place >= 0"), docs, text, "text")
