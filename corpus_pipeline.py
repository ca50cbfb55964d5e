"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept, and returns them with the same columns; the
last returns the pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.llm.packing import pack_documents
from eventwide.llm.private import private_spans, span_model
from eventwide.llm.quality import good_texts
from eventwide.llm.queries import DOCUMENT_END
from eventwide.llm.repeats import without_repeats
from eventwide.llm.similar import similar_texts
from eventwide.llm.storage import written
from eventwide.llm.tokens import tokenizer_file
from eventwide.llm.words import with_text


def _changed(rows: DataFrame, docs: DataFrame, new: str) -> DataFrame:
    """The documents with their new text, and its length where they have one."""
    found = with_text(rows, docs, "text", new)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return good_texts(docs, trusted)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep one row: the one with the smallest id, or without an id if none has any.

    Copies are texts that share at least 80 percent of their runs of five words. Rows are numbered in a written table, so
    that repeated rows and rows without an id are told apart.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    placed = written(docs.select(place.alias("place"), F.struct("*").alias("doc")))
    groups = similar_texts(placed.select("place", "doc.text"), "place", words=5, percent=80)
    first = groups.where("place.row = component_id.row").select("place.row")
    return placed.join(first, F.col("place.row") == F.col("row"), "left_semi").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur more than once. A document stays even if nothing of its text does."""
    return _changed(without_repeats(docs), docs, "kept_text")


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kinds in brackets."""
    return _changed(private_spans(docs, span_model(docs)), docs, "masked_text")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), DOCUMENT_END)


STAGES = [("quality rules", keep_good), ("near copies", keep_one_of_each), ("repeated passages", cut_repeats), ("private data", mask_private), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder of tables; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
