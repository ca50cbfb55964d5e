"""Each corpus operator over the whole tables in a folder, with its result in a compact form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.llm.clusters import cluster_vectors
from eventwide.llm.language import language_filter, predict_language
from eventwide.llm.likelihood import text_likelihood
from eventwide.llm.packing import pack_documents
from eventwide.llm.pages import content_model, main_texts
from eventwide.llm.private import KINDS, private_spans, span_model
from eventwide.llm.quality import quality_columns
from eventwide.llm.repeats import without_repeats
from eventwide.llm.search import top_products
from eventwide.llm.similar import similar_texts
from eventwide.llm.spelling import spelling_variants
from eventwide.llm.tokens import encode_texts, tokenizer_file
from eventwide.llm.toxicity import score_toxicity, toxicity_model
from eventwide.llm.words import WORD_PATTERN

DOCUMENT_END = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in a fold by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text that these decode to."""
    found = encode_texts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts of what the rules find, and all spans."""
    docs = table(spark, folder, "documents")
    ruled = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(ruled, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return private_spans(docs, span_model(docs)).select("row.doc_id", *counts, F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product, for every hundredth vector against all."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without the passages that occur more than once."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2(F.btrim(F.regexp_replace("kept_text", WORD_PATTERN, " ")), 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs, held_out = table(spark, folder, "documents"), in_fold(4, 2)
    return predict_language(docs, language_filter(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum for the ids of each piece."""
    found = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), DOCUMENT_END)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by repetition and by likeness to those labelled as good."""
    found = quality_columns(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts(table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely all documents are under models learned from four fifths of them."""
    return text_likelihood(table(spark, folder, "documents"), ~in_fold(5, 1)).select("doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic all documents are, learned from the labels of three quarters of them."""
    docs, held_out = table(spark, folder, "documents"), in_fold(4, 2)
    model, thresholds = toxicity_model(docs, table(spark, folder, "labels").where(~held_out))
    found = score_toxicity(docs, model, thresholds)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of all documents with the more frequent word that it is a variant of."""
    return spelling_variants(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, and a digest of its centroid."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages, without menus, notices, comments and the like."""
    pages = table(spark, folder, "pages")
    return main_texts(pages, content_model(pages)).select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
