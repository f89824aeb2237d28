"""The operators applied to whole tables: one function of ``(spark, root)`` each.

``root`` is the folder that holds the tables as ``<name>.parquet``. Every function reads all rows and
whole texts; its parameters are the ones meant for production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.bytepairs import decode_ids, encode_texts
from cohortkit.llm.language import identify_languages, train_language_model
from cohortkit.llm.mixing import mix_sources
from cohortkit.llm.neighbours import nearest_neighbours
from cohortkit.llm.packing import pack
from cohortkit.llm.pages import extract_main_text, fit_page_model, labelled_pages
from cohortkit.llm.quality import quality_verdicts
from cohortkit.llm.repeats import remove_repeats
from cohortkit.llm.sampling import remainder
from cohortkit.llm.simhash import near_duplicates
from cohortkit.llm.toxicity import DECISION, score_toxicity, train_toxicity_model
from cohortkit.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_ranks() -> str:
    """The ranks of the vocabulary for many languages in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of byte-pair tokens, with digests of their ids and of the bytes they stand for."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, default_ranks()).drop("text"), default_ranks())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack(table(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash over four-word shingles and the smallest id linked to it within 4 bits."""
    found = near_duplicates(table(spark, root, "documents"), radius=4, shingle=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def quality_filtered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts that describe each document's quality, and whether it is kept.

    Documents under 20 words, or with over 30 % of their words in repeated eight-word runs, fail at once.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = quality_verdicts(table(spark, root, "documents"), table(spark, root, "labels"), base)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, by a model that learns from three quarters of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    fold = remainder("doc_id", 4)
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity_model(docs, labels.where(fold != 2)), name="score")
    return scored.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, by a model that learns from four fifths of the documents."""
    docs = table(spark, root, "documents")
    fold = remainder("doc_id", 5)
    model = train_language_model(docs.where(fold != 0).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model, name="lang_pred", score="score")
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, by a model trained on marked pages."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_page_model(labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated so that sources count by the square root of their size, in random order."""
    return mix_sources(table(spark, root, "documents"), flatten=0.5)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by cosine to every vector whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, factor=1.0)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs, length=200).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.col("n_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
