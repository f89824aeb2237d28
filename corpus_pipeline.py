"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the step before it kept,
and the folder with the input tables. ``run`` writes every result to the shared folder and reads it again for
the next step, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.language import UNDETERMINED, identify_languages, train_language_model
from cohortkit.llm.mixing import mix_sources
from cohortkit.llm.packing import pack
from cohortkit.llm.queries import default_tokenizer, table
from cohortkit.llm.repeats import remove_repeats
from cohortkit.llm.simhash import drop_near_duplicates
from cohortkit.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which no language can be named.

    An uncertain answer is no reason to drop one: very short and mixed texts are often good. The model learns from the
    documents' own column ``lang``; where that names no language at all, nothing can be told and all of them stay.
    Null and empty texts have no language; repeated rows are judged alike.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model, name="predicted language", score="certainty")
    return found.where(F.col("predicted language") != UNDETERMINED).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose SimHashes lie within 4 bits."""
    return drop_near_duplicates(docs, radius=4, shingle=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every 200-byte string that occurs more than once out of the texts.

    Characters of which only some bytes were cut go whole.
    """
    done = remove_repeats(docs, length=200, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return done.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources count by the square root of their size, and shuffle them."""
    return mix_sources(docs, flatten=0.5, copy_col=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of length 2048, one row for each piece of a document."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
