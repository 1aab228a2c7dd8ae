"""Turn raw documents into packed training sequences.

Each stage takes all that the stage before kept.  Stages return the columns of
``documents``, but for the last, which returns each token piece and its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.decontaminate import benchmark_phrases, contamination_columns
from cinelake.llm.language import fit_language_model, language_column
from cinelake.llm.near_duplicates import keep_one_of_each
from cinelake.llm.packing import pack_documents
from cinelake.llm.secrets import redacted_column
from cinelake.llm.storage import store
from cinelake.llm.tokenizer import vocabulary_path

#: A language must be at least this certain.
LEAST_CERTAIN = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the model knows."""
    found = language_column(spark, fit_language_model(docs))
    return docs.withColumn("_found", found).where(
        (F.col("_found.lang") != "und") & (F.col("_found.score") >= LEAST_CERTAIN)).drop("_found")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold phrases of the benchmark."""
    for found in contamination_columns(spark, benchmark_phrases(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))):
        docs = docs.withColumn("_found", found).where(F.size("_found.spans") == 0).drop("_found")
    return docs


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    clean = docs.withColumn("text", redacted_column(spark, vocabulary_path("byte_bpe_50k.tiktoken")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
