"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode a corpus.

Each stage works on everything that the one before it kept. Results are written
to the shared folder as Parquet and read again, so a lost executor never costs
more than the running stage. The last stage returns tokens; all others return
the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import bpe, decontamination, language_id, line_dedup, simhash_dedup
from tallyboard.llm.tables import prepare, read
from tallyboard.session import run_folder


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts without letters and those unlike every language of the corpus."""
    prepare(spark)
    return language_id.in_known_language(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sites share out of all documents but the first."""
    prepare(spark)
    return line_dedup.remove_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    prepare(spark)
    return simhash_dedup.keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, token_ids, lossless``: every document ready for training.

    ``lossless`` tells whether decoding the tokens gives the text again.
    """
    prepare(spark)
    encoded = bpe.encode(docs, bpe.vocabulary_path(), keep=("lang", "source", "text"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids",
                          (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("language_id", in_known_languages),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
