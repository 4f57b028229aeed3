"""Removal of boilerplate lines that spread over many sites.

How many distinct sites carry a line is first estimated from HyperLogLog
sketches, which merge by aggregation however often the line occurs. Only
lines whose estimate lies within the sketch's error of the threshold are
counted exactly. A line on ``min_sites`` sites or more stays in the first
document that has it and is taken out of all others, so no text is lost
from the corpus as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import free_name, read

MIN_SITES = 10
SKETCH_BITS = 10


def _line_hash(line):
    return F.xxhash64(F.trim(line))


def _line_sites(docs: DataFrame) -> DataFrame:
    """``line, site, doc_id``, once for each of a document's distinct lines that are not blank."""
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_hash))
    return docs.select(F.explode(lines).alias("line"), F.xxhash64("source").alias("site"),
                       F.col("source").isNotNull().alias("known"), "doc_id")


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, first_doc``: hashes of the lines found on ``min_sites`` distinct sites or more.

    Needs columns ``doc_id``, ``text`` and ``source``. Rows without a source add no site.
    """
    lines = _line_sites(docs)
    site = F.when(F.col("known"), F.col("site"))
    estimated = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("first_doc")).checkpoint(eager=True)
    margin = math.ceil(min_sites * 4 / math.sqrt(2 ** SKETCH_BITS)) + 1
    near = F.abs(F.col("sites") - min_sites) <= margin
    # One row for each line and site before the join, so a line in very many documents stays small.
    exact = (lines.filter("known").select("line", "site").distinct()
             .join(estimated.filter(near).select("line", "first_doc"), "line")
             .groupBy("line").agg(F.count(F.lit(1)).alias("sites"), F.min("first_doc").alias("first_doc")))
    return (estimated.filter(~near).unionByName(exact)
            .filter(F.col("sites") >= min_sites).select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all rows and other columns stay.

    A NULL text stays NULL and a text of boilerplate only becomes empty. Rows
    without a ``doc_id`` stay as they are. ``n_chars``, if there, follows the
    new text. Rows that share a ``doc_id`` lose the same lines.
    """
    own = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"), F.col("source").alias("source"))
    drop, owner = free_name("drop_lines", docs), free_name("drop_owner", docs)
    dropped = (_line_sites(own).join(boilerplate_lines(own, min_sites), "line")
               .filter(F.col("doc_id") > F.col("first_doc"))
               .groupBy("doc_id").agg(F.collect_set("line").alias(drop))
               .withColumnRenamed("doc_id", owner))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(F.col(drop), _line_hash(x))), "\n")
    joined = docs.join(dropped, F.col("doc_id") == F.col(owner), "left")
    changed = joined.withColumn("text", F.when(F.col(drop).isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(drop).isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return changed.select(*docs.columns)


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    return remove_boilerplate(read(spark, tables_dir, "documents"))
