"""Structured Streaming over the deal feed.

The feed is read as a file stream with the declared schema. Every
micro-batch is merged into an incremental deal store (see
``tallyboard.plans.deal_store``) by ``foreachBatch``: late rows and
corrections replace older versions, reversals remove pairs, and each
monthly table (category totals, calendar, product counts) takes the signed
changes of the batch, while the performance relation is ranked again for
exactly the teams and months the batch touched. The
stream's checkpoint records which batches ran; a batch replayed after a
stop carries the same id and is either skipped or merged to the same result.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyboard import schemas
from tallyboard.plans.deal_store import Additive, Ranked, merge_batch


def deal_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the feed at ``source`` (a folder of files, or one file)."""
    reader = spark.readStream.schema(schemas.DEALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if path.endswith(".parquet") and not _is_folder(spark, path):
        parent, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def run_deal_stream(spark: SparkSession, source: str, store_dir: str,
                    tables: Mapping[str, Additive | Ranked] | None = None,
                    checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                    processing_time: str | None = None):
    """Merge the feed into the store until it is drained (or keep running on a timer).

    Without ``processing_time`` the query processes everything available
    and stops; with it, the query keeps running and is returned to the caller.
    """
    stream = deal_stream(spark, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, store_dir, batch, f"stream-{batch_id:010d}", tables)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint or f"{store_dir}/_checkpoint"))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
