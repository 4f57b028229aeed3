"""Shared stores are built once per set of input files and rebuilt when the files change."""

import os
import tempfile

from pyspark.sql import functions as F

import fixtures as fx
from tallyboard.session import fit_tasks
from tallyboard.sources import file_index, store


def test_store_is_built_once_per_input_fingerprint(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = os.path.join(work, "feed")
    spark.range(5).write.parquet(feed)
    builds = []

    def build(folder):
        builds.append(folder)
        spark.range(3).write.parquet(f"{folder}/table")

    first = store.materialised(spark, "example", [feed], build)
    again = store.materialised(spark, "example", [feed], build)
    assert first == again and len(builds) == 1
    assert spark.read.parquet(f"{first}/table").count() == 3
    spark.range(2).write.mode("append").parquet(feed)
    changed = store.materialised(spark, "example", [feed], build)
    assert changed != first and len(builds) == 2
    assert store.fingerprint(spark, [feed]) != store.fingerprint(spark, [os.path.join(work, "none")])


def test_ingested_feed_is_written_in_one_pass(spark, monkeypatch):
    def stored(*args):
        raise AssertionError("versions are stored on the way")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", stored)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = fx.deals(spark, [fx.deal(1, "7", fx.FEB, make=" ram", remarks="kept"), fx.deal(2, "7", None, make=" ram", remarks="no date"),
                           fx.deal(3, None, fx.FEB), fx.deal(3, None, fx.FEB), fx.deal(4, "7", fx.MAR, credit="-1.00")])
    store.write_ingest(raw, folder)
    assert [(r.deal_id, r.month, r.make) for r in store.read_clean(spark, folder).collect()] == [(1, fx.FEB, "RAM")]
    rejected = sorted((r.deal_id, r.make, r.remarks, r.reason) for r in store.read_quarantine(spark, folder).collect())
    assert rejected == [(2, " ram", "no date", "missing_date"), (3, "TOYOTA", None, "missing_associate")]


def test_larger_feeds_get_more_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    fit_tasks(spark, 1 << 30)
    assert int(spark.conf.get(setting)) == 256
    fit_tasks(spark, 1 << 20)
    assert spark.conf.get(setting) == spark.conf.get("spark.sql.shuffle.partitions")


def test_index_bitmaps_hold_every_position_without_sorting_keys(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(0, 9000, 1, 3).withColumnRenamed("id", "deal_id").write.mode("overwrite").parquet(folder)
    table = spark.read.parquet(folder)
    built = file_index.build(table, "deal_id", 2)
    assert "SortAggregate" not in built._jdf.queryExecution().executedPlan().toString()
    expected = table.select(F.col("_metadata.file_name").alias("file"), file_index._block("deal_id", 2).alias("block"),
                            F.explode(file_index._positions("deal_id")).alias("position"))
    expected = expected.groupBy("file", "block").agg(F.bitmap_construct_agg("position").alias("bits"))
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, expected.collect()))
