"""A journal of every change to monthly credit, by the day it arrived.

Each micro-batch of the feed adds two things to the journal's folder:

* ``versions/``   its rows, with an index of the files that hold each deal;
* ``changes/``    what they change: credit and rows added to or taken from a
                  (month, associate, category) on an arrival day.

Changes are sums, so a later batch only adds the difference it makes. That also
holds for a day split between batches and for rows that come in late, as a batch
is compared with all earlier versions of its own deals. A batch counts from the
moment it is listed in ``batches/``, which comes last: a batch repeated after a
stop replaces its own files or is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyboard import schemas
from tallyboard.functions.dates import utc_date
from tallyboard.functions.measures import units
from tallyboard.operators.history import NOT_COUNTED, beginnings_and_ends, standing_versions
from tallyboard.operators.ingest import KEY
from tallyboard.sources import file_index, store
from tallyboard.streaming.deal_stream import deal_stream

VERSIONS = StructType([f for f in schemas.DEALS.fields if f.name not in NOT_COUNTED])
BATCHES = "batch string, depth int"
GROUP = ["month", "associate_id", "category"]
CHANGES = "received_date date, month date, associate_id string, category string, mtd decimal(18,2), n_rows bigint"


def _batches(spark: SparkSession, folder: str) -> dict[str, int]:
    """The batches that count, with the depth of their index."""
    if not store.table_exists(spark, f"{folder}/batches"):
        return {}
    return {r.batch: r.depth for r in spark.read.schema(BATCHES).parquet(f"{folder}/batches").collect()}


def _changes(versions: DataFrame) -> DataFrame:
    """What distinct versions change. They are dealt out by pair once, for a pair's days and for their order."""
    days = beginnings_and_ends(standing_versions(versions.repartition(*KEY), utc_date("received_at")))
    return days.select(F.col("at").alias("received_date"), *GROUP, (F.col("credit") * F.col("sign")).alias("mtd"),
                       F.col("sign").alias("n_rows"))


def _summed(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("received_date", *GROUP)
            .agg(units(F.sum("mtd")).alias("mtd"), F.sum("n_rows").alias("n_rows"))
            .filter((F.col("mtd") != 0) | (F.col("n_rows") != 0)))


def add_arrivals(spark: SparkSession, folder: str, arrivals: DataFrame, batch_id: str) -> None:
    """Enter one micro-batch of the feed into the journal."""
    earlier = _batches(spark, folder)
    if batch_id in earlier:
        return
    place = F.xxhash64("deal_id")
    (arrivals.filter(F.col("associate_id").isNotNull()).select(*VERSIONS.names).dropDuplicates()
     .repartitionByRange(place).sortWithinPartitions(place)
     .write.mode("overwrite").parquet(f"{folder}/versions/batch={batch_id}"))
    new = spark.read.schema(VERSIONS).parquet(f"{folder}/versions/batch={batch_id}")
    depth = file_index.depth_for(new.count())
    file_index.build(new, "deal_id", depth).write.mode("overwrite").parquet(f"{folder}/index/folder={batch_id}")

    changes = _changes(new)
    if earlier:
        index = (spark.read.schema(file_index.SCHEMA + ", folder string").parquet(f"{folder}/index")
                 .filter(F.col("folder").isin(list(earlier))))
        files = [f"{folder}/versions/batch={f}" for f in file_index.files_with(index, earlier, new, "deal_id")]
        if files:
            old = spark.read.schema(VERSIONS).parquet(*files).join(new.select(*KEY).distinct(), KEY, "left_semi")
            old = old.select(*VERSIONS.names)
            undone = _changes(old).withColumns({c: -F.col(c) for c in ("mtd", "n_rows")})
            changes = _changes(old.unionByName(new)).unionByName(undone)
    _summed(changes).write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")
    spark.createDataFrame([(batch_id, depth)], BATCHES).coalesce(1).write.mode("append").parquet(f"{folder}/batches")


def journal(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to a month's credit, with the values before and after its arrival day."""
    paths = [f"{folder}/changes/batch={b}" for b in sorted(_batches(spark, folder))]
    changes = spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)
    days = Window.partitionBy(*GROUP).orderBy("received_date")
    after = {c: F.sum(c).over(days) for c in ("mtd", "n_rows")}
    # Each batch has summed its changes, so they are dealt out by group once, for the days' sums and for their order.
    return _summed(changes.repartition(*GROUP)).select(
        "received_date", *GROUP,
        units(after["mtd"] - F.col("mtd")).alias("mtd_before"), units(after["mtd"]).alias("mtd_after"),
        (after["n_rows"] - F.col("n_rows")).alias("n_rows_before"), after["n_rows"].alias("n_rows_after"))


def follow_deals(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Enter all that has arrived at ``source`` since the last call, and stop."""
    def add(batch: DataFrame, batch_id: int) -> None:
        add_arrivals(batch.sparkSession, folder, batch, f"stream-{batch_id:010d}")

    (deal_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(add)
     .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def publish(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the journal as a table laid out by arrival day, so that readers of recent days open few files."""
    found = journal(spark, folder)
    found.repartitionByRange("received_date").sortWithinPartitions("received_date").write.mode("overwrite").parquet(target)
    return spark.read.schema(found.schema).parquet(target)
