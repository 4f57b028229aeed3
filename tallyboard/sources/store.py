"""Stored tables: the clean deal store, quarantine, monthly snapshots and manifests.

Stores are Parquet folders partitioned by ``month``. Where months are replaced, only their partitions are overwritten
(dynamic partition overwrite), so other months keep their files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tallyboard import schemas
from tallyboard.operators.ingest import sorted_out
from tallyboard.session import lasting_folder

# Changes whenever stored tables get another layout or other contents from the same input.
LAYOUT = 3

# The two tables that a feed is sorted into.
CLEAN, QUARANTINE = "clean", "quarantine"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the files under ``paths``: their names, sizes and modification times.

    Only the file listing is read, never the data.
    """
    digest = hashlib.sha256()
    for path in paths:
        hpath, fs = _fs(spark, path)
        entries = []
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                status = files.next()
                entries.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        else:
            entries.append((path, -1, -1))
        for entry in sorted(entries):
            digest.update(repr(entry).encode())
    return digest.hexdigest()[:32]


def materialised(spark: SparkSession, kind: str, inputs: Sequence[str],
                 build: Callable[[str], None]) -> str:
    """Folder of a stored table derived from ``inputs``, built on first use and kept for later applications.

    Builds are filed under a fingerprint of the input files, so a changed
    input gets a new build while every report over the same inputs reads
    the one already stored. A build counts once its name stands in ``ready``,
    which is written last, so readers never see half a build. Of two
    concurrent builds the first to be ready is used. Nothing is renamed,
    which object stores would carry out as a copy.
    """
    folder = f"{lasting_folder(spark)}/tallyboard/stores-{LAYOUT}/{kind}-{fingerprint(spark, inputs)}"
    listed, fs = _fs(spark, f"{folder}/ready")

    def ready() -> list[str]:
        found = fs.listStatus(listed) if fs.exists(listed) else []
        return [name for _, name in sorted((f.getModificationTime(), f.getPath().getName()) for f in found)]

    if not ready():
        name = uuid.uuid4().hex
        build(f"{folder}/{name}")
        fs.create(_fs(spark, f"{folder}/ready/{name}")[0]).close()
    return f"{folder}/{ready()[0]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table has been written at ``path``."""
    return _exists(spark, path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    hpath, fs = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``."""
    hpath, fs = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def write_ingest(raw: DataFrame, store_dir: str) -> None:
    """Ingest a whole feed: its clean rows by month, and its quarantine.

    Both are written in one pass, so the feed's winners are neither stored on the way nor
    worked out twice. Running the same input again gives the same tables.
    """
    table = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)
    (by_month(sorted_out(raw).withColumn("table", table)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("table", "month").parquet(f"{store_dir}/deals"))


def _read_ingested(spark: SparkSession, store_dir: str, table: str, schema: StructType) -> DataFrame:
    path = f"{store_dir}/deals/table={table}"
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def read_clean(spark: SparkSession, store_dir: str) -> DataFrame:
    return _read_ingested(spark, store_dir, CLEAN, schemas.CLEAN_DEALS).select(*schemas.CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    schema = StructType([*schemas.DEALS.fields, StructField("reason", StringType())])
    return _read_ingested(spark, store_dir, QUARANTINE, schema).select(*schema.names)


# Marks the one row written for a partition that a rebuild left empty.
# Overwriting the partition with this row retires its old files without
# deleting anything; readers drop marked rows.
EMPTIED = "_emptied"


def live(df: DataFrame) -> DataFrame:
    """Rows of a stored table without the markers of emptied partitions."""
    if EMPTIED not in df.columns:
        return df
    return df.filter(~F.coalesce(F.col(EMPTIED), F.lit(False))).drop(EMPTIED)


def by_month(df: DataFrame) -> DataFrame:
    """Bring the rows of each month together before a month-partitioned write.

    Each task then holds a few whole months (or a slice of one large month),
    so a month is written as a few files instead of one file per task. Adaptive
    execution cuts large months by their measured size, so the rows are worked out
    once; ranges would need a first pass to find their borders.
    """
    return df.hint("rebalance", F.col("month"))


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, columns: Sequence[str],
                       values: Sequence, within: Sequence[str] = (), extra: dict | None = None) -> None:
    """Make ``path`` hold exactly ``rows`` for the partition values ``values``.

    Other partitions keep their files. A partition among ``values`` that gets
    no rows is overwritten by a single ``EMPTIED`` marker row, so its old
    rows stop being read. ``rows`` must be materialised if it was read from
    ``path``. A large partition is spread over several tasks by ranges of the
    columns ``within``. ``extra`` adds constant columns to every written row.
    """
    columns = list(columns)
    present = {tuple(r) for r in rows.select(*columns).distinct().collect()}
    wanted = [v if isinstance(v, tuple) else (v,) for v in values]
    missing = [v for v in wanted if v not in present]
    out = rows.withColumn(EMPTIED, F.lit(False))
    if missing:
        types = {f.name: f.dataType for f in rows.schema.fields}
        marker_schema = StructType([StructField(c, types[c]) for c in columns]
                                   + [StructField(EMPTIED, BooleanType())])
        markers = spark.createDataFrame([(*v, True) for v in missing], marker_schema)
        out = out.unionByName(markers, allowMissingColumns=True)
    for name, value in (extra or {}).items():
        out = out.withColumn(name, F.lit(value))
    if present or missing:
        (out.repartitionByRange(*columns, *within).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def append_manifest(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append build entries ``(kind, month, built_at, row_count)`` to a manifest."""
    rows.select("kind", "month", "built_at", "row_count").write.mode("append").parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schemas.MANIFEST)
    return spark.read.schema(schemas.MANIFEST).parquet(path)
