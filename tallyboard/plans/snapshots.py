"""Stored monthly snapshots of the performance relation and the calendar.

Every build writes a folder of its own below ``performance/`` or ``calendar/``,
partitioned by month, and then one ``manifest/`` entry for each month it covers, with
its build time and row count. Readers look up each month's latest entry and read that
build's partition. So a refresh replaces exactly the chosen months for everyone who reads
the folder, all at once, and a month that no longer has rows stops being shown.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tallyboard import schemas
from tallyboard.operators import daily, monthly
from tallyboard.sources import store

KINDS = ("performance", "calendar")

# A snapshot is fresh for this long after its build.
FRESH_MINUTES = 135


def _schema(columns: Sequence[str], types: dict) -> StructType:
    return StructType([StructField(c, types.get(c, IntegerType())) for c in columns])


_TEXT = StringType()
PERFORMANCE_SCHEMA = _schema(schemas.PERFORMANCE_COLUMNS, {
    "month": DateType(), "team_code": _TEXT, "team_name": _TEXT, "associate_id": _TEXT,
    "first_name": _TEXT, "last_name": _TEXT, "category": _TEXT,
    "mtd": schemas.UNITS, "personal_total": schemas.UNITS})
CALENDAR_SCHEMA = _schema(schemas.CALENDAR_COLUMNS, {
    "month": DateType(), "location": _TEXT, "associate_id": _TEXT,
    "first_name": _TEXT, "last_name": _TEXT, "category": _TEXT})


def compute(kind: str, clean: DataFrame, roster: DataFrame, teams: DataFrame) -> DataFrame:
    if kind == "performance":
        return monthly.build_performance(clean, roster, teams)
    return daily.build_calendar(clean, roster)


def _write_kind(spark: SparkSession, kind: str, rows: DataFrame, folder: str,
                built_at: dt.datetime | None, months: Sequence[dt.date] | None) -> DataFrame:
    """Write one build of a kind and its manifest entries; returns the entries.

    Names of builds sort by the time they began.
    """
    build = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{folder}/{kind}/build={build}"
    store.by_month(rows).write.partitionBy("month").parquet(path)
    counts = (spark.read.schema(rows.schema).parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("row_count")))
    if months is not None:
        chosen = spark.createDataFrame([(m,) for m in months], "month date")
        counts = chosen.join(counts, "month", "left").fillna(0, ["row_count"])
    stamp = F.current_timestamp() if built_at is None else F.lit(built_at).cast("timestamp")
    entries = counts.select(F.lit(kind).alias("kind"), "month", stamp.alias("built_at"),
                            F.col("row_count").cast("bigint").alias("row_count"), F.lit(build).alias("build"))
    entries = entries.coalesce(1).checkpoint(eager=True)
    entries.write.mode("append").parquet(f"{folder}/manifest")
    return entries.drop("build")


def _read_kind(spark: SparkSession, kind: str, folder: str, schema: StructType,
               months: Sequence[dt.date] | None) -> DataFrame:
    """Each month as its latest build left it; only the months asked for are read.

    The manifest is reduced to one row a month for the driver.
    """
    latest = (_manifest(spark, folder).filter(F.col("kind") == kind).groupBy("month")
              .agg(F.max(F.struct("build", "row_count")).alias("latest")).select("month", "latest.*"))
    builds: dict[str, list[dt.date]] = {}
    for month, build, row_count in latest.orderBy("month").collect():
        if row_count and (months is None or month in months):
            builds.setdefault(build, []).append(month)
    if not builds:
        return spark.createDataFrame([], schema)
    rows = (spark.read.schema(schema).option("basePath", f"{folder}/{kind}")
            .parquet(*[f"{folder}/{kind}/build={b}" for b in builds]))
    chosen = F.col("month").isin([m for of_build in builds.values() for m in of_build])
    if len(builds) > 1:
        chosen &= functools.reduce(operator.or_, [(F.col("build") == b) & F.col("month").isin(m) for b, m in builds.items()])
    return rows.filter(chosen).select(*schema.names)


def build_all(spark: SparkSession, clean: DataFrame, roster: DataFrame, teams: DataFrame,
              folder: str, kinds: Iterable[str] = KINDS, built_at: dt.datetime | None = None) -> None:
    """Build every month of the chosen kinds into the snapshot folder."""
    for kind in kinds:
        _write_kind(spark, kind, compute(kind, clean, roster, teams), folder, built_at, None)


def refresh(spark: SparkSession, clean: DataFrame, roster: DataFrame, teams: DataFrame,
            folder: str, months: Sequence[dt.date], kinds: Iterable[str] = KINDS,
            built_at: dt.datetime | None = None) -> list[DataFrame]:
    """Rebuild the chosen months of each kind from all clean deals; other months stay.

    The deals are filtered to the chosen months before aggregating; every
    output row belongs to its deals' month, so this equals the full build
    restricted to those months.
    """
    months = sorted(set(months))
    chosen = clean.filter(F.col("month").isin(months))
    return [_write_kind(spark, kind, compute(kind, chosen, roster, teams), folder, built_at, months)
            for kind in kinds]


def read_performance(spark: SparkSession, folder: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    return _read_kind(spark, "performance", folder, PERFORMANCE_SCHEMA, months)


def read_calendar(spark: SparkSession, folder: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    return _read_kind(spark, "calendar", folder, CALENDAR_SCHEMA, months)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType([*schemas.MANIFEST.fields, StructField("build", StringType())])
    path = f"{folder}/manifest"
    return spark.read.schema(schema).parquet(path) if store.table_exists(spark, path) else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per build and month: ``kind, month, built_at, row_count``."""
    return _manifest(spark, folder).drop("build")


def stored_counts(spark: SparkSession, folder: str, kinds: Iterable[str] = KINDS) -> DataFrame:
    """Rows stored per (kind, month)."""
    latest = _manifest(spark, folder).filter(F.col("kind").isin(list(kinds))).groupBy("kind", "month") \
        .agg(F.max(F.struct("build", "row_count")).alias("latest"))
    return latest.select("kind", "month", "latest.row_count").filter("row_count > 0")


def refresh_chosen_months(spark: SparkSession, clean: DataFrame, roster: DataFrame, teams: DataFrame,
                          folder: str, months: Sequence[dt.date]) -> DataFrame:
    """Seed a store with the months before the earliest chosen one, then refresh the chosen months.

    Returns one row per kind and stored month with its row count and whether
    it was rebuilt.
    """
    months = sorted(set(months))
    if not months:
        return stored_counts(spark, folder).withColumn("rebuilt", F.lit(False))
    earlier = clean.filter(F.col("sale_date") < F.lit(months[0]))
    build_all(spark, earlier, roster, teams, folder)
    refresh(spark, clean, roster, teams, folder, months)
    chosen = spark.createDataFrame([(m,) for m in months], "month date").withColumn("rebuilt", F.lit(True))
    return (stored_counts(spark, folder).join(F.broadcast(chosen), "month", "left")
            .select("kind", "month", "row_count",
                    F.coalesce("rebuilt", F.lit(False)).alias("rebuilt")))


def wanted_months(clean: DataFrame) -> DataFrame:
    """Every (kind, month) that should have a snapshot: months holding clean sales."""
    months = clean.select("month").distinct()
    return months.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in KINDS])))


def stale_months(clean: DataFrame, build_log: DataFrame, now: dt.datetime,
                 fresh_minutes: int = FRESH_MINUTES) -> DataFrame:
    """Wanted (kind, month) never built, or last built ``fresh_minutes`` or more before ``now``.

    Builds after ``now`` are ignored; reading a snapshot does not extend its life.
    """
    at = F.lit(now).cast("timestamp")
    last = (build_log.filter(F.col("built_at") <= at)
            .groupBy("kind", "month").agg(F.max("built_at").alias("last_built_at")))
    cutoff = at - F.expr(f"INTERVAL {int(fresh_minutes)} MINUTES")
    return (wanted_months(clean).join(last, ["kind", "month"], "left")
            .filter(F.col("last_built_at").isNull() | (F.col("last_built_at") <= cutoff))
            .select("kind", "month", "last_built_at"))


def refresh_stale(spark: SparkSession, clean: DataFrame, roster: DataFrame, teams: DataFrame,
                  build_log: DataFrame, folder: str, now: dt.datetime, kinds: Iterable[str] = KINDS) -> DataFrame:
    """Rebuild exactly the stale (kind, month) snapshots in ``folder`` and return the extended build log.

    The stale list has at most one row per kind and month, so it is brought
    to the driver to drive the partition overwrites.
    """
    stale = stale_months(clean, build_log, now).filter(F.col("kind").isin(list(kinds))).select("kind", "month").collect()
    by_kind: dict[str, list[dt.date]] = {}
    for row in stale:
        by_kind.setdefault(row["kind"], []).append(row["month"])
    out = build_log.select("month", "kind", "built_at", "row_count")
    for kind, months in by_kind.items():
        for entries in refresh(spark, clean, roster, teams, folder, months, kinds=(kind,), built_at=now):
            out = out.unionByName(entries.select("month", "kind", "built_at", "row_count"))
    return out
