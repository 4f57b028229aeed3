"""Incremental clean deal store: merge arrival batches, keep monthly tables current.

Layout of a store folder:

* ``versions/``   one folder per batch with the versions that won over what was
                  stored, each beside the version it replaced, and the rows
                  without an associate.
* ``index/``      Bloom filters over the deal ids in each version file. A batch
                  opens only the files that may hold one of its deals.
* ``found/``      the deals of each batch that the index found, with their files.
* ``batches/``    one entry per merged batch with the months it touched.
* ``<table>/``    tables kept current with the store.

A batch only adds versions. Clean and quarantined rows are what the ingest rules
make of the stored versions, so a rejected version leaves the quarantine as
soon as a later one wins.

Tables come in two kinds. An ``Additive`` table is a sum over clean rows
(credit, row counts, day counts): each batch adds the rows of the new winning
versions and subtracts those of the versions they replace. The groups that this
changes are published in ``<table>_changes``, with their values before and after
the batch, and then written to the months they belong to. A ``Ranked`` table is
recomputed group by group (a team's month, say): a batch writes the groups in
which an additive table has changed to a folder of its own, and leaves the files
of all others as they are.

A batch counts from the moment its entry is written, which comes last. Until
then nothing reads what it adds, so a rerun after a stop finds the same
changes and months as the first run and replaces its files. Months of an additive
table take over the values after the batch, however often that is repeated.

Many small batches are folded into larger ones: as soon as ``FOLD`` batches of one
size stand side by side, they become one of the next size. So a store never has
more than a few dozen folders, and a row is rewritten only a few times.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyboard import schemas
from tallyboard.functions.dates import month_start
from tallyboard.operators.ingest import (
    KEY, MISSING_ASSOCIATE, WINNER_ORDER, clean_deals, clean_from_winners, outcome, quarantined_deals, winning_versions,
)
from tallyboard.operators.ordering import null_safe_join
from tallyboard.sources import file_index, store

OUTCOME = StructField("outcome", StringType())
REPLACED = StructType([f for f in schemas.DEALS.fields if f.name != "remarks"] + [OUTCOME])
VERSIONS = StructType([*schemas.DEALS.fields, OUTCOME, StructField("replaced", REPLACED)])
BATCHES = "batch_id string, seq long, level int, depth int, months array<date>, merged array<string>"

FOLD = 8                        # batches of one size that are folded into one
FILE_BYTES = 80 << 20           # size of the files that folding aims at; one task sorts the rows of a file


@dataclass(frozen=True)
class Additive:
    """A monthly table that is a sum over clean rows.

    ``build`` aggregates clean rows to ``key`` + ``measures`` (with a
    ``month`` key); ``count`` is the measure that tells whether a group
    still has rows.
    """
    build: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    measures: tuple[str, ...]
    count: str


@dataclass(frozen=True)
class Ranked:
    """A table of (month, ``team``) groups, recomputed whole from the additive table ``source``.

    ``members`` lists the ``team`` of every ``associate_id``; an associate
    without one belongs to the NULL team.
    """
    source: str
    members: DataFrame
    team: str
    build: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """A folder of stored versions that readers use: its place in time, size class and index depth."""
    name: str
    seq: int
    level: int
    depth: int


def _entries(spark: SparkSession, store_dir: str) -> DataFrame:
    path = f"{store_dir}/batches"
    if not store.table_exists(spark, path):
        return spark.createDataFrame([], BATCHES)
    return spark.read.schema(BATCHES).parquet(path)


def _commit(spark: SparkSession, store_dir: str, batch: Batch, months: Sequence[dt.date] | None,
            merged: Sequence[str] | None = None) -> None:
    entry = spark.createDataFrame([(batch.name, batch.seq, batch.level, batch.depth, months, merged)], BATCHES)
    entry.coalesce(1).write.mode("append").parquet(f"{store_dir}/batches")


def committed_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """``batch_id, months`` of every merged batch."""
    return _entries(spark, store_dir).filter(F.col("merged").isNull()).select("batch_id", "months")


def live_batches(spark: SparkSession, store_dir: str) -> list[Batch]:
    """The batches that hold the store's rows, oldest first: those not folded into another (a few dozen)."""
    entries = _entries(spark, store_dir)
    folded = entries.select(F.explode("merged").alias("batch_id"))
    live = entries.join(folded, "batch_id", "left_anti").select("batch_id", "seq", "level", "depth")
    return sorted((Batch(*r) for r in live.collect()), key=lambda b: b.seq)


def _read(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_versions(spark: SparkSession, store_dir: str, batches: Sequence[Batch] | None = None) -> DataFrame:
    """The stored versions of all committed batches (or of those given), with the columns of the feed."""
    batches = live_batches(spark, store_dir) if batches is None else batches
    return _read(spark, VERSIONS, [f"{store_dir}/versions/batch={b.name}" for b in batches]).select(*schemas.RAW_COLUMNS)


def count_files(spark: SparkSession, store_dir: str) -> int:
    """How many version files readers of the clean rows open."""
    return len(read_versions(spark, store_dir).inputFiles())


def read_clean(spark: SparkSession, store_dir: str) -> DataFrame:
    """Clean rows of the store: one per pair whose latest version is valid.

    A single batch holds each pair once, so its rows are taken as they are.
    """
    batches = live_batches(spark, store_dir)
    if len(batches) == 1:
        return clean_from_winners(spark.read.schema(VERSIONS).parquet(f"{store_dir}/versions/batch={batches[0].name}"))
    return clean_deals(read_versions(spark, store_dir, batches))


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rejected rows of the store, each once, with the first failing check as ``reason``."""
    return quarantined_deals(read_versions(spark, store_dir))


def _write_versions(rows: DataFrame, store_dir: str, batch_id: str) -> int:
    """Store a batch's versions and their index; returns the index depth."""
    place = F.xxhash64("deal_id")
    return _store_laid(rows.repartitionByRange(place).sortWithinPartitions(place, "associate_id"), store_dir, batch_id)


def _store_laid(rows: DataFrame, store_dir: str, batch_id: str) -> int:
    """Store versions that are already laid out by the hash of their deals."""
    spark, folder = rows.sparkSession, f"{store_dir}/versions/batch={batch_id}"
    rows.write.mode("overwrite").parquet(folder)
    written = spark.read.schema(VERSIONS).parquet(folder)
    depth = file_index.depth_for(written.count())
    file_index.build(written, "deal_id", depth).write.mode("overwrite").parquet(f"{store_dir}/index/folder={batch_id}")
    return depth


def stored_versions(spark: SparkSession, store_dir: str, deals: DataFrame, batches: Sequence[Batch], batch_id: str) -> DataFrame:
    """The stored versions of the deals in ``deals``, and of few others.

    Most deals of a batch are new. The index tells which ones may be stored, and these are written
    to a table of their own: its size is then known, so that Spark sends a short list to the
    stored files instead of shuffling all they hold.
    """
    folders = {b.name: b.depth for b in batches}
    if not folders:
        return _read(spark, VERSIONS, []).select(*schemas.RAW_COLUMNS)
    index = (spark.read.schema(file_index.SCHEMA + ", folder string").parquet(f"{store_dir}/index")
             .filter(F.col("folder").isin(list(folders))))
    path = f"{store_dir}/found/batch={batch_id}"
    file_index.keys_found(index, folders, deals, "deal_id").write.mode("overwrite").parquet(path)
    found = spark.read.schema("folder string, file string, deal_id long").parquet(path)
    files = [f"{store_dir}/versions/batch={f}" for f in file_index.files_of(found)]
    return _read(spark, VERSIONS, files).select(*schemas.RAW_COLUMNS).join(found.select("deal_id"), "deal_id", "left_semi")


def _changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What a batch changes: versions later than the stored ones, and new rows without an associate."""
    before = winning_versions(stored, with_remarks=False)
    before = before.select(*KEY, F.struct(*REPLACED.names).alias("replaced"))
    changed = (winning_versions(batch).join(before, KEY, "left")
               .filter(F.col("replaced").isNull() | (F.col("received_at") > F.col("replaced.received_at"))))
    unassigned = (batch.select(*schemas.RAW_COLUMNS).filter(F.col("associate_id").isNull())
                  .subtract(stored.filter(F.col("associate_id").isNull()))
                  .withColumn("outcome", F.lit(MISSING_ASSOCIATE)))
    return changed.unionByName(unassigned, allowMissingColumns=True)


def _changes_folder(store_dir: str, name: str, batch_id: str) -> str:
    return f"{store_dir}/{name}_changes/batch={batch_id}"


def read_changes(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Every change that committed batches made to an additive table.

    One row per ``seq`` (the batches' order) and changed group, with each measure
    as ``<measure>_before`` (NULL for a new group) and ``<measure>_after``.
    Batches only add files here, so readers can follow the table by its changes.
    """
    order = committed_batches(spark, store_dir).join(_entries(spark, store_dir).select("batch_id", "seq"), "batch_id")
    return (spark.read.parquet(f"{store_dir}/{name}_changes")
            .join(order.select(F.col("batch_id").alias("batch"), "seq"), "batch").drop("batch"))


def _merge_additive(spark: SparkSession, store_dir: str, name: str, spec: Additive,
                    old_clean: DataFrame, new_clean: DataFrame, batch_id: str) -> None:
    """Publish the groups that the batch changes, then bring their months up to date."""
    key, measures, path = list(spec.key), list(spec.measures), f"{store_dir}/{name}"
    added = spec.build(new_clean).select(*key, *measures)
    types = {f.name: f.dataType for f in added.schema.fields}

    def stored(months: Sequence[dt.date]) -> DataFrame:
        if not store.table_exists(spark, path):
            return spark.createDataFrame([], added.schema)
        return store.live(spark.read.parquet(path).filter(F.col("month").isin(list(months)))).select(*key, *measures)

    def months_of(rows: DataFrame) -> list[dt.date]:
        return sorted(r[0] for r in rows.select("month").distinct().collect())

    folder = _changes_folder(store_dir, name, batch_id)
    if not store.table_exists(spark, f"{folder}/_SUCCESS"):
        removed = spec.build(old_clean).select(*key, *[(-F.col(m)).alias(m) for m in measures])
        delta = added.unionByName(removed).withColumn("_new", F.lit(True)).checkpoint(eager=True)
        both = delta.unionByName(stored(months_of(delta)).withColumn("_new", F.lit(False)))

        def total(measure: str, name: str, rows: Column) -> Column:
            return F.sum(F.when(rows, F.col(measure))).cast(types[measure]).alias(name)

        changes = both.groupBy(*key).agg(
            F.max("_new").alias("_new"),
            *[total(m, f"{m}_before", ~F.col("_new")) for m in measures],
            *[total(m, f"{m}_after", F.lit(True)) for m in measures])
        differs = F.exists(F.array(*[F.coalesce(f"{m}_before", F.lit(0)) != F.coalesce(f"{m}_after", F.lit(0))
                                     for m in measures]), lambda x: x)
        changes.filter(F.col("_new") & differs).drop("_new").write.mode("overwrite").parquet(folder)

    after = spark.read.parquet(folder).select(*key, *[F.col(f"{m}_after").alias(m) for m in measures])
    months = months_of(after)
    if months:
        rows = stored(months).withColumn("_at", F.lit(0)).unionByName(after.withColumn("_at", F.lit(1)))
        latest = (rows.groupBy(*key).agg(F.max(F.struct("_at", *measures)).alias("_v"))
                  .select(*key, *[F.col("_v")[m].alias(m) for m in measures]).filter(F.col(spec.count) > 0)
                  .checkpoint(eager=True))
        store.replace_partitions(spark, latest, path, ["month"], months, within=["associate_id"])


def _write_groups(rows: DataFrame, groups: DataFrame, store_dir: str, name: str, batch_id: str) -> None:
    """Store whole groups of a ranked table and the list of them, which names emptied groups, too."""
    (rows.repartitionByRange("month", "associate_id").sortWithinPartitions("month", "associate_id")
     .write.mode("overwrite").parquet(f"{store_dir}/{name}/batch={batch_id}"))
    groups.coalesce(1).write.mode("overwrite").parquet(f"{store_dir}/{name}_groups/batch={batch_id}")


def _merge_ranked(spark: SparkSession, store_dir: str, name: str, spec: Ranked, source: Additive, batch_id: str) -> None:
    """Recompute the groups with an associate whose figures the batch has changed."""
    changed = spark.read.parquet(_changes_folder(store_dir, spec.source, batch_id)).select("month", "associate_id").distinct()
    members = spec.members.select("associate_id", F.col(spec.team).alias("_team"))
    groups = (changed.join(members, "associate_id", "left").select("month", F.col("_team").alias(spec.team))
              .distinct().checkpoint(eager=True))
    months = [r[0] for r in groups.select("month").distinct().collect()]
    if not months:
        return
    facts = store.live(spark.read.parquet(f"{store_dir}/{spec.source}").filter(F.col("month").isin(months)))
    facts = facts.select(*source.key, *source.measures).join(members, "associate_id", "left")
    facts = null_safe_join(facts, groups.withColumnRenamed(spec.team, "_team"), ["month", "_team"], "left_semi").drop("_team")
    built = spec.build(facts)
    _write_groups(built, groups, store_dir, name, batch_id)
    counts = (_read(spark, StructType([built.schema["month"]]), [f"{store_dir}/{name}/batch={batch_id}"])
              .groupBy("month").agg(F.count(F.lit(1)).alias("row_count")))
    entries = (groups.select("month").distinct().join(counts, "month", "left")
               .select(F.lit(name).alias("kind"), "month", F.current_timestamp().alias("built_at"),
                       F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
    store.append_manifest(spark, f"{store_dir}/manifest", entries)


def _current_groups(spark: SparkSession, store_dir: str, name: str,
                    batches: Sequence[Batch]) -> tuple[DataFrame, DataFrame]:
    """Rows of a ranked table as the latest of the given batches left each group, and the groups."""
    order = spark.createDataFrame([(b.name, b.seq) for b in batches], "batch string, _seq long")
    groups = spark.read.parquet(f"{store_dir}/{name}_groups").join(F.broadcast(order), "batch").drop("batch")
    key = [c for c in groups.columns if c != "_seq"]
    groups = groups.groupBy(*key).agg(F.max("_seq").alias("_seq"))
    rows = spark.read.parquet(f"{store_dir}/{name}").join(F.broadcast(order), "batch").drop("batch")
    return null_safe_join(rows, groups, [*key, "_seq"], "left_semi").drop("_seq"), groups.drop("_seq")


def read_table(spark: SparkSession, store_dir: str, name: str, schema: StructType) -> DataFrame:
    """A table of the store with the given schema (empty before the first batch)."""
    path = f"{store_dir}/{name}"
    if not store.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    if store.table_exists(spark, f"{path}_groups"):
        rows, _ = _current_groups(spark, store_dir, name, live_batches(spark, store_dir))
    else:
        rows = store.live(spark.read.parquet(path))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _folded(versions: DataFrame, files: int) -> DataFrame:
    """Each pair's latest version, and each row without an associate once, laid out by the hash of their deals.

    A batch holds a pair once, so aggregating before the shuffle would save nothing.
    The rows are therefore laid out first, and grouped where they then are.
    """
    unassigned = F.when(F.col("associate_id").isNull(), F.struct(*WINNER_ORDER))
    latest = (versions.withColumn("_place", F.xxhash64("deal_id")).repartitionByRange(files, "_place")
              .groupBy("_place", *KEY, unassigned.alias("_unassigned")).agg(F.max(F.struct(*WINNER_ORDER)).alias("_v")))
    kind = F.when(F.col("associate_id").isNull(), MISSING_ASSOCIATE).otherwise(outcome())
    return (latest.select("_place", *KEY, "_v.*").withColumn("outcome", kind)
            .sortWithinPartitions("_place", *KEY).drop("_place"))


def compact(spark: SparkSession, store_dir: str, batches: Sequence[Batch] | None = None) -> None:
    """Fold stored batches (default: all) into one that holds each pair's latest version.

    The batches must follow each other in time. Readers switch to the new folder
    when its entry is written, and see the same rows before and after. The folders
    it stands for are not read any more and may be removed by the store's owner.
    """
    batches = live_batches(spark, store_dir) if batches is None else batches
    if len(batches) < 2:
        return
    versions = read_versions(spark, store_dir, batches)
    folders = [f"{store_dir}/versions/batch={b.name}" for b in batches]
    name = f"folded-{uuid.uuid4().hex}"
    files = max(1, sum(store.stored_bytes(spark, f) for f in folders) // FILE_BYTES)
    depth = _store_laid(_folded(versions, files), store_dir, name)
    for table in store.subfolders(spark, store_dir):
        if table.endswith("_groups"):
            table = table.removesuffix("_groups")
            _write_groups(*_current_groups(spark, store_dir, table, batches), store_dir, table, name)
    _commit(spark, store_dir, Batch(name, batches[-1].seq, max(b.level for b in batches) + 1, depth), None,
            [b.name for b in batches])


def fold_small_batches(spark: SparkSession, store_dir: str, batches: Sequence[Batch]) -> None:
    """Fold the newest of the store's ``batches`` as long as ``FOLD`` of one size stand side by side."""
    while len(batches) >= FOLD and len({b.level for b in batches[-FOLD:]}) == 1:
        compact(spark, store_dir, batches[-FOLD:])
        batches = live_batches(spark, store_dir)


def merge_batch(spark: SparkSession, store_dir: str, batch: DataFrame, batch_id: str,
                tables: Mapping[str, Additive | Ranked] | None = None) -> list[dt.date]:
    """Merge one arrival batch into the store; returns the months it touched.

    An incoming version replaces the stored one only when it arrived later.
    Touched months are those of the sale dates of new versions and of the
    versions they replace.
    """
    tables = dict(tables or {})
    seq, known = _entries(spark, store_dir).agg(F.count(F.lit(1)), F.count_if(F.col("batch_id") == batch_id)).first()
    if known:
        return []
    batches = live_batches(spark, store_dir) if seq else []
    batch = batch.select(*schemas.RAW_COLUMNS)
    stored = stored_versions(spark, store_dir, batch, batches, batch_id)
    depth = _write_versions(_changes(stored, batch), store_dir, batch_id)
    changed = spark.read.schema(VERSIONS).parquet(f"{store_dir}/versions/batch={batch_id}")
    replaced = changed.filter(F.col("replaced").isNotNull()).select("replaced.*")
    dates = F.explode(F.array("sale_date", "replaced.sale_date"))
    months = sorted(r[0] for r in changed.filter(F.col("associate_id").isNotNull())
                    .select(dates.alias("sold")).select(month_start("sold").alias("month"))
                    .filter(F.col("month").isNotNull()).distinct().collect())

    additive = {n: t for n, t in tables.items() if isinstance(t, Additive)}
    for name, spec in additive.items():
        _merge_additive(spark, store_dir, name, spec, clean_from_winners(replaced),
                        clean_from_winners(changed), batch_id)
    for name, spec in tables.items():
        if isinstance(spec, Ranked):
            _merge_ranked(spark, store_dir, name, spec, additive[spec.source], batch_id)

    new = Batch(batch_id, seq, 0, depth)
    _commit(spark, store_dir, new, months)
    fold_small_batches(spark, store_dir, [*batches, new])
    return months


def merge_in_batches(spark: SparkSession, raw: DataFrame, store_dir: str,
                     cutoffs: Sequence[dt.datetime],
                     tables: Mapping[str, Additive | Ranked] | None = None) -> None:
    """Split the feed at ascending ``received_at`` cut-offs and merge the batches in order."""
    bounds = [None, *cutoffs, None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        part = raw
        if lo is not None:
            part = part.filter(F.col("received_at") > F.lit(lo).cast("timestamp"))
        if hi is not None:
            part = part.filter(F.col("received_at") <= F.lit(hi).cast("timestamp"))
        merge_batch(spark, store_dir, part, f"batch-{i:05d}", tables)
