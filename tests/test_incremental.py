"""Batch merges and the deal stream end where a full ingest ends."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import fixtures as fx
import support as S
from tallyboard import schemas
from tallyboard.operators import daily, ingest, monthly
from tallyboard.plans import deal_store, jobs, live_tables, snapshots
from tallyboard.sources import file_index
from tallyboard.sources.tables import read_deals, read_roster, read_teams
from tallyboard.streaming.deal_stream import run_deal_stream


@pytest.fixture(scope="module")
def raw(spark):
    return read_deals(spark, S.data_dir("sf0.001")).cache()


def _cutoffs(raw, n):
    qs = raw.select(F.unix_micros("received_at").alias("u")).approxQuantile("u", [i / n for i in range(1, n)], 0)
    return [dt.datetime.fromtimestamp(q / 1e6, tz=dt.timezone.utc) for q in qs]


def _split(raw, n):
    cuts = [None, *_cutoffs(raw, n), None]
    parts = []
    for i in range(n):
        part = raw
        if cuts[i] is not None:
            part = part.filter(F.col("received_at") > F.lit(cuts[i]))
        if cuts[i + 1] is not None:
            part = part.filter(F.col("received_at") <= F.lit(cuts[i + 1]))
        parts.append(part)
    return parts


def test_batches_end_like_a_full_ingest(spark, raw):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = S.data_dir("sf0.001")
    roster, teams = read_roster(spark, tables), read_teams(spark, tables)
    deal_store.merge_in_batches(spark, raw, folder, _cutoffs(raw, 4),
                                {"category_mtd": live_tables.CATEGORY_MTD,
                                 "facts": live_tables.CATEGORY_FACTS,
                                 "performance": live_tables.performance(roster, teams)})
    clean = ingest.clean_deals(raw)
    assert S.spark_bag(deal_store.read_clean(spark, folder)) == S.spark_bag(clean)
    got = deal_store.read_table(spark, folder, "category_mtd", live_tables.CATEGORY_MTD_SCHEMA)
    assert S.spark_bag(got) == S.spark_bag(monthly.category_mtd(clean))
    perf = deal_store.read_table(spark, folder, "performance", snapshots.PERFORMANCE_SCHEMA)
    assert S.spark_bag(perf) == S.spark_bag(monthly.build_performance(clean, roster, teams))
    quarantined = deal_store.read_quarantine(spark, folder)
    assert S.spark_bag(quarantined) == S.spark_bag(ingest.quarantined_deals(raw))
    touched = deal_store.committed_batches(spark, folder).collect()
    assert len(touched) == 4 and all(r.months for r in touched)


def test_rerunning_a_batch_changes_nothing(spark, raw):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = _split(raw, 2)
    tables = {"category_mtd": live_tables.CATEGORY_MTD}
    deal_store.merge_batch(spark, folder, first, "a", tables)
    deal_store.merge_batch(spark, folder, second, "b", tables)
    clean_before = S.spark_bag(deal_store.read_clean(spark, folder))
    mtd_before = S.spark_bag(deal_store.read_table(spark, folder, "category_mtd",
                                                   live_tables.CATEGORY_MTD_SCHEMA))
    assert deal_store.merge_batch(spark, folder, second, "b", tables) == []
    # the same rows merged again as if the batch entry had been lost
    deal_store.merge_batch(spark, folder, second, "b-again", tables)
    assert S.spark_bag(deal_store.read_clean(spark, folder)) == clean_before
    assert S.spark_bag(deal_store.read_table(spark, folder, "category_mtd",
                                             live_tables.CATEGORY_MTD_SCHEMA)) == mtd_before


def test_stream_with_restart_equals_batch(spark, raw):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed, folder = os.path.join(work, "feed"), os.path.join(work, "store")
    parts = _split(raw, 4)
    tables = {"category_mtd": live_tables.CATEGORY_MTD,
              "product_mtd": live_tables.PRODUCT_MTD,
              "calendar": live_tables.CALENDAR_GRID}
    for i in range(2):
        parts[i].coalesce(1).write.mode("append").parquet(feed)
    run_deal_stream(spark, feed, folder, tables, max_files_per_trigger=1)
    for i in range(2, 4):
        parts[i].coalesce(1).write.mode("append").parquet(feed)
    run_deal_stream(spark, feed, folder, tables, max_files_per_trigger=1)
    clean = ingest.clean_deals(raw)
    assert S.spark_bag(deal_store.read_clean(spark, folder)) == S.spark_bag(clean)
    assert deal_store.committed_batches(spark, folder).count() == 4
    cat = deal_store.read_table(spark, folder, "category_mtd", live_tables.CATEGORY_MTD_SCHEMA)
    assert S.spark_bag(cat) == S.spark_bag(monthly.category_mtd(clean))
    prod = deal_store.read_table(spark, folder, "product_mtd", live_tables.PRODUCT_MTD_SCHEMA)
    assert S.spark_bag(prod) == S.spark_bag(monthly.product_mtd(clean))
    grid = deal_store.read_table(spark, folder, "calendar", live_tables.CALENDAR_GRID_SCHEMA)
    assert S.spark_bag(grid) == S.spark_bag(daily.calendar_grid(clean))


def test_a_month_emptied_by_reversals(spark):
    day = dt.date(2000, 1, 15)
    later = dt.datetime(2000, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
    # made-up sales and their reversals
    sales = fx.deals(spark, [fx.deal(1, "7", day), fx.deal(2, "8", day, is_used=True),
                             fx.deal(3, "8", dt.date(2000, 2, 3))])
    reversals = fx.deals(spark, [fx.deal(1, "7", day, credit="-1.00", received=later),
                                 fx.deal(2, "8", day, credit="-1.00", received=later)])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"category_mtd": live_tables.CATEGORY_MTD}
    deal_store.merge_batch(spark, folder, sales, "a", tables)
    months = deal_store.merge_batch(spark, folder, reversals, "b", tables)
    assert months == [dt.date(2000, 1, 1)]
    clean = deal_store.read_clean(spark, folder).collect()
    assert [(r.deal_id, r.associate_id) for r in clean] == [(3, "8")]
    mtd = deal_store.read_table(spark, folder, "category_mtd", live_tables.CATEGORY_MTD_SCHEMA).collect()
    assert [(r.month, r.n_rows) for r in mtd] == [(dt.date(2000, 2, 1), 1)]
    deal_store.merge_batch(spark, folder, reversals, "b-again", tables)
    assert deal_store.read_clean(spark, folder).count() == 1
    assert deal_store.read_table(spark, folder, "category_mtd", live_tables.CATEGORY_MTD_SCHEMA).count() == 1


JAN, FEB = dt.date(2000, 1, 15), dt.date(2000, 2, 3)
LATER = dt.datetime(2000, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _two_batches(spark):
    """Made-up sales, then corrections: a moved sale, a rejected one, a repaired one and a repeated orphan."""
    orphan = fx.deal(9, None, JAN)
    return (fx.deals(spark, [fx.deal(1, "7", JAN), fx.deal(2, "8", JAN), fx.deal(3, "8", None), orphan]),
            fx.deals(spark, [fx.deal(1, "7", FEB, received=LATER), fx.deal(2, "8", None, received=LATER),
                             fx.deal(3, "8", FEB, received=LATER), orphan]))


def _outcome(spark, folder):
    months = {r.batch_id: r.months for r in deal_store.committed_batches(spark, folder).collect()}
    mtd = deal_store.read_table(spark, folder, "category_mtd", live_tables.CATEGORY_MTD_SCHEMA)
    return (S.spark_bag(deal_store.read_clean(spark, folder)), S.spark_bag(deal_store.read_quarantine(spark, folder)),
            S.spark_bag(mtd), months)


@pytest.mark.parametrize("stop_at", [None, "_write_versions", "_merge_additive", "_commit"])
def test_a_batch_stopped_after_any_step_ends_like_an_unbroken_run(spark, monkeypatch, stop_at):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = _two_batches(spark)
    tables = {"category_mtd": live_tables.CATEGORY_MTD}
    deal_store.merge_batch(spark, folder, first, "a", tables)
    if stop_at:
        step = getattr(deal_store, stop_at)

        def stopped(*args):
            if stop_at != "_commit":
                step(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(deal_store, stop_at, stopped)
            deal_store.merge_batch(spark, folder, second, "b", tables)
        assert deal_store.read_clean(spark, folder).count() == 2
    deal_store.merge_batch(spark, folder, second, "b", tables)
    clean, quarantine, mtd, months = _outcome(spark, folder)
    everything = first.unionByName(second)
    assert clean == S.spark_bag(ingest.clean_deals(everything)) and len(clean) == 2
    assert quarantine == S.spark_bag(ingest.quarantined_deals(everything)) and len(quarantine) == 2
    assert mtd == S.spark_bag(monthly.category_mtd(ingest.clean_deals(everything)))
    assert months["b"] == [dt.date(2000, 1, 1), dt.date(2000, 2, 1)]


def test_batches_only_add_files_and_can_be_compacted(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = _two_batches(spark)

    def files():
        return {(p, os.stat(os.path.join(p, f)).st_mtime_ns, f)
                for p, _, names in os.walk(os.path.join(folder, "versions")) for f in names}

    deal_store.merge_batch(spark, folder, first, "a")
    before = files()
    deal_store.merge_batch(spark, folder, second, "b")
    assert before < files()
    expected = _outcome(spark, folder)
    deal_store.compact(spark, folder)
    assert _outcome(spark, folder) == expected
    assert deal_store.read_versions(spark, folder).count() == 4
    assert deal_store.merge_batch(spark, folder, second, "b") == []
    deal_store.merge_batch(spark, folder, fx.deals(spark, []), "c")
    assert _outcome(spark, folder)[:2] == expected[:2]


def _version_files(folder):
    return {os.path.join(p, f) for p, _, names in os.walk(os.path.join(folder, "versions")) for f in names if f.endswith(".parquet")}


def test_a_batch_opens_only_files_that_may_hold_its_deals(spark, monkeypatch):
    """Made-up sales, in four batches of 300 deals with interleaved numbers."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    holds = []
    for i in range(4):
        before = _version_files(folder)
        deal_store.merge_batch(spark, folder, fx.deals(spark, [fx.deal(n, "7", JAN) for n in range(i, 1200, 4)]), f"b{i}")
        holds.append(_version_files(folder) - before)
    opened = []
    read = deal_store._read
    monkeypatch.setattr(deal_store, "_read", lambda s, schema, paths: opened.extend(paths) or read(s, schema, paths))
    late = fx.deals(spark, [fx.deal(402, "7", FEB, received=LATER), fx.deal(9_999, "7", FEB, received=LATER)])
    assert deal_store.merge_batch(spark, folder, late, "late") == [dt.date(2000, 1, 1), dt.date(2000, 2, 1)]
    assert opened and set(opened) <= holds[2] and len(opened) == 1
    assert deal_store.read_clean(spark, folder).filter("month = '2000-02-01'").count() == 2


def test_no_stored_deal_is_missed_by_the_index(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deals = spark.range(0, 20_000, 2).select((F.col("id") * 7_919).alias("deal_id"))
    deals.repartitionByRange(4, F.xxhash64("deal_id")).write.parquet(f"{folder}/t")
    table = spark.read.schema("deal_id long").parquet(f"{folder}/t")
    depth = file_index.depth_for(10_000)
    assert depth == 2
    index = file_index.build(table, "deal_id", depth).withColumn("folder", F.lit("t")).cache()
    assert len(file_index.files_with(index, {"t": depth}, deals, "deal_id")) == 4
    for n in (0, 7_919 * 200):
        one = spark.createDataFrame([(n,)], "deal_id long")
        own = table.filter(F.col("deal_id") == n).select("_metadata.file_name").first()[0]
        assert f"t/{own}" in file_index.files_with(index, {"t": depth}, one, "deal_id")
    others = spark.range(500).select((F.col("id") * 2 + 1).alias("deal_id")).collect()
    wrong = sum(bool(file_index.files_with(index, {"t": depth}, spark.createDataFrame([r], "deal_id long"), "deal_id"))
                for r in others[:20])
    assert wrong <= 2


def test_changes_add_up_to_the_totals_after_a_restart(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"category_mtd": live_tables.CATEGORY_MTD}
    first, second = _two_batches(spark)
    deal_store.merge_batch(spark, folder, first, "a", tables)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        def stopped(*args, **kwargs):
            raise InterruptedError
        patch.setattr(deal_store.store, "replace_partitions", stopped)
        deal_store.merge_batch(spark, folder, second, "b", tables)
    deal_store.merge_batch(spark, folder, second, "b", tables)
    changes = deal_store.read_changes(spark, folder, "category_mtd")
    zero = F.lit(0)
    summed = (changes.groupBy("month", "associate_id", "category")
              .agg(F.sum(F.col("mtd_after") - F.coalesce("mtd_before", zero)).cast("decimal(18,2)").alias("mtd"),
                   F.sum(F.col("n_rows_after") - F.coalesce("n_rows_before", zero)).alias("n_rows")).filter("n_rows > 0"))
    totals = deal_store.read_table(spark, folder, "category_mtd", live_tables.CATEGORY_MTD_SCHEMA)
    assert S.spark_bag(summed) == S.spark_bag(totals) and totals.count() == 2
    gone = [(r.associate_id, r.n_rows_before, r.n_rows_after) for r in changes.filter("seq = 1").orderBy("associate_id", "month").collect()]
    assert gone == [("7", 1, 0), ("7", None, 1), ("8", 1, 0), ("8", None, 1)]


def test_a_sale_in_one_team_leaves_the_files_of_others(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    people = [("7", "Ann", "A", "D1", None), ("8", "Bo", "B", "D1", None), ("9", "Cy", "C", "D2", None)]
    roster = spark.createDataFrame(people, schemas.ROSTER)
    teams = spark.createDataFrame([("D1", "One"), ("D2", "Two")], schemas.TEAMS)
    tables = {"facts": live_tables.CATEGORY_FACTS, "performance": live_tables.performance(roster, teams)}
    sales = [fx.deal(n, who, JAN) for n, who in enumerate("778999")] + [fx.deal(20, "unknown", JAN)]
    deal_store.merge_batch(spark, folder, fx.deals(spark, sales), "a", tables)
    late = [fx.deal(n, "8", JAN, received=LATER) for n in (30, 31)]
    deal_store.merge_batch(spark, folder, fx.deals(spark, late), "b", tables)
    new = spark.read.parquet(f"{folder}/performance/batch=b")
    assert {r.team_code for r in new.collect()} == {"D1"} and new.count() == 2
    expected = monthly.build_performance(ingest.clean_deals(fx.deals(spark, sales + late)), roster, teams)
    found = deal_store.read_table(spark, folder, "performance", snapshots.PERFORMANCE_SCHEMA)
    assert S.spark_bag(found) == S.spark_bag(expected)
    undone = [fx.deal(n, "9", JAN, credit="-1.00", received=LATER) for n in (3, 4, 5)]
    deal_store.merge_batch(spark, folder, fx.deals(spark, undone), "c", tables)
    left = deal_store.read_table(spark, folder, "performance", snapshots.PERFORMANCE_SCHEMA)
    assert S.spark_bag(left) == S.spark_bag(expected.filter("team_code is null or team_code = 'D1'"))
    deal_store.compact(spark, folder)
    assert S.spark_bag(deal_store.read_table(spark, folder, "performance", snapshots.PERFORMANCE_SCHEMA)) == S.spark_bag(left)


def test_small_batches_are_folded_as_they_come(spark, monkeypatch):
    monkeypatch.setattr(deal_store, "FOLD", 2)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales = [fx.deal(n % 5, "7", JAN if n % 2 else FEB, received=LATER + dt.timedelta(hours=n)) for n in range(7)]
    for n, sale in enumerate(sales):
        deal_store.merge_batch(spark, folder, fx.deals(spark, [sale]), f"b{n}")
    assert [b.level for b in deal_store.live_batches(spark, folder)] == [2, 1, 0]
    assert deal_store.committed_batches(spark, folder).count() == 7
    assert S.spark_bag(deal_store.read_clean(spark, folder)) == S.spark_bag(ingest.clean_deals(fx.deals(spark, sales)))


def test_folding_leaves_one_small_file_and_the_same_months(spark):
    tables = S.data_dir("sf0.001")
    found = jobs.compact_deal_store(spark, tables)
    months = ingest.clean_deals(read_deals(spark, tables)).groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("credit").cast("decimal(18,2)").alias("credit"))
    assert S.spark_bag(found.select("month", "n_rows", "credit")) == S.spark_bag(months)
    files = found.select("files_before", "files_after").distinct().collect()
    assert len(files) == 1 and files[0].files_before >= 5 and files[0].files_after == 1


def test_a_batch_is_not_held_in_memory(spark, monkeypatch):
    """A batch may be a whole feed, and cached partitions are far larger than the files they come from."""
    def held(*args):
        raise AssertionError("the batch is cached")

    for name in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(1)), name, held)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, make in enumerate(["RAM", "GMC"]):
        received = dt.datetime(2000, 2, 1 + n, tzinfo=dt.timezone.utc)
        deal_store.merge_batch(spark, folder, fx.deals(spark, [fx.deal(1, "7", fx.FEB, make=make, received=received)]), f"b{n}")
    assert [r.make for r in deal_store.read_clean(spark, folder).collect()] == ["GMC"]
