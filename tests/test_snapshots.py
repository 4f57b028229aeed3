"""Stored snapshots: partial refreshes, emptied months and freshness."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

import fixtures as fx
import support as S
from tallyboard import schemas
from tallyboard.operators import ingest, monthly
from tallyboard.plans import jobs, snapshots
from tallyboard.sources.tables import read_build_log, read_deals, read_roster, read_teams


@pytest.fixture(scope="module")
def inputs(spark):
    tables = S.data_dir("sf0.001")
    clean = ingest.clean_deals(read_deals(spark, tables)).cache()
    return clean, read_roster(spark, tables), read_teams(spark, tables), read_build_log(spark, tables)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _bag(df):
    return S.spark_bag(df)


def test_refresh_replaces_only_chosen_months(spark, inputs):
    clean, roster, teams, _ = inputs
    months = [r[0] for r in clean.select("month").distinct().orderBy(F.desc("month")).limit(3).collect()]
    folder = _folder()
    summary = snapshots.refresh_chosen_months(spark, clean, roster, teams, folder, months)
    stored = snapshots.read_performance(spark, folder)
    full = monthly.build_performance(clean, roster, teams)
    chosen = F.col("month").isin(months)
    assert _bag(stored.filter(chosen)) == _bag(full.filter(chosen))
    seeded = monthly.build_performance(clean.filter(F.col("sale_date") < min(months)), roster, teams)
    assert _bag(stored.filter(~chosen)) == _bag(seeded.filter(~chosen))
    rebuilt = {(r.kind, r.month) for r in summary.filter("rebuilt").collect()}
    assert rebuilt == {(k, m) for k in snapshots.KINDS for m in months}
    before = _bag(stored)
    snapshots.refresh(spark, clean, roster, teams, folder, months)
    assert _bag(snapshots.read_performance(spark, folder)) == before
    log = snapshots.read_log(spark, folder)
    assert log.filter(F.col("month").isin(months)).count() == 2 * 2 * len(months)


def test_emptied_month_is_removed(spark, inputs):
    clean, roster, teams, _ = inputs
    month = clean.agg(F.max("month")).first()[0]
    folder = _folder()
    snapshots.build_all(spark, clean, roster, teams, folder)
    assert snapshots.read_calendar(spark, folder, [month]).count() > 0
    snapshots.refresh(spark, clean.filter(F.col("month") != month), roster, teams, folder, [month])
    assert snapshots.read_calendar(spark, folder, [month]).count() == 0
    assert snapshots.read_performance(spark, folder, [month]).count() == 0
    assert snapshots.read_performance(spark, folder).count() > 0


def test_freshness_boundary(spark, inputs):
    clean, *_ = inputs
    now = dt.datetime(2027, 1, 1, 12, 0)
    months = [r[0] for r in clean.select("month").distinct().orderBy("month").limit(4).collect()]
    log = spark.createDataFrame([
        (months[0], "performance", now - dt.timedelta(minutes=134), 1),
        (months[1], "performance", now - dt.timedelta(minutes=135), 1),
        (months[2], "performance", now + dt.timedelta(minutes=5), 1),
        (months[3], "performance", now - dt.timedelta(minutes=500), None),
        (months[3], "performance", now - dt.timedelta(minutes=10), 1),
    ], "month date, kind string, built_at timestamp, row_count bigint")
    stale = {(r.kind, r.month): r.last_built_at
             for r in snapshots.stale_months(clean, log, now).collect()}
    assert ("performance", months[0]) not in stale
    assert stale[("performance", months[1])] == now - dt.timedelta(minutes=135)
    assert stale[("performance", months[2])] is None
    assert ("performance", months[3]) not in stale
    assert ("calendar", months[0]) in stale


def test_refresh_stale_is_idempotent_at_the_same_time(spark, inputs):
    clean, roster, teams, build_log = inputs
    now = build_log.agg(F.max("built_at")).first()[0]
    folder = _folder()
    after = snapshots.refresh_stale(spark, clean, roster, teams, build_log, folder, now)
    n_stale = snapshots.stale_months(clean, build_log, now).count()
    assert after.count() == build_log.count() + n_stale
    assert snapshots.stale_months(clean, after, now).count() == 0
    again = snapshots.refresh_stale(spark, clean, roster, teams, after, folder, now)
    assert again.count() == after.count()


def test_boards_show_refreshed_months_in_this_and_later_applications(spark):
    """Made-up tables whose snapshot is refreshed from a feed with one more sale."""
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    month, sold = dt.date(2000, 1, 1), [fx.deal(n, "7", dt.date(2000, 1 + n % 2, 5)) for n in range(4)]
    for name, rows in (("deals", sold), ("roster", [("7", "Ann", "A", "D1", None)]), ("teams", [("D1", "One")])):
        table = fx.deals(spark, rows) if name == "deals" else spark.createDataFrame(rows, schemas.TABLES[name])
        table.write.parquet(f"{tables}/{name}.parquet")

    def shown():
        return {r.month: float(r.mtd) for r in jobs.monthly_team_leaders(spark, tables).collect()}

    assert shown() == {month: 2.0, dt.date(2000, 2, 1): 2.0}
    clean = ingest.clean_deals(fx.deals(spark, [*sold, fx.deal(9, "7", month), fx.deal(10, "7", dt.date(2000, 2, 9))]))
    roster, teams = read_roster(spark, tables), read_teams(spark, tables)
    snapshots.refresh(spark, clean, roster, teams, jobs._snapshot_store(spark, tables, "performance"), [month], ("performance",))
    expected = {month: 3.0, dt.date(2000, 2, 1): 2.0}
    assert shown() == expected
    assert jobs.month_snapshot(spark, tables, month).first().personal_total == 3
    own = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(own.rpartition("/")[0])      # as another application would
    assert spark.sparkContext.getCheckpointDir() != own
    assert shown() == expected
