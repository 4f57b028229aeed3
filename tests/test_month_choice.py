"""Reports of a chosen month, and reports over a feed without deals."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyboard.plans import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("board, every_month", [
    (jobs.make_board, jobs.all_make_boards),
    (jobs.calendar_board, lambda spark, tables: jobs.all_calendar_boards(spark, tables).filter("scope = ''")),
])
def test_boards_of_older_months(spark, tables, board, every_month):
    older, latest = dt.date(2022, 5, 17), None
    stored = every_month(spark, tables)
    for chosen in (older, latest):
        month = stored.agg(F.max("month")).first()[0] if chosen is None else chosen.replace(day=1)
        own = board(spark, tables, month=chosen)
        shared = [c for c in own.columns if c in stored.columns]
        assert _rows(own.select(shared)) == _rows(stored.filter(F.col("month") == month).select(shared)) != []
    assert board(spark, tables, month=dt.date(1999, 1, 1)).count() == 0


def test_only_the_chosen_month_is_read(spark, tables):
    chosen = jobs.month_snapshot(spark, tables, dt.date(2022, 5, 17))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0] and "2022-05-01" in plan
    assert {r["month"] for r in chosen.select("month").distinct().collect()} == {dt.date(2022, 5, 1)}


@pytest.fixture(scope="module")
def no_deals(spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_deals")
    for name in os.listdir(tables):
        if name != "deals.parquet":
            (folder / name).symlink_to(os.path.join(tables, name))
    spark.read.parquet(f"{tables}/deals.parquet").limit(0).write.parquet(str(folder / "deals.parquet"))
    return str(folder)


@pytest.mark.parametrize("report", [
    jobs.all_team_boards, jobs.all_make_boards, jobs.all_calendar_boards, jobs.make_board, jobs.calendar_board,
    jobs.month_snapshot, jobs.refresh_snapshots, jobs.team_board, jobs.monthly_team_leaders,
    jobs.approx_active_associates])
def test_reports_without_deals_are_empty(spark, no_deals, report):
    assert report(spark, no_deals).count() == 0
