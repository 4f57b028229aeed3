"""Physical plans: no Python UDFs, cartesian products, nested-loop joins or single-task windows."""

import re
import tempfile

import pytest

import fixtures as fx
import support as S
from tallyboard import schemas
from tallyboard.operators import boards, ingest, monthly
from tallyboard.plans import deal_store, jobs
from tallyboard.streaming import credit_journal

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
# A window without partition keys runs in one task: its specification starts
# with an ordering or a frame instead of a partition expression.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]+ (ASC|DESC) NULLS)")

REPORTS = [
    "ingest_deals", "category_mtd", "product_mtd", "personal_totals", "team_ranks",
    "enrich_roster", "roster_gaps", "monthly_team_leaders", "status_rows", "board_positions",
    "label_runs", "team_board", "bpp_board", "board_headers", "request_fallback", "empty_boards",
    "series_points", "series_legend", "stacked_totals", "make_board", "charted_rows",
    "densify_performance", "calendar_top_rows", "calendar_cells", "calendar_board",
    "units_rollup", "associate_streaks", "running_mtd", "top_sellers_by_location",
    "year_over_year_units", "team_unit_percentiles", "approx_active_associates",
    "team_monthly_summary", "product_attach_rates", "board_demand", "associate_career",
    "tenure_ramp", "late_deals_report", "rank_movement", "make_mix_by_location",
    "split_deal_check", "idle_associates", "feed_repeats_report", "deal_corrections_audit",
    "forecast_month_end_units", "associate_trend", "all_product_boards",
    "associate_month_series", "lead_changes", "month_close_standings", "snapshot_drift", "double_sold_vehicles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_banned_operators(spark, name):
    plan = _plan(getattr(jobs, name)(spark, S.data_dir("sf0.001")))
    found = [op for op in BANNED if op in plan]
    assert not found, f"{name}: {found}"
    assert not any(UNPARTITIONED_WINDOW.search(line) for line in plan.splitlines()), name


def test_feed_scan_prunes_columns_and_pushes_filters(spark):
    spark.catalog.clearCache()  # cached copies from other tests would hide the scan
    plan = jobs.feed_repeats_report(spark, S.data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "FileScan parquet" in plan
    clean_plan = _plan(jobs.ingest.clean_deals(jobs.read_deals(spark, S.data_dir("sf0.001"))))
    assert "remarks" not in clean_plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(associate_id)]" in clean_plan


def test_month_snapshot_reads_one_partition(spark):
    plan = _plan(jobs.month_snapshot(spark, S.data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(month" in plan and "(month" in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_sellers_by_location(spark, S.data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_board_names_are_tidied_once(spark):
    labels = boards.labelled(boards.status_rows(fx.performance(spark)))
    assert _plan(labels).count("upper(trim(") <= 8


def test_ranks_are_worked_out_without_the_categories_sold(spark):
    clean = ingest.clean_deals(fx.deals(spark, [fx.deal(1, "7", fx.FEB, products=["BPP"]), fx.deal(2, "7", fx.FEB, make="RAM")]))
    roster = spark.createDataFrame([("7", "Ann", "A", "D1", None)], schemas.ROSTER)
    built = monthly.build_performance(clean, roster, spark.createDataFrame([("D1", "One")], schemas.TEAMS))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", _plan(built))
    assert len(scans) > 1 and sum("sold#" in columns for columns in scans) == 1
    assert sorted((r.category, float(r.mtd), r.rank_new) for r in built.collect()) == [("BPP", 1, 1), ("RAM", 1, 1), ("TOYOTA", 1, 1)]


def test_exported_series_are_compressed(spark):
    files = jobs.export_series(spark, S.data_dir("sf0.001")).inputFiles()
    assert files and all("/month=" in f and f.endswith(".json.gz") for f in files)


def test_folding_versions_shuffles_them_once(spark):
    versions = fx.deals(spark, [fx.deal(1, "7", fx.FEB), fx.deal(1, "7", fx.FEB), fx.deal(2, None, fx.FEB), fx.deal(2, None, fx.FEB)])
    folded = deal_store._folded(versions, 2)
    assert len(re.findall(r"Exchange \w+partitioning", _plan(folded))) == 1
    assert sorted((r.deal_id, r.outcome) for r in folded.collect()) == [(1, "kept"), (2, "missing_associate")]


def test_clean_rows_of_a_single_batch_are_not_grouped_again(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = fx.deals(spark, [fx.deal(1, "7", fx.FEB), fx.deal(1, "7", fx.FEB), fx.deal(2, None, fx.FEB)])
    deal_store.merge_batch(spark, folder, feed, "first")
    clean = deal_store.read_clean(spark, folder)
    assert "Exchange" not in _plan(clean)
    assert [r.deal_id for r in clean.collect()] == [1]


def test_a_batch_does_not_shuffle_what_is_stored(spark):
    """Made-up sales: of 400 stored deals the batch touches one."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deal_store.merge_batch(spark, folder, fx.deals(spark, [fx.deal(n, "7", fx.FEB) for n in range(400)]), "first")
    late = fx.deals(spark, [fx.deal(3, "7", fx.MAR), fx.deal(9_999, "7", fx.MAR)])
    stored = deal_store.stored_versions(spark, folder, late, deal_store.live_batches(spark, folder), "late")
    assert "hashpartitioning" not in _plan(stored)
    found = {r.deal_id for r in stored.collect()}
    assert 3 in found and len(found) <= 2


def test_journal_deals_out_versions_and_changes_once(spark):
    versions = fx.deals(spark, [fx.deal(1, "7", fx.FEB)]).select(*credit_journal.VERSIONS.names)
    assert "stock_no" not in versions.columns
    changes = credit_journal._changes(versions)
    assert len(re.findall(r"Exchange \w+partitioning", _plan(changes))) == 1
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    credit_journal.add_arrivals(spark, folder, fx.deals(spark, [fx.deal(1, "7", fx.FEB)]), "first")
    assert len(re.findall(r"Exchange \w+partitioning", _plan(credit_journal.journal(spark, folder)))) == 1
