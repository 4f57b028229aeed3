"""One job per report: each takes a session and the folder holding the input
tables, and returns the report as a DataFrame.

The clean deal store and the monthly snapshots of a set of input files are
built once and stored in the shared folder named by ``spark.checkpoint.dir``
(keyed by a fingerprint of the input files); reports of this and later
applications read them from there, refreshed months included. Jobs that keep
their own state (merged batches, streams, exported series) write to a fresh run
folder inside the same shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import days_in_month, month_key, month_label
from tallyboard.functions.measures import BPP, ZURICH, remainder_clamped, remainder_signed, units
from tallyboard.functions.text import short_label
from tallyboard.operators import boards, daily, forecast, graph, history, ingest, insights, monthly, replay, series
from tallyboard.operators import roster as roster_ops
from tallyboard.operators.ordering import number_rows
from tallyboard.plans import deal_store, live_tables, snapshots
from tallyboard.session import fit_tasks, run_folder, stored
from tallyboard.sources import store
from tallyboard.streaming import credit_journal as journal
from tallyboard.streaming import deal_stream
from tallyboard.sources import tables
from tallyboard.sources.tables import (
    table_path, read_build_log, read_requests, read_roster, read_slot_map, read_teams,
)


def _feed(spark: SparkSession, tables_dir: str) -> str:
    """Path of the deal feed. The session's tasks are sized to it, as every other table is smaller."""
    path = table_path(tables_dir, "deals")
    fit_tasks(spark, store.stored_bytes(spark, path))
    return path


def read_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    _feed(spark, tables_dir)
    return tables.read_deals(spark, tables_dir)


def _inputs(tables_dir: str, *names: str) -> list[str]:
    return [table_path(tables_dir, n) for n in names]


def _clean_store(spark: SparkSession, tables_dir: str) -> str:
    """The clean deal store (and its quarantine) of this feed, ingested once."""
    return store.materialised(
        spark, "ingest", [_feed(spark, tables_dir)],
        lambda folder: store.write_ingest(read_deals(spark, tables_dir), folder))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean deals, read from the stored clean table of this feed."""
    return store.read_clean(spark, _clean_store(spark, tables_dir))


def _snapshot_store(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """The stored monthly snapshot of one kind for these inputs, built once with its manifest."""
    people = ("roster", "teams") if kind == "performance" else ("roster",)
    return store.materialised(
        spark, f"snapshot-{kind}", [_feed(spark, tables_dir), *_inputs(tables_dir, *people)],
        lambda folder: snapshots.build_all(spark, _clean(spark, tables_dir), read_roster(spark, tables_dir),
                                           read_teams(spark, tables_dir), folder, kinds=(kind,)))


def _performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performance relation, read from its stored monthly snapshot."""
    return snapshots.read_performance(spark, _snapshot_store(spark, tables_dir, "performance"))


# ---------------------------------------------------------------- ingestion

def ingest_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, normalise and de-duplicate the feed into the clean store."""
    return _clean(spark, tables_dir)


def quarantine_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected by ingestion, each with the first failing check."""
    return store.read_quarantine(spark, _clean_store(spark, tables_dir))


def deal_corrections_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.corrections_audit(read_deals(spark, tables_dir))


def feed_repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_health(read_deals(spark, tables_dir))


# ---------------------------------------------------------------- monthly facts

def category_mtd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.category_mtd(_clean(spark, tables_dir))


def product_mtd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.product_mtd(_clean(spark, tables_dir))


def personal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.personal_totals(_clean(spark, tables_dir))


def _ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team ranks per associate and month, as stored on every row of the performance snapshot."""
    return (_performance(spark, tables_dir)
            .select("month", "associate_id", "team_code", "personal_total",
                    "rank_all", "rank_new", "rank_used")
            .dropDuplicates(["month", "associate_id"]))


def team_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranks(spark, tables_dir)


def enrich_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_ops.enrich_roster(_clean(spark, tables_dir), read_roster(spark, tables_dir),
                                    read_teams(spark, tables_dir))


def associate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_ops.associate_labels(read_roster(spark, tables_dir))


def ambiguous_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Associates whose short label also stands for someone else on the same team board."""
    return roster_ops.ambiguous_labels(_performance(spark, tables_dir), read_roster(spark, tables_dir))


def team_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_ops.team_list(read_teams(spark, tables_dir))


def roster_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_ops.roster_gaps(_clean(spark, tables_dir), read_roster(spark, tables_dir),
                                  read_teams(spark, tables_dir))


def build_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly performance relation, written by month with a manifest entry per month."""
    return _performance(spark, tables_dir)


def build_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly day-by-day calendar, written by month with a manifest entry per month."""
    return snapshots.read_calendar(spark, _snapshot_store(spark, tables_dir, "calendar"))


def densify_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.densify_performance(_performance(spark, tables_dir))


def monthly_team_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every performance row with its position on its team's monthly board and a short label."""
    perf = _performance(spark, tables_dir)
    placed = number_rows(perf, ["month", "team_code"],
                         [F.col("rank_all").asc(), F.col("associate_id").asc(),
                          F.col("category").asc_nulls_first()])
    return placed.select("month", "team_code", "pos", "rank_all", "associate_id",
                         short_label("first_name", "last_name").alias("label"),
                         "category", "mtd", "personal_total")


# ---------------------------------------------------------------- boards

def _one_month(spark: SparkSession, folder: str, month: dt.date | None) -> list[dt.date]:
    """The month holding ``month``, or the latest one that the snapshot's manifest lists (none if it is empty)."""
    if month is None:
        month = _latest(snapshots.read_log(spark, folder), "month")
    return [] if month is None else [month.replace(day=1)]


def _board_context(spark: SparkSession, tables_dir: str, kinds=None, perf: DataFrame | None = None):
    perf = _performance(spark, tables_dir) if perf is None else perf
    status = boards.status_rows(perf)
    reqs = boards.normalize_requests(read_requests(spark, tables_dir))
    if kinds is not None:
        reqs = reqs.filter(F.col("board").isin(list(kinds)))
    return status, boards.resolve_requests(reqs, status)


def normalize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.normalize_requests(read_requests(spark, tables_dir)).select(
        "request_id", "board", "today", "team_code", "status_mode",
        "requested_month", "fallback_month", "is_live")


def request_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, resolved = _board_context(spark, tables_dir)
    return boards.request_fallback(resolved)


def boards_as_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested board as it stood when it was asked for, beside today's figures, to settle disputes."""
    return replay.boards_as_seen(
        read_deals(spark, tables_dir), read_roster(spark, tables_dir),
        boards.normalize_requests(read_requests(spark, tables_dir)),
        boards.status_rows(_performance(spark, tables_dir)))


def snapshot_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which board requests would cause a snapshot build, and the build that serves each of the others."""
    _, resolved = _board_context(spark, tables_dir)
    return replay.snapshot_reuse(resolved, snapshots.FRESH_MINUTES).select(
        "request_id", "lookup_no", "asked_at", "month", "caused_build", "built_at")


def empty_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, resolved = _board_context(spark, tables_dir)
    return boards.empty_boards(resolved)


def board_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    status, resolved = _board_context(spark, tables_dir)
    return boards.board_headers(resolved, boards.requested_boards(resolved, status))


def _requested(spark: SparkSession, tables_dir: str, kind: str, perf: DataFrame | None = None):
    """Requests of one board kind, resolved, and the rows of the boards they show (each once)."""
    status, resolved = _board_context(spark, tables_dir, kinds=[kind], perf=perf)
    return resolved, boards.requested_boards(resolved, status.drop("team_name"))


def _team_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.board_slots(read_slot_map(spark, tables_dir), series.TEAM)


def team_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team board request served from the stored performance snapshot."""
    resolved, placed = _requested(spark, tables_dir, "team")
    return boards.team_board(resolved, placed, _team_slots(spark, tables_dir))


def bpp_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved, placed = _requested(spark, tables_dir, "bpp")
    return boards.product_board(resolved, placed, BPP)


def zurich_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved, placed = _requested(spark, tables_dir, "zurich")
    return boards.product_board(resolved, placed, ZURICH)


def status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.status_rows(_performance(spark, tables_dir)).select(
        "month", "team_code", "status_mode", "associate_id", "category", "board_rank", "mtd")


def board_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.board_positions(_performance(spark, tables_dir)).select(
        "month", "team_code", "status_mode", "pos", "associate_id", "category", "board_rank")


def label_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.label_runs(boards.board_positions(_performance(spark, tables_dir)))


def all_team_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every board of every month, team and mode, with labels and slots, stored by month."""
    placed = boards.board_positions(_performance(spark, tables_dir))
    slots = series.board_slots(read_slot_map(spark, tables_dir), series.TEAM)
    out = (placed.join(F.broadcast(slots), "category", "left")
           .select("month", "team_code", "status_mode", "pos", "associate_id", "label",
                   "category", "mtd", "slot"))
    folder = run_folder(spark, "boards")
    store.by_month(out).write.mode("overwrite") \
        .partitionBy("month").parquet(f"{folder}/team")
    return spark.read.schema(out.schema).parquet(f"{folder}/team").select(
        "month", "team_code", "status_mode", "pos", "associate_id", "label", "category", "mtd", "slot")


def all_product_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BPP and Zurich boards of every month and team, for modes all and new."""
    perf = _performance(spark, tables_dir)
    placed = boards.board_positions(perf)
    rows = placed.filter(F.col("status_mode").isin(boards.ALL, boards.NEW)
                         & F.col("category").isin(BPP, ZURICH))
    without = (F.when(F.col("category") == BPP, remainder_clamped("personal_total", "mtd"))
               .otherwise(remainder_signed("personal_total", "mtd")))
    return rows.select("month", "team_code", "status_mode", F.col("category").alias("product"), "pos",
                       "associate_id", "label",
                       F.col("mtd").alias("with_product"), without.alias("without_product"))


# ---------------------------------------------------------------- series

def charted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.charted_rows(_performance(spark, tables_dir), read_slot_map(spark, tables_dir))


def make_board(spark: SparkSession, tables_dir: str, month: dt.date | None = None) -> DataFrame:
    """The make board of one month (default: the latest with sales)."""
    folder = _snapshot_store(spark, tables_dir, "performance")
    perf = snapshots.read_performance(spark, folder, _one_month(spark, folder, month))
    return series.make_board(perf, read_slot_map(spark, tables_dir))


def _team_requests(spark: SparkSession, tables_dir: str):
    resolved, placed = _requested(spark, tables_dir, "team")
    return resolved, boards.with_slots(placed, _team_slots(spark, tables_dir))


def all_make_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The make board of every month in one run, stored by month."""
    out = series.make_board(_performance(spark, tables_dir), read_slot_map(spark, tables_dir))
    folder = run_folder(spark, "boards")
    store.by_month(out).write.mode("overwrite").partitionBy("month").parquet(f"{folder}/make")
    return spark.read.schema(out.schema).parquet(f"{folder}/make").select(
        "month", "pos", "associate_id", "label", "category", "slot", "y")


def series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved, placed = _team_requests(spark, tables_dir)
    return series.series_points(placed, resolved)


def series_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved, placed = _team_requests(spark, tables_dir)
    return series.series_legend(placed, resolved)


def stacked_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved, placed = _team_requests(spark, tables_dir)
    return series.stacked_totals(placed, resolved)


def export_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart-ready JSON series of every requested board and every month's make board."""
    perf = _performance(spark, tables_dir)
    slot_map = read_slot_map(spark, tables_dir)
    status, resolved = _board_context(spark, tables_dir, perf=perf)
    placed = stored(boards.requested_boards(resolved, status.drop("team_name")).drop("run"), "placed")
    kind = F.col("board")
    parts = [series.team_series(boards.with_slots(placed, series.board_slots(slot_map, series.TEAM)),
                                resolved.filter(kind == "team"))]
    for product, name in ((BPP, "bpp"), (ZURICH, "zurich")):
        parts.append(series.product_series(boards.product_rows(placed, product),
                                           resolved.filter(kind == name), product, name))
    parts.append(series.make_series(series.make_board(perf, slot_map), perf))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    folder = run_folder(spark, "series")
    store.by_month(out).write.mode("overwrite") \
        .partitionBy("month").json(folder, compression="gzip")
    schema = "board string, request_id bigint, slot int, legend string, points string, month date"
    return spark.read.schema(schema).json(folder).select(
        "board", "request_id", "month", "slot", "legend", "points")


# ---------------------------------------------------------------- calendar

def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.read_calendar(spark, _snapshot_store(spark, tables_dir, "calendar"))


def calendar_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.calendar_cells(_calendar(spark, tables_dir))


def calendar_top_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.calendar_top_rows(_calendar(spark, tables_dir))


def all_calendar_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar boards of every month and scope, stored by month."""
    out = daily.all_calendar_boards(_calendar(spark, tables_dir))
    folder = run_folder(spark, "boards")
    store.by_month(out).write.mode("overwrite") \
        .partitionBy("month").parquet(f"{folder}/calendar")
    return spark.read.schema(out.schema).parquet(f"{folder}/calendar").select(
        "month", "scope", "pos", "is_top", "location", "associate_id", "category", "mtd",
        "days_in_month")


def calendar_board(spark: SparkSession, tables_dir: str, location: str = "",
                   month: dt.date | None = None) -> DataFrame:
    """The calendar board of one month (default: the latest with sales), for all stores or one store."""
    folder = _snapshot_store(spark, tables_dir, "calendar")
    return daily.calendar_board(snapshots.read_calendar(spark, folder, _one_month(spark, folder, month)), location)


def report_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    months = _clean(spark, tables_dir).select("month").distinct()
    return months.select("month", days_in_month("month").cast("int").alias("days_in_month"),
                         month_label("month").alias("month_label"),
                         month_key("month").alias("month_key"))


# ---------------------------------------------------------------- snapshots

def _latest(df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]


def month_snapshot(spark: SparkSession, tables_dir: str, date: dt.date | None = None) -> DataFrame:
    """Stored performance rows of the month holding ``date`` (default: the latest month with sales).

    Only that month's partition of the snapshot is read.
    """
    folder = _snapshot_store(spark, tables_dir, "performance")
    return snapshots.read_performance(spark, folder, _one_month(spark, folder, date))


def refresh_snapshots(spark: SparkSession, tables_dir: str,
                      months: list[dt.date] | None = None) -> DataFrame:
    """Refresh chosen months of a store seeded with the months before them (default: the last three)."""
    clean = _clean(spark, tables_dir)
    if months is None:
        months = [r["month"] for r in clean.select("month").distinct()
                  .orderBy(F.col("month").desc()).limit(3).collect()]
    folder = run_folder(spark, "snapshots")
    return snapshots.refresh_chosen_months(spark, clean, read_roster(spark, tables_dir),
                                           read_teams(spark, tables_dir), folder, months)


def _instant(micros: int | None) -> dt.datetime | None:
    """A UTC instant from microseconds since the epoch (independent of any time zone setting)."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def _now(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Default clock for freshness checks: the newest build in the build log."""
    return _instant(read_build_log(spark, tables_dir).agg(F.max(F.unix_micros("built_at"))).first()[0])


def stale_months(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    now = _now(spark, tables_dir) if now is None else now
    return snapshots.stale_months(_clean(spark, tables_dir), read_build_log(spark, tables_dir), now)


def refresh_stale_snapshots(spark: SparkSession, tables_dir: str,
                            now: dt.datetime | None = None) -> DataFrame:
    """Rebuild the stale months of the snapshots that all boards read; returns the build log afterwards."""
    now = _now(spark, tables_dir) if now is None else now
    log = read_build_log(spark, tables_dir)
    for kind in snapshots.KINDS:
        log = snapshots.refresh_stale(spark, _clean(spark, tables_dir), read_roster(spark, tables_dir),
                                      read_teams(spark, tables_dir), log, _snapshot_store(spark, tables_dir, kind),
                                      now, kinds=(kind,))
    return log


# ---------------------------------------------------------------- reports

def idle_associates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.idle_associates(_clean(spark, tables_dir), read_roster(spark, tables_dir))


def units_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.units_rollup(_clean(spark, tables_dir))


def associate_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.associate_streaks(_clean(spark, tables_dir))


def running_mtd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.running_mtd(_clean(spark, tables_dir))


def top_sellers_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.top_sellers_by_location(_clean(spark, tables_dir))


def year_over_year_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.year_over_year_units(_clean(spark, tables_dir), read_roster(spark, tables_dir))


def team_unit_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.team_unit_percentiles(_clean(spark, tables_dir), read_roster(spark, tables_dir))


def approx_active_associates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.approx_active_associates(_clean(spark, tables_dir))


def team_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.team_monthly_summary(_clean(spark, tables_dir), read_roster(spark, tables_dir),
                                         read_teams(spark, tables_dir))


def product_attach_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.product_attach_rates(_clean(spark, tables_dir), read_roster(spark, tables_dir))


def board_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.board_demand(read_requests(spark, tables_dir))


def associate_career(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.associate_career(_ranks(spark, tables_dir))


def tenure_ramp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.tenure_ramp(_clean(spark, tables_dir), read_roster(spark, tables_dir))


def late_deals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.late_deals_report(_clean(spark, tables_dir))


def associate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly credit, rank and board position of every associate over time."""
    return insights.associate_trend(_ranks(spark, tables_dir),
                                    boards.board_positions(_performance(spark, tables_dir)))


def associate_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each associate's monthly trend, with the change against their previous selling month."""
    return associate_trend(spark, tables_dir).select(
        "month", "associate_id", "team_code", F.col("personal_total").alias("credit"), "rank_all",
        F.col("board_pos").alias("first_pos"), "prev_month", "credit_change")


def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.rank_movement(_ranks(spark, tables_dir))


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race within each team and month: every day that brought a new leader, and from whom they took over."""
    return history.lead_changes(insights.running_mtd(_clean(spark, tables_dir)), read_roster(spark, tables_dir)).select(
        "month", "team_code", "sale_date", "associate_id", "mtd_credit", "prev_associate_id")


def month_close_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team standings as known when each month closed, beside the final ones."""
    return history.month_close_standings(read_deals(spark, tables_dir), read_roster(spark, tables_dir))


def snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which figures of the stored monthly snapshots no longer hold, because of later arrivals."""
    return history.snapshot_drift(read_deals(spark, tables_dir), read_build_log(spark, tables_dir)).select(
        "month", "associate_id", "category", "built_at", "stored_mtd", "current_mtd")


def double_sold_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles credited under more than one deal, to find units that boards count twice."""
    return history.double_sold_vehicles(_clean(spark, tables_dir)).select(
        "stock_no", "deal_id", "sale_date", "credit", "n_deals")


def make_mix_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.make_mix_by_location(_clean(spark, tables_dir))


def split_deal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.split_deal_check(_clean(spark, tables_dir))


# ---------------------------------------------------------------- incremental and streaming

def _even_cutoffs(raw: DataFrame, batches: int) -> list[dt.datetime]:
    lo, hi = (_instant(v) for v in raw.agg(F.min(F.unix_micros("received_at")),
                                            F.max(F.unix_micros("received_at"))).first())
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * i for i in range(1, batches)]


def upsert_deals(spark: SparkSession, tables_dir: str,
                 cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """Merge the feed into a clean store batch by batch (default: five even arrival windows)."""
    raw = read_deals(spark, tables_dir)
    cutoffs = _even_cutoffs(raw, 5) if cutoffs is None else cutoffs
    folder = run_folder(spark, "deal_store")
    deal_store.merge_in_batches(spark, raw, folder, cutoffs)
    return deal_store.read_clean(spark, folder)


def compact_deal_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a clean store batch by batch, fold the batches, and report each month with the files readers open.

    Replaced files stay for the store's owner to remove, as readers may still be using them.
    """
    raw, folder = read_deals(spark, tables_dir), run_folder(spark, "deal_store")
    deal_store.merge_in_batches(spark, raw, folder, _even_cutoffs(raw, 5))
    before = deal_store.count_files(spark, folder)
    deal_store.compact(spark, folder)
    after = deal_store.count_files(spark, folder)
    return deal_store.read_clean(spark, folder).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), units(F.sum("credit")).alias("credit"),
        F.lit(before).cast("bigint").alias("files_before"), F.lit(after).cast("bigint").alias("files_after"))


def _stream(spark: SparkSession, tables_dir: str, tables) -> str:
    folder = run_folder(spark, "deal_store")
    deal_stream.run_deal_stream(spark, _feed(spark, tables_dir), folder, tables)
    return folder


def stream_ingest_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _stream(spark, tables_dir, None)
    return deal_store.read_clean(spark, folder)


def credit_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change to monthly credit by arrival day, so that payroll can follow totals without rereading them."""
    folder = run_folder(spark, "credit_journal")
    journal.follow_deals(spark, _feed(spark, tables_dir), folder)
    return journal.publish(spark, folder, f"{folder}/journal")


def stream_mtd(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _stream(spark, tables_dir, {"category_mtd": live_tables.CATEGORY_MTD})
    return deal_store.read_table(spark, folder, "category_mtd", live_tables.CATEGORY_MTD_SCHEMA)


def stream_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _stream(spark, tables_dir, {"product_mtd": live_tables.PRODUCT_MTD})
    return deal_store.read_table(spark, folder, "product_mtd", live_tables.PRODUCT_MTD_SCHEMA)


def stream_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _stream(spark, tables_dir, {"calendar": live_tables.CALENDAR_GRID})
    grid = deal_store.read_table(spark, folder, "calendar", live_tables.CALENDAR_GRID_SCHEMA)
    return daily.with_names(grid, read_roster(spark, tables_dir))


def stream_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster, teams = read_roster(spark, tables_dir), read_teams(spark, tables_dir)
    folder = _stream(spark, tables_dir, {"facts": live_tables.CATEGORY_FACTS,
                                         "performance": live_tables.performance(roster, teams)})
    return deal_store.read_table(spark, folder, "performance", snapshots.PERFORMANCE_SCHEMA)


def split_deal_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.split_deal_groups(_clean(spark, tables_dir))


def forecast_month_end_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end credit forecasts for the last twelve months, learned from the months before."""
    return forecast.forecast_month_end(_clean(spark, tables_dir))
