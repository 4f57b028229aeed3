"""Replayed requests, shared labels and the credit journal against plain versions."""

import datetime as dt
import tempfile
from collections import defaultdict

import duckdb
import pytest

import fixtures as fx
import support as S
from oracle_cases import RELATIONS
from tallyboard import schemas
from tallyboard.operators import boards, replay
from tallyboard.plans import jobs
from tallyboard.streaming import credit_journal

NOON = dt.datetime(2000, 1, 5, 12, tzinfo=dt.timezone.utc)


def _boards_at(tables, asked_at):
    """Board rows that the deals received up to an instant give, by (month, team, mode)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("roster", "teams"):
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    con.execute(f"CREATE TABLE deals AS SELECT * FROM read_parquet('{tables}/deals.parquet') "
                f"WHERE received_at <= TIMESTAMPTZ '{asked_at.isoformat()}+00'")
    for relation in ("clean_deals", "performance", "status_rows"):
        con.execute(f"CREATE TABLE {relation} AS {S.sql_file(RELATIONS[relation])}")
    found = defaultdict(list)
    rows = con.execute(f"SELECT month, team_code, status_mode, board_rank, associate_id, category, mtd FROM status_rows "
                       f"ORDER BY board_rank, associate_id, category NULLS FIRST").fetchall()
    for *board, rank, who, category, mtd in rows:
        found[tuple(board)].append((len(found[tuple(board)]) + 1, who, category, mtd, rank))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_boards_as_seen(spark, folder):
    tables = S.data_dir(folder)
    today = {(month, mode, who, category): (mtd, rank) for (month, _, mode), rows
             in _boards_at(tables, dt.datetime(2100, 1, 1)).items() for _, who, category, mtd, rank in rows}
    asked = {r.request_id: r.asked_at for r in jobs.read_requests(spark, tables).collect()}
    every = sorted(jobs.normalize_requests(spark, tables).collect(), key=lambda r: r.request_id)
    # Each takes a plain rebuild of all boards, so about twenty requests spread over the table are compared.
    chosen = every[::max(1, len(every) // 20)]
    expected = []
    for r in chosen:
        then = _boards_at(tables, asked[r.request_id])
        for month in (r.requested_month, r.fallback_month):
            if rows := then.get((month, r.team_code, r.status_mode)):
                expected += [(r.request_id, month, *row, *today.get((month, r.status_mode, row[1], row[2]), (None, None)))
                             for row in rows]
                break
    assert expected
    found = jobs.boards_as_seen(spark, tables)
    S.assert_same_rows(found.filter(found.request_id.isin([r.request_id for r in chosen])), expected)


def test_looking_at_a_board_again_stores_nothing_more(spark, monkeypatch):
    """Made-up requests, three or thirty, for a month that no longer changes."""
    frame, stored = type(spark.range(1)), []

    def counted(df, eager=True, checkpoint=frame.checkpoint):
        stored.append(checkpoint(df, eager))
        return stored[-1]

    monkeypatch.setattr(frame, "checkpoint", counted)
    raw = fx.deals(spark, [fx.deal(n, who, fx.FEB, products=["BPP"]) for n, who in enumerate(["100", "20", "3", "20"])])
    roster = spark.createDataFrame([(who, "Al", "Lee", "T01", None) for who in ("100", "20", "3")], schemas.ROSTER)
    sizes = []
    for n in (3, 30):
        asked = fx.requests(spark, [(i, fx.MAR + dt.timedelta(days=i), "team", "2000-02", "T01", "") for i in range(n)])
        seen = replay.boards_as_seen(raw, roster, boards.normalize_requests(asked), boards.status_rows(fx.performance(spark)))
        assert seen.count() == 6 * n
        sizes.append(sum(df.count() for df in stored))
        stored.clear()
    assert sizes[0] == sizes[1] > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_reuse(spark, folder):
    tables = S.data_dir(folder)
    asked = {r.request_id: r.asked_at for r in jobs.read_requests(spark, tables).collect()}
    fell_back = {r.request_id: r.fell_back for r in jobs.request_fallback(spark, tables).collect()}
    latest, expected = {}, []
    for r in sorted(jobs.normalize_requests(spark, tables).collect(), key=lambda r: (asked[r.request_id], r.request_id)):
        now = asked[r.request_id]
        for n, month in enumerate([r.requested_month] + [r.fallback_month] * fell_back[r.request_id], 1):
            builds = month not in latest or now - latest[month] >= dt.timedelta(minutes=135)
            if builds:
                latest[month] = now
            expected.append((r.request_id, n, now, month, builds, latest[month]))
    S.assert_same_rows(jobs.snapshot_reuse(spark, tables), expected)


def test_busy_months_are_built_every_so_often(spark):
    """Made-up requests for three months, some at the same instant, so that many are served by one build."""
    rows = [(n, NOON + dt.timedelta(minutes=7 * (n // 2)), [fx.FEB, fx.MAR, dt.date(2000, 4, 1)][n % 3], fx.FEB, n % 5 == 0)
            for n in range(900)]
    resolved = spark.createDataFrame(rows, "request_id long, asked_at timestamp, requested_month date, fallback_month date, fell_back boolean")
    latest, expected = {}, []
    for n, now, month, other, fell_back in rows:
        for k, m in enumerate([month] + [other] * fell_back, 1):
            builds = m not in latest or now - latest[m] >= dt.timedelta(minutes=135)
            latest[m] = now if builds else latest[m]
            expected.append((n, k, m, builds, (latest[m] - NOON).total_seconds()))
    found = replay.snapshot_reuse(resolved, 135).selectExpr(
        "request_id", "lookup_no", "month", "caused_build",
        f"cast(unix_seconds(built_at) - {int(NOON.timestamp())} as double)")
    S.assert_same_rows(found, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ambiguous_labels(spark, folder):
    tables = S.data_dir(folder)
    labels = {r.associate_id: r for r in jobs.associate_labels(spark, tables).collect()}
    members = defaultdict(set)
    for r in jobs.board_positions(spark, tables).filter("status_mode = 'all'").collect():
        if r.associate_id in labels and labels[r.associate_id].short_label is not None:
            members[r.month, r.team_code].add(r.associate_id)
    expected = []
    for (month, team), people in members.items():
        for who in people:
            mine = labels[who]
            same = sum(labels[p].short_label == mine.short_label for p in people)
            if same > 1:
                alone = sum(labels[p].full_label == mine.full_label for p in people) == 1
                expected.append((month, team, mine.short_label, who, mine.full_label, same, alone))
    S.assert_same_rows(jobs.ambiguous_labels(spark, tables), expected)


def test_journal_does_not_depend_on_batches_or_stops(spark, monkeypatch):
    hours = [dt.timedelta(hours=h) for h in (0, 2, 5, 30, 31, 60, 61, 90)]
    sales = [fx.deal(n % 3, "7", fx.FEB, received=NOON + h, credit=c, make=m) for n, (h, c, m) in enumerate(
        zip(hours, ["1.00", "0.50", "1.00", "1.00", "-1.00", "0.50", "1.00", "0.34"], ["RAM", "RAM", None, "GMC"] * 2, strict=True))]
    whole, parts = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    credit_journal.add_arrivals(spark, whole, fx.deals(spark, sales), "all")
    assert S.spark_bag(credit_journal.journal(spark, parts)) == []
    for n, part in enumerate([sales[5:7], sales[:2], sales[2:4], sales[4:5] + sales[7:]]):
        if n == 2:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                def stopped(*args):
                    raise InterruptedError
                patch.setattr(credit_journal, "_summed", stopped)
                credit_journal.add_arrivals(spark, parts, fx.deals(spark, part), f"b{n}")
        for _ in range(2):
            credit_journal.add_arrivals(spark, parts, fx.deals(spark, part), f"b{n}")
    found = S.spark_bag(credit_journal.journal(spark, parts))
    assert found == S.spark_bag(credit_journal.journal(spark, whole)) and len(found) > 4
