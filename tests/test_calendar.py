"""Day-by-day calendar, its cells, top rows and boards."""

import datetime as dt

from pyspark.sql import functions as F

import fixtures as fx
from tallyboard.operators import daily, ingest, ordering
from tallyboard.schemas import CALENDAR_COLUMNS, ROSTER


def _roster(spark):
    return spark.createDataFrame([("1", "Al", "Lee", "T01", None)], ROSTER)


def test_month_lengths_and_totals(spark):
    rows = [fx.deal(i, "1", d) for i, d in enumerate(
        [dt.date(1999, 2, 28), dt.date(2000, 2, 29), dt.date(2000, 2, 29), dt.date(2000, 4, 30),
         dt.date(2000, 1, 31)])]
    cal = daily.build_calendar(ingest.clean_deals(fx.deals(spark, rows)), _roster(spark))
    got = {r.month: r for r in cal.collect()}
    feb99, feb00, apr, jan = (got[dt.date(1999, 2, 1)], got[dt.date(2000, 2, 1)],
                              got[dt.date(2000, 4, 1)], got[dt.date(2000, 1, 1)])
    assert (feb99.day28, feb99.day29, feb99.day30, feb99.day31) == (1, None, None, None)
    assert (feb00.day29, feb00.day30, feb00.mtd, feb00.day1) == (2, None, 2, 0)
    assert (apr.day30, apr.day31) == (1, None)
    assert jan.day31 == 1 and jan.first_name == "Al"
    for r in got.values():
        assert sum(r[f"day{n}"] or 0 for n in range(1, 32)) == r.mtd


def _calendar(spark, rows):
    ddl = ", ".join(f"{c} {'date' if c == 'month' else 'int' if c.startswith('day') or c == 'mtd' else 'string'}"
                    for c in CALENDAR_COLUMNS)
    return spark.createDataFrame(rows, ddl)


def _row(assoc, mtd, days=None, loc="NORTH", cat="TOYOTA", month=dt.date(2000, 4, 1)):
    values = (days or []) + [0] * (31 - len(days or []))
    return (month, loc, assoc, "A", "B", cat, *values, mtd)


def test_cells_flags_and_lengths(spark):
    cal = _calendar(spark, [_row("1", 1, [2, 0, -1, None]), _row("2", 0)])
    cells = {(r.associate_id, r.day): r for r in daily.calendar_cells(cal).collect()}
    assert len([k for k in cells if k[0] == "1"]) == 30
    assert (cells[("1", 1)].shown, cells[("1", 1)].flagged) == (2, True)
    assert (cells[("1", 2)].shown, cells[("1", 2)].flagged) == (None, False)
    assert (cells[("1", 3)].shown, cells[("1", 3)].flagged) == (None, True)
    assert (cells[("1", 4)].shown, cells[("1", 4)].flagged) == (None, True)


def test_top_three_rows_with_ties(spark):
    cal = _calendar(spark, [_row("5", 5), _row("4", 4), _row("31", 3), _row("30", 3), _row("9", None)])
    top = daily.calendar_top_rows(cal).filter(F.col("scope") == "").orderBy("pos").collect()
    assert [r.associate_id for r in top] == ["5", "4", "30"]
    board = daily.calendar_board(cal).orderBy("pos").collect()
    assert [r.is_top for r in board] == [True, True, True, False, False]
    assert board[-1].associate_id == "9" and board[-1].mtd_shown is None
    assert len(board[0].day_shown) == 30


def test_board_location_is_upper_cased_not_trimmed(spark):
    cal = _calendar(spark, [_row("1", 2, loc="NORTH"), _row("2", 1, loc="SOUTH")])
    assert [r.associate_id for r in daily.calendar_board(cal, "north").collect()] == ["1"]
    assert daily.calendar_board(cal, " north").count() == 0
    assert daily.calendar_board(cal, "").count() == 2


def test_all_boards_place_every_row_twice(spark):
    cal = _calendar(spark, [_row("1", 2, loc="NORTH"), _row("2", 1, loc="SOUTH"), _row("3", 4, loc="NORTH")])
    boards = daily.all_calendar_boards(cal).collect()
    assert len(boards) == 6
    by_scope = {}
    for r in boards:
        by_scope.setdefault(r.scope, []).append((r.pos, r.associate_id))
    assert sorted(by_scope[""]) == [(1, "3"), (2, "1"), (3, "2")]
    assert sorted(by_scope["NORTH"]) == [(1, "3"), (2, "1")]


def test_boards_of_all_months_lay_out_only_what_they_return(spark, monkeypatch):
    laid = []

    def number_rows(rows, *args):
        laid.extend(rows.columns)
        return ordering.number_rows(rows, *args)

    monkeypatch.setattr(daily, "number_rows", number_rows)
    placed = daily.all_calendar_boards(_calendar(spark, [_row("1", 2), _row("2", 5)])).filter("scope = 'NORTH'")
    assert sorted((r.pos, r.associate_id, r.mtd) for r in placed.collect()) == [(1, "2", 5), (2, "1", 2)]
    assert sorted(laid) == sorted([*daily.GRID_KEY, "mtd", "scope"])
