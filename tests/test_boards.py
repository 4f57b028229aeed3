"""Team boards on a hand-built performance relation with known answers."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from tallyboard.operators import boards, series


def _rows_in_order(df, key_cols=("pos",)):
    return df.orderBy(*key_cols).collect()


@pytest.fixture(scope="module")
def perf(spark):
    return fx.performance(spark)


@pytest.fixture(scope="module")
def placed(perf):
    return boards.board_positions(perf).cache()


def _order(placed, mode, team="T01", month=fx.FEB):
    rows = (placed.filter((F.col("status_mode") == mode) & (F.col("team_code") == team)
                          & (F.col("month") == month))
            .orderBy("pos").collect())
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    return [r.row_id for r in rows]


def test_all_mode_orders_by_rank_then_id_as_text(placed):
    assert _order(placed, "all") == [3, 1, 2, 4, 6, 5, 7, 9, 8]


def test_new_mode_keeps_null_and_products(placed):
    assert _order(placed, "new") == [3, 1, 4, 6, 5, 9, 8]


def test_used_mode(placed):
    assert _order(placed, "used") == [7, 2]


def test_status_codes_are_case_sensitive(spark):
    df = spark.createDataFrame([("n",), ("u",), ("N",), ("U",), ("x",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(boards.status_mode("s")).collect()]
    assert got == ["new", "used", "all", "all", "all", "all", "all"]


def test_label_runs_count_names(placed):
    runs = boards.label_runs(placed)
    rows = (runs.filter((F.col("status_mode") == "all") & (F.col("team_code") == "T01")
                        & (F.col("month") == fx.FEB)).orderBy("pos").collect())
    assert [r.label for r in rows] == ["AL LEE"] * 4 + ["M.RICHARDSON"] * 2 + ["FEATHERSTONE"] + ["MARIA"] * 2
    assert [r.run for r in rows] == [1, 1, 1, 1, 2, 2, 3, 4, 4]


def _board_rows(spark, perf, reqs):
    status = boards.status_rows(perf)
    resolved = boards.resolve_requests(boards.normalize_requests(reqs), status)
    placed = boards.requested_boards(resolved, status)
    return resolved, placed, boards.rows_for_requests(resolved, placed)


def _slots(spark):
    return series.board_slots(fx.slot_map(spark), "team")


@pytest.mark.parametrize("today,dt_arg,team,status,effective,row_ids", [
    (dt.date(2000, 3, 5), "2000-03", "T01", "", fx.MAR, [11]),
    (dt.date(2000, 3, 5), "2000-03", "T01", "u", fx.FEB, [7, 2]),
    (dt.date(2000, 3, 20), "2000-03", "T02", "", fx.FEB, [10]),
    (dt.date(2000, 3, 21), "2000-03", "T02", "", fx.MAR, []),
    (dt.date(2000, 3, 5), "1999-06", "T02", "", fx.FEB, [10]),
])
def test_fallback(spark, perf, today, dt_arg, team, status, effective, row_ids):
    reqs = fx.requests(spark, [(1, today, "team", dt_arg, team, status)])
    resolved, _, rows = _board_rows(spark, perf, reqs)
    fb = resolved.collect()[0]
    assert fb.effective_month == effective
    assert fb.row_count == len(row_ids)
    got = [r.row_id for r in rows.orderBy("pos").collect()]
    assert got == row_ids


def test_team_board_series_and_headers(spark, perf):
    reqs = fx.requests(spark, [(7, dt.date(2000, 3, 5), "team", "2000-02", " t01 ", None)])
    resolved, placed, rows = _board_rows(spark, perf, reqs)
    team = boards.team_board(resolved, placed, _slots(spark))
    slotted = boards.with_slots(placed, _slots(spark))
    points = {r.slot: [(p.y, p.label) for p in r.points]
              for r in series.series_points(slotted, resolved).collect()}
    assert points[1] == [(D("3.00"), "AL LEE"), (D("2.00"), "M.RICHARDSON")]
    assert points[9] == [(D("1.50"), "AL LEE"), (D("2.00"), "FEATHERSTONE")]
    legend = {r.slot: r.legend for r in series.series_legend(slotted, resolved).collect()}
    stacked = {r.associate_id: (r.stacked, r.personal_total, r.gap)
               for r in series.stacked_totals(slotted, resolved).collect()}
    assert stacked["100"] == (D("4.50"), D("4.50"), D("0.00"))
    assert stacked["4"] == (D("0.00"), D("1.50"), D("1.50"))
    assert legend[1] == "MAZDA" and legend[9] == "USED" and legend[3] == ""
    assert len(legend) == 9
    header = boards.board_headers(resolved, placed).collect()[0]
    assert (header.title, header.name_count, header.size_tier, header.row_count) == \
        ("North February 2000", 4, 26, 9)
    charted = {r.row_id for r in team.join(rows.select("request_id", "pos", "row_id"), ["request_id", "pos"])
               .filter(F.col("slot").isNull()).collect()}
    assert charted == {3, 4, 6, 8, 9}


def test_product_boards(spark, perf):
    reqs = fx.requests(spark, [(1, dt.date(2000, 3, 5), "bpp", "2000-02", "T01", ""),
                               (2, dt.date(2000, 3, 5), "zurich", "2000-02", "T01", ""),
                               (3, dt.date(2000, 3, 5), "bpp", "2000-02", "T01", "u")])
    resolved, placed, _ = _board_rows(spark, perf, reqs)
    bpp = boards.product_board(resolved.filter(F.col("board") == "bpp"), placed, "BPP")
    got = {(r.request_id, r.label): (r.with_product, r.without_product) for r in bpp.collect()}
    assert got == {(1, "AL LEE"): (D("5.00"), D("0.00")), (1, "M.RICHARDSON"): (D("1.00"), D("1.00"))}
    zur = boards.product_board(resolved.filter(F.col("board") == "zurich"), placed, "ZURICH").collect()
    assert [(r.label, r.with_product, r.without_product) for r in zur] == [("AL LEE", D("5.00"), D("-0.50"))]


def test_product_board_has_no_fallback_when_team_sold_no_product(spark, perf):
    reqs = fx.requests(spark, [(1, dt.date(2000, 3, 5), "bpp", "2000-03", "T01", "")])
    resolved, placed, _ = _board_rows(spark, perf, reqs)
    assert resolved.collect()[0].effective_month == fx.MAR
    assert boards.product_board(resolved, placed, "BPP").count() == 0


def test_make_board_uses_make_slots_and_full_names(spark, perf):
    mb = series.make_board(perf.filter(F.col("month") == fx.FEB), fx.slot_map(spark)).collect()
    by_id = {(r.associate_id, r.category): r for r in mb}
    assert by_id[("5", "CADILLAC")].slot == 1
    assert ("4", "FORD") not in by_id
    assert by_id[("3", "USED")].label == "CHRISTOPHER FEATHERSTONE"
    order = [(r.associate_id, r.category) for r in sorted(mb, key=lambda r: r.pos)]
    assert order[0] == ("5", "CADILLAC")
    team_slot = {r.category: r.slot for r in series.board_slots(fx.slot_map(spark), "team").collect()}
    assert team_slot["CADILLAC"] == 6


def test_normalize_requests(spark):
    reqs = fx.requests(spark, [
        (1, dt.date(2000, 3, 5), "team", "2000-02-30", None, "n"),
        (2, dt.date(2000, 3, 5), "team", "2000-02-29", "", "u"),
        (3, dt.date(2000, 3, 5), "team", " 2000-02", "   ", "N"),
        (4, dt.date(2000, 3, 5), "team", "2001-07", "t09", None),
        (5, dt.date(2000, 3, 5), "team", "junk", "GASL03", "x"),
    ])
    got = {r.request_id: r for r in boards.normalize_requests(reqs).collect()}
    assert got[1].requested_month == fx.MAR and got[1].team_code == "GASL03" and got[1].status_mode == "new"
    assert got[2].requested_month == fx.FEB and got[2].team_code == "GASL03"
    assert got[3].requested_month == fx.MAR and got[3].team_code == "" and got[3].status_mode == "all"
    assert got[4].requested_month == dt.date(2001, 7, 1) and got[4].team_code == "T09"
    assert got[4].is_live is False and got[1].is_live is True
    assert all(r.fallback_month == fx.FEB for r in got.values())


def test_boards_are_laid_out_without_what_they_do_not_show(spark):
    placed = boards.board_positions(fx.performance(spark))
    assert {"label", "board_rank"} <= set(placed.columns)
    assert not {"first_name", "last_name", "rank_all", "rank_new", "rank_used"} & set(placed.columns)
