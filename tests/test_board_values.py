"""Precomputed boards and published series against plain versions built from independent SQL."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import support as S
from oracle_cases import CASES, RELATIONS
from tallyboard.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def known(spark, request):
    """Relations as DuckDB gives them, with the labels of all associates."""
    tables = S.data_dir(request.param)

    def rows(name):
        return S.duck_rows(tables, S.composed_sql(*CASES[name], RELATIONS))

    labels = {r.associate_id: r for r in jobs.associate_labels(spark, tables).collect()}
    slots = {(board, category): slot for board, category, slot in S.duck_rows(tables, "SELECT board, category, slot FROM slot_map")}
    return tables, rows, labels, slots


def test_month_snapshot(spark, known):
    tables, rows, *_ = known
    performance = rows("build_performance")
    latest = max(r[0] for r in performance)
    S.assert_same_rows(jobs.month_snapshot(spark, tables), [r for r in performance if r[0] == latest])


def test_empty_boards(spark, known):
    tables, rows, *_ = known
    shown = {(month, team, mode) for month, team, mode, *_ in rows("status_rows")}
    asked = Counter()
    for _, _, _, team, mode, month, *_ in rows("normalize_requests"):
        if team is None or (month, team, mode) not in shown:
            asked[(team, mode, month)] += 1
    S.assert_same_rows(jobs.empty_boards(spark, tables), [(*board, n) for board, n in asked.items()])


def test_boards_of_all_teams(spark, known):
    tables, rows, labels, slots = known
    figures = {(month, who, category): row for row in rows("build_performance")
               for month, who, category in [(row[0], row[3], row[6])]}
    teams, products, leaders = [], [], []
    for month, team, mode, pos, who, category, _ in rows("board_positions"):
        row = figures[month, who, category]
        mtd, total, label = row[7], row[11], labels[who].short_label if who in labels else None
        teams.append((month, team, mode, pos, who, label, category, mtd, slots.get(("team", category))))
        if mode == "all":
            leaders.append((month, team, pos, row[8], who, label, category, mtd, total))
        if mode != "used" and category in ("BPP", "ZURICH"):
            rest = max(total - mtd, Decimal(0)) if category == "BPP" else total - mtd
            products.append((month, team, mode, category, pos, who, label, mtd, rest))
    S.assert_same_rows(jobs.all_team_boards(spark, tables), teams)
    S.assert_same_rows(jobs.all_product_boards(spark, tables), products)
    S.assert_same_rows(jobs.monthly_team_leaders(spark, tables), leaders)


def test_published_make_and_product_series(spark, known):
    tables, rows, labels, slots = known
    expected = {}
    points = defaultdict(list)
    for row in sorted(rows("build_performance"), key=lambda r: r[6] or ""):
        month, who, category, mtd = row[0], row[3], row[6], row[7]
        for slot in range(1, 10):
            expected.setdefault(("make", None, month, slot), ("", []))
        if ("make", category) in slots:
            points["make", None, month, slots["make", category]].append((who, category, float(mtd)))
    for key, own in points.items():
        own.sort(key=lambda p: p[0], reverse=True)             # categories stay in order
        expected[key] = (own[-1][1], [(y, labels[who].full_label if who in labels else None) for who, _, y in own])
    for board, job, rest in (("bpp", jobs.bpp_board, "Without BPP"), ("zurich", jobs.zurich_board, "Without Zurich")):
        shown = defaultdict(list)
        for r in job(spark, tables).orderBy("request_id", "pos").collect():
            shown[r.request_id].append(r)
        for r in jobs.request_fallback(spark, tables).join(
                jobs.normalize_requests(spark, tables).filter(f"board = '{board}'"), "request_id", "left_semi").collect():
            own = shown[r.request_id]
            expected[board, r.request_id, r.effective_month, 1] = (board.upper() if own else "", [(float(p.with_product), p.label) for p in own])
            expected[board, r.request_id, r.effective_month, 2] = (rest, [(float(p.without_product), p.label) for p in own])
    found = {(r.board, r.request_id, r.month, r.slot): (r.legend, [(float(p["y"]), p["label"]) for p in json.loads(r.points)])
             for r in jobs.export_series(spark, tables).filter("board != 'team'").collect()}
    assert found == expected
