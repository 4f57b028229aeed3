"""Reports without an SQL statement of their result, checked against brute force on collected rows."""

import datetime as dt
from decimal import Decimal
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import support as S
from tallyboard.operators import forecast, graph, ingest, insights, monthly
from tallyboard.plans import jobs
from tallyboard.sources.tables import read_deals, read_roster

D0 = Decimal("0.00")


@pytest.fixture(scope="module")
def small(spark):
    tables = S.data_dir("sf0.001")
    clean = ingest.clean_deals(read_deals(spark, tables)).cache()
    return tables, clean, clean.collect(), read_roster(spark, tables)


@pytest.fixture(scope="module")
def medium(spark):
    tables = S.data_dir("sf0.01")
    clean = ingest.clean_deals(read_deals(spark, tables)).cache()
    return tables, clean, read_roster(spark, tables)


def test_streaks(small):
    _, clean, rows, _ = small
    days = defaultdict(set)
    for r in rows:
        days[(r.month, r.associate_id)].add(r.sale_date)
    expected = []
    for (month, who), ds in days.items():
        best, start = 0, None
        for d in sorted(ds):
            if d - dt.timedelta(days=1) in ds:
                continue
            n = 1
            while d + dt.timedelta(days=n) in ds:
                n += 1
            if n > best:
                best, start = n, d
        expected.append((month, who, len(ds), best, start))
    S.assert_same_rows(insights.associate_streaks(clean), expected)


def test_split_groups_against_union_find(medium):
    _, clean, _ = medium
    rows = clean.select("deal_id", "associate_id").collect()
    by_deal = defaultdict(set)
    for r in rows:
        by_deal[r.deal_id].add(r.associate_id)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    shared = defaultdict(set)
    counts = defaultdict(int)
    for r in rows:
        counts[r.deal_id] += 1
    for deal, people in by_deal.items():
        if counts[deal] < 2:
            continue
        people = sorted(people)
        for p in people:
            shared[p].add(deal)
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in shared:
        members[find(p)].append(p)
    expected = [(p, min(members[find(p)]), len(members[find(p)]), len(shared[p])) for p in shared]
    S.assert_same_rows(graph.split_deal_groups(clean), expected)


def test_percentiles_within_tolerance(medium):
    _, clean, roster = medium
    totals = monthly.rank_totals(monthly.personal_totals(clean), roster).collect()
    groups = defaultdict(list)
    for r in totals:
        groups[(r.month, r.team_code)].append(r.personal_total)
    got = {(r.month, r.team_code): r for r in insights.team_unit_percentiles(clean, roster).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n_associates == n
        for q, answer in zip((0.25, 0.5, 0.9), (row.p25, row.p50, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_within_tolerance(medium):
    _, clean, _ = medium
    exact = defaultdict(set)
    for r in monthly.with_category(clean).select("month", "category", "associate_id").collect():
        exact[(r.month, r.category)].add(r.associate_id)
    got = {(r.month, r.category): r.n_associates for r in insights.approx_active_associates(clean).collect()}
    assert set(got) == set(exact)
    for key, people in exact.items():
        n = len(people)
        if n <= 10:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_idle_associates(small):
    _, clean, rows, roster = small
    months = sorted({r.month for r in rows})
    sold = defaultdict(set)
    for r in rows:
        sold[r.associate_id].add(r.sale_date)
    active = {(r.month, r.associate_id) for r in rows}
    expected = []
    for p in roster.collect():
        if p.hired_on is None:
            continue
        for m in months:
            if p.hired_on <= (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1) \
                    and (m, p.associate_id) not in active:
                before = [d for d in sold[p.associate_id] if d < m]
                team = (p.team_code or "").strip().upper() or None
                expected.append((m, p.associate_id, team, max(before) if before else None))
    S.assert_same_rows(insights.idle_associates(clean, roster), expected)


def test_forecast_beats_credit_to_date_on_held_out_months(medium):
    _, clean, _ = medium
    rows = forecast.forecast_month_end(clean).collect()
    assert rows
    model = sum(abs(r.predicted_month_end - r.actual_month_end) for r in rows) / len(rows)
    naive = sum(abs(r.credit_to_date - r.actual_month_end) for r in rows) / len(rows)
    assert model < naive


def test_exported_series_are_valid_json(spark, small):
    tables = small[0]
    out = jobs.export_series(spark, tables).collect()
    team = defaultdict(list)
    for r in out:
        points = json.loads(r.points)
        assert all(set(p) == {"y", "label"} for p in points)
        if r.board == "team":
            team[r.request_id].append(r.slot)
    assert all(sorted(s) == list(range(1, 10)) for s in team.values())
    points = {(r.request_id, r.slot): r.n_points for r in jobs.series_points(spark, tables).collect()}
    exported = {(r.request_id, r.slot): len(json.loads(r.points)) for r in out
                if r.board == "team" and json.loads(r.points)}
    assert exported == points


def test_rollup_levels_add_up(medium):
    _, clean, _ = medium
    rows = insights.units_rollup(clean).collect()
    total = {r.level: 0 for r in rows}
    for r in rows:
        total[r.level] += r.credit
    assert len(set(total.values())) == 1


def test_series_follow_team_board_rows(spark, medium):
    tables = medium[0]
    rows = jobs.team_board(spark, tables).collect()
    by_slot = defaultdict(list)
    per_request = defaultdict(list)
    for r in rows:
        per_request[r.request_id].append(r)
        if r.slot is not None:
            by_slot[(r.request_id, r.slot)].append(r)
    points = {(r.request_id, r.slot): [(p.y, p.label) for p in r.points]
              for r in jobs.series_points(spark, tables).collect()}
    expected = {k: [(r.mtd, r.label) for r in sorted(v, key=lambda r: r.pos)] for k, v in by_slot.items()}
    assert points == expected
    legends = {(r.request_id, r.slot): r.legend for r in jobs.series_legend(spark, tables).collect()}
    assert {k[0] for k in legends} == set(per_request)
    for (rid, slot), legend in legends.items():
        rs = by_slot.get((rid, slot))
        assert legend == (max(rs, key=lambda r: r.pos).category if rs else "")
    for r in jobs.stacked_totals(spark, tables).collect():
        mine = [x for x in per_request[r.request_id] if x.associate_id == r.associate_id]
        assert r.stacked == sum((x.mtd for x in mine if x.slot is not None), D0)
        assert r.gap == r.personal_total - r.stacked


def test_all_make_boards_hold_each_month_board(spark, small):
    tables = small[0]
    latest = jobs.make_board(spark, tables)
    month = latest.first().month
    every = jobs.all_make_boards(spark, tables)
    assert S.spark_bag(every.filter(F.col("month") == month)) == S.spark_bag(latest)
    assert every.select("month").distinct().count() > 1


def test_associate_trend_follows_ranks_and_positions(spark, medium):
    tables = medium[0]
    ranks = {(r.month, r.associate_id): r for r in jobs.team_ranks(spark, tables).collect()}
    pos = defaultdict(lambda: None)
    for r in jobs.board_positions(spark, tables).collect():
        if r.status_mode == "all":
            key = (r.month, r.associate_id)
            pos[key] = r.pos if pos[key] is None else min(pos[key], r.pos)
    months = defaultdict(list)
    for m, a in ranks:
        months[a].append(m)
    got = {(r.month, r.associate_id): r for r in jobs.associate_trend(spark, tables).collect()}
    assert set(got) == set(ranks)
    for (m, a), r in got.items():
        earlier = [x for x in months[a] if x < m]
        prev = max(earlier) if earlier else None
        assert r.rank_all == ranks[(m, a)].rank_all and r.board_pos == pos[(m, a)]
        assert r.prev_month == prev
        if prev is not None:
            assert r.credit_change == ranks[(m, a)].personal_total - ranks[(prev, a)].personal_total


def test_the_last_leader_of_a_month_heads_the_board(spark, small):
    tables, *_ = small
    last = {}
    for r in jobs.lead_changes(spark, tables).orderBy("sale_date").collect():
        assert r.prev_associate_id == last.get((r.month, r.team_code))
        last[r.month, r.team_code] = r.associate_id
    heads = jobs.board_positions(spark, tables).filter("status_mode = 'all' and pos = 1").collect()
    assert last == {(r.month, r.team_code): r.associate_id for r in heads}
