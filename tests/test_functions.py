"""Column expressions: labels, codes, dates and measures."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyboard.functions import dates, measures, text


@pytest.mark.parametrize("first,last,full,short,form", [
    ("Al", "Lee", "AL LEE", "AL LEE", 1),
    ("Maria", "Richardson", "MARIA RICHARDSON", "M.RICHARDSON", 2),
    ("Christopher", "Featherstone", "CHRISTOPHER FEATHERSTONE", "FEATHERSTONE", 3),
    ("Maria", "Featherstonehaugh", "MARIA FEATHERSTONEHAUGH", "MARIA", 4),
    ("Al", "Richardson", "AL RICHARDSON", "AL RICHARDSON", 1),
    ("Ali", "Richardson", "ALI RICHARDSON", "A.RICHARDSON", 2),
    (" jo ", "straße", "JO STRASSE", "JO STRASSE", 1),
    ("", "Lee ", "LEE", "LEE", 3),
    ("Al", None, "AL", "AL", 4),
    (None, "  ", None, None, None),
    ("Émilie-Jöelle", "Þórsdóttirsson", "ÉMILIE-JÖELLE ÞÓRSDÓTTIRSSON", "ÉMILIE-JÖELLE", 4),
    ("Émilie", "Þórsdóttirson", "ÉMILIE ÞÓRSDÓTTIRSON", "ÞÓRSDÓTTIRSON", 3),
])
def test_labels(spark, first, last, full, short, form):
    df = spark.createDataFrame([(first, last)], "f string, l string")
    row = df.select(text.full_label("f", "l"), text.short_label("f", "l"), text.label_form("f", "l")).first()
    assert tuple(row) == (full, short, form)


def test_requested_team_defaults_before_trimming(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), (" t09 ",)], "t string")
    assert [r[0] for r in df.select(text.requested_team("t")).collect()] == ["GASL03", "GASL03", "", "T09"]


@pytest.mark.parametrize("month,days", [
    (dt.date(1999, 2, 1), 28), (dt.date(2000, 2, 1), 29), (dt.date(2000, 4, 1), 30), (dt.date(2000, 1, 1), 31),
])
def test_days_in_month(spark, month, days):
    df = spark.createDataFrame([(month,)], "m date")
    row = df.select(dates.days_in_month("m"), dates.month_label("m"), dates.month_key("m")).first()
    assert row[0] == days
    assert row[2] == month.strftime("%Y-%m")
    assert row[1] == month.strftime("%B %Y")


@pytest.mark.parametrize("raw,expected", [
    ("2000-02", dt.date(2000, 2, 1)), ("2000-02-29", dt.date(2000, 2, 29)), ("2000-02-30", None),
    ("1999-02-29", None), ("2000-13", None), (" 2000-02", None), ("2000-2", None), ("", None),
    (None, None), ("2000/02", None), ("2000-02-01T00", None),
])
def test_board_date_parsing(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "d string")
    assert df.select(dates.parse_board_date("d")).first()[0] == expected


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2000, 2, 29, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(dates.utc_date("t")).first()[0] == dt.date(2000, 2, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fallback_month(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 20),), (dt.date(2000, 3, 21),)], "d date")
    got = [r[0] for r in df.select(dates.fallback_month("d")).collect()]
    assert got == [dt.date(2000, 2, 1), dt.date(2000, 3, 1)]


def test_remainders_and_size_tiers(spark):
    df = spark.createDataFrame([(D("4.50"), D("5.00")), (D("2.00"), D("1.00")), (None, D("1.00"))],
                               "t decimal(18,2), p decimal(18,2)")
    got = [tuple(r) for r in df.select(measures.remainder_clamped("t", "p"),
                                       measures.remainder_signed("t", "p")).collect()]
    assert got == [(D("0.00"), D("-0.50")), (D("1.00"), D("1.00")), (None, None)]
    n = spark.createDataFrame([(26,), (27,), (49,), (50,)], "n int")
    assert [r[0] for r in n.select(measures.size_tier("n")).collect()] == [26, 18, 18, 11]
