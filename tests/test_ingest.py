"""Feed validation, de-duplication and normalisation on hand-built rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from tallyboard.operators import ingest

DAY = dt.date(2000, 2, 10)


def at(hour):
    return dt.datetime(2000, 2, 10, hour, 0, tzinfo=dt.timezone.utc)


# Made-up feed rows covering every rule.
ROWS = [
    # exact copies and a later correction: the correction wins
    fx.deal(1, "7", DAY, make="mazda", received=at(1)),
    fx.deal(1, "7", DAY, make="mazda", received=at(1)),
    fx.deal(1, "7", DAY, make=" Toyota ", location=" bayshore", received=at(2),
            products=[" bpp", "BPP", "zurich ", ""]),
    # a reversal wins over the sale: the pair disappears
    fx.deal(2, "7", DAY, received=at(1)),
    fx.deal(2, "7", None, credit="-1.00", received=at(3)),
    # a late older version does not beat the newer one
    fx.deal(3, "8", DAY, make="GMC", received=at(5)),
    fx.deal(3, "8", DAY, make="RAM", received=at(4)),
    # no associate: quarantined once
    fx.deal(4, None, DAY, received=at(1)),
    fx.deal(4, None, DAY, received=at(1)),
    # failing checks, in order of precedence
    fx.deal(5, "9", None, location=None, credit=None, received=at(1)),
    fx.deal(6, "9", DAY, location="   ", is_used=None, received=at(1)),
    fx.deal(7, "9", DAY, is_used=None, credit="0.00", received=at(1)),
    fx.deal(8, "9", DAY, credit=None, received=at(1)),
    fx.deal(9, "9", DAY, credit="0.00", received=at(1)),
    fx.deal(10, "9", DAY, credit="2.00", received=at(1)),
    # an invalid old version replaced by a valid one
    fx.deal(11, "9", None, received=at(1)),
    fx.deal(11, "9", DAY, make="", products=None, is_used=True, credit="0.50", received=at(2)),
]


@pytest.fixture(scope="module")
def raw(spark):
    return fx.deals(spark, ROWS)


def test_clean_rows(raw):
    clean = {(r.deal_id, r.associate_id): r for r in ingest.clean_deals(raw).collect()}
    assert set(clean) == {(1, "7"), (3, "8"), (11, "9")}
    one = clean[(1, "7")]
    assert (one.make, one.location, one.products, one.month) == \
        ("TOYOTA", "BAYSHORE", ["BPP", "ZURICH"], dt.date(2000, 2, 1))
    assert clean[(3, "8")].make == "GMC"
    eleven = clean[(11, "9")]
    assert eleven.make is None and eleven.products == [] and eleven.credit == D("0.50")


def test_quarantine_reasons(raw):
    got = sorted((r.deal_id, r.reason) for r in ingest.quarantined_deals(raw).collect())
    assert got == [(4, "missing_associate"), (5, "missing_date"), (6, "missing_location"),
                   (7, "missing_used"), (8, "missing_credit"), (9, "bad_credit"), (10, "bad_credit")]


def test_pairs_are_split_between_clean_quarantine_and_reversals(raw):
    clean = {(r.deal_id, r.associate_id) for r in ingest.clean_deals(raw).collect()}
    quarantined = {(r.deal_id, r.associate_id) for r in ingest.quarantined_deals(raw).collect()
                   if r.associate_id is not None}
    reversed_ = {(r.deal_id, r.associate_id) for r in ingest.winning_versions(raw).collect()
                 if r.outcome == "reversed"}
    everything = {(r.deal_id, r.associate_id) for r in raw.collect() if r.associate_id is not None}
    assert not clean & quarantined and not clean & reversed_
    assert clean | quarantined | reversed_ == everything


def test_order_split_and_case_do_not_matter(spark, raw, tables):
    feed = fx.deals(spark, list(reversed(ROWS)) * 1).repartition(5)
    assert sorted(map(tuple, ingest.clean_deals(feed).collect())) == \
        sorted(map(tuple, ingest.clean_deals(raw).collect()))
    shouted = raw.withColumn("make", F.lower("make")).withColumn("location", F.concat(F.lit("  "), F.lower("location")))
    assert sorted(map(tuple, ingest.clean_deals(shouted).collect())) == \
        sorted(map(tuple, ingest.clean_deals(raw).collect()))


def test_corrections_audit(raw):
    audit = {(r.deal_id, r.received_at.hour): r for r in ingest.corrections_audit(raw).collect()}
    assert set(audit) == {(1, 1), (2, 1), (3, 4), (11, 1)}
    assert audit[(1, 1)].changed == ["make", "products"]
    assert audit[(2, 1)].reversed is True and audit[(2, 1)].changed == ["credit"]
    assert audit[(3, 4)].changed == ["make"]
    assert audit[(11, 1)].changed == ["make", "is_used", "credit"]


def test_feed_health(raw):
    row = ingest.feed_health(raw).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.received, r.repeats, r.rejected, r.reversed) == (len(ROWS), 2, 7, 1)
    # superseded: (1,7) two older rows (one after de-duplication), (2,7), (3,8) older, (11,9)
    assert r.superseded == 4


def test_only_rejected_versions_carry_remarks(spark):
    raw = fx.deals(spark, [fx.deal(1, "7", fx.FEB, remarks="sold"), fx.deal(2, "7", None, remarks="no date"),
                           fx.deal(3, "7", fx.FEB, credit="-1.00", remarks="undone")])
    assert sorted((r.deal_id, r.remarks) for r in ingest.winning_versions(raw).collect()) == [(1, None), (2, "no date"), (3, None)]
