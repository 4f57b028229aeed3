"""Small hand-built inputs for the tests. All names and numbers are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyboard import schemas

D = Decimal

# Chart slots, one mapping per board: slot -> categories.
MAKE_SLOTS = {
    1: ["CADILLAC", "CHRYSLER", "MAZDA", "TOYOTA"],
    2: ["DODGE", "GENESIS", "NISSAN", "VOLKSWAGEN"],
    3: ["JEEP", "SUBARU"],
    4: ["GMC", "INFINITI", "RAM"],
    5: ["MITSUBISHI"],
    6: ["BUICK"],
    7: ["ACURA", "CHEVROLET", "HYUNDAI"],
    8: ["LEXUS"],
    9: ["USED"],
}
TEAM_SLOTS = {
    1: ["GENESIS", "MAZDA", "TOYOTA"],
    2: ["NISSAN", "VOLKSWAGEN"],
    3: ["JEEP", "SUBARU"],
    4: ["GMC", "INFINITI", "RAM"],
    5: ["DODGE", "MITSUBISHI"],
    6: ["BUICK", "CADILLAC"],
    7: ["ACURA", "CHEVROLET", "HYUNDAI"],
    8: ["CHRYSLER", "LEXUS"],
    9: ["USED"],
}


def slot_map(spark):
    rows = [(board, c, slot) for board, m in (("make", MAKE_SLOTS), ("team", TEAM_SLOTS))
            for slot, cats in m.items() for c in cats]
    return spark.createDataFrame(rows, schemas.SLOT_MAP)


FEB = dt.date(2000, 2, 1)
MAR = dt.date(2000, 3, 1)

# A performance relation: row id, month, team, team name, associate, names,
# category, mtd, rank_all, rank_new, rank_used, personal_total.
PERFORMANCE = [
    (1, FEB, "T01", "North", "100", "Al", "Lee", "TOYOTA", D("3.00"), 1, 1, 2, D("4.50")),
    (2, FEB, "T01", "North", "100", "Al", "Lee", "USED", D("1.50"), 1, 1, 2, D("4.50")),
    (3, FEB, "T01", "North", "100", "Al", "Lee", "BPP", D("5.00"), 1, 1, 2, D("4.50")),
    (4, FEB, "T01", "North", "100", "Al", "Lee", "ZURICH", D("5.00"), 1, 1, 2, D("4.50")),
    (5, FEB, "T01", "North", "20", "Maria", "Richardson", "MAZDA", D("2.00"), 2, 2, 0, D("2.00")),
    (6, FEB, "T01", "North", "20", "Maria", "Richardson", "BPP", D("1.00"), 2, 2, 0, D("2.00")),
    (7, FEB, "T01", "North", "3", "Christopher", "Featherstone", "USED", D("2.00"), 2, 0, 1, D("2.00")),
    (8, FEB, "T01", "North", "4", "Maria", "Featherstonehaugh", "FORD", D("1.00"), 4, 3, 0, D("1.50")),
    (9, FEB, "T01", "North", "4", "Maria", "Featherstonehaugh", None, D("0.50"), 4, 3, 0, D("1.50")),
    (10, FEB, "T02", "South", "5", "Al", "Okafor", "CADILLAC", D("1.00"), 1, 1, 0, D("1.00")),
    (11, MAR, "T01", "North", "100", "Al", "Lee", "TOYOTA", D("1.00"), 1, 1, 0, D("1.00")),
]

PERFORMANCE_DDL = ("row_id int, month date, team_code string, team_name string, associate_id string, "
                   "first_name string, last_name string, category string, mtd decimal(18,2), "
                   "rank_all int, rank_new int, rank_used int, personal_total decimal(18,2)")


def performance(spark):
    return spark.createDataFrame(PERFORMANCE, PERFORMANCE_DDL)


def requests(spark, rows):
    """Board requests from (request_id, today, board, dt, team, status); asked at noon UTC."""
    data = [(rid, dt.datetime(t.year, t.month, t.day, 12, 0, tzinfo=dt.timezone.utc), board, d, team, st)
            for rid, t, board, d, team, st in rows]
    return spark.createDataFrame(data, schemas.BOARD_REQUESTS)


def deal(deal_id, associate, sale_date, location="BAYSHORE", make="TOYOTA", is_used=False,
         credit="1.00", products=None, stock="S-1", remarks=None, received=None):
    """One raw feed row; ``received`` defaults to noon on the sale date."""
    if received is None:
        base = sale_date or dt.date(2000, 1, 1)
        received = dt.datetime(base.year, base.month, base.day, 12, 0, tzinfo=dt.timezone.utc)
    return (deal_id, sale_date, associate, location, make, is_used,
            None if credit is None else D(credit), products, stock, remarks, received)


def deals(spark, rows):
    return spark.createDataFrame(rows, schemas.DEALS)
