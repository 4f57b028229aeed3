"""Monthly tables that the incremental deal store keeps current.

Sums over clean rows are ``Additive``: a batch adds the rows of new winning
versions and subtracts those of the versions they replace. The performance
relation is ``Ranked``: the teams that a batch touches are ranked again, month by
month, from the additive category facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
)

from tallyboard.operators import daily, monthly
from tallyboard.operators.roster import roster_teams
from tallyboard.plans.deal_store import Additive, Ranked
from tallyboard.schemas import DAY_COLUMNS

CATEGORY_KEY = ("month", "associate_id", "category")

CATEGORY_MTD = Additive(monthly.category_mtd, CATEGORY_KEY, ("mtd", "n_rows"), "n_rows")
PRODUCT_MTD = Additive(monthly.product_mtd, ("month", "associate_id", "product"), ("units",), "units")
CALENDAR_GRID = Additive(daily.calendar_grid, tuple(daily.GRID_KEY), tuple(DAY_COLUMNS) + ("mtd",), "mtd")
CATEGORY_FACTS = Additive(monthly.category_facts, CATEGORY_KEY,
                          ("mtd", "new_credit", "used_credit", "n_rows", "bpp_rows", "zurich_rows"),
                          "n_rows")


def performance(roster: DataFrame, teams: DataFrame) -> Ranked:
    """The performance relation, computed again for each team's month with changed ``facts``."""
    return Ranked("facts", roster_teams(roster), "team_code",
                  lambda facts: monthly.performance_from_facts(facts, roster, teams))


_UNITS = DecimalType(18, 2)

CATEGORY_MTD_SCHEMA = StructType([
    StructField("month", DateType()), StructField("associate_id", StringType()),
    StructField("category", StringType()), StructField("mtd", _UNITS), StructField("n_rows", LongType()),
])
PRODUCT_MTD_SCHEMA = StructType([
    StructField("month", DateType()), StructField("associate_id", StringType()),
    StructField("product", StringType()), StructField("units", LongType()),
])
CALENDAR_GRID_SCHEMA = StructType(
    [StructField(c, DateType() if c == "month" else StringType()) for c in daily.GRID_KEY]
    + [StructField(c, IntegerType()) for c in DAY_COLUMNS] + [StructField("mtd", IntegerType())])
