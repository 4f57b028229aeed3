"""Day-by-day calendar: the monthly grid, its cells, scopes and top rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import days_in_month
from tallyboard.functions.measures import sale_category
from tallyboard.operators.ordering import number_rows
from tallyboard.schemas import CALENDAR_COLUMNS, DAY_COLUMNS

GRID_KEY = ["month", "location", "associate_id", "category"]

# Rows flagged at the top of a calendar board.
TOP_ROWS = 3


def build_calendar(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Deal rows per (month, store, associate, category) on each day, and in the month.

    One aggregation computes all 31 day counts; days the month lacks are
    NULL, other days without sales 0, so the days sum to ``mtd``.
    """
    return with_names(calendar_grid(clean), roster)


def with_names(grid: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster names as stored next to each calendar row (NULL without a roster match)."""
    names = roster.select("associate_id", "first_name", "last_name")
    return grid.join(names, "associate_id", "left").select(*CALENDAR_COLUMNS)


def calendar_grid(clean: DataFrame) -> DataFrame:
    """The calendar counts without names: day1..day31 and mtd per grid key."""
    day = F.dayofmonth("sale_date")
    grid = (clean.withColumn("category", sale_category())
            .groupBy(*GRID_KEY)
            .agg(*[F.count_if(day == n).cast("int").alias(f"day{n}") for n in range(1, 32)],
                 F.count(F.lit(1)).cast("int").alias("mtd")))
    length = days_in_month("month")
    return grid.withColumns({f"day{n}": F.when(F.lit(n) <= length, F.col(f"day{n}")) for n in (29, 30, 31)})


def day_array(cal: DataFrame) -> Column:
    """Day values of the days the month has, in day order."""
    return F.slice(F.array(*[F.col(c) for c in DAY_COLUMNS]), 1, days_in_month("month"))


def calendar_cells(cal: DataFrame) -> DataFrame:
    """One cell per calendar row and existing day: value, shown value and highlight flag."""
    cells = cal.select(*GRID_KEY, F.posexplode(day_array(cal)).alias("_i", "units"))
    return cells.select(
        *GRID_KEY, (F.col("_i") + 1).cast("int").alias("day"), "units",
        F.when(F.col("units") > 0, F.col("units")).alias("shown"),
        (~F.col("units").eqNullSafe(0)).alias("flagged"))


def board_order() -> list[Column]:
    """Calendar board order: most units first, then associate, store and category."""
    return [F.col("mtd").desc_nulls_last(), F.col("associate_id").asc(),
            F.col("location").asc(), F.col("category").asc_nulls_first()]


def scoped(cal: DataFrame) -> DataFrame:
    """Every calendar row twice: in the all-store scope (empty) and in its own store."""
    return cal.withColumn("scope", F.explode(F.array(F.lit(""), F.col("location"))))


def calendar_top_rows(cal: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """The first ``k`` rows of every month and scope.

    ``row_number() <= k`` plans as a group limit that also runs before the
    shuffle, so each task sends at most ``k`` rows per scope.
    """
    w = Window.partitionBy("month", "scope").orderBy(*board_order())
    return (scoped(cal).withColumn("pos", F.row_number().over(w))
            .filter(F.col("pos") <= k)
            .select("month", "scope", F.col("pos").cast("int").alias("pos"), "location",
                    "associate_id", "category", "mtd"))


def all_calendar_boards(cal: DataFrame) -> DataFrame:
    """Every month's board for all stores together and for each store, in board order."""
    rows = scoped(cal.select(*GRID_KEY, "mtd"))
    placed = number_rows(rows, ["month", "scope"], board_order())
    return placed.select("month", "scope", "pos", (F.col("pos") <= TOP_ROWS).alias("is_top"),
                         "location", "associate_id", "category", "mtd",
                         days_in_month("month").alias("days_in_month"))


def calendar_board(cal: DataFrame, location: str = "") -> DataFrame:
    """One month's (or several months') calendar board, optionally for one store.

    The store argument is upper-cased but not trimmed; empty means all
    stores. Days are shown when above 0 and flagged unless exactly 0.
    """
    wanted = (location or "").upper()
    rows = cal.filter(F.col("location") == wanted) if wanted else cal
    placed = number_rows(rows, ["month"], board_order())
    days = day_array(placed)
    return placed.select(
        "month", "pos", (F.col("pos") <= TOP_ROWS).alias("is_top"),
        "location", "associate_id", "first_name", "last_name", "category",
        F.transform(days, lambda v: F.when(v > 0, v)).alias("day_shown"),
        F.transform(days, lambda v: ~v.eqNullSafe(0)).alias("day_flagged"),
        F.when(F.col("mtd") > 0, F.col("mtd")).alias("mtd_shown"))
