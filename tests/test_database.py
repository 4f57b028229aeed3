"""Database rows renamed to the library's columns (no database is opened)."""

from decimal import Decimal as D

from tallyboard.sources import database


def test_performance_columns_are_renamed_and_widened(spark):
    # made-up rows shaped like the database's performance relation
    rows = spark.createDataFrame(
        [(1, "20", "MAZDA", D("2.00"), "Maria", "Richardson", 2, 2, 0, "North", "T01", D("2.00"))],
        "SalesID int, sl_SalesAssociate1 string, VehicleMake string, MTD decimal(5,2), "
        "FIRSTNAME string, LASTNAME string, SalesRank int, SalesRank_New int, SalesRank_Used int, "
        "SalesTeam string, dept_code string, PersonalTotal decimal(5,2)")
    out = database.performance_from_database(rows)
    assert out.columns == ["SalesID", "associate_id", "category", "mtd", "first_name", "last_name",
                           "rank_all", "rank_new", "rank_used", "team_name", "team_code",
                           "personal_total"]
    assert dict(out.dtypes)["mtd"] == "decimal(18,2)"
    teams = database.rename_columns(
        spark.createDataFrame([("T01", "North")], "dept_code string, dept_desc string"),
        database.TEAM_COLUMNS)
    assert teams.columns == ["team_code", "team_name"]
