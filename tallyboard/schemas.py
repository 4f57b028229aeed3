"""Declared schemas of the input tables and of the stored relations."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

CREDIT = DecimalType(5, 2)
UNITS = DecimalType(18, 2)

# Raw feed: one row per credited associate on each sold vehicle.
DEALS = StructType([
    StructField("deal_id", LongType(), False),
    StructField("sale_date", DateType()),
    StructField("associate_id", StringType()),
    StructField("location", StringType()),
    StructField("make", StringType()),
    StructField("is_used", BooleanType()),
    StructField("credit", CREDIT),
    StructField("products", ArrayType(StringType())),
    StructField("stock_no", StringType(), False),
    StructField("remarks", StringType()),
    StructField("received_at", TimestampType(), False),
])

ROSTER = StructType([
    StructField("associate_id", StringType(), False),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("team_code", StringType()),
    StructField("hired_on", DateType()),
])

TEAMS = StructType([
    StructField("team_code", StringType(), False),
    StructField("team_name", StringType()),
])

BOARD_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("asked_at", TimestampType(), False),
    StructField("board", StringType(), False),
    StructField("dt", StringType()),
    StructField("team", StringType()),
    StructField("status", StringType()),
])

SLOT_MAP = StructType([
    StructField("board", StringType(), False),
    StructField("category", StringType(), False),
    StructField("slot", IntegerType(), False),
])

BUILD_LOG = StructType([
    StructField("month", DateType(), False),
    StructField("kind", StringType(), False),
    StructField("built_at", TimestampType(), False),
    StructField("row_count", LongType()),
])

TABLES = {
    "deals": DEALS,
    "roster": ROSTER,
    "teams": TEAMS,
    "board_requests": BOARD_REQUESTS,
    "slot_map": SLOT_MAP,
    "build_log": BUILD_LOG,
}

# The clean credited-deal store.
CLEAN_DEALS = StructType([
    StructField("deal_id", LongType(), False),
    StructField("associate_id", StringType()),
    StructField("sale_date", DateType()),
    StructField("month", DateType()),
    StructField("location", StringType()),
    StructField("make", StringType()),
    StructField("is_used", BooleanType()),
    StructField("credit", CREDIT),
    StructField("products", ArrayType(StringType())),
    StructField("stock_no", StringType()),
    StructField("received_at", TimestampType()),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_DEALS.fields]
RAW_COLUMNS = [f.name for f in DEALS.fields]

PERFORMANCE_COLUMNS = [
    "month", "team_code", "team_name", "associate_id", "first_name", "last_name",
    "category", "mtd", "rank_all", "rank_new", "rank_used", "personal_total",
]

DAY_COLUMNS = [f"day{n}" for n in range(1, 32)]
CALENDAR_COLUMNS = (["month", "location", "associate_id", "first_name", "last_name", "category"]
                    + DAY_COLUMNS + ["mtd"])

MANIFEST = StructType([
    StructField("kind", StringType(), False),
    StructField("month", DateType(), False),
    StructField("built_at", TimestampType(), False),
    StructField("row_count", LongType()),
])
