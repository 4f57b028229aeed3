"""Reading the dealer group's SQL database over JDBC.

Reads are split into parallel ranges of a numeric column (Spark's
partitioned JDBC read), so each executor pulls one slice. The database's
relations use their own column names; the mappings below rename them to
ours so the rows can feed the same jobs as the Parquet tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of the database's performance relation -> ours.
PERFORMANCE_COLUMNS = {
    "sl_SalesAssociate1": "associate_id",
    "VehicleMake": "category",
    "MTD": "mtd",
    "FIRSTNAME": "first_name",
    "LASTNAME": "last_name",
    "SalesRank": "rank_all",
    "SalesRank_New": "rank_new",
    "SalesRank_Used": "rank_used",
    "SalesTeam": "team_name",
    "dept_code": "team_code",
    "PersonalTotal": "personal_total",
}

# Column names of the database's team list -> ours.
TEAM_COLUMNS = {"dept_code": "team_code", "dept_desc": "team_name"}


def load_from_database(spark: SparkSession, url: str, table: str, column: str,
                       lower_bound: int, upper_bound: int, num_partitions: int,
                       properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the numeric ``column``.

    The bounds only decide the range boundaries; rows outside them are
    still read by the first and last ranges.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=dict(properties or {}))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; others pass unchanged."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def performance_from_database(df: DataFrame) -> DataFrame:
    """Database performance rows in our column names, measures widened."""
    out = rename_columns(df, PERFORMANCE_COLUMNS)
    for c in ("mtd", "personal_total"):
        if c in out.columns:
            out = out.withColumn(c, F.col(c).cast("decimal(18,2)"))
    return out
