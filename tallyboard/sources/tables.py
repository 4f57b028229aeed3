"""Typed readers for the input tables.

Every table is read with its declared schema, so a drifted file fails at
the scan instead of producing silently different types downstream. Readers
take a folder holding ``<name>.parquet`` (a file or a folder of parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deals")


def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster")


def read_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "teams")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "board_requests")


def read_slot_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "slot_map")


def read_build_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "build_log")
