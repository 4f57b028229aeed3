"""Reading corpus tables, naming helper columns, and getting this package to the executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tallyboard
from tallyboard.session import shared_folder
from tallyboard.sources.tables import table_path

ARCHIVE = "tallyboard.zip"


def ship_package(spark: SparkSession) -> None:
    """Let executors import this package, wherever the session was started from."""
    sc = spark.sparkContext
    if ARCHIVE in sc._python_includes:
        return
    root = Path(tallyboard.__file__).parent
    archive = Path(tempfile.mkdtemp()) / ARCHIVE
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    sc.addPyFile(str(archive))


def prepare(spark: SparkSession) -> None:
    """Make a session ready for this package's jobs."""
    shared_folder(spark)
    ship_package(spark)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table, in a session made ready for this package's jobs."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def free_name(wanted: str, df: DataFrame) -> str:
    """A column name like ``wanted`` that ``df`` does not use, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
