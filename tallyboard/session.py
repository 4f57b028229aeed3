"""Session settings and the shared storage folder.

Jobs that persist results (clean deal store, snapshots, manifests, series)
write under the folder the cluster names in ``spark.checkpoint.dir``; the
same folder also receives reliable checkpoints that cut long lineages.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins from runtime sizes: a side is
# broadcast only when its measured shuffle output is below the threshold, and
# a skewed join partition is split into several tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}

# How much of the input tables one task takes, and how much of them one shuffle partition stands for.
SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "tallyboard",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Checkpoint files of a finished computation are removed once unreferenced.
    conf = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **RECOMMENDED_CONF, **(extra or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def fit_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Set the session's task sizes for an input of this size, so that larger tables mean more tasks, not larger ones.

    Adaptive execution starts from that many shuffle partitions and merges small ones.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                   str(max(least, math.ceil(input_bytes / SHUFFLE_BYTES))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: jobs must not fall back to a folder
    local to one machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return folder.rstrip("/")


def lasting_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all applications share.

    :func:`shared_folder` lies inside it and belongs to one application.
    """
    return shared_folder(spark).rpartition("/")[0]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/tallyboard/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` as written to a fresh run folder and read from there, so that it is worked out once.

    Columns are compressed, and later steps read only those they use. A checkpoint
    would hold whole rows, several times as large.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
