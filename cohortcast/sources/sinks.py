"""Writers for the job's outputs and the shared folder they live in.

Every sink takes an explicit save mode, so a rerun into the same folder
replaces its outputs instead of failing. Parquet is written in parallel; a
single CSV file is produced only when a caller asks for one, since it
funnels all rows through one writer task.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from the session (`spark.checkpoint.dir`, or the folder set
    with `SparkContext.setCheckpointDir`). Jobs that cut lineage or stage
    tables need it, so a missing setting is an error rather than a silent
    fallback to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint` use the shared folder and return it."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, name: str, source_dir: str) -> str:
    """A stable output folder for a named job over one input folder, inside the shared folder."""
    source = source_dir.rstrip("/")
    label = f"{os.path.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return os.path.join(shared_folder(spark), "cohortcast-jobs", name, label)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder inside the shared folder."""
    return os.path.join(shared_folder(spark), "cohortcast-scratch", f"{name}-{uuid.uuid4().hex}")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet in parallel; `partition_by` gives one folder per value."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              partition_by: list[str] | None = None) -> None:
    """Write CSV with a header row.

    With `single_file` all rows go to one part file (one writer task); use it
    only for small reports or where a consumer needs one file.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a table to Parquet and read it back: a durable cut of the lineage.

    The result survives the loss of executors, since its rows live in the
    shared file system rather than on executor disks.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)
