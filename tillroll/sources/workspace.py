"""Shared work folders under the cluster's checkpoint directory.

Jobs that must cut lineage or store an intermediate table write it below
``spark.checkpoint.dir``, the folder every executor can reach.  The setting
is read from the session.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"  # names and lists of text take about a third less space than with Parquet's default


def shared_root(spark: SparkSession) -> str:
    """The shared work folder that ``spark.checkpoint.dir`` names.

    A session that runs on this machine alone may leave it unset and then works
    below the machine's temporary folder; on a cluster that is an error, since
    executors can't see each other's disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = jdir.get() if jdir.isDefined() else None
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        folder = f"file://{tempfile.gettempdir()}"
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Store a table in the shared work folder and read it back, which cuts its lineage and lets later steps read single columns."""
    folder = new_folder(df.sparkSession, "step")
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
