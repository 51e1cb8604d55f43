"""Read the raw feeds and change streams with explicit schemas.

Feeds arrive as Parquet tables named after the feed (``product_feed.parquet``
and so on) inside one input folder, or as headed CSV files bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw feed or change stream with its declared schema."""
    schema = schemas.RAW[name]
    df = spark.read.parquet(table_path(folder, name))
    # Select by name and cast to the declared types: pruning still reaches
    # the scan, and a drifted column type fails here instead of downstream.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


NO_VALUE = "\x00null"  # stands for a field without any text while a file is parsed


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read comma-separated files with a header record, whose fields bind by position.

    Text in double quotes may hold commas, doubled quotes, backslashes, outer
    spaces and line breaks; an empty field is null and ``""`` is empty text.
    Missing fields at the end of a record are null.  Since a line break can
    belong to a value, a file is read by one task: send large feeds as several files.

    Every field is read as text first and then cast, so a bad value becomes a
    null that later cleaning steps can reject instead of failing the read.
    """
    schema = schemas.RAW[name]
    df = spark.read.schema(", ".join(f"`{f.name}` STRING" for f in schema.fields)).csv(
        path, header=True, enforceSchema=True, mode="PERMISSIVE", multiLine=True, lineSep="\n", escape='"', nullValue=NO_VALUE,
        emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
