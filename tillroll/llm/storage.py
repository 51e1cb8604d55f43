"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import new_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared work folder and read it back, which cuts its lineage."""
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_row(df: DataFrame, *without: str) -> Column:
    """All columns but the given ones (in any case) as one struct ``row``, so that no working column can clash with them.

    ``select("row.*")`` brings them back.
    """
    own = [c.replace("`", "``") for c in df.columns if c.lower() not in without]
    return F.struct(*[F.col(f"`{c}`") for c in own]).alias("row")
