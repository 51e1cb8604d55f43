"""Tables kept in buckets by key, with a manifest that names the current files.

A job that changes some rows rewrites only the buckets that hold them; the next
manifest takes over the files of all other buckets.  Readers see a version once
its manifest is complete, so a job that stops half-way leaves nothing behind
that they would read, and a rerun writes the same version again.  Folders of
earlier versions are never removed here, since the current one may share them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.workspace import COMPRESSION

ROWS_PER_BUCKET = 1_000_000
# Rows with long lists of text fill a bucket sooner.
TEXT_PER_BUCKET = 100_000_000


class TableVersions:
    """The tables below one folder, as of one version (by default the latest complete one)."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        complete = finished(spark, f"{self.root}/_versions", "_version=")
        self.latest = max(complete, default=None)
        self.version = version if version is not None else self.latest
        self.tables: dict = {}
        if self.version is not None:
            if self.version not in complete:
                raise FileNotFoundError(f"{self.root} has no version {self.version}")
            self.tables = json.loads(spark.read.text(f"{self.root}/_versions/_version={self.version}").first()[0])

    def read(self, name: str) -> DataFrame:
        return self.stored(name, self.tables[name]["files"]).drop("_bucket")

    def stored(self, name: str, files: dict[str, int]) -> DataFrame:
        """Rows of some buckets of a table, with the bucket's number as ``_bucket``."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        paths = [f"{self.root}/{name}/_version={v}/_bucket={b}" for b, v in files.items()]
        if not paths:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema], F.lit(0).alias("_bucket"))
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
                .select(*schema.names, F.col("_bucket").cast("int").alias("_bucket")))

    def next(self, version: int | None = None) -> "NextVersion":
        """Begin a version on top of this one, by default numbered after the latest.

        What was written before under the same number, by a run that stopped, is written anew.
        """
        return NextVersion(self, version if version is not None else 0 if self.latest is None else self.latest + 1)


class NextVersion:
    """Changes on top of a version, seen by readers after :meth:`publish`."""

    def __init__(self, base: TableVersions, version: int):
        self.base, self.version = base, version
        self.view = TableVersions.__new__(TableVersions)
        self.view.__dict__.update(base.__dict__, version=version, tables={n: {**t, "files": dict(t["files"])} for n, t in base.tables.items()})

    def read(self, name: str) -> DataFrame:
        """The table with the changes made so far."""
        return self.view.read(name)

    def replace(self, name: str, rows: DataFrame, key: str | None = None, rows_per_bucket: int = ROWS_PER_BUCKET,
                sized_by: DataFrame | None = None) -> DataFrame:
        """Write a whole table, in buckets by the hash of ``key``.

        A table without a key is a log: each version puts its new rows into one bucket of their own.
        ``sized_by`` is a stored table of about the same size, from which the number of buckets is
        found without computing ``rows`` for it.
        """
        buckets = _buckets_for(rows if sized_by is None else sized_by, rows_per_bucket) if key else None
        self.view.tables[name] = {"key": key, "buckets": buckets, "schema": rows.schema.jsonValue(), "files": {}}
        return self._write(name, rows.select("*", self._bucket(name)))

    def change(self, name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Remove the rows that match ``keys`` on all its columns and add ``rows``, rewriting only their buckets.

        ``keys`` holds the key of the buckets.  Both are read twice, so a costly plan is better stored first.
        """
        table = self.view.tables[name]
        if table["key"]:
            found = keys.select(table["key"]).unionByName(rows.select(table["key"])).select(self._bucket(name))
        else:
            # The span of the first key column lets the scan skip files by their statistics.
            first = keys.columns[0]
            low, high = keys.agg(F.min(first), F.max(first)).first()
            found = self.view.stored(name, table["files"]).where(F.col(first).between(low, high)).join(
                keys, keys.columns, "left_semi").select("_bucket")
        hit = {str(r[0]) for r in found.distinct().collect()}
        old = self.view.stored(name, {b: v for b, v in table["files"].items() if b in hit}).join(keys.distinct(), keys.columns, "left_anti")
        return self._write(name, old.unionByName(rows.select("*", self._bucket(name))), hit)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a log."""
        return self._write(name, rows.select("*", self._bucket(name)))

    def publish(self) -> TableVersions:
        """Make the version complete."""
        text = self.view.spark.createDataFrame([(json.dumps(self.view.tables),)], "value string")
        text.coalesce(1).write.mode("overwrite").text(f"{self.view.root}/_versions/_version={self.version}")
        return self.view

    def _bucket(self, name: str) -> Column:
        table = self.view.tables[name]
        number = F.pmod(F.xxhash64(table["key"]), F.lit(table["buckets"])) if table["key"] else F.lit(self.version)
        return number.cast("int").alias("_bucket")

    def _write(self, name: str, rows: DataFrame, rewritten: set[str] = frozenset()) -> DataFrame:
        """Write the rows of whole buckets in place of those ``rewritten``."""
        table, folder = self.view.tables[name], f"{self.view.root}/{name}/_version={self.version}"
        rows = rows.repartition("_bucket") if table["key"] else rows
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(folder, compression=COMPRESSION)
        table["files"] = {b: v for b, v in table["files"].items() if b not in rewritten}
        table["files"].update({str(b): self.version for b in finished(self.view.spark, folder, "_bucket=", marker="")})
        return self.read(name)


def _buckets_for(rows: DataFrame, rows_per_bucket: int) -> int:
    text = sum((F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in rows.dtypes if kind == "string"), F.lit(0))
    count, size = rows.agg(F.count(F.lit(1)), F.sum(text.cast("long"))).first()
    return max(1, -(-count // rows_per_bucket), -(-(size or 0) // TEXT_PER_BUCKET))


def finished(spark: SparkSession, folder: str, prefix: str, marker: str = "/_SUCCESS") -> list[int]:
    """Numbers of the folders ``<prefix><number>`` below a folder that hold the marker file."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path(folder))]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and fs.exists(path(f"{folder}/{n}{marker}")))
