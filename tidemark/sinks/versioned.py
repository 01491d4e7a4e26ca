"""All-or-nothing publishing of a table as immutable versions.

Layout under ``path``::

    v0000000001/<table>/part-*.parquet     data of version 1 (one or more tables)
    _commits/0000000001.json                commit record: created last, atomically

A version is visible only once its commit record exists.  Writers never touch
an existing version, so a failure at any point (a task, the driver, the
cluster) leaves readers on the previous version; an unfinished version
folder is ignored by readers and skipped by the next attempt.  Plain Parquet
cannot overwrite a path it is reading, which is why a sync writes a new
version instead of replacing the catalog in place.

The commit record is created with ``create(..., overwrite=False)`` through the
Hadoop FileSystem API, so the same code works on local disks, HDFS and object
stores with atomic put-if-absent.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger("tidemark.publish")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._root.getFileSystem(self._conf)

    def _p(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{rel}")

    def version_path(self, version: int, table: str | None = None) -> str:
        base = f"{self.path}/v{version:010d}"
        return base if table is None else f"{base}/{table}"

    def versions(self) -> list[int]:
        commits = self._p("_commits")
        if not self._fs.exists(commits):
            return []
        out = []
        for st in self._fs.listStatus(commits):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def meta(self, version: int | None = None) -> dict:
        version = self.latest_version() if version is None else version
        if version is None:
            return {}
        stream = self._fs.open(self._p(f"_commits/{version:010d}.json"))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def read(self, table: str, schema: StructType | None = None,
             version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.path}")
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.version_path(version, table))

    def _folders(self) -> list[int]:
        """Versions that have a folder, committed or not."""
        if not self._fs.exists(self._root):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(self._root)]
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def _next_version(self) -> int:
        """One past every committed version and every folder an unfinished attempt left."""
        return max([*self.versions(), *self._folders()], default=0) + 1

    def superseded(self, keep: int = 1) -> list[str]:
        """Paths of the version folders that the newest ``keep`` versions don't need.

        They hold older versions or what failed attempts left.  A folder newer than the last
        version isn't listed, because its write may still be running.  Nothing is removed: only
        the caller knows whether a job still reads an older version.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        versions, needed = self.versions(), set()
        for version in versions[-keep:]:
            needed |= {version, *self.meta(version).get("bucket_map", {}).values()}
        return [self.version_path(v) for v in self._folders()
                if v < max(versions, default=0) and v not in needed]

    def publish(self, tables: dict[str, DataFrame], meta: dict | None = None) -> int:
        """Write ``tables`` as the next version and commit it; return the version number.

        The commit record is written only after every table's write job has
        succeeded, so readers see all of the tables of this version or none.
        Folders of earlier unfinished attempts are skipped, never overwritten.
        """
        version = self._next_version()
        for name, df in tables.items():
            df.write.parquet(self.version_path(version, name))
        record = {"version": version, "tables": sorted(tables), **(meta or {})}
        self._fs.mkdirs(self._p("_commits"))
        out = self._fs.create(self._p(f"_commits/{version:010d}.json"), False)
        try:
            out.write(bytearray(json.dumps(record, default=str).encode("utf-8")))
        finally:
            out.close()
        log.info("published %s version %d (%s)", self.path, version, ", ".join(sorted(tables)))
        return version


class BucketedTable:
    """A published table split into hash-of-root buckets; a version rewrites only some buckets.

    Each commit record maps every non-empty bucket to the version folder that
    holds its current rows.  Publishing a change to a few roots writes only
    their buckets and copies the map entries of the rest, so a stream that
    applies a handful of listings per micro-batch does not rewrite the whole
    catalog.  Commits use the :class:`VersionedTable` protocol (all or
    nothing; readers see a whole version).
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "root", buckets: int = 64):
        self.store = VersionedTable(spark, path)
        self.spark = spark
        self.key = key
        self.buckets = buckets

    def bucket_of(self, col):
        return F.pmod(F.hash(col), F.lit(self.buckets))

    def buckets_holding(self, rows: DataFrame) -> list[int]:
        """Buckets of the keys in ``rows``: at most ``buckets`` small integers."""
        return [r[0] for r in rows.select(self.bucket_of(F.col(self.key))).distinct().collect()]

    def _map(self, version: int | None = None) -> dict[str, int]:
        return {str(k): int(v) for k, v in self.store.meta(version).get("bucket_map", {}).items()}

    def _write(self, version: int, table: str, df: DataFrame) -> list[int]:
        path = self.store.version_path(version, table)
        df.withColumn("root_bucket", self.bucket_of(F.col(self.key))).write.partitionBy(
            "root_bucket").parquet(path)
        written = []
        fs, jvm = self.store._fs, self.store._jvm
        root = jvm.org.apache.hadoop.fs.Path(path)
        if fs.exists(root):
            for st in fs.listStatus(root):
                name = st.getPath().getName()
                if name.startswith("root_bucket="):
                    written.append(int(name.split("=", 1)[1]))
        return written

    def read(self, table: str, schema, buckets: list[int] | None = None) -> DataFrame:
        """Current rows, or only those of ``buckets``; empty with ``schema`` if none."""
        m = self._map()
        wanted = m if buckets is None else {str(b): m[str(b)] for b in buckets if str(b) in m}
        paths = [f"{self.store.version_path(v, table)}/root_bucket={b}" for b, v in sorted(wanted.items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def publish(self, table: str, df: DataFrame, buckets: list[int] | None,
                others: dict[str, DataFrame] | None = None, meta: dict | None = None) -> int:
        """Replace ``buckets`` of ``table`` with ``df`` (all buckets if None) and commit.

        ``df`` must hold exactly the new rows of those buckets.
        """
        version = self.store._next_version()
        written = self._write(version, table, df)
        m = {} if buckets is None else self._map()
        for b in (range(self.buckets) if buckets is None else buckets):
            m.pop(str(b), None)
        for b in written:
            m[str(b)] = version
        for name, other in (others or {}).items():
            other.write.parquet(self.store.version_path(version, name))
        record = {"version": version, "tables": sorted([table, *(others or {})]),
                  "bucket_map": m, **(meta or {})}
        self.store._fs.mkdirs(self.store._p("_commits"))
        out = self.store._fs.create(self.store._p(f"_commits/{version:010d}.json"), False)
        try:
            out.write(bytearray(json.dumps(record, default=str).encode("utf-8")))
        finally:
            out.close()
        log.info("published %s version %d (%d buckets rewritten)", self.store.path, version,
                 len(written))
        return version
