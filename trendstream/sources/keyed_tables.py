"""Parquet tables whose rows are replaced by key, for state that jobs keep up to date.

A table has a fixed number of buckets by the hash of its key.  A merge rewrites
only the buckets that its changes fall into, as new files, and then writes one
small list of the files that make up the table now.  Readers take the newest
list, so they see all of a merge or nothing of it, and a merge that fails half
way leaves the table as it was.  Each list is complete: reading or merging
costs the same after a thousand merges as after ten.

Files of older versions are never deleted here; a rule of the storage can
expire them once no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 16
VERSION_FIELDS = "bucket int, folder string"


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``, one row per ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.buckets = buckets

    def _names(self, folder: str) -> list[str]:
        """What lies in ``folder`` of the table."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []

    def version(self) -> int:
        """The number of the newest version; -1 if there is none yet."""
        found = sorted((int(name.removeprefix("version=")) for name in self._names("versions")), reverse=True)
        # A list that was never finished has no mark of success.
        return next((n for n in found if "_SUCCESS" in self._names(f"versions/version={n}")), -1)

    def _folders(self, version: int) -> dict[int, str]:
        """Which folder holds each bucket in ``version``."""
        if version < 0:
            return {}
        rows = self.spark.read.schema(VERSION_FIELDS).parquet(f"{self.path}/versions/version={version}")
        return {r.bucket: r.folder for r in rows.collect()}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.path}/{folder}/_bucket={bucket}" for bucket, folder in sorted(folders.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        return self._rows(self._folders(self.version()))

    def merge(
        self, changes: DataFrame, order: Sequence[str | Column] = (), keep: Column | None = None, version: int | None = None
    ) -> bool:
        """Put ``changes`` into the table; returns whether anything was written.

        Of the rows of one key the one with the largest ``order`` stays; the
        new one if they are equal there, or if no order is given.  Then rows
        for which ``keep`` isn't true are deleted, in the buckets rewritten.
        ``version`` numbers the merge: one that is already there is skipped, so
        a job that repeats its last step after a failure changes nothing.
        """
        current = self.version()
        if version is not None and version <= current:
            return False
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        new = changes.select(*self.schema.names).withColumn("_new", F.lit(1)).persist()
        try:
            touched = sorted(r[0] for r in new.select(bucket).distinct().collect())
            if not touched:
                return False
            folders = self._folders(current)
            old = self._rows({b: f for b, f in folders.items() if b in touched}).withColumn("_new", F.lit(0))
            row = F.struct(*self.schema.names)
            rank = F.struct(*[F.col(o).alias(f"o{i}") if isinstance(o, str) else o.alias(f"o{i}") for i, o in enumerate(order)], "_new")
            merged = old.unionByName(new).groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(F.max_by(row, rank).alias("_row"))
            rows = merged.select("_row.*")
            folder = f"data/{uuid.uuid4().hex}"
            kept = (rows if keep is None else rows.where(keep)).withColumn("_bucket", bucket)
            # One file per bucket, whatever the number of merges.
            kept.repartition(len(touched), "_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
            filled = [int(name.removeprefix("_bucket=")) for name in self._names(folder) if name.startswith("_bucket=")]
            folders = {b: f for b, f in folders.items() if b not in touched} | dict.fromkeys(filled, folder)
            number = current + 1 if version is None else version
            listed = self.spark.createDataFrame(sorted(folders.items()), VERSION_FIELDS).coalesce(1)
            # Fails if another job wrote this version meanwhile.
            listed.write.parquet(f"{self.path}/versions/version={number}")
            return True
        finally:
            new.unpersist()
