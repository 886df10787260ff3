"""Keyed tables merged batch by batch: update by key, insert when absent, last write wins.

Rows are spread over a fixed number of hash buckets of the key.  A merge
reads and rewrites only the buckets its batch touches, writing them into a
new data folder; a small manifest per version records which data folder holds
each bucket.  A version counts once its manifest is committed (``_SUCCESS``),
and it is identified by the batch id: a batch at or below the newest committed
version is skipped, so replaying a micro-batch after a restart changes
nothing.  Folders are listed through the Hadoop file system of the path, so
the table can live on any shared store.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v_"
MANIFEST = "manifest"
DATA = "data"
BUCKET = "_bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers whose folder holds a ``_SUCCESS`` marker, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


class KeyedTable:
    """A Parquet table with a primary key, maintained by idempotent, bucket-local batch merges."""

    def __init__(self, root: str, keys: Sequence[str], order: Sequence[str], partition_by: Sequence[str] = (),
                 buckets: int = 64):
        self.root, self.keys, self.order = root.rstrip("/"), list(keys), list(order)
        self.partition_by, self.buckets = list(partition_by), buckets

    @property
    def manifests(self) -> str:
        return f"{self.root}/{MANIFEST}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.manifests}/{VERSION_PREFIX}{version:012d}"

    def _data_path(self, version: int) -> str:
        return f"{self.root}/{DATA}/{VERSION_PREFIX}{version:012d}"

    def latest_version(self, spark: SparkSession, below: int | None = None) -> int | None:
        v = [x for x in committed_versions(spark, self.manifests) if below is None or x < below]
        return v[-1] if v else None

    def _manifest(self, spark: SparkSession, version: int | None) -> dict[int, int]:
        if version is None:
            return {}
        rows = spark.read.parquet(self._manifest_path(version)).collect()
        return {int(r["bucket"]): int(r["version"]) for r in rows}

    def _bucket_glob(self, version: int, bucket: int) -> str:
        middle = "".join(f"/{c}=*" for c in self.partition_by)
        return f"{self._data_path(version)}{middle}/{BUCKET}={bucket}"

    def _read_buckets(self, spark: SparkSession, manifest: dict[int, int], buckets=None) -> DataFrame | None:
        by_version: dict[int, list[int]] = {}
        for b, v in manifest.items():
            if buckets is None or b in buckets:
                by_version.setdefault(v, []).append(b)
        parts = [spark.read.option("basePath", self._data_path(v)).parquet(*[self._bucket_glob(v, b) for b in bs])
                 for v, bs in sorted(by_version.items())]
        if not parts:
            return None
        return reduce(lambda a, b: a.unionByName(b), parts)

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """The table at its newest committed version (or the newest one below ``below``)."""
        v = self.latest_version(spark, below)
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        df = self._read_buckets(spark, self._manifest(spark, v))
        if df is None:
            raise FileNotFoundError(f"empty table under {self.root}")
        cols = [c for c in df.columns if c != BUCKET]
        return df.select(*self.keys, *[c for c in cols if c not in self.keys])

    def read_touched(self, spark: SparkSession, keys: DataFrame, below: int | None = None) -> DataFrame | None:
        """Rows of the buckets holding ``keys`` (a frame of key columns), semi-joined to those keys."""
        v = self.latest_version(spark, below)
        if v is None:
            return None
        hashed = keys.select(F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).alias("b"))
        wanted = {int(r[0]) for r in hashed.distinct().collect()}
        df = self._read_buckets(spark, self._manifest(spark, v), wanted)
        if df is None:
            return None
        return df.drop(BUCKET).join(keys.select(*self.keys).distinct(), self.keys, "left_semi")

    def merge(self, updates: DataFrame, batch_id: int) -> bool:
        """Merge one batch; returns False when the batch was already committed."""
        spark = updates.sparkSession
        version = batch_id + 1
        latest = self.latest_version(spark)
        if latest is not None and version <= latest:
            return False
        cols = updates.columns
        upd = updates.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)))
        touched = {int(r[0]) for r in upd.select(BUCKET).distinct().collect()}
        manifest = self._manifest(spark, latest)
        old = self._read_buckets(spark, manifest, touched)
        rows = upd if old is None else old.select(*cols, BUCKET).unionByName(upd)
        order = F.struct(*[F.col(c) for c in self.order])
        rest = [c for c in cols if c not in self.keys]
        merged = (rows.groupBy(*self.keys, BUCKET)
                  .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_r"))
                  .select(*self.keys, "_r.*", BUCKET).select(*cols, BUCKET))
        merged.write.mode("overwrite").partitionBy(*self.partition_by, BUCKET).parquet(self._data_path(version))
        for b in touched:
            manifest[b] = version
        (spark.createDataFrame(sorted(manifest.items()), "bucket int, version int").coalesce(1)
         .write.mode("overwrite").parquet(self._manifest_path(version)))
        return True


def upsert_stream(updates: DataFrame, table: KeyedTable, checkpoint: str, trigger_once: bool = True):
    """Run a stream of updates into ``table``; the checkpoint records which batches are done."""
    writer = (updates.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
