"""Table storage on Parquet: append-only batch logs and versioned tables.

Parquet folders cannot be updated in place, so state that changes between runs is
kept in one of two layouts under a folder the caller names (normally inside the
cluster's shared checkpoint folder):

* :class:`BatchLog` - ``<path>/batch_id=<n>/``: each batch appends its rows in its
  own partition. Rewriting a partition for the same batch id replaces it, so a
  replayed micro-batch is idempotent, and readers can exclude the batch being
  written by partition pruning.
* :class:`VersionedTable` - each version is a complete table state in a folder of its
  own, listed in ``<path>/commits`` once it is whole; readers take the greatest listed
  version. Writing version ``n`` again replaces it, so a stopped run can restart.
* :class:`BucketedTable` - a keyed table in hash buckets where a merge writes new
  folders for the buckets it touches only (for frequent small merges).

All assume a single writer per folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from opslens.session import run_folder


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table under ``path``, or None when nothing was ever stored there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` under the shared checkpoint folder and read back.

    For results that a job uses more than once: they are computed once, and a lost executor costs its own tasks only.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_buckets(df: DataFrame, key: str, folder: str, buckets: int,
               pick: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``df`` stored under ``folder`` in hash buckets of ``key``, each sorted by it and one file.

    ``pick`` chooses the rows to keep among those with an equal ``key``; they are together by then, so it needs no shuffle.

    Tables with equally many buckets join on ``key`` without a shuffle. Spark keeps bucketing in its catalog, so the table is
    registered under a name of its own, and that name is dropped again; the files and the returned table stay.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    rows = pick(df.repartition(buckets, key))
    rows.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", folder).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


class BatchLog:
    """An append-only table written one batch partition at a time.

    With ``bucket`` (a non-NULL Column over the row, e.g. a key range, a key hash or a
    date), each batch is further partitioned by it in folders ``<bucket_name>=<value>``,
    and a reader that knows which buckets it needs (``read(buckets=...)``) scans only
    those folders: looking up the keys of a new batch then costs the buckets it
    touches, not the whole log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, bucket: Column | None = None,
                 bucket_name: str = "bucket"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket = None if bucket is None else bucket.cast("string")
        self.bucket_name = bucket_name
        self.stored_schema = StructType(schema.fields + [StructField("batch_id", LongType())])
        if bucket is not None:
            self.stored_schema = self.stored_schema.add(bucket_name, StringType())

    def buckets_of(self, rows: DataFrame) -> list[str]:
        """The buckets ``rows`` fall in; at most one value per bucket reaches the driver."""
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def next_batch(self) -> int:
        """The id after the greatest stored one, for callers without batch ids of their own."""
        df = _read_or_none(self.spark, self.path, self.stored_schema)
        return 0 if df is None else df.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]

    def read(self, before: int | None = None, buckets: list[str] | None = None) -> DataFrame:
        """All rows, or those of batches before ``before`` (and in ``buckets``)."""
        df = _read_or_none(self.spark, self.path, self.stored_schema)
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        if buckets is not None and self.bucket is not None:
            if not buckets:
                return self.spark.createDataFrame([], self.schema)
            df = df.where(F.col(self.bucket_name).isin(*buckets))
        return df.select(*self.schema.fieldNames())

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch; only its folder is read."""
        return self.spark.read.schema(self.schema).parquet(self.folder(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as batch ``batch_id``, replacing an earlier attempt of it."""
        out = rows.select(*self.schema.fieldNames())
        target = self.folder(batch_id)
        if self.bucket is None:
            out.write.mode("overwrite").parquet(target)
        else:
            out.withColumn(self.bucket_name, self.bucket).write.mode("overwrite").partitionBy(
                self.bucket_name).parquet(target)


COMMIT_SCHEMA = StructType([
    StructField("version", LongType()),
    StructField("committed_at", LongType()),
    StructField("folder", StringType()),
])


class VersionedTable:
    """A table stored as numbered complete versions; the greatest committed one is current.

    A version counts only once its row stands in the commit table, which is added after
    all its files: one that a stopped run left half written is never read, and one
    without rows is a state like any other.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _current(self, before: int | None = None):
        commits = _read_or_none(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < F.lit(before))
        return commits.orderBy(F.col("version").desc(), F.col("committed_at").desc()).first()

    def next_version(self) -> int:
        current = self._current()
        return 0 if current is None else current.version + 1

    def read(self, before: int | None = None) -> DataFrame:
        """The greatest version (below ``before`` when given); empty when none."""
        current = self._current(before)
        if current is None:  # the filter tells Spark that there are no rows, so it leaves them out of unions
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{current.folder}")

    def write(self, state: DataFrame, version: int | None = None) -> DataFrame:
        """Store ``state`` as ``version`` (by default the next one) and return it as stored."""
        version = self.next_version() if version is None else version
        folder = f"version-{version}-{uuid.uuid4().hex}"
        state.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/{folder}")
        commit = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).cast("long").alias("version"), F.lit(time.time_ns()).alias("committed_at"),
            F.lit(folder).alias("folder"))
        commit.write.mode("append").parquet(f"{self.path}/commits")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")


class BucketedTable:
    """A keyed table stored in hash buckets; a merge rewrites only the buckets it touches.

    Layout: ``<path>/data/batch_id=<n>/bucket=<b>/`` holds bucket ``b`` as written by
    batch ``n``, and ``<path>/manifest`` (a :class:`BatchLog`) records which buckets
    each batch wrote. The current table is, per bucket, the folder of the latest
    batch that wrote it. Nothing is overwritten except a batch's own folders, so a
    stopped or replayed merge never loses stored rows, and the cost of a merge grows
    with the buckets it touches, not with the table. Readers list at most one folder
    per bucket, so the driver holds one path per bucket.

    Buckets are ``pmod(xxhash64(key), buckets)``, or, with ``range_width``, ranges of
    a numeric key (``key div range_width``): when keys grow over time (ticket ids),
    new exports touch only the few recent ranges and old ranges are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64,
                 range_width: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.range_width = range_width
        self.manifest = BatchLog(spark, f"{self.path}/manifest", StructType([StructField("bucket", LongType())]))

    def bucket_of(self, df: DataFrame) -> DataFrame:
        if self.range_width:
            bucket = F.floor(F.col(self.key) / F.lit(self.range_width))
        else:
            bucket = F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets))
        return df.withColumn("bucket", bucket.cast("long"))

    def _paths(self, before: int | None = None, buckets: list[int] | None = None) -> list[str]:
        """The current folder of each bucket (of ``buckets`` when given)."""
        written = _read_or_none(self.spark, self.manifest.path, self.manifest.stored_schema)
        if written is None:
            return []
        if before is not None:
            written = written.where(F.col("batch_id") < F.lit(before))
        if buckets is not None:
            written = written.where(F.col("bucket").isin(*buckets))
        latest = written.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
        return [f"{self.path}/data/batch_id={r.batch_id}/bucket={r.bucket}" for r in latest.collect()]

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The current table (or the state before batch ``before``), or some of its buckets."""
        paths = self._paths(before, buckets)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, incoming: DataFrame, pick, batch_id: int) -> None:
        """Merge ``incoming`` into the touched buckets with ``pick`` (rows to keep per
        key, applied to stored and incoming rows together) as batch ``batch_id``.

        Only the folders of buckets that ``incoming`` falls in are listed and read. With
        ``range_width``, rows cross the network once: a task that holds a range of keys has
        all rows of each key for ``pick``, and the rows of few buckets to write.
        """
        fresh = self.bucket_of(incoming.select(*self.schema.fieldNames())).persist()
        touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        stored = self.bucket_of(self.read(before=batch_id, buckets=touched))
        rows = stored.unionByName(fresh)
        merged = pick(rows.repartitionByRange(self.key)) if self.range_width else pick(rows).repartition("bucket")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/batch_id={batch_id}")
        self.manifest.write(fresh.select("bucket").distinct(), batch_id)
        fresh.unpersist()
