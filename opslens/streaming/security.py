"""Streaming security jobs: blocked-file attribution, hash scoring and URL triage.

Each job reads arriving files as a stream and merges every micro-batch into an
append-only batch log (:class:`opslens.sources.store.BatchLog`) through
``foreachBatch``. What was handled before is the log itself: a batch anti-joins
its keys (export line, hash, URL) against earlier batches, so a key is attributed,
scored or looked up once however often it arrives, and a replayed batch rewrites
its own partition. Lookup answers come from the fetch log, a static table joined
per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from opslens.plans.security import (
    REPORT_COLUMNS,
    SCORE_SCHEMA,
    attribute_blocks,
    blocked_hashes,
    detection_ratios,
    distinct_urls,
    flagged_urls,
    hash_scores,
    land_block_exports,
    latest_verdicts,
    triage,
    valid_blocks,
)
from opslens.schemas import ALERT_MAILS_SCHEMA, BLOCK_EVENTS_SCHEMA
from opslens.sources.store import BatchLog

REPORT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in REPORT_COLUMNS[:-1]] + [StructField("line_no", IntegerType())]
)
TRIAGE_SCHEMA = StructType([StructField("url", StringType()), StructField("verdict", StringType())])


def report_log(spark: SparkSession, path: str) -> BatchLog:
    """Attributed export lines, partitioned by the export date in the file name, so checking
    a batch's files for earlier deliveries reads only their dates."""
    day = F.regexp_extract("export_file", r"([0-9]{8})", 1)
    return BatchLog(spark, path, REPORT_SCHEMA, F.when(day == F.lit(""), F.lit("undated")).otherwise(day), "run_date")


def read_block_stream(spark: SparkSession, path: str, files_per_batch: int = 16) -> DataFrame:
    """Landed block export files (Parquet) as a stream, oldest files first."""
    return spark.readStream.schema(BLOCK_EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_mail_stream(spark: SparkSession, path: str, files_per_batch: int = 16) -> DataFrame:
    """Landed alert mails (Parquet) as a stream, oldest files first."""
    return spark.readStream.schema(ALERT_MAILS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _start(stream: DataFrame, merge, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_blocked_files_report(stream: DataFrame, sources: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Validate and attribute each arriving export line once; re-delivered lines add nothing."""
    log = report_log(stream.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        landed = land_block_exports(batch).persist()
        done = log.read(before=batch_id, buckets=log.buckets_of(landed)).select("export_file", "line_no")
        fresh = landed.join(done, ["export_file", "line_no"], "left_anti")
        log.write(attribute_blocks(fresh, sources), batch_id)
        landed.unpersist()

    return _start(stream, merge, checkpoint, available_now)


def run_hash_reputation(stream: DataFrame, fetch_log: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Score only hashes new to the score table, from the answers in ``fetch_log``.

    A hash without a usable answer gets no row and is tried again when it recurs.
    """
    log = BatchLog(stream.sparkSession, table_path, SCORE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        scored = log.read(before=batch_id).select("file_hash")
        new_hashes = blocked_hashes(valid_blocks(batch)).join(scored, "file_hash", "left_anti").persist()
        # Only the pages of the new hashes are parsed.
        pages = fetch_log.join(new_hashes, fetch_log.lookup_key == new_hashes.file_hash, "left_semi")
        log.write(hash_scores(new_hashes, detection_ratios(pages)), batch_id)
        new_hashes.unpersist()

    return _start(stream, merge, checkpoint, available_now)


def run_url_triage(stream: DataFrame, fetch_log: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Triage each URL the first time a mail lists it."""
    log = BatchLog(stream.sparkSession, table_path, TRIAGE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = log.read(before=batch_id).select("url")
        new_urls = distinct_urls(flagged_urls(batch)).join(seen, "url", "left_anti")
        log.write(triage(new_urls, latest_verdicts(fetch_log, new_urls)), batch_id)

    return _start(stream, merge, checkpoint, available_now)


def stored_rows(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """Every row a streaming job has stored so far."""
    return BatchLog(spark, table_path, schema).read()
