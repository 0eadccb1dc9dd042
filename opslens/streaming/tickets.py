"""Streaming ticket landing: emit new ticket ids, and upsert newest ticket versions.

Landed export files are read with the explicit export schema as a file stream.
Lines are validated and typed exactly as the batch landing job does, and each
micro-batch is merged into a stored table by ``foreachBatch``:

* :func:`run_new_tickets` appends, per ticket id never seen before, its first
  landed row. Seen ids are Spark's own keyed state, kept in RocksDB on the executors'
  disks and saved in the checkpoint, so a batch costs its own rows, however many
  batches came before.
* :func:`run_ticket_upsert` merges into the ticket table, keeping per id the row
  with the greatest ``(exported_at, source_file, line_no)``; only the id ranges a
  batch touches are rewritten.

Both writers key their output by the micro-batch id, so a batch replayed after a
failure rewrites the same output instead of adding to it, and the checkpoint lets
a stopped query resume where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opslens.functions.cleaning import as_timestamp
from opslens.operators.keyed import pick_per_key
from opslens.plans.tickets import typed_field, typed_fields, valid_lines
from opslens.schemas import TICKET_EXPORT_SCHEMA, TICKET_FIELDS
from opslens.sources.store import BatchLog, BucketedTable

NEW_TICKET_COLUMNS = ["ticket_id", "source_file", "line_no", "landed_at", "status"]
NEWEST_ORDER = ("exported_at", "source_file", "line_no")
# Ticket ids per stored range of the upserted ticket table.
TICKET_RANGE_WIDTH = 100_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_export_stream(spark: SparkSession, path: str, files_per_batch: int = 16) -> DataFrame:
    """Landed export files (Parquet, export schema) as a stream, oldest files first."""
    return (
        spark.readStream.schema(TICKET_EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _typed_lines(batch: DataFrame) -> DataFrame:
    """Valid lines of a batch with typed fields and landing metadata.

    Lines delivered twice stay: they are equal, so picking the newest line per ticket leaves one of them.
    """
    return valid_lines(batch).select(
        "source_file", "line_no",
        as_timestamp("exported_at").alias("exported_at"),
        as_timestamp("landed_at").alias("landed_at"),
        *typed_fields(),
    )


def first_sightings(lines: DataFrame) -> DataFrame:
    """Per ticket id that a micro-batch brings for the first time, its first landed valid row.

    The state holds each id's first row and the times of the first and latest batch that brought it. Both times are equal
    only in the first batch. A batch that is replayed has the time that it had before.
    """
    row = F.struct(as_timestamp("landed_at").alias("landed_at"), "source_file", "line_no", typed_field("status"))
    tickets = valid_lines(lines).select(F.col("_ticket_id").alias("ticket_id"), row.alias("row"), F.current_timestamp().alias("seen_at"))
    seen = tickets.groupBy("ticket_id").agg(
        F.min("row").alias("row"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )
    return seen.where("first_seen = last_seen").select("ticket_id", "row.*").select(*NEW_TICKET_COLUMNS)


def newest_rows(df: DataFrame) -> DataFrame:
    """Per ticket id, the row with the greatest (exported_at, source_file, line_no)."""
    return pick_per_key(df, ["ticket_id"], [F.col(c).desc() for c in NEWEST_ORDER])


def new_tickets_table(spark: SparkSession, path: str) -> BatchLog:
    """The emitted ticket ids, one partition per batch."""
    schema = _typed_lines(spark.createDataFrame([], TICKET_EXPORT_SCHEMA)).select(*NEW_TICKET_COLUMNS).schema
    return BatchLog(spark, path, schema)


def ticket_table(spark: SparkSession, path: str, range_width: int = TICKET_RANGE_WIDTH) -> BucketedTable:
    """The upserted ticket table, stored in ranges of ticket ids: exports carry mostly
    recent tickets, so a merge rewrites the few recent ranges only."""
    schema = _typed_lines(spark.createDataFrame([], TICKET_EXPORT_SCHEMA)).select(
        *TICKET_FIELDS, "exported_at", "source_file", "line_no"
    ).schema
    return BucketedTable(spark, path, schema, "ticket_id", range_width=range_width)


def run_new_tickets(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                    ) -> StreamingQuery:
    """Append each ticket id once, with its first landed row, as exports arrive."""
    spark = stream.sparkSession
    table = new_tickets_table(spark, table_path)
    writer = (
        first_sightings(stream).writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.write(batch, batch_id)).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings that it was started with
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def run_ticket_upsert(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                      ) -> StreamingQuery:
    """Merge each batch into the ticket table: a newer version replaces the stored one."""
    table = ticket_table(stream.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(_typed_lines(batch), newest_rows, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_tickets(spark: SparkSession, table_path: str) -> DataFrame:
    """The current upserted ticket table: the 47 typed fields and exported_at."""
    return ticket_table(spark, table_path).read().select(*TICKET_FIELDS, "exported_at")


def stored_new_tickets(spark: SparkSession, table_path: str) -> DataFrame:
    """Every ticket id emitted so far with its first landed row."""
    return new_tickets_table(spark, table_path).read()
