"""A two-pass external shuffle of documents into training shards.

The first pass scatters the records over buckets small enough for memory, by a seeded hash, so
every bucket is a uniform sample. The second pass puts each bucket into random order with Spark's
Fisher-Yates ``shuffle``. The buckets one after another are the shuffled corpus; it is cut into
shards whose row counts differ by one at most. Texts cross the network once.

Equal rows have equal hashes. Where one is repeated very often, its copies are counted first, and each copy then gets a hash
of its own from its number, so that they spread over all buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.llm.tables import written

BUCKET_BYTES = 8 << 20
PARTITION_BUCKETS = 8  # buckets that one task shuffles, one after another
MOST_COPIES = 1000  # of a row that stay in one bucket


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text and its terminator; a null text has the terminator only."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def spread_copies(records: DataFrame) -> DataFrame:
    """``record, draw`` with a draw of its own for each copy of a row that is repeated more than ``MOST_COPIES`` times."""
    copies = records.groupBy("draw").agg(F.count("*").alias("copies")).where(F.col("copies") > MOST_COPIES)
    crowded = written(copies.select("draw"), "crowded-draws")
    counted = records.join(crowded, "draw", "left_semi").groupBy("record", "draw").agg(F.count("*").alias("copies"))
    apart = counted.select("record", "draw", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return records.join(crowded, "draw", "left_anti").select("record", "draw").unionByName(
        apart.select("record", F.xxhash64("draw", "copy").alias("draw"))
    )


def shuffled_shards(
    documents: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every document with its place: ``shard, slot, record``, where ``record`` is the whole row.

    Slots count from 0 in each shard without gaps. Nulls and repeated rows are records like any
    other, and an empty table gives an empty result. The seed fixes the bucket of a record and
    the order inside the buckets, so a task that runs again places its records as before, however the input is split.
    Equal draws are ordered by the whole row, so columns of map type have to be left out or turned into arrays.
    """
    records = documents.select(
        F.struct("*").alias("record"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    total = records.agg(F.sum(stored_size(F.col("record.text")))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    records = spread_copies(records).select("record", "draw", F.pmod("draw", F.lit(buckets)).alias("bucket"))
    tasks, task = -(-buckets // PARTITION_BUCKETS), F.expr(f"int(bucket div {PARTITION_BUCKETS})").alias("task")
    running = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = (
        records.groupBy("bucket").agg(F.count("*").alias("rows"))
        .select("bucket", (F.sum("rows").over(running) - F.col("rows")).alias("before"),
                F.sum("rows").over(Window.partitionBy()).alias("all_rows"))
    )
    # Spark draws on from one bucket of a task to the next, so their order is fixed as well.
    orders = (
        records.select("*", task).repartitionById(tasks, "task")
        .groupBy("task", "bucket").agg(F.array_sort(F.collect_list(F.struct("draw", "record"))).alias("records"))
        .sortWithinPartitions("bucket").select("task", "bucket", F.shuffle("records", seed).alias("records"))
        .join(places.select("*", task).repartitionById(tasks, "task").hint("shuffle_hash"), ["task", "bucket"])
        .select("before", "all_rows", F.posexplode("records").alias("index", "drawn"))
    )
    shard = F.expr(f"({shards} * (before + index + 1) - 1) div all_rows")
    return (
        orders.withColumn("shard", shard)
        .select(F.col("shard").cast("int"), F.expr(f"before + index - (shard * all_rows) div {shards}").alias("slot"), "drawn.record")
    )


def write_shards(shuffled: DataFrame, folder: str) -> None:
    """Write shuffled documents as one Parquet folder per shard; fails if ``folder`` exists."""
    shuffled.select("shard", "slot", "record").write.partitionBy("shard").parquet(folder)
