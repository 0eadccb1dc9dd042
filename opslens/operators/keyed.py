"""Picking one row per key, and numbering rows in a global order.

``pick_per_key`` is a ``row_number() = 1`` filter over a key-partitioned window.
Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each map task
already keeps only its best row per key: a hot key that holds a large share of the
rows sends at most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")


def one_per_key(df: DataFrame, keys) -> DataFrame:
    """Each key once, for tables whose rows with equal keys are copies.

    Planned like :func:`pick_per_key` (a partial per-task limit before the shuffle,
    so copies collapse map-side), which is cheaper than ``dropDuplicates`` over
    wide string rows: no aggregation buffer per column.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return pick_per_key(df, keys, [F.col(keys[0]).asc()])


def first_text_per_key(cache: DataFrame, keys=("kind", "ticket_id"), seq="seq", text="text") -> DataFrame:
    """The text of the earliest cache line (smallest ``seq``) per key."""
    return pick_per_key(cache, list(keys), [F.col(seq).asc()]).select(*keys, text)


def number_in_order(df: DataFrame, key: str, block_width: int = 100_000, descending: bool = False, start: int = 1,
                    name: str = "row_no") -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in the order of the unique integer ``key``
    without a one-task window.

    Keys fall into blocks of ``block_width`` consecutive values, so a block never holds
    more rows than that. Rows are ranked inside their block, and a block's offset is the
    running total of the counts before it: one row per block, whatever the row width.
    """
    blocks = df.withColumn("_block", F.col(key) - F.pmod(F.col(key), F.lit(block_width))).repartition("_block")
    # The count looks at a hash of the whole row, which is never NULL: both uses of the
    # blocks then need the same columns, and Spark shuffles them once.
    whole_row = F.xxhash64(*df.columns).between(-(2**63), 2**63 - 1)
    counts = blocks.groupBy("_block").agg(F.count_if(whole_row).alias("_n"))
    block_order = F.col("_block").desc() if descending else F.col("_block").asc()
    earlier = Window.orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    key_order = F.col(key).desc() if descending else F.col(key).asc()
    ranked = blocks.withColumn("_rank", F.row_number().over(Window.partitionBy("_block").orderBy(key_order)))
    numbered = ranked.join(offsets, "_block")
    return numbered.withColumn(name, F.col("_offset") + F.col("_rank") + F.lit(start - 1)).drop(
        "_block", "_rank", "_offset"
    )
