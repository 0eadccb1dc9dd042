"""Filters of bounded size that tell which rows can be left out of a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 32768  # one bitmap of Spark's bitmap aggregate
LARGEST_BITS = 2**29  # 64 MB on each executor


def value_filter(
    values: DataFrame, column: str, occurrences: int = 1, largest_bits: int = LARGEST_BITS
) -> Callable[[Column], Column]:
    """A test telling which values may occur in ``column`` at least ``occurrences`` times.

    It is a Bloom filter with two positions a value: it never misses one and sometimes lets another through. It has 16
    to 32 bits a row up to ``largest_bits``, which bounds what is collected and broadcast; beyond that more values get
    through. Callers decide exactly on what passes, so results are the same at any size.
    """
    bits = min(largest_bits, max(PAGE_BITS, 1 << (16 * values.count()).bit_length()))

    def positions(value: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(bits)) for seed in (1, 2)]

    found = (
        values.select(F.explode(F.array(*positions(F.col(column)))).alias("position"))
        .groupBy("position").agg(F.count("*").alias("hits")).where(F.col("hits") >= occurrences)
    )
    pages = (
        found.groupBy(F.expr(f"position div {PAGE_BITS}").alias("page"))
        .agg(F.bitmap_construct_agg(F.col("position") % PAGE_BITS).alias("bitmap"))
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for page, part in pages.toLocalIterator():
        bitmap[page * PAGE_BITS // 8 : (page + 1) * PAGE_BITS // 8] = np.frombuffer(part, np.uint8)
    shared = values.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def all_set(first: pd.Series, second: pd.Series) -> pd.Series:
        passed = np.ones(len(first), bool)
        for at in (first.to_numpy(), second.to_numpy()):
            passed &= (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return pd.Series(passed)

    return lambda value: all_set(*positions(value))
