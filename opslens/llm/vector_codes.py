"""Short codes for vectors: each part of a vector becomes the index of the nearest entry of a trained codebook.

The codebooks are trained by Ball k-means. The parts held by an entry form a ball around it, whose radius is the
distance of the farthest one. Another entry can only attract a part of the ball if it lies within twice that radius:
such entries are the ball's neighbours. Parts closer to their own entry than half the way to the nearest neighbour
form the stable core and are not compared again. The rest of the ball falls into rings, each of which has
only the neighbours within twice its own distance as candidates. All of this is exact in integers, so codes equal those
of a full search, ties to the lower index.

Every round reads the vectors with their last codes, and writes them with new ones. The same files take one row per
task with the sums of its balls, from which Spark adds up the next codebooks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from opslens.llm.tables import written
from opslens.llm.vector_search import integer_vector

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 2**25  # of a scaled component, so that distances fit into 64 bits
ROWS = 8192  # vectors compared at once


def nearest_entries(values: np.ndarray, held: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each row of ``values``, and its squared distance.

    ``held`` names the entry whose ball each row belongs to so far; any one gives the same result.
    """
    gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
    own = ((values - entries[held]) ** 2).sum(axis=1)
    codes, least = held.copy(), own.copy()
    for entry in np.unique(held):
        ball = np.flatnonzero(held == entry)
        ball = ball[np.argsort(-own[ball])]
        reach = -4 * own[ball]  # squares of the doubled distances, farthest first
        for other in np.flatnonzero(-gaps[entry] >= reach[0]):
            if other == entry:
                continue
            ring = ball[: np.searchsorted(reach, -gaps[entry, other], side="right")]
            distance = ((values[ring] - entries[other]) ** 2).sum(axis=1)
            closer = (distance < least[ring]) | ((distance == least[ring]) & (other < codes[ring]))
            codes[ring[closer]], least[ring[closer]] = other, distance[closer]
    return codes, least


def ball_sums(values: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry, how many parts its ball holds, and the sums of their components."""
    sums = np.zeros((codes.shape[1], entries, values.shape[2] + 1), np.int64)
    for part in range(codes.shape[1]):
        np.add.at(sums[part, :, 0], codes[:, part], 1)
        np.add.at(sums[part, :, 1:], codes[:, part], values[:, part])
    return sums


def lists_of(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), kind)
    )


def encoder(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives vectors ``record, vector, code`` new codes and errors, then one row with the sums of all balls."""
    parts, entries, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, last = np.zeros((parts, entries, width + 1), np.int64), None
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                values = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
                held = batch.column("code").flatten().to_numpy().astype(np.int64).reshape(-1, parts)
                found = [nearest_entries(values[:, p], held[:, p], codebooks[p]) for p in range(parts)]
                codes = np.stack([codes for codes, _ in found], axis=1)
                totals += ball_sums(values, codes, entries)
                last = batch
                yield pa.record_batch({
                    "record": batch.column("record"), "vector": batch.column("vector"), "code": lists_of(codes, pa.int32()),
                    "error": pa.array(sum(errors for _, errors in found)), "sums": pa.nulls(len(batch), pa.list_(pa.int64())),
                })
        if last is not None:
            empty = {name: pa.nulls(1, last.column(name).type) for name in ("record", "vector")}
            yield pa.record_batch({
                **empty, "code": pa.nulls(1, pa.list_(pa.int32())), "error": pa.nulls(1, pa.int64()),
                "sums": lists_of(totals.reshape(1, -1), pa.int64()),
            })

    return encode


def next_codebooks(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its ball; entries with an empty ball stay."""
    parts, entries, width = codebooks.shape
    sums = coded.where("sums is not null").select(F.posexplode("sums").alias("at", "value"))
    totals = dict(sums.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
    moved = codebooks.copy()
    for ball in range(parts * entries):
        count, *components = (int(totals[ball * (width + 1) + k]) for k in range(width + 1))
        if count:
            moved[divmod(ball, entries)] = [total // count for total in components]
    return moved


def coded_vectors(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """The vectors' codes ``record, code, error`` and the codebooks by part, entry and component.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``record`` holds all its columns but the vector. Components become
    floor(scale * x), at most 2**25 either way. Rows whose vector is null or holds null, NaN or infinity are left out. Vectors
    shorter than the longest, or than a multiple of ``parts``, go on with zeros. The codebooks start as the parts of the first
    rows by ``vec_id`` (missing ids last, ties by vector), fewer entries if there are fewer rows. ``error`` is the squared
    distance between a vector and its entries. An empty table gives an empty result and codebooks without entries.
    """
    limit = F.lit(LARGEST / scale)
    bounded = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.greatest(-limit, F.least(limit, x.cast("double")))))
    sound = embeddings.select(
        F.struct(*(c for c in embeddings.columns if c != "embedding")).alias("record"),
        F.when(integer_vector(F.col("embedding")).isNotNull(), integer_vector(bounded, scale).cast("array<int>")).alias("vector"),
    ).where("vector is not null")
    longest = sound.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    padding = F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector"))
    rows = sound.withColumn("vector", F.concat("vector", padding))
    first = rows.orderBy(F.col("record.vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    coded = rows.withColumn("code", F.array_repeat(F.lit(0), parts))
    schema = StructType([StructField(name, coded.schema[name].dataType) for name in ("record", "vector", "code")])
    schema.add("error", LongType()).add("sums", ArrayType(LongType()))
    for _ in range(rounds if first else 0):
        coded = written(coded.where("vector is not null").mapInArrow(encoder(codebooks), schema), "vector-codes")
        codebooks = next_codebooks(coded, codebooks)
    coded = coded.where("vector is not null").select("record", "vector", "code").mapInArrow(encoder(codebooks), schema)
    return coded.where("vector is not null").select("record", "code", "error"), codebooks


def hex_code(code: Column) -> Column:
    """Two hex digits for each index of a code."""
    return F.array_join(F.transform(code, lambda index: F.lpad(F.lower(F.hex(index)), 2, "0")), "")
