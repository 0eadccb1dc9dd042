"""Exact top-k inner products from an impact-ordered index, processed score-at-a-time.

The index of a block of vectors is a list of posting segments. A segment holds the postings (vector,
dimension, sign) whose components have the same quantised size, its impact. Search adds the segments to the
scores from the highest impact down. What a vector still lacks is no longer than its residual, so its
score is known up to residual length times query length. Processing stops only when these bounds prove that few
vectors can still be among the best, or at the last segment; all that can are rescored with exact integers.

Queries are a stated set. They are dealt over the blocks in groups, and each block returns its best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 8192  # vectors
QUERY_GROUP = 1024
IMPACTS = 16
FEW = 0.004  # of a block: stop when so few can still be among the best

MATCH_SCHEMA = "query_id long, vec_id long, score long"


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null for vectors that are null or hold null, NaN or infinity."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def impact_segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Posting segments by descending impact: ``(rows, dimensions, signed impacts)``."""
    unit = max(1.0, np.abs(vectors).max(initial=0) / IMPACTS)
    levels = np.minimum((np.abs(vectors) / unit).astype(np.int64), IMPACTS - 1)
    for level in range(IMPACTS - 1, -1, -1):
        rows, dimensions = np.nonzero(levels == level)
        yield rows, dimensions, np.sign(vectors[rows, dimensions]) * (level + 0.5) * unit


def possible_matches(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that include the k best vectors of every query, without the pairs marked in ``own``."""
    scores = np.zeros((len(queries), len(vectors)), np.float32)
    lengths = np.linalg.norm(queries, axis=1).astype(np.float32)[:, None]
    missing, asked = vectors.astype(np.float32), queries.astype(np.float32).T
    slack = 1e-5 * np.linalg.norm(missing, axis=1)  # rounding of 32-bit sums
    best = min(k, len(vectors))
    possible = np.ones(scores.shape, bool)
    for rows, dimensions, impacts in impact_segments(vectors):
        if not len(rows):
            continue
        segment = np.zeros(vectors.shape, np.float32)
        segment[rows, dimensions] = impacts
        scores += (segment @ asked).T
        missing -= segment
        unknown = lengths * (np.linalg.norm(missing, axis=1) + slack)
        if unknown.mean() > np.std(scores):
            continue
        low = np.partition(np.where(own, -np.inf, scores - unknown), len(vectors) - best, axis=1)[:, len(vectors) - best]
        possible = scores + unknown >= low[:, None]
        if possible.mean() <= FEW:
            break
    return np.nonzero(possible & ~own)


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of a block for each query, ties to the smaller id, the query's own id left out."""
    if not len(queries) or not len(block):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    asked, vectors = np.stack(queries["vector"].to_numpy()), np.stack(block["vector"].to_numpy())
    own = np.equal.outer(queries["vec_id"].to_numpy(), block["vec_id"].to_numpy())
    rows, columns = possible_matches(vectors, asked, own, k)
    scores = np.concatenate([
        np.einsum("ij,ij->i", asked[rows[a : a + 65536]], vectors[columns[a : a + 65536]])
        for a in range(0, max(1, len(rows)), 65536)
    ])
    found = pd.DataFrame({
        "query_id": queries["vec_id"].to_numpy()[rows], "vec_id": block["vec_id"].to_numpy()[columns], "score": scores,
    })
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest integer inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries. Rows without an id or with an unsound vector
    take no part, and vectors meet only vectors of their own length. Repeated rows are repeated candidates but one query.
    """
    sound = vectors.select(
        F.col("vec_id").cast("long"), integer_vector(F.col("embedding")).alias("vector"), is_query.alias("is_query")
    ).where("vec_id is not null and vector is not null").withColumn("length", F.size("vector"))
    rows, asked = sound.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, groups = rows // BLOCK + 1, asked // QUERY_GROUP + 1
    keys = ["length", "block", "query_group"]

    def dealt(column: str, parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    index = sound.select("length", dealt("vec_id", blocks, 1).alias("block"), every(groups).alias("query_group"), "vec_id", "vector")
    queries = sound.where("is_query").dropDuplicates(["vec_id"]).select(
        "length", every(blocks).alias("block"), dealt("vec_id", groups, 2).alias("query_group"), "vec_id", "vector"
    )
    found = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(
        lambda some, block: best_in_block(some, block, k), MATCH_SCHEMA
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
