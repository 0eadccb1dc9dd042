"""Remote lookups: choosing answers from a fetch log, and fetching missing keys.

Lookups (ticket pages, hash reputation pages, URL verdicts) are recorded in a fetch
log, one row per attempt. ``chosen_answers`` picks the answer of each key from that
log with a bounded number of attempts. ``fetch_missing`` performs new lookups for a
set of keys on executors, with bounded retries and bounded concurrency.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def good_answer(status="http_status", body="body"):
    """HTTP 200 with a non-empty body."""
    return (F.col(status) == F.lit(200)) & F.coalesce(F.col(body) != F.lit(""), F.lit(False))


def chosen_answers(log: DataFrame, kinds=("ticket", "hash"), max_attempts: int = 3) -> DataFrame:
    """Per (kind, lookup_key), the first good answer among its first ``max_attempts`` fetches.

    Fetches are ordered by fetched_at, then fetch_id. ``attempts`` is the position of
    the chosen fetch, or the number considered when none is good; ``answered`` tells
    whether one was chosen. The top-``max_attempts`` filter is applied per map task
    before the shuffle, so a key fetched very often costs at most that many rows.
    """
    order = Window.partitionBy("kind", "lookup_key").orderBy("fetched_at", "fetch_id")
    considered = (
        log.where(F.col("kind").isin(*kinds))
        .select("kind", "lookup_key", "fetched_at", "fetch_id", "http_status", "body")
        .withColumn("_attempt", F.row_number().over(order))
        .where(F.col("_attempt") <= F.lit(max_attempts))
    )
    chosen = F.min(F.when(good_answer(), F.struct("_attempt", "http_status", "body")))
    per_key = considered.groupBy("kind", "lookup_key").agg(
        F.count(F.lit(1)).alias("_considered"), chosen.alias("_chosen")
    )
    return per_key.select(
        "kind",
        "lookup_key",
        F.coalesce(F.col("_chosen._attempt"), F.col("_considered")).cast("int").alias("attempts"),
        F.col("_chosen.http_status").alias("http_status"),
        F.col("_chosen.body").alias("body"),
        F.col("_chosen").isNotNull().alias("answered"),
    )


def answered(log: DataFrame, kind: str, max_attempts: int = 3) -> DataFrame:
    """``(lookup_key, body)`` of each key of ``kind`` with a chosen answer."""
    return chosen_answers(log, (kind,), max_attempts).where("answered").select("lookup_key", "body")


FETCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("lookup_key", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_missing(keys: DataFrame, fetch: Callable[[str], tuple[int, str | None]], max_attempts: int = 3,
                  partitions: int = 8) -> DataFrame:
    """Look up each distinct key once on executors, retrying empty or failed answers.

    ``fetch(key) -> (http_status, body)`` is supplied by the caller (an HTTP client
    for the site's service). Keys are de-duplicated before the opaque Python step and
    spread over ``partitions`` tasks, which bounds the number of concurrent requests.
    Store the result before reading it twice: each action would repeat the lookups.
    """
    distinct_keys = keys.select(F.col(keys.columns[0]).alias("lookup_key")).where(
        F.col("lookup_key").isNotNull()
    ).distinct().repartition(partitions, "lookup_key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key in batch["lookup_key"]:
                status, body, error, attempt = None, None, None, 0
                for attempt in range(1, max_attempts + 1):
                    try:
                        status, body = fetch(key)
                        error = None
                    except Exception as exc:
                        status, body, error = None, None, repr(exc)
                        continue
                    if status == 200 and body:
                        break
                out.append((key, status, body, attempt, error))
            yield pd.DataFrame(out, columns=[f.name for f in FETCH_RESULT_SCHEMA.fields]).astype(
                {"http_status": "Int32", "attempts": "Int32"}
            )

    return distinct_keys.mapInPandas(run, FETCH_RESULT_SCHEMA)
