"""How document filters interact: what each removes in every order in which they can be applied.

The failures of a document are one row of a mask matrix: 0 for a filter that it fails, infinity for one that it
passes. An order of the filters is one column of a position matrix, the inverse of the order's permutation, which
holds the step of each filter. The min-plus product of both matrices is the step that removes a document: the
least position among the filters that it fails. Counts per step follow by adding the documents' weights at their
removal steps, and a filter is redundant for those that fail it and were removed before.

Documents with equal failures behave alike in every order. So Spark adds them up per part and failure mask, and the
matrices only ever meet one row for each of the 32 masks of a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.tables import written

FILTERS = "ABCDE"  # few words, repetitive, capitals, symbols, copy
WEIGHTS = ["documents", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def text_failures(text: Column) -> list[Column]:
    """Whether a text has under 200 words, under half of them distinct, over 2% capitals, or one of ``#$%&*|``."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 2,
        text.rlike(r"[#$%&*|]"),
    ]


def failure_masks(documents: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` for every document; bit k of the mask is set if it fails the filter k.

    The last filter fails copies: texts identical to that of a smaller ``doc_id`` anywhere in the table. Rows without an
    id are neither smaller nor larger than others. Null texts count as empty, null sources as the part ''.
    """
    text = F.coalesce("text", F.lit(""))
    failures = [F.shiftleft(failed.cast("int"), k) for k, failed in enumerate(text_failures(text))]
    rows = written(
        documents.select(
            "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
            sum(failures[1:], failures[0]).alias("mask"),
        ),
        "filter-failures",
    )
    repeated = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return rows.join(repeated, "digest", "left").select(
        "doc_id", "part", (F.col("mask") + F.shiftleft(copy.cast("int"), len(failures))).alias("mask")
    )


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """The orders of the filters, and the step at which each order removes each mask (0 is the first step).

    Masks without a failure get the step after the last one.
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1).T
    fails = np.arange(2**filters)[:, None] >> np.arange(filters) & 1
    masks = np.where(fails, 0, filters)
    return orders, np.minimum((masks[:, :, None] + positions).min(axis=1), filters)


def interactions(weights: np.ndarray) -> dict[str, np.ndarray]:
    """All counts by part, order and step, for ``weights`` by part, mask and kind (documents, good, toxic)."""
    parts, masks, kinds = weights.shape
    filters = masks.bit_length() - 1
    orders, steps = removal_steps(filters)
    lost = np.zeros((len(orders), filters + 1, parts, kinds), np.int64)
    np.add.at(lost, (np.arange(len(orders)), steps), weights.transpose(1, 0, 2)[:, None])  # indexed by mask and order
    lost = lost[:, :filters].transpose(2, 0, 1, 3)
    removed = lost[..., 0]
    fails = np.arange(masks)[:, None, None] >> orders & 1
    late = fails * (steps[:, :, None] < np.arange(filters))
    by_filter = np.zeros((parts, filters), np.int64)
    np.add.at(by_filter, (slice(None), orders), removed)
    return {
        "kept": weights[:, :, 0].sum(axis=1)[:, None, None] - removed.cumsum(axis=2),
        "removed": removed,
        "redundant": np.tensordot(weights[:, :, 0], late, 1),
        "unique_fails": weights[:, :, 0][:, 1 << orders],
        "good_lost": lost[..., 1],
        "toxic_lost": lost[..., 2],
        "shapley": by_filter[:, orders],
    }


def audit_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The audit's rows for parts that come as ``part, masks`` with one entry per failure mask."""
    names = ["".join(order) for order in permutations(FILTERS)]
    for batch in batches:
        for start in range(0, len(batch), 64):
            some = batch[start : start + 64]
            weights = np.zeros((len(some), 2 ** len(FILTERS), len(WEIGHTS)), np.int64)
            for k, masks in enumerate(some["masks"]):
                for entry in masks:
                    weights[k, entry["mask"]] = [entry[kind] for kind in WEIGHTS]
            rows = pd.MultiIndex.from_product([some["part"], names, range(1, len(FILTERS) + 1)], names=["part", "filter_order", "step"])
            yield pd.DataFrame({name: count.ravel() for name, count in interactions(weights).items()}, index=rows).reset_index()


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the filters and step, with what the step's filter does there.

    ``labels`` (``doc_id, quality, toxic``) tells the good and toxic documents; others count as neither, and so do missing
    ids. A document labelled more than once is good or toxic if any of its labels says so. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failure_masks(documents).join(marks, "doc_id", "left")
    masks = marked.groupBy("part", "mask").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("masks"))
    return parts.mapInPandas(audit_parts, AUDIT_SCHEMA)
