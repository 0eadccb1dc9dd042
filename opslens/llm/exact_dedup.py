"""Exact deduplication in two passes over a Bloom filter of repeated hashes.

The first pass counts the filter positions of every text hash and keeps a bitmap of the
positions hit more than once. A text whose positions are not all in that bitmap is certainly
unique, so in the second pass it goes straight through; only the others are shuffled and
compared by their full SHA-256.

Texts are equal when identical after deleting ASCII white space. A null text counts as empty.
Of equal texts, the row with the most code points in the original text stays, then the one
with the smallest ``doc_id`` (a missing id sorts first), then any one of fully equal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.llm.bitmaps import value_filter
from opslens.llm.tables import written


def text_sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text without ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document, with the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of rows that are equal in
    ``doc_id`` and text, one is kept. An empty table gives an empty result.
    """
    rows = written(
        documents.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).alias("chars"),
            text_sha256(F.col("text")).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    maybe_repeated = value_filter(rows, "text_sha256", occurrences=2)
    marked = rows.withColumn("maybe", maybe_repeated(F.col("text_sha256")))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    alone = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    shuffled = marked.where("maybe")
    # Written so that the join below reads plain files on both sides: Spark can then split a hot text.
    groups = written(
        shuffled.groupBy("text_sha256").agg(
            F.min(F.struct((-F.col("chars")).alias("order"), "doc_id", "row")).alias("keep"),
            F.count("*").alias("group_size"),
        ),
        "text-groups",
    )
    compared = shuffled.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )
    return alone.select(columns).unionByName(compared.select(columns))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The documents without repeated texts, all columns kept as they are.

    Unique documents are not shuffled. Of a hot text each task ships one row at most, since
    Spark limits the ranked window before the exchange.
    """
    digests = documents.select(text_sha256(F.col("text")).alias("text_sha256"))
    digests = written(digests, "text-digests")
    maybe_repeated = value_filter(digests, "text_sha256", occurrences=2)
    rows = documents.select(F.struct("*").alias("record"), text_sha256(F.col("text")).alias("text_sha256"))
    rows = rows.withColumn("maybe", maybe_repeated(F.col("text_sha256")))
    order = Window.partitionBy("text_sha256").orderBy(
        F.length(F.coalesce("record.text", F.lit(""))).desc(), F.col("record.doc_id")
    )
    first = rows.where("maybe").withColumn("place", F.row_number().over(order)).where("place = 1")
    return rows.where(~F.col("maybe")).select("record.*").unionByName(first.select("record.*"))
