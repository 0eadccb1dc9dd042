"""Fixity audit of archive replicas with Merkle trees.

The records of an archive file are hashed, and ordered ranges of offsets are hashed over their
children's hashes, up to one root per archive. Two replicas are compared from the roots down; only the
branches that differ are opened, until the damaged records are found. Intact archives cost one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.tables import written

SPANS = (1 << 16, 1 << 21, 1 << 26)  # bytes of an archive under a node, from the leaves up


def hashed(records: DataFrame) -> DataFrame:
    """``records`` with ``digest`` and ``length`` in place of ``content``. Null content has a digest of its own."""
    content = F.col("content").cast("binary")
    return records.withColumns({
        "digest": F.coalesce(F.sha2(content, 256), F.lit("null")), "length": F.coalesce(F.octet_length(content), F.lit(0)).cast("long"),
    }).drop("content")


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: ``archive, start, digest, length``, one per archive and offset.

    Records that claim the same offset, or none, are hashed together: by their number and by sums over two parts of their
    digests, which no change of some of them leaves as they are.
    """
    def total(first: int) -> Column:
        return F.sum(F.conv(F.substring(F.sha2("digest", 256), first, 15), 16, 10).cast("decimal(19,0)"))

    return (
        records.groupBy("archive", F.col("offset").alias("start"))
        .agg(F.count("*").alias("copies"), F.min("digest").alias("only"), total(1).alias("one"), total(16).alias("two"), F.max("length").alias("length"))
        .select("archive", "start", F.when(F.col("copies") == 1, F.col("only"))
                .otherwise(F.sha2(F.concat_ws(":", "copies", "one", "two"), 256)).alias("digest"), "length")
    )


def range_hashes(nodes: DataFrame, span: int | None) -> DataFrame:
    """The next level: a hash over the ordered children of each offset range, or of the whole archive."""
    start = F.lit(0).cast("long") if span is None else F.floor(F.col("start") / span) * span
    children = F.array_sort(F.collect_list(F.struct("child", "digest")))
    return (
        nodes.select("archive", F.col("start").alias("child"), "digest", start.alias("start")).groupBy("archive", "start")
        .agg(F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws("=", c["child"], c["digest"])), ","), 256).alias("digest"))
    )


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """All levels of the trees of ``records``, the leaves first.

    ``records`` have ``archive, offset`` and ``content``, or the columns of :func:`hashed` in its place. Records without an
    offset make up one leaf of their archive, and those without an archive an archive of their own.
    """
    levels = [written(record_hashes(hashed(records) if "content" in records.columns else records), "fixity-records")]
    for span in (*SPANS, None):
        levels.append(written(range_hashes(levels[-1], span), "fixity-ranges"))
    return levels


def damaged_records(first: list[DataFrame], second: list[DataFrame]) -> DataFrame:
    """Records in which two replicas' trees differ.

    Returns ``archive, offset, difference, first_sha256, second_sha256, first_length, second_length``; the difference is
    ``changed``, or ``missing`` or ``extra`` in the second replica. Damage among the records without an offset is one row with
    a null ``offset``. Equal replicas and empty tables give an empty result.
    """
    branches = None
    for level in range(len(first) - 1, -1, -1):
        span = None if level == len(first) - 2 else SPANS[min(level, len(SPANS) - 1)]
        a, b = first[level], second[level]
        if branches is not None:
            parent = F.lit(0).cast("long") if span is None else F.floor(F.col("start") / span) * span
            opened = branches.select(F.col("archive").alias("of"), F.col("start").alias("under"))
            a, b = (x.join(opened, F.col("archive").eqNullSafe(F.col("of")) & parent.eqNullSafe(F.col("under")), "left_semi") for x in (a, b))
        here = F.col("a.archive").eqNullSafe(F.col("b.archive")) & F.col("a.start").eqNullSafe(F.col("b.start"))
        differing = a.alias("a").join(b.alias("b"), here, "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
        if level:
            branches = written(
                differing.select(F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.start", "b.start").alias("start")),
                "fixity-branches",
            )
    kind = F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "extra").otherwise("changed")
    return differing.select(
        F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.start", "b.start").alias("offset"), kind.alias("difference"),
        F.col("a.digest").alias("first_sha256"), F.col("b.digest").alias("second_sha256"),
        F.col("a.length").alias("first_length"), F.col("b.length").alias("second_length"),
    )
