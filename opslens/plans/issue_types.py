"""Issue types suggested for tickets that have none, learned from all tickets that do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.plans.tickets import current_tickets
from opslens.sources.tables import OpsTables

PRIOR = 5  # how many tickets of its category the habits of the whole table weigh


def issue_type_suggestions(tickets: DataFrame, prior: int = PRIOR) -> DataFrame:
    """``ticket_id, issue_type, suggestion, confidence`` of every ticket.

    A type's score is the number of other tickets of the same category and sub-category that have it, plus ``prior`` times its
    share of all tickets; the greatest wins, ties going to the last by name. So well-filled categories speak for themselves, and
    others lean on the whole table. The ticket's own type never counts, which makes the suggestions for classified
    tickets an honest measure. Confidence is the score over the greatest possible one. Missing categories are one category.

    Leaving out a ticket lowers the score of its own type only. The best two types of each category and of the whole
    table are therefore all that any ticket has to choose from.
    """
    cell = ["category", "sub_category"]
    typed = tickets.where(F.btrim("issue_type", F.lit(" ")) != "")
    counts = typed.groupBy(*cell, "issue_type").agg(F.count(F.lit(1)).alias("here"))
    totals = counts.groupBy("issue_type").agg(F.sum("here").alias("total"))
    option = F.struct("issue_type", "here", "total")
    everywhere = totals.orderBy(F.col("total").desc(), F.col("issue_type").desc()).limit(2).withColumn("here", F.lit(0).cast("long"))
    common = everywhere.agg(F.collect_list(option)).scalar()
    scored = counts.join(totals, "issue_type").withColumn("all", totals.agg(F.sum("total")).scalar())
    best_first = Window.partitionBy(*cell).orderBy((F.col("here") * F.col("all") + prior * F.col("total")).desc(), F.col("issue_type").desc())
    best = scored.withColumn("place", F.row_number().over(best_first)).where("place <= 2").groupBy(*cell).agg(F.collect_list(option).alias("options"))
    sizes = counts.groupBy(*cell).agg(F.sum("here").alias("size"))
    cells = best.join(sizes, best["category"].eqNullSafe(sizes["category"]) & best["sub_category"].eqNullSafe(sizes["sub_category"])).select(
        best["category"].alias("_category"), best["sub_category"].alias("_sub_category"), "options", "size")
    own = F.coalesce(F.btrim("issue_type", F.lit(" ")) != "", F.lit(False)).cast("long")

    def score(kind):
        itself = F.when(kind["issue_type"] == F.col("issue_type"), 1).otherwise(0)
        others = kind["total"] - itself
        here = F.greatest(kind["here"] - itself, F.lit(0))
        return F.when(others > 0, F.struct((here * F.col("all") + prior * others).alias("score"), kind["issue_type"].alias("issue_type")))

    chosen = F.array_max(F.transform(F.concat(F.coalesce("options", F.array().cast(best.schema["options"].dataType)), "common"), score))
    return (
        tickets.select("ticket_id", "issue_type", *cell)
        .join(cells, F.col("category").eqNullSafe(F.col("_category")) & F.col("sub_category").eqNullSafe(F.col("_sub_category")), "left")
        .withColumn("common", common).withColumn("all", totals.agg(F.sum("total")).scalar())
        .withColumn("chosen", chosen)
        .select("ticket_id", "issue_type", F.col("chosen.issue_type").alias("suggestion"),
                (F.col("chosen.score") / (F.col("all") * (F.coalesce("size", F.lit(0)) - own + prior))).alias("confidence"))
    )


def issue_type_suggestions_job(spark, root):
    """A suggested issue type for every ticket."""
    return issue_type_suggestions(current_tickets(OpsTables(spark, root).ticket_export))
