"""Answers for open tickets, taken from solved tickets with similar titles.

Similar titles are found by an exact set join. Titles are sets of words in a common order, rare words first. Two sets whose
common words make up three quarters of all their words share one of the first few words of each, so only tickets
that do are compared, and only if the sizes of their sets allow it. Common words come last and rarely lead to a
comparison; where they do, the sizes spread them over tasks.

Many tickets have the same title. Each set of words is compared once, however many tickets have it, and stands for the
three best of its solved tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.operators.keyed import first_text_per_key
from opslens.plans.tickets import current_tickets, is_closed
from opslens.sources.store import stored
from opslens.sources.tables import OpsTables

SUGGESTIONS = 3
# The least similarity, 0.75, as a fraction, so that all bounds are whole numbers.
COMMON, ALL = 3, 4


def title_words(title: Column) -> Column:
    """The distinct lower-cased pieces between spaces, tabs and line ends, sorted; none for a NULL title."""
    pieces = F.filter(F.split(F.lower(F.coalesce(title, F.lit(""))), r"[ \t\r\n]+"), lambda piece: piece != "")
    return F.array_sort(F.array_distinct(pieces))


def rare_words_first(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """``words`` in the order of their counts, and ``leading``: those of which similar sets share at least one."""
    counted = sets.select("words", F.explode("words").alias("word")).join(counts, "word", "left")
    ordered = counted.groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("sets", F.lit(0)), "word"))).alias("ordered"))
    least_common = F.expr(f"(size(words) * {COMMON} + {ALL - 1}) div {ALL}")
    leading = F.slice(F.col("ordered.word"), F.lit(1), (F.size("words") - least_common + 1).cast("int"))
    return ordered.select("words", F.size("words").alias("size"), leading.alias("leading"))


def similar_sets(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``words, known_words`` of the distinct sets in both tables with a similarity of 0.75 or more, and ``similarity``."""
    counts = known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    sizes = F.sequence(F.expr(f"(size * {COMMON} + {ALL - 1}) div {ALL}"), F.expr(f"size * {ALL} div {COMMON}"))
    probes = rare_words_first(asked, counts).select("words", "leading", F.explode("leading").alias("word"), sizes.alias("sizes"))
    probes = probes.select("words", "leading", "word", F.explode("sizes").alias("size"))
    index = rare_words_first(known, counts).select(
        F.col("words").alias("known_words"), F.col("leading").alias("known_leading"), F.explode("leading").alias("word"),
        F.col("size").cast("long").alias("size"),
    )
    common = F.size(F.array_intersect("words", "known_words"))
    every = F.size("words") + F.size("known_words") - common
    # A pair meets once for every leading word that it shares; the first of them counts.
    first_meeting = F.array_intersect("leading", "known_leading")[0] == F.col("word")
    return probes.join(index, ["word", "size"]).where(first_meeting & (common * ALL >= every * COMMON)).select(
        "words", "known_words", (common / every).alias("similarity")
    )


def resolution_suggestions(tickets: DataFrame, resolutions: DataFrame) -> DataFrame:
    """For each open ticket, the resolutions of the three solved tickets with the most similar titles.

    ``tickets`` have ``ticket_id, status, title, resolved_on``; ``resolutions`` are one ``ticket_id, text`` per ticket. Solved
    tickets have a closed status and a text; tickets of a closed status without one take no part. Ties go to the later
    ``resolved_on`` (NULL last), then the greater ``ticket_id``. Open tickets without a similar one have no row.
    """
    titled = tickets.select("ticket_id", "resolved_on", is_closed(F.col("status")).alias("closed"), title_words(F.col("title")).alias("words"))
    titled = stored(titled.where(F.size("words") > 0), "ticket-titles")
    answers = resolutions.where(F.col("text") != "").select("ticket_id", F.col("text").alias("resolution"))
    latest = [F.col("resolved_on").desc_nulls_last(), F.col("ticket_id").desc()]
    of_set = Window.partitionBy("words").orderBy(*latest)
    solved = (
        titled.where("closed").join(answers.select("ticket_id"), "ticket_id", "left_semi")
        .withColumn("place", F.row_number().over(of_set)).where(F.col("place") <= SUGGESTIONS)
    )
    solved = stored(solved.select(F.col("words").alias("known_words"), "ticket_id", "resolved_on"), "solved-titles")
    open_tickets = titled.where("not closed").select("ticket_id", "words")
    pairs = similar_sets(open_tickets.select("words").distinct(), solved.select(F.col("known_words").alias("words")).distinct())
    best = Window.partitionBy("words").orderBy(F.col("similarity").desc(), *latest)
    suggested = (
        pairs.join(solved, "known_words").withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= SUGGESTIONS).join(answers, "ticket_id")
        .select("words", "position", F.col("ticket_id").alias("solved_ticket_id"), "similarity", "resolution")
    )
    return open_tickets.join(suggested, "words").select("ticket_id", "position", "solved_ticket_id", "similarity", "resolution")


def resolution_suggestions_job(spark, root):
    """Suggested resolutions for every open ticket of the current ticket table."""
    tables = OpsTables(spark, root)
    texts = first_text_per_key(tables.text_cache.where(F.col("kind") == "resolution"), ["ticket_id"])
    return resolution_suggestions(current_tickets(tables.ticket_export), texts)
