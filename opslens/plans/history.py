"""Ticket history: every state a ticket has had across the export snapshots, and the backlog over time.

A ticket appears in many snapshots, mostly unchanged. Equal neighbours in snapshot order collapse into one version
with its period of validity. Tickets are windowed month by month, so one that is exported very often is spread over many
tasks; months are then chained on one short row each.

The backlog needs no row per ticket and day: a version adds one ticket to its group on its first day and takes it away
on the day after its last. These steps are summed per group and day, and running totals fill the days between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.cleaning import as_timestamp
from opslens.plans.tickets import is_closed, typed_field, valid_lines
from opslens.schemas import TICKET_FIELDS
from opslens.sources.tables import OpsTables


def ticket_versions(export: DataFrame, fields: Sequence[str] = TICKET_FIELDS[1:]) -> DataFrame:
    """``ticket_id, version, valid_from, valid_to`` and ``fields`` of every version of every ticket.

    Of a ticket's valid lines in one snapshot only that with the greatest source_file, then the greatest line_no, counts.
    Versions differ in at least one of ``fields`` (NULL equals NULL) from the one before, and a state that returns is a new
    version. ``valid_to`` is the start of the next version, NULL for the last. Order of landing and repeated
    deliveries make no difference, since only snapshot times order the lines.
    """
    month = ["ticket_id", "_month"]
    # A month that is never NULL keeps the planner from filtering one use of the shuffled lines and not the other.
    line_month = F.coalesce(F.trunc("exported_at", "month"), F.lit("1970-01-01").cast("date"))
    lines = valid_lines(export).select(
        F.col("_ticket_id").alias("ticket_id"), *(typed_field(f) for f in fields), "source_file", "line_no",
        as_timestamp("exported_at").alias("exported_at"), line_month.alias("_month"),
    ).repartition(*month)
    newest = Window.partitionBy(*month, "exported_at").orderBy(F.col("source_file").desc(), F.col("line_no").desc())
    in_month = Window.partitionBy(*month).orderBy("exported_at")
    # A digest of all fields tells states apart; as JSON, a missing value differs from an empty one.
    states = (
        lines.withColumn("_place", F.row_number().over(newest)).where("_place = 1")
        .withColumn("_state", F.sha2(F.to_json(F.struct(*fields)), 256))
        .withColumn("_before", F.lag("_state").over(in_month)).where("_before is null or _before != _state")
        .withColumn("_place", F.row_number().over(in_month))
        .withColumn("_next_in_month", F.lead("exported_at").over(in_month))
    )
    months = states.groupBy(*month).agg(
        F.count(F.lit(1)).alias("_changes"),
        F.min_by("_state", "exported_at").alias("_first_state"), F.max_by("_state", "exported_at").alias("_last_state"),
        F.min("exported_at").alias("_first_at"), F.min(F.when(F.col("_place") > 1, F.col("exported_at"))).alias("_second_at"),
    )
    by_month = Window.partitionBy("ticket_id").orderBy("_month")
    goes_on = F.coalesce(F.lag("_last_state").over(by_month) == F.col("_first_state"), F.lit(False))
    following = F.when(F.col("_goes_on"), F.col("_second_at")).otherwise(F.col("_first_at"))
    chained = months.withColumn("_goes_on", goes_on).select(
        *month, "_goes_on",
        F.sum(F.col("_changes") - F.col("_goes_on").cast("int")).over(by_month).alias("_versions") - F.col("_changes"),
        F.first(following, ignorenulls=True).over(by_month.rowsBetween(1, Window.unboundedFollowing)).alias("_next_month"),
    ).toDF(*month, "_goes_on", "_offset", "_next_month")
    return (
        states.join(chained, month).where("_place > 1 or not _goes_on")
        .select(
            "ticket_id", (F.col("_offset") + F.col("_place")).cast("int").alias("version"),
            F.col("exported_at").alias("valid_from"), F.coalesce("_next_in_month", "_next_month").alias("valid_to"), *fields,
        )
    )


def backlog_by_day(versions: DataFrame, last_day: DataFrame) -> DataFrame:
    """Open tickets per ``assigned_group`` at the end of every day: ``day, assigned_group, open_tickets, entered, departed``.

    ``versions`` are :func:`ticket_versions` with ``status`` and ``assigned_group``; ``last_day`` is the one date on which the
    table ends. The version that is valid at midnight decides. A ticket that stays open in its group from one version to
    the next adds and removes itself on the same day, which cancels out. Days on which nothing is open, enters or
    departs have no row.
    """
    group = "assigned_group"
    step = F.explode(F.array(
        F.struct(F.to_date("valid_from").alias("day"), F.lit(1).alias("change")),
        F.struct(F.to_date("valid_to").alias("day"), F.lit(-1).alias("change")),
    ))
    steps = versions.where(~is_closed(F.col("status"))).select("ticket_id", group, step.alias("step"))
    moves = steps.where("step.day is not null").groupBy("ticket_id", group, "step.day").agg(F.sum("step.change").alias("change"))
    days = moves.where("change != 0").groupBy(group, "day").agg(
        F.count_if(F.col("change") > 0).alias("entered"), F.count_if(F.col("change") < 0).alias("departed")
    )
    by_day = Window.partitionBy(group).orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day.scalar())
    filled = days.select(
        group, "entered", "departed", F.col("day").alias("first"),
        F.sum(F.col("entered") - F.col("departed")).over(by_day).alias("open_tickets"), until.alias("until"),
    ).select("*", F.explode(F.sequence("first", F.when(F.col("open_tickets") > 0, F.col("until")).otherwise(F.col("first")))).alias("day"))
    moved = F.col("day") == F.col("first")
    return filled.select("day", group, "open_tickets", *(F.when(moved, F.col(c)).otherwise(0).alias(c) for c in ("entered", "departed")))


def ticket_history_job(spark, root):
    """Every version of every ticket with its period of validity."""
    return ticket_versions(OpsTables(spark, root).ticket_export)


def ticket_backlog_job(spark, root):
    """Open tickets per group and day, with those that entered and departed; reads only the columns that matter."""
    export = OpsTables(spark, root).ticket_export
    last_day = valid_lines(export, known_ids=False).select(F.to_date(F.max("exported_at")))
    return backlog_by_day(ticket_versions(export, ["status", "assigned_group"]), last_day)
