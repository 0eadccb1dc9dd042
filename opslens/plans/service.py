"""Service reports over the life of tickets: what changed in the team report each day, and a monthly scorecard per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.config import DEFAULT_SITE, Site
from opslens.plans.history import ticket_versions
from opslens.plans.tickets import completion_hours, current_tickets, feedback_from_reports, is_closed
from opslens.sources.tables import OpsTables

# The fields whose changes the team report's readers are told about.
REPORT_FIELDS = (
    "closed_time", "created_time", "issue_type", "owner", "priority", "requestor", "resolved_on", "resolved_time", "status",
)


def team_report_changes(versions: DataFrame, team: DataFrame, group: str) -> DataFrame:
    """Tickets that entered the team report, left it or were updated in it, per day: ``day, ticket_id, change,
    changed_fields, previous_status, status``.

    ``versions`` are ticket versions with the report's fields and ``assigned_group``; ``team`` has one column of names. The
    version that is valid just before midnight is a ticket's state of the day, so what is undone within a day is no
    change. A ticket can only change on a day on which one of its versions begins; no other days are looked at.
    """
    ends_the_day = F.col("valid_to").isNull() | (F.to_date("valid_to") > F.to_date("valid_from"))
    states = versions.where(ends_the_day).withColumn("day", F.to_date("valid_from"))
    names = team.select(F.col(team.columns[0]).alias("name")).distinct()
    for role in ("requestor", "owner"):
        states = states.join(names.withColumnRenamed("name", f"team_{role}"), F.col(role) == F.col(f"team_{role}"), "left")
    of_group = F.coalesce(F.col("assigned_group") == group, F.lit(False))
    states = states.withColumn("listed", F.col("team_requestor").isNotNull() | F.col("team_owner").isNotNull() | of_group)
    by_day = Window.partitionBy("ticket_id").orderBy("day")
    states = states.withColumn("before", F.lag(F.struct("listed", *REPORT_FIELDS)).over(by_day))
    was_listed = F.coalesce("before.listed", F.lit(False))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(field).eqNullSafe(F.col(f"before.{field}")), F.lit(field)) for field in REPORT_FIELDS)))
    change = (
        F.when(F.col("listed") & ~was_listed, "entered").when(~F.col("listed") & was_listed, "left")
        .when(F.col("listed") & (F.size(differing) > 0), "updated")
    )
    return states.withColumn("change", change).where("change is not null").select(
        "day", "ticket_id", "change",
        F.when(F.col("change") == "updated", differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        F.col("before.status").alias("previous_status"), "status",
    )


def service_scorecard(tickets: DataFrame, versions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Solved tickets per month and ``assigned_group``: ``month, assigned_group, solved, median_hours, p90_hours, reopened,
    ratings, mean_rating``.

    A ticket is solved when it is resolved or closed now and has a time of resolution, which gives the month. It counts as
    reopened if it was ever resolved or closed and then had another status. A rating is one digit from 1 to 5, spaces around it
    aside. Versions and ratings are summed up per ticket first, so none of them counts a ticket twice.
    """
    by_version = Window.partitionBy("ticket_id").orderBy("version")
    reopened = (
        versions.select("ticket_id", is_closed(F.col("status")).alias("closed"), F.lead(is_closed(F.col("status"))).over(by_version).alias("then"))
        .where("closed and not then").select("ticket_id", F.lit(True).alias("reopened")).distinct()
    )
    digit = F.btrim("satisfaction", F.lit(" "))
    rated = feedback.where(digit.rlike(r"\A[1-5]\z")).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum(digit.cast("long")).alias("stars"))
    solved = tickets.where(is_closed(F.col("status")) & F.col("resolved_on").isNotNull()).select(
        "ticket_id", F.trunc("resolved_on", "month").alias("month"), "assigned_group",
        completion_hours(F.col("created_time"), F.col("resolved_on")).alias("hours"))
    return solved.join(reopened, "ticket_id", "left").join(rated, "ticket_id", "left").groupBy("month", "assigned_group").agg(
        F.count(F.lit(1)).alias("solved"), F.median("hours").alias("median_hours"),
        F.expr("cast(percentile_disc(0.9) within group (order by hours) as long)").alias("p90_hours"),
        F.count("reopened").alias("reopened"), F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
        (F.sum("stars") / F.sum("ratings")).alias("mean_rating"),
    )


def team_report_changes_job(spark, root, site: Site = DEFAULT_SITE):
    """What changed in the team report from each day to the next."""
    tables = OpsTables(spark, root)
    versions = ticket_versions(tables.ticket_export, [*REPORT_FIELDS, "assigned_group"])
    return team_report_changes(versions, tables.list_file(site.team_file).select("line"), site.team_group)


def service_scorecard_job(spark, root):
    """The monthly scorecard of every assigned group."""
    tables = OpsTables(spark, root)
    return service_scorecard(
        current_tickets(tables.ticket_export), ticket_versions(tables.ticket_export, ["status"]),
        feedback_from_reports(tables.report_feedback))
