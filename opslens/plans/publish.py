"""Jobs that store what they compute: caches, link and feedback tables, and published reports.

Each takes ``(spark, root, folder)``, where ``folder`` holds the stored state and defaults to a new one, and returns the rows
as stored. Tables are written as whole versions or batches that count once complete, so a stopped run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from opslens.config import DEFAULT_SITE, Site
from opslens.operators.lookup import answered
from opslens.plans import caches, security, tickets
from opslens.session import run_folder
from opslens.sources.files import sink_delimited_report, sink_text_lines
from opslens.sources.store import BatchLog, VersionedTable, stored
from opslens.sources.tables import OpsTables


def next_version(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """``df`` stored as the next version of table ``name``."""
    return VersionedTable(df.sparkSession, f"{folder or run_folder(df.sparkSession, 'tables')}/{name}", df.schema).write(df)


def load_ticket_lines(spark, root, folder: str | None = None):
    """Write the valid export lines, typed, as the ticket-version table."""
    return next_version(tickets.land_ticket_exports_job(spark, root), folder, "ticket_lines")


def reload_change_links(spark, root, folder: str | None = None):
    """Replace the link table by the current items of the change list."""
    return next_version(tickets.change_links_full_job(spark, root), folder, "change_links")


def reload_feedback(spark, root, folder: str | None = None):
    """Replace the feedback table by the feedback in all returned reports."""
    return next_version(tickets.feedback_job(spark, root), folder, "feedback")


def fill_description_cache(spark, root, folder: str | None = None, site: Site = DEFAULT_SITE):
    """Append descriptions of in-scope tickets that neither the landed nor the stored cache has; the rows added."""
    inp = tickets.TicketInputs(OpsTables(spark, root), site)
    log = BatchLog(spark, f"{folder or run_folder(spark, 'tables')}/descriptions", caches.description_fill_job(spark, root, site).schema)
    landed = inp.tables.text_cache.select("kind", "ticket_id")
    cache = landed.unionByName(log.read().select(F.lit("description").alias("kind"), "ticket_id"))
    scope = tickets.team_scope(inp.tickets, inp.team, site.team_group)
    pages = answered(inp.tables.fetched_pages, "ticket", site.max_attempts)
    batch = log.next_batch()
    log.write(caches.description_fill(caches.description_worklist(scope, cache), caches.ticket_descriptions(pages)), batch)
    return log.batch(batch)


def refresh_resolution_cache(spark, root, folder: str | None = None, site: Site = DEFAULT_SITE):
    """Store the next version of the resolution cache, computed from the stored one, or at first from the landed one."""
    inp = tickets.TicketInputs(OpsTables(spark, root), site)
    table = VersionedTable(spark, f"{folder or run_folder(spark, 'tables')}/resolutions", caches.resolution_refresh_job(spark, root, site).schema)
    cache = inp.tables.text_cache
    if table.next_version():
        cache = table.read().select(F.lit("resolution").alias("kind"), "ticket_id", F.col("resolution").alias("text"), "resolved_on")
    scope = tickets.team_scope(inp.tickets, inp.team, site.team_group)
    pages = answered(inp.tables.fetched_pages, "ticket", site.max_attempts)
    return table.write(caches.resolution_refresh(scope, cache, caches.ticket_resolutions(pages)))


def publish_blocked_files_report(spark, root, folder: str | None = None):
    """Publish the blocked-file report with one partition per export date."""
    report = security.blocked_files_report_job(spark, root)
    folder = f"{folder or run_folder(spark, 'reports')}/blocked_files"
    security.publish_blocked_files(report, folder)
    return spark.read.schema(report.schema.add("run_date", DateType())).parquet(folder).drop("run_date")


def publish_handoff_report(spark, root, folder: str | None = None):
    """Write the hand-off report as a '~'-separated file with a header, highest ticket id first."""
    report = tickets.highest_id_first(stored(tickets.report_handoff_job(spark, root), "handoff-rows"))
    sink_delimited_report(report, f"{folder or run_folder(spark, 'reports')}/handoff")
    return report


def publish_handoff_lines(spark, root, folder: str | None = None):
    """Write the numbered lines of the hand-off file as text, in parallel; the lines."""
    lines = stored(tickets.handoff_lines_job(spark, root), "handoff-lines")
    sink_text_lines(lines, f"{folder or run_folder(spark, 'reports')}/handoff_lines")
    return lines
