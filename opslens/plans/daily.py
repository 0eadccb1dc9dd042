"""The daily run: sync the ticket warehouse, then publish the team's reports from its tables.

Both reports join the same stored tables on ``ticket_id``. These are stored in buckets of that column once per run, so the
reports join them without shuffling any of them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.config import DEFAULT_SITE, Site
from opslens.plans import tickets
from opslens.plans.warehouse import TicketWarehouse, sync_inputs
from opslens.session import run_folder
from opslens.sources.files import sink_dated_report
from opslens.sources.store import in_buckets
from opslens.sources.tables import OpsTables

REPORT_COLUMNS = ["audience", *tickets.DETAIL_COLUMNS[:3], "change_status", *tickets.DETAIL_COLUMNS[3:]]


def tables_by_ticket(synced: dict[str, DataFrame], folder: str, buckets: int) -> dict[str, DataFrame]:
    """What :func:`opslens.plans.tickets.ticket_details` joins, stored under ``folder`` in buckets of tickets.

    Of the tickets, only the columns that the reports show or choose tickets by.
    """
    ticket_columns = [c for c in synced["tickets"].columns if c in {*tickets.DETAIL_COLUMNS, "assigned_group"}]
    tables = {
        "scope": synced["tickets"].select(*ticket_columns), "links": synced["change_links"], "feedback": synced["feedback"],
        "descriptions": tickets.cached_texts(synced["text_cache"], "description", "description"),
        "resolutions": tickets.cached_texts(synced["text_cache"], "resolution", "resolution"),
    }
    return {name: in_buckets(table, "ticket_id", f"{folder}/{name}", buckets) for name, table in tables.items()}


def daily_ticket_reports(spark: SparkSession, root: str, folder: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Sync the full-refresh warehouse under ``folder``, publish a report per audience, and return the rows of both.

    The exceptions report and the team report are published under ``reports/<audience>``, dated by the newest export, with the
    highest ticket id first. Publishing a date again replaces it. Columns that a report lacks are NULL in the result.
    """
    inputs = OpsTables(spark, root)
    warehouse = TicketWarehouse(spark, f"{folder}/warehouse", "full", site)
    version = warehouse.links.next_version()
    synced = warehouse.sync(sync_inputs(inputs, site), version)
    run_date = str(synced["tickets"].agg(F.to_date(F.max("exported_at"))).first()[0])
    stored = tables_by_ticket(synced, run_folder(spark, "report-tables"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    every_ticket = stored.pop("scope")
    team, excluded = (inputs.list_file(name).select(F.col("line").alias("name")) for name in (site.team_file, site.excluded_issues_file))
    reports = {
        "exceptions": (tickets.exception_scope(every_ticket, team, excluded), tickets.DETAIL_COLUMNS),
        "team": (tickets.team_scope(every_ticket, team, site.team_group), tickets.TEAM_REPORT_COLUMNS),
    }
    published = None
    for audience, (scope, columns) in reports.items():
        report = tickets.ticket_details(scope, **stored).select(*columns)
        sink_dated_report(report, f"{folder}/reports", audience, run_date, [F.col("ticket_id").desc()])
        rows = spark.read.schema(report.schema).parquet(f"{folder}/reports/{audience}/run_date={run_date}")
        rows = rows.withColumn("audience", F.lit(audience))
        published = published.unionByName(rows, allowMissingColumns=True) if published else rows
    return published.select(*REPORT_COLUMNS)


def daily_ticket_reports_job(spark, root, folder: str | None = None):
    """The daily run over the landed tables, with its state in ``folder`` (a new one by default)."""
    return daily_ticket_reports(spark, root, folder or run_folder(spark, "daily-reports"))
