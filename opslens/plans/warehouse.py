"""The ticket warehouse sync: landing, ticket table, text caches, links and feedback.

Export files are loaded once. A ledger names the loaded files, and a run reads only the
others: it adds their typed lines, rejects and repeated lines to logs, and merges their
lines into the stored ticket table. So a daily run costs that day's files and one write of
the current tickets, however much history has landed. A file delivered again is known
by its name and not read.

The other tables are computed from the landed tables and the stored state, and each is
written as a new version of a :class:`VersionedTable`, in order: feedback (full mode),
tickets, text cache, links. Version ``n`` of a run, and batch ``n`` of every log, is computed
from what lies before ``n``, so a run stopped midway is restarted by running version ``n`` again.

* ``full``: the ticket table keeps the newest export of every ticket; the
  resolution cache is refreshed (stale rows evicted, then filled); links are wiped
  and reloaded; feedback is replaced from the returned reports.
* ``incremental``: only unseen ticket ids are inserted (first landing wins);
  descriptions and resolutions are only added (one for another resolution time than
  the cached ones is appended beside them, once); links are added only for tickets
  holding none, as a daily load would have added them.

Texts come from answered ticket pages, a table the caller supplies: the chosen
answers of the fetch log, or the output of :func:`opslens.operators.lookup.fetch_missing`
for the work lists. Only the work lists (uncached in-scope tickets) are joined to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.config import DEFAULT_SITE, Site
from opslens.operators.keyed import one_per_key
from opslens.operators.lookup import answered
from opslens.operators.tables import append_new
from opslens.plans import caches, tickets
from opslens.schemas import TICKET_FIELDS, ticket_field_type
from opslens.session import run_folder
from opslens.sources.store import BatchLog, VersionedTable, in_buckets
from opslens.sources.tables import OpsTables

TEXT_CACHE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("resolved_on", T.TimestampNTZType()),
])
LINK_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("change_status", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])
FEEDBACK_SCHEMA = T.StructType([
    T.StructField("report_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("satisfaction", T.StringType()),
    T.StructField("comment", T.StringType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("ticket_id", T.StringType()),
])
REPEATED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ticket_id", T.LongType()),
])
LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    *[T.StructField(f, ticket_field_type(f)) for f in TICKET_FIELDS],
])


FILE_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


@dataclass
class SyncInputs:
    """What one sync reads: landed exports, the change list, returned reports,
    answered ticket pages ``(lookup_key, body)``, the team list and, for a first
    run, the seed text cache."""

    export: DataFrame
    change_items: DataFrame
    report_rows: DataFrame
    pages: DataFrame
    team: DataFrame
    seed_cache: DataFrame | None = None


class TicketWarehouse:
    """The stored tables of one ticket warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str, mode: str = "full", site: Site = DEFAULT_SITE):
        if mode not in ("full", "incremental"):
            raise ValueError("mode must be 'full' or 'incremental'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.mode = mode
        self.site = site
        self.stamp = "exported_at" if mode == "full" else "landed_at"
        # Tickets keep the place of their line, which settles ties with lines that land later.
        self.tickets = VersionedTable(spark, f"{self.root}/tickets", LINE_SCHEMA)
        self.text_cache = VersionedTable(spark, f"{self.root}/text_cache", TEXT_CACHE_SCHEMA)
        self.links = VersionedTable(spark, f"{self.root}/change_links", LINK_SCHEMA)
        self.feedback = VersionedTable(spark, f"{self.root}/feedback", FEEDBACK_SCHEMA)
        self.files = BatchLog(spark, f"{self.root}/loaded_files", FILE_SCHEMA)
        self.rejects = BatchLog(spark, f"{self.root}/rejects", REJECT_SCHEMA)
        self.lines = BatchLog(spark, f"{self.root}/typed_lines", LINE_SCHEMA)
        self.repeated = BatchLog(spark, f"{self.root}/repeated_lines", REPEATED_SCHEMA)

    # -- one step per table -------------------------------------------------

    def _new_lines(self, export: DataFrame, version: int) -> DataFrame:
        """The export lines of files that no earlier version loaded.

        Which files there are is a question of one column. A later run names these files in the filter (one name per new file), so that a table stored by file reads
        only them; the first run reads everything and needs no names.
        """
        names = export.select("source_file").distinct()
        if version == 0:
            self.files.write(names, version)
            return export
        self.files.write(names.join(self.files.read(before=version), "source_file", "left_anti"), version)
        return export.where(F.col("source_file").isin([r.source_file for r in self.files.batch(version).collect()]))

    def _land(self, export: DataFrame, version: int) -> DataFrame:
        """The typed lines of ``export``, each once, added to their log in buckets of tickets.

        Copies of a line name the same ticket, so the shuffle that fills the buckets also finds them, and a line per
        ticket is then picked without another one.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return in_buckets(tickets.typed_lines(export), "ticket_id", self.lines.folder(version), buckets,
                          lambda lines: one_per_key(lines, ["ticket_id", "source_file", "line_no"]))

    def _next_tickets(self, landed: DataFrame, stored: DataFrame) -> DataFrame:
        if self.mode == "full":
            return tickets.newest_lines(stored.unionByName(landed))
        return append_new(stored, tickets.first_landed_lines(landed), "ticket_id")

    def _next_cache(self, cache: DataFrame, scope: DataFrame, pages: DataFrame) -> DataFrame:
        """Descriptions filled for uncached in-scope tickets; resolutions refreshed
        (full: stale rows evicted, then filled) or appended (incremental: when
        missing or stamped with another time). Stored rows keep their ``seq``."""
        worklist = caches.description_worklist(scope, cache)
        described = caches.description_fill(worklist, caches.ticket_descriptions(pages))
        new_rows = described.select(
            F.lit("description").alias("kind"), "ticket_id", F.col("description").alias("text"),
            F.lit(None).cast("timestamp_ntz").alias("resolved_on"),
        )
        resolutions = cache.where(F.col("kind") == F.lit("resolution"))
        if self.mode == "full":
            kept_res = resolutions.join(caches.stale_resolution_keys(scope, cache), "ticket_id", "left_anti")
            wanted = scope.where(F.col("resolved_on").isNotNull()).join(
                kept_res.select("ticket_id"), "ticket_id", "left_anti")
            kept = cache.where(F.col("kind") != F.lit("resolution")).unionByName(kept_res)
        else:
            # Old rows stay, so a ticket that already has a text for its resolution time is done.
            wanted = caches.resolution_worklist(scope, cache).join(
                resolutions.select("ticket_id", "resolved_on"), ["ticket_id", "resolved_on"], "left_anti")
            kept = cache
        filled = wanted.join(caches.ticket_resolutions(pages), "ticket_id").where(F.col("resolution").isNotNull())
        new_rows = new_rows.unionByName(filled.select(
            F.lit("resolution").alias("kind"), "ticket_id", F.col("resolution").alias("text"), "resolved_on"))
        start = cache.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
        numbered = new_rows.withColumn("seq", start + F.lit(1) + F.monotonically_increasing_id())
        return kept.unionByName(numbered.select(*TEXT_CACHE_SCHEMA.fieldNames()))

    def _next_links(self, items: DataFrame, ticket_table: DataFrame, stored: DataFrame) -> DataFrame:
        links = tickets.change_links(items, ticket_table, self.site.change_list_id)
        if self.mode == "full":
            return links
        unlinked = links.join(stored.select("ticket_id"), "ticket_id", "left_anti")
        return stored.unionByName(tickets.change_links_first_day(unlinked))

    # -- the sync -----------------------------------------------------------

    def sync(self, inputs: SyncInputs, version: int) -> dict[str, DataFrame]:
        """Compute and store every table's next state as ``version``; return them."""
        out = {}
        if self.mode == "full":
            out["feedback"] = self.feedback.write(tickets.feedback_from_reports(inputs.report_rows), version)
        export = self._new_lines(inputs.export, version)
        self.rejects.write(tickets.ticket_export_rejects(export), version)
        landed = self._land(export, version)
        self.repeated.write(tickets.repeated_lines(landed, newest=self.mode == "full"), version)
        out |= {"rejects": self.rejects.read(), "typed_lines": self.lines.read(), "repeated_lines": self.repeated.read()}

        ticket_table = self.tickets.write(self._next_tickets(landed, self.tickets.read(before=version)), version)
        out["tickets"] = ticket_table = ticket_table.select(*TICKET_FIELDS, self.stamp)
        scope = tickets.team_scope(ticket_table, inputs.team, self.site.team_group).select("ticket_id", "resolved_on")

        cache = self.text_cache.read(before=version)
        if version == 0 and inputs.seed_cache is not None:
            cache = inputs.seed_cache.select(*TEXT_CACHE_SCHEMA.fieldNames())
        out["text_cache"] = self.text_cache.write(self._next_cache(cache, scope, inputs.pages), version)

        links = self._next_links(inputs.change_items, ticket_table, self.links.read(before=version))
        out["change_links"] = self.links.write(links, version)
        return out


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables


def sync_inputs(tables: OpsTables, site: Site = DEFAULT_SITE) -> SyncInputs:
    """The inputs of a sync as they stand in a site's landed tables."""
    return SyncInputs(
        export=tables.ticket_export,
        change_items=tables.change_items,
        report_rows=tables.report_feedback,
        pages=answered(tables.fetched_pages, "ticket", site.max_attempts),
        team=tables.list_file(site.team_file).select(F.col("line").alias("member")),
        seed_cache=tables.text_cache,
    )


def _sync_job(spark: SparkSession, root: str, mode: str, folder: str | None, site: Site) -> DataFrame:
    warehouse = TicketWarehouse(spark, folder or run_folder(spark, f"ticket-warehouse-{mode}"), mode, site)
    # The links are stored last, so their next version is also the one a stopped run left unfinished.
    return warehouse.sync(sync_inputs(OpsTables(spark, root), site), warehouse.links.next_version())["tickets"]


def full_sync_job(spark: SparkSession, root: str, folder: str | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    """Sync the full-refresh warehouse in ``folder`` (a new one by default); its ticket table."""
    return _sync_job(spark, root, "full", folder, site)


def incremental_sync_job(spark: SparkSession, root: str, folder: str | None = None,
                         site: Site = DEFAULT_SITE) -> DataFrame:
    """Sync the append-only warehouse in ``folder`` (a new one by default); its ticket table."""
    return _sync_job(spark, root, "incremental", folder, site)
