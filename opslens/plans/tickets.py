"""Service-desk ticket warehouse and team reports.

Landed export lines are validated, typed and reduced to one stored version per
ticket (newest export for the full-refresh warehouse, first landing for the
append-only one). Team reports are left joins of an in-scope ticket set to change
links, cached texts and reader feedback, all on ``ticket_id``: after the first
shuffle the joined side stays hash-partitioned by ``ticket_id``, so each further
join shuffles only its new side (or is broadcast by AQE when that side is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.config import DEFAULT_SITE, Site
from opslens.functions.cleaning import (
    as_timestamp,
    blank_to_null,
    digits_to_long,
    is_digits,
    strict_datetime,
    strict_int,
)
from opslens.operators.keyed import first_text_per_key, number_in_order, one_per_key, pick_per_key
from opslens.schemas import (
    TICKET_FIELDS,
    TICKET_INT_FIELDS,
    TICKET_REQUIRED_WIDTH,
    TICKET_TIMESTAMP_FIELDS,
)
from opslens.sources.files import delimited_line
from opslens.sources.tables import OpsTables

CLOSED_STATUSES = ("Resolved", "Closed")

DETAIL_COLUMNS = [
    "ticket_id", "ticket_type", "change_id", "description", "issue_type", "owner", "priority",
    "status", "requestor", "resolved_time", "created_time", "resolved_on", "closed_time",
    "resolution", "satisfaction", "comment",
]
TEAM_REPORT_COLUMNS = [
    "ticket_id", "change_id", "change_status", "description", "issue_type", "owner", "priority",
    "status", "requestor", "resolved_time", "created_time", "resolved_on", "closed_time", "resolution",
]
TICKET_FILE_COLUMNS = [
    "ticket_id", "change_id", "description", "issue_type", "owner", "priority", "status",
    "requestor", "completion_time", "created_time", "resolved_on", "closed_time", "resolution",
]
HANDOFF_COLUMNS = TICKET_FILE_COLUMNS[:-1]


# ---------------------------------------------------------------------------
# Landing: validation and typing of export lines


def rejection_reason() -> Column:
    """Why a raw export line is invalid, or NULL for a valid line.

    ``bad_id``: ticket_id is not one or more ASCII digits (every repeated header).
    ``short``: one of the first 40 fields is missing (a short line).
    """
    required = TICKET_FIELDS[:TICKET_REQUIRED_WIDTH]
    any_missing = F.greatest(*[F.col(f).isNull() for f in required])
    return F.when(~is_digits("ticket_id"), F.lit("bad_id")).when(any_missing, F.lit("short"))


def typed_field(name: str, strip_apostrophes: bool = False) -> Column:
    """One export field cleaned (blank spellings to NULL) and typed.

    Apostrophes are kept unless ``strip_apostrophes`` asks for the legacy loader's
    behaviour of deleting them from text fields.
    """
    value = blank_to_null(name)
    if strip_apostrophes and name not in TICKET_INT_FIELDS + TICKET_TIMESTAMP_FIELDS + ("ticket_id",):
        value = F.replace(value, F.lit("'"), F.lit(""))
    if name == "ticket_id":
        return digits_to_long(value).alias(name)
    if name in TICKET_INT_FIELDS:
        return strict_int(value).alias(name)
    if name in TICKET_TIMESTAMP_FIELDS:
        return strict_datetime(value).alias(name)
    return value.alias(name)


def typed_fields(strip_apostrophes: bool = False) -> list[Column]:
    return [typed_field(f, strip_apostrophes) for f in TICKET_FIELDS]


def union_exports(*exports: DataFrame) -> DataFrame:
    """Concatenate landed export tables (incidents, service requests), keeping copies."""
    out = exports[0]
    for more in exports[1:]:
        out = out.unionByName(more)
    return out


def distinct_lines(export: DataFrame) -> DataFrame:
    """Each landed line once: a file delivered twice repeats (source_file, line_no)."""
    return one_per_key(export, ["source_file", "line_no"])


def typed_lines(export: DataFrame) -> DataFrame:
    """Valid export lines with their 47 fields typed, copies included."""
    return export.where(rejection_reason().isNull()).select(
        "source_file", "line_no",
        as_timestamp("exported_at").alias("exported_at"),
        as_timestamp("landed_at").alias("landed_at"),
        *typed_fields(),
    )


def land_ticket_exports(export: DataFrame) -> DataFrame:
    """Valid export lines with their 47 fields typed, one row per (source_file, line_no)."""
    return typed_lines(distinct_lines(export))


def ticket_export_rejects(export: DataFrame) -> DataFrame:
    """The quarantine: each invalid line once, with its reason and raw ticket_id."""
    return (
        export.select("source_file", "line_no", rejection_reason().alias("reason"), "ticket_id")
        .where(F.col("reason").isNotNull())
        .transform(lambda df: one_per_key(df, ["source_file", "line_no"]))
    )


def valid_lines(export: DataFrame, known_ids: bool = True) -> DataFrame:
    """Valid raw lines, copies included, with ``_ticket_id`` as a number; without ``known_ids`` also those whose id is
    too large for one."""
    lines = export.where(rejection_reason().isNull()).withColumn("_ticket_id", digits_to_long("ticket_id"))
    return lines.where(F.col("_ticket_id").isNotNull()) if known_ids else lines


def current_tickets(export: DataFrame) -> DataFrame:
    """The full-refresh ticket table: per ticket, the valid line of the newest export.

    Ties go to the greater source_file, then the greater line_no, so a late file never
    replaces a newer export and a file delivered twice changes nothing. Copies need no
    separate de-duplication: they tie on every ordering column and carry equal values.
    Only the winning line per ticket is typed.
    """
    picked = pick_per_key(
        valid_lines(export),
        ["_ticket_id"],
        [F.col("exported_at").desc(), F.col("source_file").desc(), F.col("line_no").desc()],
    )
    return picked.select(*_keyed_typed_fields(), as_timestamp("exported_at").alias("exported_at"))


def newest_lines(landed: DataFrame) -> DataFrame:
    """:func:`current_tickets` over lines already typed by :func:`land_ticket_exports`, with all their columns."""
    order = [F.col(c).desc() for c in ("exported_at", "source_file", "line_no")]
    return pick_per_key(landed.where(F.col("ticket_id").isNotNull()), ["ticket_id"], order)


def first_landed_lines(landed: DataFrame) -> DataFrame:
    """:func:`first_landed_tickets` over lines already typed by :func:`land_ticket_exports`, with all their columns."""
    order = [F.col(c).asc() for c in ("landed_at", "source_file", "line_no")]
    return pick_per_key(landed.where(F.col("ticket_id").isNotNull()), ["ticket_id"], order)


def repeated_lines(landed: DataFrame, newest: bool = True) -> DataFrame:
    """The typed lines that can never enter the ticket table, because another line of the
    same file names the same ticket and goes before them (the last one if ``newest``)."""
    lines = landed.select("source_file", "line_no", "ticket_id").where(F.col("ticket_id").isNotNull())
    preferred = F.max("line_no") if newest else F.min("line_no")
    repeated = lines.groupBy("source_file", "ticket_id").agg(
        preferred.alias("_preferred"), F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > F.lit(1))
    return lines.join(repeated, ["source_file", "ticket_id"]).where(
        F.col("line_no") != F.col("_preferred")).select("source_file", "line_no", "ticket_id")


def _keyed_typed_fields() -> list[Column]:
    """Typed fields with ``ticket_id`` taken from the picking key itself, so the table
    keeps the key's hash partitioning and later joins on ticket_id reuse it."""
    return [F.col("_ticket_id").alias("ticket_id")] + typed_fields()[1:]


def first_landed_tickets(export: DataFrame) -> DataFrame:
    """The append-only ticket table: per ticket, the valid line that landed first.

    Ordered by landed_at, then source_file, then line_no, all ascending.
    """
    picked = pick_per_key(
        valid_lines(export),
        ["_ticket_id"],
        [F.col("landed_at").asc(), F.col("source_file").asc(), F.col("line_no").asc()],
    )
    return picked.select(*_keyed_typed_fields(), as_timestamp("landed_at").alias("landed_at"))


# ---------------------------------------------------------------------------
# Scope: membership of the team and exclusion of issue types


def _fold(c: Column) -> Column:
    return F.lower(F.rtrim(c))


def team_scope(tickets: DataFrame, team: DataFrame, group: str, fold: bool = False) -> DataFrame:
    """Tickets requested or owned by a team member, or assigned to ``group``.

    ``team`` has one column of names. Membership plans as existence joins, so a
    repeated team line never duplicates a ticket. ``fold`` compares names after
    lower-casing and removing trailing spaces; the group always matches exactly.
    """
    name = team.columns[0]
    if fold:
        members = team.select(_fold(F.col(name)).alias(name))
        requestor, owner = _fold(F.col("requestor")), _fold(F.col("owner"))
    else:
        members = team
        requestor, owner = F.col("requestor"), F.col("owner")
    return tickets.where(
        requestor.isin(members) | owner.isin(members) | (F.col("assigned_group") == F.lit(group))
    )


def exception_scope(tickets: DataFrame, team: DataFrame, excluded: DataFrame, nulls: str = "sql") -> DataFrame:
    """Tickets a team member requested whose issue type is not excluded.

    ``nulls='sql'`` follows SQL ``NOT IN``: a NULL issue type is dropped. ``'keep'``
    keeps it. List lines are never NULL, so ``NOT IN`` reduces to an anti join, which
    AQE may broadcast once the list's size is known, instead of a null-aware join.
    """
    if nulls not in ("sql", "keep"):
        raise ValueError("nulls must be 'sql' or 'keep'")
    requested = tickets.where(F.col("requestor").isin(team))
    if nulls == "sql":
        requested = requested.where(F.col("issue_type").isNotNull())
    issues = excluded.select(F.col(excluded.columns[0]).alias("_issue")).distinct()
    return requested.join(issues, F.col("issue_type") == F.col("_issue"), "left_anti")


# ---------------------------------------------------------------------------
# Links, texts and feedback


def change_list_items(items: DataFrame, list_id: str) -> DataFrame:
    """Current items of one change list that carry a ticket reference, as links.

    The float ticket reference is truncated toward zero to a bigint id.
    """
    return items.where(
        (F.col("list_id") == F.lit(list_id))
        & (F.col("is_current") == F.lit(1))
        & F.col("ticket_ref").isNotNull()
    ).select(
        F.col("ticket_ref").try_cast("long").alias("ticket_id"),
        F.col("item_id").alias("change_id"),
        F.col("status").alias("change_status"),
        "modified_at",
    )


def change_links(items: DataFrame, ticket_ids: DataFrame, list_id: str) -> DataFrame:
    """Current items of one change list that name a known ticket (the stored link table)."""
    return change_list_items(items, list_id).join(ticket_ids.select("ticket_id"), "ticket_id", "left_semi")


def change_links_first_day(links: DataFrame) -> DataFrame:
    """Links an append-only daily load keeps: per ticket, those modified on its first day.

    A daily run adds links only for tickets holding none, so a ticket ends with the
    qualifying items of the calendar day of its earliest one. The per-ticket first day
    is a partially aggregated group-by, then an equi-join on (ticket_id, day).
    """
    dated = links.withColumn("_day", F.to_date("modified_at"))
    first_day = dated.groupBy("ticket_id").agg(F.min("_day").alias("_day"))
    return dated.join(first_day, ["ticket_id", "_day"], "left_semi").drop("_day")


def smallest_change(links: DataFrame) -> DataFrame:
    """One change id per linked ticket: the smallest."""
    return links.groupBy("ticket_id").agg(F.min("change_id").alias("change_id"))


def feedback_from_reports(rows: DataFrame) -> DataFrame:
    """Reader feedback carried by returned report rows.

    A row carries feedback when its ticket id is digits (header rows are not) and
    its satisfaction or comment is non-empty. Values are kept verbatim.
    """
    def filled(c):
        return F.coalesce(F.col(c) != F.lit(""), F.lit(False))

    return (
        one_per_key(rows, ["report_file", "row_no"])
        .where(is_digits("ticket_id") & (filled("satisfaction") | filled("comment")))
        .select(
            "report_file", "row_no",
            digits_to_long("ticket_id").alias("ticket_id"),
            "satisfaction", "comment",
        )
    )


def cached_texts(cache: DataFrame, kind: str, name: str) -> DataFrame:
    """All cache rows of one kind as ``(ticket_id, <name>[, resolved_on])``."""
    cols = [F.col("ticket_id"), F.col("text").alias(name)]
    if kind == "resolution":
        cols.append(F.col("resolved_on"))
    return cache.where(F.col("kind") == F.lit(kind)).select(*cols)


def first_cached_text(cache: DataFrame) -> DataFrame:
    """Per (kind, ticket_id), the text of the earliest cache line."""
    return first_text_per_key(cache)


# ---------------------------------------------------------------------------
# Reports


def ticket_details(scope: DataFrame, links: DataFrame, descriptions: DataFrame,
                   resolutions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Four left joins on ticket_id; every match multiplies rows, no match gives NULLs."""
    joined = (
        scope.join(links.select("ticket_id", "change_id", "change_status"), "ticket_id", "left")
        .join(descriptions.select("ticket_id", "description"), "ticket_id", "left")
        .join(resolutions.select("ticket_id", "resolution"), "ticket_id", "left")
        .join(feedback.select("ticket_id", "satisfaction", "comment"), "ticket_id", "left")
    )
    return joined


def completion_hours(created: Column, resolved: Column) -> Column:
    """Whole hours from ``created`` to ``resolved``, truncated toward zero."""
    seconds = F.timestamp_diff("SECOND", created, resolved)
    return (seconds / F.lit(3600)).cast("long")


def is_closed(status: Column) -> Column:
    return F.coalesce(status.isin(*CLOSED_STATUSES), F.lit(False))


def completion_table(tickets: DataFrame) -> DataFrame:
    """Per ticket, completion hours and label when resolved or closed, else NULLs."""
    hours = F.when(is_closed(F.col("status")), completion_hours(F.col("created_time"), F.col("resolved_on")))
    return tickets.select("ticket_id", "status", hours.alias("completion_hours")).withColumn(
        "completion_label", F.concat(F.col("completion_hours").cast("string"), F.lit(" Hours"))
    )


def resolution_if_closed(tickets: DataFrame, first_resolutions: DataFrame) -> DataFrame:
    """The first cached resolution for tickets exactly Resolved or Closed, else ''.

    The status test sits in the join condition, so open tickets never match.
    """
    res = first_resolutions.select(F.col("ticket_id").alias("_rid"), F.col("text").alias("_res"))
    joined = tickets.join(
        res, (F.col("ticket_id") == F.col("_rid")) & is_closed(F.col("status")), "left"
    )
    return joined.withColumn(
        "resolution", F.when(is_closed(F.col("status")), F.col("_res")).otherwise(F.lit(""))
    ).drop("_rid", "_res")


def ticket_file(scope: DataFrame, first_texts: DataFrame, links: DataFrame, missing_change: str) -> DataFrame:
    """One row per scoped ticket: first description, smallest change id (or
    ``missing_change``), completion time and resolution when closed."""
    desc = first_texts.where(F.col("kind") == "description").select(
        "ticket_id", F.col("text").alias("description")
    )
    res = first_texts.where(F.col("kind") == "resolution").select("ticket_id", "text")
    change = smallest_change(links)
    out = (
        scope.join(desc, "ticket_id", "left")
        .join(change.withColumnRenamed("change_id", "_change"), "ticket_id", "left")
        .withColumn("change_id", F.coalesce(F.col("_change").cast("string"), F.lit(missing_change)))
    )
    out = resolution_if_closed(out, res)
    hours = completion_hours(F.col("created_time"), F.col("resolved_on"))
    return out.withColumn(
        "completion_time",
        F.when(is_closed(F.col("status")), F.concat(hours.cast("string"), F.lit(" Hours"))),
    )


def highest_id_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("ticket_id").desc())


def handoff_report(tickets: DataFrame, first_texts: DataFrame, links: DataFrame,
                   group: str, ticket_type: str) -> DataFrame:
    """The group's tickets of one type, with description and change id, no resolution."""
    scope = tickets.where(
        (F.col("assigned_group") == F.lit(group)) & (F.col("ticket_type") == F.lit(ticket_type))
    )
    desc = first_texts.where(F.col("kind") == "description").select(
        "ticket_id", F.col("text").alias("description")
    )
    change = smallest_change(links).withColumnRenamed("change_id", "_change")
    return (
        scope.join(desc, "ticket_id", "left")
        .join(change, "ticket_id", "left")
        .withColumn("change_id", F.coalesce(F.col("_change").cast("string"), F.lit("Unknown")))
        .withColumn("completion_time", F.lit(""))
        .select(*HANDOFF_COLUMNS)
    )


def delimited_lines(report: DataFrame, order_by: str, descending: bool = False, sep: str = "~") -> DataFrame:
    """Render ``report`` as numbered text lines: a header, then one line per row.

    Line numbers follow the numeric column ``order_by`` (unique per row) and are
    assigned without funnelling rows through one task.
    """
    header = sep.join(report.columns)
    body = report.select(F.col(order_by).alias("_order"), delimited_line(report, sep).alias("line"))
    numbered = number_in_order(body, "_order", descending=descending, start=2, name="line_no")
    head = report.sparkSession.range(1).select(F.lit(1).cast("long").alias("line_no"), F.lit(header).alias("line"))
    return head.unionByName(numbered.select(F.col("line_no").cast("long"), "line"))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables


class TicketInputs:
    """The ticket-domain inputs of a site, derived lazily from its landed tables."""

    def __init__(self, tables: OpsTables, site: Site = DEFAULT_SITE):
        self.tables = tables
        self.site = site

    @property
    def tickets(self) -> DataFrame:
        return current_tickets(self.tables.ticket_export)

    @property
    def first_landed(self) -> DataFrame:
        return first_landed_tickets(self.tables.ticket_export)

    @property
    def team(self) -> DataFrame:
        return self.tables.list_file(self.site.team_file).select(F.col("line").alias("member"))

    @property
    def excluded(self) -> DataFrame:
        return self.tables.list_file(self.site.excluded_issues_file).select(F.col("line").alias("issue"))

    def links_for(self, tickets: DataFrame) -> DataFrame:
        return change_links(self.tables.change_items, tickets, self.site.change_list_id)

    @property
    def report_links(self) -> DataFrame:
        """Links as reports use them. Reports left-join links to tickets of the stored
        table, so the known-ticket filter of the stored link table is implied and the
        ticket table is not read a second time for it."""
        return change_list_items(self.tables.change_items, self.site.change_list_id).drop("modified_at")

    @property
    def links(self) -> DataFrame:
        return self.links_for(self.tickets).drop("modified_at")

    @property
    def descriptions(self) -> DataFrame:
        return cached_texts(self.tables.text_cache, "description", "description")

    @property
    def resolutions(self) -> DataFrame:
        return cached_texts(self.tables.text_cache, "resolution", "resolution")

    @property
    def feedback(self) -> DataFrame:
        return feedback_from_reports(self.tables.report_feedback)

    @property
    def first_texts(self) -> DataFrame:
        return first_cached_text(self.tables.text_cache)


def _inputs(spark, root, site=DEFAULT_SITE) -> TicketInputs:
    return TicketInputs(OpsTables(spark, root), site)


def land_ticket_exports_job(spark, root):
    """Valid export lines typed into the ticket-version table."""
    return land_ticket_exports(OpsTables(spark, root).ticket_export)


def ticket_export_rejects_job(spark, root):
    """Invalid export lines with the reason they were quarantined."""
    return ticket_export_rejects(OpsTables(spark, root).ticket_export)


def current_tickets_job(spark, root):
    """The full-refresh ticket table (newest export per ticket)."""
    return _inputs(spark, root).tickets


def first_landed_tickets_job(spark, root):
    """The append-only ticket table (first landing per ticket)."""
    return _inputs(spark, root).first_landed


def team_scope_job(spark, root, fold: bool = False, site: Site = DEFAULT_SITE):
    """Tickets that concern the team, exact or with folded names."""
    inp = _inputs(spark, root, site)
    return team_scope(inp.tickets, inp.team, site.team_group, fold=fold).select(
        "ticket_id", "requestor", "owner", "assigned_group"
    )


def team_scope_folded_job(spark, root):
    """Team scope ignoring case and trailing spaces in names."""
    return team_scope_job(spark, root, fold=True)


def exception_scope_job(spark, root, site: Site = DEFAULT_SITE):
    """Team-raised tickets outside the excluded issue types (SQL NOT IN nulls)."""
    inp = _inputs(spark, root, site)
    return exception_scope(inp.tickets, inp.team, inp.excluded, "sql").select(
        "ticket_id", "requestor", "issue_type"
    )


def ticket_details_job(spark, root):
    """Every stored ticket joined to links, cached texts and feedback."""
    inp = _inputs(spark, root)
    return ticket_details(inp.tickets, inp.report_links, inp.descriptions, inp.resolutions, inp.feedback).select(
        *DETAIL_COLUMNS
    )


def report_exceptions_job(spark, root, site: Site = DEFAULT_SITE):
    """Flagship team exceptions report, highest ticket id first."""
    inp = _inputs(spark, root, site)
    tickets = inp.tickets
    scope = exception_scope(tickets, inp.team, inp.excluded, "sql")
    details = ticket_details(scope, inp.report_links, inp.descriptions, inp.resolutions, inp.feedback)
    return highest_id_first(details.select(*DETAIL_COLUMNS))


def report_team_job(spark, root, site: Site = DEFAULT_SITE):
    """Team report with change number and status, highest ticket id first."""
    inp = _inputs(spark, root, site)
    tickets = inp.tickets
    scope = team_scope(tickets, inp.team, site.team_group)
    details = ticket_details(scope, inp.report_links, inp.descriptions, inp.resolutions, inp.feedback)
    return highest_id_first(details.select(*TEAM_REPORT_COLUMNS))


def report_ticket_file_team_job(spark, root, site: Site = DEFAULT_SITE):
    """Team ticket file: one row per in-scope ticket."""
    inp = _inputs(spark, root, site)
    tickets = inp.tickets
    scope = team_scope(tickets, inp.team, site.team_group)
    out = ticket_file(scope, inp.first_texts, inp.report_links, "N/A")
    return highest_id_first(out.select(*TICKET_FILE_COLUMNS))


def report_ticket_file_exceptions_job(spark, root, site: Site = DEFAULT_SITE):
    """Exceptions ticket file: team-raised tickets, NULL issue types kept."""
    inp = _inputs(spark, root, site)
    tickets = inp.tickets
    scope = exception_scope(tickets, inp.team, inp.excluded, "keep")
    out = ticket_file(scope, inp.first_texts, inp.report_links, "N/A")
    return highest_id_first(out.select(*TICKET_FILE_COLUMNS))


def report_handoff_job(spark, root, site: Site = DEFAULT_SITE):
    """Hand-off extract of the group's incidents, highest ticket id first."""
    inp = _inputs(spark, root, site)
    tickets = inp.tickets
    out = handoff_report(tickets, inp.first_texts, inp.report_links, site.team_group,
                         site.handoff_ticket_type)
    return highest_id_first(out)


def handoff_lines_job(spark, root, site: Site = DEFAULT_SITE):
    """The hand-off report rendered as numbered '~'-separated lines with a header."""
    inp = _inputs(spark, root, site)
    tickets = inp.tickets
    report = handoff_report(tickets, inp.first_texts, inp.report_links, site.team_group,
                            site.handoff_ticket_type)
    return delimited_lines(report, "ticket_id", descending=True)


def duplicate_ticket_ids(export: DataFrame) -> DataFrame:
    """Ticket ids appearing on more than one valid line of the same export file.

    A file delivered twice repeats (source_file, line_no) and is not a duplicate.
    Counted with a partially aggregated group-by, so a repeated id never gathers
    its lines in one task.
    """
    landed = land_ticket_exports(export).select("source_file", "ticket_id")
    return landed.groupBy("source_file", "ticket_id").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > F.lit(1)
    )


def completion_by_priority(tickets_table: DataFrame) -> DataFrame:
    """Per priority, resolved or closed tickets with known times and their whole
    completion hours: count, minimum, maximum and mean."""
    hours = F.when(is_closed(F.col("status")), completion_hours(F.col("created_time"), F.col("resolved_on")))
    done = tickets_table.select("priority", hours.alias("completion_hours")).where(
        F.col("completion_hours").isNotNull()
    )
    return done.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min("completion_hours").alias("min_hours"),
        F.max("completion_hours").alias("max_hours"),
        F.avg("completion_hours").alias("mean_hours"),
    )


def reopened_tickets(export: DataFrame) -> DataFrame:
    """Tickets that went from exactly Resolved or Closed back to another status
    between consecutive export versions (ordered by exported_at, source_file,
    line_no), with the number of reopenings and the export time of the latest.

    Versions are windowed per (ticket, export day), and the day boundaries are
    chained on a per-(ticket, day) summary, so a ticket with very many versions is
    spread over many tasks instead of one window partition.
    """
    order = [F.col("exported_at"), F.col("source_file"), F.col("line_no")]
    versions = land_ticket_exports(export).select(
        "ticket_id", "exported_at", "source_file", "line_no", is_closed(F.col("status")).alias("_closed"),
        F.to_date("exported_at").alias("_day"),
    )
    in_day = Window.partitionBy("ticket_id", "_day").orderBy(*order)
    reopen = F.coalesce(F.lag("_closed").over(in_day), F.lit(False)) & ~F.col("_closed")
    key = F.struct(*order)
    days = versions.withColumn("_reopen", reopen).groupBy("ticket_id", "_day").agg(
        F.sum(F.col("_reopen").cast("int")).alias("_n"),
        F.max(F.when(F.col("_reopen"), F.col("exported_at"))).alias("_last_in_day"),
        F.min_by("_closed", key).alias("_first_closed"),
        F.max_by("_closed", key).alias("_last_closed"),
        F.min("exported_at").alias("_first_at"),
    )
    by_day = Window.partitionBy("ticket_id").orderBy("_day")
    boundary = F.coalesce(F.lag("_last_closed").over(by_day), F.lit(False)) & ~F.col("_first_closed")
    chained = days.withColumn("_boundary", boundary)
    latest = F.greatest(F.col("_last_in_day"), F.when(F.col("_boundary"), F.col("_first_at")))
    return chained.groupBy("ticket_id").agg(
        (F.sum("_n") + F.sum(F.col("_boundary").cast("int"))).cast("long").alias("reopen_count"),
        F.max(latest).alias("last_reopened_at"),
    ).where(F.col("reopen_count") > F.lit(0))


def reopened_tickets_job(spark, root):
    """Tickets reopened after being resolved or closed."""
    return reopened_tickets(OpsTables(spark, root).ticket_export)


def duplicate_ticket_ids_job(spark, root):
    """Ticket ids repeated within one export file."""
    return duplicate_ticket_ids(OpsTables(spark, root).ticket_export)


def completion_by_priority_job(spark, root):
    """Completion-time summary per priority over the stored ticket table."""
    return completion_by_priority(_inputs(spark, root).tickets)


def change_links_full_job(spark, root):
    """The link table rebuilt from the current change-list items."""
    return _inputs(spark, root).links


def change_links_incremental_job(spark, root):
    """The link table an append-only daily load ends with."""
    inp = _inputs(spark, root)
    return change_links_first_day(inp.links_for(inp.tickets)).drop("modified_at")


def primary_change_job(spark, root):
    """The smallest change id per linked ticket."""
    return smallest_change(_inputs(spark, root).links)


def feedback_job(spark, root):
    """Reader feedback extracted from returned report rows."""
    return _inputs(spark, root).feedback


def first_cached_text_job(spark, root):
    """First cached text per (kind, ticket_id)."""
    return first_cached_text(OpsTables(spark, root).text_cache)


def resolution_if_closed_job(spark, root):
    """First cached resolution of each ticket exactly Resolved or Closed."""
    inp = _inputs(spark, root)
    res = inp.first_texts.where(F.col("kind") == "resolution").select("ticket_id", "text")
    return resolution_if_closed(inp.tickets.select("ticket_id", "status"), res).select(
        "ticket_id", "status", "resolution"
    )


def completion_hours_job(spark, root):
    """Whole hours to resolution, with its label, per stored ticket."""
    return completion_table(_inputs(spark, root).tickets)
