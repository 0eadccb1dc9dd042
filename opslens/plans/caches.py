"""Ticket text caches: extracting texts from fetched pages, work lists and refreshes.

Descriptions are filled once and never refreshed. Resolutions are versioned by the
ticket's resolution time: a re-resolved or reopened ticket's cached text is evicted
and fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.config import DEFAULT_SITE, Site
from opslens.functions.text import clean_section, first_non_empty
from opslens.operators.lookup import answered, chosen_answers
from opslens.plans.tickets import TicketInputs, team_scope
from opslens.sources.tables import OpsTables

# Page markers of the service-desk ticket page, in the order they are tried.
DESCRIPTION_MARKERS = ('<td id="fld_description">', '<td id="fld_summary">')
RESOLUTION_MARKER = '<td id="fld_resolution">'
SECTION_END = "</tr>"
# Labels the desk prepends to descriptions; each becomes one space.
DESCRIPTION_LABELS = ("Problem Description:", "Problem:")


def ticket_descriptions(pages: DataFrame, markers=DESCRIPTION_MARKERS, end: str = SECTION_END) -> DataFrame:
    """Clean description per answered ticket page; the first non-empty marker wins."""
    candidates = [clean_section(F.col("body"), m, end, DESCRIPTION_LABELS) for m in markers]
    return pages.select(
        F.col("lookup_key").try_cast("long").alias("ticket_id"),
        first_non_empty(candidates).alias("description"),
    )


def ticket_resolutions(pages: DataFrame, marker: str = RESOLUTION_MARKER, end: str = SECTION_END) -> DataFrame:
    """Clean resolution per answered ticket page; labels stay, empty gives NULL."""
    return pages.select(
        F.col("lookup_key").try_cast("long").alias("ticket_id"),
        first_non_empty([clean_section(F.col("body"), marker, end)]).alias("resolution"),
    )


def description_worklist(scope: DataFrame, cache: DataFrame) -> DataFrame:
    """In-scope ticket ids with no cached description row (an empty text counts)."""
    cached = cache.where(F.col("kind") == "description").select("ticket_id")
    return scope.select("ticket_id").join(cached, "ticket_id", "left_anti")


def description_fill(worklist: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Rows the fill adds: worklist tickets whose page gave a description."""
    return worklist.join(descriptions.where(F.col("description").isNotNull()), "ticket_id", "inner").select(
        "ticket_id", "description"
    )


def _resolution_rows(cache: DataFrame) -> DataFrame:
    return cache.where(F.col("kind") == "resolution").select(
        "ticket_id", F.col("text").alias("resolution"), F.col("resolved_on").alias("_cached_on")
    )


def resolution_status(scope: DataFrame, cache: DataFrame) -> DataFrame:
    """Per in-scope ticket: its resolution time, whether its cached resolution is
    stale and whether it needs a lookup.

    Stale: unresolved, resolved but uncached, or cached for another resolution time
    (a cache row stamped NULL is never stale). Needs a lookup: stale and resolved,
    since a stale ticket's rows are all evicted. One left join of the scope to the
    cache rows and one group-by per ticket, which every cache step then shares.
    """
    rows = _resolution_rows(cache).select("ticket_id", "_cached_on", F.lit(1).alias("_row"))
    joined = scope.select("ticket_id", "resolved_on").join(rows, "ticket_id", "left")
    restamped = F.coalesce(F.col("_cached_on").isNotNull() & (F.col("_cached_on") != F.col("resolved_on")),
                           F.lit(False))
    # Every flag is an aggregate, so filters on them stay above the group-by and the
    # consumers of this status share one plan below it.
    per_ticket = joined.groupBy("ticket_id").agg(
        F.max("resolved_on").alias("resolved_on"),
        F.bool_or(F.col("resolved_on").isNotNull()).alias("_resolved"),
        F.count("_row").alias("_rows"),
        F.bool_or(restamped).alias("_restamped"),
    )
    needs_fetch = F.col("_resolved") & ((F.col("_rows") == F.lit(0)) | F.col("_restamped"))
    return per_ticket.select(
        "ticket_id", "resolved_on", (~F.col("_resolved") | needs_fetch).alias("stale"),
        needs_fetch.alias("needs_fetch"),
    )


def stale_resolution_keys(scope: DataFrame, cache: DataFrame) -> DataFrame:
    """In-scope tickets whose cached resolution must be evicted or fetched."""
    return resolution_status(scope, cache).where("stale").select("ticket_id")


def resolution_worklist(scope: DataFrame, cache: DataFrame) -> DataFrame:
    """Resolved in-scope tickets needing a lookup, with the resolution time to stamp."""
    return resolution_status(scope, cache).where("needs_fetch").select("ticket_id", "resolved_on")


def resolution_refresh(scope: DataFrame, cache: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Next resolution cache: evict stale tickets' rows, then fill from pages.

    Out-of-scope rows stay untouched; filled rows carry the ticket's resolution time.
    Both branches read the same per-ticket status, so Spark computes it once and
    reuses its shuffle.
    """
    status = resolution_status(scope, cache)
    rows = _resolution_rows(cache).select("ticket_id", "resolution", F.col("_cached_on").alias("resolved_on"))
    kept = rows.join(status.where("stale").select("ticket_id"), "ticket_id", "left_anti")
    filled = status.where("needs_fetch").select("ticket_id", "resolved_on").join(
        resolutions.where(F.col("resolution").isNotNull()), "ticket_id", "inner"
    ).select("ticket_id", "resolution", "resolved_on")
    return kept.unionByName(filled)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables


def _scope(inp: TicketInputs) -> DataFrame:
    return team_scope(inp.tickets, inp.team, inp.site.team_group)


def lookup_answers_job(spark, root, site: Site = DEFAULT_SITE):
    """The chosen answer of every ticket and hash lookup."""
    return chosen_answers(OpsTables(spark, root).fetched_pages, ("ticket", "hash"), site.max_attempts)


def ticket_descriptions_job(spark, root, site: Site = DEFAULT_SITE):
    """Description text of every answered ticket page."""
    return ticket_descriptions(answered(OpsTables(spark, root).fetched_pages, "ticket", site.max_attempts))


def ticket_resolutions_job(spark, root, site: Site = DEFAULT_SITE):
    """Resolution text of every answered ticket page."""
    return ticket_resolutions(answered(OpsTables(spark, root).fetched_pages, "ticket", site.max_attempts))


def description_worklist_job(spark, root, site: Site = DEFAULT_SITE):
    """In-scope tickets still lacking a cached description."""
    inp = TicketInputs(OpsTables(spark, root), site)
    return description_worklist(_scope(inp), inp.tables.text_cache)


def description_fill_job(spark, root, site: Site = DEFAULT_SITE):
    """Description rows the cache fill adds."""
    inp = TicketInputs(OpsTables(spark, root), site)
    pages = answered(inp.tables.fetched_pages, "ticket", site.max_attempts)
    return description_fill(description_worklist(_scope(inp), inp.tables.text_cache), ticket_descriptions(pages))


def stale_resolution_keys_job(spark, root, site: Site = DEFAULT_SITE):
    """In-scope tickets whose cached resolution is stale or missing."""
    inp = TicketInputs(OpsTables(spark, root), site)
    return stale_resolution_keys(_scope(inp), inp.tables.text_cache)


def resolution_worklist_job(spark, root, site: Site = DEFAULT_SITE):
    """Resolved in-scope tickets needing a resolution lookup."""
    inp = TicketInputs(OpsTables(spark, root), site)
    return resolution_worklist(_scope(inp), inp.tables.text_cache)


def resolution_refresh_job(spark, root, site: Site = DEFAULT_SITE):
    """Next state of the resolution cache."""
    inp = TicketInputs(OpsTables(spark, root), site)
    pages = answered(inp.tables.fetched_pages, "ticket", site.max_attempts)
    return resolution_refresh(_scope(inp), inp.tables.text_cache, ticket_resolutions(pages))
