"""Servers across inventory, health warnings, tickets and blocked files: one line per server, and what was known about a
server when a ticket was raised on it.

Every source is counted per server before the counts are joined, so none multiplies another's, and a server that one
source names very often reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.config import DEFAULT_SITE, Site
from opslens.functions.cleaning import to_number
from opslens.plans import security, storage, tickets
from opslens.sources.tables import OpsTables


def per_server(rows: DataFrame, name: str, count: str) -> DataFrame:
    """``server`` and how many rows name it, ignoring case."""
    return rows.groupBy(F.upper(name).alias("server")).agg(F.count(F.lit(1)).alias(count))


def malicious_blocks_per_computer(blocks: DataFrame, scores: DataFrame) -> DataFrame:
    """Blocked events per computer whose file at least one engine flags; events are added up before scores are joined."""
    counts = blocks.groupBy(F.upper("computer_name").alias("server"), "file_hash").agg(F.count(F.lit(1)).alias("blocks"))
    flagged = scores.where(F.col("positives") > 0).select("file_hash")
    return counts.join(flagged, "file_hash").groupBy("server").agg(F.sum("blocks").alias("malicious_blocks"))


def server_overview(disks: DataFrame, health: DataFrame, current: DataFrame, blocks: DataFrame, scores: DataFrame) -> DataFrame:
    """``server, disks, low_disks, reclaim_mb, warnings, open_tickets, malicious_blocks`` of every server in the inventory.

    ``disks`` are reclaim targets of the latest inventory. Names are compared in upper case; a NULL names no server. Of
    ``health`` the latest snapshot counts, repeated rows once.
    """
    servers = disks.where(F.col("vm").isNotNull()).groupBy(F.upper("vm").alias("server")).agg(
        F.count(F.lit(1)).alias("disks"), F.count_if("flagged").alias("low_disks"),
        F.coalesce(F.sum("target_mb"), F.lit(0.0)).alias("reclaim_mb"))
    counts = [
        per_server(storage.latest_snapshot(health).distinct(), "name", "warnings"),
        per_server(current.where(~tickets.is_closed(F.col("status"))), "ci_name", "open_tickets"),
        malicious_blocks_per_computer(blocks, scores),
    ]
    for count in counts:
        servers = servers.join(count, "server", "left")
    return servers.fillna(0, ["warnings", "open_tickets", "malicious_blocks"])


def with_latest_snapshot(moments: DataFrame, at: str, snapshots: DataFrame, name: str) -> DataFrame:
    """``moments`` with the latest ``snapshot_at`` of ``snapshots`` that is not later than ``at``, as ``name``; NULL before the first.

    A calendar holds for every day the snapshots that can be the latest during it, so that moments find theirs by an
    equality join. It has a few rows per snapshot, whatever the size of the tables.
    """
    times = snapshots.select(F.col("snapshot_at").cast("timestamp_ntz").alias("time")).where("time is not null").distinct()
    by_day = Window.orderBy("first")
    days = times.groupBy(F.to_date("time").alias("first")).agg(F.collect_list("time").alias("within"), F.max("time").alias("last"))
    calendar = days.select(
        F.array_compact(F.array_append("within", F.lag("last").over(by_day))).alias("_choice"),
        F.sequence("first", F.coalesce(F.date_sub(F.lead("first").over(by_day), 1), "first")).alias("days"),
    ).select("_choice", F.explode("days").alias("_day"))
    last_day = times.select(F.to_date(F.max("time"))).scalar()
    latest = F.array_max(F.filter("_choice", lambda time: time <= F.col(at)))
    return (
        moments.withColumn("_day", F.least(F.to_date(at), last_day)).join(calendar, "_day", "left")
        .withColumn(name, latest).drop("_day", "_choice")
    )


def recent_events(tickets_raised: DataFrame, blocks: DataFrame) -> DataFrame:
    """``ticket_id, recent_tickets, malicious_blocks``: what happened on the ticket's server in the 24 hours up to it.

    ``blocks`` has ``server, at``. Each event is put under its own day and the next, which hold all that any ticket of a day looks
    back on: a server with very many events is spread over its days.
    """
    raised = tickets_raised.select("server", F.col("created_time").alias("at"), "ticket_id", F.lit(1).alias("raised"), F.lit(0).cast("long").alias("blocked"))
    blocked = blocks.groupBy("server", "at").agg(F.count(F.lit(1)).alias("blocked"))
    events = raised.unionByName(blocked, allowMissingColumns=True).withColumn("own_day", F.to_date("at"))
    last_24_hours = "over (partition by server, day order by at range between interval 24 hours preceding and current row)"
    return (
        events.select("*", F.explode(F.array("own_day", F.date_add("own_day", 1))).alias("day"))
        .select("ticket_id", "day", "own_day", F.expr(f"sum(raised) {last_24_hours} - 1").alias("recent_tickets"),
                F.expr(f"sum(blocked) {last_24_hours}").alias("malicious_blocks"))
        .where("ticket_id is not null and day = own_day").drop("day", "own_day")
    )


def ticket_server_context(current: DataFrame, health: DataFrame, disks: DataFrame, blocks: DataFrame, scores: DataFrame) -> DataFrame:
    """What was known about its server when a ticket was raised: ``ticket_id, server, created_time, warnings, lowest_free_pct,
    recent_tickets, malicious_blocks``.

    Tickets without a server or a time of creation are left out. Warnings and free space come from the latest snapshot of
    each table up to that time; other tickets and malicious blocks from the 24 hours before it. Names are compared in upper case.
    """
    raised = current.where("ticket_id is not null and ci_name is not null and created_time is not null").select(
        "ticket_id", F.upper("ci_name").alias("server"), "created_time")
    taken = F.col("snapshot_at").cast("timestamp_ntz")
    warnings = health.groupBy(F.upper("name").alias("server"), taken.alias("health_at")).agg(
        F.array_sort(F.collect_set("message")).alias("warnings"))
    space = disks.groupBy(F.upper("vm").alias("server"), taken.alias("disks_at")).agg(F.min(to_number("free_pct")).alias("lowest_free_pct"))
    malicious = blocks.join(scores.where("positives > 0").select("file_hash"), "file_hash", "left_semi").select(
        F.upper("computer_name").alias("server"), security.block_time(F.col("event_time")).alias("at")).dropna()
    known = with_latest_snapshot(with_latest_snapshot(raised, "created_time", health, "health_at"), "created_time", disks, "disks_at")
    return (
        known.join(warnings, ["server", "health_at"], "left").join(space, ["server", "disks_at"], "left")
        .join(recent_events(raised, malicious), "ticket_id")
        .select("ticket_id", "server", "created_time", F.coalesce("warnings", F.array().cast("array<string>")).alias("warnings"),
                "lowest_free_pct", "recent_tickets", "malicious_blocks")
    )


def ticket_server_context_job(spark, root):
    """What was known about its server when each ticket was raised."""
    tables = OpsTables(spark, root)
    return ticket_server_context(
        tickets.current_tickets(tables.ticket_export), tables.vm_health, tables.vm_partitions,
        security.land_block_exports(tables.block_events), security.hash_scores_job(spark, root))


def server_overview_job(spark, root, site: Site = DEFAULT_SITE):
    """The overview of every server in the latest inventory."""
    tables = OpsTables(spark, root)
    return server_overview(
        storage.reclaim_targets(tables.vm_partitions, site.free_pct_threshold), tables.vm_health,
        tickets.current_tickets(tables.ticket_export), security.land_block_exports(tables.block_events),
        security.hash_scores_job(spark, root),
    )
