"""Directory accounts and portal access: group membership, access audit, bulk
removal, and idle-timeout sessions of the portal's access log.

Membership is tested on the first component of each group distinguished name with
a higher-order ``exists`` over the ``member_of`` array, so no array is exploded.
Sessionisation is split into time buckets so that one very active principal is
spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from opslens.config import DEFAULT_SITE, Site
from opslens.plans.security import block_time, valid_blocks
from opslens.session import run_folder
from opslens.sources.store import VersionedTable
from opslens.sources.tables import OpsTables

SESSION_COLUMNS = ["principal", "session_start", "session_end", "hits"]


def in_group(member_of: Column, group_rdn: str) -> Column:
    """TRUE when some DN's text before its first ',' equals ``group_rdn`` exactly.

    NULL or empty arrays, and NULL entries, never match.
    """
    return F.coalesce(
        F.exists(member_of, lambda dn: F.coalesce(F.substring_index(dn, ",", 1) == F.lit(group_rdn), F.lit(False))),
        F.lit(False),
    )


def group_members(accounts: DataFrame, group_rdn: str) -> DataFrame:
    """Accounts in the group by the first component of one of their group DNs."""
    return accounts.where(in_group(F.col("member_of"), group_rdn)).select("account", "display_name", "enabled")


def split_principal(principal: Column) -> tuple[Column, Column]:
    """``DOMAIN\\user`` split at the first backslash; both NULL without one."""
    at = F.instr(principal, "\\")
    return (F.when(at > 0, F.substr(principal, F.lit(1), at - F.lit(1))),
            F.when(at > 0, F.substr(principal, at + F.lit(1))))


def group_access_audit(hits: DataFrame, accounts: DataFrame, domain: str, group_rdn: str) -> DataFrame:
    """Per distinct principal, whether it is authorised to view the portal.

    The domain must match exactly and the account must be in the group. Distinct
    principals are aggregated map-side first, then left-joined to the member list.
    """
    principals = hits.select("principal").distinct()
    dom, user = split_principal(F.col("principal"))
    split = principals.select("principal", user.alias("account"), dom.alias("_domain"))
    members = group_members(accounts, group_rdn).select(F.col("account").alias("_member"))
    joined = split.join(members, F.col("account") == F.col("_member"), "left")
    authorised = (F.coalesce(F.col("_domain") == F.lit(domain), F.lit(False)) & F.col("_member").isNotNull())
    return joined.select("principal", "account", authorised.alias("authorised"))


AUDIT_SCHEMA = StructType([
    StructField("seq", IntegerType()),
    StructField("account", StringType()),
    StructField("outcome", StringType()),
])


def removal_requests(lines: DataFrame) -> DataFrame:
    """``(seq, account)`` request lines, verbatim."""
    return lines.select(F.col("line_no").alias("seq"), F.col("line").alias("account"))


def account_removal(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accounts named by no request line (exact text)."""
    return accounts.join(requests.select("account"), "account", "left_anti").select("account", "display_name")


def account_removal_audit(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request line with ``removed`` (first line naming an existing account) or ``error``.

    The first occurrence of a text is found with a partially aggregated ``min`` per
    text and an equi-join on ``(account, seq)``, so a request repeated very often
    never gathers in one window partition.
    """
    first = requests.groupBy("account").agg(F.min("seq").alias("seq")).withColumn("_first", F.lit(True))
    existing = accounts.select(F.col("account").alias("_known")).distinct()
    marked = requests.join(first, ["account", "seq"], "left").join(
        existing, F.col("account") == F.col("_known"), "left"
    )
    removed = F.coalesce(F.col("_first"), F.lit(False)) & F.col("_known").isNotNull()
    return marked.select(
        "seq", "account", F.when(removed, F.lit("removed")).otherwise(F.lit("error")).alias("outcome")
    )


def last_activity(accounts: DataFrame, hits: DataFrame, blocks: DataFrame, requests: DataFrame, domain: str) -> DataFrame:
    """When each account was last seen, and whether its removal is requested: ``account, enabled, last_portal_hit,
    last_blocked_event, last_active, removal_requested``.

    Portal hits and blocked events belong to an account when their user is exactly ``domain\\account``; events without a valid
    time don't count. Times are NULL for accounts without a trace. The latest time per user is taken before any join, so
    a user who is in most rows reaches it as one.
    """
    def latest(rows: DataFrame, user: str, at: Column, name: str) -> DataFrame:
        of_domain, account = split_principal(F.col(user))
        return rows.where(of_domain == domain).groupBy(account.alias("account")).agg(F.max(at).alias(name))

    seen = latest(hits, "principal", F.col("ts").cast("timestamp"), "last_portal_hit")
    blocked = latest(blocks, "user_name", block_time(F.col("event_time")), "last_blocked_event")
    requested = requests.select("account").distinct().withColumn("_requested", F.lit(True))
    return (
        accounts.join(seen, "account", "left").join(blocked, "account", "left").join(requested, "account", "left")
        .select(
            "account", "enabled", "last_portal_hit", "last_blocked_event",
            F.greatest(F.col("last_portal_hit").cast("timestamp_ntz"), "last_blocked_event").alias("last_active"),
            F.col("_requested").isNotNull().alias("removal_requested"),
        )
    )


def idle_sessions(hits: DataFrame, gap_seconds: int = 600, bucket_seconds: int = 3600,
                  key: str = "principal", ts: str = "ts", tie: str = "hit_id") -> DataFrame:
    """Sessions per ``key``: a new one starts after a gap strictly over ``gap_seconds``.

    Times are truncated to whole seconds; rows repeating a ``tie`` value (copies of
    one hit) count once. The hits are read and shuffled once, by ``(key, time
    bucket)``, so a principal holding a large share of all hits still spreads over
    many tasks. Within a bucket a window cuts the hits into segments at gaps over the
    limit; segments (at most one per session and bucket, far fewer than hits) are
    then chained across buckets per key and merged into sessions.
    """
    secs = F.unix_seconds(F.col(ts).cast("timestamp"))
    rows = hits.select(F.col(key).alias("_k"), F.col(tie).alias("_tie"), secs.alias("_s")).withColumn(
        "_b", F.floor(F.col("_s") / F.lit(bucket_seconds))
    )
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_s", "_tie")
    prev_s = F.lag("_s").over(in_bucket)
    copy = F.coalesce(F.lag("_tie").over(in_bucket) == F.col("_tie"), F.lit(False))
    cut = F.when(prev_s.isNull() | ((F.col("_s") - prev_s) > F.lit(gap_seconds)), 1).otherwise(0)
    marked = rows.withColumn("_copy", copy).withColumn("_cut", cut).withColumn(
        "_seg", F.sum("_cut").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    segments = marked.groupBy("_k", "_b", "_seg").agg(
        F.min("_s").alias("_first"), F.max("_s").alias("_last"),
        F.sum(F.when(F.col("_copy"), 0).otherwise(1)).alias("_n"),
    )
    per_key = Window.partitionBy("_k").orderBy("_first", "_b", "_seg")
    prev_last = F.lag("_last").over(per_key)
    starts = F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > F.lit(gap_seconds)), 1).otherwise(0)
    chained = segments.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return chained.groupBy("_k", "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("hits")
    ).select(
        F.col("_k").alias(key),
        F.timestamp_seconds("_first").alias("session_start"),
        F.timestamp_seconds("_last").alias("session_end"),
        F.col("hits").cast("long").alias("hits"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables


def group_members_job(spark, root, site: Site = DEFAULT_SITE):
    """Accounts in the storage viewer group."""
    return group_members(OpsTables(spark, root).directory_accounts, site.viewer_group_rdn)


def group_access_audit_job(spark, root, site: Site = DEFAULT_SITE):
    """Whether each portal principal is authorised."""
    tables = OpsTables(spark, root)
    return group_access_audit(tables.portal_hits, tables.directory_accounts, site.domain, site.viewer_group_rdn)


def account_removal_job(spark, root, site: Site = DEFAULT_SITE, folder: str | None = None):
    """Apply the removal list to the stored accounts; the accounts that remain.

    ``folder`` (a new one by default) holds the account table, begun from the landed
    directory, and the audit of each run. The audit is stored first, while the accounts
    it judges by are still current.
    """
    tables = OpsTables(spark, root)
    requests = removal_requests(tables.list_file(site.removals_file))
    folder = folder or run_folder(spark, "accounts")
    stored = VersionedTable(spark, f"{folder}/accounts", tables.directory_accounts.schema)
    audits = VersionedTable(spark, f"{folder}/removal_audit", AUDIT_SCHEMA)
    version = stored.next_version()
    accounts = stored.read() if version else tables.directory_accounts
    audits.write(account_removal_audit(accounts, requests), version)
    remaining = accounts.join(requests.select("account"), "account", "left_anti")
    return stored.write(remaining, version).select("account", "display_name")


def account_last_activity_job(spark, root, site: Site = DEFAULT_SITE):
    """When each directory account was last seen, to be read before accounts are removed."""
    tables = OpsTables(spark, root)
    return last_activity(tables.directory_accounts, tables.portal_hits, valid_blocks(tables.block_events),
                         removal_requests(tables.list_file(site.removals_file)), site.domain)


def account_removal_audit_job(spark, root, site: Site = DEFAULT_SITE):
    """Outcome of each removal request line."""
    tables = OpsTables(spark, root)
    return account_removal_audit(tables.directory_accounts, removal_requests(tables.list_file(site.removals_file)))


def portal_idle_sessions_job(spark, root, site: Site = DEFAULT_SITE):
    """Idle-timeout sessions of the portal access log (copies of a hit count once)."""
    return idle_sessions(OpsTables(spark, root).portal_hits, site.idle_gap_seconds)
