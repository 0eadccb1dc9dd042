"""VM storage and health: disk reports, reclaim targets, saved server sets, warnings.

The inventory and health tables hold periodic snapshots; every page reads the
latest one. The latest snapshot time is a one-row aggregate that Spark runs as a
scalar subquery, and the row filter ``snapshot_at = <latest>`` is applied in the
scan stage (on a table partitioned by snapshot time it prunes whole folders).
Searches and presets become one Column predicate, so a report is a single
filter-project stage followed by the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opslens.config import DEFAULT_SITE, Site
from opslens.functions.cleaning import to_number
from opslens.operators.keyed import pick_per_key
from opslens.session import run_folder
from opslens.sources.store import VersionedTable
from opslens.sources.tables import OpsTables

# Columns of the storage report, in page order.
STORAGE_COLUMNS = [
    "vm", "disk", "capacity_mb", "free_mb", "free_pct", "purpose", "tier", "owner", "os",
    "target_pct", "target_mb",
]
RECLAIM_COLUMNS = ["vm", "disk", "owner", "capacity_mb", "free_pct", "target_pct", "target_mb", "flagged"]
HEALTH_COLUMNS = ["snapshot_at", "name", "message", "severity", "cluster"]

# Presets of the storage page.
PRESETS = ("all", "owned", "lowmedium", "high")
# Category always offered by the health page, standing for every disk-space warning.
DISK_SPACE_CATEGORY = "Disk Space Available"
DISK_SPACE_FOLD = "disk space"
# Characters a saved-set member is trimmed of.
MEMBER_TRIM = " \t\r\n\u000b\u0000"


def latest_snapshot(df: DataFrame, ts: str = "snapshot_at") -> DataFrame:
    """Rows of the greatest ``ts``: a scalar subquery, then an equality filter."""
    return df.where(F.col(ts) == df.select(F.max(ts)).scalar())


# ---------------------------------------------------------------------------
# Disk inventory


def with_reclaim(parts: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Numbers parsed (thousands commas removed) and the reclaim target added.

    ``target_pct = max(0, threshold - free_pct)``, NULL when free_pct is NULL
    (``greatest`` alone would skip the NULL); ``target_mb = capacity * target_pct / 100``.
    """
    free_pct = to_number("free_pct")
    target_pct = F.when(free_pct.isNotNull(), F.greatest(F.lit(0.0), F.lit(float(threshold)) - free_pct))
    return (
        parts.withColumn("capacity_mb", to_number("capacity_mb"))
        .withColumn("free_mb", to_number("free_mb"))
        .withColumn("free_pct", free_pct)
        .withColumn("target_pct", target_pct)
        .withColumn("target_mb", F.col("capacity_mb") * F.col("target_pct") / F.lit(100.0))
    )


def preset_predicate(preset: str, owner: str, threshold: float = 10.0, system_disk: str = "C:\\",
                     production_tier: str = "Prod") -> Column:
    """The storage page's presets as one predicate over parsed columns.

    ``all``: every row. ``owned``: owner matches exactly. ``lowmedium``: also free %
    under the threshold (NULL fails). ``high``: also the system disk of a production
    tier. Any other name selects nothing.
    """
    owned = F.col("owner") == F.lit(owner)
    low = owned & (F.col("free_pct") < F.lit(float(threshold)))
    predicates = {
        "all": F.lit(True),
        "owned": owned,
        "lowmedium": low,
        "high": low & (F.col("disk") == F.lit(system_disk)) & (F.col("tier") == F.lit(production_tier)),
    }
    return F.coalesce(predicates.get(preset, F.lit(False)), F.lit(False))


def contains_all(terms: dict[str, str]) -> Column:
    """AND of case-insensitive literal substring tests, one per column.

    Empty terms are ignored (the term ``0`` is a real term); a NULL column fails.
    ``contains`` treats ``%`` and ``_`` literally, unlike ``like``.
    """
    test = F.lit(True)
    for column, term in terms.items():
        if term is None or term == "":
            continue
        test = test & F.coalesce(F.contains(F.lower(F.col(column)), F.lower(F.lit(term))), F.lit(False))
    return test


# Text columns the storage page shows upper-cased.
DISPLAY_UPPER = ("vm", "disk", "purpose", "tier", "owner", "os")


def display_layout(report: DataFrame) -> DataFrame:
    """The report as the page shows it: NULL as empty text, the six text columns
    upper-cased, numbers unchanged. Applied after filtering, which compares the
    stored case."""
    cols = []
    for name, dtype in report.dtypes:
        c = F.col(name)
        if dtype == "string":
            c = F.coalesce(F.upper(c) if name in DISPLAY_UPPER else c, F.lit(""))
        cols.append(c.alias(name))
    return report.select(*cols)


def fullest_first(df: DataFrame) -> DataFrame:
    """Free % ascending (unknown last), then lower-case VM name, then disk."""
    return df.orderBy(F.col("free_pct").asc_nulls_last(), F.lower(F.col("vm")).asc(), F.col("disk").asc())


def storage_report(parts: DataFrame, preset: str = "lowmedium", terms: dict[str, str] | None = None,
                   site: Site = DEFAULT_SITE) -> DataFrame:
    """Latest-inventory disks passing a preset and search terms, with reclaim targets."""
    parsed = with_reclaim(latest_snapshot(parts), site.free_pct_threshold)
    predicate = preset_predicate(preset, site.storage_owner, site.free_pct_threshold, site.system_disk,
                                 site.production_tier) & contains_all(terms or {})
    return fullest_first(parsed.where(predicate).select(*STORAGE_COLUMNS))


def storage_search(parts: DataFrame, terms: dict[str, str], site: Site = DEFAULT_SITE) -> DataFrame:
    """Latest-inventory disks of all owners matching every search term."""
    return storage_report(parts, "all", terms, site)


def reclaim_targets(parts: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Every latest-inventory disk with its reclaim target and whether it is flagged."""
    parsed = with_reclaim(latest_snapshot(parts), threshold)
    return parsed.withColumn("flagged", F.col("target_pct") > F.lit(0.0)).select(*RECLAIM_COLUMNS)


def reclaim_totals_by_owner(targets: DataFrame) -> DataFrame:
    """Per exact owner value (NULL its own group): disks, flagged disks, MB to reclaim."""
    return targets.groupBy("owner").agg(
        F.count(F.lit(1)).alias("disks"),
        F.count(F.when(F.col("flagged"), F.lit(1))).alias("flagged"),
        F.coalesce(F.sum("target_mb"), F.lit(0.0)).alias("reclaim_mb"),
    )


# ---------------------------------------------------------------------------
# Saved server sets


FILTER_SCHEMA = StructType([StructField("filter_name", StringType()), StructField("vm", StringType())])


def saved_filter_sets(lines: DataFrame, prefix: str = "filters/") -> DataFrame:
    """``(filter_name, vm)`` from list files under ``prefix``, one set per file.

    The set name is the file name after the prefix up to its first dot; members are
    trimmed and upper-cased, and empty members dropped.
    """
    named = lines.where(F.startswith(F.col("file_name"), F.lit(prefix))).select(
        F.substring_index(F.substr(F.col("file_name"), F.lit(len(prefix) + 1)), ".", 1).alias("filter_name"),
        F.upper(F.btrim(F.col("line"), F.lit(MEMBER_TRIM))).alias("vm"),
    )
    return named.where(F.col("vm") != F.lit("")).distinct()


def filter_requests(spark, requests: list[tuple[str, str]]) -> DataFrame:
    """Upsert requests ``(name, comma list)`` as a table with their order."""
    rows = [(i, name, members) for i, (name, members) in enumerate(requests)]
    return spark.createDataFrame(rows, "req_no int, filter_name string, members string")


def saved_filter_upsert(sets: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace (or create) each requested set by its split, trimmed, upper-cased list.

    Requests apply in ``req_no`` order, so the last request for a name decides it.
    """
    last = requests.groupBy("filter_name").agg(F.max_by("members", "req_no").alias("members"))
    members = last.select(
        "filter_name",
        F.explode(F.split(F.col("members"), ",")).alias("vm"),
    ).select("filter_name", F.upper(F.btrim(F.col("vm"), F.lit(MEMBER_TRIM))).alias("vm"))
    kept = sets.join(last.select("filter_name"), "filter_name", "left_anti")
    return kept.unionByName(members.where(F.col("vm") != F.lit(""))).distinct()


def saved_filter_delete(sets: DataFrame, names: list[str]) -> DataFrame:
    """Remove the named sets; unknown names change nothing."""
    return sets.where(~F.col("filter_name").isin(*names))


def saved_filter_disks(parts: DataFrame, sets: DataFrame, name: str, threshold: float = 10.0) -> DataFrame:
    """Latest-inventory disks whose upper-cased VM is in the named set."""
    members = sets.where(F.col("filter_name") == F.lit(name)).select(F.col("vm").alias("_member")).distinct()
    latest = with_reclaim(latest_snapshot(parts), threshold)
    picked = latest.join(members, F.upper(F.col("vm")) == F.col("_member"), "left_semi")
    return fullest_first(picked.select(*STORAGE_COLUMNS))


# ---------------------------------------------------------------------------
# Health warnings


def health_report(health: DataFrame, category: str | None) -> DataFrame:
    """Latest-snapshot warnings whose whole message contains ``category`` (any case)."""
    latest = latest_snapshot(health)
    if category:
        latest = latest.where(F.contains(F.lower(F.col("message")), F.lower(F.lit(category))))
    out = latest.select(F.col("snapshot_at").cast("timestamp").alias("snapshot_at"), *HEALTH_COLUMNS[1:])
    return out.orderBy(F.lower(F.col("name")), F.col("name"), F.col("message"))


def health_categories(health: DataFrame) -> DataFrame:
    """Sorted distinct message prefixes before the first ``!``.

    Prefixes mentioning disk space (any case) give way to the fixed disk-space entry.
    """
    spark = health.sparkSession
    prefixes = latest_snapshot(health).select(F.substring_index(F.col("message"), "!", 1).alias("category"))
    kept = prefixes.where(~F.contains(F.lower(F.col("category")), F.lit(DISK_SPACE_FOLD)))
    fixed = spark.range(1).select(F.lit(DISK_SPACE_CATEGORY).alias("category"))
    return kept.unionByName(fixed).distinct().orderBy("category")


def raw_search(df: DataFrame, terms: dict[str, str]) -> DataFrame:
    """Latest-snapshot rows of any inventory table matching every column term."""
    latest = latest_snapshot(df).where(contains_all(terms))
    return latest.withColumn("snapshot_at", F.col("snapshot_at").cast("timestamp"))


def snapshot_catalog(datasets: dict[str, DataFrame], ts: str = "snapshot_at") -> DataFrame:
    """Per dataset, its latest snapshot time and that snapshot's row count.

    Rows are first counted per snapshot (partial aggregation, one row per snapshot
    and task), then the latest snapshot's count is taken.
    """
    out = None
    for name, df in datasets.items():
        per_snapshot = df.groupBy(ts).agg(F.count(F.lit(1)).alias("rows"))
        one = per_snapshot.agg(
            F.max(ts).cast("timestamp").alias("as_of"), F.max_by("rows", ts).alias("rows")
        ).select(F.lit(name).alias("dataset"), "as_of", "rows")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------------------
# Trends across snapshots


def disk_free_trend(parts: DataFrame) -> DataFrame:
    """Per disk and snapshot, free % and its change since the disk's previous snapshot.

    Copies of a disk row count once. The window is partitioned by (vm, disk), whose
    rows are one per snapshot, so a partition grows with the number of snapshots,
    not with the size of the inventory.
    """
    rows = pick_per_key(parts, ["vm", "disk", "snapshot_at"], [F.col("snapshot_at").asc()]).select(
        "vm", "disk", "snapshot_at", "owner", to_number("free_pct").alias("free_pct")
    )
    previous = F.lag("free_pct").over(Window.partitionBy("vm", "disk").orderBy("snapshot_at"))
    return rows.select(
        "vm", "disk", F.col("snapshot_at").cast("timestamp").alias("snapshot_at"), "owner", "free_pct",
        previous.alias("previous_free_pct"), (F.col("free_pct") - previous).alias("change_pct"),
    )


def health_warning_age(health: DataFrame) -> DataFrame:
    """Per object and warning category: first and last snapshot it appears in, the
    number of snapshots, and whether it is open in the latest snapshot."""
    latest = health.select(F.max("snapshot_at")).scalar()
    categorised = health.select("name", F.substring_index(F.col("message"), "!", 1).alias("category"), "snapshot_at")
    return categorised.groupBy("name", "category").agg(
        F.min("snapshot_at").cast("timestamp").alias("first_seen"),
        F.max("snapshot_at").cast("timestamp").alias("last_seen"),
        F.count_distinct("snapshot_at").alias("snapshots"),
        (F.max("snapshot_at") == latest).alias("open_now"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables

# Search terms of the storage search page's standing query.
STORAGE_SEARCH_TERMS = {"vm": "app", "os": "server 2022", "tier": "PROD"}
# Search terms of the raw health table's standing query.
HEALTH_SEARCH_TERMS = {"name": "sql", "message": "old!", "cluster": "cl-b"}
# Upsert requests and deletions applied to the saved server sets.
FILTER_UPSERTS = [("webfarm", "app000001, Web000002 ,,sql000003"), ("adhoc", " dc000004,DC000004")]
FILTER_DELETES = ["finance", "nosuch"]


def storage_report_job(spark, root, site: Site = DEFAULT_SITE):
    """The owner's disks under the free-space threshold, fullest first."""
    return storage_report(OpsTables(spark, root).vm_partitions, "lowmedium", None, site)


def critical_system_disks_job(spark, root, site: Site = DEFAULT_SITE):
    """The owner's production system drives under the free-space threshold."""
    return storage_report(OpsTables(spark, root).vm_partitions, "high", None, site)


def storage_search_job(spark, root, site: Site = DEFAULT_SITE):
    """Latest disks matching the standing search terms."""
    return storage_search(OpsTables(spark, root).vm_partitions, STORAGE_SEARCH_TERMS, site)


def reclaim_targets_job(spark, root, site: Site = DEFAULT_SITE):
    """Reclaim target of every latest-inventory disk."""
    return reclaim_targets(OpsTables(spark, root).vm_partitions, site.free_pct_threshold)


def reclaim_totals_by_owner_job(spark, root, site: Site = DEFAULT_SITE):
    """Disks, flagged disks and MB to reclaim per owner."""
    return reclaim_totals_by_owner(reclaim_targets_job(spark, root, site))


def saved_filter_sets_job(spark, root, site: Site = DEFAULT_SITE):
    """The saved server sets."""
    return saved_filter_sets(OpsTables(spark, root).list_lines, site.filters_prefix)


def saved_filter_table(spark, root, folder: str | None = None, site: Site = DEFAULT_SITE) -> VersionedTable:
    """The stored server sets in ``folder`` (a new one by default), begun from the landed set files."""
    table = VersionedTable(spark, folder or run_folder(spark, "saved-filters"), FILTER_SCHEMA)
    if table.next_version() == 0:
        table.write(saved_filter_sets_job(spark, root, site))
    return table


def saved_filter_upsert_job(spark, root, site: Site = DEFAULT_SITE, folder: str | None = None):
    """Apply the standing upsert requests to the stored sets; their next version."""
    table = saved_filter_table(spark, root, folder, site)
    return table.write(saved_filter_upsert(table.read(), filter_requests(spark, FILTER_UPSERTS)))


def saved_filter_delete_job(spark, root, site: Site = DEFAULT_SITE, folder: str | None = None):
    """Apply the standing upserts, then the deletions, to the stored sets; their next version."""
    folder = folder or run_folder(spark, "saved-filters")
    upserted = saved_filter_upsert_job(spark, root, site, folder)
    return saved_filter_table(spark, root, folder, site).write(saved_filter_delete(upserted, FILTER_DELETES))


def saved_filter_disks_job(spark, root, site: Site = DEFAULT_SITE, name: str = "webfarm"):
    """Latest disks of the servers in one saved set."""
    tables = OpsTables(spark, root)
    return saved_filter_disks(tables.vm_partitions, saved_filter_sets(tables.list_lines, site.filters_prefix),
                              name, site.free_pct_threshold)


def disk_full_forecast(parts: DataFrame) -> DataFrame:
    """When each disk of the latest inventory will be full if its free space goes on changing as it has so far.

    Returns ``vm, disk, points, free_mb, mb_per_day, full_in_days``. The pace is the slope of the least-squares line through a
    disk's free space in all snapshots, 0 when below a millionth of a megabyte a day. Spark merges the line's centred
    sums from partial ones, so no disk's snapshots are gathered. Only disks that lose space get a ``full_in_days``.
    """
    days = F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("snapshot_at").cast("timestamp_ntz")) / 86400
    latest = F.col("snapshot_at") == parts.select(F.max("snapshot_at")).scalar()
    points = parts.select(F.upper("vm").alias("vm"), "disk", to_number("free_mb").alias("free"), days.alias("days"), latest.alias("latest"))
    pace = F.when(F.abs("slope") < 1e-6, F.lit(0.0)).otherwise(F.col("slope"))
    return (
        points.groupBy("vm", "disk").agg(
            F.count("free").alias("points"), F.min(F.when(F.col("latest"), F.col("free"))).alias("free_mb"),
            F.when(F.min(F.when(F.col("free").isNotNull(), F.col("days"))) < F.max(F.when(F.col("free").isNotNull(), F.col("days"))),
                   F.regr_slope("free", "days")).alias("slope"),
            F.max("latest").alias("current"))
        .where("current").select("vm", "disk", "points", "free_mb", pace.alias("mb_per_day"))
        .withColumn("full_in_days", F.when(F.col("mb_per_day") < 0, F.col("free_mb") / -F.col("mb_per_day")))
    )


def disk_full_forecast_job(spark, root):
    """When each disk will be full at the pace of all inventory snapshots."""
    return disk_full_forecast(OpsTables(spark, root).vm_partitions)


def disk_free_trend_job(spark, root):
    """Free-space trend of every disk across inventory snapshots."""
    return disk_free_trend(OpsTables(spark, root).vm_partitions)


def health_warning_age_job(spark, root):
    """Age and state of every warning category per object."""
    return health_warning_age(OpsTables(spark, root).vm_health)


def health_report_job(spark, root, category: str = "Tools old"):
    """Latest warnings of one category, by object name."""
    return health_report(OpsTables(spark, root).vm_health, category)


def health_categories_job(spark, root):
    """Warning categories offered for filtering."""
    return health_categories(OpsTables(spark, root).vm_health)


def raw_inventory_search_job(spark, root):
    """Latest health rows matching the standing column terms."""
    return raw_search(OpsTables(spark, root).vm_health, HEALTH_SEARCH_TERMS).select(*HEALTH_COLUMNS)


def snapshot_catalog_job(spark, root):
    """As-of time and size of each inventory dataset's latest snapshot."""
    tables = OpsTables(spark, root)
    return snapshot_catalog({"vm_partitions": tables.vm_partitions, "vm_health": tables.vm_health})
