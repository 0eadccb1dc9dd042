"""Reference SQL (DuckDB dialect) for the storage and health jobs, over the landed tables as views.

Each constant states what a job in :mod:`opslens.plans.storage` returns, written
independently of the DataFrame plan, so tests can compare the two.
"""

_PARSED = """
latest AS (SELECT * FROM vm_partitions WHERE snapshot_at = (SELECT max(snapshot_at) FROM vm_partitions)),
parsed AS (
  SELECT vm, disk, owner, purpose, tier, os,
         TRY_CAST(replace(capacity_mb, ',', '') AS DOUBLE) AS capacity_mb,
         TRY_CAST(replace(free_mb, ',', '') AS DOUBLE) AS free_mb,
         TRY_CAST(replace(free_pct, ',', '') AS DOUBLE) AS free_pct
  FROM latest),
targets AS (
  SELECT *, CASE WHEN free_pct IS NOT NULL THEN greatest(0.0, 10.0 - free_pct) END AS target_pct
  FROM parsed),
report AS (
  SELECT vm, disk, capacity_mb, free_mb, free_pct, purpose, tier, owner, os, target_pct,
         capacity_mb * target_pct / 100.0 AS target_mb
  FROM targets)
"""

_ORDER = " ORDER BY free_pct ASC NULLS LAST, lower(vm), disk"

STORAGE_REPORT_SQL = "WITH " + _PARSED + """
SELECT * FROM report WHERE owner = 'OPS' AND free_pct < 10""" + _ORDER

CRITICAL_SYSTEM_DISKS_SQL = "WITH " + _PARSED + """
SELECT * FROM report WHERE owner = 'OPS' AND free_pct < 10 AND disk = 'C:\\' AND tier = 'Prod'""" + _ORDER

STORAGE_SEARCH_SQL = "WITH " + _PARSED + """
SELECT * FROM report
WHERE contains(lower(vm), 'app') AND contains(lower(os), 'server 2022') AND contains(lower(tier), 'prod')""" + _ORDER

RECLAIM_TARGETS_SQL = "WITH " + _PARSED + """
SELECT vm, disk, owner, capacity_mb, free_pct, target_pct, target_mb, target_pct > 0 AS flagged FROM report"""

RECLAIM_TOTALS_BY_OWNER_SQL = "WITH " + _PARSED + """
SELECT owner, count(*) AS disks, count(*) FILTER (WHERE target_pct > 0) AS flagged,
       coalesce(sum(target_mb), 0.0) AS reclaim_mb
FROM report GROUP BY owner"""

_SETS = """
sets AS (
  SELECT DISTINCT split_part(substr(file_name, 9), '.', 1) AS filter_name,
         upper(trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(0))) AS vm
  FROM list_lines WHERE starts_with(file_name, 'filters/')),
saved AS (SELECT * FROM sets WHERE vm <> '')
"""

SAVED_FILTER_SETS_SQL = "WITH " + _SETS + "SELECT filter_name, vm FROM saved"

_UPSERTED = _SETS + """,
requests(filter_name, members) AS (VALUES ('webfarm', 'app000001, Web000002 ,,sql000003'),
                                          ('adhoc', ' dc000004,DC000004')),
items AS (
  SELECT filter_name, upper(trim(item, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(0))) AS vm
  FROM requests, unnest(string_split(members, ',')) AS u(item)),
upserted AS (
  SELECT filter_name, vm FROM saved WHERE filter_name NOT IN (SELECT filter_name FROM requests)
  UNION SELECT filter_name, vm FROM items WHERE vm <> '')
"""

SAVED_FILTER_UPSERT_SQL = "WITH " + _UPSERTED + "SELECT DISTINCT filter_name, vm FROM upserted"

SAVED_FILTER_DELETE_SQL = "WITH " + _UPSERTED + """
SELECT DISTINCT filter_name, vm FROM upserted WHERE filter_name NOT IN ('finance', 'nosuch')"""

SAVED_FILTER_DISKS_SQL = "WITH " + _PARSED + "," + _SETS + """
SELECT * FROM report WHERE upper(vm) IN (SELECT vm FROM saved WHERE filter_name = 'webfarm')""" + _ORDER

_LATEST_HEALTH = """
latest AS (SELECT * FROM vm_health WHERE snapshot_at = (SELECT max(snapshot_at) FROM vm_health))
"""

HEALTH_REPORT_SQL = "WITH " + _LATEST_HEALTH + """
SELECT snapshot_at, name, message, severity, cluster FROM latest
WHERE contains(lower(message), 'tools old')
ORDER BY lower(name), name, message"""

HEALTH_CATEGORIES_SQL = "WITH " + _LATEST_HEALTH + """
SELECT category FROM (
  SELECT split_part(message, '!', 1) AS category FROM latest
  WHERE NOT contains(lower(split_part(message, '!', 1)), 'disk space')
  UNION SELECT 'Disk Space Available')
ORDER BY category"""

RAW_INVENTORY_SEARCH_SQL = "WITH " + _LATEST_HEALTH + """
SELECT snapshot_at, name, message, severity, cluster FROM latest
WHERE contains(lower(name), 'sql') AND contains(lower(message), 'old!') AND contains(lower(cluster), 'cl-b')"""

INVENTORY_SNAPSHOT_CATALOG_SQL = """
SELECT 'vm_partitions' AS dataset, max(snapshot_at) AS as_of,
       (SELECT count(*) FROM vm_partitions WHERE snapshot_at = (SELECT max(snapshot_at) FROM vm_partitions)) AS rows
FROM vm_partitions
UNION ALL
SELECT 'vm_health', max(snapshot_at),
       (SELECT count(*) FROM vm_health WHERE snapshot_at = (SELECT max(snapshot_at) FROM vm_health))
FROM vm_health"""

DISK_FREE_TREND_SQL = """
WITH rows AS (
  SELECT DISTINCT ON (vm, disk, snapshot_at) vm, disk, snapshot_at, owner,
         TRY_CAST(replace(free_pct, ',', '') AS DOUBLE) AS free_pct
  FROM vm_partitions)
SELECT vm, disk, snapshot_at, owner, free_pct,
       lag(free_pct) OVER w AS previous_free_pct, free_pct - lag(free_pct) OVER w AS change_pct
FROM rows WINDOW w AS (PARTITION BY vm, disk ORDER BY snapshot_at)"""

HEALTH_WARNING_AGE_SQL = """
SELECT name, split_part(message, '!', 1) AS category, min(snapshot_at) AS first_seen,
       max(snapshot_at) AS last_seen, count(DISTINCT snapshot_at) AS snapshots,
       max(snapshot_at) = (SELECT max(snapshot_at) FROM vm_health) AS open_now
FROM vm_health GROUP BY name, split_part(message, '!', 1)"""

# The slope is computed from its definition, around each disk's means.
DISK_FULL_FORECAST_SQL = """
WITH points AS (
  SELECT upper(vm) AS vm, disk, snapshot_at, TRY_CAST(replace(free_mb, ',', '') AS DOUBLE) AS free_mb,
         epoch(snapshot_at) / 86400.0 AS day FROM vm_partitions),
means AS (SELECT vm, disk, avg(day) AS mean_day, avg(free_mb) AS mean_free FROM points WHERE free_mb IS NOT NULL GROUP BY ALL),
lines AS (
  SELECT vm, disk, count(*) AS points, CASE WHEN count(DISTINCT day) > 1 THEN
           sum((day - mean_day) * (free_mb - mean_free)) / sum((day - mean_day) ** 2) END AS slope
  FROM points JOIN means USING (vm, disk) WHERE free_mb IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT vm, disk, min(free_mb) AS free_mb FROM points
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM vm_partitions) GROUP BY ALL),
paced AS (
  SELECT vm, disk, coalesce(points, 0) AS points, free_mb, CASE WHEN abs(slope) < 0.000001 THEN 0 ELSE slope END AS mb_per_day
  FROM latest LEFT JOIN lines USING (vm, disk))
SELECT *, CASE WHEN mb_per_day < 0 THEN free_mb / -mb_per_day END AS full_in_days FROM paced
"""
