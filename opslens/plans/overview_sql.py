"""Reference SQL (DuckDB dialect) for the server overview and the daily reports, over the landed tables as views."""

from opslens.plans.caches_sql import DESCRIPTION_CACHE_FILL_SQL, RESOLUTION_CACHE_REFRESH_SQL
from opslens.plans.security_sql import LAND_BLOCK_EXPORTS_SQL, MALICIOUS_BLOCKED_FILES_SQL
from opslens.plans.storage_sql import RECLAIM_TARGETS_SQL
from opslens.plans.tickets_sql import CURRENT_TICKETS_SQL, TICKET_SCOPES_SQL

SERVER_OVERVIEW_SQL = f"""
WITH disks AS (SELECT *, upper(vm) AS server FROM ({RECLAIM_TARGETS_SQL})),
warnings AS (SELECT DISTINCT * FROM vm_health WHERE snapshot_at = (SELECT max(snapshot_at) FROM vm_health)),
open_tickets AS (SELECT * FROM ({CURRENT_TICKETS_SQL}) WHERE ticket_id IS NOT NULL AND coalesce(status NOT IN ('Resolved', 'Closed'), true)),
malicious AS ({MALICIOUS_BLOCKED_FILES_SQL})
SELECT server, count(*) AS disks, count(*) FILTER (flagged) AS low_disks, coalesce(sum(target_mb), 0) AS reclaim_mb,
       (SELECT count(*) FROM warnings WHERE upper(name) = server) AS warnings,
       (SELECT count(*) FROM open_tickets WHERE upper(ci_name) = server) AS open_tickets,
       (SELECT count(*) FROM malicious WHERE upper(computer_name) = server) AS malicious_blocks
FROM disks WHERE server IS NOT NULL GROUP BY server
"""

TICKET_SERVER_CONTEXT_SQL = f"""
WITH raised AS (
  SELECT ticket_id, upper(ci_name) AS server, created_time FROM ({CURRENT_TICKETS_SQL})
  WHERE ticket_id IS NOT NULL AND ci_name IS NOT NULL AND created_time IS NOT NULL),
malicious AS (
  SELECT upper(m.computer_name) AS server, try_strptime(l.event_time, '%m/%d/%Y %H:%M:%S') AS at
  FROM ({MALICIOUS_BLOCKED_FILES_SQL}) m JOIN ({LAND_BLOCK_EXPORTS_SQL}) l USING (export_file, line_no)
  WHERE regexp_full_match(l.event_time, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
times AS (
  SELECT created_time, (SELECT max(snapshot_at) FROM vm_health WHERE snapshot_at <= created_time) AS health_at,
         (SELECT max(snapshot_at) FROM vm_partitions WHERE snapshot_at <= created_time) AS disks_at
  FROM (SELECT DISTINCT created_time FROM raised)),
warnings AS (
  SELECT upper(name) AS server, snapshot_at AS health_at, list_sort(list(DISTINCT message) FILTER (message IS NOT NULL)) AS warnings
  FROM vm_health GROUP BY ALL),
space AS (
  SELECT upper(vm) AS server, snapshot_at AS disks_at, min(TRY_CAST(replace(free_pct, ',', '') AS DOUBLE)) AS lowest_free_pct
  FROM vm_partitions GROUP BY ALL),
recent AS (
  SELECT r.ticket_id, count(*) - 1 AS recent_tickets FROM raised r JOIN raised o ON o.server = r.server
    AND o.created_time BETWEEN r.created_time - INTERVAL 24 HOUR AND r.created_time GROUP BY ALL),
blocked AS (
  SELECT r.ticket_id, count(*) AS malicious_blocks FROM raised r JOIN malicious m ON m.server = r.server
    AND m.at BETWEEN r.created_time - INTERVAL 24 HOUR AND r.created_time GROUP BY ALL)
SELECT ticket_id, server, created_time, coalesce(warnings, []) AS warnings, lowest_free_pct, recent_tickets,
       coalesce(malicious_blocks, 0) AS malicious_blocks
FROM raised JOIN times USING (created_time) LEFT JOIN warnings USING (server, health_at) LEFT JOIN space USING (server, disks_at)
JOIN recent USING (ticket_id) LEFT JOIN blocked USING (ticket_id)
"""

_JOINS = """
LEFT JOIN links l ON l.ticket_id = s.ticket_id
LEFT JOIN refreshed_descriptions d ON d.ticket_id = s.ticket_id
LEFT JOIN refreshed_resolutions r ON r.ticket_id = s.ticket_id
LEFT JOIN feedback f ON f.ticket_id = s.ticket_id
"""

DAILY_TICKET_REPORTS_SQL = f"""
WITH {TICKET_SCOPES_SQL},
refreshed_descriptions AS (
  SELECT ticket_id, description FROM descriptions UNION ALL SELECT ticket_id, description FROM ({DESCRIPTION_CACHE_FILL_SQL})),
refreshed_resolutions AS (SELECT ticket_id, resolution FROM ({RESOLUTION_CACHE_REFRESH_SQL}))
SELECT 'exceptions' AS audience, s.ticket_id, s.ticket_type, l.change_id, NULL AS change_status, d.description, s.issue_type,
       s.owner, s.priority, s.status, s.requestor, s.resolved_time, s.created_time, s.resolved_on, s.closed_time, r.resolution,
       f.satisfaction, f.comment
FROM exception_scope s {_JOINS}
UNION ALL
SELECT 'team', s.ticket_id, NULL, l.change_id, l.change_status, d.description, s.issue_type, s.owner, s.priority, s.status,
       s.requestor, s.resolved_time, s.created_time, s.resolved_on, s.closed_time, r.resolution, NULL, NULL
FROM team_scope s {_JOINS}
"""
