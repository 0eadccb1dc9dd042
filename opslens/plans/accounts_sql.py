"""Reference SQL (DuckDB dialect) for the account and access jobs, over the landed tables as views.

Each constant states what a job in :mod:`opslens.plans.accounts` returns, written
independently of the DataFrame plan, so tests can compare the two.
"""

from opslens.plans.security_sql import LAND_BLOCK_EXPORTS_SQL

_MEMBERS = """
members AS (
  SELECT account, display_name, enabled FROM directory_accounts
  WHERE len(list_filter(member_of, lambda dn: split_part(dn, ',', 1) = 'CN=Storage Viewers')) > 0)
"""

GROUP_MEMBERS_SQL = "WITH " + _MEMBERS + "SELECT account, display_name, enabled FROM members"

GROUP_ACCESS_AUDIT_SQL = "WITH " + _MEMBERS + """,
principals AS (
  SELECT DISTINCT principal,
         CASE WHEN strpos(principal, '\\') > 0 THEN substr(principal, 1, strpos(principal, '\\') - 1) END AS dom,
         CASE WHEN strpos(principal, '\\') > 0 THEN substr(principal, strpos(principal, '\\') + 1) END AS account
  FROM portal_hits)
SELECT p.principal, p.account,
       coalesce(p.dom = 'CORP', false) AND p.account IN (SELECT account FROM members) AS authorised
FROM principals p"""

_REQUESTS = """
requests AS (SELECT DISTINCT line_no AS seq, line AS account FROM list_lines WHERE file_name = 'removals.txt')
"""

ACCOUNT_REMOVAL_SQL = "WITH " + _REQUESTS + """
SELECT account, display_name FROM directory_accounts WHERE account NOT IN (SELECT account FROM requests)"""

ACCOUNT_REMOVAL_AUDIT_SQL = "WITH " + _REQUESTS + """
SELECT r.seq, r.account,
       CASE WHEN r.account IN (SELECT account FROM directory_accounts)
             AND NOT EXISTS (SELECT 1 FROM requests e WHERE e.account = r.account AND e.seq < r.seq)
            THEN 'removed' ELSE 'error' END AS outcome
FROM requests r"""

PORTAL_IDLE_SESSIONS_SQL = """
WITH hits AS (SELECT DISTINCT ON (hit_id) hit_id, principal, date_trunc('second', ts) AS ts FROM portal_hits),
gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 600 THEN 1 ELSE 0 END AS start
  FROM hits WINDOW w AS (PARTITION BY principal ORDER BY ts, hit_id)),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY principal ORDER BY ts, hit_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps)
SELECT principal, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits
FROM numbered GROUP BY principal, session"""

ACCOUNT_LAST_ACTIVITY_SQL = rf"""
WITH blocks AS (
  SELECT user_name, try_strptime(event_time, '%m/%d/%Y %H:%M:%S') AS event_time FROM ({LAND_BLOCK_EXPORTS_SQL})
  WHERE regexp_full_match(event_time, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
seen AS (
  SELECT account, enabled, (SELECT max(ts) FROM portal_hits WHERE principal = 'CORP\' || account) AS hit,
         (SELECT max(event_time) FROM blocks WHERE user_name = 'CORP\' || account) AS blocked
  FROM directory_accounts)
SELECT account, enabled, hit AS last_portal_hit, blocked AS last_blocked_event, greatest(hit, blocked) AS last_active,
       account IN (SELECT line FROM list_lines WHERE file_name = 'removals.txt') AS removal_requested
FROM seen"""
