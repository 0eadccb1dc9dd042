"""Reference SQL (DuckDB dialect) for the service reports, over the landed tables as views.

Each constant states what a job in :mod:`opslens.plans.service` returns, written independently of the DataFrame plan.
"""

from opslens.plans.history_sql import TICKET_HISTORY_SQL
from opslens.plans.tickets_sql import TEAM_GROUP, TICKET_SCOPES_SQL

_FIELDS = ["closed_time", "created_time", "issue_type", "owner", "priority", "requestor", "resolved_on", "resolved_time", "status"]
_DIFFERING = ", ".join(f"CASE WHEN n.{f} IS DISTINCT FROM b.{f} THEN '{f}' END" for f in _FIELDS)

# The state of every ticket on every day, compared with the day before.
TEAM_REPORT_CHANGES_SQL = f"""
WITH {TICKET_SCOPES_SQL}, history AS ({TICKET_HISTORY_SQL}),
days AS (
  SELECT CAST(unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM history),
states AS (
  SELECT day, history.*, coalesce(requestor IN (SELECT member FROM team), false) OR coalesce(owner IN (SELECT member FROM team), false)
         OR coalesce(assigned_group = '{TEAM_GROUP}', false) AS listed
  FROM days JOIN history ON valid_from < day + INTERVAL 1 DAY AND coalesce(valid_to >= day + INTERVAL 1 DAY, true)),
compared AS (
  SELECT n.day, n.ticket_id, n.listed, coalesce(b.listed, false) AS was_listed, b.status AS previous_status, n.status,
         list_filter([{_DIFFERING}], lambda f: f IS NOT NULL) AS differing
  FROM states n LEFT JOIN states b ON b.ticket_id = n.ticket_id AND b.day = n.day - 1)
SELECT day, ticket_id, CASE WHEN NOT was_listed THEN 'entered' WHEN NOT listed THEN 'left' ELSE 'updated' END AS change,
       CASE WHEN listed AND was_listed THEN differing ELSE [] END AS changed_fields, previous_status, status
FROM compared WHERE listed <> was_listed OR (listed AND len(differing) > 0)
"""

SERVICE_SCORECARD_SQL = f"""
WITH {TICKET_SCOPES_SQL}, history AS ({TICKET_HISTORY_SQL}),
solved AS (
  SELECT *, CAST(date_trunc('month', resolved_on) AS DATE) AS month,
         CAST(trunc(date_diff('second', created_time, resolved_on) / 3600) AS BIGINT) AS hours,
         EXISTS (FROM history a JOIN history b ON b.ticket_id = a.ticket_id AND b.version = a.version + 1
                 WHERE a.ticket_id = t.ticket_id AND a.status IN ('Resolved', 'Closed')
                   AND coalesce(b.status NOT IN ('Resolved', 'Closed'), true)) AS reopened
  FROM t WHERE status IN ('Resolved', 'Closed') AND resolved_on IS NOT NULL),
rated AS (
  SELECT month, assigned_group, count(*) AS ratings, avg(CAST(trim(satisfaction) AS INTEGER)) AS mean_rating
  FROM feedback JOIN solved USING (ticket_id) WHERE regexp_full_match(trim(satisfaction), '[1-5]') GROUP BY ALL)
SELECT s.month, s.assigned_group, count(*) AS solved, median(hours) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours,
       count(*) FILTER (reopened) AS reopened, coalesce(any_value(r.ratings), 0) AS ratings, any_value(r.mean_rating) AS mean_rating
FROM solved s LEFT JOIN rated r ON r.month = s.month AND r.assigned_group IS NOT DISTINCT FROM s.assigned_group
GROUP BY s.month, s.assigned_group
"""
