"""Reference SQL (DuckDB dialect) for the ticket history and backlog, over the landed tables as views.

Each constant states what a job in :mod:`opslens.plans.history` returns, written independently of the DataFrame plan.
"""

from opslens.plans.tickets_sql import LANDED_TICKETS_SQL
from opslens.schemas import TICKET_FIELDS

_WHOLE = "CAST(to_json(struct_pack(" + ", ".join(f"{f} := {f}" for f in TICKET_FIELDS[1:]) + ")) AS VARCHAR)"

_HISTORY = f"""
landed AS ({LANDED_TICKETS_SQL}),
counting AS (
  SELECT DISTINCT ON (ticket_id, exported_at) *, {_WHOLE} AS whole FROM landed WHERE ticket_id IS NOT NULL
  ORDER BY ticket_id, exported_at, source_file DESC, line_no DESC),
compared AS (
  SELECT *, lag(whole) OVER w AS before, row_number() OVER w AS place FROM counting
  WINDOW w AS (PARTITION BY ticket_id ORDER BY exported_at)),
history AS (
  SELECT ticket_id, CAST(row_number() OVER w AS INTEGER) AS version, exported_at AS valid_from,
         lead(exported_at) OVER w AS valid_to, {", ".join(TICKET_FIELDS[1:])}
  FROM compared WHERE place = 1 OR whole IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY ticket_id ORDER BY exported_at))
"""

TICKET_HISTORY_SQL = "WITH " + _HISTORY + "SELECT * FROM history"

# One row per ticket and day that it is open in a group, compared with the day before.
TICKET_BACKLOG_BY_DAY_SQL = "WITH " + _HISTORY + """,
days AS (
  SELECT CAST(unnest(generate_series(min(exported_at)::DATE, max(exported_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM landed),
open_on AS (
  SELECT day, ticket_id, assigned_group FROM days JOIN history
    ON valid_from < day + INTERVAL 1 DAY AND coalesce(valid_to >= day + INTERVAL 1 DAY, true)
  WHERE coalesce(status NOT IN ('Resolved', 'Closed'), true)),
moves AS (
  SELECT day, assigned_group, 1 AS is_open, CAST(NOT EXISTS (
           FROM open_on p WHERE p.day = o.day - 1 AND p.ticket_id = o.ticket_id
             AND p.assigned_group IS NOT DISTINCT FROM o.assigned_group) AS INTEGER) AS entered, 0 AS departed
  FROM open_on o
  UNION ALL
  SELECT day + 1, assigned_group, 0, 0, 1 FROM open_on o
  WHERE day < (SELECT max(day) FROM days) AND NOT EXISTS (
    FROM open_on n WHERE n.day = o.day + 1 AND n.ticket_id = o.ticket_id AND n.assigned_group IS NOT DISTINCT FROM o.assigned_group))
SELECT CAST(day AS DATE) AS day, assigned_group, CAST(sum(is_open) AS BIGINT) AS open_tickets,
       CAST(sum(entered) AS BIGINT) AS entered, CAST(sum(departed) AS BIGINT) AS departed
FROM moves GROUP BY ALL
"""
