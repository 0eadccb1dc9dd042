"""Reference SQL (DuckDB dialect) for the ticket jobs, over the landed tables as views.

Each constant states what a job in :mod:`opslens.plans.tickets` returns, written
independently of the DataFrame plan, so tests can compare the two.
"""

from opslens.schemas import TICKET_FIELDS, TICKET_INT_FIELDS, TICKET_REQUIRED_WIDTH, TICKET_TIMESTAMP_FIELDS

TEAM_GROUP = "Ops-Core"
CHANGE_LIST_ID = "{3f2a9c10-5b7e-4d21-9a0c-1e6b7d8f0a11}"


def _typed(name: str) -> str:
    blank = f"CASE WHEN {name} IN ('--', '-', '') THEN NULL ELSE {name} END"
    if name == "ticket_id":
        return f"TRY_CAST({blank} AS BIGINT) AS {name}"
    if name in TICKET_INT_FIELDS:
        return f"CASE WHEN regexp_full_match({blank}, '-?[0-9]+') THEN TRY_CAST({blank} AS INTEGER) END AS {name}"
    if name in TICKET_TIMESTAMP_FIELDS:
        return (f"CASE WHEN regexp_full_match({blank}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_CAST({blank} AS TIMESTAMP) END AS {name}")
    return f"{blank} AS {name}"


TYPED_FIELDS_SQL = ",\n       ".join(_typed(f) for f in TICKET_FIELDS)
REQUIRED_PRESENT_SQL = " AND ".join(f"{f} IS NOT NULL" for f in TICKET_FIELDS[:TICKET_REQUIRED_WIDTH])
VALID_LINE_SQL = f"coalesce(regexp_full_match(ticket_id, '[0-9]+'), false) AND {REQUIRED_PRESENT_SQL}"
FIELDS_SQL = ", ".join(TICKET_FIELDS)

# Valid landed lines, typed; one row per (source_file, line_no).
LANDED_TICKETS_SQL = f"""
SELECT source_file, line_no, exported_at, landed_at,
       {TYPED_FIELDS_SQL}
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM ticket_export)
WHERE {VALID_LINE_SQL}
"""

TICKET_EXPORT_REJECTS_SQL = f"""
SELECT DISTINCT source_file, line_no,
       CASE WHEN NOT coalesce(regexp_full_match(ticket_id, '[0-9]+'), false) THEN 'bad_id' ELSE 'short' END AS reason,
       ticket_id
FROM ticket_export
WHERE NOT ({VALID_LINE_SQL})
"""

# The full-refresh ticket table T: newest export per ticket.
CURRENT_TICKETS_SQL = f"""
SELECT {FIELDS_SQL}, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id
                               ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS rn
  FROM ({LANDED_TICKETS_SQL})
) WHERE rn = 1
"""

FIRST_LANDED_TICKETS_SQL = f"""
SELECT {FIELDS_SQL}, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id
                               ORDER BY landed_at, source_file, line_no) AS rn
  FROM ({LANDED_TICKETS_SQL})
) WHERE rn = 1
"""

_BASE = f"""
t AS ({CURRENT_TICKETS_SQL}),
team AS (SELECT line AS member FROM list_lines WHERE file_name = 'users.txt'),
excluded AS (SELECT line AS issue FROM list_lines WHERE file_name = 'issues.txt'),
links AS (
  SELECT CAST(trunc(ticket_ref) AS BIGINT) AS ticket_id, item_id AS change_id, status AS change_status, modified_at
  FROM change_items
  WHERE list_id = '{CHANGE_LIST_ID}' AND is_current = 1 AND ticket_ref IS NOT NULL
    AND CAST(trunc(ticket_ref) AS BIGINT) IN (SELECT ticket_id FROM t)
),
descriptions AS (SELECT ticket_id, text AS description FROM text_cache WHERE kind = 'description'),
resolutions AS (SELECT ticket_id, text AS resolution, resolved_on FROM text_cache WHERE kind = 'resolution'),
feedback AS (
  SELECT DISTINCT ON (report_file, row_no) report_file, row_no, CAST(ticket_id AS BIGINT) AS ticket_id,
         satisfaction, comment
  FROM report_feedback
  WHERE regexp_full_match(ticket_id, '[0-9]+')
    AND (coalesce(satisfaction <> '', false) OR coalesce(comment <> '', false))
),
first_text AS (
  SELECT kind, ticket_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, ticket_id ORDER BY seq) AS rn FROM text_cache
  ) WHERE rn = 1
),
team_scope AS (
  SELECT * FROM t
  WHERE requestor IN (SELECT member FROM team) OR owner IN (SELECT member FROM team)
     OR assigned_group = '{TEAM_GROUP}'
),
exception_scope AS (
  SELECT * FROM t
  WHERE requestor IN (SELECT member FROM team) AND issue_type IS NOT NULL
    AND issue_type NOT IN (SELECT issue FROM excluded)
)
"""

# The tables that reports join and their scopes, as common table expressions.
TICKET_SCOPES_SQL = _BASE

LAND_TICKET_EXPORTS_SQL = LANDED_TICKETS_SQL

TEAM_SCOPE_TICKETS_SQL = f"""WITH {_BASE}
SELECT ticket_id, requestor, owner, assigned_group FROM team_scope
"""

TEAM_SCOPE_TICKETS_FOLDED_SQL = f"""WITH {_BASE}
SELECT ticket_id, requestor, owner, assigned_group FROM t
WHERE lower(rtrim(requestor)) IN (SELECT lower(rtrim(member)) FROM team)
   OR lower(rtrim(owner)) IN (SELECT lower(rtrim(member)) FROM team)
   OR assigned_group = '{TEAM_GROUP}'
"""

EXCEPTION_SCOPE_TICKETS_SQL = f"""WITH {_BASE}
SELECT ticket_id, requestor, issue_type FROM exception_scope
"""

_DETAILS = """
SELECT s.ticket_id, s.ticket_type, l.change_id, d.description, s.issue_type, s.owner, s.priority,
       s.status, s.requestor, s.resolved_time, s.created_time, s.resolved_on, s.closed_time,
       r.resolution, f.satisfaction, f.comment
FROM {scope} s
LEFT JOIN links l ON l.ticket_id = s.ticket_id
LEFT JOIN descriptions d ON d.ticket_id = s.ticket_id
LEFT JOIN resolutions r ON r.ticket_id = s.ticket_id
LEFT JOIN feedback f ON f.ticket_id = s.ticket_id
"""

TICKET_DETAILS_SQL = f"WITH {_BASE}" + _DETAILS.format(scope="t")

REPORT_EXCEPTIONS_SQL = f"WITH {_BASE}" + _DETAILS.format(scope="exception_scope") + "ORDER BY s.ticket_id DESC"

REPORT_TEAM_SQL = f"""WITH {_BASE}
SELECT s.ticket_id, l.change_id, l.change_status, d.description, s.issue_type, s.owner, s.priority,
       s.status, s.requestor, s.resolved_time, s.created_time, s.resolved_on, s.closed_time, r.resolution
FROM team_scope s
LEFT JOIN links l ON l.ticket_id = s.ticket_id
LEFT JOIN descriptions d ON d.ticket_id = s.ticket_id
LEFT JOIN resolutions r ON r.ticket_id = s.ticket_id
LEFT JOIN feedback f ON f.ticket_id = s.ticket_id
ORDER BY s.ticket_id DESC
"""

_CLOSED = "coalesce(s.status IN ('Resolved', 'Closed'), false)"
_HOURS = ("CAST(CASE WHEN date_diff('second', s.created_time, s.resolved_on) < 0 "
          "THEN -((-date_diff('second', s.created_time, s.resolved_on)) // 3600) "
          "ELSE date_diff('second', s.created_time, s.resolved_on) // 3600 END AS BIGINT)")

_TICKET_FILE = f"""
SELECT s.ticket_id,
       coalesce(CAST(c.change_id AS VARCHAR), 'N/A') AS change_id,
       d.text AS description, s.issue_type, s.owner, s.priority, s.status, s.requestor,
       CASE WHEN {_CLOSED} THEN CAST({_HOURS} AS VARCHAR) || ' Hours' END AS completion_time,
       s.created_time, s.resolved_on, s.closed_time,
       CASE WHEN {_CLOSED} THEN r.text ELSE '' END AS resolution
FROM {{scope}} s
LEFT JOIN (SELECT ticket_id, text FROM first_text WHERE kind = 'description') d ON d.ticket_id = s.ticket_id
LEFT JOIN (SELECT ticket_id, text FROM first_text WHERE kind = 'resolution') r ON r.ticket_id = s.ticket_id
LEFT JOIN (SELECT ticket_id, min(change_id) AS change_id FROM links GROUP BY ticket_id) c ON c.ticket_id = s.ticket_id
ORDER BY s.ticket_id DESC
"""

REPORT_TICKET_FILE_TEAM_SQL = f"WITH {_BASE}" + _TICKET_FILE.format(scope="team_scope")

REPORT_TICKET_FILE_EXCEPTIONS_SQL = f"""WITH {_BASE},
kept_scope AS (
  SELECT * FROM t
  WHERE requestor IN (SELECT member FROM team)
    AND (issue_type IS NULL OR issue_type NOT IN (SELECT issue FROM excluded))
)""" + _TICKET_FILE.format(scope="kept_scope")

REPORT_HANDOFF_SQL = f"""WITH {_BASE}
SELECT s.ticket_id,
       coalesce(CAST(c.change_id AS VARCHAR), 'Unknown') AS change_id,
       d.text AS description, s.issue_type, s.owner, s.priority, s.status, s.requestor,
       '' AS completion_time, s.created_time, s.resolved_on, s.closed_time
FROM t s
LEFT JOIN (SELECT ticket_id, text FROM first_text WHERE kind = 'description') d ON d.ticket_id = s.ticket_id
LEFT JOIN (SELECT ticket_id, min(change_id) AS change_id FROM links GROUP BY ticket_id) c ON c.ticket_id = s.ticket_id
WHERE s.assigned_group = '{TEAM_GROUP}' AND s.ticket_type = 'Incident'
ORDER BY s.ticket_id DESC
"""


def _field(name: str, kind: str) -> str:
    if kind == "ts":
        text = f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
    elif kind == "str":
        text = f"replace(replace({name}, chr(13), ' '), chr(10), ' ')"
    else:
        text = f"CAST({name} AS VARCHAR)"
    return f"coalesce({text}, '')"


_HANDOFF_KINDS = [
    ("ticket_id", "num"), ("change_id", "str"), ("description", "str"), ("issue_type", "str"),
    ("owner", "str"), ("priority", "num"), ("status", "str"), ("requestor", "str"),
    ("completion_time", "str"), ("created_time", "ts"), ("resolved_on", "ts"), ("closed_time", "ts"),
]

EXPORT_REPORT_TILDE_FILE_SQL = f"""WITH h AS ({REPORT_HANDOFF_SQL})
SELECT CAST(1 AS BIGINT) AS line_no, '{"~".join(n for n, _ in _HANDOFF_KINDS)}' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY ticket_id DESC) AS BIGINT) AS line_no,
       {" || '~' || ".join(_field(n, k) for n, k in _HANDOFF_KINDS)} AS line
FROM h
"""

CHANGE_LINKS_FULL_REFRESH_SQL = f"""WITH {_BASE}
SELECT ticket_id, change_id, change_status FROM links
"""

CHANGE_LINKS_INCREMENTAL_SQL = f"""WITH {_BASE}
SELECT ticket_id, change_id, change_status FROM (
  SELECT *, min(CAST(modified_at AS DATE)) OVER (PARTITION BY ticket_id) AS first_day FROM links
) WHERE CAST(modified_at AS DATE) = first_day
"""

PRIMARY_CHANGE_PER_TICKET_SQL = f"""WITH {_BASE}
SELECT ticket_id, min(change_id) AS change_id FROM links GROUP BY ticket_id
"""

FEEDBACK_FROM_REPORTS_SQL = f"""WITH {_BASE}
SELECT report_file, row_no, ticket_id, satisfaction, comment FROM feedback
"""

FIRST_CACHED_TEXT_SQL = """
SELECT kind, ticket_id, text FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, ticket_id ORDER BY seq) AS rn FROM text_cache
) WHERE rn = 1
"""

RESOLUTION_IF_CLOSED_SQL = f"""WITH {_BASE}
SELECT s.ticket_id, s.status, CASE WHEN {_CLOSED} THEN r.text ELSE '' END AS resolution
FROM t s
LEFT JOIN (SELECT ticket_id, text FROM first_text WHERE kind = 'resolution') r ON r.ticket_id = s.ticket_id
"""

COMPLETION_HOURS_SQL = f"""WITH {_BASE}
SELECT s.ticket_id, s.status,
       CASE WHEN {_CLOSED} THEN {_HOURS} END AS completion_hours,
       CASE WHEN {_CLOSED} THEN CAST({_HOURS} AS VARCHAR) || ' Hours' END AS completion_label
FROM t s
"""

TICKET_WAREHOUSE_FULL_SYNC_SQL = CURRENT_TICKETS_SQL
TICKET_WAREHOUSE_INCREMENTAL_SYNC_SQL = FIRST_LANDED_TICKETS_SQL

DUPLICATE_TICKET_IDS_SQL = f"""
SELECT source_file, ticket_id, count(*) AS copies FROM ({LANDED_TICKETS_SQL})
GROUP BY source_file, ticket_id HAVING count(*) > 1
"""

COMPLETION_BY_PRIORITY_SQL = f"""WITH {_BASE},
hours AS (
  SELECT priority, {_HOURS} AS h FROM t s
  WHERE {_CLOSED} AND s.created_time IS NOT NULL AND s.resolved_on IS NOT NULL)
SELECT priority, count(*) AS tickets, min(h) AS min_hours, max(h) AS max_hours, avg(h) AS mean_hours
FROM hours GROUP BY priority
"""

REOPENED_TICKETS_SQL = f"""
WITH v AS (
  SELECT ticket_id, exported_at, coalesce(status IN ('Resolved', 'Closed'), false) AS closed,
         lag(coalesce(status IN ('Resolved', 'Closed'), false))
           OVER (PARTITION BY ticket_id ORDER BY exported_at, source_file, line_no) AS prev_closed
  FROM ({LANDED_TICKETS_SQL}))
SELECT ticket_id, count(*) AS reopen_count, max(exported_at) AS last_reopened_at
FROM v WHERE coalesce(prev_closed, false) AND NOT closed
GROUP BY ticket_id
"""
