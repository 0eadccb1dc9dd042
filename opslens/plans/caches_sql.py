"""Reference SQL (DuckDB dialect) for the lookup and ticket-cache jobs."""

from opslens.plans.tickets_sql import _BASE

# Per (kind, lookup_key): the first good answer among the first three fetches.
LOOKUP_WITH_RETRY_SQL = """
WITH considered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, lookup_key ORDER BY fetched_at, fetch_id) AS rn
    FROM fetched_pages WHERE kind IN ('ticket', 'hash')
  ) WHERE rn <= 3
),
per_key AS (
  SELECT kind, lookup_key, count(*) AS considered,
         min(rn) FILTER (WHERE http_status = 200 AND body <> '') AS chosen
  FROM considered GROUP BY kind, lookup_key
)
SELECT p.kind, p.lookup_key, CAST(coalesce(p.chosen, p.considered) AS INTEGER) AS attempts,
       c.http_status, c.body, p.chosen IS NOT NULL AS answered
FROM per_key p
LEFT JOIN considered c ON c.kind = p.kind AND c.lookup_key = p.lookup_key AND c.rn = p.chosen
"""

_ANSWERED_TICKETS = f"""
answered AS (
  SELECT lookup_key, body FROM ({LOOKUP_WITH_RETRY_SQL}) WHERE kind = 'ticket' AND answered
)
"""


def _section(marker: str, labels: bool) -> str:
    pos = f"instr(body, '{marker}')"
    rest = f"substr(body, {pos} + {len(marker)})"
    sliced = (f"CASE WHEN {pos} > 0 THEN CASE WHEN instr({rest}, '</tr>') > 0 "
              f"THEN substr({rest}, 1, instr({rest}, '</tr>') - 1) END END")
    text = f"regexp_replace(replace({sliced}, '&nbsp;', ' '), '<[^>]*>', ' ', 'g')"
    text = f"replace({text}, chr(13) || chr(10), ' ')"
    if labels:
        text = f"replace(replace({text}, 'Problem Description:', ' '), 'Problem:', ' ')"
    return f"nullif(trim({text}, ' ' || chr(9) || chr(13) || chr(10)), '')"


TICKET_DESCRIPTIONS_FROM_PAGES_SQL = f"""WITH {_ANSWERED_TICKETS}
SELECT TRY_CAST(lookup_key AS BIGINT) AS ticket_id,
       coalesce({_section('<td id="fld_description">', True)}, {_section('<td id="fld_summary">', True)})
         AS description
FROM answered
"""

TICKET_RESOLUTIONS_FROM_PAGES_SQL = f"""WITH {_ANSWERED_TICKETS}
SELECT TRY_CAST(lookup_key AS BIGINT) AS ticket_id, {_section('<td id="fld_resolution">', False)} AS resolution
FROM answered
"""

_CACHE_BASE = f"""WITH {_BASE},
page_descriptions AS ({TICKET_DESCRIPTIONS_FROM_PAGES_SQL}),
page_resolutions AS ({TICKET_RESOLUTIONS_FROM_PAGES_SQL}),
worklist AS (
  SELECT ticket_id FROM team_scope
  WHERE ticket_id NOT IN (SELECT ticket_id FROM text_cache WHERE kind = 'description')
),
stale AS (
  SELECT DISTINCT s.ticket_id FROM team_scope s
  LEFT JOIN text_cache c ON c.ticket_id = s.ticket_id AND c.kind = 'resolution'
  WHERE s.resolved_on IS NULL
     OR (s.resolved_on IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM text_cache x WHERE x.kind = 'resolution' AND x.ticket_id = s.ticket_id))
     OR (c.resolved_on IS NOT NULL AND c.resolved_on <> s.resolved_on)
)
"""

DESCRIPTION_WORKLIST_SQL = _CACHE_BASE + "SELECT ticket_id FROM worklist"

DESCRIPTION_CACHE_FILL_SQL = _CACHE_BASE + """
SELECT w.ticket_id, d.description FROM worklist w
JOIN page_descriptions d ON d.ticket_id = w.ticket_id
WHERE d.description IS NOT NULL
"""

STALE_RESOLUTION_KEYS_SQL = _CACHE_BASE + "SELECT ticket_id FROM stale"

RESOLUTION_WORKLIST_SQL = _CACHE_BASE + """
SELECT DISTINCT s.ticket_id, s.resolved_on FROM team_scope s
WHERE s.resolved_on IS NOT NULL AND (
  NOT EXISTS (SELECT 1 FROM text_cache x WHERE x.kind = 'resolution' AND x.ticket_id = s.ticket_id)
  OR EXISTS (SELECT 1 FROM text_cache x WHERE x.kind = 'resolution' AND x.ticket_id = s.ticket_id
             AND x.resolved_on IS NOT NULL AND x.resolved_on <> s.resolved_on))
"""

RESOLUTION_CACHE_REFRESH_SQL = _CACHE_BASE + """,
kept AS (
  SELECT ticket_id, text AS resolution, resolved_on FROM text_cache
  WHERE kind = 'resolution' AND ticket_id NOT IN (SELECT ticket_id FROM stale)
)
SELECT * FROM kept
UNION ALL
SELECT s.ticket_id, r.resolution, s.resolved_on FROM team_scope s
JOIN page_resolutions r ON r.ticket_id = s.ticket_id
WHERE s.resolved_on IS NOT NULL AND r.resolution IS NOT NULL
  AND s.ticket_id NOT IN (SELECT ticket_id FROM kept)
"""
