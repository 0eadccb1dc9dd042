"""Reference SQL (DuckDB dialect) for the suggested resolutions: every pair of titles is compared."""

from opslens.plans.tickets_sql import CURRENT_TICKETS_SQL

RESOLUTION_SUGGESTIONS_SQL = rf"""
WITH t AS (SELECT * FROM ({CURRENT_TICKETS_SQL}) WHERE ticket_id IS NOT NULL),
titled AS (
  SELECT ticket_id, resolved_on, coalesce(status IN ('Resolved', 'Closed'), false) AS closed,
         list_sort(list_distinct(list_filter(string_split_regex(lower(title), '[ \t\r\n]+'), lambda w: w <> ''))) AS words
  FROM t WHERE title IS NOT NULL),
texts AS (SELECT ticket_id, arg_min(coalesce(text, ''), seq) AS text FROM text_cache WHERE kind = 'resolution' GROUP BY ticket_id),
solved AS (SELECT * FROM titled JOIN texts USING (ticket_id) WHERE closed AND text <> '' AND len(words) > 0),
asked AS (SELECT DISTINCT words FROM titled WHERE NOT closed AND len(words) > 0),
known AS (SELECT DISTINCT words FROM solved),
pairs AS (
  SELECT asked.words, known.words AS known_words, len(list_intersect(asked.words, known.words)) AS common FROM asked, known),
alike AS (
  SELECT *, common / (len(words) + len(known_words) - common) AS similarity FROM pairs
  WHERE common / (len(words) + len(known_words) - common) >= 0.75),
ranked AS (
  SELECT alike.words, solved.ticket_id AS solved_ticket_id, similarity, text,
         row_number() OVER (PARTITION BY alike.words
                            ORDER BY similarity DESC, resolved_on DESC NULLS LAST, solved.ticket_id DESC) AS position
  FROM alike JOIN solved ON solved.words = known_words)
SELECT ticket_id, CAST(position AS INTEGER) AS position, solved_ticket_id, similarity, text AS resolution
FROM titled JOIN ranked USING (words) WHERE NOT closed AND position <= 3
"""
