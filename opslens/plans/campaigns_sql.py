"""Reference SQL (DuckDB dialect) for alert campaigns: for every mail all mails within reach, over the landed tables as views."""

from opslens.plans.security_sql import MAIL_URL_VERDICTS_SQL

ALERT_CAMPAIGNS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT message_id, url FROM ({MAIL_URL_VERDICTS_SQL}) WHERE verdict = 'Malicious'),
pairs AS MATERIALIZED (SELECT DISTINCT a.message_id, b.message_id AS other FROM links a JOIN links b USING (url)),
reach AS (
  SELECT message_id, other FROM pairs
  UNION
  SELECT r.message_id, p.other FROM reach r JOIN pairs p ON p.message_id = r.other),
members AS (SELECT message_id, min(other) AS campaign_id FROM reach GROUP BY message_id),
campaigns AS (
  SELECT campaign_id, count(DISTINCT message_id) AS mails, count(DISTINCT url) AS urls,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM members JOIN links USING (message_id) JOIN alert_mails USING (message_id) GROUP BY campaign_id)
SELECT message_id, campaign_id, mails, urls, first_received, last_received FROM members JOIN campaigns USING (campaign_id)
"""
