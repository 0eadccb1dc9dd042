"""Reference SQL (DuckDB dialect) for the security jobs, over the landed tables as views.

Each constant states what a job in :mod:`opslens.plans.security` returns, written
independently of the DataFrame plan, so tests can compare the two.
"""

_BLOCK_FIELDS = [
    "rule_name", "event_time", "computer_name", "user_name", "process_name",
    "file_path", "policy_name", "file_hash", "publisher", "file_name",
    "description", "severity", "platform", "event_id",
]

_LANDED = """
landed AS (
  SELECT export_file, line_no, {nulled}
  FROM (SELECT DISTINCT ON (export_file, line_no) * FROM block_events)
  WHERE line_no <> 1 AND {present})
""".format(
    nulled=", ".join(f"nullif({f}, '') AS {f}" for f in _BLOCK_FIELDS),
    present=" AND ".join(f"{f} IS NOT NULL" for f in _BLOCK_FIELDS[:10]),
)

_SOURCES = """
parsed AS (
  SELECT line_no,
         regexp_extract(line, '^"(.*)","(.*)"$', 1) AS file_name,
         regexp_extract(line, '^"(.*)","(.*)"$', 2) AS source
  FROM (SELECT DISTINCT file_name AS f, line_no, line FROM list_lines) WHERE f = 'sources.txt' AND line_no > 1),
sources AS (
  SELECT file_name, arg_max(source, line_no) AS source FROM parsed WHERE file_name <> '' GROUP BY file_name)
"""

_REPORT = _LANDED + "," + _SOURCES + """,
report AS (
  SELECT coalesce(s.source, 'Unknown') AS source, {rest}, l.export_file, l.line_no
  FROM landed l LEFT JOIN sources s ON l.file_name = s.file_name)
""".format(rest=", ".join(f"l.{f}" for f in _BLOCK_FIELDS[1:]))

LAND_BLOCK_EXPORTS_SQL = "WITH " + _LANDED + "SELECT * FROM landed"

FILE_SOURCE_MAP_SQL = "WITH " + _SOURCES + "SELECT file_name, source FROM sources"

BLOCKED_FILES_REPORT_SQL = "WITH " + _REPORT + "SELECT * FROM report"

BLOCKS_BY_SOURCE_SQL = "WITH " + _REPORT + """
SELECT source, count(*) AS events, count(DISTINCT file_name) AS files, count(DISTINCT file_hash) AS hashes
FROM report GROUP BY source"""

_RATIOS = """
hash_pages AS (
  SELECT fetch_id, lookup_key AS file_hash, fetched_at, body,
         contains(body, 'This sample has not been seen before.') AS not_seen,
         strpos(body, '<td>Detection ratio:</td>') AS label_at
  FROM fetched_pages WHERE kind = 'hash' AND body IS NOT NULL AND body <> ''),
cells AS (
  SELECT *, substr(body, label_at + 25) AS after_label FROM hash_pages),
cells2 AS (
  SELECT *, CASE WHEN label_at > 0 AND regexp_matches(after_label, '>(.|\n)*</td>') THEN
              trim(split_part(substr(after_label, strpos(after_label, '>') + 1), '</td>', 1),
                   ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS cell
  FROM cells),
checked AS (
  SELECT *, NOT not_seen AND coalesce(length(cell) < 100 AND regexp_full_match(cell, '[0-9]+ / [0-9]+')
              AND greatest(TRY_CAST(split_part(cell, ' / ', 1) AS HUGEINT), TRY_CAST(split_part(cell, ' / ', 2) AS HUGEINT)) < 2**31, false) AS ok
  FROM cells2),
ratios AS (
  SELECT fetch_id, file_hash, fetched_at,
         CASE WHEN ok THEN TRY_CAST(split_part(cell, ' / ', 1) AS INTEGER) END AS positives,
         CASE WHEN ok THEN TRY_CAST(split_part(cell, ' / ', 2) AS INTEGER) END AS total,
         not_seen OR ok AS cacheable
  FROM checked)
"""

DETECTION_RATIOS_SQL = "WITH " + _RATIOS + "SELECT * FROM ratios"

_SCORES = _LANDED + "," + _RATIOS + """,
hashes AS (SELECT DISTINCT file_hash FROM landed WHERE file_hash IS NOT NULL),
scores AS (
  SELECT file_hash, arg_min(positives, (fetched_at, fetch_id)) AS positives,
         arg_min(total, (fetched_at, fetch_id)) AS total
  FROM ratios WHERE cacheable AND file_hash IN (SELECT file_hash FROM hashes) GROUP BY file_hash)
"""

UNSCORED_HASHES_SQL = "WITH " + _SCORES + """
SELECT file_hash FROM hashes WHERE file_hash NOT IN (SELECT file_hash FROM ratios WHERE cacheable)"""

HASH_REPUTATION_UPDATE_SQL = "WITH " + _SCORES + "SELECT file_hash, positives, total FROM scores"

MALICIOUS_BLOCKED_FILES_SQL = "WITH " + _SCORES + "," + _SOURCES + """,
report AS (
  SELECT coalesce(s.source, 'Unknown') AS source, l.*
  FROM landed l LEFT JOIN sources s ON l.file_name = s.file_name)
SELECT r.export_file, r.line_no, r.source, r.file_name, r.file_hash, r.computer_name, r.user_name,
       c.positives, c.total
FROM report r JOIN scores c ON r.file_hash = c.file_hash WHERE c.positives > 0"""

_FLAGGED = r"""
blocks AS (
  SELECT message_id,
         regexp_extract_all(body, '(?s)== SUSPECT LINKS ==(.*?)== END LINKS ==', 1) AS bl
  FROM alert_mails),
numbered AS (
  SELECT message_id, generate_subscripts(bl, 1) AS block_no, unnest(bl) AS block FROM blocks),
tokens AS (
  SELECT message_id, block_no,
         list_filter(regexp_split_to_array(block, '[ \t\r\n]+'), lambda t: t <> '') AS tl
  FROM numbered),
flagged AS (
  SELECT message_id, CAST(block_no AS INTEGER) AS block_no,
         CAST(generate_subscripts(tl, 1) AS INTEGER) AS token_no, unnest(tl) AS url
  FROM tokens)
"""

FLAGGED_URLS_SQL = "WITH " + _FLAGGED + "SELECT message_id, block_no, token_no, url FROM flagged"

DISTINCT_FLAGGED_URLS_SQL = "WITH " + _FLAGGED + "SELECT DISTINCT url FROM flagged"

URL_LOOKUP_REQUESTS_SQL = "WITH " + _FLAGGED + """
SELECT url, 'https://lookup.example/v1/check?url=' || replace(url_encode(url), '~', '%7E') AS request_url
FROM (SELECT DISTINCT url FROM flagged)"""

_VERDICT = """CASE http_status WHEN 200 THEN 'Malicious' WHEN 204 THEN 'Good' WHEN 400 THEN 'Invalid'
  WHEN 401 THEN 'Key failure' WHEN 503 THEN 'Limit reached' ELSE 'Unknown' END"""

URL_VERDICTS_SQL = f"""
SELECT fetch_id, lookup_key AS url, http_status, {_VERDICT} AS verdict FROM fetched_pages WHERE kind = 'url'"""

_TRIAGE = _FLAGGED + f""",
latest AS (
  SELECT lookup_key AS url, arg_max({_VERDICT}, (fetched_at, fetch_id)) AS verdict
  FROM fetched_pages WHERE kind = 'url' GROUP BY lookup_key),
triage AS (
  SELECT u.url, l.verdict FROM (SELECT DISTINCT url FROM flagged) u LEFT JOIN latest l ON u.url = l.url)
"""

URL_TRIAGE_SQL = "WITH " + _TRIAGE + "SELECT url, verdict FROM triage"

MAIL_URL_VERDICTS_SQL = "WITH " + _TRIAGE + """
SELECT f.message_id, f.url, t.verdict
FROM (SELECT DISTINCT message_id, url FROM flagged) f JOIN triage t ON f.url = t.url"""

BLOCKS_BY_COMPUTER_SQL = "WITH " + _SCORES + """
SELECT l.computer_name, count(*) AS events, count(DISTINCT l.file_hash) AS hashes,
       count(DISTINCT CASE WHEN c.positives > 0 THEN l.file_hash END) AS flagged_hashes
FROM landed l LEFT JOIN scores c ON l.file_hash = c.file_hash
GROUP BY l.computer_name"""

# Every event begins a window, in which the computers of all later events within 24 hours are counted.
FILE_OUTBREAKS_SQL = "WITH " + _SCORES + r""",
seen AS (
  SELECT DISTINCT file_hash, upper(computer_name) AS computer, try_strptime(event_time, '%m/%d/%Y %H:%M:%S') AS seen_at
  FROM landed WHERE file_hash IS NOT NULL AND computer_name IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
events AS (SELECT * FROM seen WHERE seen_at IS NOT NULL),
windows AS (
  SELECT s.file_hash, s.seen_at, count(DISTINCT e.computer) AS computers
  FROM (SELECT DISTINCT file_hash, seen_at FROM events) s
  JOIN events e ON e.file_hash = s.file_hash AND e.seen_at >= s.seen_at AND e.seen_at < s.seen_at + INTERVAL 24 HOUR GROUP BY ALL),
peaks AS (
  SELECT DISTINCT ON (file_hash) file_hash, computers AS peak_computers, seen_at AS peak_start FROM windows
  ORDER BY file_hash, computers DESC, seen_at)
SELECT file_hash, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(DISTINCT computer) AS computers,
       any_value(peak_computers) AS peak_computers, any_value(peak_start) AS peak_start, any_value(positives) AS positives
FROM events JOIN peaks USING (file_hash) LEFT JOIN scores USING (file_hash) GROUP BY file_hash
"""

SOURCE_SUGGESTIONS_SQL = "WITH " + _LANDED + "," + _SOURCES + """,
unmapped AS (SELECT * FROM landed WHERE file_name IS NOT NULL AND file_name NOT IN (SELECT file_name FROM sources)),
votes AS (
  SELECT u.file_name, s.source, count(*) AS votes
  FROM (SELECT DISTINCT file_name, file_hash FROM unmapped) u
  JOIN landed l ON l.file_hash = u.file_hash JOIN sources s ON s.file_name = l.file_name GROUP BY ALL),
best AS (SELECT DISTINCT ON (file_name) * FROM votes ORDER BY file_name, votes DESC, source)
SELECT u.file_name, count(*) AS events, count(DISTINCT u.file_hash) AS hashes,
       any_value(b.source) AS suggested_source, coalesce(any_value(b.votes), 0) AS votes
FROM unmapped u LEFT JOIN best b ON b.file_name = u.file_name
GROUP BY u.file_name ORDER BY events DESC, u.file_name"""
