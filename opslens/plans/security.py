"""Endpoint security: blocked-file attribution, hash reputation and URL triage.

Blocked-file events are attributed to a product through the file-name map, a small
table bounded by its list file; the planner broadcasts it only when its measured
size is under the broadcast threshold, so the frequently blocked file name (a hot
key) never lands on one reducer. Reputation answers come from the fetch log: each
hash or URL is looked up once, and "not found" answers are cached like scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from opslens.config import DEFAULT_SITE, Site
from opslens.functions.cleaning import as_timestamp, blank_to_null, strict_datetime
from opslens.functions.text import marked_blocks, percent_encode, split_tokens
from opslens.operators.keyed import one_per_key, pick_per_key
from opslens.operators.lookup import fetch_missing
from opslens.schemas import BLOCK_FIELDS, BLOCK_REQUIRED_WIDTH
from opslens.session import run_folder
from opslens.sources.store import BatchLog
from opslens.sources.tables import OpsTables

# Answer of the reputation page for a sample it has never seen.
NOT_SEEN_PHRASE = "This sample has not been seen before."
# Label cell preceding the detection-ratio cell on the reputation page.
RATIO_LABEL = "<td>Detection ratio:</td>"
RATIO_CELL_END = "</td>"
MAX_RATIO_CELL = 100
# Markers that delimit the list of suspect links in a gateway alert mail.
LINKS_START = "== SUSPECT LINKS =="
LINKS_END = "== END LINKS =="
# Verdict for each status code of the URL reputation service.
URL_VERDICTS = {200: "Malicious", 204: "Good", 400: "Invalid", 401: "Key failure", 503: "Limit reached"}
UNKNOWN_VERDICT = "Unknown"
UNKNOWN_SOURCE = "Unknown"

SCORE_SCHEMA = StructType(
    [StructField("file_hash", StringType()), StructField("positives", IntegerType()),
     StructField("total", IntegerType())]
)
REPORT_COLUMNS = ["source"] + BLOCK_FIELDS[1:] + ["export_file", "line_no"]


# ---------------------------------------------------------------------------
# Blocked files


def valid_blocks(events: DataFrame) -> DataFrame:
    """Valid block lines, copies included: no header, first ten fields present, '' turned into NULL."""
    present = F.greatest(*[F.col(f).isNull() for f in BLOCK_FIELDS[:BLOCK_REQUIRED_WIDTH]]) == F.lit(False)
    return events.where((F.col("line_no") != F.lit(1)) & present).select(
        "export_file", "line_no", *[blank_to_null(f, ("",)).alias(f) for f in BLOCK_FIELDS]
    )


def land_block_exports(events: DataFrame) -> DataFrame:
    """Valid block lines, each once however often its file was delivered."""
    return one_per_key(valid_blocks(events), ["export_file", "line_no"])


def file_source_map(lines: DataFrame) -> DataFrame:
    """File name to product label; the last line for a name wins, empty names dropped.

    ``lines`` are ``(line_no, line)`` of the sources list, line 1 being its header.
    Each line is a CSV record of two quoted fields.
    """
    parsed = lines.where(F.col("line_no") > F.lit(1)).select(
        "line_no", F.from_csv("line", "file_name STRING, source STRING").alias("r")
    ).select("line_no", "r.file_name", "r.source")
    named = parsed.where(F.coalesce(F.col("file_name") != F.lit(""), F.lit(False)))
    return pick_per_key(named, ["file_name"], [F.col("line_no").desc()]).select("file_name", "source")


def attribute_blocks(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Replace each block row's first field by its product label (exact name match)."""
    return (
        blocks.join(sources, "file_name", "left")
        .withColumn("source", F.coalesce(F.col("source"), F.lit(UNKNOWN_SOURCE)))
        .select(*REPORT_COLUMNS)
    )


def blocks_by_source(report: DataFrame) -> DataFrame:
    """Events, distinct file names and distinct hashes per product."""
    return report.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("file_hash").alias("hashes"),
    )


def approx_hashes_by_source(report: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimate of distinct hashes per product by HyperLogLog sketches: fixed-size state
    per group, merged map-side, however many events a product has.

    Small counts are exact, since a sketch keeps a plain list first; 2**14 buckets keep three
    standard errors within 3% for large ones.
    """
    sketch = F.hll_sketch_agg("file_hash", F.lit(log_buckets))
    return report.groupBy("source").agg(F.hll_sketch_estimate(sketch).alias("approx_hashes"))


def source_suggestions(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Blocked files that the product map lacks, each with the product that its contents are known under: ``file_name, events,
    hashes, suggested_source, votes``, most blocked first.

    Every event of a mapped file with one of the file's hashes is a vote for that file's product; ties go to the first
    product by name. Events are counted per name and hash, and votes per hash and product, before the two meet, so neither a file
    that is blocked very often nor a widespread hash multiplies rows. A product without a name gets no votes.
    """
    counted = blocks.where(F.col("file_name").isNotNull()).groupBy("file_name", "file_hash").agg(F.count(F.lit(1)).alias("events"))
    unmapped = counted.join(sources.select("file_name"), "file_name", "left_anti")
    known = (
        counted.join(sources.where(F.col("source").isNotNull()), "file_name")
        .groupBy("file_hash", "source").agg(F.sum("events").alias("votes"))
    )
    votes = unmapped.select("file_name", "file_hash").join(known, "file_hash").groupBy("file_name", "source").agg(F.sum("votes").alias("votes"))
    best = pick_per_key(votes, ["file_name"], [F.col("votes").desc(), F.col("source").asc()])
    files = unmapped.groupBy("file_name").agg(F.sum("events").alias("events"), F.count("file_hash").alias("hashes"))
    return files.join(best, "file_name", "left").select(
        "file_name", "events", "hashes", F.col("source").alias("suggested_source"), F.coalesce("votes", F.lit(0)).alias("votes"),
    ).orderBy(F.col("events").desc(), "file_name")


def export_dates(report: DataFrame) -> DataFrame:
    """The report with the export date taken from the file name (yyyyMMdd)."""
    digits = F.regexp_extract("export_file", r"([0-9]{8})", 1)
    return report.withColumn("run_date", F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd"))


def publish_blocked_files(report: DataFrame, root: str) -> None:
    """Write the report as one partition per export date; a rerun replaces only the
    dates it carries (dynamic partition overwrite)."""
    (
        export_dates(report).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(root)
    )


# ---------------------------------------------------------------------------
# Hash reputation


def detection_ratios(pages: DataFrame) -> DataFrame:
    """Parse each non-empty hash page into positives, total and whether it may be cached.

    "Not seen" pages give NULL counts and are cacheable. Pages without the ratio cell,
    with a cell that does not end or has 100 or more characters, or not of the form
    ``<int> / <int>`` give NULL counts and are not cacheable.
    """
    body = F.col("body")
    not_seen = F.instr(body, NOT_SEEN_PHRASE) > 0
    label_at = F.instr(body, RATIO_LABEL)
    after_label = F.substr(body, label_at + F.lit(len(RATIO_LABEL)))
    gt_at = F.instr(after_label, ">")
    rest = F.substr(after_label, gt_at + F.lit(1))
    cell = F.btrim(F.substring_index(rest, RATIO_CELL_END, 1), F.lit(" \t\r\n\f\u000b"))
    cell = F.when((label_at > 0) & (gt_at > 0) & (F.instr(rest, RATIO_CELL_END) > 0), cell)
    well_formed = (F.length(cell) < F.lit(MAX_RATIO_CELL)) & cell.rlike(r"\A[0-9]+ / [0-9]+\z")
    positives, total = (F.split_part(cell, F.lit(" / "), F.lit(k)).try_cast("int") for k in (1, 2))
    ok = F.coalesce(well_formed & positives.isNotNull() & total.isNotNull(), F.lit(False)) & ~not_seen
    return pages.where(
        (F.col("kind") == F.lit("hash")) & F.coalesce(body != F.lit(""), F.lit(False))
    ).select(
        "fetch_id",
        F.col("lookup_key").alias("file_hash"),
        as_timestamp("fetched_at").alias("fetched_at"),
        F.when(ok, positives).alias("positives"),
        F.when(ok, total).alias("total"),
        (not_seen | ok).alias("cacheable"),
    )


def blocked_hashes(blocks: DataFrame) -> DataFrame:
    """Distinct non-NULL hashes of block rows (partial aggregation before the shuffle)."""
    return blocks.select("file_hash").where(F.col("file_hash").isNotNull()).distinct()


def unscored_hashes(blocks: DataFrame, ratios: DataFrame) -> DataFrame:
    """Blocked hashes with no cacheable answer yet: the lookup work list."""
    scored = ratios.where("cacheable").select("file_hash")
    return blocked_hashes(blocks).join(scored, "file_hash", "left_anti")


def hash_scores(blocks: DataFrame, ratios: DataFrame) -> DataFrame:
    """Per blocked hash with a cacheable answer, the earliest such answer's counts.

    Answers are first restricted to the blocked hashes (a semi join), so only the
    answers that matter are ranked.
    """
    wanted = ratios.where("cacheable").join(blocked_hashes(blocks), "file_hash", "left_semi")
    return pick_per_key(wanted, ["file_hash"], [F.col("fetched_at").asc(), F.col("fetch_id").asc()]).select(
        "file_hash", "positives", "total"
    )


def malicious_blocks(report: DataFrame, scores: DataFrame) -> DataFrame:
    """Block rows whose hash at least one engine flags.

    The flagged-score side is filtered first; a frequently blocked hash is split
    across tasks by AQE's skew-join handling when the join is not broadcast.
    """
    flagged = scores.where(F.col("positives") > F.lit(0))
    return report.join(flagged, "file_hash", "inner").select(
        "export_file", "line_no", "source", "file_name", "file_hash", "computer_name", "user_name",
        "positives", "total",
    )


def blocks_by_computer(report: DataFrame, scores: DataFrame) -> DataFrame:
    """Per computer: blocked events, distinct hashes, and distinct hashes at least one
    engine flags. Scores are one row per hash; the join is on the hash, which AQE
    broadcasts or splits when one hash is blocked very often."""
    flagged = scores.where(F.col("positives") > F.lit(0)).select("file_hash", F.lit(True).alias("_flagged"))
    joined = report.select("computer_name", "file_hash").join(flagged, "file_hash", "left")
    return joined.groupBy("computer_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("file_hash").alias("hashes"),
        F.count_distinct(F.when(F.col("_flagged"), F.col("file_hash"))).alias("flagged_hashes"),
    )


def block_time(event_time: Column) -> Column:
    """A valid 'MM/dd/yyyy HH:mm:ss' text as timestamp_ntz, else NULL."""
    parts = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9:]{8})\z"
    return F.when(event_time.rlike(parts), strict_datetime(F.regexp_replace(event_time, parts, "$3-$1-$2 $4")))


def file_outbreaks(blocks: DataFrame, scores: DataFrame) -> DataFrame:
    """How fast each blocked file spread: ``file_hash, first_seen, last_seen, computers, peak_computers, peak_start, positives``.

    ``peak_computers`` is the greatest number of computers that blocked the file within 24 hours from one of its events,
    and ``peak_start`` the first event from which that many did. Rows without a hash, a computer or a valid time don't count.

    A computer counts for a window that starts at t if it has an event in [t, t + 24 hours), so for all t in a span that
    ends at the event. Its spans are cut at its own event before, so that they never overlap. Computers in a window are
    then spans around its start: a running total of beginning and ending spans. Spans are cut at midnight as well, which
    lets each day of a file be totalled on its own, over at most one row per second.
    """
    day = 24 * 3600
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    events = blocks.select(
        "file_hash", F.upper("computer_name").alias("computer"),
        F.timestamp_diff("SECOND", origin, block_time(F.col("event_time"))).alias("at"),
    ).dropna().distinct()
    before = F.lag("at").over(Window.partitionBy("file_hash", "computer").orderBy("at"))
    spans = events.withColumn("before", before).select(
        "file_hash", "at", F.col("before").isNull().cast("int").alias("new"), F.greatest(F.col("at") - day, "before").alias("after"))
    last_day = F.floor(F.col("at") / day)
    days = F.sequence(F.floor((F.col("after") + 1) / day), last_day)
    begins = F.transform(days, lambda d: F.struct(
        d.alias("day"), F.greatest(F.col("after"), d * day - 1).alias("at"), F.lit(1).alias("change"), F.lit(0).alias("new"), F.lit(False).alias("event")))
    ends = F.struct(last_day.alias("day"), F.col("at"), F.lit(-1).alias("change"), F.col("new"), F.lit(True).alias("event"))
    steps = spans.select("file_hash", F.explode(F.concat(begins, F.array(ends))).alias("step")).select("file_hash", "step.*")
    seconds = steps.groupBy("file_hash", "day", "at").agg(
        F.sum("change").alias("change"), F.sum("new").alias("new"), F.max("event").alias("event"))
    earlier = Window.partitionBy("file_hash", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    windows = seconds.withColumn("computers", F.sum("change").over(earlier)).where("event")
    peaks = windows.groupBy("file_hash").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("new").alias("computers"),
        F.max(F.struct("computers", (-F.col("at")).alias("before"))).alias("peak"))

    def moment(seconds: Column) -> Column:
        return F.timestamp_add("SECOND", seconds, origin)

    return peaks.join(scores.select("file_hash", "positives"), "file_hash", "left").select(
        "file_hash", moment(F.col("first")).alias("first_seen"), moment(F.col("last")).alias("last_seen"), "computers",
        F.col("peak.computers").alias("peak_computers"), moment(-F.col("peak.before")).alias("peak_start"), "positives",
    )


# ---------------------------------------------------------------------------
# URL triage


def flagged_urls(mails: DataFrame, start: str = LINKS_START, end: str = LINKS_END) -> DataFrame:
    """Every URL token of every link block: (message_id, block_no, token_no, url)."""
    blocks = mails.select("message_id", F.posexplode(marked_blocks("body", start, end)).alias("b", "block"))
    tokens = blocks.select(
        "message_id", (F.col("b") + 1).cast("int").alias("block_no"),
        F.posexplode(split_tokens("block")).alias("t", "url"),
    )
    return tokens.select("message_id", "block_no", (F.col("t") + 1).cast("int").alias("token_no"), "url")


def distinct_urls(flagged: DataFrame) -> DataFrame:
    return flagged.select("url").distinct()


def url_requests(urls: DataFrame, prefix: str) -> DataFrame:
    """One lookup request per URL, the URL percent-encoded."""
    return urls.select("url", F.concat(F.lit(prefix), percent_encode("url")).alias("request_url"))


def verdict_of(status) -> F.Column:
    expr = None
    for code, verdict in URL_VERDICTS.items():
        expr = (F.when(status == F.lit(code), F.lit(verdict)) if expr is None
                else expr.when(status == F.lit(code), F.lit(verdict)))
    return expr.otherwise(F.lit(UNKNOWN_VERDICT))


def url_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict of every URL lookup in the fetch log."""
    return pages.where(F.col("kind") == F.lit("url")).select(
        "fetch_id", F.col("lookup_key").alias("url"), "http_status",
        verdict_of(F.col("http_status")).alias("verdict"),
    )


def latest_verdicts(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Per URL (of ``urls`` when given), the verdict of its latest lookup."""
    fetches = pages.where(F.col("kind") == F.lit("url")).select(
        "fetch_id", F.col("lookup_key").alias("url"), "fetched_at", verdict_of(F.col("http_status")).alias("verdict")
    )
    if urls is not None:
        fetches = fetches.join(urls.select("url"), "url", "left_semi")
    return pick_per_key(fetches, ["url"], [F.col("fetched_at").desc(), F.col("fetch_id").desc()]).select(
        "url", "verdict"
    )


def triage(urls: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each distinct URL with its latest verdict, NULL when never looked up."""
    return urls.join(verdicts, "url", "left").select("url", "verdict")


def mail_verdicts(flagged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per mail, each URL it lists once, with the URL's verdict."""
    return flagged.select("message_id", "url").distinct().join(verdicts, "url", "left").select(
        "message_id", "url", "verdict"
    )


# ---------------------------------------------------------------------------
# Live lookups


def score_new_hashes(blocks: DataFrame, stored: DataFrame, fetch, max_attempts: int = 3,
                     partitions: int = 8) -> DataFrame:
    """The score table after looking up every blocked hash it lacks.

    Only distinct unscored hashes reach ``fetch`` (executor-side, bounded retries and
    concurrency). Answers parse as on the reputation page; "not found" is stored like
    a score, failed or unreadable answers are not, so they are tried on the next run.
    Store the result before reading it again: every action would repeat the lookups.
    """
    todo = blocked_hashes(blocks).join(stored.select("file_hash"), "file_hash", "left_anti")
    answers = fetch_missing(todo, fetch, max_attempts, partitions)
    pages = answers.select(
        F.lit(0).cast("long").alias("fetch_id"), F.lit("hash").alias("kind"), "lookup_key",
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "http_status", "body",
    ).where(F.col("http_status") == F.lit(200))
    new = detection_ratios(pages).where("cacheable").select("file_hash", "positives", "total")
    return stored.select("file_hash", "positives", "total").unionByName(new)


def triage_urls_live(mails: DataFrame, fetch, prefix: str, max_attempts: int = 1, partitions: int = 8,
                     ) -> DataFrame:
    """``(url, verdict)`` for every distinct flagged URL, looked up once each.

    ``fetch(request_url) -> (status, body)`` calls the reputation service; the
    verdict follows the status code.
    """
    requests = url_requests(distinct_urls(flagged_urls(mails)), prefix)
    answers = fetch_missing(requests.select("request_url"), fetch, max_attempts, partitions)
    return requests.join(answers, requests.request_url == answers.lookup_key, "left").select(
        "url", verdict_of(F.col("http_status")).alias("verdict")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables


def land_block_exports_job(spark, root):
    """Valid blocked-file export lines."""
    return land_block_exports(OpsTables(spark, root).block_events)


def file_source_map_job(spark, root, site: Site = DEFAULT_SITE):
    """File name to product label map."""
    return file_source_map(OpsTables(spark, root).list_file(site.sources_file))


def blocked_files_report_job(spark, root, site: Site = DEFAULT_SITE):
    """Every valid block event attributed to its product."""
    tables = OpsTables(spark, root)
    return attribute_blocks(land_block_exports(tables.block_events),
                            file_source_map(tables.list_file(site.sources_file)))


def source_suggestions_job(spark, root, site: Site = DEFAULT_SITE):
    """Products suggested for the blocked files that the product map lacks."""
    tables = OpsTables(spark, root)
    return source_suggestions(land_block_exports(tables.block_events), file_source_map(tables.list_file(site.sources_file)))


def blocks_by_source_job(spark, root):
    """Events, files and hashes per product."""
    return blocks_by_source(blocked_files_report_job(spark, root))


def approx_hashes_by_source_job(spark, root):
    """Approximate distinct hashes per product (a repeated line changes no distinct count)."""
    tables = OpsTables(spark, root)
    sources = file_source_map(tables.list_file(DEFAULT_SITE.sources_file))
    return approx_hashes_by_source(attribute_blocks(valid_blocks(tables.block_events), sources))


def detection_ratios_job(spark, root):
    """Parsed reputation answers of every hash fetch."""
    return detection_ratios(OpsTables(spark, root).fetched_pages)


def unscored_hashes_job(spark, root):
    """Blocked hashes still lacking a cacheable reputation answer."""
    tables = OpsTables(spark, root)
    return unscored_hashes(valid_blocks(tables.block_events), detection_ratios(tables.fetched_pages))


def hash_scores_job(spark, root):
    """The score of every blocked hash with a usable answer."""
    tables = OpsTables(spark, root)
    return hash_scores(valid_blocks(tables.block_events), detection_ratios(tables.fetched_pages))


def hash_score_update_job(spark, root, folder: str | None = None):
    """Append the scores that the table in ``folder`` (a new one by default) lacks; the whole table.

    A hash without a usable answer gets no row and is tried again by the next run.
    """
    tables = OpsTables(spark, root)
    log = BatchLog(spark, folder or run_folder(spark, "hash-scores"), SCORE_SCHEMA)
    unscored = blocked_hashes(valid_blocks(tables.block_events)).join(
        log.read().select("file_hash"), "file_hash", "left_anti")
    log.write(hash_scores(unscored, detection_ratios(tables.fetched_pages)), log.next_batch())
    return log.read()


def malicious_blocks_job(spark, root):
    """Block events whose hash is flagged by at least one engine."""
    return malicious_blocks(blocked_files_report_job(spark, root), hash_scores_job(spark, root))


def blocks_by_computer_job(spark, root):
    """Blocked events and flagged hashes per computer."""
    return blocks_by_computer(blocked_files_report_job(spark, root), hash_scores_job(spark, root))


def file_outbreaks_job(spark, root):
    """The spread of every blocked file (a repeated line changes nothing)."""
    return file_outbreaks(valid_blocks(OpsTables(spark, root).block_events), hash_scores_job(spark, root))


def flagged_urls_job(spark, root):
    """URL tokens listed in alert mails."""
    return flagged_urls(OpsTables(spark, root).alert_mails)


def distinct_urls_job(spark, root):
    """Distinct flagged URLs."""
    return distinct_urls(flagged_urls_job(spark, root))


def url_requests_job(spark, root, site: Site = DEFAULT_SITE):
    """One reputation lookup request per distinct flagged URL."""
    return url_requests(distinct_urls_job(spark, root), site.url_lookup_prefix)


def url_verdicts_job(spark, root):
    """Verdict of every URL lookup."""
    return url_verdicts(OpsTables(spark, root).fetched_pages)


def url_triage_job(spark, root):
    """Each distinct flagged URL with its latest verdict."""
    tables = OpsTables(spark, root)
    return triage(distinct_urls(flagged_urls(tables.alert_mails)), latest_verdicts(tables.fetched_pages))


def mail_verdicts_job(spark, root):
    """Per alert mail, its URLs with their verdicts."""
    tables = OpsTables(spark, root)
    return mail_verdicts(flagged_urls(tables.alert_mails), latest_verdicts(tables.fetched_pages))
