from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from opslens.plans import security as sc
from opslens.plans import security_sql as sql
from tests.conftest import assert_same, duck_for

CASES = {
    "land_block_exports": (sc.land_block_exports_job, sql.LAND_BLOCK_EXPORTS_SQL),
    "file_source_map": (sc.file_source_map_job, sql.FILE_SOURCE_MAP_SQL),
    "blocked_files_report": (sc.blocked_files_report_job, sql.BLOCKED_FILES_REPORT_SQL),
    "blocks_by_source": (sc.blocks_by_source_job, sql.BLOCKS_BY_SOURCE_SQL),
    "detection_ratios": (sc.detection_ratios_job, sql.DETECTION_RATIOS_SQL),
    "unscored_hashes": (sc.unscored_hashes_job, sql.UNSCORED_HASHES_SQL),
    "hash_reputation_update": (sc.hash_scores_job, sql.HASH_REPUTATION_UPDATE_SQL),
    "malicious_blocked_files": (sc.malicious_blocks_job, sql.MALICIOUS_BLOCKED_FILES_SQL),
    "flagged_urls": (sc.flagged_urls_job, sql.FLAGGED_URLS_SQL),
    "distinct_flagged_urls": (sc.distinct_urls_job, sql.DISTINCT_FLAGGED_URLS_SQL),
    "url_lookup_requests": (sc.url_requests_job, sql.URL_LOOKUP_REQUESTS_SQL),
    "url_verdicts": (sc.url_verdicts_job, sql.URL_VERDICTS_SQL),
    "url_triage": (sc.url_triage_job, sql.URL_TRIAGE_SQL),
    "mail_url_verdicts": (sc.mail_verdicts_job, sql.MAIL_URL_VERDICTS_SQL),
    "blocks_by_computer": (sc.blocks_by_computer_job, sql.BLOCKS_BY_COMPUTER_SQL),
    "file_outbreaks": (sc.file_outbreaks_job, sql.FILE_OUTBREAKS_SQL),
    "source_suggestions": (sc.source_suggestions_job, sql.SOURCE_SUGGESTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, duck, name):
    job, query = CASES[name]
    assert_same(job(spark, root), duck, query)


@pytest.mark.parametrize("name", ["blocked_files_report", "detection_ratios", "hash_reputation_update",
                                  "flagged_urls", "url_triage", "file_outbreaks", "source_suggestions"])
def test_odd_rows(spark, odd_root, name):
    job, query = CASES[name]
    assert_same(job(spark, odd_root), duck_for(odd_root), query)


def test_approx_hashes_within_five_percent(spark, root):
    exact = {r.source: r.hashes for r in sc.blocks_by_source_job(spark, root).collect()}
    approx = {r.source: r.approx_hashes for r in sc.approx_hashes_by_source_job(spark, root).collect()}
    assert set(exact) == set(approx)
    for source, n in exact.items():
        assert abs(approx[source] - n) <= 0.05 * n, (source, n, approx[source])


def test_approx_hashes_on_many_distinct_values(spark):
    report = spark.range(200000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise("cold").alias("source"),
        F.md5(F.col("id").cast("string")).alias("file_hash"),
    )
    got = {r.source: r.approx_hashes for r in sc.approx_hashes_by_source(report).collect()}
    assert abs(got["hot"] - 66667) <= 0.05 * 66667
    assert abs(got["cold"] - 133333) <= 0.05 * 133333


def test_detection_ratio_cells(spark):
    t = datetime(2026, 1, 1)
    bodies = [
        (1, "<td>Detection ratio:</td><td class=x> 3 / 55 </td>"),
        (2, "This sample has not been seen before."),
        (3, "<html>sign in</html>"),
        (4, "<td>Detection ratio:</td><td>" + "9" * 120 + " / 5</td>"),
        (5, "<td>Detection ratio:</td><td>3/55</td>"),
        (6, ""),
        (7, "<td>Detection ratio:</td><td> 3 / 5"),  # a page cut off inside the cell
        (8, "<td>Detection ratio:</td><td>99999999999 / 5</td>"),
    ]
    pages = spark.createDataFrame(
        [(i, "hash", f"h{i}", t, 200, b) for i, b in bodies],
        "fetch_id long, kind string, lookup_key string, fetched_at timestamp_ntz, http_status int, body string",
    )
    got = {r.fetch_id: (r.positives, r.total, r.cacheable) for r in sc.detection_ratios(pages).collect()}
    assert got == {1: (3, 55, True), 2: (None, None, True), 3: (None, None, False),
                   4: (None, None, False), 5: (None, None, False), 7: (None, None, False), 8: (None, None, False)}


def test_link_blocks_and_encoding(spark):
    # Mail bodies are made up for the test.
    mails = spark.createDataFrame(
        [(1, "x\r\n== SUSPECT LINKS ==\r\nhttp://a.example/x  http://b.example\t\r\n== END LINKS ==\r\n"
             "== SUSPECT LINKS == http://c.example/a b == END LINKS == == SUSPECT LINKS == http://late.example"),
         (2, "no links")],
        "message_id long, body string",
    )
    got = [tuple(r) for r in sc.flagged_urls(mails).orderBy("block_no", "token_no").collect()]
    assert got == [(1, 1, 1, "http://a.example/x"), (1, 1, 2, "http://b.example"),
                   (1, 2, 1, "http://c.example/a"), (1, 2, 2, "b")]
    urls = spark.createDataFrame([("http://x.example/a b*~é",)], "url string")
    (row,) = sc.url_requests(urls, "p=").collect()
    assert row.request_url == "p=http%3A%2F%2Fx.example%2Fa%20b%2A%7E%C3%A9"


def test_attribution_is_case_sensitive_and_last_line_wins(spark):
    lines = spark.createDataFrame(
        [(1, '"File Name","Source"'), (2, '"app.exe","A"'), (3, '"app.exe","B"'), (4, '"","Blank"'),
         (5, '"APP.EXE","C"')],
        "line_no int, line string",
    )
    sources = {r.file_name: r.source for r in sc.file_source_map(lines).collect()}
    assert sources == {"app.exe": "B", "APP.EXE": "C"}


def test_publish_one_partition_per_export_date(spark, tmp_path):
    report = spark.createDataFrame(
        [("blocks_20260102.csv", 2, "A"), ("blocks_20260102.csv", 3, "B"), ("blocks_20260103.csv", 2, "C")],
        "export_file string, line_no int, source string",
    )
    sc.publish_blocked_files(report, str(tmp_path / "pub"))
    sc.publish_blocked_files(report.where("line_no = 3"), str(tmp_path / "pub"))
    got = sorted((r.source, str(r.run_date)) for r in spark.read.parquet(str(tmp_path / "pub")).collect())
    assert got == [("B", "2026-01-02"), ("C", "2026-01-03")]


def test_live_scoring_fetches_only_unscored_hashes(spark):
    calls = []

    def fake_fetch(key):
        # Stand-in for the reputation service, made up for the test.
        calls.append(key)
        pages = {"h2": (200, "<td>Detection ratio:</td><td> 2 / 60 </td>"),
                 "h3": (200, "This sample has not been seen before."), "h4": (500, None)}
        return pages[key]

    blocks = spark.createDataFrame([("h1",), ("h2",), ("h2",), ("h3",), ("h4",), (None,)], "file_hash string")
    stored = spark.createDataFrame([("h1", 0, 50)], "file_hash string, positives int, total int")
    got = {r.file_hash: (r.positives, r.total) for r in sc.score_new_hashes(blocks, stored, fake_fetch, 2, 2).collect()}
    assert got == {"h1": (0, 50), "h2": (2, 60), "h3": (None, None)}


def test_live_url_triage(spark):
    mails = spark.createDataFrame(
        [(1, "== SUSPECT LINKS == http://a.example http://b.example == END LINKS =="),
         (2, "== SUSPECT LINKS == http://a.example == END LINKS ==")], "message_id long, body string")
    statuses = {"p=http%3A%2F%2Fa.example": 200, "p=http%3A%2F%2Fb.example": 204}
    got = {r.url: r.verdict for r in sc.triage_urls_live(mails, lambda k: (statuses[k], None), "p=").collect()}
    assert got == {"http://a.example": "Malicious", "http://b.example": "Good"}


def test_score_table_grows_by_unscored_hashes_only(spark, root, tmp_path):
    folder = str(tmp_path / "scores")
    first = sorted(map(str, sc.hash_score_update_job(spark, root, folder).collect()))
    assert first == sorted(map(str, sc.hash_scores_job(spark, root).collect()))
    assert sorted(map(str, sc.hash_score_update_job(spark, root, folder).collect())) == first


def test_outbreak_windows(spark):
    # Block events made up for this test: windows over midnight, an event exactly 24 hours later, repeats and invalid rows.
    rows = [("h", c, f"01/0{d}/2026 {t}") for c, d, t in [
        ("pc1", 1, "20:00:00"), ("PC1", 1, "20:00:00"), ("pc2", 1, "23:59:59"), ("pc3", 2, "19:59:59"), ("pc4", 2, "20:00:00"), ("pc1", 2, "20:00:00"),
        ("pc5", 5, "00:00:00"), ("pc6", 5, "00:00:00"), ("pc7", 5, "23:59:59"), ("pc8", 5, "01:00:00"), ("pc9", 6, "00:00:00")]]
    rows += [("h", "pc9", "02/30/2026 00:00:00"), ("h", None, "01/01/2026 00:00:00"), (None, "pc1", "01/01/2026 00:00:00"), ("h", "x", "2026-01-01 00:00:00")]
    blocks = spark.createDataFrame(rows, "file_hash string, computer_name string, event_time string")
    scores = spark.createDataFrame([("h", 4, 9)], "file_hash string, positives int, total int")
    (got,) = sc.file_outbreaks(blocks, scores).collect()
    at = datetime(2026, 1, 1, 20)
    assert tuple(got) == ("h", at, datetime(2026, 1, 6), 9, 4, datetime(2026, 1, 1, 23, 59, 59), 4)


def test_outbreaks_equal_a_count_in_every_window(spark):
    import random

    rng = random.Random(3)
    start = datetime(2026, 3, 1)
    events = [(rng.choice("abc"), f"pc{rng.randrange(12)}", start + timedelta(hours=rng.randrange(200), seconds=rng.choice([0, 0, 1]))) for _ in range(400)]
    blocks = spark.createDataFrame([(h, c, t.strftime("%m/%d/%Y %H:%M:%S")) for h, c, t in events], "file_hash string, computer_name string, event_time string")
    got = {r.file_hash: (r.peak_computers, r.peak_start, r.positives) for r in
           sc.file_outbreaks(blocks, spark.createDataFrame([], "file_hash string, positives int")).collect()}
    for name in "abc":
        own = [(t, c) for h, c, t in events if h == name]
        peaks = [(-len({c for u, c in own if t <= u < t + timedelta(days=1)}), t) for t, _ in own]
        assert got[name] == (-min(peaks)[0], min(peaks)[1], None)


def test_suggested_source_has_the_most_events(spark):
    """Made-up files: new.exe shares hash h1 with two products and h2 with one; odd.exe is known nowhere."""
    events = [("new.exe", "h1"), ("new.exe", "h1"), ("new.exe", "h2"), ("a.exe", "h1"), ("b.exe", "h1"), ("b2.exe", "h2"),
              ("odd.exe", None), ("A.exe", "h1"), (None, "h1"), ("c.exe", None)]
    blocks = spark.createDataFrame(events, "file_name string, file_hash string")
    sources = spark.createDataFrame([("a.exe", "Alpha"), ("b.exe", "Beta"), ("b2.exe", "Beta"), ("c.exe", "Gamma")], "file_name string, source string")
    got = [tuple(r) for r in sc.source_suggestions(blocks, sources).collect()]
    assert got == [("new.exe", 3, 2, "Beta", 2), ("A.exe", 1, 1, "Alpha", 1), ("odd.exe", 1, 0, None, 0)]
