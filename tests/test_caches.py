from datetime import datetime

import pytest
from pyspark.sql import functions as F

from opslens.functions.text import clean_section, slice_after, strip_markup
from opslens.operators.lookup import chosen_answers, fetch_missing
from opslens.plans import caches as cj
from opslens.plans import caches_sql as sql
from tests.conftest import assert_same, duck_for

CASES = {
    "lookup_with_retry": (cj.lookup_answers_job, sql.LOOKUP_WITH_RETRY_SQL),
    "ticket_descriptions_from_pages": (cj.ticket_descriptions_job, sql.TICKET_DESCRIPTIONS_FROM_PAGES_SQL),
    "ticket_resolutions_from_pages": (cj.ticket_resolutions_job, sql.TICKET_RESOLUTIONS_FROM_PAGES_SQL),
    "description_worklist": (cj.description_worklist_job, sql.DESCRIPTION_WORKLIST_SQL),
    "description_cache_fill": (cj.description_fill_job, sql.DESCRIPTION_CACHE_FILL_SQL),
    "stale_resolution_keys": (cj.stale_resolution_keys_job, sql.STALE_RESOLUTION_KEYS_SQL),
    "resolution_worklist": (cj.resolution_worklist_job, sql.RESOLUTION_WORKLIST_SQL),
    "resolution_cache_refresh": (cj.resolution_refresh_job, sql.RESOLUTION_CACHE_REFRESH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, duck, name):
    job, query = CASES[name]
    assert_same(job(spark, root), duck, query)


@pytest.mark.parametrize("name", ["lookup_with_retry", "ticket_descriptions_from_pages", "resolution_cache_refresh"])
def test_odd_rows(spark, odd_root, name):
    job, query = CASES[name]
    assert_same(job(spark, odd_root), duck_for(odd_root), query)


def test_markup_and_markers(spark):
    df = spark.createDataFrame([("a<b>c</b>&nbsp;&gt; <i",), ("no marker here",)], "body string")
    got = df.select(strip_markup("body").alias("s"), slice_after("body", "<x>", "</tr>").alias("m")).collect()
    assert got[0].s == "a c  &gt; <i"
    assert got[1].m is None
    page = spark.createDataFrame(
        [('<td id="d">\r\nProblem: disk <b>full</b>\r\n</td></tr><td id="d">second</tr>',)], "body string"
    )
    (row,) = page.select(clean_section("body", '<td id="d">', "</tr>", ("Problem:",)).alias("t")).collect()
    assert row.t == "disk  full"


def test_retry_is_bounded(spark):
    t = datetime(2026, 1, 1)
    log = spark.createDataFrame(
        [
            (1, "hash", "a", t, 500, None), (2, "hash", "a", t, 200, ""), (3, "hash", "a", t, 200, "x"),
            (4, "hash", "b", t, 500, None), (5, "hash", "b", t, 500, None), (6, "hash", "b", t, 500, None),
            (7, "hash", "b", t, 200, "late"),
        ],
        "fetch_id long, kind string, lookup_key string, fetched_at timestamp_ntz, http_status int, body string",
    )
    got = {r.lookup_key: (r.attempts, r.body, r.answered) for r in chosen_answers(log).collect()}
    assert got == {"a": (3, "x", True), "b": (3, None, False)}


def test_fetch_missing_retries_empty_answers(spark):
    calls = {"k1": [(200, ""), (200, "body-1")], "k2": [(500, None)] * 5}

    def fake_fetch(key):
        # Deterministic stand-in for a remote service, made up for the test.
        answers = calls[key]
        return answers.pop(0) if len(answers) > 1 else answers[0]

    keys = spark.createDataFrame([("k1",), ("k2",), ("k1",), (None,)], "key string")
    got = {r.lookup_key: (r.http_status, r.body, r.attempts) for r in fetch_missing(keys, fake_fetch, 3, 2).collect()}
    assert got == {"k1": (200, "body-1", 2), "k2": (500, None, 3)}
