from datetime import datetime, timedelta

import pytest

from opslens.plans import accounts as ac
from opslens.plans import accounts_sql as sql
from tests.conftest import assert_same, duck_for

CASES = {
    "group_members": (ac.group_members_job, sql.GROUP_MEMBERS_SQL),
    "group_access_audit": (ac.group_access_audit_job, sql.GROUP_ACCESS_AUDIT_SQL),
    "account_removal": (ac.account_removal_job, sql.ACCOUNT_REMOVAL_SQL),
    "account_removal_audit": (ac.account_removal_audit_job, sql.ACCOUNT_REMOVAL_AUDIT_SQL),
    "account_last_activity": (ac.account_last_activity_job, sql.ACCOUNT_LAST_ACTIVITY_SQL),
    "portal_idle_sessions": (ac.portal_idle_sessions_job, sql.PORTAL_IDLE_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, duck, name):
    job, query = CASES[name]
    assert_same(job(spark, root), duck, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_root, name):
    job, query = CASES[name]
    assert_same(job(spark, odd_root), duck_for(odd_root), query)


def _hits(spark, principal_seconds):
    t0 = datetime(2026, 1, 1, 8, 0, 0)
    rows = [(i, p, t0 + timedelta(seconds=s), "index.php", 200) for i, (p, s) in enumerate(principal_seconds)]
    return spark.createDataFrame(rows, "hit_id long, principal string, ts timestamp_ntz, page string, status int")


def test_gap_of_exactly_600_stays_in_session(spark):
    hits = _hits(spark, [("u", 0), ("u", 600), ("u", 1201)])
    got = sorted((r.hits, r.session_start.second) for r in ac.idle_sessions(hits).collect())
    assert [h for h, _ in got] == [1, 2]


def test_sessions_span_buckets_and_match_a_single_window(spark):
    # A hot principal with hits every 5 minutes across many one-hour buckets, then a long pause.
    seconds = [("hot", 300 * i) for i in range(200)] + [("hot", 300 * 199 + 601), ("cold", 10), ("cold", 5000)]
    hits = _hits(spark, seconds)
    small_buckets = sorted(tuple(r) for r in ac.idle_sessions(hits, bucket_seconds=60).collect())
    large_buckets = sorted(tuple(r) for r in ac.idle_sessions(hits, bucket_seconds=10 ** 9).collect())
    assert small_buckets == large_buckets
    assert sorted(r[3] for r in small_buckets) == [1, 1, 1, 200]


def test_removal_audit_outcomes(spark):
    accounts = spark.createDataFrame([("a", "A"), ("b", "B")], "account string, display_name string")
    reqs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "z"), (4, " b"), (5, "B")], "seq int, account string")
    got = [r.outcome for r in ac.account_removal_audit(accounts, reqs).orderBy("seq").collect()]
    assert got == ["removed", "error", "error", "error", "error"]
    assert [r.account for r in ac.account_removal(accounts, reqs).collect()] == ["b"]


def test_membership_uses_first_dn_component(spark):
    accounts = spark.createDataFrame(
        [("a", "A", ["CN=Storage Viewers,OU=G"], True), ("b", "B", ["OU=Storage Viewers,CN=x"], True),
         ("c", "C", ["CN=storage viewers,OU=G", None], True), ("d", "D", [], True), ("e", "E", None, False),
         ("f", "F", ["CN=Storage Viewers-Old,OU=G"], True), ("g", "G", ["CN=Storage Viewers"], True)],
        "account string, display_name string, member_of array<string>, enabled boolean",
    )
    assert sorted(r.account for r in ac.group_members(accounts, "CN=Storage Viewers").collect()) == ["a", "g"]
    hits = _hits(spark, [("CORP\\a", 0), ("LAB\\a", 0), ("a", 0), ("CORP\\b", 0), ("CORP\\", 0)])
    got = {r.principal: (r.account, r.authorised)
           for r in ac.group_access_audit(hits, accounts, "CORP", "CN=Storage Viewers").collect()}
    assert got == {"CORP\\a": ("a", True), "LAB\\a": ("a", False), "a": (None, False),
                   "CORP\\b": ("b", False), "CORP\\": ("", False)}


def test_removal_stores_accounts_and_audit_and_runs_twice(spark, root, tmp_path):
    from opslens.sources.store import VersionedTable

    folder = str(tmp_path / "accounts")
    left = sorted(tuple(r) for r in ac.account_removal_job(spark, root, folder=folder).collect())
    audit = VersionedTable(spark, f"{folder}/removal_audit", ac.AUDIT_SCHEMA)
    assert sorted(tuple(r) for r in audit.read().collect()) == sorted(
        tuple(r) for r in ac.account_removal_audit_job(spark, root).collect())
    assert sorted(tuple(r) for r in ac.account_removal_job(spark, root, folder=folder).collect()) == left
    # Every account of the list is gone by now.
    assert audit.read().where("outcome <> 'error'").count() == 0


def test_last_activity_needs_the_exact_user(spark):
    """Made-up accounts: one seen in both places, one under other spellings only, one not at all."""
    accounts = spark.createDataFrame([("ann", True), ("bob", None), ("cy", False)], "account string, enabled boolean")
    at = datetime(2026, 3, 1, 12)
    hits = spark.createDataFrame([("CORP\\ann", at), ("CORP\\ann", at - timedelta(days=1)), ("corp\\bob", at), ("CORP\\bob ", at), ("bob", at)],
                                 "principal string, ts timestamp_ntz")
    blocks = spark.createDataFrame([("CORP\\ann", "03/02/2026 08:00:00"), ("CORP\\ann", "13/02/2026 08:00:00"), ("OTHER\\bob", "03/02/2026 08:00:00")],
                                   "user_name string, event_time string")
    requests = spark.createDataFrame([(1, "cy"), (2, "cy"), (3, "ann ")], "seq int, account string")
    got = {r.account: tuple(r)[1:] for r in ac.last_activity(accounts, hits, blocks, requests, "CORP").collect()}
    later = datetime(2026, 3, 2, 8)
    assert got == {"ann": (True, at, later, later, False), "bob": (None, None, None, None, False), "cy": (False, None, None, None, True)}
