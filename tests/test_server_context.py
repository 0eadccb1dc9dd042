from datetime import datetime, timedelta

from opslens.plans import overview, overview_sql
from tests.conftest import assert_same, duck_for


def test_matches_reference_sql(spark, root, duck, odd_root):
    assert_same(overview.ticket_server_context_job(spark, root), duck, overview_sql.TICKET_SERVER_CONTEXT_SQL)
    assert_same(overview.ticket_server_context_job(spark, odd_root), duck_for(odd_root), overview_sql.TICKET_SERVER_CONTEXT_SQL)


def test_only_what_was_known_counts(spark):
    """Made-up tickets on one server, around two snapshots a day and blocks at the edges of the last 24 hours."""
    noon = datetime(2026, 3, 3, 12)
    hour, second = timedelta(hours=1), timedelta(seconds=1)
    current = spark.createDataFrame(
        [(1, "db1", noon - 24 * hour), (2, "DB1", noon), (3, "Db1", noon), (4, "db1", noon + 40 * 24 * hour), (5, "db1", datetime(2025, 1, 1)),
         (6, None, noon), (7, "db1", None)], "ticket_id long, ci_name string, created_time timestamp_ntz")
    health = spark.createDataFrame(
        [(noon - 48 * hour, "db1", "old"), (noon, "db1", "b"), (noon, "DB1", "a"), (noon, "db1", "a"), (noon + hour, "db1", "late")],
        "snapshot_at timestamp_ntz, name string, message string")
    disks = spark.createDataFrame(
        [(noon - 24 * hour, "db1", "7"), (noon - hour, "db1", "1,5"), (noon - hour, "db1", "x"), (noon + second, "other", "1")],
        "snapshot_at timestamp_ntz, vm string, free_pct string")
    times = [noon - 24 * hour - second, noon - 24 * hour, noon, noon, noon + second]
    blocks = spark.createDataFrame(
        [("h", "db1", f"{t:%m/%d/%Y %H:%M:%S}") for t in times] + [("clean", "db1", f"{noon:%m/%d/%Y %H:%M:%S}"), ("h", "db1", "soon")],
        "file_hash string, computer_name string, event_time string")
    scores = spark.createDataFrame([("h", 3), ("clean", 0)], "file_hash string, positives int")
    got = overview.ticket_server_context(current, health, disks, blocks, scores).orderBy("ticket_id").collect()
    assert [(r.ticket_id, *r[3:]) for r in got] == [
        (1, ["old"], 7.0, 0, 2), (2, ["a", "b"], 15.0, 2, 3), (3, ["a", "b"], 15.0, 2, 3), (4, ["late"], None, 0, 0), (5, [], None, 0, 0)]
