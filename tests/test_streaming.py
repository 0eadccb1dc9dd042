import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from opslens.schemas import TICKET_EXPORT_SCHEMA, TICKET_FIELDS
from opslens.sources.store import BatchLog, VersionedTable
from opslens.streaming import tickets as st


def _line(source_file, line_no, exported, landed, ticket_id, status):
    fields = {f: "x" for f in TICKET_FIELDS}
    fields.update(ticket_id=ticket_id, status=status, created_time="2026-01-01 00:00:00")
    return (source_file, line_no, exported, landed) + tuple(fields[f] for f in TICKET_FIELDS)


def _land(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, TICKET_EXPORT_SCHEMA).coalesce(1).write.parquet(path)
    return path


def test_ticket_streams_resume_and_ignore_late_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    d1, d2, d3 = datetime(2026, 1, 1), datetime(2026, 1, 2), datetime(2026, 1, 3)
    header = _line("a.csv", 1, d1, d1, "TicketId", "Status")
    _land(spark, landing, "f1", [header, _line("a.csv", 2, d1, d1, "1", "Open"),
                                 _line("a.csv", 3, d1, d1, "2", "Open")])
    files = os.path.join(landing, "*", "*.parquet")
    new_path, upsert_path = str(tmp_path / "new"), str(tmp_path / "tickets")
    ck_new, ck_up = str(tmp_path / "ck_new"), str(tmp_path / "ck_up")

    def run_both():
        st.run_new_tickets(st.read_export_stream(spark, files), new_path, ck_new).awaitTermination(300)
        st.run_ticket_upsert(st.read_export_stream(spark, files), upsert_path, ck_up).awaitTermination(300)

    run_both()
    assert st.stored_new_tickets(spark, new_path).count() == 2
    # A newer export for ticket 1, a new ticket 3, a late file carrying an older ticket 2,
    # and the first file delivered again.
    _land(spark, landing, "f2", [_line("b.csv", 2, d2, d2, "1", "Closed"), _line("b.csv", 3, d2, d2, "3", "Open")])
    _land(spark, landing, "f3", [_line("old.csv", 2, d1 - timedelta(days=5), d3, "2", "Pending")])
    _land(spark, landing, "f4", [_line("a.csv", 2, d1, d1, "1", "Open"), _line("a.csv", 3, d1, d1, "2", "Open")])
    run_both()
    emitted = {r.ticket_id: (r.source_file, r.status) for r in st.stored_new_tickets(spark, new_path).collect()}
    assert emitted == {1: ("a.csv", "Open"), 2: ("a.csv", "Open"), 3: ("b.csv", "Open")}
    current = {r.ticket_id: r.status for r in st.stored_tickets(spark, upsert_path).collect()}
    assert current == {1: "Closed", 2: "Open", 3: "Open"}


def test_batch_log_replay_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), spark.createDataFrame([], "k string").schema)
    rows = spark.createDataFrame([("a",), ("b",)], "k string")
    log.write(rows, 0)
    log.write(rows, 0)
    log.write(spark.createDataFrame([("c",)], "k string"), 1)
    assert sorted(r.k for r in log.read().collect()) == ["a", "b", "c"]
    assert sorted(r.k for r in log.read(before=1).collect()) == ["a", "b"]


def test_bucketed_table_merges_touched_buckets_only(spark, tmp_path):
    from opslens.operators.keyed import pick_per_key
    from opslens.sources.store import BucketedTable

    schema = spark.createDataFrame([], "k long, v int").schema
    table = BucketedTable(spark, str(tmp_path / "t"), schema, "k", range_width=10)

    def newest(df):
        return pick_per_key(df, ["k"], [F.col("v").desc()])

    table.merge(spark.createDataFrame([(1, 1), (2, 1), (15, 1)], schema), newest, 0)
    table.merge(spark.createDataFrame([(2, 5), (3, 1)], schema), newest, 1)
    table.merge(spark.createDataFrame([(2, 5), (3, 1)], schema), newest, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 1), (2, 5), (3, 1), (15, 1)]
    assert sorted(tuple(r) for r in table.read(before=1).collect()) == [(1, 1), (2, 1), (15, 1)]
    written = sorted(p.name for p in (tmp_path / "t" / "data" / "batch_id=1").iterdir() if p.name.startswith("bucket="))
    assert written == ["bucket=0"]
    # A merge lists and reads only the folders of its own buckets.
    assert len(table.read(buckets=[0]).inputFiles()) == 1 and len(table.read().inputFiles()) == 2


def test_ticket_merge_shuffles_rows_once(spark, tmp_path):
    from opslens.sources.store import BucketedTable

    day = datetime(2026, 1, 1)
    lines = [_line("a.csv", 2, day, day, "1", "Open"), _line("a.csv", 3, day, day, "2", "Open")]
    typed = st._typed_lines(spark.createDataFrame([*lines, *lines], TICKET_EXPORT_SCHEMA))
    table = BucketedTable(spark, str(tmp_path / "t"), typed.schema, "ticket_id", range_width=10)
    merged = []

    def newest(df):
        merged.append(st.newest_rows(df))
        return merged[-1]

    table.merge(typed, newest, 0)
    table.merge(typed, newest, 1)
    for rows in [typed, *merged]:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == (rows is not typed)
    assert sorted(r.ticket_id for r in table.read().collect()) == [1, 2]


def test_versioned_table_keeps_empty_states_and_skips_unfinished_ones(spark, tmp_path):
    schema = spark.createDataFrame([], "k string").schema
    table = VersionedTable(spark, str(tmp_path / "t"), schema)
    assert table.read().count() == 0 and table.next_version() == 0
    table.write(spark.createDataFrame([("a",)], schema))
    table.write(spark.createDataFrame([], schema))
    assert table.read().count() == 0 and table.next_version() == 2
    assert table.read(before=1).count() == 1
    # Files of a version whose write stopped before it was committed.
    spark.createDataFrame([("half",)], schema).write.parquet(str(tmp_path / "t" / "version-2-stopped"))
    assert table.read().count() == 0


def test_batch_log_of_another_format_is_an_error(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.parquet").write_text("not a table")
    log = BatchLog(spark, str(tmp_path / "log"), spark.createDataFrame([], "k string").schema)
    with pytest.raises(Exception):
        log.read().collect()
