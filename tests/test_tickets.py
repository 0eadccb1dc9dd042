from datetime import datetime

import pytest
from pyspark.sql import functions as F

from opslens.plans import tickets as tk
from opslens.plans import tickets_sql as sql
from tests.conftest import assert_same, duck_for

# (job, reference SQL, column whose order the job fixes or None)
CASES = {
    "land_ticket_exports": (tk.land_ticket_exports_job, sql.LAND_TICKET_EXPORTS_SQL, None),
    "ticket_export_rejects": (tk.ticket_export_rejects_job, sql.TICKET_EXPORT_REJECTS_SQL, None),
    "ticket_warehouse_full_sync": (tk.current_tickets_job, sql.CURRENT_TICKETS_SQL, None),
    "ticket_warehouse_incremental_sync": (tk.first_landed_tickets_job, sql.FIRST_LANDED_TICKETS_SQL, None),
    "team_scope_tickets": (tk.team_scope_job, sql.TEAM_SCOPE_TICKETS_SQL, None),
    "team_scope_tickets_folded": (tk.team_scope_folded_job, sql.TEAM_SCOPE_TICKETS_FOLDED_SQL, None),
    "exception_scope_tickets": (tk.exception_scope_job, sql.EXCEPTION_SCOPE_TICKETS_SQL, None),
    "ticket_details": (tk.ticket_details_job, sql.TICKET_DETAILS_SQL, None),
    "report_exceptions": (tk.report_exceptions_job, sql.REPORT_EXCEPTIONS_SQL, "ticket_id"),
    "report_team": (tk.report_team_job, sql.REPORT_TEAM_SQL, "ticket_id"),
    "report_ticket_file_team": (tk.report_ticket_file_team_job, sql.REPORT_TICKET_FILE_TEAM_SQL, "ticket_id"),
    "report_ticket_file_exceptions": (tk.report_ticket_file_exceptions_job, sql.REPORT_TICKET_FILE_EXCEPTIONS_SQL,
                                      "ticket_id"),
    "report_handoff": (tk.report_handoff_job, sql.REPORT_HANDOFF_SQL, "ticket_id"),
    "export_report_tilde_file": (tk.handoff_lines_job, sql.EXPORT_REPORT_TILDE_FILE_SQL, None),
    "change_links_full_refresh": (tk.change_links_full_job, sql.CHANGE_LINKS_FULL_REFRESH_SQL, None),
    "change_links_incremental": (tk.change_links_incremental_job, sql.CHANGE_LINKS_INCREMENTAL_SQL, None),
    "primary_change_per_ticket": (tk.primary_change_job, sql.PRIMARY_CHANGE_PER_TICKET_SQL, None),
    "feedback_from_reports": (tk.feedback_job, sql.FEEDBACK_FROM_REPORTS_SQL, None),
    "first_cached_text": (tk.first_cached_text_job, sql.FIRST_CACHED_TEXT_SQL, None),
    "resolution_if_closed": (tk.resolution_if_closed_job, sql.RESOLUTION_IF_CLOSED_SQL, None),
    "completion_hours": (tk.completion_hours_job, sql.COMPLETION_HOURS_SQL, None),
    "duplicate_ticket_ids": (tk.duplicate_ticket_ids_job, sql.DUPLICATE_TICKET_IDS_SQL, None),
    "completion_by_priority": (tk.completion_by_priority_job, sql.COMPLETION_BY_PRIORITY_SQL, None),
    "reopened_tickets": (tk.reopened_tickets_job, sql.REOPENED_TICKETS_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, duck, name):
    job, query, ordered = CASES[name]
    assert_same(job(spark, root), duck, query, ordered_by=ordered)


@pytest.mark.parametrize("name", ["report_exceptions", "ticket_warehouse_full_sync", "report_ticket_file_team",
                                  "export_report_tilde_file", "ticket_export_rejects", "reopened_tickets"])
def test_odd_rows(spark, odd_root, name):
    job, query, ordered = CASES[name]
    assert_same(job(spark, odd_root), duck_for(odd_root), query, ordered_by=ordered)


def _export(spark, rows):
    from opslens.schemas import TICKET_EXPORT_SCHEMA, TICKET_FIELDS

    full = []
    for meta, fields in rows:
        values = [None] * len(TICKET_FIELDS)
        for k, v in fields.items():
            values[TICKET_FIELDS.index(k)] = v
        full.append(tuple(meta) + tuple(values))
    return spark.createDataFrame(full, TICKET_EXPORT_SCHEMA)


def _wide(ticket_id, **extra):
    from opslens.schemas import TICKET_FIELDS

    fields = {f: "x" for f in TICKET_FIELDS[:40]}
    fields["ticket_id"] = ticket_id
    fields.update(extra)
    return fields


def test_validation_edges(spark):
    t0 = datetime(2026, 1, 1)
    short = _wide("7")
    short["state"] = None
    rows = [
        (("a.csv", 1, t0, t0), _wide("TicketId")),
        (("a.csv", 2, t0, t0), short),
        (("a.csv", 3, t0, t0), _wide("8", priority="3.0", vip_user=" 4", created_time="2026-02-30 10:00:00")),
        (("a.csv", 4, t0, t0), _wide("9", priority="-2", customer="--", city="it's", category="a-b",
                                     created_time="2026-01-02 03:04:05")),
    ]
    export = _export(spark, rows)
    rejects = {(r.line_no, r.reason) for r in tk.ticket_export_rejects(export).collect()}
    assert rejects == {(1, "bad_id"), (2, "short")}
    typed = {r.ticket_id: r for r in tk.land_ticket_exports(export).collect()}
    assert set(typed) == {8, 9}
    assert typed[8].priority is None and typed[8].vip_user is None and typed[8].created_time is None
    assert typed[9].priority == -2 and typed[9].customer is None
    assert typed[9].city == "it's" and typed[9].category == "a-b"
    assert typed[9].created_time == datetime(2026, 1, 2, 3, 4, 5)


def test_newest_export_wins_and_late_file_does_not(spark):
    old, new = datetime(2026, 1, 1), datetime(2026, 2, 1)
    rows = [
        (("b.csv", 2, new, datetime(2026, 2, 1)), _wide("5", status="Closed")),
        (("a.csv", 2, old, datetime(2026, 3, 1)), _wide("5", status="Open")),
        (("b.csv", 2, new, datetime(2026, 2, 1)), _wide("5", status="Closed")),
    ]
    export = _export(spark, rows)
    (row,) = tk.current_tickets(export).collect()
    assert row.status == "Closed"
    (first,) = tk.first_landed_tickets(export).collect()
    assert first.status == "Closed" and first.landed_at == datetime(2026, 2, 1)


def test_scope_has_no_duplicates_and_folding_is_wider(spark):
    tickets = spark.createDataFrame(
        [(1, "ann", "ann", "x"), (2, "Ann ", None, "x"), (3, "bob", None, "Ops-Core")],
        "ticket_id long, requestor string, owner string, assigned_group string",
    )
    team = spark.createDataFrame([("ann",), ("ann",)], "member string")
    exact = sorted(r.ticket_id for r in tk.team_scope(tickets, team, "Ops-Core").collect())
    folded = sorted(r.ticket_id for r in tk.team_scope(tickets, team, "Ops-Core", fold=True).collect())
    assert exact == [1, 3]
    assert folded == [1, 2, 3]


def test_null_issue_type_sql_versus_keep(spark):
    tickets = spark.createDataFrame([(1, "ann", None), (2, "ann", "mail"), (3, "ann", "vpn")],
                                    "ticket_id long, requestor string, issue_type string")
    team = spark.createDataFrame([("ann",)], "member string")
    excluded = spark.createDataFrame([("vpn",)], "issue string")
    sql_ids = sorted(r.ticket_id for r in tk.exception_scope(tickets, team, excluded, "sql").collect())
    keep_ids = sorted(r.ticket_id for r in tk.exception_scope(tickets, team, excluded, "keep").collect())
    assert sql_ids == [2]
    assert keep_ids == [1, 2]


def test_fan_out_and_smallest_change(spark):
    scope = spark.createDataFrame([(1,)], "ticket_id long")
    links = spark.createDataFrame([(1, 10, "a"), (1, 9, "b")], "ticket_id long, change_id long, change_status string")
    desc = spark.createDataFrame([(1, "d")], "ticket_id long, description string")
    res = spark.createDataFrame([], "ticket_id long, resolution string")
    fb = spark.createDataFrame([(1, "5", "ok"), (1, "4", None)], "ticket_id long, satisfaction string, comment string")
    assert tk.ticket_details(scope, links, desc, res, fb).count() == 4
    assert tk.smallest_change(links).first().change_id == 9


def test_completion_hours_truncate_toward_zero(spark):
    t0 = datetime(2026, 1, 1, 12, 0, 0)
    df = spark.createDataFrame(
        [(1, "Closed", t0, datetime(2026, 1, 1, 13, 59, 0)),
         (2, "Resolved", t0, datetime(2026, 1, 1, 10, 30, 0)),
         (3, "Open", t0, datetime(2026, 1, 1, 13, 0, 0)),
         (4, "Closed", t0, None)],
        "ticket_id long, status string, created_time timestamp_ntz, resolved_on timestamp_ntz",
    )
    got = {r.ticket_id: (r.completion_hours, r.completion_label) for r in tk.completion_table(df).collect()}
    assert got == {1: (1, "1 Hours"), 2: (-1, "-1 Hours"), 3: (None, None), 4: (None, None)}


def test_feedback_needs_a_value(spark):
    rows = spark.createDataFrame(
        [("r", 1, "TicketId", "Satisfaction", "Comment"), ("r", 2, "5", "4", None), ("r", 3, "6", "", "fine"),
         ("r", 4, "7", "", None), ("r", 5, "8", " 4", "")],
        "report_file string, row_no int, ticket_id string, satisfaction string, comment string",
    )
    got = sorted(r.ticket_id for r in tk.feedback_from_reports(rows).collect())
    assert got == [5, 6, 8]


def test_delimited_lines_number_rows_in_order(spark):
    report = spark.range(1, 40).select(
        F.col("id").alias("ticket_id"),
        F.when(F.col("id") % 3 == 0, F.lit("a\r\nb")).alias("note"),
    )
    lines = tk.delimited_lines(report, "ticket_id", descending=True).orderBy("line_no").collect()
    assert lines[0].line == "ticket_id~note"
    assert [r.line_no for r in lines] == list(range(1, 41))
    assert lines[1].line == "39~a  b"
    assert lines[2].line == "38~"


def test_reopenings_across_day_boundaries(spark):
    d = [datetime(2026, 1, 1, 6), datetime(2026, 1, 1, 18), datetime(2026, 1, 2, 6), datetime(2026, 1, 2, 12),
         datetime(2026, 1, 3, 6)]
    statuses = ["Open", "Resolved", "In Progress", "Closed", "Pending"]
    rows = [((f"e{i}.csv", 2, t, t), _wide("1", status=st)) for i, (t, st) in enumerate(zip(d, statuses))]
    rows.append((("e9.csv", 2, d[0], d[0]), _wide("2", status="RESOLVED")))
    rows.append((("e8.csv", 2, d[1], d[1]), _wide("2", status="Open")))
    (row,) = tk.reopened_tickets(_export(spark, rows)).collect()
    assert (row.ticket_id, row.reopen_count, row.last_reopened_at) == (1, 2, d[4])


def test_table_algebra_and_optional_apostrophe_stripping(spark):
    from opslens.operators.tables import append_new, key_duplicates, replace_where

    old = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, v string")
    new = spark.createDataFrame([(2, "B"), (3, "C")], "id long, v string")
    replaced = sorted((r.id or 0, r.v) for r in replace_where(old, new, F.col("id") > 1).collect())
    assert replaced == [(0, "c"), (1, "a"), (2, "B"), (3, "C")]
    appended = sorted((r.id or 0, r.v) for r in append_new(old, new, "id").collect())
    assert appended == [(0, "c"), (1, "a"), (2, "b"), (3, "C")]
    assert [tuple(r) for r in key_duplicates(tk.union_exports(old, new), "id").collect()] == [(2, 2)]
    t0 = datetime(2026, 1, 1)
    export = _export(spark, [(("a.csv", 2, t0, t0), _wide("5", city="it's", priority="3"))])
    (kept,) = tk.land_ticket_exports(export).collect()
    (stripped,) = export.select(*tk.typed_fields(strip_apostrophes=True)).collect()
    assert kept.city == "it's" and stripped.city == "its" and stripped.priority == 3
