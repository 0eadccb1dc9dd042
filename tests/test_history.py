from datetime import date, datetime

import pytest

from opslens.plans import history, history_sql, tickets
from opslens.schemas import TICKET_EXPORT_SCHEMA, TICKET_FIELDS, TICKET_REQUIRED_WIDTH
from tests.conftest import assert_same, duck_for

CASES = {
    "ticket_history": (history.ticket_history_job, history_sql.TICKET_HISTORY_SQL),
    "ticket_backlog_by_day": (history.ticket_backlog_job, history_sql.TICKET_BACKLOG_BY_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, duck, name):
    job, query = CASES[name]
    assert_same(job(spark, root), duck, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_root, name):
    job, query = CASES[name]
    assert_same(job(spark, odd_root), duck_for(odd_root), query)


def exported(spark, rows):
    """Export lines made up for the tests: ``(file, line, exported, landed, fields)``; other required fields are blank."""
    lines = []
    for file, line, exported_at, landed_at, fields in rows:
        values = {f: "-" for f in TICKET_FIELDS[:TICKET_REQUIRED_WIDTH]} | fields
        lines.append((file, line, exported_at, landed_at, *(values.get(f) for f in TICKET_FIELDS)))
    return spark.createDataFrame(lines, TICKET_EXPORT_SCHEMA)


def day(month, number, hour=6):
    return datetime(2026, month, number, hour)


def life_of_one_ticket():
    states = [(1, 5, "Open"), (1, 6, "Open"), (1, 31, "Resolved"), (2, 1, "Resolved"), (2, 3, "Open"), (4, 2, "Open"), (4, 3, "Closed"), (4, 4, "Closed ")]
    return [(f"f{m}-{d}", 2, day(m, d), day(m, d), {"ticket_id": "7", "status": s, "assigned_group": "a"}) for m, d, s in states]


def versions(spark, rows):
    got = history.ticket_versions(exported(spark, rows)).where("ticket_id = 7").orderBy("version").collect()
    return [(r.version, r.valid_from, r.valid_to, r.status) for r in got]


def test_a_state_that_returns_is_a_new_version(spark):
    assert versions(spark, life_of_one_ticket()) == [
        (1, day(1, 5), day(1, 31), "Open"), (2, day(1, 31), day(2, 3), "Resolved"), (3, day(2, 3), day(4, 3), "Open"),
        (4, day(4, 3), day(4, 4), "Closed"), (5, day(4, 4), None, "Closed ")]


def test_late_and_repeated_files_change_nothing_but_what_they_say(spark):
    rows = life_of_one_ticket()
    assert versions(spark, rows[::-1] + rows[2:5]) == versions(spark, rows)
    late = ("late", 2, day(3, 1), day(6, 1), {"ticket_id": "7", "status": "Pending", "assigned_group": "a"})
    assert [v[1:] for v in versions(spark, [*rows, late])][2:5] == [
        (day(2, 3), day(3, 1), "Open"), (day(3, 1), day(4, 2), "Pending"), (day(4, 2), day(4, 3), "Open")]


def test_one_line_of_a_snapshot_counts(spark):
    lines = [("a", 9, "Open"), ("b", 2, "Pending"), ("b", 3, "Resolved"), ("a", 10, "Open")]
    rows = [(f, n, day(1, 5), day(1, 5), {"ticket_id": "7", "status": s}) for f, n, s in lines]
    assert versions(spark, rows) == [(1, day(1, 5), None, "Resolved")]


def test_last_versions_are_the_current_tickets(spark, root):
    last = history.ticket_history_job(spark, root).where("valid_to is null").select(*TICKET_FIELDS)
    current = tickets.current_tickets_job(spark, root).select(*TICKET_FIELDS)
    assert last.count() == current.count() and last.exceptAll(current).count() == 0


def test_backlog_counts_moves_between_groups_and_fills_days(spark):
    def line(number, at, ticket, status, group):
        return ("f", number, at, at, {"ticket_id": ticket, "status": status, "assigned_group": group})

    export = exported(spark, [
        line(2, day(1, 1, 8), "1", "Open", "a"), line(3, day(1, 1, 9), "1", "Pending", "a"), line(4, day(1, 4), "1", "Open", "b"),
        line(5, day(1, 2, 1), "2", "Open", "a"), line(6, day(1, 2, 2), "2", "Closed", "a"),  # opened and closed on one day
        line(7, day(1, 6), "3", "Resolved", "a"),
    ])
    last = export.selectExpr("date '2026-01-06' day").limit(1)
    got = history.backlog_by_day(history.ticket_versions(export, ["status", "assigned_group"]), last).orderBy("day", "assigned_group").collect()
    assert [tuple(r) for r in got] == [
        (date(2026, 1, 1), "a", 1, 1, 0), (date(2026, 1, 2), "a", 1, 0, 0), (date(2026, 1, 3), "a", 1, 0, 0), (date(2026, 1, 4), "a", 0, 0, 1),
        (date(2026, 1, 4), "b", 1, 1, 0), (date(2026, 1, 5), "b", 1, 0, 0), (date(2026, 1, 6), "b", 1, 0, 0)]


def test_versions_shuffle_the_export_once(spark, root):
    plan = history.ticket_history_job(spark, root)
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line for line in text.split("== Initial Plan ==")[0].splitlines()) == 1 and "ReusedExchange" in text
