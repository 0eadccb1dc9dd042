import pytest

from opslens.plans import history, service, service_sql, tickets
from tests.conftest import assert_same, duck_for
from tests.test_history import day, exported

CASES = {
    "team_report_changes": (service.team_report_changes_job, service_sql.TEAM_REPORT_CHANGES_SQL),
    "service_scorecard": (service.service_scorecard_job, service_sql.SERVICE_SCORECARD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, duck, name):
    job, query = CASES[name]
    assert_same(job(spark, root), duck, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_root, name):
    job, query = CASES[name]
    assert_same(job(spark, odd_root), duck_for(odd_root), query)


def test_tickets_that_have_not_left_are_the_team_scope(spark, root):
    last = {}
    for r in service.team_report_changes_job(spark, root).orderBy("day").collect():
        last[r.ticket_id] = r.change
    assert {t for t, change in last.items() if change != "left"} == {r.ticket_id for r in tickets.team_scope_job(spark, root).collect()}


def test_a_day_counts_by_its_last_state(spark):
    """A made-up ticket: enters, is changed and changed back within a day, is updated at midnight sharp, and leaves."""
    states = [(day(1, 5), "ann", "Open"), (day(1, 6, 8), "ann", "Pending"), (day(1, 6, 9), "ann", "Open"),
              (day(1, 8, 0), "ann", "Closed"), (day(1, 9), "bob", "Closed"), (day(1, 10), "bob", "Open")]
    rows = [(f"f{n}", 2, at, at, {"ticket_id": "7", "owner": owner, "requestor": "eve", "assigned_group": "x", "status": status})
            for n, (at, owner, status) in enumerate(states)]
    versions = history.ticket_versions(exported(spark, rows))
    team = spark.createDataFrame([("ann",), ("ann",)], "line string")
    got = service.team_report_changes(versions, team, "core").orderBy("day").collect()
    assert [(r.day.day, *r[2:]) for r in got] == [
        (5, "entered", [], None, "Open"), (8, "updated", ["status"], "Open", "Closed"), (9, "left", [], "Closed", "Closed")]


def test_scorecard_counts_each_ticket_once(spark):
    """Ten made-up tickets of one group, the first of them reopened twice and rated three times."""
    solved = spark.createDataFrame(
        [(n, "Closed", day(3, 1, 0), day(3, 1, n), None) for n in range(1, 11)] + [(11, "Open", day(3, 1), day(3, 2), None)],
        "ticket_id long, status string, created_time timestamp_ntz, resolved_on timestamp_ntz, assigned_group string")
    states = ["Open", "Closed", None, "Resolved", "Open", "Closed"]
    versions = spark.createDataFrame(
        [(1, n, s) for n, s in enumerate(states)] + [(2, 1, "Resolved"), (2, 2, "Closed")], "ticket_id long, version int, status string")
    feedback = spark.createDataFrame([(1, " 5 "), (1, "2"), (1, "2"), (2, "6"), (2, None), (99, "1")], "ticket_id long, satisfaction string")
    got = service.service_scorecard(solved, versions, feedback).collect()
    assert [tuple(r)[1:] for r in got] == [(None, 10, 5.5, 9, 1, 3, 3.0)]
