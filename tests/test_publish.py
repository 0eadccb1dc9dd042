from collections import Counter

import pytest

from opslens.plans import caches_sql, publish, security_sql, tickets_sql
from tests.conftest import assert_same, duck_for, sf_dir

# (job, reference SQL, whether a second run returns the same rows or, since it only adds, none)
CASES = {
    "ticket lines": (publish.load_ticket_lines, tickets_sql.LAND_TICKET_EXPORTS_SQL, True),
    "links": (publish.reload_change_links, tickets_sql.CHANGE_LINKS_FULL_REFRESH_SQL, True),
    "feedback": (publish.reload_feedback, tickets_sql.FEEDBACK_FROM_REPORTS_SQL, True),
    "descriptions": (publish.fill_description_cache, caches_sql.DESCRIPTION_CACHE_FILL_SQL, False),
    "resolutions": (publish.refresh_resolution_cache, caches_sql.RESOLUTION_CACHE_REFRESH_SQL, True),
    "blocked files": (publish.publish_blocked_files_report, security_sql.BLOCKED_FILES_REPORT_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stored_rows_match_reference_sql_and_repeat(spark, tmp_path, name):
    job, query, again = CASES[name]
    small = sf_dir("sf0.001")
    first = job(spark, small, str(tmp_path))
    assert_same(first, duck_for(small), query)
    assert all(str(tmp_path) in file for file in first.inputFiles()) and first.inputFiles()
    rows = Counter(map(tuple, first.collect()))
    assert Counter(map(tuple, job(spark, small, str(tmp_path)).collect())) == (rows if again else Counter())


def test_handoff_files_hold_the_report_in_order(spark, tmp_path):
    small = sf_dir("sf0.001")
    report = publish.publish_handoff_report(spark, small, str(tmp_path)).collect()
    lines = publish.publish_handoff_lines(spark, small, str(tmp_path)).orderBy("line_no").collect()
    for folder in ("handoff", "handoff_lines"):
        text = "".join(part.read_text() for part in sorted((tmp_path / folder).glob("part-*")))
        assert text.split("\n")[:-1] == [r.line for r in lines]
        assert [int(line.split("~")[0]) for line in text.split("\n")[1:-1]] == [r.ticket_id for r in report]
