from collections import Counter

import pytest

from opslens.plans import issue_types, tickets


def by_trial(rows, prior=issue_types.PRIOR):
    """The suggestion for each ticket from scores of all types over all other tickets."""
    typed = [r for r in rows if r[1] and r[1].strip(" ")]
    totals, cells, sizes = Counter(r[1] for r in typed), Counter(r[1:] for r in typed), Counter(r[2:] for r in typed)
    found = {}
    for ticket, own, *cell in rows:
        is_typed = bool(own and own.strip(" "))
        scores = [((cells[t, *cell] - (t == own)) * len(typed) + prior * (n - (t == own)) if cells[t, *cell] else prior * (n - (t == own)), t)
                  for t, n in totals.items() if n > (t == own)]
        score, best = max(scores, default=(None, None))
        found[ticket] = (best, best and score / (len(typed) * (sizes[tuple(cell)] - is_typed + prior)))
    return found


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_equals_scoring_all_types(spark, request, folder):
    current = tickets.current_tickets_job(spark, request.getfixturevalue(folder))
    rows = [tuple(r) for r in current.select("ticket_id", "issue_type", "category", "sub_category").collect()]
    got = {r.ticket_id: (r.suggestion, r.confidence) for r in issue_types.issue_type_suggestions(current).collect()}
    want = by_trial(rows)
    assert {t: s for t, (s, _) in got.items()} == {t: s for t, (s, _) in want.items()}
    assert all(c == pytest.approx(want[t][1]) and (c is None or 0 <= c <= 1) for t, (_, c) in got.items())
    typed = [r for r in rows if r[1] and r[1].strip(" ")]
    commonest = Counter(r[1] for r in typed).most_common(1)[0][1]
    assert sum(got[r[0]][0] == r[1] for r in typed) >= commonest - 0.05 * len(typed)


def test_own_type_never_counts(spark):
    """Made-up tickets: a category of its own type against a commoner one, a type that occurs once, and blank types."""
    rows = [(n, "net", "a", "x") for n in range(4)] + [(n, "disk", "b", None) for n in range(10, 30)]
    rows += [(40, "rare", "c", "y"), (41, None, "a", "x"), (42, "  ", "b", None), (43, "", "new", "new")]
    frame = lambda some: spark.createDataFrame(some, "ticket_id long, issue_type string, category string, sub_category string")
    got = {r.ticket_id: r.suggestion for r in issue_types.issue_type_suggestions(frame(rows)).collect()}
    assert got == {t: s for t, (s, _) in by_trial(rows).items()}
    assert (got[40], got[41], got[42], got[43]) == ("disk", "net", "disk", "disk")
    alone = issue_types.issue_type_suggestions(frame([(1, "net", "a", "x"), (2, None, "a", "x")])).orderBy("ticket_id").collect()
    assert [tuple(r)[2] for r in alone] == [None, "net"] and alone[0].confidence is None
