from datetime import datetime

import pytest

from opslens.plans import suggestions, suggestions_sql
from tests.conftest import assert_same, duck_for

TICKETS = "ticket_id long, status string, title string, resolved_on timestamp_ntz"


def test_matches_comparison_of_all_pairs(spark, root, duck):
    assert_same(suggestions.resolution_suggestions_job(spark, root), duck, suggestions_sql.RESOLUTION_SUGGESTIONS_SQL)


def test_odd_rows(spark, odd_root):
    assert_same(suggestions.resolution_suggestions_job(spark, odd_root), duck_for(odd_root), suggestions_sql.RESOLUTION_SUGGESTIONS_SQL)


def suggested(spark, rows, texts):
    tickets = spark.createDataFrame([(i, s, t, None if d is None else datetime(2026, 1, d)) for i, s, t, d in rows], TICKETS)
    found = suggestions.resolution_suggestions(tickets, spark.createDataFrame(texts, "ticket_id long, text string"))
    return [tuple(r)[:4] for r in found.orderBy("ticket_id", "position").collect()]


def test_ties_order_and_threshold(spark):
    # Tickets made up for this test.
    rows = [(1, "Open", "Disk  FULL on web\tweb", None), (2, None, "a b c d e f g h", None), (3, "RESOLVED", " \n", None), (4, "Open", "alone", None)]
    rows += [(10, "Closed", "web disk on full", 3), (11, "Closed", "web disk on full", 5), (12, "Resolved", "full web disk on", 5), (13, "Closed", "full web disk on", None)]
    rows += [(20, "Closed", "a b c d e f", 1), (21, "Closed", "a b c d e f x", 1), (22, "Closed", "a b c d e f g", None), (23, "Closed", "disk full on web", 9)]
    texts = [(i, f"text {i}") for i in (10, 11, 12, 13, 20, 21, 22, 2)] + [(23, ""), (99, "x")]
    assert suggested(spark, rows, texts) == [
        (1, 1, 12, 1.0), (1, 2, 11, 1.0), (1, 3, 10, 1.0), (2, 1, 22, 0.875), (2, 2, 20, 0.75)]


@pytest.mark.parametrize("size", range(1, 13))
def test_no_pair_at_the_threshold_is_lost(spark, size):
    words = [f"w{k:02}" for k in range(size)]
    rows = [(1, "Open", " ".join(words), None)]
    rows += [(10 + k, "Closed", " ".join(words[:k] + words[k + 1 :]), None) for k in range(size)]
    rows += [(50 + k, "Closed", " ".join([*words, *(f"x{j}" for j in range(k))]), None) for k in range(1, 5)]
    tickets = spark.createDataFrame(rows, TICKETS)
    sets = tickets.select("ticket_id", suggestions.title_words(tickets.title).alias("words"))
    found = suggestions.similar_sets(sets.where("ticket_id = 1").select("words"), sets.where("ticket_id > 1 and size(words) > 0").select("words"))
    expected = size * ((size - 1) / size >= 0.75) + sum(size / (size + k) >= 0.75 for k in range(1, 5))
    assert found.count() == expected
