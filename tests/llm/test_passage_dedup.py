"""Removal of repeated passages against a plain comparison of all windows."""

import random
import re

import numpy as np

from opslens.llm import passage_dedup
from opslens.llm.passage_dedup import WINDOW

COLUMNS = "doc_id long, text string, runs string, window string, first int"


def left_by_comparison(rows):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            if i is not None:
                first[tuple(words[k : k + WINDOW])] = min(i, first.get(tuple(words[k : k + WINDOW]), i))
    result = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if i is not None and first[tuple(words[k : k + WINDOW])] < i:
                gone |= set(range(k, k + WINDOW))
        result.append((i or -1, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result)


def test_what_is_left_equals_a_comparison_of_all_windows(spark):
    rng = random.Random(7)
    vocabulary = [f"w{k}é" for k in range(400)]
    passages = [rng.choices(vocabulary, k=size) for size in (49, 50, 51, 60, 75, 130, 400, 3000)]
    rows = []
    for k in range(160):
        words = []
        for _ in range(rng.randrange(4)):
            words += rng.choices(vocabulary, k=rng.choice([0, 1, 5, 80]))
            passage = rng.choice(passages)
            cut = rng.choice([0, 0, 1, 20])
            words += passage[cut:]
        if words and k % 5 == 0:
            words[rng.randrange(len(words))] = "changed"
        rows.append((k, rng.choice([" ", " \t\x0b\n"]).join(words)))
    rows += [(200, " ".join(["same"] * 300)), (201, " ".join(["same"] * 70 + ["other"] + ["same"] * 51)), (202, " ".join(["a", "b"] * 90)), (203, " ".join(["b", "a"] * 60))]
    rows += [(300, None), (301, ""), (302, " \n"), rows[9], rows[9], (None, rows[9][1]), (9, " ".join(passages[-1])), (303, "\x1c".join(passages[3]))]
    documents = spark.createDataFrame([(i, text, "r", "w", 1) for i, text in rows], COLUMNS).repartition(5)
    got = passage_dedup.without_repeated_passages(documents).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id or -1, r.n_words, r.n_removed, r.text) for r in got) == left_by_comparison(rows)
    assert sum(r.n_removed for r in got) > 10_000


def test_no_documents_give_no_rows(spark):
    assert passage_dedup.without_repeated_passages(spark.createDataFrame([], COLUMNS)).count() == 0


def test_windows_pick_the_lowest_part():
    values = np.random.default_rng(1).integers(0, 50, 500)
    for width in (1, 2, 7, 38):
        expected = [k + values[k : k + width].argmin() for k in range(500 - width + 1)]
        assert passage_dedup.lowest_places(values, width).tolist() == expected
    assert len(passage_dedup.lowest_places(values[:3], 7)) == 0
