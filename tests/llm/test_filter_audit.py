"""The filter audit against a plain count over every document and order."""

import random
import re
from itertools import permutations

from opslens.llm import filter_audit

COLUMNS = "doc_id long, text string, source string, part string, mask int, digest string"


def failures(rows):
    """The failed filters of each row, one rule at a time."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        rules = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, earlier]
        found.append({name for name, failed in zip("ABCDE", rules) if failed})
    return found


def audited(rows, labels):
    """Every count of the audit by walking each document through each order."""
    failed, result = failures(rows), {}
    for part in {source or "" for _, _, source in rows}:
        members = [(i, f) for (i, _, source), f in zip(rows, failed) if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(members)
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in members) - len(gone), sum(f == {name} for _, f in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
                if len(gone) + sum(name in f for _, f in left):
                    assert not any(name in f for _, f in left)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                result[part, "".join(order), step].append(shapley[name])
    return result


def test_counts_equal_a_walk_through_every_order(spark):
    rng = random.Random(1)
    rows = []
    for k in range(120):
        words = [rng.choice(["aé", "Bee", "x", "$5"]) + (str(rng.randrange(400)) if k % 3 else "") for _ in range(rng.choice([5, 199, 200, 260]))]
        rows.append((k, rng.choice([" ", "\n\x0b "]).join(words), rng.choice(["s", "s", "t", None, ""])))
    rows += [(k + 200, rows[k][1], "u") for k in range(40)] + [rows[3], (None, rows[3][1], "s"), (None, None, None), (900, "", "s"), (901, None, "t")]
    labels = {k: (k % 2, k % 5 == 0) for k in range(0, 300, 3)}
    documents = spark.createDataFrame([(*row, "p", 1, "d") for row in rows], COLUMNS)
    marks = spark.createDataFrame([(k, good, int(toxic)) for k, (good, toxic) in labels.items()] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.filter_audit(documents, marks).collect()}
    assert got == audited(rows, labels)


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert filter_audit.filter_audit(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_the_first_failed_filter_of_an_order_removes_a_document():
    orders, steps = filter_audit.removal_steps(3)
    assert steps.shape == (8, 6)
    for column, order in enumerate(orders):
        for mask in range(8):
            assert steps[mask, column] == next((k for k, name in enumerate(order) if mask >> name & 1), 3)
