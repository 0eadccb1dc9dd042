"""Vector codes against a full search over all entries in every round."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslens.llm import vector_codes

COLUMNS = "vec_id long, embedding array<double>, label int, code string, error long, sums int"


def full_search(vectors, parts, entries, rounds, scale):
    values = np.floor(np.asarray(vectors) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if step < rounds:
            for part in range(parts):
                for entry in range(books.shape[1]):
                    held = values[codes[:, part] == entry, part]
                    if len(held):
                        books[part, entry] = held.sum(axis=0) // len(held)
    return codes, distances.min(axis=2).sum(axis=1), books


def test_codes_equal_a_full_search(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 16)).round(1), np.zeros((20, 16)), rng.normal(size=(200, 16)) * 0.01])
    vectors[5] = vectors[2]  # equal entries: ties go to the lower index
    odd = [(None, None), (-5, None), (-4, [1.0, None] * 8), (-3, [float("nan")] * 16), (-2, [float("inf")] * 16)]
    rows = [(k, v.tolist(), k % 3, "c", 0, 0) for k, v in enumerate(vectors)] + [(i, v, None, "c", 0, 0) for i, v in odd]
    coded, books = vector_codes.coded_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3), scale=64)
    codes, errors, expected = full_search(vectors, vector_codes.PARTS, vector_codes.ENTRIES, vector_codes.ROUNDS, 64)
    assert (books == expected).all()
    got = {r.vec_id: (r.code, r.error) for r in coded.select("record.vec_id", "code", "error").collect()}
    assert got == {k: (codes[k].tolist(), errors[k]) for k in range(len(vectors))}


def test_balls_skip_nothing_that_matters():
    rng = np.random.default_rng(4)
    for size in (1, 50, 3000):
        values, entries = rng.integers(-9, 9, (size, 2)), rng.integers(-9, 9, (16, 2))
        distances = ((values[:, None] - entries) ** 2).sum(axis=2)
        for held in (np.zeros(size, int), rng.integers(0, 16, size), distances.argmin(axis=1)):
            codes, least = vector_codes.nearest_entries(values, held, entries)
            assert (codes == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


@pytest.mark.parametrize("vectors, codes", [
    ([], []),
    ([[1.0]], [[0] * 8]),
    ([[1.0] * 9, [1.0] * 9, [2.0, 1e300], []], [[0] * 8, [0] * 8, [2] * 8, [3] * 8]),
])
def test_few_short_and_huge_vectors(spark, vectors, codes):
    table = spark.createDataFrame([(k, v, 1, "c", 0, 0) for k, v in enumerate(vectors)], COLUMNS)
    coded, books = vector_codes.coded_vectors(table)
    assert books.shape[1] == len(vectors)
    assert [len(r.code) for r in coded.collect()] == [8 for _ in codes]


def test_hex_codes_have_two_digits(spark):
    code = spark.range(1).select(vector_codes.hex_code(F.array(F.lit(0), F.lit(10), F.lit(255))).alias("code")).first().code
    assert code == "000aff"
