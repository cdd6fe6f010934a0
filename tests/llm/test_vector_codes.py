"""Learned vector codes against rounds that compare every part with every entry."""

import numpy as np
import pytest

from tidewater.llm.vector_codes import compress_vectors, nearest_entries, restore_vectors


def compared_with_all(x, books):
    distances = ((x[:, :, None] - books[None]) ** 2).sum(3)
    return distances.argmin(2), distances.min(2).sum(1)


def direct(x, parts, size, rounds):
    x = x.reshape(len(x), parts, -1)
    books = x[:size].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codes, _ = compared_with_all(x, books)
        for p in range(parts):
            for entry in set(codes[:, p]):
                books[p, entry] = x[codes[:, p] == entry, p].sum(0) // (codes[:, p] == entry).sum()
    return *compared_with_all(x, books), books


@pytest.mark.parametrize("size", [4, 40, 500])
def test_equals_comparing_all(spark, size):
    # Made-up vectors: loose groups, many copies of one, and rows that cannot take part.
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.standard_normal((30, 8))[rng.integers(0, 30, 260)] + 0.3 * rng.standard_normal((260, 8)), np.ones((90, 8))])
    x = x.astype(np.float32)[rng.permutation(350)]
    rows = [(i, v.tolist(), "mine", i % 3) for i, v in enumerate(x)]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8), (-5, []), (900, [1.0] * 4)]
    vectors = spark.createDataFrame(rows + [(*r, "mine", 0) for r in odd], "vec_id long, embedding array<float>, error string, x int")
    coded, books = compress_vectors(vectors.repartition(3), parts=2, entries=size, scale=64)
    codes, errors, want = direct(np.floor(64 * x.astype(float)).astype(int), 2, size, 4)
    assert (books == want).all()
    assert coded.columns == ["vec_id", "x", "codes", "error"]
    got = sorted(tuple(r) for r in coded.collect())
    assert got == [(i, i % 3, codes[i].tolist(), errors[i]) for i in range(350)]
    restored = restore_vectors(coded, books, 64).filter("vec_id = 5").first()["restored"]
    assert (np.array(restored) * 64 == books[np.arange(2), codes[5]].ravel()).all()


def test_bounds_spare_comparisons_and_stay_right():
    # Made-up parts around 64 centres that move a little in each of ten rounds.
    rng = np.random.default_rng(8)
    entries = rng.integers(-500, 500, (64, 4)).astype(float)
    x = entries[rng.integers(0, 64, 2000)] + rng.integers(-40, 40, (2000, 4))
    codes, near, low = np.zeros(2000, int), np.full((2000, 9), -1), np.zeros((2000, 9))
    old = entries
    for turn in range(10):
        errors, measured = nearest_entries(x, codes, near, low, old, entries)
        distances = ((x[:, None] - entries) ** 2).sum(2)
        assert (codes == distances.argmin(1)).all() and (errors == distances.min(1)).all()
        assert turn == 0 or measured.mean() < 2
        old, entries = entries, entries + rng.integers(-5, 5, (64, 4))


def test_unusable_tables(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert compress_vectors(vectors)[0].isEmpty()
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], vectors.schema))
