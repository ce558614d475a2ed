"""Vector codes against plain integer k-means, on invented vectors."""

import numpy as np

from geoweave.llm import vector_codes

SCHEMA = "id long, code array<float>, group int, error string"


def _vectors(n: int, width: int = 8) -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, width))
    return [(5 * i, (centres[i % 30] + rng.normal(size=width) / 8).astype(np.float32).tolist(), i % 3 or None, "x") for i in range(n)]


def _expected(rows, parts, size, rounds):
    vectors = np.floor(256 * np.array([v for _, v, *_ in sorted(rows)], np.float64)).astype(np.int64).reshape(len(rows), parts, -1)
    books = vectors[:size].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        for part in range(parts) if turn < rounds else ():
            for entry in np.unique(codes[:, part]):
                mine = vectors[codes[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return codes, squares.min(axis=2).sum(axis=1), books


def test_codes_equal_plain_k_means(spark):
    rows = _vectors(900)
    rows += [(i + 1, v, g, e) for i, v, g, e in rows[:300]]  # ties: the same vectors again
    for parts, size, rounds in ((4, 64, 5), (2, 16, 2), (8, 1, 1)):
        odd = [(1, None, 1, None), (2, [], 1, None), (3, [float("nan")] * 8, 1, None), (4, [1.0] * 7 + [None], 1, None)]
        odd += [(6, [float("inf")] * 8, 1, None), (7, [1.0] * 4, 1, None), (8, [1e30] * 8, 1, None), (None, [1.0] * 8, 1, None)]
        kept = [row for row in rows if row[0] not in {1, 2, 3, 4, 6, 7, 8}]
        table = spark.createDataFrame(kept + odd, SCHEMA).repartition(5)
        found, books = vector_codes.vector_codes(table, "id", "code", "group", parts, size, rounds)
        codes, errors, expected = _expected(kept, parts, size, rounds)
        assert (books == expected).all()
        found = sorted(found.collect())
        assert [(r["id"], list(r["code"]), r["error"]) for r in found] == [
            (row[0], code.tolist(), error) for row, code, error in zip(sorted(kept), codes, errors, strict=True)
        ]


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(5)
    book = rng.integers(-500, 500, (64, 4))
    values = book[rng.integers(0, 64, 5000)] + rng.integers(-40, 40, (5000, 4))
    entries, bounds, _ = vector_codes.compare_all(values, book, 8)
    after = book + rng.integers(-3, 4, book.shape)
    moved = np.sqrt(((after - book) ** 2).sum(axis=1))
    entries, _, squares, needed = vector_codes.compare_unsure(values, after, moved, entries, bounds)
    every = ((values[:, None] - after[None]) ** 2).sum(axis=2)
    assert (entries[:, 0] == every.argmin(axis=1)).all() and (squares == every.min(axis=1)).all()
    assert (needed == 1).mean() > 0.8


def test_no_vectors_and_few(spark):
    found, books = vector_codes.vector_codes(spark.createDataFrame([], SCHEMA), "id", "code")
    assert found.isEmpty() and not books.size
    few = _vectors(2, 16)
    found, books = vector_codes.vector_codes(spark.createDataFrame(few, SCHEMA), "id", "code")
    codes, _, expected = _expected(few, 16, 64, 2)
    assert [list(r["code"]) for r in found.orderBy("id").collect()] == codes.tolist() and (books == expected).all()
