"""Nearest neighbours against comparing all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import neighbours
from tradelens.llm.neighbours import balanced_parts, nearest_neighbours, neighbour_graph, unit

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, asked, k=5):
    whole = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
             if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: float(a @ b / math.sqrt((a @ a) * (b @ b)))
    return {a: sorted(((-round(cosine(whole[a], v), 12), i) for i, v in whole.items() if i != a))[:k]
            for a in whole if asked(a)}


def by_query(found):
    out = {}
    for q, rank, i, score in sorted(map(tuple, found.collect())):
        out.setdefault(q, []).append((-round(score, 12), i))
        assert len(out[q]) == rank
    return out


def made_up(n, dims, seed, copies=0):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(12, dims))
    rows = [(i, (middle[i % 12] + rng.normal(size=dims) * 0.5).tolist(), "x") for i in range(n)]
    rows += [(n + i, rows[3][1], "copy") for i in range(copies)]
    return rows + [(90_000, None, ""), (90_005, [None] * dims, ""), (90_010, [math.nan] * dims, ""),
                   (90_015, [0.0] * dims, ""), (90_020, [], ""), (90_025, [-math.inf] * dims, "")]


def test_one_part_is_exact_with_ties_and_copies(spark):
    rows = made_up(120, 6, 1, copies=40)
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert dict(got.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "double"}
    assert by_query(got) == brute_force(rows, lambda i: i % 5 == 0)


@pytest.mark.parametrize("block", [10 ** 6, 70])
def test_parts_find_most_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "PART_ROWS", 150)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block)
    rows = made_up(2500, 16, 2, copies=700)
    got = by_query(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0))
    true = brute_force(rows, lambda i: i % 5 == 0)
    assert got.keys() == true.keys() and all(len(x) == 5 for x in got.values())
    found = sum(len(set(got[q]) & set(true[q])) for q in true) / (5 * len(true))
    assert found >= 0.93


def test_few_rows_repeated_rows_and_none(spark):
    rows = made_up(4, 3, 3)
    got = nearest_neighbours(spark.createDataFrame(rows * 2, SCHEMA), F.lit(True))
    assert by_query(got) == brute_force(rows, lambda i: True)
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert nearest_neighbours(spark.createDataFrame(rows[:1], SCHEMA), F.lit(True)).collect() == []


def test_parts_are_even_and_keep_neighbours_together():
    vectors = unit(np.array([v for _, v, _ in made_up(960, 8, 4)[:960]]))
    graph = neighbour_graph(vectors, 10)
    part = balanced_parts(vectors, graph, 8)
    assert set(np.bincount(part, minlength=8)) == {120}
    together = (part[graph] == part[:, None]).mean()
    assert together > 0.5
