"""Hard negatives against scoring all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tradelens.llm import negatives
from tradelens.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def brute_force(rows, asked):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][0], whole[b][0]))
    out = []
    for a in filter(asked, whole):
        first = lambda ids, k: sorted(ids, key=lambda i: (-score(a, i), i))[:k]
        for p in first([i for i in whole if i != a and whole[i][1] == whole[a][1]], 5):
            near = [i for i in whole if whole[i][1] != whole[a][1]
                    and 30 * score(a, p) <= 100 * score(a, i) <= 90 * score(a, p)]
            out += [(a, p, r, i, score(a, p), score(a, i)) for r, i in enumerate(first(near, 10), 1)]
    return sorted(out)


def made_up(n, dims, seed):
    rng = random.Random(seed)
    grid = lambda: round(rng.gauss(0, 0.3) * 8) / 8  # coarse values, so that many scores are equal
    rows = [(i, [grid() for _ in range(dims)], rng.randrange(4), "x") for i in range(n)]
    rows += [(n + i, rows[7][1], rng.randrange(4), "copy") for i in range(60)]
    rows += [(5000, None, 1, ""), (5005, [None] * dims, 1, ""), (5010, [math.nan] * dims, 1, ""),
             (5015, [math.inf] + [0.0] * (dims - 1), 1, ""), (5020, rows[0][1], None, ""), (5025, [], 1, ""),
             (5030, [0.0] * dims, 2, "")]
    return rows


@pytest.mark.parametrize("block_values, block_anchors", [(10 ** 6, 10 ** 4), (1500, 20)])
def test_same_as_all_pairs(spark, monkeypatch, block_values, block_anchors):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block_anchors)
    rows = made_up(400, 12, 1)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert dict(got.dtypes) == {"anchor_id": "bigint", "positive_id": "bigint", "rank": "int",
                                "negative_id": "bigint", "positive_score": "bigint", "negative_score": "bigint"}
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 5 == 0)


def test_repeated_rows_count_once_and_few_rows_do(spark):
    rows = made_up(9, 3, 2)[:9]
    table = spark.createDataFrame(rows * 3, SCHEMA)
    got = hard_negatives(table, F.lit(True))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: True)


def test_empty_and_too_large(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    table = spark.createDataFrame([(1, [3e30], 1, ""), (2, [1.0], 1, "")], SCHEMA)
    with pytest.raises(ValueError):
        hard_negatives(table, F.lit(True))
