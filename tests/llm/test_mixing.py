"""Source mixing against a plain water-filling, on made-up tables."""

import random
from collections import Counter

import pytest

from tradelens.llm.mixing import mixed


def plain_targets(sizes, weights, share, epochs):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > epochs * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: epochs * sizes[s] for s in over}
        left -= sum(epochs * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("share,epochs", [(1.5, 2), (0.3, 2), (5.0, 3)])
def test_reaches_targets(spark, share, epochs):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([1, 5, rng.randint(6, 300)]), rng.choice(["a", "a", "a", "B", "é", "z", None]))
            for i in range(700)]
    rows += [(900, None, "a"), (901, "", "empty"), (None, "x y", "B")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mix int")
    out = mixed(docs, (3, 1, 2), share, epochs)
    assert out.columns[-1] == "mix_"
    got = out.collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, out.collect()))
    sizes, taken = Counter(), Counter()
    for r in got:
        assert r["mix_"]["size"] == len((r["text"] or "").split())
        assert r["mix_"]["taken"] == r["mix_"]["size"] * r["mix_"]["copies"]
        assert r["mix_"]["copies"] <= epochs
        sizes[r["source"]] += r["mix_"]["size"]
        taken[r["source"]] += r["mix_"]["taken"]
    want = plain_targets(sizes, (3, 1, 2), share, epochs)
    for r in got:
        assert r["mix_"]["source_size"] == sizes[r["source"]]
        assert r["mix_"]["target"] == pytest.approx(want[r["source"]])
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 3 for s in want)


def test_texts_without_words_keep_the_limit(spark):
    docs = [(i, "w w" if i % 2 else "", "small") for i in range(200)] + [(1000, "w " * 5000, "large")]
    got = mixed(spark.createDataFrame(docs, "doc_id long, text string, source string"), (1, 1), 1.5, 2).collect()
    assert {r["mix"]["copies"] for r in got if r["source"] == "small" and r["text"]} == {2}
    assert all(r["mix"]["copies"] <= 2 for r in got)


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, "", "a")], "doc_id long, text string, source string")
    assert [tuple(r[-1]) for r in mixed(docs, (3, 1, 2), 1.5, 2).collect()] == [(0, 0, 0.0, 0, 0)]
    assert mixed(docs.where("false"), (3, 1, 2), 1.5, 2).collect() == []
