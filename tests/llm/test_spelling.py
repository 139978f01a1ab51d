"""Spelling variants against comparing all pairs of words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.plans import plan_text
from tradelens.llm.corpus import stored
from tradelens.llm.spelling import letter_runs, near_words, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, min_letters=6, min_count=5, ratio=5):
    counts = {w: n for w, n in Counter(filter(None, words)).items() if len(w) >= min_letters and n >= min_count}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = top if top and counts[top] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def occurrences(spark, words):
    return spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")


def test_forms_match_all_pairs(spark):
    rng = random.Random(3)
    words = []
    for _ in range(400):  # few letters, so that many words are near each other
        words += ["".join(rng.choices("abcé", k=rng.randint(5, 8)))] * rng.choice([1, 4, 5, 6, 25, 30, 150])
    got = spelling_variants(occurrences(spark, words))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    expected = brute_force(words)
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(form for _, form, *_ in rows)


def test_every_near_pair_is_found_once(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcdefgh", k=6)) for _ in range(900)}
    words |= {w[:2] + "z" + w[2:] for w in list(words)[:200]} | {w[::-1] for w in list(words)[:50]}
    got = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    pairs = [(r["word"], r["near"]) for r in got.collect()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_chain_of_forms_is_followed_to_its_end(spark):
    chain = ["abcdefg", "abcdefh", "abcdeih", "abcjeih", "akcjeih"]
    words = [w for i, w in enumerate(chain) for _ in range(5 * 5 ** i)]
    rows = {r["word"]: r["root"] for r in spelling_variants(occurrences(spark, words)).collect()}
    assert rows == dict.fromkeys(chain, chain[-1])


def test_runs_of_odd_texts(spark):
    texts = [None, "", "12 34", "ÀB-cÿ x÷y\nÉTÉ_Z", "a" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").orderBy("i")
    got = [r[0] for r in rows.select(letter_runs(F.col("text"))).collect()]
    assert got == [[], [], [], ["Àb", "cÿ", "x÷y", "ÉtÉ", "z"], ["a" * 50_000]]


def test_no_words(spark):
    assert spelling_variants(occurrences(spark, [None, "", "short"])).collect() == []
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_signatures_are_never_broadcast(spark):
    # Stored words look small, although each of them has many signatures.
    words = stored(spark.range(500).selectExpr("concat('letter', chr(97 + id % 26), chr(97 + id % 19)) AS word", "id AS n"),
                   "test-words")
    plan = plan_text(near_words(words))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
