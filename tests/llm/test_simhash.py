"""SimHash near-duplicates against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from tradelens.llm.components import components
from tradelens.llm.simhash import links_by_anchor, near_duplicates, simhash, anchors


def plain_print(text, shingle=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    runs = [words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, max_bits=4):
    prints = [plain_print(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (k, _), g in zip(rows, group):
        if k is not None:
            least[g] = min(k, least.get(g, k))
    return sorted((str(k), f"{p:016x}", least.get(g)) for (k, _), p, g in zip(rows, prints, group))


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgÉ", k=rng.randint(1, 6))) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 300))) for _ in range(12)]
    rows = []
    for n in range(160):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((n, " ".join(words)))
    odd = [None, "", " \n\t", "one", "ONE", "a b c", "a b c d", "x " * 5000, base[0], base[0]]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)] + [(7, rows[7][1]), (None, "a b c")]


def test_same_components_as_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows],
                                 "doc_id long, text string, print int, near string")
    out = near_duplicates(docs)
    assert out.columns == [*docs.columns, "near_"]
    got = sorted((str(r[0]), r[-1][0], r[-1][1]) for r in out.collect())
    assert got == plain_components(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []


@pytest.mark.parametrize("max_bits", [3, 4, 7])
def test_near_fingerprints_share_an_anchor(max_bits):
    rng = np.random.default_rng(5)
    one = rng.integers(-2**63, 2**63 - 1, 3000)
    two = one.copy()
    for _ in range(max_bits):
        two ^= (np.uint64(1) << rng.integers(0, 64, len(two)).astype(np.uint64)).view(np.int64)
    keys, rows = anchors(np.r_[one, two], max_bits)
    homes = [set() for _ in range(2 * len(one))]
    for key, row in zip(keys, rows):
        homes[row].add(int(key))
    assert all(homes[i] & homes[i + len(one)] for i in range(len(one)))


def test_large_groups_are_connected_by_few_links():
    centre = 0x1234_5678_9ABC_DEF0
    prints = np.array([centre ^ (1 << i) ^ (1 << j) for i in range(40) for j in range(i)])
    links = links_by_anchor(np.zeros(len(prints), dtype=np.int64), prints, 4)
    assert links.shape[1] == len(prints) - 1
    assert set(links.ravel()) == set(prints)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS x", "id - 1 AS y").union(
        spark.sql("SELECT 500L, 500L UNION ALL SELECT 601L, 600L"))
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {**{n: 0 for n in range(300)}, 600: 600, 601: 600}


def test_fingerprint_of_short_texts():
    assert simhash("Ab  cd") == simhash("ab cd") and simhash("") == simhash(None) == 0
