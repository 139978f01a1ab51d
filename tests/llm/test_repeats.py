"""Removal of repeated passages against a count of every passage, on made-up texts."""

import hashlib
import random
from collections import Counter

from tradelens.llm.repeats import LENGTH, without_repeats


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [prose(rng.choice([150, 199, 200, 201, 260, 500, 900])) for _ in range(25)]
    texts = []
    for _ in range(150):
        parts = [prose(rng.randint(0, 400))]
        for _ in range(rng.randint(0, 3)):
            own = rng.choice(shared)
            at = rng.randint(0, 60)
            parts += [own[at:], prose(rng.choice([0, 1, 40]))]
        texts.append("".join(parts))
    edited = list(shared[-1] + prose(700))
    for _ in range(30):
        edited[rng.randrange(len(edited))] = "X"
        texts.append("".join(edited))
    return texts + [None, "", "short", "ab" * 300, "z" * 199, "y" * 200, "x" * 201, texts[3], texts[3],
                    prose(700) * 2, "q" * 5000 + prose(10)]


def test_same_as_counting_every_passage(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key int, repeats int")
    out = without_repeats(docs)
    assert out.columns[-1] == "repeats_"
    got = [(r["repeats_"]["n_bytes"], sum(s["to"] - s["from"] for s in r["repeats_"]["spans"]),
            len(r["repeats_"]["spans"]), r["repeats_"]["kept_sha256"])
           for r in sorted(out.collect(), key=lambda r: r["doc_id"])]
    assert got == plain(texts)


def test_long_texts_and_empty_table(spark):
    rng = random.Random(13)
    long = "".join(rng.choices("abcdefgh", k=1_300_000))
    docs = spark.createDataFrame([(1, long), (2, "y" + long[524_200:525_000])], "doc_id long, text string")
    spans = {r["doc_id"]: [tuple(s) for s in r["repeats"]["spans"]] for r in without_repeats(docs).collect()}
    assert spans == {1: [(524_200, 525_000)], 2: [(1, 801)]}
    assert without_repeats(docs.where("false")).collect() == []
