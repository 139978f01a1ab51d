"""Decontamination against a search for every window in every text, on made-up rows."""

import random
import re

from tradelens.llm.contamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, size=13):
    doc, hit, found = words(text), set(), set()
    for key, item in items:
        own = words(item)
        for s in range(max(1, len(own) - size + 1)) if own else ():
            run = own[s:s + size]
            for at in range(len(doc) - len(run) + 1):
                if doc[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found |= {str(key)} if key is not None else set()
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def made_up_tables():
    rng = random.Random(4)
    vocabulary = ["the", "of", "Ünd", "über", "k2", "Zebra"] + [f"w{i}" for i in range(80)]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([14, 20, 40]))) for i in range(15)]
    items += [(20, "rare-pair"), (21, None), (22, "..."), (23, items[0][1]), (None, text(15)),
              (3, text(13)), (24, "the the the the the the the the the the the the the the")]
    docs = []
    for n in range(120):
        parts = [text(rng.randint(0, 60))]
        if n % 3:
            own = words(rng.choice(items)[1])
            cut = rng.randint(0, max(0, len(own) - 13))
            parts += [" ".join(own[cut:cut + rng.randint(5, 30)]).upper(), text(rng.randint(0, 300))]
        docs.append((n, "; ".join(parts)))
    docs += [(200, None), (201, ""), (202, "The " * 40), (203, "RARE pair"), (None, items[2][1]),
             (None, "something else"), (5, items[4][1]), docs[7], docs[7], (204, "x " * 30_000)]
    return docs, items


def test_same_as_searching_everywhere(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(k, t, 0, "w") for k, t in docs],
                                  "doc_id long, text string, places int, Contamination string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = contamination(frame, bench)
    assert out.columns == [*frame.columns, "contamination_"]
    got = sorted((str(r[0]), r[1] or "", *r[-1]) for r in out.collect())
    assert got == sorted((str(k), t or "", *plain(t, items)) for k, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r[-1]) for r in contamination(docs, none).collect()] == [(3, 0, [], False)]
    assert contamination(docs.where("false"), none).collect() == []
