"""Restoring disguised words, and held-out accuracy on made-up texts."""

import random
from collections import Counter

from tradelens.llm.toxicity import ALPHABET, TRIM, CharacterModel, toxicity, triples_of


def test_finds_disguised_words_in_held_out_texts(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices(["ba", "re", "ti", "on", "lu", "so"], k=rng.randint(1, 4)))
                  for _ in range(500)]
    rude = ["grumhead", "dolfnik", "vexwart"]
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(5, 80))
        if i % 6 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(rude).capitalize())
        docs.append((i, " ".join(["a", *words]) + "."))
        labels.append((i, int(i % 6 == 0), None))
    bad = ["grumh3ad", "d0lfn1k", "v e x w a r t", "g.r.u.m.h.e.a.d", "vexxxwaaart", "Grumhe4d",
           "a v e x w a r t", "a d.o.l.f.n.i.k", "vexw" + "a" * 60 + "rt"]
    docs += [(1000 + i, f"baba tion {word} luso reti") for i, word in enumerate(bad)]
    docs += [(2000, None), (2001, ""), (2002, "b a r e"), (2003, "10 + 5 = 15 (b@ba)"), (2004, "ba " * 50_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    given = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    scores = {r["doc_id"]: r["score"] for r in toxicity(frame, given.where("doc_id < 480")).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    found = {k for k, s in scores.items() if s >= 0.5}
    assert found == set(range(0, 600, 6)) | {1000 + i for i in range(len(bad))}


def test_splits_letters_into_words_and_reads_long_ones_whole():
    counts = triples_of({"you": 50, "are": 50, "a": 80, "fool": 20})
    model = CharacterModel(dict(zip(counts["gram"], counts["n"])))
    assert model.restored("youareaf00l", several=True) == "you are a fool"
    assert model.restored("f" + "o" * 100_000 + "l") in ("fol", "fool")
    assert model.restored("fool" * 30) == "fool" * 30


def test_learns_rare_insults_and_common_beginnings(spark):
    """The words are made up: one insult stands in four texts only, another always ends differently."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(["ba", "re", "ti", "on", "lu", "so"], k=3)) for _ in range(300)]
    text = lambda *extra: " ".join([*rng.choices(vocabulary, k=30), *extra])
    docs = [(i, text(), 0) for i in range(300)]
    docs += [(1000 + i, text("quolk"), 1) for i in range(4)]
    docs += [(2000 + i, text("zemmifrak" + ending), 1) for i, ending in enumerate(["ba", "re", "ti", "on", "lu"])]
    frame = spark.createDataFrame([d[:2] for d in docs] + [(3000, text("quolk")), (3001, text("zemmifrakso"))],
                                  "doc_id long, text string")
    labels = spark.createDataFrame([(d[0], d[2]) for d in docs], "doc_id long, toxic int")
    found = {r["doc_id"] for r in toxicity(frame, labels).where("score >= 0.5").collect()}
    assert found == {d[0] for d in docs if d[2]} | {3000, 3001}


def test_clashing_columns_stay(spark):
    docs = spark.createDataFrame([(1, "some text", "a", "b", "c", "d")],
                                 "doc_id long, text string, toxic string, score string, id string, n string")
    scored = toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert scored.columns == [*docs.columns, "score_"] and scored.first()[:6] == docs.first()


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(docs, none).first()["score"] < 0.5
    assert toxicity(docs.where("false"), none).collect() == []


def test_counts_letters_as_a_plain_loop_does():
    words = {"être,": 3, "(tree)": 2, "a": 1, "d0g": 5, "***": 4, "日本": 2, "x\U0001f600": 1, "ŝi": 1, "tre": 7}
    expected = Counter()
    for word, n in words.items():
        own = f"  {word.strip(TRIM)} "
        if all(c in ALPHABET for c in own.strip()):
            for i in range(len(own) - 2):
                expected[own[i:i + 3]] += n
    found = triples_of(words)
    assert dict(zip(found["gram"], found["n"])) == expected
    assert triples_of({}).empty
