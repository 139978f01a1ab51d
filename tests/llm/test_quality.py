"""Text statistics against plain counting, and verdicts on made-up groups of texts."""

import random
import re

from tradelens.llm.quality import quality_verdicts, text_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "a b c d", "a b c d e", "a a a a a a a", " x y \x1cz",
             "same line\nsame line\n\n\nsame line ", "# * $ % & | < > é\U0001f600"]
    texts += [rng.choice(" \t\n").join(rng.choices("abcdé|", k=rng.randint(1, 150)))
              for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in text_statistics(rows, ["doc_id"]).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_rejects_outliers_and_keeps_prose(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(4000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [(i, prose(rng.randint(15, 400)), "en", "big" if i % 4 else None) for i in range(400)]
    rows += [(1000 + i, prose(100).replace(" ", "*** "), "en", "big") for i in range(30)]
    rows += [(2000, "too short", "en", "big"), (2001, None, None, None),
             (2002, "on and on it goes " * 50, "en", "big"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 7) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_words int")
    out = quality_verdicts(docs, ["doc_id", "n_words"]).select("doc_id", "quality.*").collect()
    assert len(out) == len(rows)
    kept = {r["doc_id"] for r in out if r["kept"]}
    assert kept == set(range(400))
    assert {r["doc_id"] for r in out if r["base_failed"]} == {2000, 2001, 2002}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_verdicts(docs).collect() == []
