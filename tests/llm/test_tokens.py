"""Token counts against encoding whole texts."""

import os
import random
import resource
import subprocess
import sys

import pandas as pd
from hypothesis import given, settings, strategies as st

from tradelens.llm.tokens import TokenCounter, token_count, worker_counter

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
COUNTER = TokenCounter(open(FILE, encoding="utf-8").read(), batch_bytes=40)


def plain(text):
    return len(COUNTER.tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\r\x1c\x85\xa0 ab1é'!<|_", max_size=120), max_size=4))
def test_cuts_don_t_change_counts(texts):
    assert list(COUNTER.count(pd.Series(texts, dtype=object))) == [plain(t) for t in texts]


def test_column_of_odd_texts(spark):
    rng = random.Random(8)
    long = " ".join("".join(rng.choices("abcdefé", k=rng.randint(1, 9))) for _ in range(60_000))
    texts = [None, "", " ", "a <|endoftext|> b<|endoftext|>", "it's  two", "x" * 5000, long, "a", "a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows.select("doc_id", token_count(spark, rows["text"], FILE).alias("n")).collect()
    assert [r["n"] for r in sorted(got)] == [plain(t) for t in texts]


def test_many_tasks_of_a_worker_share_one_tokenizer():
    definition = open(FILE, encoding="utf-8").read()
    worker_counter(definition).count(pd.Series(["to begin with"]))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    for task in range(40):
        # Tasks get the definition anew, so it is equal but not the same object.
        counter = worker_counter("".join([definition[:1], definition[1:]]))
        assert counter.count(pd.Series([f"task {task}"]))[0] == plain(f"task {task}")
    grown_mb = (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / 1024
    assert grown_mb < 60


def test_a_worker_starts_no_threads_of_its_own():
    code = """if True:
        import os, sys
        import pandas as pd
        from tradelens.llm.tokens import worker_counter
        counter = worker_counter(open(sys.argv[1], encoding="utf-8").read())
        before = len(os.listdir("/proc/self/task"))
        counter.count(pd.Series([" ".join(f"word{i}" for i in range(5000))]))
        print(len(os.listdir("/proc/self/task")) - before)
    """
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    done = subprocess.run([sys.executable, "-c", code, FILE], env=env, capture_output=True, text=True, check=True)
    assert done.stdout.split() == ["0"]


def test_remembered_pieces_are_bounded_by_bytes():
    counter = TokenCounter(COUNTER.tokenizer.to_str(), batch_bytes=1000, remembered_bytes=20_000)
    texts = [" ".join(f"word{i}x{j}" for j in range(200)) for i in range(50)]
    assert list(counter.count(pd.Series(texts))) == [plain(t) for t in texts]
    assert counter.held < 20_000 + 60_000
    assert sum(map(len, counter.lengths)) < counter.held
