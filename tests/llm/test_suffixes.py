"""Suffix arrays and common prefixes against plain sorting."""

import time

import numpy as np
from hypothesis import given, settings, strategies as st

from tradelens.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.lists(st.integers(1, 3), max_size=60), st.lists(st.integers(1, 200), max_size=40),
                 st.builds(lambda a, n: a * n, st.lists(st.integers(1, 4), max_size=9), st.integers(1, 12))))
def test_same_as_sorting(letters):
    letters = [*letters, 0]
    text = np.array(letters, dtype=np.int16)
    order = suffix_array(text)
    assert list(order) == sorted(range(len(letters)), key=lambda i: letters[i:])
    before, shared = common_prefixes(text, order)
    for left, right in zip(order, order[1:]):
        same = 0
        while letters[left + same] == letters[right + same]:
            same += 1
        assert (before[right], shared[right]) == (left, same)


if __name__ == "__main__":
    rng = np.random.default_rng(1)
    words = [bytes(rng.integers(97, 122, rng.integers(2, 9))) for _ in range(3000)]
    part = b" ".join(words[i] for i in rng.integers(0, 3000, 300_000))
    raw = part + part[:len(part) // 2]
    text = np.r_[np.frombuffer(raw, dtype=np.uint8).astype(np.int16) + 2, 0].astype(np.int16)
    for f in (suffix_array,):
        s = time.time(); order = f(text); print(len(text), "order", (time.time() - s) / len(text) * 1e9, "ns a byte")
        s = time.time(); common_prefixes(text, order); print("prefixes", (time.time() - s) / len(text) * 1e9)
