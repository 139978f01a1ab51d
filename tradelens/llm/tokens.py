"""Token counts of whole texts, by batch encoding in Arrow functions.

Texts are cut where the tokenizer always cuts too, so a long text needs no long encoding and
a piece that comes up again is encoded once.  Only lengths leave the tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A single space between two other characters: a byte-level tokenizer starts a new word there,
# whatever stands around it, and no special token holds a space.
WORD_BOUNDARY = re.compile(r" (?<=\S )(?=\S)")

# Bytes of text that are encoded at once, and bytes that remembered pieces may take.
BATCH_BYTES = 500_000
REMEMBERED_BYTES = 40_000_000
# What Python needs to remember a piece, besides its text.
PIECE_BYTES = 150


def n_bytes(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode("utf-8", "surrogatepass"))


def parts(text: str, limit: int) -> Iterator[str]:
    """text in parts of about limit characters, cut at word boundaries."""
    start = 0
    while len(text) - start > limit:
        cut = WORD_BOUNDARY.search(text, start + limit)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def batches(texts: Iterable[str | None], limit: int) -> Iterator[list[tuple[int, str]]]:
    """Parts of texts with their text's position, in lists of about limit bytes."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for part in parts(text or "", limit):
            held.append((i, part))
            size += n_bytes(part)
            if size >= limit:
                yield held
                held, size = [], 0
    yield held


class TokenCounter:
    """Counts tokens with one tokenizer and remembers the lengths of pieces."""

    def __init__(self, definition: str, batch_bytes: int = BATCH_BYTES,
                 remembered_bytes: int = REMEMBERED_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.batch_bytes, self.remembered_bytes = batch_bytes, remembered_bytes
        self.lengths: dict[str, int] = {}
        self.held = 0

    def count(self, texts: pd.Series) -> pd.Series:
        totals = [0] * len(texts)
        for batch in batches(texts, self.batch_bytes):
            cut = []
            for i, part in batch:
                first, *rest = WORD_BOUNDARY.split(part)
                cut.append((i, [first, *[" " + piece for piece in rest]]))
            if self.held > self.remembered_bytes:
                self.lengths.clear()
                self.held = 0
            new = list({piece for _, pieces in cut for piece in pieces} - self.lengths.keys())
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.lengths.update(zip(new, map(len, encoded)))
            self.held += sum(n_bytes(piece) + PIECE_BYTES for piece in new)
            for i, pieces in cut:
                totals[i] += sum(map(self.lengths.__getitem__, pieces))
        return pd.Series(totals, dtype="int64")


@lru_cache(maxsize=1)
def worker_counter(definition: str) -> TokenCounter:
    """The counter that all tasks of a Python worker share.

    Spark gives a worker task after task, and memory of a dropped tokenizer isn't handed back.
    The tokenizer would start a thread per core in every worker.  Spark has a task on each core
    already, so they would only get in each other's way; TOKENIZERS_PARALLELISM=true allows them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenCounter(definition)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text, without any that mark its begin or end.

    tokenizer_file is the definition of a byte-level BPE tokenizer on the machine that starts
    the job; tasks get its contents.  Special strings inside a text count as the tokenizer has
    it.  Null and empty texts have no tokens.
    """
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(definition.value)
        for batch in texts:
            yield counter.count(batch)

    # The annotations aren't kept as types here, so the kind of function is told by its hints.
    count.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)
