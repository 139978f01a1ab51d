"""Removes passages that occur more than once in a corpus, found with suffix arrays.

A passage is any string of LENGTH bytes.  To bring equal passages together, every text is cut into
slices by content: among all short grams of a passage, the one with the smallest hash is its
anchor, and neighbouring passages with one anchor form a slice.  Equal passages have equal anchors,
so a slice whose anchor's gram is found nowhere else holds no repeat, and the others are compared
only with slices of the same gram.  Equal slices are counted, not copied; slices that share a gram but
differ go to a shard, whose suffix array shows which of their passages are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.corpus import fresh, stored
from tradelens.llm.suffixes import common_prefixes, suffix_array

LENGTH = 200
GRAM = 32
# Texts are cut in parts of so many bytes at most, and shards are sorted in about so many.
PART_BYTES = 1 << 19
SHARD_BYTES = 1 << 20
# Characters whose slices are handed over at once.
BATCH_CHARS = 4 << 20
# A slice's place is one number: its first passage, and in the last bits how many it has.
PASSAGE_BITS = 8
MOST_PASSAGES = (1 << PASSAGE_BITS) - 1

_PLACE = np.uint64((1 << 20) - 1)
_MIX = tuple(map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX[0]
    x ^= x >> np.uint64(29)
    x *= _MIX[1]
    x ^= x >> np.uint64(32)
    return x


def slices(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slices of a text's passages: anchor hash, first passage and number of passages."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    eight = _mixed(np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy())
    n = len(data) - GRAM + 1
    grams = _mixed(sum(eight[i:i + n] * np.uint64(i + 1) for i in range(0, GRAM, 8)))
    # The place is part of the number, so the smallest is the first of equal grams.
    least = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64)
    width = 1
    while len(least) > count:
        step = min(width, len(least) - count)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return grams[anchors[first]].view(np.int64), first, np.diff(np.r_[first, count])


def content_hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def sliced(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first passage, passages and content hash of all slices of a text of any length."""
    data, found = text.encode("utf-8", "surrogatepass"), []
    for start in range(0, len(data), PART_BYTES):
        part = data[start:start + PART_BYTES + LENGTH - 1]
        anchor, first, passages = slices(part)
        content = np.array([content_hash(part[a:a + n + LENGTH - 1])
                            for a, n in zip(first.tolist(), passages.tolist())], dtype=np.int64)
        found.append((anchor, first + start, passages, content))
    return tuple(map(np.concatenate, zip(*found)))


def repeated_in_shard(contents: list[bytes]) -> list[list[int]]:
    """For each of some different slices, the passages that occur twice or more among all.

    Passages are told by their place in the slice.
    """
    joined = b"".join(c + b"\xff" for c in contents)  # a byte that UTF-8 never has
    text = np.r_[np.frombuffer(joined, dtype=np.uint8).astype(np.int16) + 1, 0].astype(np.int16)
    before, shared = common_prefixes(text, suffix_array(text))
    ends = np.cumsum([len(c) + 1 for c in contents])
    starts = np.r_[0, ends[:-1]]
    # A match counts only within slices, not over their ends.
    left = np.r_[np.repeat(ends - 1, np.diff(np.r_[0, ends])), 0] - np.arange(len(text))
    whole = (shared >= LENGTH) & (left >= LENGTH) & (left[before] >= LENGTH)
    hit = whole.copy()
    hit[before[whole]] = True
    places = np.flatnonzero(hit)
    cuts = np.searchsorted(places, starts)
    return [(part - start).tolist() for part, start in zip(np.split(places, cuts[1:]), starts)]


def _runs(places: list[int]) -> list[tuple[int, int]]:
    """Neighbouring numbers as (first, last)."""
    own = np.array(places, dtype=np.int64)
    cut = np.flatnonzero(np.diff(own) > 1)
    return list(zip(own[np.r_[0, cut + 1]].tolist(), own[np.r_[cut, len(own) - 1]].tolist())) if len(own) else []


def _sorted_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated passages of slices that come sorted by gram, many grams at a time."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def judged() -> pd.DataFrame:
        found = repeated_in_shard([c for _, _, c in held]) if held else []
        return pd.DataFrame([(gram, content, a, b) for (gram, content, _), places in zip(held, found)
                             for a, b in _runs(places)], columns=["gram", "content", "a", "b"])

    for batch in batches:
        for gram, content, data in batch.itertuples(index=False):
            if size > SHARD_BYTES and gram != held[-1][0]:
                yield judged()
                held, size = [], 0
            held.append((gram, content, data))
            size += len(data)
    yield judged()


def repeated_passages(texts: DataFrame) -> DataFrame:
    """Places of repeated passages by text: key, n_bytes and places, an array of (a, b).

    texts has key, n_bytes and text; equal texts have equal keys.  Passages start at a to b.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for at, text in enumerate(batch["text"]):
                rows.append((at, *sliced(text)))
                size += len(text)
                if size > BATCH_CHARS or at == len(batch) - 1:
                    at, anchor, first, passages, content = zip(*rows)
                    text_of = np.repeat(at, list(map(len, anchor)))
                    yield pd.DataFrame({
                        "key": batch["key"].to_numpy()[text_of], "n_bytes": batch["n_bytes"].to_numpy()[text_of],
                        "place": np.concatenate(first) << PASSAGE_BITS | np.concatenate(passages),
                        "gram": np.concatenate(anchor), "content": np.concatenate(content)})
                    rows, size = [], 0

    long = texts.where(F.col("n_bytes") >= LENGTH)
    own = stored(long.mapInPandas(
        cut, "key long, n_bytes int, place long, gram long, content long"), "slices")
    # Any text with the slice will do, so key and place are those of whatever row comes first.
    counted = stored(own.groupBy("gram", "content").agg(
        F.count("*").alias("n"), F.first("key").alias("key"), F.first("place").alias("place")),
        "slice-contents")
    mixed = counted.groupBy("gram").agg(F.count("*").alias("contents")).where("contents > 1")

    # Of slices that differ in content, one each is cut out of a text that has it.
    # They are stored, so that the disk of finding them is free again when texts are moved.
    wanted = stored(counted.join(mixed, "gram").groupBy("key").agg(
        F.collect_list(F.struct("gram", "content", "place")).alias("wanted")), "wanted-slices")
    sources = long.groupBy("key", "n_bytes").agg(F.first("text").alias("text"))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, slots in batch.itertuples(index=False):
                data = text.encode("utf-8", "surrogatepass")
                for slot in slots:
                    first, passages = slot["place"] >> PASSAGE_BITS, slot["place"] & MOST_PASSAGES
                    found = data[first:first + passages + LENGTH - 1]
                    # Another text can have the same key, but not the same slice there.
                    if content_hash(found) == slot["content"]:
                        rows.append((slot["gram"], slot["content"], found))
            yield pd.DataFrame(rows, columns=["gram", "content", "data"])

    shards = (sources.join(wanted, "key").select("text", "wanted")
              .mapInPandas(cut_out, "gram long, content long, data binary")
              .repartition("gram").sortWithinPartitions("gram"))
    within = shards.mapInPandas(_sorted_shards, "gram long, content long, a int, b int")
    copied = counted.where("n > 1").select("gram", "content", F.lit(0).alias("a"),
                                           (F.col("place").bitwiseAND(MOST_PASSAGES) - 1).cast("int").alias("b"))
    # A slice can have a few runs of repeated passages.
    verdicts = stored(within.union(copied).groupBy("gram", "content").agg(
        F.collect_list(F.struct("a", "b")).alias("runs")), "repeated-slices")
    first = F.shiftright("place", PASSAGE_BITS)
    return (own.join(verdicts, ["gram", "content"])
            .select("key", "n_bytes", F.explode(F.transform("runs", lambda r: F.struct(
                (first + r["a"]).alias("a"), (first + r["b"]).alias("b")))).alias("place"))
            .groupBy("key", "n_bytes").agg(F.collect_set("place").alias("places")))


def removed_spans(places: list) -> list[tuple[int, int]]:
    """Bytes (from, to) that lie in a passage starting at one of the places, as maximal runs."""
    spans: list[tuple[int, int]] = []
    for a, b in sorted((p["a"], p["b"] + LENGTH) for p in places):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], b))
        else:
            spans.append((a, b))
    return spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """docs with a struct column ``repeats``: what is left of each text without repeated passages.

    Every byte in a string of LENGTH bytes that also starts anywhere else, in this text or another, is
    removed; strings are judged on the texts as they were.  The struct has n_bytes, spans (the
    removed runs, from and to), kept (the bytes that are left, which may hold parts of
    characters) and kept_sha256.  A null text is empty; repeated rows are copies of each other, and
    an empty table gives an empty result.  If docs already has a column of this name, the new one,
    always last, gets underscores behind its name.
    """
    text = F.coalesce("text", F.lit(""))
    key, size = F.xxhash64(text), F.octet_length(text)
    found = stored(repeated_passages(docs.select(key.alias("key"), size.alias("n_bytes"),
                                                 text.alias("text"))), "repeated-passages")
    name, places = fresh(docs, "repeats"), fresh(docs, "_places")
    renamed = found.select(F.col("key").alias("_key"), F.col("n_bytes").alias("_size"),
                           F.col("places").alias(places))

    def left(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        rows = []
        for own, runs in zip(texts, hits):
            data = (own or "").encode("utf-8", "surrogatepass")
            spans = removed_spans([] if runs is None else runs)
            edges = [0, *[x for span in spans for x in span], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), [{"from": a, "to": b} for a, b in spans], kept,
                         hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept", "kept_sha256"])

    schema = "n_bytes long, spans array<struct<from: long, to: long>>, kept binary, kept_sha256 string"
    cleaned = F.pandas_udf(left, schema)
    joined = docs.join(renamed, (key == F.col("_key")) & (size == F.col("_size")), "left")
    return joined.select(*[docs[c] for c in docs.columns], cleaned(docs["text"], F.col(places)).alias(name))
