"""SimHash near-duplicates, found through anchor points of a covering code.

Every text gets a 64-bit fingerprint.  Two fingerprints are linked when few of their bits
differ.  To find such pairs without comparing all, the 64 bits are cut into blocks, so many
that some block of a linked pair differs in one bit at most.  In each block, the codewords of
the binary Hamming code of length 31 are the anchor points: every block value lies within one
bit of an anchor, so two values that differ in one bit both lie within two bits of the
anchor nearest to either.  Fingerprints are therefore copied to all anchors within two bits
of each block (1 or 16 of them), and compared on all 64 bits with those that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import components
from tradelens.llm.corpus import fresh, stored

HASH_SEED = 42
CODE_LENGTH = 31

# Up to this many fingerprints of one anchor are compared by shifting the sorted rows.
SHIFTED_GROUP = 64


def simhash(text: str | None, shingle: int = 4) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A-Z count as a-z; words lie between ASCII white space.  A bit is one if it is set in over
    half of the XXH64 hashes of the text's shingles, repeats included.  A text with fewer words than a
    shingle has one shingle of them all; a null text or one without words has zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), HASH_SEED) for run in runs), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start:start + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def simhash_of(text: Column, shingle: int = 4) -> Column:
    """simhash as a column expression, in Arrow batches."""
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(text)


def blocks_of(max_bits: int) -> list[tuple[int, int]]:
    """First bit and length of blocks, one of which differs in one bit at most."""
    count = max(3, max_bits // 2 + 1)
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the changes that lead to codewords within two bits, and their number.

    Bit i of a word adds i + 1 to the syndrome by exclusive or; codewords have syndrome 0.
    """
    changes = np.zeros((CODE_LENGTH + 1, 16), dtype=np.int64)
    number = np.ones(CODE_LENGTH + 1, dtype=np.int64)
    for s in range(1, CODE_LENGTH + 1):
        pairs = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, CODE_LENGTH + 1) if i < i ^ s]
        found = [1 << s - 1, *pairs]
        changes[s, :len(found)], number[s] = found, len(found)
    return changes, number


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor that a fingerprint is copied to: its key and the fingerprint's position."""
    changes, number = _near_codewords()
    keys, rows = [], []
    for k, (first, length) in enumerate(blocks_of(max_bits)):
        value = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1)
        syndrome = np.zeros(len(value), dtype=np.int64)
        for i in range(length):
            syndrome ^= ((value >> i) & 1) * (i + 1)
        near = number[syndrome]
        row = np.repeat(np.arange(len(value)), near)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(near) - near, near)
        keys.append((value[row] ^ changes[syndrome[row], nth]) | (k << CODE_LENGTH))
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _links_of_large(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect all fingerprints of one anchor that are linked directly or by others.

    Each fingerprint leaves the rest once it is reached, so there are fewer links than
    fingerprints, however many pairs are near each other.
    """
    rest, links = np.unique(prints), []
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            for x in reached.pop():
                near = _differing(rest, x) <= max_bits
                if near.any():
                    links.append(np.stack([np.full(near.sum(), x), rest[near]]))
                    reached.append(rest[near])
                    rest = rest[~near]
    return links


def links_by_anchor(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links, as two rows of fingerprints, between rows sorted by key that share a key."""
    links = [np.empty((2, 0), dtype=np.int64)]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(keys)])
    for at in np.flatnonzero(sizes > SHIFTED_GROUP):
        links += _links_of_large(prints[starts[at]:starts[at] + sizes[at]], max_bits)
    small = np.repeat(sizes <= SHIFTED_GROUP, sizes)
    keys, prints = keys[small], prints[small]
    left = np.arange(len(keys))
    for shift in range(1, SHIFTED_GROUP):
        left = left[left < len(keys) - shift]
        left = left[keys[left] == keys[left + shift]]
        if not len(left):
            break
        near = left[_differing(prints[left], prints[left + shift]) <= max_bits]
        links.append(np.stack([prints[near], prints[near + shift]]))
    return np.concatenate(links, axis=1)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within max_bits do.

    prints has one column of distinct fingerprints.
    """
    name = prints.columns[0]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch[name].to_numpy(dtype=np.int64)
            keys, rows = anchors(own, max_bits)
            yield pd.DataFrame({"anchor": keys, "print": own[rows]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last anchor of a batch may go on in the next one.
        keys = prints = np.empty(0, dtype=np.int64)
        for batch in batches:
            keys = np.r_[keys, batch["anchor"].to_numpy(dtype=np.int64)]
            prints = np.r_[prints, batch["print"].to_numpy(dtype=np.int64)]
            if not len(keys) or keys[0] == keys[-1]:
                continue
            done = np.searchsorted(keys, keys[-1])
            yield pd.DataFrame(links_by_anchor(keys[:done], prints[:done], max_bits).T,
                               columns=["a", "b"]).drop_duplicates()
            keys, prints = keys[done:], prints[done:]
        yield pd.DataFrame(links_by_anchor(keys, prints, max_bits).T, columns=["a", "b"])

    copies = prints.mapInPandas(spread, "anchor long, print long")
    return (copies.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", keep: list[str] | None = None,
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The columns keep of docs (all by default) with a struct column ``near``.

    Documents are linked when their fingerprints differ in max_bits bits or fewer.  The struct
    has fingerprint (16 hex digits), component_id (the smallest id that can be reached over links,
    the own one included), first (whether the own id is that one) and root, a number that the
    component's documents share.  Texts without words have fingerprint zero and are linked like
    any other.  Copies share a fingerprint, so only distinct fingerprints are compared.  Null ids
    are passed over when the smallest is chosen; a component of null ids alone has a null
    component_id.  Repeated rows stay repeated, and an empty table gives an empty result.  If keep
    has a column ``near``, the new one, always last, gets underscores behind its name.
    """
    columns = docs.columns if keep is None else keep
    ids = [f"_keep_{i}" for i in range(len(columns))]
    marked = stored(docs.select(
        *[F.col(c).alias(i) for c, i in zip(columns, ids)], F.col(id_column).alias("id"),
        simhash_of(F.col("text"), shingle).alias("print")), "fingerprints")
    firsts = stored(marked.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-firsts")
    roots = components(fingerprint_links(firsts.select("print"), max_bits))
    grouped = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(least, "root").select(
        F.col("print").alias("_print"), "root", "component_id"), "fingerprint-components")
    return marked.join(named, F.col("print") == F.col("_print")).select(
        *[F.col(i).alias(c) for c, i in zip(columns, ids)], F.struct(
            F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("first"), "root",
        ).alias(fresh(docs.select(*columns), "near")))
