"""Hard negatives: rows of another label that are nearly as similar to an anchor as its own kind.

Vectors are kept in blocks, column by column.  For each anchor a block's columns are read in the order
of the anchor's largest components.  What the columns still to come can add at least and at most follows from
their smallest and largest values, so rows that can't be wanted any more drop out before all
columns are read.  The rows that stay get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.corpus import stored
from tradelens.llm.vectors import finite_vectors, matrix

POSITIVES = 5
NEGATIVES = 10
# Hundredths of a positive's score that a negative has at least and at most.
WINDOW = (30, 90)
SCALE = 256

# Components of a block, and anchors that scan it together.
BLOCK_VALUES = 500_000
BLOCK_ANCHORS = 2_000
# Columns read before rows are dropped for the first time, as a share, and between later times.
FIRST_READ = 0.4
READ = 8

BLOCK = "block int, ids binary, labels binary, columns binary"
# Whole numbers up to here are exact as doubles.
EXACT = 2 ** 53


def column_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows (id long, label long, vector of long) in blocks that hold one column after the other."""
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, labels = (table[c].to_numpy().astype(np.int64) for c in ("id", "label"))
        columns = np.ascontiguousarray(matrix(table["vector"]).T)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()),
                         **{name: pa.array([x.tobytes()], pa.binary())
                            for name, x in (("ids", ids), ("labels", labels), ("columns", columns))}})

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    return rows.select("id", "label", "vector", block).groupBy("block").applyInArrow(pack, BLOCK)


class Scan:
    """One block's columns, with the smallest and largest value of each."""

    def __init__(self, ids: bytes, labels: bytes, columns: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.columns = np.frombuffer(columns, np.float64).reshape(-1, len(self.ids))
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of rows that may be among the k best in a window, and their exact scores.

        low and high bound each window.  A row drops out once no window can want it: its score is sure to be
        outside, or k rows that are sure to be inside score more.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.most]), axis=0)[:, order]
        rest = np.concatenate([ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        score, at, until = np.zeros(len(rows)), 0, max(1, int(len(order) * FIRST_READ))
        while at < len(order):
            read = order[at:until]
            score += anchor[read] @ (self.columns[read] if len(rows) == len(self.ids) else self.columns[np.ix_(read, rows)])
            at, until = min(until, len(order)), until + READ
            least, most = score + rest[0, at], score + rest[1, at]
            wanted = np.zeros(len(rows), bool)
            for a, b in zip(low, high):
                sure = least[(least >= a) & (most <= b)]
                bar = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else a
                wanted |= (most >= max(a, bar)) & (least <= b)
            if not wanted.all():
                rows, score = rows[wanted], score[wanted]
        return rows, score


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; of equal ones the smaller id comes first."""
    return np.lexsort((ids, -scores))[:k]


def scanned(blocks: DataFrame, anchors: DataFrame, n_blocks: int, n_anchors: int, search, schema: str) -> DataFrame:
    """search(scan, anchor) for every block and anchor; it yields tuples of schema."""
    groups = max(1, -(-n_anchors // BLOCK_ANCHORS))
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
    # Every group of anchors goes to every block, and every block to every group.
    asked = anchors.select("*", group, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    held = blocks.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    out = pa.schema([(c.split()[0], pa.int64()) for c in schema.split(", ")])

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            scan = Scan(*(held[c][0].as_py() for c in ("ids", "labels", "columns")))
            vectors = matrix(asked["vector"])
            rest = asked.drop(["vector"]).to_pylist()
            for vector, row in zip(vectors, rest):
                found += search(scan, vector, row)
        columns = zip(*found) if found else [[]] * len(out)
        return pa.table([pa.array(x, pa.int64()) for x in columns], schema=out)

    keys = ["block", "group"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(run, schema)


def ranked(found: DataFrame, keys: list[str], score: str, item: str, k: int) -> DataFrame:
    """The first k rows of each key with their rank, by falling score and then by item."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), item))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of another label within a window.

    anchor tells, by the key column, which rows are anchors.  Components are multiplied by scale and rounded
    down; a score is the inner product of two such vectors, so it is exact.  An anchor's positives are the most
    similar other rows of its label.  A negative's score lies within window, in hundredths of the
    positive's score.  Ties go to the smaller key.  Keys and labels are whole numbers.

    Rows without a key, label or vector, or with a component that is null or not finite, take no part; of rows
    with equal keys one counts.  Anchors without positives, and positives without negatives, have no
    rows in the result, and an empty table gives none.  Scores beyond 2^53 raise an error.
    """
    keyed = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                           F.col(vector).alias("vector"), anchor.alias("asked"))
    whole = finite_vectors(keyed, "id", "vector", "label", "asked")
    empty = vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    if not whole.count:
        return empty
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(whole.rows.select("id", "label", "asked", scaled.alias("vector")), "negatives-rows")
    largest, asked = rows.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.count_if("asked")).first()
    if largest ** 2 * whole.size >= EXACT:
        raise ValueError(f"components up to {largest:g} make scores that doubles can't hold exactly")
    n_blocks = -(-whole.count * whole.size // BLOCK_VALUES)
    blocks = stored(column_blocks(rows, n_blocks), "negatives-blocks")
    anchors = rows.where("asked").select("id", "label", "vector")

    everything = np.array([-np.inf]), np.array([np.inf])

    def own_kind(scan: Scan, vector: np.ndarray, row: dict) -> Iterator[tuple]:
        same = np.flatnonzero((scan.labels == row["label"]) & (scan.ids != row["id"]))
        left, scores = scan.scores(vector, same, *everything, positives)
        for i in best(scan.ids[left], scores, positives):
            yield row["id"], int(scan.ids[left[i]]), int(scores[i])

    found = scanned(blocks, anchors, n_blocks, asked, own_kind, "anchor_id long, positive_id long, score long")
    kind = stored(ranked(found, ["anchor_id"], "score", "positive_id", positives), "negatives-positives")

    # An anchor's few positives travel with it.
    listed = kind.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))

    def other_kinds(scan: Scan, vector: np.ndarray, row: dict) -> Iterator[tuple]:
        wanted = np.array(row["positive_scores"])
        low, high = -(-window[0] * wanted // 100), window[1] * wanted // 100
        other = np.flatnonzero(scan.labels != row["label"])
        left, scores = scan.scores(vector, other, low, high, negatives)
        for positive, score, a, b in zip(row["positive_ids"], row["positive_scores"], low, high):
            inside = np.flatnonzero((scores >= a) & (scores <= b))
            for i in inside[best(scan.ids[left[inside]], scores[inside], negatives)]:
                yield row["id"], positive, score, int(scan.ids[left[i]]), int(scores[i])

    found = scanned(blocks, anchors.join(listed, "id"), n_blocks, asked, other_kinds,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(*empty.columns)
