"""Nearest neighbours by cosine, searched in partitions that a classifier has learned.

A sample's neighbour graph is cut into parts of equal size with few links between them.  A small classifier learns
to tell a vector's part; it puts every row into its most probable part.  A query is compared with the rows of
its most probable parts.  How many parts that takes is measured: some queries are first compared with
all rows, and the number of parts is the smallest that finds enough of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tradelens.llm.corpus import stored
from tradelens.llm.vectors import finite_vectors, matrix

NEAREST = 5
# Share of the neighbours of test queries that the searched parts have to hold.
FOUND = 0.97
TEST_QUERIES = 200

# The index learns from about this many rows at most, and cuts them into a power of two of parts.
SAMPLE_ROWS = 8_000
PART_ROWS = 1_000
MAX_PARTS = 256
LINKS = 10

# Rows and queries that one task compares at once; larger parts are cut into blocks.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 5_000
SLICE = 2_000_000
# Doubles of equal cosines differ by less than this.
ROUNDING = 1e-12


def unit(vectors: np.ndarray) -> np.ndarray:
    """vectors with length one; none is zero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """The positions of each unit vector's nearest others."""
    links = min(links, len(vectors) - 1)
    out = np.empty((len(vectors), links), np.int64)
    for at in range(0, len(vectors), 500):
        close = vectors[at:at + 500] @ vectors.T
        close[np.arange(len(close)), np.arange(at, at + len(close))] = -np.inf
        out[at:at + 500] = np.argpartition(-close, links - 1, axis=1)[:, :links]
    return out


def halved(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal size, by cutting in half along the longest axis again and again."""
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        cut = []
        for rows in groups:
            own = vectors[rows] - vectors[rows].mean(axis=0)
            axis = np.linalg.eigh(own.T @ own)[1][:, -1]
            order = rows[np.argsort(own @ axis, kind="stable")]
            cut += [order[:len(order) // 2], order[len(order) // 2:]]
        groups = cut
    part = np.empty(len(vectors), np.int64)
    for number, rows in enumerate(groups):
        part[rows] = number
    return part


def links_to(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """How many links each node has to each part, in either direction."""
    ends = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    count = np.zeros((len(graph), parts))
    np.add.at(count, (ends[0], part[ends[1]]), 1)
    np.add.at(count, (ends[1], part[ends[0]]), 1)
    return count


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Each node's part.  Nodes of two parts swap places as long as that leaves fewer links between parts."""
    part = halved(vectors, parts)
    nodes = np.arange(len(part))
    best, kept = part, -1.0
    for _ in range(rounds):
        count = links_to(graph, part, parts)
        inside = count[nodes, part].sum()
        if inside <= kept:
            break
        best, kept = part, inside
        gain = count - count[nodes, part][:, None]
        gain[nodes, part] = -np.inf
        to, gain = gain.argmax(axis=1), gain.max(axis=1)
        # The keenest nodes that want from a to b change places with the keenest from b to a.
        pair, back = np.minimum(part, to) * parts + np.maximum(part, to), part > to
        order = np.lexsort((-gain, back, pair))
        group = (pair * 2 + back)[order]
        place = np.arange(len(order)) - np.searchsorted(group, group)
        seat = pair[order] * len(order) + place
        _, a, b = np.intersect1d(seat[~back[order]], seat[back[order]], return_indices=True)
        a, b = order[~back[order]][a], order[back[order]][b]
        better = gain[a] + gain[b] > 0
        part = part.copy()
        part[a[better]], part[b[better]] = part[b[better]], part[a[better]]
    return best


@dataclass
class Router:
    """A linear classifier that tells which parts a vector's neighbours are in."""

    weights: np.ndarray

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each unit vector, the most probable first."""
        return np.argsort(-self.odds(vectors), axis=1, kind="stable").astype(np.int32)

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights[:-1] + self.weights[-1]


def learned(vectors: np.ndarray, target: np.ndarray, steps: int = 200, rate: float = 0.3) -> Router:
    """Softmax regression of the parts' shares in target on unit vectors, by gradient steps with momentum."""
    inputs = np.c_[vectors, np.ones(len(vectors))]
    router = Router(np.zeros((inputs.shape[1], target.shape[1])))
    mean, square = np.zeros_like(router.weights), np.zeros_like(router.weights)
    for step in range(1, steps + 1):
        odds = router.odds(vectors)
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        slope = inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - target) / len(vectors)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        router.weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return router


def learned_router(vectors: np.ndarray, parts: int) -> Router:
    """A router to parts of the sample's neighbour graph."""
    if parts == 1 or len(vectors) < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)))
    vectors = unit(vectors)
    graph = neighbour_graph(vectors, LINKS)
    count = links_to(graph, balanced_parts(vectors, graph, parts), parts)
    return learned(vectors, count / count.sum(axis=1, keepdims=True))


def closest(asked: np.ndarray, asked_ids: np.ndarray, held: np.ndarray, held_ids: np.ndarray,
            k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of queries, positions of their k nearest rows with another id, and the cosines."""
    asked, held = unit(asked), unit(held)
    step = max(1, SLICE // len(held))
    for at in range(0, len(asked), step):
        close = asked[at:at + step] @ held.T
        close[asked_ids[at:at + step, None] == held_ids] = -np.inf
        top = min(k, len(held))
        bar = np.partition(close, len(held) - top, axis=1)[:, len(held) - top, None] - ROUNDING
        query, row = np.nonzero((close >= bar) & (close > -np.inf))
        # One sum for each pair, so that equal vectors get equal cosines.
        cosine = np.einsum("ij,ij->i", asked[query + at], held[row])
        order = np.lexsort((held_ids[row], -cosine, query))
        query, row, cosine = query[order], row[order], cosine[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield query[first] + at, row[first], cosine[first]


FOUND_ROW = "query_id long, vec_id long, score double, part int"


def found_rows(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The nearest of held rows for each asked one, as rows of FOUND_ROW."""
    ids, held_ids = (t["id"].to_numpy() for t in (asked, held))
    parts = held["part"].to_numpy()
    columns = [[], [], [], []]
    if len(ids) and len(held_ids):
        for query, row, cosine in closest(matrix(asked["vector"]), ids, matrix(held["vector"]), held_ids, k):
            for column, x in zip(columns, (ids[query], held_ids[row], cosine, parts[row])):
                column.append(x)
    kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64(), "part": pa.int32()}
    return pa.table({name: pa.array(np.concatenate(x) if x else [], kind)
                     for (name, kind), x in zip(kinds.items(), columns)})


def ranked(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def parts_needed(index: DataFrame, tests: pa.Table, router: Router, k: int, share: float) -> int:
    """How many parts have to be searched to find that share of the tests' true neighbours."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from found_rows(tests, pa.Table.from_batches([batch]), k).to_batches()

    true = ranked(index.mapInArrow(compare, FOUND_ROW), k).select("query_id", "part").toArrow()
    if not len(true):
        return 1
    ids = tests["id"].to_numpy()
    place = np.argsort(router.order(unit(matrix(tests["vector"]))), axis=1)
    by_id = np.argsort(ids)
    query = by_id[np.searchsorted(ids[by_id], true["query_id"].to_numpy())]
    places = np.sort(place[query, true["part"].to_numpy()])
    return int(places[int(np.ceil(share * len(places))) - 1]) + 1


def routed(rows: DataFrame, router: Router, first: bool) -> DataFrame:
    """rows with their first part, or with an array of all parts in their order."""
    kind = IntegerType() if first else ArrayType(IntegerType())
    schema = StructType([*rows.schema.fields, StructField("part", kind)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            order = router.order(unit(matrix(batch.column("vector"))))
            part = pa.array(order[:, 0]) if first else pa.array(list(order), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, part], [*batch.schema.names, "part"])

    return rows.mapInArrow(route, schema)


def sizes_of(parts: DataFrame, n: int) -> np.ndarray:
    counts = np.zeros(n, np.int64)
    for part, count in parts.groupBy("part").count().collect():  # a row for each part
        counts[part] = count
    return counts


def nearest_neighbours(vectors: DataFrame, asked: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = NEAREST, share: float = FOUND) -> DataFrame:
    """The k rows nearest to each query by cosine: query_id, rank from 1, vec_id and score.

    asked tells, by the key column, which rows are queries; all other rows and queries are searched for each.  Ties go
    to the smaller key, a whole number.  About share of the true neighbours are found, as measured on
    TEST_QUERIES queries; a query always gets k rows if there are that many others.

    Rows without a key or vector, and vectors that are zero or have a null or not finite component, take
    no part; of rows with equal keys one counts.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    keyed = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), asked.alias("asked"))
    whole = finite_vectors(keyed.where(F.exists("vector", lambda x: x != 0)), "id", "vector", "asked")
    if not whole.count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = stored(whole.rows, "neighbours-rows")
    parts = min(MAX_PARTS, 2 ** max(0, round(np.log2(whole.count / PART_ROWS)) + 1))

    # The hash of its key decides whether a row is drawn, so about as many rows as wanted come to the driver.
    drawn = lambda share, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10 ** 12)) / 10 ** 12 < share
    sample = rows.where(drawn(SAMPLE_ROWS / whole.count, 1)).select("vector").toArrow()
    router = learned_router(matrix(sample["vector"]), parts if len(sample) > 2 * parts else 1)
    parts = router.weights.shape[1]

    # No query needs more than k others of equal vectors, besides itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    single = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector")
    index = stored(routed(single, router, first=True), "neighbours-index")
    queries = rows.where("asked").select("id", "vector")
    tests = queries.where(drawn(TEST_QUERIES / max(1, queries.count()), 2)).toArrow()
    needed = parts_needed(index, tests, router, k, share) if parts > 1 else 1

    sizes = sizes_of(index, parts)
    held = F.array(*[F.lit(int(n)) for n in sizes])
    # The most probable parts, and on until they hold enough rows.
    enough = F.filter(F.sequence(F.lit(1), F.lit(parts)), lambda n: (n >= needed) & (F.aggregate(
        F.slice("part", F.lit(1), n), F.lit(0).cast("long"), lambda sum, p: sum + F.get(held, p)) > k))
    searched = F.slice("part", F.lit(1), F.coalesce(F.get(enough, F.lit(0)), F.lit(parts)))
    to_parts = stored(routed(queries, router, first=False).select(
        "id", "vector", F.explode(searched).alias("part")), "neighbours-queries")

    # Large parts are cut into blocks on both sides; each block of queries meets each block of rows.
    cuts = {"rows": -(-sizes // BLOCK_ROWS), "queries": -(-sizes_of(to_parts, parts) // BLOCK_QUERIES)}
    of_part = {side: F.get(F.array(*[F.lit(max(1, int(n))) for n in cut]), "part") for side, cut in cuts.items()}
    own = lambda side: F.pmod(F.xxhash64("id"), of_part[side]).cast("int").alias(side)
    every = lambda side: F.explode(F.sequence(F.lit(0), of_part[side] - 1)).alias(side)
    keys = ["part", "rows", "queries"]
    left = to_parts.select("*", own("queries"), every("rows")).groupBy(*keys)
    right = index.select("*", own("rows"), every("queries")).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(lambda a, b: found_rows(a, b, k), FOUND_ROW)
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")
