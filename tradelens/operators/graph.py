"""Graph operators over small per-group networks: weighted PageRank and hop distances.

Trade networks have one node per country, so a year's network is bounded by the square
of the number of countries however many rows built it.  Edges are therefore summed per
pair first (partial aggregation on each task), and only the summed edge list of one
group ever meets in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.lookup import fits_in_broadcast
from tradelens.session import shared_root

DAMPING = 0.85
TOLERANCE = 1e-14
MAX_ITERATIONS = 10_000


def pagerank_scores(src: np.ndarray, dst: np.ndarray, weight: np.ndarray, nodes: np.ndarray,
                    damping: float = DAMPING, tolerance: float = TOLERANCE) -> np.ndarray:
    """Stationary weighted PageRank of ``nodes`` by power iteration.

    Each node moves ``damping`` of its score along its out-edges in proportion to their
    weights and teleports the rest uniformly; a node without out-edges spreads all of
    its damped score uniformly.  Iterates until the L1 change is below ``tolerance``.
    """
    n = len(nodes)
    index = {node: pos for pos, node in enumerate(nodes.tolist())}
    s = np.fromiter((index[x] for x in src.tolist()), dtype=np.int64, count=len(src))
    d = np.fromiter((index[x] for x in dst.tolist()), dtype=np.int64, count=len(dst))
    w = weight.astype(np.float64)
    out_weight = np.bincount(s, weights=w, minlength=n)
    share = w / out_weight[s]
    dangling = out_weight == 0
    score = np.full(n, 1.0 / n)
    for _ in range(MAX_ITERATIONS):
        moved = np.bincount(d, weights=score[s] * share, minlength=n)
        spread = damping * score[dangling].sum() / n
        nxt = (1.0 - damping) / n + damping * moved + spread
        nxt /= nxt.sum()
        if np.abs(nxt - score).sum() < tolerance:
            return nxt
        score = nxt
    raise RuntimeError(f"scores still change after {MAX_ITERATIONS} rounds")


def weighted_pagerank(edges: DataFrame, group: str, src: str, dst: str, weight: str,
                      node_name: str = "node", damping: float = DAMPING) -> DataFrame:
    """PageRank per ``group`` over an edge list already summed to one row per pair.

    Nodes are every endpoint of the group's edges.  Each group is solved in one pandas
    task (its edge list is bounded by the node count squared); groups run in parallel.
    """
    group_type = edges.schema[group].dataType.simpleString()
    node_type = edges.schema[src].dataType.simpleString()

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        nodes = np.unique(np.concatenate([frame[src].to_numpy(), frame[dst].to_numpy()]))
        scores = pagerank_scores(frame[src].to_numpy(), frame[dst].to_numpy(),
                                 frame[weight].to_numpy(), nodes, damping)
        return pd.DataFrame({group: frame[group].iloc[0], node_name: nodes, "score": scores})

    schema = f"{group} {group_type}, {node_name} {node_type}, score double"
    return edges.groupBy(group).applyInPandas(solve, schema)


def passed_on_losses(frame: pd.DataFrame) -> pd.DataFrame:
    """Losses of one year's countries when its largest exporter stops; one row per country.

    frame has year, exporter_code, importer_code and cents, one row per pair.  A country's supply
    is the larger of its imports and exports.  It loses the share of it that comes from
    each supplier, times what that supplier loses: linear equations, solved for the countries that
    the loss can reach.  All others lose nothing.
    """
    columns = ["year", "country_code", "stopped_code", "direct_loss", "total_loss"]
    src, dst = (frame[c].to_numpy(dtype=float) for c in ("exporter_code", "importer_code"))
    cents = frame["cents"].to_numpy(dtype=np.int64)
    sold, bought = ~np.isnan(src), ~np.isnan(dst)
    if not sold.any():
        return pd.DataFrame([], columns=columns)
    nodes = np.unique(np.r_[src[sold], dst[bought]])
    n = len(nodes)
    exports, imports, share = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros((n, n))
    np.add.at(exports, np.searchsorted(nodes, src[sold]), cents[sold])
    np.add.at(imports, np.searchsorted(nodes, dst[bought]), cents[bought])
    both = sold & bought
    share[np.searchsorted(nodes, dst[both]), np.searchsorted(nodes, src[both])] = cents[both]
    share /= np.maximum(exports, imports)[:, None]

    stopped = int(np.argmax(exports))  # the lowest code of equals
    direct = share[:, stopped].copy()
    direct[stopped] = 1.0
    hit = direct > 0
    while True:
        further = hit | (share[:, hit] > 0).any(axis=1)
        if (further == hit).all():
            break
        hit = further
    hit[stopped] = False
    within = share[np.ix_(hit, hit)]
    total = np.zeros(n)
    total[hit] = np.linalg.solve(np.eye(len(within)) - within, direct[hit])
    total[stopped] = 1.0
    return pd.DataFrame({
        "year": frame["year"].iloc[0], "country_code": nodes.astype(np.int64),
        "stopped_code": int(nodes[stopped]), "direct_loss": direct,
        "total_loss": np.clip(total, direct, 1.0)}, columns=columns)


def hop_distances(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst",
                  checkpoint_every: int = 4) -> DataFrame:
    """Least number of edges from ``sources`` (column ``node``) to every reachable node.

    Breadth-first search as repeated joins: each round joins the newest frontier with
    the edges and keeps nodes not reached before.  Rounds stop when the frontier is
    empty, so their number is the graph's depth from the sources; the reached set is
    checkpointed every few rounds so lineage stays short on deep graphs.
    """
    shared_root(edges.sparkSession)  # where checkpoints go
    # The distinct edge list is read once per round, so it is written out once up front;
    # when its size is proven small it is broadcast, and so is the reached set (never
    # larger than the edge list's node count), so a round needs no shuffle of edges.
    links = (edges.select(F.col(src).alias("node"), F.col(dst).alias("_to")).distinct()
                  .checkpoint(eager=True))
    small = fits_in_broadcast(links)
    if small:
        links = F.broadcast(links)
    reached = sources.select("node", F.lit(0).alias("hops")).distinct().checkpoint(eager=True)
    frontier = reached
    depth = 0
    while True:
        depth += 1
        seen = reached.select("node")
        step = (frontier.select("node").join(links, "node")
                        .select(F.col("_to").alias("node")).distinct()
                        .join(F.broadcast(seen) if small else seen, "node", "left_anti")
                        .select("node", F.lit(depth).alias("hops")))
        # Materialise the round once (checkpointed every few rounds, cached otherwise), so
        # the emptiness test and the next round read the same rows.
        if depth % checkpoint_every == 0:
            step = step.checkpoint(eager=True)
        else:
            step = step.cache()
        if step.count() == 0:
            break
        reached = reached.unionByName(step)
        if depth % checkpoint_every == 0:
            reached = reached.checkpoint(eager=True)
        frontier = step
    return reached
