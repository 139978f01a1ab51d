"""Scaling a table of rows by columns until its sums meet given totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import shared_root

# Each correction is taken to this power.  Beyond 1 it overshoots, which needs about a quarter of
# the rounds where parts of the table hang together weakly.
OVERSHOOT = 1.6
ROUNDS_BETWEEN_CHECKPOINTS = 4
MAX_ROUNDS = 10_000


def meet_totals(cells: DataFrame, group: str, row: str, column: str, tolerance: float = 1e-9) -> DataFrame:
    """cells with ``value`` times one factor per row and one per column, so that sums meet the totals.

    cells has group, row, column, a positive ``value`` for every pair, and the wanted ``row_total``
    and ``column_total``, which have to add up to the same in each group.  Rows and columns are
    scaled in turn until no sum is off by more than tolerance, relative to its total.  The table is
    dealt out by group once, so rounds shuffle nothing.
    """
    shared_root(cells.sparkSession)  # where checkpoints go

    def missing(key: str, total: str) -> Column:
        return F.col(total) / F.sum("value").over(Window.partitionBy(group, key))

    sides = [(row, "row_total"), (column, "column_total")]
    now, power, before = cells.repartition(group), 1.0, math.inf
    for _ in range(MAX_ROUNDS // ROUNDS_BETWEEN_CHECKPOINTS):
        for _ in range(ROUNDS_BETWEEN_CHECKPOINTS):
            for side in sides:
                now = now.withColumn("value", F.col("value") * F.pow(missing(*side), F.lit(power)))
        off = F.greatest(*[F.abs(missing(*side) - 1) for side in sides])
        now = now.withColumn("_off", off).checkpoint(eager=True)
        worst = now.agg(F.max("_off")).first()[0] or 0.0
        now = now.drop("_off")
        if worst <= tolerance:
            return now
        # Plain corrections always get nearer; overshooting ones are given up when they don't.
        power, before = (OVERSHOOT if worst < before else 1.0), worst
    raise RuntimeError(f"totals aren't met after {MAX_ROUNDS} rounds")
