"""Ranking: top-k with a deterministic tie-break, and dense per-group ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.money import ratio
from tradelens.session import shared_root

# Bits of monotonically_increasing_id that number the rows of a partition.
PLACE_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in that order.

    Spark plans ``orderBy(...).limit(k)`` as a per-task top-k followed by one merge of
    ``k`` rows per task, so no full sort or shuffle of the input happens.  ``order``
    should end with a unique key so ties are broken the same way on every run.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_shares(totals: DataFrame, group: Sequence[str], member: str, total: str) -> DataFrame:
    """``totals`` with each member's share, rank and cumulative share of its group's total.

    ``totals`` has one row per member of a group, with an exact decimal ``total``.  Equal totals
    share a rank; the cumulative share goes by total, the largest first, then by member.
    """
    within = Window.partitionBy(*group)
    ordered = within.orderBy(F.col(total).desc(), F.col(member).asc())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum(total).over(within)
    return totals.select(
        "*", ratio(F.col(total), whole).alias("share"),
        F.rank().over(within.orderBy(F.col(total).desc())).cast("int").alias("rank"),
        ratio(F.sum(total).over(running), whole).alias("cumulative_share"))


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` without moving the table into one task.

    Rows are range-partitioned by the sort keys, sorted within each partition and checkpointed
    with their partition and their place in it.  Each row's number is that place plus the row
    count of all earlier partitions; the per-partition counts are one small row per partition.  ``order`` should end with a
    unique key so numbering is repeatable.
    """
    spark = df.sparkSession
    shared_root(spark)  # where checkpoints go
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                     .withColumn("_id", F.monotonically_increasing_id()))
    # The id's upper bits are the partition, its lower bits the row's place, from 0.
    stable = sorted_rows.checkpoint(eager=True).withColumn("_part", F.shiftright("_id", PLACE_BITS))
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"),
    )
    place = F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    # One row per partition, so the offsets are bounded by the partition count.
    numbered = (stable.join(F.broadcast(offsets), "_part")
                      .withColumn(name, (F.col("_offset") + place).cast("int")))
    return numbered.drop("_part", "_id", "_offset")
