"""Mixing sources to target weights, by capped water-filling.

Each source should give words in proportion to its weight, but may be repeated only so often.
Sources that would go beyond that are clamped, and what they leave is shared out among the
others by weight until none is above.  A source's target is then reached with whole repetitions of
all its documents and one more of a seeded choice among them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.corpus import blank_words, fresh, stored

# A source's documents are dealt to so many buckets by their draw, to find where the choice ends.
BUCKET_BITS = 12
_DRAW_BITS = 62


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """sources with weight: the given weights in turn, over sources by code point, null last.

    One row per source is ordered, so this table has to be as small as a list of sources.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(listed, rank % len(weights)))


def water_filled(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """sources (source, source_size, weight) with target: total shared by weight under the caps.

    Each round clamps the sources above max_epochs times their size.  Only sums of the round
    reach the Spark driver.  If all are clamped, the total is out of reach and each
    target is its cap.
    """
    cap, level = F.col("source_size") * float(max_epochs), None
    while True:
        free = F.lit(True) if level is None else F.col("weight") * level <= cap
        left = sources.agg(F.sum(F.when(~free, cap)), F.sum(F.when(free, F.col("weight")))).first()
        new = (total - (left[0] or 0.0)) / left[1] if left[1] else None
        if new is None or new == level:
            share = F.col("weight") * float(level or 0.0)
            return sources.withColumn("target", F.least(share, cap))
        level = new


def _chosen(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """plan with cut and extra: documents with a draw up to cut, or equal to extra, get one more
    repetition.

    Draws are summed by bucket first; only the bucket where the goal is reached is looked at in
    single documents.  The gap that remains is closed by the one document that fits it best.
    """
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    shift = _DRAW_BITS - BUCKET_BITS
    goals = plan.select(F.col("source").alias("s"), "goal")
    sums = drawn.groupBy("source", F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    ends = (sums.withColumn("until", so_far).join(goals, F.col("source").eqNullSafe(F.col("s")))
            .where("until > goal").groupBy("source", "goal")
            .agg(F.min(F.struct("bucket", (F.col("until") - F.col("words")).alias("before"))).alias("end"))
            .select(F.col("source").alias("s"), "goal", "end.*"))
    ends = stored(ends, "mix-buckets")
    inside = drawn.join(ends, drawn["source"].eqNullSafe(ends["s"])
                        & (F.shiftright("draw", shift) == F.col("bucket")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    cuts = (inside.withColumn("reached", reached).groupBy("source", "goal", "bucket", "before").agg(
        F.max(F.when(F.col("reached") <= F.col("goal"), F.struct("draw", "reached"))).alias("last"))
        .select("source",
                F.coalesce("last.draw", F.shiftleft("bucket", shift) - 1).alias("cut"),
                (F.col("goal") - F.coalesce("last.reached", "before")).alias("gap")))
    cuts = stored(cuts, "mix-cuts")
    rest = drawn.alias("d").join(cuts.alias("c"), same(drawn, cuts)).where("draw > cut")
    best = rest.groupBy(F.col("c.source").alias("s"), "gap").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "draw")).alias("best"))
    extra = cuts.join(best.where("best.off < gap").select("s", "best.draw"),
                      cuts["source"].eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), "cut", F.col("draw").alias("extra"))
    return plan.join(extra, plan["source"].eqNullSafe(extra["s"]), "left").drop("s")


def mixed(docs: DataFrame, weights: Sequence[float], share: float, max_epochs: float,
          seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """docs with a struct column of how often the mix takes each, named ``mix``.

    The mix takes share times the words of all documents, split over the values of source.  The
    struct has size (words between ASCII white space), source_size, target (words wanted of the
    source), copies and taken (size times copies).  Copies depend on seed, id and text alone, so
    reruns agree and rows that repeat are treated alike.  A null source is a source of its own;
    null and empty texts have no words.  If docs already has a column of this name, the new one,
    always last, gets underscores behind its name.
    """
    size = F.size(blank_words(F.col("text"))).cast("long")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col("text")),
                                64 - _DRAW_BITS)
    drawn = stored(docs.select("source", size.alias("size"), draw.alias("draw")), "mix-draws")
    totals = stored(cycled_weights(drawn.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights), "mix-sources")
    total = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(water_filled(totals, total, max_epochs).withColumn("whole", epochs).withColumn(
        "goal", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    final = stored(_chosen(drawn, plan), "mix-plan")

    name, own = fresh(docs, "mix"), fresh(docs, "_plan")
    packed = final.select(F.struct(*final.columns).alias(own))
    held = lambda c: F.col(own)[c]
    once_more: Column = (draw <= held("cut")) | (draw == held("extra"))
    # Texts without words are at every end of the choice, so only they could go beyond the limit.
    copies = F.least(held("whole") + F.when(once_more, 1).otherwise(0), F.lit(math.ceil(max_epochs)))
    return docs.join(packed, F.col("source").eqNullSafe(held("source")), "left").select(
        *docs.columns, F.struct(
            size.alias("size"), held("source_size").alias("source_size"),
            held("target").alias("target"), copies.cast("int").alias("copies"),
            (size * copies).alias("taken")).alias(name))
