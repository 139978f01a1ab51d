"""Finding the rows in which two large tables differ, without comparing all of them.

Both tables are summed up like a tree: a sum of row hashes for each branch (a partition, say), then for each twig
of the branches that differ.  Only the rows of differing twigs are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts of a branch.  With more of them, fewer rows are compared for each one that differs.
TWIGS = 1024


def differing_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The keys under which two tables don't have the same rows equally often; both have a column ``hash``."""
    def sums(df: DataFrame, sign: int) -> DataFrame:
        # Decimals hold the sums of all hashes exactly.
        return df.groupBy(*keys).agg((F.count("*") * sign).alias("rows"),
                                     (F.sum(F.col("hash").cast("decimal(20,0)")) * sign).alias("sum"))
    both = sums(left, 1).unionByName(sums(right, -1)).groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum"))
    return both.where("rows != 0 OR sum != 0").select(*keys)


def differing_rows(left: DataFrame, right: DataFrame, branch: str, twigs: int = TWIGS) -> DataFrame:
    """Rows that left and right don't have equally often, with ``left_rows`` and ``right_rows``.

    Both tables have the same columns.  branch is one that splits them into a limited number of parts, best the one that
    they are partitioned by, so that equal parts are read for their sums only.
    """
    columns = left.columns
    hashed = [df.select(*columns, F.xxhash64(*columns).alias("hash")) for df in (left, right)]
    found = [r[0] for r in differing_keys(*hashed, [branch]).collect()]
    # Values in a filter let the reader skip the files of equal branches.
    differs = F.col(branch).isin([x for x in found if x is not None])
    if None in found:
        differs = differs | F.col(branch).isNull()
    hashed = [df.where(differs).withColumn("twig", F.pmod(F.col("hash"), F.lit(twigs))) for df in hashed]
    # At most branches times twigs rows.
    open_twigs = F.broadcast(differing_keys(*hashed, [branch, "twig"]).select(
        F.col(branch).alias("_branch"), F.col("twig").alias("_twig")))
    sides = [df.join(open_twigs, df[branch].eqNullSafe(open_twigs["_branch"]) & (df["twig"] == open_twigs["_twig"]), "left_semi")
             .select(*columns, F.lit(side == 0).alias("_left")) for side, df in enumerate(hashed)]
    counted = reduce(DataFrame.unionByName, sides).groupBy(*columns).agg(
        F.count_if("_left").alias("left_rows"), F.count_if(~F.col("_left")).alias("right_rows"))
    return counted.where("left_rows != right_rows")
