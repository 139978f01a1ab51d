"""Writers for the silver and gold layers and for exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("year",),
                      replace: str = "all", rebalance: bool = True) -> None:
    """Write a Parquet dataset partitioned by ``by``.

    ``replace='all'`` replaces the whole dataset; ``replace='touched'`` replaces only the
    partitions present in ``df`` and leaves the others as they were written.  With
    ``rebalance`` AQE evens out output files per partition value (a hot year is split
    into several files instead of one huge task), at the cost of one shuffle.
    """
    if replace not in ("all", "touched"):
        raise ValueError("replace must be 'all' or 'touched'")
    if rebalance:
        df = df.hint("rebalance", *by)
    mode = "static" if replace == "all" else "dynamic"
    (df.write.mode("overwrite").option("partitionOverwriteMode", mode)
       .partitionBy(*by).parquet(path))


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Export CSV with a header; quotes are doubled so text with commas survives.

    With ``order_by`` the rows are range-partitioned and sorted, so the part files read
    in order give the sorted table without funnelling it through one task.
    """
    if order_by:
        df = df.orderBy(*order_by)
    (df.write.mode("overwrite").option("header", True).option("quote", '"')
       .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).csv(path))
