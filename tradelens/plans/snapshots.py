"""Complete releases of the trade fact, each kept as a table of its own.

A release is written to a new folder first.  Only then does the catalog get its table, and the view of the current
release moves to it in one step.  A load that breaks off leaves files that no table knows, and readers go on with
the release before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.codes import six_digit_code
from tradelens.functions.money import exact_total
from tradelens.plans.revisions import known_values

CURRENT = "fact_current"


def release_rows(raw: DataFrame, year: int) -> DataFrame:
    """The current semiconductor flows as known at the end of a calendar year, in USD."""
    return known_values(raw, f"{year}-12-31 23:59:59.999999").where("then IS NOT NULL").select(
        F.col("i").alias("exporter_code"), F.col("j").alias("importer_code"), six_digit_code("k").alias("hs6_code"),
        F.col("then").alias("trade_value_usd"), F.col("t").alias("year"))


def publish_release(rows: DataFrame, namespace: str, name: str, folder: str) -> None:
    """Store rows as the release ``name`` and make it the current one.

    folder is new for each attempt.  A release that is there already stays as it is.
    """
    spark, table = rows.sparkSession, f"{namespace}.fact_{name}"
    if not spark.catalog.tableExists(table):
        # Files hold few years each, which lets readers skip them by their statistics.
        rows.hint("rebalance", "year").write.parquet(folder)
        spark.catalog.createTable(table, path=folder, source="parquet")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{CURRENT} AS SELECT * FROM {table}")


def release_report(spark: SparkSession, namespace: str, years: list[int]) -> DataFrame:
    """Flows and value per stored release and trade year."""
    releases = [spark.table(f"{namespace}.fact_{year}").withColumn("snapshot_year", F.lit(year)) for year in years]
    return reduce(DataFrame.unionByName, releases).groupBy("snapshot_year", "year").agg(
        F.count("*").alias("flows"), exact_total("trade_value_usd", 2).alias("total_usd")).withColumn(
        "is_current", F.col("snapshot_year") == max(years))
