"""The gold star schema: typed catalog tables, dimension loads, the gated fact publish
and the star view analysts query.

Tables live in a catalog namespace with explicit locations, so reruns find and replace
the same tables instead of appending copies.  Dimensions are overwritten on every load
and their key duplicates are reported, not silently removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.functions.codes import code_parent
from tradelens.functions.money import exact_sum
from tradelens.functions.years import YEAR_FLAGS, year_dimension
from tradelens.operators.checks import all_passed
from tradelens.operators.lookup import bounded_broadcast, country_lookup, first_per_key
from tradelens.operators.ranking import number_in_order
from tradelens.plans.financials import flag_recipients
from tradelens.plans.silver import SILVER_COLUMNS
from tradelens.schemas import COMPANIES, DISRUPTION_SCENARIOS, FINANCIALS, SUBSIDY_AWARDS

TABLE_COLUMNS = {
    "dim_country": "country_code INT, iso3 STRING, country_name STRING, region STRING, "
                   "is_key_player BOOLEAN",
    "dim_product": "hs6_code STRING, description STRING, unit STRING, hs_revision STRING, "
                   "hs4_chapter STRING, hs2_section STRING",
    "dim_year": "year INT, " + ", ".join(f"{flag} BOOLEAN" for flag in YEAR_FLAGS),
    "fact_trade_flow": "exporter_code INT, importer_code INT, hs6_code STRING, "
                       "trade_value_usd DOUBLE, semiconductor_category STRING, exporter_iso3 STRING, "
                       "exporter_name STRING, importer_iso3 STRING, importer_name STRING, year INT",
}
def _ddl(schema: StructType) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema.fields)


# The tables behind the company, award and scenario panels.
MART_COLUMNS = {
    "dim_company": f"{_ddl(COMPANIES)}, hq_country STRING, is_recipient BOOLEAN",
    "company_financials": _ddl(FINANCIALS),
    "subsidy_awards": _ddl(SUBSIDY_AWARDS),
    "disruption_scenarios": _ddl(DISRUPTION_SCENARIOS),
}
# Each table's key and the figure that its control total adds up, with its decimals.
MART_CONTROLS = {
    "dim_company": (["ticker"], "CAST(is_recipient AS INT)", 0),
    "company_financials": (["ticker", "fiscal_year"], "revenue_b", 3),
    "subsidy_awards": (["award_id"], "announced_amount_b", 6),
    "disruption_scenarios": (["scenario_code", "industry"], "gdp_impact_b_if_prolonged", 6),
}
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
PARTITIONS = {"fact_trade_flow": "year"}
TABLE_KEYS = {"dim_country": "country_code", "dim_product": "hs6_code", "dim_year": "year"}


def create_tables(spark: SparkSession, namespace: str, location: str,
                  tables: Mapping[str, str] = TABLE_COLUMNS) -> None:
    """Create the namespace and each typed table if missing, each at its own folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, columns in tables.items():
        part = f" PARTITIONED BY ({PARTITIONS[name]})" if name in PARTITIONS else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({columns}) USING parquet"
                  f"{part} LOCATION '{location}/{name}'")


def load_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table's contents with ``df``, matching its columns by name."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    # In dynamic mode, partitions that df doesn't have would stay.
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "static")
    try:
        df.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def dimension_frames(spark: SparkSession, countries: DataFrame,
                     hs_products: DataFrame) -> dict[str, DataFrame]:
    """Rows for the three dimensions: countries with trimmed names (duplicates kept),
    products with their heading and chapter, and the flagged years."""
    return {
        "dim_country": countries.withColumn("country_name", F.trim("country_name")),
        "dim_product": hs_products.select("*", code_parent("hs6_code", 4).alias("hs4_chapter"),
                                          code_parent("hs6_code", 2).alias("hs2_section")),
        "dim_year": year_dimension(spark),
    }


def load_dimensions(spark: SparkSession, namespace: str, frames: Mapping[str, DataFrame]) -> None:
    for name, df in frames.items():
        load_table(df, f"{namespace}.{name}")


def dimension_report(spark: SparkSession, namespace: str) -> DataFrame:
    """Per dimension: rows, and key values that occur more than once."""
    parts = []
    for name, key in TABLE_KEYS.items():
        counts = spark.table(f"{namespace}.{name}").groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count_if(F.col("_n") > 1).alias("duplicate_keys")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def company_dimension(companies: DataFrame, countries: DataFrame, awards: DataFrame) -> DataFrame:
    """Every company row with its home country's iso3 and whether it received an award."""
    homes = bounded_broadcast(country_lookup(countries, ["iso3"]).select(
        F.col("country_code").alias("hq_country_code"), F.col("iso3").alias("hq_country")), proof=countries)
    more = [c for c in companies.columns if c not in ("ticker", "company_name")]
    return flag_recipients(companies, awards, more).join(homes, "hq_country_code", "left")


def mart_report(spark: SparkSession, namespace: str) -> DataFrame:
    """Per panel table: rows, key values that occur more than once, and the control total."""
    parts = []
    for name, (keys, figure, scale) in MART_CONTROLS.items():
        per_key = spark.table(f"{namespace}.{name}").groupBy(*keys).agg(
            F.count("*").alias("_n"), exact_sum(F.expr(figure), scale).alias("_total"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
            F.coalesce(F.sum("_total").cast("double"), F.lit(0.0)).alias("control_total")))
    return reduce(DataFrame.unionByName, parts)


def publish_fact(silver: DataFrame, gate_report: DataFrame, namespace: str) -> bool:
    """Replace the gold fact with silver when every gate check passed.

    The gate is evaluated before anything is written; a failed gate leaves the fact as
    it was (created empty if it did not exist).  Returns whether silver was published.
    """
    if not all_passed(gate_report):
        return False
    load_table(silver.select(*SILVER_COLUMNS), f"{namespace}.fact_trade_flow")
    return True


def read_fact(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.table(f"{namespace}.fact_trade_flow").select(*SILVER_COLUMNS)


def star_trade(fact: DataFrame, dim_country: DataFrame, dim_product: DataFrame,
               dim_year: DataFrame) -> DataFrame:
    """Fact rows with both roles' region and key-player flag, the product description
    and the year flags.  Each dimension is reduced to one row per key first, so fact
    rows never multiply; the small dimensions are broadcast once their size is checked."""
    country = bounded_broadcast(country_lookup(dim_country, ["region", "is_key_player"]).select(
        "country_code", "region", "is_key_player"), proof=dim_country)
    product = bounded_broadcast(first_per_key(
        dim_product.select("hs6_code", F.trim("description").alias("description")),
        "hs6_code", ["description"]), proof=dim_product)
    years = bounded_broadcast(first_per_key(dim_year, "year", list(YEAR_FLAGS)), proof=dim_year)
    exp = country.select(F.col("country_code").alias("_e"), F.col("region").alias("exporter_region"),
                         F.col("is_key_player").alias("exporter_key_player"))
    imp = country.select(F.col("country_code").alias("_i"), F.col("region").alias("importer_region"),
                         F.col("is_key_player").alias("importer_key_player"))
    base = fact.select("year", "exporter_code", "importer_code", "hs6_code", "trade_value_usd",
                       "semiconductor_category")
    joined = (base.join(exp, base["exporter_code"] == exp["_e"], "left")
                  .join(imp, base["importer_code"] == imp["_i"], "left")
                  .join(product, "hs6_code", "left")
                  .join(years, "year", "left"))
    return joined.select("year", "exporter_code", "importer_code", "hs6_code", "trade_value_usd",
                         "semiconductor_category", "exporter_region", "exporter_key_player",
                         "importer_region", "importer_key_player", "description", *YEAR_FLAGS)


def country_listing(countries: DataFrame) -> DataFrame:
    """The country dimension numbered with key players first, then by trimmed name
    (code point order), then by code."""
    rows = countries.withColumn("country_name", F.trim("country_name"))
    numbered = number_in_order(rows, [F.col("is_key_player").desc_nulls_last(),
                                      F.col("country_name").asc_nulls_last(),
                                      F.col("country_code").asc_nulls_last()])
    return numbered.select("position", "country_code", "iso3", "country_name", "region",
                           "is_key_player")
