"""Column provenance: the documentation sheet resolved against the source registry.

The sheet is typed by hand: blank lines, repeated rows, padded tiers and source lists
with mixed separators are expected.  Lists are split into tokens in their original
order, and each token is looked up in the registry by exact id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.functions.text import split_list
from tradelens.operators.lookup import bounded_broadcast

DERIVED_MARKER = "DERIVED"
DICTIONARY_COLUMNS = ["dataset", "column_name", "data_type", "source_ids", "reliability_tier",
                      "tier_varies", "verification_status"]


def load_data_dictionary(sheet: DataFrame) -> DataFrame:
    """Skip blank lines and repeats; trim text; parse tiers; split source lists."""
    present = sheet.na.drop(how="all").dropDuplicates()
    tier = F.trim("reliability_tier")
    return present.select(
        F.trim("dataset").alias("dataset"),
        F.trim("column_name").alias("column_name"),
        F.trim("data_type").alias("data_type"),
        F.coalesce(split_list(F.col("source_id"), "/,"), F.array().cast("array<string>"))
         .alias("source_ids"),
        tier.try_cast("int").alias("reliability_tier"),
        F.coalesce(F.lower(tier) == "varies", F.lit(False)).alias("tier_varies"),
        F.upper(F.trim("verification_status")).alias("verification_status"),
    )


def column_lineage(dictionary: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per documented column and source token, with the token's registry entry."""
    tokens = dictionary.select("dataset", "column_name",
                               F.explode_outer("source_ids").alias("source_token"))
    sources = bounded_broadcast(registry.select(
        F.col("source_id").alias("_id"), "publisher",
        F.col("reliability_tier").alias("registry_tier"), F.lit(True).alias("_found")))
    joined = tokens.join(sources, tokens["source_token"] == sources["_id"], "left")
    return joined.select("dataset", "column_name", "source_token",
                         F.coalesce(F.col("_found"), F.lit(False)).alias("registered"),
                         "publisher", "registry_tier")


def unsourced_columns(lineage: DataFrame) -> DataFrame:
    """Columns citing a token that is neither registered nor the DERIVED marker."""
    return (lineage.where(F.col("source_token").isNotNull()
                          & (F.col("source_token") != DERIVED_MARKER) & ~F.col("registered"))
                   .select("dataset", "column_name", "source_token").distinct())


# Types that a documented type may stand for.
DOCUMENTED_TYPES = {"string": ["string"], "integer": ["int", "bigint"], "float": ["double"],
                    "date": ["date"], "boolean": ["boolean"]}


def dictionary_drift(dictionary: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Documented columns against the columns that the datasets in ``schemas`` really have.

    A column documented more than once agrees if any of its types fits.  Entries without a
    dataset or column name are left out.
    """
    spark = dictionary.sparkSession
    real = spark.createDataFrame(
        [(dataset, field.name, field.dataType.simpleString())
         for dataset, schema in schemas.items() for field in schema.fields],
        "dataset string, column_name string, actual_type string")
    fitting = F.create_map(*[x for name, kinds in DOCUMENTED_TYPES.items()
                             for x in (F.lit(name), F.array(*map(F.lit, kinds)))])
    documented = (dictionary.where(F.col("dataset").isNotNull() & F.col("column_name").isNotNull())
                  .groupBy("dataset", "column_name")
                  .agg(F.flatten(F.collect_set(fitting[F.lower("data_type")])).alias("_fitting")))
    known, exists = F.col("_fitting").isNotNull(), F.col("actual_type").isNotNull()
    return documented.join(real, ["dataset", "column_name"], "full").select(
        "dataset", "column_name", known.alias("documented"), exists.alias("exists"), "actual_type",
        F.when(known & exists, F.array_contains("_fitting", F.col("actual_type"))).alias("type_agrees"))


def reliability_summary(dictionary: DataFrame) -> DataFrame:
    """Documented columns per dataset, tier and verification status."""
    tier = (F.when(F.col("tier_varies"), F.lit("varies"))
             .otherwise(F.col("reliability_tier").cast("string")))
    return (dictionary.groupBy("dataset", tier.alias("tier"), "verification_status")
                      .agg(F.count(F.lit(1)).alias("columns")))
