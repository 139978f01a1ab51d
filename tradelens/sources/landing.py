"""Landing a folder of CSV files as a typed table, with lines that don't fit set aside."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Holds a line that doesn't fit the declared types, as it stands in its file.
LINE = "rejected_line"


class Landing(NamedTuple):
    rows: DataFrame
    rejected: DataFrame
    report: DataFrame


def land_csv(spark: SparkSession, folder: str, schema: StructType, path: str) -> Landing:
    """Write all CSV files under ``folder`` as one Parquet table at ``path`` and read it back.

    Every file starts with a header that must name the columns of ``schema`` in order; other
    headers fail the load.  Repeated lines are kept.  A line that doesn't fit the types is kept
    whole among ``rejected``, never landed with nulls in place of its values.  ``report`` counts
    the lines by ``fits``.  Both kinds are written in one pass, and landing again replaces both.
    """
    declared = StructType([*schema.fields, StructField(LINE, StringType())])
    lines = (spark.read.schema(declared).option("header", True).option("enforceSchema", False)
             .option("recursiveFileLookup", True).option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", LINE).csv(folder))
    (lines.withColumn("fits", F.col(LINE).isNull())
          .write.mode("overwrite").option("partitionOverwriteMode", "static")
          .partitionBy("fits").parquet(path))
    stored = spark.read.schema(declared.add(StructField("fits", BooleanType()))).parquet(path)
    return Landing(stored.where("fits").select(*schema.names), stored.where("NOT fits").select(LINE),
                   stored.groupBy("fits").agg(F.count("*").alias("lines")))
