"""Reading landed tables under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one landed Parquet table under its declared schema, never inferring types."""
    declared = schema if schema is not None else TABLES[name]
    return spark.read.schema(declared).parquet(table_path(base, name))


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a (possibly year-partitioned) Parquet dataset; partition values come from the paths."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a folder of headed CSV files as one table.

    With a schema nothing is inferred.  Without one Spark samples the files to infer
    types, which costs a full extra pass and is kept only for exploration.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def load_typed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a curated CSV: quoted commas and doubled quotes, UTF-8, ISO dates, empty as null.

    Blank lines are skipped, and a value that does not fit its declared type fails the
    load (FAILFAST) rather than turning into a silent null.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def lookup_table(spark: SparkSession, rows: Iterable[Sequence[object]],
                 schema: StructType | str) -> DataFrame:
    """A small typed table from literal rows (rates, flags, expected values)."""
    return spark.createDataFrame(list(rows), schema)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark type name."""
    spark = df.sparkSession
    rows = [(pos, field.name, field.dataType.simpleString())
            for pos, field in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def with_source_file(df: DataFrame) -> DataFrame:
    """Tag rows with the file they were read from."""
    return df.withColumn("source_file", F.input_file_name())
