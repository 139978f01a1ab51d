"""Reading corpus tables, keeping intermediate tables, and text expressions shared by operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import run_folder, shuffle_cleanup

# The ASCII white space that separates words: space and tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of df, written to a new folder under the shared root and read back.

    Later steps read the files instead of computing the rows again, also after executors
    have been lost.  Nothing needs the shuffle files of the write any more, so they are removed
    at its end and a job takes the disk of its largest step, not of all steps together.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    with shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """A column name like name that df doesn't have yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def lower_ascii(text: Column) -> Column:
    """text with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def blank_words(text: Column) -> Column:
    """The words of text between ASCII white space; an empty array where there are none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANK_RUN))
