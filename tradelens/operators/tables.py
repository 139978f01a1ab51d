"""Everyday table operations under the names the jobs use.

Each is one or two DataFrame calls; naming them keeps the jobs readable and gives the
profiling and ranking reports a single definition of, say, "rows per key".
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.money import exact_sum, ratio
from tradelens.functions.text import split_list


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give columns readable names, e.g. ``{"t": "year", "i": "exporter_code"}``."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Rows whose columns equal the given values, e.g. ``filter_equals(df, year=2024)``;
    on a partitioned table a partition column prunes files."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_null(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Rows whose ``column`` is known, or with ``keep_null`` those where it is missing."""
    test = F.col(column).isNull()
    return df.where(test if keep_null else ~test)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (partial counts on every task before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def sum_by(df: DataFrame, keys: Sequence[str], measure: str, scale: int = 2,
           name: str = "total") -> DataFrame:
    """Exact sum of a measure with ``scale`` decimals per key."""
    return df.groupBy(*keys).agg(exact_sum(measure, scale).cast("double").alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "matches") -> DataFrame:
    """One row: how many rows match ``predicate``."""
    return df.agg(F.count_if(predicate).alias(name))


def value_range(df: DataFrame, column: str) -> DataFrame:
    """One row: minimum and maximum of a column."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, sorted (range-partitioned, not one task)."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """One row: the exact number of distinct non-null values."""
    return df.agg(F.count_distinct(column).alias("distinct_values"))


def mean_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str], scale: int = 3) -> DataFrame:
    """Means of non-null values per key, from exact sums; null where none."""
    aggs = [ratio(exact_sum(c, scale), F.count(c)).alias(f"mean_{c}") for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def sort_by(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Multi-key, mixed-direction sort with explicit null placement in ``keys``."""
    return df.orderBy(*keys)


def explode_delimited(df: DataFrame, column: str, separators: str = "/", name: str | None = None) -> DataFrame:
    """One row per trimmed, non-empty item of a delimited text column; a null list keeps
    its row with a null item."""
    items = split_list(F.col(column), separators)
    return df.withColumn(name or column, F.explode_outer(items))


def attach_company(df: DataFrame, companies: DataFrame,
                   columns: Sequence[str] = ("company_name", "company_type")) -> DataFrame:
    """Keep rows of listed companies and add their attributes (one company per ticker)."""
    return df.join(companies.select("ticker", *columns), "ticker", "inner")


def fiscal_year(period_end: Column) -> Column:
    """The calendar year of a statement's period end."""
    return F.year(period_end).cast("int")
