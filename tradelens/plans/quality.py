"""Quality checks and the silver gate.

Every check reports rows of ``(check, target, observed, expected, passed)`` (the gate
leaves out ``target``).  Scalar checks over a table run in one aggregate; ``passed`` is
never null, so an empty or missing observation fails instead of slipping through.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.functions.codes import SEMICONDUCTOR_HEADINGS
from tradelens.functions.money import exact_sum
from tradelens.operators.checks import check_row, rows_of
from tradelens.plans import trade as tradeplans

FIRST_YEAR, LAST_YEAR = 2018, 2024
CRITICAL_SILVER = ["year", "exporter_code", "importer_code", "hs6_code", "trade_value_usd",
                   "semiconductor_category"]
CRITICAL_RAW = ["t", "i", "j", "k", "v"]
# Raw rows landed for 2018-2024, the figure the row-count check expects by default.
EXPECTED_RAW_ROWS = 79_258_376
# The exporter expected to lead semiconductor exports.
EXPECTED_TOP_EXPORTER = "Taiwan"
SPOT_TOLERANCE = 0.001


def _year_span(lo: Column, hi: Column) -> Column:
    return F.coalesce(F.concat_ws("-", lo.cast("string"), hi.cast("string")), F.lit(""))


def silver_gate(silver: DataFrame, expected_rows: int, lo: int = FIRST_YEAR,
                hi: int = LAST_YEAR) -> DataFrame:
    """The silver quality gate as one aggregate over silver: one row per named check."""
    agg = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CRITICAL_SILVER],
        F.count_if(F.col("trade_value_usd") <= 0).alias("nonpositive"),
        F.min("year").alias("lo"), F.max("year").alias("hi"),
        F.collect_set("year").alias("years"),
        F.count_distinct("semiconductor_category").alias("categories"),
    )
    missing = F.array_join(F.array_sort(F.array_except(
        F.sequence(F.lit(lo), F.lit(hi)), F.col("years"))), ",")
    checks = [
        check_row("row_count", "silver", F.col("rows"), str(expected_rows)),
        *[check_row(f"not_null_{c}", "silver", F.col(f"null_{c}"), "0") for c in CRITICAL_SILVER],
        check_row("positive_value", "silver", F.col("nonpositive"), "0"),
        check_row("year_range", "silver", _year_span(F.col("lo"), F.col("hi")), f"{lo}-{hi}",
                  (F.col("lo") == lo) & (F.col("hi") == hi)),
        check_row("years_covered", "silver", missing, ""),
        check_row("categories", "silver", F.col("categories"), str(len(SEMICONDUCTOR_HEADINGS))),
    ]
    return rows_of(agg, checks).drop("target")


def check_row_count(raw: DataFrame, expected: int = EXPECTED_RAW_ROWS) -> DataFrame:
    agg = raw.agg(F.count(F.lit(1)).alias("n"))
    return rows_of(agg, [check_row("row_count", "trade_flows", F.col("n"), str(expected))])


def check_not_null(raw: DataFrame, columns: Sequence[str] = CRITICAL_RAW) -> DataFrame:
    agg = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return rows_of(agg, [check_row("not_null", c, F.col(c), "0") for c in columns])


def check_sign(silver: DataFrame, fin: DataFrame) -> DataFrame:
    """Silver values must be above zero, financial revenue never below it."""
    trade = silver.agg(F.count_if(F.col("trade_value_usd") <= 0).alias("n"))
    revenue = fin.agg(F.count_if(F.col("revenue_b") < 0).alias("n"))
    return (rows_of(trade, [check_row("sign", "silver.trade_value_usd", F.col("n"), "0")])
            .unionByName(rows_of(revenue, [check_row("sign", "financials.revenue_b",
                                                     F.col("n"), "0")])))


def check_year_range(silver: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    agg = silver.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    return rows_of(agg, [check_row("range", "silver.year", _year_span(F.col("lo"), F.col("hi")),
                                   f"{lo}-{hi}", (F.col("lo") == lo) & (F.col("hi") == hi))])


def check_coverage(silver: DataFrame, years: Iterable[int] = range(FIRST_YEAR, LAST_YEAR + 1),
                   categories: Iterable[str] = tuple(SEMICONDUCTOR_HEADINGS.values())) -> DataFrame:
    """One row per expected year and category: present in silver or missing."""
    spark = silver.sparkSession
    expected = spark.createDataFrame(
        [("silver.year", str(y)) for y in years]
        + [("silver.semiconductor_category", c) for c in categories],
        "target string, value string")
    # One pass over silver: each pair of year and category offers both.
    offered = silver.select("year", "semiconductor_category").distinct().select(F.explode(F.array(
        F.struct(F.lit("silver.year").alias("target"), F.col("year").cast("string").alias("value")),
        F.struct(F.lit("silver.semiconductor_category").alias("target"),
                 F.col("semiconductor_category").alias("value")),
    )).alias("o")).select("o.target", "o.value")
    seen = offered.distinct()
    found = expected.join(seen.withColumn("_seen", F.lit(True)), ["target", "value"], "left")
    observed = F.when(F.col("_seen"), "present").otherwise("missing")
    return found.select(F.concat(F.lit("coverage:"), F.col("value")).alias("check"), "target",
                        observed.alias("observed"), F.lit("present").alias("expected"),
                        (observed == "present").alias("passed"))


def check_top_exporter(silver: DataFrame, expected_name: str = EXPECTED_TOP_EXPORTER) -> DataFrame:
    """The largest named exporter must be ``expected_name`` (trimmed, case significant)."""
    top = tradeplans.top_named_exporters(silver, k=1)
    agg = top.agg(F.coalesce(F.first("exporter_name"), F.lit("")).alias("name"))
    return rows_of(agg, [check_row("top_key", "silver.exporter_name", F.col("name"),
                                   expected_name,
                                   F.trim(F.col("name")) == F.lit(expected_name.strip()))])


def check_schema(stored: DataFrame, declared: StructType) -> DataFrame:
    """Stored columns against declared ones, matched by name in any order."""
    spark = stored.sparkSession
    want = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in declared.fields],
                                 "target string, expected string")
    have = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in stored.schema.fields],
                                 "target string, observed string")
    both = want.join(have, "target", "full_outer")
    observed = F.coalesce(F.col("observed"), F.lit("missing"))
    expected = F.coalesce(F.col("expected"), F.lit("absent"))
    return both.select(F.lit("schema").alias("check"), "target", observed.alias("observed"),
                       expected.alias("expected"), (observed == expected).alias("passed"))


def check_spot_values(fin: DataFrame, figures: DataFrame | Iterable[tuple[str, int, str, float]],
                      tolerance: float = SPOT_TOLERANCE) -> DataFrame:
    """Chosen financial figures against published values within ``tolerance``.

    ``figures`` has ticker, fiscal year, measure (such as ``revenue_b``) and published value.
    """
    schema = "ticker string, fiscal_year int, measure string, expected double"
    expected = figures if isinstance(figures, DataFrame) else fin.sparkSession.createDataFrame(list(figures), schema)
    measures = ["revenue_b", "rd_spend_b", "capex_b"]
    long = fin.select("ticker", "fiscal_year", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("observed")) for m in measures
    ])).alias("m")).select("ticker", "fiscal_year", "m.measure", "m.observed")
    joined = expected.join(long, ["ticker", "fiscal_year", "measure"], "left")
    ok = F.abs(F.col("observed") - F.col("expected")) <= F.lit(tolerance)
    return joined.select("ticker", "fiscal_year", "measure", "expected", "observed",
                         F.coalesce(ok, F.lit(False)).alias("passed"))


def check_primary_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: key values held by more than one row, and rows with a null key part."""
    parts = []
    for name, (df, keys) in tables.items():
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
        agg = counts.agg(
            F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("d"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("n"))
        observed = F.format_string("duplicates=%d;nulls=%d", F.col("d"), F.col("n"))
        parts.append(rows_of(agg, [check_row("primary_key", name, observed,
                                             "duplicates=0;nulls=0")]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconcile_by_year(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and value totals per year on both sides of a load."""
    def per_year(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("year").agg(F.count(F.lit(1)).alias(f"{side}_rows"),
                                      exact_sum("trade_value_usd", 2).alias(f"_{side}_usd"))

    both = per_year(silver, "silver").join(per_year(fact, "fact"), "year", "full_outer")
    s_rows = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    f_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    same_usd = F.col("_silver_usd").eqNullSafe(F.col("_fact_usd"))
    return both.select("year", s_rows.alias("silver_rows"), f_rows.alias("fact_rows"),
                       F.col("_silver_usd").cast("double").alias("silver_usd"),
                       F.col("_fact_usd").cast("double").alias("fact_usd"),
                       ((s_rows == f_rows) & same_usd).alias("passed"))


