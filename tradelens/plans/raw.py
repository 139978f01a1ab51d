"""Profiles and rollups over the whole raw trade table.

These read every landed row.  They select only the columns they use (so Parquet reads
nothing else), aggregate with partial aggregation on each task, and keep distinct
counts and de-duplication keyed finely enough that one hot exporter cannot pile up in
a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import (
    SEMICONDUCTOR_HEADINGS,
    classify_by_prefix,
    code_has_prefix,
    code_parent,
    six_digit_code,
)
from tradelens.functions.money import as_decimal, exact_sum, positive_number, ratio

RAW_COLUMNS = ["t", "i", "j", "k", "v", "q", "src_file", "loaded_at"]
FLOW_KEY = ["t", "i", "j", "k"]
# Raw values are thousands of USD with three decimals; a few tiny ones carry six.
RAW_VALUE_SCALE = 6


def filter_selectivity(raw: DataFrame, rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS) -> DataFrame:
    """Rows the product filter keeps and removes, as counts and unrounded percentages."""
    kept = F.count_if(code_has_prefix("k", list(rules)))
    agg = raw.agg(F.count(F.lit(1)).alias("total_rows"), kept.alias("kept_rows"))
    total = F.col("total_rows")
    return agg.select(
        "total_rows", "kept_rows",
        (F.lit(100.0) * ratio(total - F.col("kept_rows"), total)).alias("pct_removed"),
        (F.lit(100.0) * ratio(F.col("kept_rows"), total)).alias("pct_kept"),
    )


def valued_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose value is a number above zero."""
    return raw.where((F.col("v") > 0) & positive_number("v"))


def product_hierarchy_totals(raw: DataFrame) -> DataFrame:
    """Rows and value per year at the six-digit, heading, chapter and whole-year levels.

    Rows are first summed per year and code (a small result), and the rollup runs on
    that, so the raw table is aggregated once.
    """
    coded = valued_rows(raw).select("t", six_digit_code("k").alias("hs6"), "v")
    per_code = coded.groupBy("t", "hs6").agg(F.count(F.lit(1)).alias("_rows"),
                                             exact_sum("v", RAW_VALUE_SCALE).alias("_total"))
    leveled = per_code.select(
        "t", "_rows", "_total", "hs6",
        code_parent("hs6", 4).alias("hs4"), code_parent("hs6", 2).alias("hs2"),
    )
    rolled = (leveled.rollup("t", "hs2", "hs4", "hs6")
                     .agg(F.sum("_rows").alias("rows"), F.sum("_total").alias("_total"),
                          F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "hs6").when(F.col("_g") == 1, "hs4")
              .when(F.col("_g") == 3, "hs2").otherwise("all"))
    code = F.coalesce(F.col("hs6"), F.col("hs4"), F.col("hs2"))
    return (rolled.where(F.col("_g") < 15)
                  .select(F.col("t").alias("year"), level.alias("level"), code.alias("code"),
                          F.col("rows").cast("bigint").alias("rows"),
                          F.col("_total").cast("double").alias("total_k_usd")))


def distinct_valued_rows(raw: DataFrame) -> DataFrame:
    """Valued raw rows with exact repeats removed."""
    return valued_rows(raw).select(*RAW_COLUMNS).dropDuplicates()


def exporter_product_diversity(raw: DataFrame,
                               rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS) -> DataFrame:
    """Distinct products, semiconductor products and partners per exporter and year."""
    rows = distinct_valued_rows(raw)
    semi = F.when(code_has_prefix("k", list(rules)), F.col("k"))
    return (rows.groupBy(F.col("i").alias("exporter_code"), F.col("t").alias("year"))
                .agg(F.count_distinct("k").alias("products"),
                     F.count_distinct(semi).alias("semi_products"),
                     F.count_distinct("j").alias("partners"),
                     exact_sum("v", RAW_VALUE_SCALE).cast("double").alias("total_k_usd")))


def approx_partner_counts(raw: DataFrame) -> DataFrame:
    """Distinct importers and products per exporter and year.

    The counts are exact: tasks reduce their rows to distinct codes before anything moves, and
    the lists of codes bound those, however many rows there are.
    """
    return (valued_rows(raw).groupBy(F.col("i").alias("exporter_code"), F.col("t").alias("year"))
            .agg(F.count_distinct("j").cast("double").alias("partners_est"),
                 F.count_distinct("k").cast("double").alias("products_est")))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Per landed year plus an all-years row (year null): rows, missing and bad values,
    files and the landing window."""
    v = F.col("v")
    grouped = raw.rollup("t").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_v"),
        F.count_if(F.col("q").isNull()).alias("null_q"),
        F.count_if(F.isnan(v)).alias("nan_v"),
        F.count_if((v <= 0) & ~F.isnan(v)).alias("nonpositive_v"),
        F.count_distinct("src_file").alias("files"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.grouping_id().alias("_g"),
    )
    return grouped.select(F.when(F.col("_g") == 0, F.col("t")).alias("year"), "rows", "null_v",
                          "null_q", "nan_v", "nonpositive_v", "files", "first_loaded",
                          "last_loaded")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each named table: position, null count and row count.

    Each table is profiled in a single aggregate; NaN is a value, not a null.
    """
    parts = []
    for layer, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{pos}")
                          for pos, c in enumerate(df.columns, start=1)])
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(pos).alias("position"),
                     F.col(f"_n{pos}").alias("nulls"))
            for pos, c in enumerate(df.columns, start=1)
        ])
        parts.append(counts.select(F.lit(layer).alias("layer"), F.explode(entries).alias("e"),
                                   F.col("_rows").alias("rows"))
                           .select("layer", "e.column_name", "e.position", "e.nulls", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def layered_null_profile(df: DataFrame, layers: Mapping[str, tuple[list[str], Column | None]]) -> DataFrame:
    """Null profiles of several layers that live in one DataFrame, in a single aggregate.

    ``layers`` maps a layer name to its columns (in table order) and a predicate picking
    the layer's rows (None for every row).
    """
    aggs, entries = [], []
    for li, (layer, (columns, predicate)) in enumerate(layers.items()):
        member = predicate if predicate is not None else F.lit(True)
        aggs.append(F.count_if(member).alias(f"_rows{li}"))
        for pos, c in enumerate(columns, start=1):
            aggs.append(F.count_if(member & F.col(c).isNull()).alias(f"_n{li}_{pos}"))
            entries.append(F.struct(F.lit(layer).alias("layer"), F.lit(c).alias("column_name"),
                                    F.lit(pos).alias("position"),
                                    F.col(f"_n{li}_{pos}").alias("nulls"),
                                    F.col(f"_rows{li}").alias("rows")))
    return (df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e"))
              .select("e.layer", "e.column_name", "e.position", "e.nulls", "e.rows"))


def latest_of_flow(raw: DataFrame) -> DataFrame:
    """Per flow: the surviving row and the number of distinct landed rows.

    The survivor is the row with the latest ``loaded_at``; ties go to the larger
    ``src_file``, then the larger value (NaN above every number, null below).  Exact
    repeats are removed by an aggregate that combines them inside each task before any
    shuffle, so even a row landed millions of times moves at most once per task; the
    survivor is then picked among the few distinct versions of each flow.
    """
    distinct = raw.select(*RAW_COLUMNS).dropDuplicates()
    return distinct.groupBy(*FLOW_KEY).agg(
        F.max(F.struct("loaded_at", "src_file", "v", "q")).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*FLOW_KEY, "_last.v", "_last.q", "_last.src_file", "_last.loaded_at", "versions")


def revision_audit(raw: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Per year: flows, revised flows, repeated rows, late rows and the net value change
    that revisions made (latest minus first landed value)."""
    # Exact repeats combine inside each task before the shuffle, so a group of copies,
    # however large, never gathers in one task; ``_n`` keeps how many raw rows each is.
    distinct_rows = (raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS)
                        .agg(F.count(F.lit(1)).alias("_n")))
    # Each year's first landing, from the distinct rows (the same minimum as the raw
    # rows); one row per landing year, a calendar-bounded table broadcast back.
    year_start = distinct_rows.groupBy("t").agg(F.min("loaded_at").alias("_start"))
    late = F.col("loaded_at") > F.col("_start") + F.make_interval(days=F.lit(late_after_days))
    marked = distinct_rows.join(F.broadcast(year_start), "t")
    flows = marked.groupBy(*FLOW_KEY).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_n").alias("_rows"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("_late_rows"),
        F.max(F.struct("loaded_at", "src_file", "v", "q")).alias("_last"),
        F.min(F.struct("loaded_at", "v")).alias("_first"),
    )
    revised = F.col("_versions") > 1
    last_v, first_v = F.col("_last.v"), F.col("_first.v")
    usable = (revised & last_v.isNotNull() & first_v.isNotNull()
              & ~F.isnan(last_v) & ~F.isnan(first_v))
    change = F.when(usable, as_decimal(last_v, RAW_VALUE_SCALE) - as_decimal(first_v, RAW_VALUE_SCALE))
    return flows.groupBy(F.col("t").alias("year")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(revised).alias("revised_flows"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("repeat_rows"),
        F.sum("_late_rows").cast("bigint").alias("late_rows"),
        F.sum(change).cast("double").alias("net_change_k_usd"),
    )


def code_hierarchy(hs_products: DataFrame, raw: DataFrame,
                   rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS) -> DataFrame:
    """Every product code, listed or seen in trade, with heading, chapter, description
    and category."""
    seen = raw.select("k").distinct().select(six_digit_code("k").alias("hs6_code"))
    listed = hs_products.select("hs6_code", F.trim("description").alias("description"),
                                F.lit(True).alias("listed"))
    codes = seen.unionByName(hs_products.select("hs6_code")).distinct()
    joined = codes.join(listed, "hs6_code", "left")
    return joined.select(
        "hs6_code",
        code_parent("hs6_code", 4).alias("hs4_heading"),
        code_parent("hs6_code", 2).alias("hs2_chapter"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "description",
        classify_by_prefix("hs6_code", rules).alias("semiconductor_category"),
    )




def link_summaries(raw: DataFrame) -> DataFrame:
    """A small summary of each exporter's links of a year, which others can be merged with.

    A link is an importer and a product.  Summaries are theta sketches: exact up to 4,096 links, and
    about 1.6% off beyond.
    """
    link = F.shiftleft(F.col("j").cast("long"), 32) + F.col("k")
    return (raw.where(positive_number("v")).groupBy(F.col("i").alias("exporter_code"), F.col("t").alias("year"))
            .agg(F.theta_sketch_agg(link).alias("links")))


def links_by_span(summaries: DataFrame) -> DataFrame:
    """Distinct links per exporter and span of years, merged from yearly summaries."""
    # A few calendar years.
    years = sorted(r[0] for r in summaries.select("year").distinct().collect())
    spans = F.array(*[F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year"))
                      for a in years for b in years if a <= b])
    covering = F.filter(spans, lambda s: F.col("year").between(s["first_year"], s["last_year"]))
    # All spans of an exporter are merged where its summaries are, so each summary moves once.
    spread = summaries.repartition("exporter_code").select("exporter_code", "links", F.inline(covering))
    return spread.groupBy("exporter_code", "first_year", "last_year").agg(
        F.theta_sketch_estimate(F.theta_union_agg("links")).cast("double").alias("links_est"))
